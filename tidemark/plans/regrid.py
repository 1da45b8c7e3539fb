"""Moves a consumer group to other windows without losing its place.

Window numbers and offsets go on: the first new window begins where the newest recorded one ends, at its number
plus one. Tables may have stopped at different times, so each has an origin of its own, which is stored with the
ledger as a version of the group's grid. Later runs continue on the newest version and refuse any other grid.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.grid import MICROS, WindowGrid, floor_div, from_micros, micros_of, to_micros
from tidemark.operators.ledger import KEY, build_ledger, window_ranges
from tidemark.operators.offsets import ROW, number_messages
from tidemark.operators.windows import time_filter
from tidemark.plans.extract import MESSAGE_COLUMNS, payload_for
from tidemark.plans.state import ProgressStore
from tidemark.sources.tables import Source, row_number


def change_grid(store: ProgressStore, group_name: str, grid: WindowGrid) -> None:
    """Announce that ``group_name`` goes on with the sizes, delay and bounds of ``grid`` after its newest windows."""
    newest = store.ledger().where(F.col("group_name") == group_name).groupBy(*KEY).agg(
        F.max_by(F.struct("window_id", "window_end"), "window_id").alias("r"))
    store.append_grids(newest.select(
        *KEY, (F.col("r.window_id") + 1).alias("first_window"), F.unix_micros("r.window_end").alias("origin_us"),
        *[F.lit(getattr(grid, c)).cast("long").alias(c) for c in ("size_s", "jump_s", "delay_s")], F.lit(grid.bounds).alias("bounds")))


def continue_on_grid(store: ProgressStore, source: Source, group_name: str, grid: WindowGrid, as_of,
                     sink: Callable[[DataFrame], None]) -> None:
    """Deliver the windows of the group's newest grid that are due at ``as_of`` and not yet recorded.

    The start of ``grid`` does not count, since each table has its own.
    """
    versions = store.grids().where(F.col("group_name") == group_name)
    same = (F.col("size_s") == grid.size_s) & (F.col("jump_s") == grid.jump_s) & (F.col("bounds") == grid.bounds)
    if versions.where(~same).head(1) or not versions.head(1):
        raise ValueError(f"{group_name} was not moved to this grid")
    last = floor_div(F.lit(to_micros(as_of) - grid.delay_us - grid.size_us) - F.col("origin_us"), grid.jump_us)
    plan = (versions.join(store.resume_points(), KEY).select(
        *KEY, "origin_us", F.col("first_window").alias("origin_window"), F.col("next_window_id").alias("first_window"),
        (F.col("first_window") + last).alias("last_window"), F.col("end_offset").alias("base_offset")).checkpoint())
    begins = F.col("origin_us") + (F.col("first_window") - F.col("origin_window")) * grid.jump_us
    ends = F.col("origin_us") + (F.col("last_window") - F.col("origin_window")) * grid.jump_us + grid.size_us
    lo, hi = plan.where("first_window <= last_window").agg(F.min(begins), F.max(ends)).first()
    if lo is None:
        return
    rows = time_filter(source.rows, source.time_col, from_micros(lo), from_micros(hi))
    name, value = payload_for(grid, source.payload())
    named = rows.select(source.name_col().alias("table_name"), F.col(f"`{source.time_col}`").alias("_ts"),
                        *[F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(source.key_cols)],
                        row_number(rows).alias(ROW), value.alias(name))
    # Times count from each table's origin, so that one formula serves all tables.
    since = micros_of(F.col("_ts"), source.rows.schema[source.time_col].dataType) - F.col("origin_us")
    k_lo, k_hi = WindowGrid(0, grid.size_s, grid.jump_s, grid.delay_s, grid.bounds).covering_windows(
        since, F.col("first_window") - F.col("origin_window"), F.col("last_window") - F.col("origin_window"))
    msgs = (named.join(plan, "table_name").withColumns({"_lo": k_lo, "_hi": k_hi}).where("_lo <= _hi")
            .withColumn("_k", F.explode(F.sequence("_lo", "_hi"))).withColumn("window_id", F.col("origin_window") + F.col("_k"))
            .select(*KEY, "window_id", "_ts", *[f"_key{i}" for i in range(len(source.key_cols))], ROW, name))
    numbered = number_messages(msgs, [*KEY, "window_id"], ["_ts", *[f"_key{i}" for i in range(len(source.key_cols))], "values"])
    start = F.col("origin_us") + (F.col("window_id") - F.col("origin_window")) * grid.jump_s * MICROS
    records = (build_ledger(window_ranges(plan), numbered.window_counts(), grid).join(plan.select(*KEY, "origin_us", "origin_window"), KEY)
               .withColumns({"window_start": F.timestamp_micros(start), "window_end": F.timestamp_micros(start + grid.size_us)}).checkpoint())
    store.append_ledger(records)
    sink(numbered.with_running_offsets(plan.withColumnRenamed("base_offset", "start_offset"), KEY).select(*MESSAGE_COLUMNS))
    store.append_delivered(records)
    numbered.release()

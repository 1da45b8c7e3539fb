"""One extract run: due windows of every source table become numbered JSON messages and a ledger.

The run is one Spark job over the whole fleet of source tables:

1. The due windows (``end + D <= as_of``) are worked out on the driver from the grid alone.
2. One scan, with the time span of those windows pushed down, assigns rows to windows.
3. Rows are encoded as JSON, numbered densely per table and group (``operators.offsets``), and
   counted per window for the ledger, empty windows included (``operators.ledger``).

Stored progress (the newest ledger record per table and group) moves each table's first window
and base offset, which is how a run resumes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encode import check_unique_columns, json_of, row_of
from tidemark.functions.grid import WindowGrid
from tidemark.operators.ledger import KEY, build_ledger, window_ranges
from tidemark.operators.offsets import ROW, UNENCODED, Numbered, number_in_windows, number_messages
from tidemark.operators.windows import assign_windows, group_windows, time_filter
from tidemark.sources.tables import Source, row_number

MESSAGE_COLUMNS = ["table_name", "group_name", "offset", "window_id", "values"]


@dataclass
class ExportResult:
    """Messages (``table_name, group_name, offset, window_id, values`` + window bounds) and ledger."""

    messages: DataFrame
    ledger: DataFrame
    numbered: Numbered
    due_windows: int
    windows: tuple[int, int] | None = None

    def release(self) -> None:
        """Drop this run's cached data (call after its messages and ledger are written)."""
        self.numbered.release()
        self.ledger.unpersist()


def table_plan(source: Source | None, group_name: str, n_due: int, progress: DataFrame | None,
               max_windows: int | None, only_progress: bool = False,
               tables: DataFrame | None = None) -> DataFrame:
    """Per table: ``first_window``, ``last_window`` and ``base_offset`` of this run.

    ``progress`` has ``table_name, group_name, next_window_id, end_offset``; tables without a
    record start at window 0 with base offset -1. With ``only_progress`` only tables that have
    stored progress take part.
    """
    if tables is None:
        tables = source.rows.select(source.name_col().alias("table_name")).distinct()
    tables = tables.select("table_name").withColumn("group_name", F.lit(group_name))
    if progress is not None:
        prog = progress.where(F.col("group_name") == group_name).select(
            *KEY, "next_window_id", "end_offset")
        if only_progress:
            tables = prog
        else:
            tables = (tables.unionByName(prog.select(*KEY)).distinct()
                      .join(prog, KEY, "left"))
    else:
        tables = (tables.withColumn("next_window_id", F.lit(None).cast("long"))
                  .withColumn("end_offset", F.lit(None).cast("long")))
    first = F.coalesce(F.col("next_window_id"), F.lit(0)).cast("long")
    last = F.lit(n_due - 1).cast("long")
    if max_windows is not None:
        last = F.least(last, first + F.lit(max_windows - 1))
    return tables.select(*KEY, first.alias("first_window"), last.alias("last_window"),
                         F.coalesce(F.col("end_offset"), F.lit(-1)).cast("long").alias("base_offset"))


def window_messages(source: Source, grid: WindowGrid, group_name: str, plan: DataFrame | None,
                    first: int, last: int, bounds_cols: bool = False,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """(row, window) pairs of the run with ``table_name, group_name, window_id`` and payload, as ``number_messages`` takes them."""
    rows = source.rows
    check_unique_columns(rows)
    payload = source.payload()
    if last >= first:
        rows = time_filter(rows, source.time_col, *grid.time_span(max(0, first), last))
    named = rows.withColumns({ROW: row_number(rows), "_table_name": source.name_col()})
    name, value = payload_for(grid, payload)
    named = named.withColumn(name, value)
    if plan is None:
        framed = assign_windows(named, source.time_col, grid, first, last, bounds_cols=bounds_cols)
    else:
        ranges = plan.select(F.col("table_name").alias("_table_name"), "first_window", "last_window")
        joined = named.join(ranges, "_table_name")
        framed = assign_windows(joined, source.time_col, grid, F.col("first_window"),
                                F.col("last_window"), span=(first, last), bounds_cols=bounds_cols)
    keep = [F.col("_table_name").alias("table_name"), F.lit(group_name).alias("group_name"),
            "window_id", F.col(f"`{source.time_col}`").alias("_ts")]
    keep += [F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(source.key_cols)]
    if bounds_cols:
        keep += ["window_start", "window_end"]
    keep += [ROW, *[F.col(f"`{c}`").alias(c) for c in carry]]
    return framed.select(*keep, name)


def payload_for(grid: WindowGrid, columns: list[str]) -> tuple[str, Column]:
    """Name and value of the payload column of rows that are to be copied into windows and numbered.

    Where windows overlap so much that a row has more than two copies, it is encoded before it is copied, else after the shuffle.
    """
    if grid.size_s > 2 * grid.jump_s:
        return "values", json_of(columns)
    return UNENCODED, row_of(columns)


def export(source: Source, grid: WindowGrid, as_of, group_name: str, *,
           progress: DataFrame | None = None, max_windows: int | None = None,
           only_progress: bool = False, carry: tuple[str, ...] = (),
           tables: DataFrame | None = None) -> ExportResult:
    """Messages and ledger for every due window not yet recorded, for each source table.

    ``carry`` names source columns kept next to each message (they are also in its payload).
    ``tables`` lists the source tables (``table_name``) when the caller already knows them.
    When every table continues from the same window, rows are windowed with literal bounds;
    otherwise each row takes its table's range from a (size-checked) broadcast of the plan.
    """
    n_due = grid.due_windows(as_of)
    plan = table_plan(source, group_name, n_due, progress, max_windows, only_progress, tables).persist()
    if progress is None:
        first, last = 0, (n_due - 1 if max_windows is None else min(n_due, max_windows) - 1)
        msgs = window_messages(source, grid, group_name, None, first, last, carry=carry)
    else:
        span = plan.agg(F.min("first_window"), F.max("last_window"),
                        F.max("first_window"), F.min("last_window")).first()
        first = int(span[0]) if span[0] is not None else 0
        last = int(span[1]) if span[1] is not None else -1
        lockstep = span[0] is not None and span[0] == span[2] and span[1] == span[3]
        msgs = window_messages(source, grid, group_name, None if lockstep else plan, first, last, carry=carry)
    result = number_and_record(msgs, plan, grid, len(source.key_cols), n_due, carry)
    result.windows = (first, last)
    return result


def number_and_record(msgs: DataFrame, plan: DataFrame, grid: WindowGrid, n_keys: int, n_due: int,
                      carry: tuple[str, ...] = ()) -> ExportResult:
    """Number windowed messages and build the ledger of the windows in ``plan``.

    ``msgs`` has ``table_name, group_name, window_id, _ts, _key0.., values`` (and ``carry``);
    ``plan`` has per table the ``first_window``, ``last_window`` and ``base_offset``.
    """
    order = ["_ts"] + [f"_key{i}" for i in range(n_keys)] + ["values"]
    numbered = number_messages(msgs, KEY + ["window_id"], order, "values")
    ledger = build_ledger(window_ranges(plan), numbered.window_counts(), grid).persist()
    bases = plan.select(*KEY, F.col("base_offset").alias("start_offset"))
    messages = numbered.with_running_offsets(bases, KEY).select(*MESSAGE_COLUMNS, *carry)
    return ExportResult(messages, ledger, numbered, n_due)


class SharedExport:
    """Fresh runs of several jobs over one source, each on its own grid, from one sorted copy of the rows.

    Rows are encoded, shuffled and cached once, whatever the number of jobs and however their windows overlap.
    """

    def __init__(self, source: Source, grids: list[WindowGrid], as_of):
        self.as_of = as_of
        self.tables = source.rows.select(source.name_col().alias("table_name")).distinct().persist()
        rows = source.rows
        check_unique_columns(rows)
        spans = [g.time_span(0, g.due_windows(as_of) - 1) for g in grids if g.due_windows(as_of)]
        rows = time_filter(rows, source.time_col, min(lo for lo, _ in spans), max(hi for _, hi in spans)) if spans else rows.where(F.lit(False))
        keys = [F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(source.key_cols)]
        msgs = rows.select(source.name_col().alias("table_name"), F.col(f"`{source.time_col}`").alias("_ts"), *keys,
                           row_number(rows).alias(ROW), json_of(source.payload()).alias("values"))
        self.numbered = number_messages(msgs, ["table_name"], ["_ts", *[f"_key{i}" for i in range(len(keys))], "values"])

    def run(self, grid: WindowGrid, group_name: str) -> ExportResult:
        """Messages and ledger of every due window of ``grid``, as ``export`` gives them without stored progress."""
        n_due = grid.due_windows(self.as_of)
        rows = self.numbered.rows.select("table_name", "_ts", "_pid", "_local", "values")
        messages, placed = number_in_windows(assign_windows(rows, "_ts", grid, 0, n_due - 1, bounds_cols=False).drop("_ts"))
        plan = table_plan(None, group_name, n_due, None, None, tables=self.tables)
        counts = placed.window_counts().withColumn("group_name", F.lit(group_name))
        ledger = build_ledger(window_ranges(plan), counts, grid).persist()
        return ExportResult(messages.withColumn("group_name", F.lit(group_name)).select(*MESSAGE_COLUMNS), ledger, placed, n_due)

    def release(self) -> None:
        """Drop the cached rows once the jobs' messages have been written."""
        self.numbered.release()
        self.tables.unpersist()


def window_counts(source: Source, grid: WindowGrid, first: int, last: int) -> DataFrame:
    """Messages per (table, window) for windows ``first .. last``: no encoding and no sort."""
    named = source.rows.select(source.name_col().alias("table_name"), F.col(f"`{source.time_col}`"))
    framed = assign_windows(named, source.time_col, grid, first, last, bounds_cols=False)
    return framed.groupBy("table_name", "window_id").agg(F.count(F.lit(1)).alias("row_count"))


def ledger_only(source: Source, grid: WindowGrid, as_of, group_name: str) -> DataFrame:
    """The ledger a fresh run would write, from per-window counts alone (empty windows included)."""
    n_due = grid.due_windows(as_of)
    plan = table_plan(source, group_name, n_due, None, None)
    counts = window_counts(source, grid, 0, n_due - 1).withColumn("group_name", F.lit(group_name))
    return build_ledger(window_ranges(plan), counts, grid)


def group_messages(source: Source, grids: dict[str, WindowGrid], plans: dict[str, DataFrame],
                   spans: dict[str, tuple[int, int]], lockstep: dict[str, bool], wanted: DataFrame | None = None) -> DataFrame:
    """(row, window) pairs of several consumer groups from one scan.

    Each group has its own grid; a row is exploded into the windows of every group that hold it,
    tagged with the group. Groups whose tables do not all continue from the same window take
    per-table ranges from one join with their plans. Rows are encoded once, before they are copied into
    windows. With ``wanted`` (table, group and window) only those windows count, and rows are left for
    ``number_messages`` to encode.
    """
    rows = source.rows
    check_unique_columns(rows)
    live = [grids[g].time_span(max(0, s[0]), s[1]) for g, s in spans.items() if s[1] >= s[0]]
    if live:
        rows = time_filter(rows, source.time_col, min(lo for lo, _ in live), max(hi for _, hi in live))
    named = rows.withColumns({ROW: row_number(rows), "_table_name": source.name_col()})
    if wanted is None:
        named = named.withColumn("values", json_of(source.payload()))
    varying = [g for g, s in spans.items() if s[1] >= s[0] and not lockstep[g]]
    per_row = {}
    if varying:
        wide = None
        for g in varying:
            p = plans[g].select(F.col("table_name").alias("_table_name"),
                                F.col("first_window").alias(f"_first_{g}"), F.col("last_window").alias(f"_last_{g}"))
            wide = p if wide is None else wide.join(p, "_table_name", "full_outer")
        named = named.join(wide, "_table_name", "left")
        per_row = {g: (F.col(f"_first_{g}"), F.col(f"_last_{g}")) for g in varying}
    framed = group_windows(named, source.time_col, grids, spans, per_row, group_col="_group_name", window_col="_window_id")
    if wanted is not None:
        keys = {"table_name": "_table_name", "group_name": "_group_name", "window_id": "_window_id"}
        framed = framed.join(wanted.select(*[F.col(a).alias(b) for a, b in keys.items()]), list(keys.values()), "left_semi")
    keep = [F.col("_table_name").alias("table_name"), F.col("_group_name").alias("group_name"), F.col("_window_id").alias("window_id"),
            F.col(f"`{source.time_col}`").alias("_ts")]
    keep += [F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(source.key_cols)]
    return framed.select(*keep, ROW, "values" if wanted is None else row_of(source.payload()).alias(UNENCODED))


def export_groups(source: Source, grids: dict[str, WindowGrid], as_of, *, progress: DataFrame | None = None,
                  only_progress: bool = False, tables: DataFrame | None = None) -> ExportResult:
    """One run of several consumer groups over the same source: one scan, one numbering pass.

    Offsets stay independent per (table, group); each group's ledger is built on its own grid.
    """
    if tables is None and not only_progress:
        tables = source.rows.select(source.name_col().alias("table_name")).distinct().persist()
    plans, spans, lockstep, dues = {}, {}, {}, {}
    for g, grid in grids.items():
        dues[g] = grid.due_windows(as_of)
        plans[g] = table_plan(source, g, dues[g], progress, None, only_progress, tables).persist()
        span = plans[g].agg(F.min("first_window"), F.max("last_window"),
                            F.max("first_window"), F.min("last_window")).first()
        spans[g] = (int(span[0]), int(span[1])) if span[0] is not None else (0, -1)
        lockstep[g] = span[0] is not None and span[0] == span[2] and span[1] == span[3]
    msgs = group_messages(source, grids, plans, spans, lockstep)
    order = ["_ts"] + [f"_key{i}" for i in range(len(source.key_cols))] + ["values"]
    numbered = number_messages(msgs, KEY + ["window_id"], order, "values")
    counts = numbered.window_counts().persist()
    ledger = None
    for g, grid in grids.items():
        led = build_ledger(window_ranges(plans[g]), counts.where(F.col("group_name") == g), grid)
        ledger = led if ledger is None else ledger.unionByName(led)
    ledger = ledger.persist()
    bases = None
    for g in grids:
        base = plans[g].select(*KEY, F.col("base_offset").alias("start_offset"))
        bases = base if bases is None else bases.unionByName(base)
    messages = numbered.with_running_offsets(bases, KEY).select(*MESSAGE_COLUMNS)
    return ExportResult(messages, ledger, numbered, max(dues.values()))

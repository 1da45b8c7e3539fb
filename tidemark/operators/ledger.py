"""The ledger: one record per window read for a (table, consumer group).

Record columns: ``table_name, group_name, window_id, window_start, window_end, start_offset``
(last offset before the window, exclusive; -1 before the first message), ``end_offset`` (last
offset in the window, inclusive) and ``row_count`` (their difference). Empty windows get a record
too, keyed by ``window_id``, so a later replay always finds the bounds it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid

KEY = ["table_name", "group_name"]
LEDGER_COLUMNS = ["table_name", "group_name", "window_id", "window_start", "window_end",
                  "start_offset", "end_offset", "row_count"]


def window_ranges(tables: DataFrame) -> DataFrame:
    """Expand ``(table_name, group_name, first_window, last_window, base_offset)`` into windows."""
    return (tables.where(F.col("first_window") <= F.col("last_window"))
            .withColumn("window_id", F.explode(F.sequence("first_window", "last_window")))
            .select(*KEY, "window_id", "base_offset"))


def build_ledger(ranges: DataFrame, counts: DataFrame, grid: WindowGrid) -> DataFrame:
    """Ledger records for the windows in ``ranges``, empty windows included.

    ``counts`` has ``table_name, group_name, window_id, row_count``. Offsets continue from each
    table's ``base_offset`` with a running sum over its windows; the sum runs on the small
    per-window table, never on the messages.
    """
    per_window = (ranges.join(counts, KEY + ["window_id"], "left")
                  .withColumn("row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("long")))
    upto = Window.partitionBy(*KEY).orderBy("window_id").rowsBetween(Window.unboundedPreceding, 0)
    return (per_window
            .withColumn("end_offset", (F.col("base_offset") + F.sum("row_count").over(upto)).cast("long"))
            .withColumn("start_offset", (F.col("end_offset") - F.col("row_count")).cast("long"))
            .withColumn("window_start", grid.window_start_col(F.col("window_id")))
            .withColumn("window_end", grid.window_end_col(F.col("window_id")))
            .select(*LEDGER_COLUMNS))

"""Streaming delivery: remove at-least-once duplicates from delivered records as they arrive.

Offsets are dense, so what has been seen is kept as ranges of offsets and not as a list: once deliveries are
complete up to some offset, all of it is one range. Each table's offsets are dealt over several keys of state,
so a busy table is not one task, and the state holds a few ranges per key however many records have passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_KEYS = 16
STATE = "first array<long>, last array<long>"


def add_offsets(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted, different ``offsets`` into closed ranges; also says which of them the ranges did not hold."""
    place = np.searchsorted(first, offsets, "right") - 1
    new = (place < 0) | (offsets > last[place]) if len(first) else np.ones(len(offsets), bool)
    starts, ends = np.concatenate([first, offsets[new]]), np.concatenate([last, offsets[new]])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = np.flatnonzero(starts[1:] > ends[:-1] + 1) + 1
    return starts[np.concatenate([[0], apart]).astype(int)], ends[np.concatenate([apart - 1, [len(ends) - 1]]).astype(int)], new


def first_deliveries(records: DataFrame, state_keys: int = STATE_KEYS) -> DataFrame:
    """A stream's records (table_name, offset, value), each ``(table_name, offset)`` once, in whatever batch it comes again."""
    def run(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for rows in parts:
            rows = rows.drop_duplicates("offset").sort_values("offset")
            # Every state_keys-th offset is in this key, so they count by how often the keys went round.
            first, last, new = add_offsets(first, last, rows["offset"].to_numpy() // state_keys)
            yield rows.loc[new, ["table_name", "offset", "value"]]
        state.update((first.tolist(), last.tolist()))

    dealt = records.select("table_name", "offset", "value", (F.col("offset") % state_keys).alias("part"))
    return dealt.groupBy("table_name", "part").applyInPandasWithState(
        run, "table_name string, offset long, value string", STATE, "append", "NoTimeout")


def dedup_stream(spark: SparkSession, records_path: str, out_path: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the record folder, keep one copy per ``(table_name, offset)``, append to ``out_path``.

    What was seen lives in the stream's state store (checkpointed), so a record delivered again in a
    later batch, or after a restart, is dropped as well. Runs every available file, then stops.
    """
    schema = "table_name string, offset long, value string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(records_path)
    q = (first_deliveries(stream).writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(schema).parquet(out_path)

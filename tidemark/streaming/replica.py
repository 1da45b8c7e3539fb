"""A current copy of a table, kept up to date from the messages of its topic.

Messages may come repeated, late or out of order; for each key the newest version wins, ties going to the
highest offset, so neither order nor batches change the copy. The copy is stored in hash buckets. A batch
rewrites only the buckets that it touches, each as a new folder, and one small file then publishes them together:
readers see a batch whole or not at all, and a batch that runs again gives the same copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.encode import decode_values
from tidemark.plans.state import read_or_empty

RECORD = "table_name string, offset long, value string"
PUBLISHED = "version long, bucket int, path string"
# Tasks that may share the rows of one bucket.
PARTS = 8


@dataclass
class Replica:
    """The copy under ``root``: one row per table and ``key``, the one with the highest ``newest`` column.

    ``columns`` are the source table's columns, whose types the message values are read with.
    """

    spark: SparkSession
    root: str
    columns: T.StructType
    key: str
    newest: str
    buckets: int = 64

    def _latest(self, rows: DataFrame) -> DataFrame:
        """One row for each key, every bucket in a few tasks. The rows are shuffled once; most copies of a hot key are dropped before."""
        rest = [c for c in rows.columns if c not in ("table_name", self.key, "bucket")]
        # A version without a time is older than any with one.
        age = F.struct(F.col(self.newest).isNotNull(), self.newest, "offset")
        part = F.pmod(F.xxhash64(self.key, "table_name"), F.lit(PARTS)).cast("int")
        dealt = rows.mapInArrow(self._drop_older, rows.schema).withColumn("_part", part).repartition("bucket", "_part")
        return (dealt.groupBy("bucket", "_part", "table_name", self.key).agg(F.max_by(F.struct(*rest), age).alias("r"))
                .select("table_name", self.key, "bucket", "r.*"))

    @property
    def _drop_older(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Drops versions that are older than another one in the same record batch."""
        keys, order = ["table_name", self.key], ["table_name", self.key, self.newest, "offset"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in dict.fromkeys(order)], null_placement="at_start")
                last = pa.array([False] * (len(at) - 1) + [True] * (len(at) > 0))
                for c in keys:
                    values = batch[c].take(at)
                    # NULL keys are left to the aggregation.
                    differs = pc.not_equal(values[:-1], values[1:]).fill_null(True)
                    last = pc.or_(last, pa.concat_arrays([differs, pa.array([True] * (len(at) > 0))]))
                yield batch.take(at.filter(last))
        return run

    def _published(self) -> DataFrame:
        """The newest folder of each bucket."""
        return (read_or_empty(self.spark, f"{self.root}/published", PUBLISHED).groupBy("bucket")
                .agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version")))

    def merge(self, records: DataFrame) -> None:
        """Merge a batch of topic records (table_name, offset, value) into the copy."""
        rows = decode_values(records, self.columns, "value", ["table_name", "offset"])
        bucket = F.pmod(F.xxhash64("table_name", self.key), F.lit(self.buckets)).cast("int")
        news, published, held = rows.withColumn("bucket", bucket), self._published().collect(), []
        if published:
            news = news.persist()
            touched = {r[0] for r in news.select("bucket").distinct().collect()}
            held = [r["path"] for r in published if r["bucket"] in touched]
        folder = f"{self.root}/rows/{uuid.uuid4().hex}"
        merged = self._latest(news.unionByName(self._read(held, news.schema)) if held else news)
        merged.write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema("offset long, bucket int").parquet(folder).select("bucket").distinct().collect()
        if written:
            version = max((r["version"] for r in published), default=-1) + 1
            self.spark.createDataFrame([(version, r[0], f"{folder}/bucket={r[0]}") for r in written], PUBLISHED) \
                .coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        news.unpersist()

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        """Rows of bucket folders; their bucket is found again, since a folder's name is not a column when it is read alone."""
        plain = T.StructType([f for f in schema if f.name != "bucket"])
        bucket = F.pmod(F.xxhash64("table_name", self.key), F.lit(self.buckets)).cast("int")
        return self.spark.read.schema(plain).parquet(*paths).withColumn("bucket", bucket)

    def rows(self) -> DataFrame:
        """The copy as it is now: table_name, the key, offset and the other columns in their order."""
        names = ["table_name", self.key, "offset", *[c for c in self.columns.names if c not in (self.key, "table_name", "offset")]]
        paths = [r["path"] for r in self._published().collect()]
        schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("offset", T.LongType()), *self.columns.fields])
        return (self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)).select(*names)

    def follow(self, topic: str, checkpoint: str, files_per_batch: int = 1000) -> None:
        """Merge every record file of the ``topic`` folder that was not merged yet, then stop."""
        stream = self.spark.readStream.schema(RECORD).option("maxFilesPerTrigger", files_per_batch).parquet(topic)
        (stream.writeStream.foreachBatch(lambda batch, _: self.merge(batch)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

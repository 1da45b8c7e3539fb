"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in order, form one stream that is cut into sequences of a fixed length. A file
holds a stretch of the stream as record batches with two fixed-size-list columns: the ids, and a mask that is
0 where the last sequence is padded. Every sequence therefore lies at a known place, and a reader maps the file and
takes any of them without copying or decoding. A second file beside it says where its documents lie.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import encoder, in_parts, tokenizer_file
from tidemark.llm.texts import table
from tidemark.session import fresh_state_dir

# Tokens in a sequence and sequences in a record batch.
LENGTH = 2048
BATCH = 256
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, as Hadoop writes them, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


class SequenceWriter:
    """Writes a stream of ids to ``path`` as fixed-length sequences, in two bytes an id if the vocabulary allows."""

    def __init__(self, path: str, length: int = LENGTH, vocabulary: int = 1 << 32):
        files, inner = file_system(path)
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.length, self.rest, self.total = length, [], 0
        self.out = files.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.out, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.total += len(ids)
        if sum(map(len, self.rest)) >= self.length * BATCH:
            ids = np.concatenate(self.rest)
            whole = len(ids) // (self.length * BATCH) * self.length * BATCH
            for at in range(0, whole, self.length * BATCH):
                self._batch(ids[at: at + self.length * BATCH], self.length * BATCH)
            self.rest = [ids[whole:]]

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids.astype(self.kind), mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        ids = np.concatenate(self.rest) if self.rest else np.zeros(0, np.uint32)
        if len(ids):
            self._batch(np.concatenate([ids, np.zeros(-len(ids) % self.length, np.uint32)]), len(ids))
        self.writer.close()
        self.out.close()


class SequenceFile:
    """Random access to the sequences of a file; local files are mapped, not read."""

    def __init__(self, path: str):
        files, inner = file_system(path)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if isinstance(files, pyarrow.fs.LocalFileSystem) else files.open_input_file(inner))
        self.length = self.file.schema.field("ids").type.list_size
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids, a view of the file, and mask of one sequence."""
        batch, row = self.file.get_batch(number // BATCH), number % BATCH
        return tuple(batch[c].values[row * self.length: (row + 1) * self.length].to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """The ids from ``start`` on in the file's stretch of the stream."""
        size, parts = self.length * BATCH, []
        while count > 0:
            number, at = divmod(start, size)
            if self.last[0] != number:
                self.last = number, self.file.get_batch(number)["ids"].values.to_numpy()
            parts.append(self.last[1][at: at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order into files in ``folder``, a place that all executors share.

    Returns the files in order: file, part, n_docs, n_tokens, start (tokens in earlier files). ``end_id`` follows each document, so
    a NULL or empty text is one token. NULL ids come first; repeated ids lie together, by the hash of their text. Files have names of
    their own, so a task that runs twice leaves a spare file that the result doesn't name. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, path, n = encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}", 0
        writer = None
        for batch in in_parts(batches, "text"):
            if writer is None:
                files, inner = file_system(folder)
                files.create_dir(inner, recursive=True)
                writer, at = SequenceWriter(f"{path}.arrow", length, max(end_id + 1, enc.tokenizer.get_vocab_size())), 0
                out = files.open_output_stream(f"{inner}/{path.rsplit('/', 1)[1]}.docs.arrow")
                places = pa.ipc.new_file(out, PLACES)
            ids, ends = enc.encode(batch["text"])
            ends = ends.astype(np.int64)
            writer.write(np.insert(ids, ends, end_id))
            counts = np.diff(ends, prepend=0) + 1
            starts = at + np.cumsum(counts) - counts
            places.write_batch(pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(starts), pa.array(counts)], schema=PLACES))
            at, n = at + int(counts.sum()), n + batch.num_rows
        if writer is not None:
            writer.close()
            places.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "part": [TaskContext.get().partitionId()], "n_docs": [n], "n_tokens": [at]})

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first()) \
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    files = ordered.mapInArrow(run, "file string, part long, n_docs long, n_tokens long").checkpoint()
    return files.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))


def read_documents(files: DataFrame) -> DataFrame:
    """Read the documents of token files back: doc_id, start, n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stream, (fs, inner) = SequenceFile(f"{row['file']}.arrow"), file_system(f"{row['file']}.docs.arrow")
                with fs.open_input_file(inner) as f:
                    reader = pa.ipc.open_file(f)
                    for i in range(reader.num_record_batches):
                        docs = reader.get_batch(i)
                        crc = [zlib.crc32(stream.tokens(a, n).astype("<u4").tobytes())
                               for a, n in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist())]
                        yield pa.RecordBatch.from_arrays(
                            [docs["doc_id"], pa.array(docs["start"].to_numpy() + row["start"]), docs["n_tokens"], pa.array(crc, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One task a file: with a number given, Spark doesn't merge these few short rows into one task.
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    return read_documents(write_token_files(table(spark, data_dir, "documents"), fresh_state_dir(spark, "tokens"), tokenizer_file()))

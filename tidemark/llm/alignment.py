"""Which tokens of two tokenizers stand for the same text, and how often over a whole corpus.

Both tokenizers encode each document. Where their tokens end at the same byte, the text is cut into groups, and
every token of one tokenizer in a group is linked with every token of the other. An inverted index then counts the
documents that hold a linked pair of ids:

1. A task numbers its documents in containers of bounded size and keeps one compressed bitmap of documents for each
   pair, OR-ed together from the blocks of text that it reads. How often a document holds the pair goes into further
   bitmaps, one for each binary digit (multiplicity planes).
2. The bitmaps' bit counts, added up over the containers, are the pairs' document counts.
3. The postings take the counts back to their containers, where each document adds up its links.

No step gathers the documents of a pair or the pairs of the corpus in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import in_parts, tokenizer_file
from tidemark.llm.byte_bpe import ByteEncoder, read_json_ranks
from tidemark.llm.chunks import space_chunks
from tidemark.llm.texts import table
from tidemark.session import fresh_state_dir

# Bytes of text aligned at a time.
BLOCK_BYTES = 2_000_000
# A container closes when it has this many (pair, document) entries, and at 65,536 documents at the latest.
CONTAINER_ENTRIES, CONTAINER_DOCS = 4_000_000, 1 << 16
# The largest multiplicity in one entry; a larger one takes several.
MOST_LINKS = (1 << 16) - 1

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX = f"container long, slot int, {DOCUMENT}, pair long, plane int, n int, docs binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece one (B) that puts a space before each text."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = ByteEncoder(read_json_ranks(byte_file))
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{piece_file}: a piece goes on after a space, so texts can't be cut at spaces")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array(list(map(len, tokens))) for tokens in (self.a.tokens, self.b_bytes))
        # An id and what follows it in the text of the groups; A's ids first, then B's.
        self.shown = [f"{i}{end}" for n, last in ((len(self.a_size), "|"), (len(self.b_size), ";")) for i in range(n) for end in (",", last)]

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, ...]:
        """A's ids, where each chunk's end, the same for B, and which chunks both give back byte for byte."""
        a, a_ends = self.a.encode_all(pa.array(chunks, pa.large_string()))
        each = self.b.encode([x[1:] for x in chunks], num_threads=1)
        if " " in chunks:
            # A space that ends a text. By itself it would be an empty text, which gets no space in front.
            each[chunks.index(" ")] = [self.b.piece_to_id("▁")]
        b_ends = np.cumsum(np.fromiter(map(len, each), np.int64, len(each)))
        b = np.fromiter((i for ids in each for i in ids), np.int64, int(b_ends[-1]))
        joined = list(map(self.b_bytes.__getitem__, b.tolist()))
        right = np.ones(len(chunks), bool)
        if b"".join(joined) != "".join(chunks).encode():
            for i, (x, start, end) in enumerate(zip(chunks, [0, *b_ends], b_ends)):
                right[i] = b"".join(joined[start:end]) == x.encode()
        return a.astype(np.int64), a_ends, b, b_ends, right

    def chunks(self, chunks: list[str]) -> dict:
        """For each chunk its numbers of tokens, groups and links, its groups as text, and its linked pairs of ids."""
        a, a_ends, b, b_ends, right = self._encode(chunks)
        a_of, b_of = (np.repeat(np.arange(len(chunks)), np.diff(ends, prepend=0)) for ends in (a_ends, b_ends))
        if not right.all():
            a, a_of, b, b_of = a[right[a_of]], a_of[right[a_of]], b[right[b_of]], b_of[right[b_of]]
        a_at, b_at = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        shared = np.zeros(int(a_at[-1]) + 1 if len(a) else 1, np.int8)
        shared[a_at] = 1
        last_b = shared[b_at] == 1
        shared[a_at] = 0
        shared[b_at[last_b]] = 1
        before = np.cumsum(shared)
        a_group, b_group, last_a = before[a_at - 1], before[b_at - 1], shared[a_at] == 1
        n_groups = int(last_b.sum())
        chunk_of = b_of[last_b]
        in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        count = lambda of, weights=None: np.bincount(of, weights, len(chunks)).astype(np.int64)
        out = {"right": right, "n_a": count(a_of), "n_b": count(b_of), "n_groups": count(chunk_of), "n_links": count(chunk_of, in_a * in_b)}
        # The ids in the order of the text: each group's A ids, then its B ids.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = 2 * a + last_a
        order[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = 2 * (len(self.a_size) + b) + last_b
        shown, ends = list(map(self.shown.__getitem__, order.tolist())), np.cumsum(out["n_a"] + out["n_b"]).tolist()
        out["groups"] = ["".join(shown[i:j]) for i, j in zip([0, *ends], ends)]
        # Different ids of a group are paired once, with the product of how often they stand there.
        (a_key, a_times), (b_key, b_times) = (np.unique(group << 16 | ids, return_counts=True) for group, ids in ((a_group, a), (b_group, b)))
        kinds = np.bincount(b_key >> 16, minlength=n_groups)
        each = kinds[a_key >> 16]
        left = np.repeat(np.arange(len(a_key)), each)
        right_one = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + (np.cumsum(kinds) - kinds)[a_key[left] >> 16]
        out["pair"] = (a_key[left] & 0xFFFF) << 16 | b_key[right_one] & 0xFFFF
        out["times"] = a_times[left] * b_times[right_one]
        out["pairs_end"] = np.cumsum(count(chunk_of[a_key[left] >> 16]))
        return out


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """This process's aligner for two tokenizer files."""
    return Aligner(byte_file, piece_file)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + sizes[i] - 1`` for each i, one run after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def entries(slots: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """(pair, document, multiplicity) packed into one integer each, in order; equal pairs of a document may repeat."""
    if len(times) and times.max() > MOST_LINKS:
        parts = -(-times // MOST_LINKS)
        slots, pairs = np.repeat(slots, parts), np.repeat(pairs, parts)
        last = np.cumsum(parts) - 1
        rest = times - (parts - 1) * MOST_LINKS
        times = np.full(len(slots), MOST_LINKS)
        times[last] = rest
    packed = pairs.astype(np.uint64) << np.uint64(32) | slots.astype(np.uint64) << np.uint64(16) | times.astype(np.uint64)
    packed.sort()
    return packed


def bitmaps(pairs: np.ndarray, slots: np.ndarray, n_docs: int, plane: int) -> Iterator[dict]:
    """One compressed bitmap for each pair: its documents' 16-bit numbers, or the bits of all documents if that is shorter."""
    if not len(pairs):
        return
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))
    bits = -(-n_docs // 8)
    for dense in (False, True):
        mine = np.flatnonzero((2 * sizes > bits) == dense)
        n, held = sizes[mine], slots[spread(starts[mine], sizes[mine])].astype("<u2")
        if dense:
            # A few pairs at a time, so that their unpacked bits stay small.
            step, row = max(1, (1 << 25) // n_docs), np.repeat(np.arange(len(mine)), n)
            data = np.zeros((len(mine), bits), np.uint8)
            for i in range(0, len(mine), step):
                marks, part = np.zeros((min(step, len(mine) - i), n_docs), bool), slice(*np.searchsorted(row, (i, i + step)))
                marks[row[part] - i, held[part]] = True
                data[i: i + step] = np.packbits(marks, axis=1, bitorder="little")
            ends = np.arange(len(mine) + 1) * bits
        else:
            data, ends = held, np.concatenate([[0], np.cumsum(2 * n)])
        docs = pa.BinaryArray.from_buffers(pa.binary(), len(mine), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        yield {"pair": pairs[starts[mine]], "plane": np.full(len(mine), plane, np.int32), "n": n.astype(np.int32), "docs": docs}


def postings(packed: np.ndarray, n_docs: int) -> Iterator[dict]:
    """The bitmaps of a container: plane 0 marks the documents of a pair, plane k those whose further links have binary digit k - 1."""
    where, times = packed >> np.uint64(16), (packed & np.uint64(MOST_LINKS)).astype(np.int64)
    starts = np.flatnonzero(np.diff(where, prepend=~where[:1])) if len(where) else np.zeros(0, np.int64)
    more = (np.add.reduceat(times, starts) if len(starts) else times) - 1
    where = where[starts].astype(np.int64)
    pairs, slots = where >> 16, where & 0xFFFF
    yield from bitmaps(pairs, slots, n_docs, 0)
    plane = 1
    while more.any():
        odd = more & 1 == 1
        yield from bitmaps(pairs[odd], slots[odd], n_docs, plane)
        held = more > 1
        pairs, slots, more, plane = pairs[held], slots[held], more[held] >> 1, plane + 1


def index_documents(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """Rows of ``INDEX``: one for each document, and the postings of each container."""
    from pyspark import TaskContext

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, INDEX.split(", "))])
    align = aligner(byte_file, piece_file)
    container, taken, held = TaskContext.get().partitionId() << 32, 0, []

    def rows(length: int, **columns) -> pa.RecordBatch:
        columns["container"] = np.full(length, container)
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)

    def close() -> Iterator[pa.RecordBatch]:
        packed = np.concatenate(held) if held else np.zeros(0, np.uint64)
        held.clear()
        packed.sort(kind="stable")
        for columns in postings(packed, taken):
            yield rows(len(columns["pair"]), **columns)

    for batch in (b.slice(i, CONTAINER_DOCS) for b in in_parts(batches, "text", BLOCK_BYTES) for i in range(0, b.num_rows, CONTAINER_DOCS)):
        n = batch.num_rows
        if taken + n > CONTAINER_DOCS or sum(map(len, held)) > CONTAINER_ENTRIES:
            yield from close()
            container, taken = container + 1, 0
        texts = batch["text"].cast(pa.large_string()).fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        chunks, order, ends = space_chunks(texts)
        numbers = {c: np.zeros(n, np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
        digests = [""] * n
        if chunks:
            found = align.chunks(chunks)
            doc = np.repeat(np.arange(n), np.diff(ends, prepend=0))
            wrong = np.bincount(doc, ~found["right"][order], n) > 0
            keep = ~wrong[doc]
            for c in numbers:
                numbers[c] = np.bincount(doc[keep], found[c][order[keep]], n).astype(np.int64)
            places = order.tolist()
            for i, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
                if end > start and not wrong[i]:
                    text = "".join(map(found["groups"].__getitem__, places[start:end]))
                    digests[i] = hashlib.sha256(text[:-1].encode()).hexdigest()
            # A chunk that recurs in a document counts as often.
            key, times = np.unique(doc[keep] * len(chunks) + order[keep], return_counts=True)
            doc, chunk = key // len(chunks), key % len(chunks)
            sizes = np.diff(found["pairs_end"], prepend=0)[chunk]
            at = spread(found["pairs_end"][chunk] - sizes, sizes)
            held.append(entries(np.repeat(doc + taken, sizes), found["pair"][at], np.repeat(times, sizes) * found["times"][at]))
        yield rows(n, slot=np.arange(taken, taken + n), doc_id=batch["doc_id"], groups_sha256=digests, **numbers)
        taken += n
    yield from close()


def add_scores(docs: pa.Table, scored: pa.Table) -> pa.Table:
    """Documents of one container with the counts that the postings bring: ``n_best`` and ``count_sum``."""
    slots, n_docs = docs["slot"].to_numpy(), docs.num_rows
    best, total = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
    for batch in scored.to_batches():
        n, plane = batch["n"].to_numpy().astype(np.int64), batch["plane"].to_numpy()
        weight = np.left_shift(1, np.maximum(plane - 1, 0)).astype(np.int64)
        count, top = batch["count"].to_numpy(), batch["top"].to_numpy(zero_copy_only=False)
        size = pc.binary_length(batch["docs"]).to_numpy()
        sparse = size == 2 * n
        held = np.frombuffer(b"".join(batch["docs"].filter(pa.array(sparse)).to_pylist()), "<u2").astype(np.int64)
        np.add.at(total, held, np.repeat((weight * count)[sparse], n[sparse]))
        np.add.at(best, held, np.repeat((weight * top)[sparse], n[sparse]))
        for i in np.flatnonzero(~sparse):
            marks = np.unpackbits(np.frombuffer(batch["docs"][int(i)].as_py(), np.uint8), count=n_docs, bitorder="little").astype(np.int64)
            total += marks * (weight[i] * count[i])
            best += marks * (weight[i] * int(top[i]))
    names = [c.split()[0] for c in RESULT.split(", ")]
    return docs.append_column("n_best", pa.array(best[slots])).append_column("count_sum", pa.array(total[slots])).select(names)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, folder: str) -> DataFrame:
    """Align the tokens of ``byte_file`` (A) and ``piece_file`` (B) in the ``text`` of each row of ``docs``.

    Returns doc_id, the numbers of A tokens, B tokens, groups and links, ``n_best`` (links whose pair of ids stands in
    as many documents as any pair of that A id), ``count_sum`` (those document counts, added up over the links) and
    ``groups_sha256`` (of the groups' ids). A text that is NULL, empty or not given back byte for byte has no tokens:
    zeros and ''. Every row counts as a document of its own, repeated ones too; texts of any length are aligned whole;
    an empty table gives no rows; other columns are ignored. ``folder`` must be new and shared by all executors: the
    index is written there once, so a lost executor doesn't tokenize again.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "text").mapInArrow(lambda b: index_documents(b, byte_file, piece_file), INDEX).write.parquet(folder)
    # Read twice, since Spark can't group a table together with itself.
    index, documents = (spark.read.schema(INDEX).parquet(folder) for _ in range(2))
    held = index.where("pair IS NOT NULL").select("container", "pair", "plane", "n", "docs")
    counts = held.where("plane = 0").groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", 16))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("top"))
    scored = held.join(known, "pair").select("container", "plane", "n", "docs", "count", "top")
    each = documents.where("pair IS NULL").select("container", "slot", *[c.split()[0] for c in DOCUMENT.split(", ")])
    return each.groupBy("container").cogroup(scored.groupBy("container")).applyInArrow(add_scores, RESULT)


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token links between a byte-level and a sentencepiece vocabulary in every document."""
    return align_documents(table(spark, data_dir, "documents"), tokenizer_file(name="byte_bpe_50k.json"),
                           tokenizer_file(name="piece_bpe_32k.model"), f"{fresh_state_dir(spark, 'alignment')}/index")

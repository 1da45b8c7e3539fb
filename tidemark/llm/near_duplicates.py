"""Finds near-duplicate documents by the overlap of their word shingles.

1. Each distinct shingle set gets a HyperMinHash sketch: per bucket the least hash, stored as its number of leading zeros
   and a few bits of mantissa. Buckets that stay empty borrow from others in a fixed order, so registers agree
   with the probability of the Jaccard similarity for small sets too.
2. Sets that agree in one band of registers are linked through the band's first member, never in all pairs. The connected
   parts contain every pair of similar sets, up to the stated chance.
3. Inside a part, pairs whose estimated similarity is near the limit or above are confirmed on the full sets. Large
   parts are split into blocks, and a task compares two blocks. A task returns only links that connect something new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import in_parts
from tidemark.llm.texts import SPACE, table

SHINGLE_WORDS = 5
REGISTERS = 384
# Chance that two sets whose similarity is just at the limit share no band and are never compared.
MISSED = 2.5e-7
MANTISSA = 10
# Chance that registers of unrelated sets agree: equal leading zeros (1 in 3) and equal mantissas.
COLLISION = 2.0 ** -MANTISSA / 3
# Pairs are confirmed if their estimate is within this of the limit: over five standard deviations.
MARGIN = 0.1
# Documents in a block of a large part.
BLOCK_DOCS = 512

_random = np.random.default_rng(11)
_BORROW = np.argsort(_random.random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1).astype(np.uint16)
_MIX = _random.integers(1, 2 ** 63, REGISTERS, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit with a chance of one half."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) & (2 ** 64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for a text without words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SPACE)
    each = split.flatten().dictionary_encode()
    names = np.array(each.dictionary.to_pylist(), object)
    hashes = pd.util.hash_array(names, categorize=False)
    words, real = hashes[each.indices.to_numpy()], (names != "")[each.indices.to_numpy()]
    ends = split.offsets.to_numpy() - split.offsets[0].as_py()
    for a, b in zip(ends, ends[1:]):
        w = words[a:b][real[a:b]]
        n = min(SHINGLE_WORDS, len(w))
        size = max(0, len(w) - n + 1) if n else 0
        s = np.full(size, n, np.uint64)
        for i in range(n):
            s = _mix(s ^ w[i: i + size])
        yield np.unique(s)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set that isn't empty: leading zeros and mantissa of the least hash per bucket."""
    h = _mix(shingles, 1)
    bucket = _mix(shingles, 2) % np.uint64(REGISTERS)
    order = np.sort((bucket << np.uint64(54)) | (h >> np.uint64(10)))
    filled, first = np.unique(order >> np.uint64(54), return_index=True)
    least = (order[first] & np.uint64(2 ** 54 - 1)) | np.uint64(1)
    length = np.frexp(least.astype(np.float64))[1].astype(np.uint64)  # bits up to the leading one
    shifted = np.where(length > MANTISSA, least >> np.maximum(length, MANTISSA + 1) - np.uint64(MANTISSA + 1), least)
    registers = np.zeros(REGISTERS, np.uint16)
    filled = filled.astype(np.int64)
    registers[filled] = ((np.uint64(54) - np.minimum(length, np.uint64(54))) << np.uint64(MANTISSA) | shifted & np.uint64(2 ** MANTISSA - 1)).astype(np.uint16)
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        registers[empty] = registers[filled[_BORROW[np.ix_(empty, filled)].argmin(1)]]
    return registers


@cache
def layout(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each: the longest bands that miss a pair at the limit with a chance of MISSED at most."""
    for rows in range(REGISTERS, 0, -1):
        shared = min(percent / 100, 1 - 1e-9) ** rows
        count = max(1, math.ceil(math.log(MISSED) / math.log1p(-shared))) if shared > 1e-9 else REGISTERS + 1
        if count * rows <= REGISTERS:
            return count, rows
    raise ValueError(f"a limit of {percent} % is too low to find all pairs")


def bands(registers: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key per band of registers."""
    count, rows = layout(percent)
    return _mix((_mix(registers.astype(np.uint64) + _MIX))[: count * rows].reshape(count, rows).sum(1), 3)


def _sketched(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_a and set_b (128 bits that name the set), bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            rows = [(len(s), int(_mix(s, 4).sum().view(np.int64)), int(_mix(s, 5).sum().view(np.int64)), bands(sketch(s), percent).view(np.int64))
                    if len(s) else (0, None, None, None) for s in shingle_sets(batch["text"])]
            n, a, b, keys = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): id and root, the least id of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until nothing changes. Only the least neighbour of
    a node is gathered, so a node with any number of links costs one row per link.
    """
    def star(edges: DataFrame, both: bool) -> DataFrame:
        near = edges.union(edges.select("b", "a")) if both else edges
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = near.join(least, "a")
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if both else \
            moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state, edges = new, star(star(edges, True), False).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _confirm(percent: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, side = rows["id"].to_numpy(), rows["part"].to_numpy()
        sets = list(shingle_sets(rows["text"].combine_chunks()))
        registers = np.stack([sketch(s) for s in sets])
        above = {i: i for i in range(len(ids))}

        def top(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        links = []
        for i, own in enumerate(sets):
            other = np.arange(i + 1, len(sets)) if key[1] == key[2] else i + 1 + np.flatnonzero(side[i + 1:] != side[i])
            same = (registers[other] == registers[i]).mean(1)
            near = other[(same - COLLISION) / (1 - COLLISION) >= percent / 100 - MARGIN]
            for j in near.tolist():
                if top(i) != top(j):
                    shared = len(own) + len(sets[j]) - len(np.union1d(own, sets[j]))
                    if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                        above[top(j)] = top(i)
                        links.append((ids[i], ids[j]))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], ["a", "b"])
    return run


def find_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets overlap by at least ``percent`` of their union.

    Returns doc_id, text_hash, n_shingles, component_id (the least doc_id that can be reached over links) and kept (doc_id =
    component_id). A text of fewer than five words is one shingle; a NULL text or one without words has none and no links.
    Rows with equal ids and texts are all kept or all dropped; a NULL id never names a group unless all its rows have none.
    """
    rows = _sketched(docs, percent).checkpoint()
    sets = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("bands").alias("bands")) \
        .checkpoint().withColumn("id", F.monotonically_increasing_id())  # fixed, since the rows are stored

    keys = sets.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").drop("last")
    parts = components(keys.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b"))).checkpoint()

    blocks = parts.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    spread = parts.join(blocks, "root").join(sets.select("id", "sample"), "id").withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .select("id", "root", "blocks", "part", "sample.doc_id", "sample.text_hash")
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text").withColumn("_hash", F.xxhash64("text"))
    met = texts.join(spread, texts["_id"].eqNullSafe(spread["doc_id"]) & (texts["_hash"] == spread["text_hash"])) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "id", "part", "text")
    links = met.groupBy("root", "i", "j").applyInArrow(_confirm(percent), "a long, b long")

    found = components(links).join(sets.select("id", "first_id"), "id")
    named = found.join(found.groupBy("root").agg(F.min("first_id").alias("least")), "root").select("id", "least")
    groups = sets.join(named, "id", "left").select("set_a", "set_b", F.coalesce("least", "first_id").alias("component_id"))
    return rows.drop("bands").join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs``, all columns, for each group of near-duplicates; texts without words all stay."""
    kept = find_near_duplicates(docs, percent).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"), (F.col("n_shingles") == 0).alias("_blank")).distinct()
    own = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    c = dict(zip(docs.columns, own.columns))
    own = own.withColumn("_hash", F.xxhash64(c["text"]))
    found = own.join(kept, own[c["doc_id"]].cast("long").eqNullSafe(kept["_kept_id"]) & (own["_hash"] == kept["_kept_hash"]))
    return found.where("not _blank").dropDuplicates([c["doc_id"], "_hash"]).union(found.where("_blank")).select(*c.values()).toDF(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return find_near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")

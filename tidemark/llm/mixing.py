"""Mixes text sources to target weights, with DataFrame functions only.

Each source is one long stream of words, cut into blocks of a fixed length and read at most twice. The
mix is a sequence of slots, cut into output shards. A shard's slots fall to the sources by a multinomial
draw; the draws are conditioned on the sources' totals (they are dealt without replacement), so that no
source, however small, drifts from its target. The slots of a source map to its blocks through a
pseudorandom permutation of block numbers, and blocks join slots by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import fresh_name, table, words

# Documents in one bucket of a source's stream: what one task orders at a time.
BUCKET_DOCS = 4096
# Slots that one row unfolds into at a time.
UNFOLD = 65536


def permuted(number: Column | str, size: Column | str, seed: Column, rounds: int = 24) -> Column:
    """The place of ``number`` in a pseudorandom permutation of 0 .. ``size`` - 1.

    Swap-or-not shuffle (Hoang, Morris and Rogaway 2012): each round pairs x with k - x and a hash of the
    pair decides whether they change places, so every round is a permutation for any size.
    """
    def step(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    size = F.greatest(F.col(size) if isinstance(size, str) else size, F.lit(1)).cast("long")
    number = (F.col(number) if isinstance(number, str) else number).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), number, step)


def targets(sizes: DataFrame, weights: tuple, share: float, most: float) -> DataFrame:
    """Words to take from each source: ``sizes`` (source, source_size) with ``source_no`` and ``target``.

    Sources in code-point order (NULL last) get ``weights`` in turn and divide ``share`` times all words
    by them. A target stops at ``most`` times its source; the excess goes to the others by weight.
    With sources ordered by most * size / weight, the common rate is the greatest of the rates that
    remain when the sources before each one are at their limit.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    s = sizes.withColumn("source_no", F.row_number().over(every) - 1).withColumn("weight", weight) \
        .withColumn("limit", most * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rate = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    s = s.withColumn("rate", rate).withColumn("rate", F.max("rate").over(whole))
    return s.select("source", "source_size", "source_no", F.least(F.col("limit"), F.col("rate") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 512,
        shard_slots: int = 4096, seed: int = 17) -> DataFrame:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) and say which words of each document the mix takes.

    One row per row of ``docs``: doc_id, source, text_hash, size, source_size, target, taken (words, with
    repeats) and ``runs``, an array of (shard, place, reading, first, words) with the run's place in the
    mix, the reading of the source it comes from (0 or 1) and its first word, from 0. ``most`` is at
    most 2. A source's taken words are its target rounded down. A NULL source is a source of its own; a NULL or
    empty text has size 0 and no runs. Repeated rows are separate documents. The same input gives the
    same mix, however it is partitioned.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                        F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    plan = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most) \
        .withColumn("slots", F.ceil(F.floor("target") / block_words)).coalesce(1).checkpoint()
    n_docs, n_slots = sized.count(), int(plan.agg(F.sum("slots")).first()[0] or 0)

    # The stream of a source: buckets by hash, in them documents by hash.
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    d = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"]) \
        .withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(max(1, n_docs // BUCKET_DOCS))))
    starts = d.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", (F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")).alias("start"))
    inner = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "text_hash")
    d = d.withColumn("row", F.row_number().over(inner)) \
        .withColumn("first", F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")) \
        .join(starts, ["source_no", "bucket"]).withColumn("first", F.col("first") + F.col("start"))

    # What each block of a source's two readings holds of the document.
    from_word = F.col("reading") * F.col("source_size") + F.col("first")
    pieces = d.withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("begin", from_word) \
        .withColumn("end", F.col("begin") + F.col("size")) \
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                  F.floor((F.greatest(F.col("end") - 1, F.col("begin"))) / block_words))))

    chosen = _slots(plan, n_slots, block_words, shard_slots, seed)
    # There is a slot for each block of the mix. Spark sees only the few rows they unfold from, and would broadcast them.
    start = F.greatest("begin", F.col("block") * block_words)
    length = F.when(F.col("slot_words").isNotNull(), F.least("end", F.col("block") * block_words + F.col("slot_words")) - start)
    run = F.struct("shard", F.col("place"), "reading", (start - F.col("begin")).alias("first"), length.alias("words"))
    key = ["source_no", "bucket", "row", "doc_id", "source", "text_hash", "size", "source_size", "target"]
    return pieces.join(chosen.hint("merge"), ["source_no", "block"], "left").groupBy(*key) \
        .agg(F.sort_array(F.collect_list(F.when(length > 0, run))).alias("runs")) \
        .withColumn("taken", F.aggregate("runs", F.lit(0).cast("long"), lambda a, r: a + r["words"])) \
        .drop("source_no", "bucket", "row")


def _slots(plan: DataFrame, n_slots: int, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix: the block each one takes, how many of its words, and its place in a shard."""
    earlier = F.coalesce(F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    s = plan.withColumn("earlier", earlier).where("slots > 0") \
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / UNFOLD)))) \
        .repartition(n_slots // UNFOLD + 1, "source_no", "chunk") \
        .withColumn("slot", F.explode(F.sequence(F.col("chunk") * UNFOLD, F.least((F.col("chunk") + 1) * UNFOLD, "slots") - 1)))
    # Whole blocks of the first reading come first, then those of the second; what is left at the end stays last.
    once, full = F.floor(F.col("source_size") / block_words), F.floor(2 * F.col("source_size") / block_words)
    block = F.when(F.col("slot") < once, permuted("slot", once, F.xxhash64(F.lit(seed), "source_no"))) \
        .when(F.col("slot") < full, once + permuted(F.col("slot") - once, full - once, F.xxhash64(F.lit(seed + 1), "source_no"))) \
        .otherwise(F.col("slot"))
    position = permuted(F.col("earlier") + F.col("slot"), F.lit(n_slots), F.lit(seed + 2))
    return s.select("source_no", block.alias("block"),
                    F.least(F.lit(block_words), F.floor("target") - F.col("slot") * block_words).alias("slot_words"),
                    position.alias("position")) \
        .select("source_no", "block", "slot_words", F.floor(F.col("position") / shard_slots).alias("shard"),
                (F.col("position") % shard_slots).alias("place"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as rows of ``docs``: one for each reading that takes words of a document.

    ``text`` is the words taken, with the white space after them, and ``n_chars`` its length. A document
    that the mix leaves out is missing; one that it repeats comes twice.
    """
    keys = ["doc_id", "source", "text_hash"]
    safe = [fresh_name(docs.columns, f"_{k}") for k in keys]
    runs = fresh_name(docs.columns, "_runs")
    taken = mix(docs, **how).where("taken > 0").groupBy(*keys).agg(F.collect_list("runs").alias(runs)) \
        .select(*[F.col(k).alias(s) for k, s in zip(keys, safe)], runs)
    same = F.col("doc_id").eqNullSafe(F.col(safe[0])) & F.col("source").eqNullSafe(F.col(safe[1])) & (F.xxhash64("text") == F.col(safe[2]))
    d = docs.dropDuplicates(["doc_id", "source", "text"]).join(taken, same)
    # Each copy of a row has its own runs; each of its two readings becomes a row.
    d = d.withColumn(runs, F.explode(runs)).withColumn(runs, F.explode(F.array(
        F.filter(runs, lambda r: r["reading"] == 0), F.filter(runs, lambda r: r["reading"] == 1)))).where(F.size(runs) > 0)
    units = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    parts = F.transform(F.sort_array(F.transform(runs, lambda r: F.struct(r["first"], r["words"]))),
                        lambda r: F.array_join(F.slice(units, (r["first"] + 1).cast("int"), r["words"].cast("int")), ""))
    return d.withColumn("text", F.array_join(parts, "")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all documents takes."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", F.size("runs").alias("n_runs"))

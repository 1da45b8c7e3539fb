"""Toxicity by compression distance.

Two zstandard dictionaries are made, one from ordinary text and one from text that sets toxic documents
apart. A word that compresses much better with the toxic dictionary than with the ordinary one is a
sign of toxic text, and the signs of a document's different words add up. A rising curve, fitted on
labelled documents, turns that sum into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import in_parts
from tidemark.llm.texts import SPACE, table, words

# Words are short, and zstandard needs about ten bytes for any match. Four bytes for each byte of text make the length of a
# four-letter word measurable. The level is one that finds the longest match among words with the same beginning.
LEVEL = 15
# Distance that ordinary words reach by chance; only what is above it counts.
CHANCE = 0.35
# Labelled documents to learn from, words that both dictionaries share, and words of the ordinary one alone. The toxic one
# takes all words that pass, which the number of documents limits.
SAMPLE_DOCS = 20_000
SHARED_WORDS = 300
ORDINARY_WORDS = 250
# Characters of a word that a dictionary holds. Words match as far as they begin alike, so longer ones need no more.
LETTERS = 64
# Words whose distance one worker keeps.
KEPT_WORDS = 500_000
# Steps of the calibration curve.
STEPS = 50


class Distance:
    """Compression distance of a word: 1 - (length with the toxic dictionary) / (length with the ordinary one)."""

    def __init__(self, shared: list[str], toxic: list[str], ordinary: list[str]):
        import zstandard

        how = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=256, dict_size=32_768, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
        # The end of a dictionary is what short inputs reach first, so the words that differ stand there.
        self.toxic, self.ordinary = (self._compressor(shared + own, how) for own in (toxic[::-1] or ordinary, ordinary))
        self.known: dict[str, float] = {}

    def _compressor(self, known: list[str], how):
        import zstandard

        data = zstandard.ZstdCompressionDict(b"".join(map(self.widen, known)), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=how)
        return zstandard.ZstdCompressor(compression_params=how, dict_data=data)

    def widen(self, word: str) -> bytes:
        """Four bytes for each byte of the word and the space after it, which depend on all bytes before.

        So two words match as far as they begin alike, and not where they share a syllable.
        """
        return b"".join(x.to_bytes(4, "little") for x in accumulate(f"{word} ".encode(), lambda x, b: zlib.crc32(bytes((b,)), x), initial=0))[4:]

    def __call__(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            x = self.widen(word)
            self.known[word] = max(0.0, 1 - len(self.toxic.compress(x)) / len(self.ordinary.compress(x)))
        return self.known[word]


def add_distance(docs: DataFrame, dictionaries: dict) -> DataFrame:
    """``docs`` with ``distance``, from 0 to 1: it rises with the sum over the different words of ``text``; 0 for NULL and empty texts."""
    schema = docs.withColumn("distance", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(**dictionaries)
        for batch in in_parts(batches, "text"):
            split = pc.split_pattern_regex(pc.ascii_lower(batch["text"].fill_null("")), SPACE)
            each = split.flatten().dictionary_encode()
            of = np.array([max(0.0, distance(w) - CHANCE) if w else 0.0 for w in each.dictionary.to_pylist()])
            word, row = each.indices.to_numpy(), np.repeat(np.arange(batch.num_rows), np.diff(split.offsets.to_numpy()))
            sign = of[word] > 0
            once = np.unique(row[sign] * len(of) + word[sign])
            total = np.bincount(once // len(of), of[once % len(of)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 - np.exp(-total))], [*batch.schema.names, "distance"])

    return docs.mapInArrow(run, schema)


def _lower_words(text: str) -> Column:
    return words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _copy_mark(text: str) -> Column:
    """The least hash of a text's runs of five words: near copies mostly share it, other texts hardly ever."""
    def least(found: Column) -> Column:
        return F.array_min(F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(found, i, 5))))

    return F.transform(F.array(_lower_words(text)), least)[0]  # the words are found once, not for each run


def fit(docs: DataFrame, labels: DataFrame, least_docs: int = 7, least_z: float = 5.0, least_share: float = 0.5) -> dict:
    """Learn from ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    It takes at most SAMPLE_DOCS labelled rows, chosen by hash of their id. A word goes into the toxic dictionary if toxic
    documents hold it ``least_z`` standard deviations more often than chance, at least ``least_docs`` do, and they are
    ``least_share`` of all documents that hold it. The share keeps out the everyday words of a language that has
    somewhat more toxic documents than others: those are far from chance only because they are frequent.
    Near copies of a document count once, or else every word of a text that was copied often would look telling.
    Words count by their first LETTERS characters. Without toxic labels every document gets the same low score.
    """
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    each = F.array_distinct(_lower_words("text"))
    known = docs.join(F.broadcast(sample), "doc_id").groupBy(_copy_mark("text")).agg(F.min(F.struct("doc_id", "toxic", "text")).alias("one")) \
        .select("one.toxic", "one.text").checkpoint()
    n_toxic, n = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    share = min(max(n_toxic / max(n, 1), 1e-9), 1 - 1e-9)
    counts = known.select("toxic", F.explode(each).alias("word")).withColumn("word", F.substring("word", 1, LETTERS)) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("n") >= least_docs)
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = (F.col("toxic") >= least_docs) & (z >= least_z) & (F.col("toxic") >= least_share * F.col("n"))
    counts = counts.select("word", "n", z.alias("z"), telling.alias("telling")).checkpoint()
    toxic = [r.word for r in counts.where("telling").orderBy(F.desc("z"), "word").collect()]
    common = [r.word for r in counts.where("not telling").orderBy(F.desc("n"), "word").limit(SHARED_WORDS + ORDINARY_WORDS).collect()]
    model = {"dictionaries": {"shared": common[:SHARED_WORDS], "toxic": toxic, "ordinary": common[SHARED_WORDS:] or common}}
    seen = add_distance(known, model["dictionaries"]).groupBy(F.round(F.col("distance") * STEPS).alias("step")) \
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    return model | {"curve": _calibrate({int(r.step): (r.toxic, r.n) for r in seen})}


def _calibrate(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Probability for each step of distance from (toxic, all) documents per step: the best rising curve.

    Neighbouring steps are pooled until their shares rise (isotonic regression). A curve with a slope of its own would be
    flattened by wrong labels, which are as frequent at any distance.
    """
    pools: list[list[float]] = []
    for step in range(STEPS + 1):
        toxic, n = counts.get(step, (0, 0))
        pools.append([toxic, n, 1])
        while len(pools) > 1 and (not pools[-2][1] or not pools[-1][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return [(toxic + 0.1) / (n + 1) for toxic, n, steps in pools for _ in range(int(steps))]


def probability(model: dict) -> Column:
    """Calibrated probability; documents of one step keep the order of their distances."""
    of_step = F.element_at(F.array(*[F.lit(float(p)) for p in model["curve"]]), F.round(F.col("distance") * STEPS).cast("int") + 1)
    return 0.999 * of_step + 0.001 * F.col("distance")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that scores are measured on and nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Each row of ``docs`` with ``toxicity``, a probability, and ``toxic``, 1 if that is at least ``least``.

    Scores come from ``text`` alone; NULL and empty texts get the lowest one. It learns from the labels
    outside ``held_out``. Repeated rows each get their score; an empty table gives an empty one.
    """
    model = fit(docs.select("doc_id", "text"), labels.where(~held_out()))
    return add_distance(docs.select("doc_id", "text"), model["dictionaries"]).select(
        "doc_id", "text", probability(model).alias("toxicity")).withColumn("toxic", (F.col("toxicity") >= least).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under ``least``."""
    model = fit(docs.select("doc_id", "text"), labels.where(~held_out()))
    own = docs.select(*[F.col(c).alias(f"c{i}") if c != "text" else F.col(c) for i, c in enumerate(docs.columns)])
    kept = add_distance(own, model["dictionaries"]).where(probability(model) < least).drop("distance")
    return kept.toDF(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").alias("predicted"))

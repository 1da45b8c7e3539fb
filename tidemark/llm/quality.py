"""Quality rules as weak supervision, with DataFrame functions only.

Each rule votes good, bad or abstains on a document. No rule is trusted as such: an
expectation-maximisation over the votes of all documents that pass two plain limits estimates how often
each rule is right on good and on bad documents, and a document is kept by its posterior probability of being good. The
model is that of Dawid and Skene (1979) with two classes. It runs on the table of distinct vote
patterns, at most 3 to the power of the number of rules, so its cost doesn't depend on the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import table, words

# Characters that count as symbols: mark-up remains and decoration rather than prose.
SYMBOLS = "#*$%&|<>"

# Rule: (measure, good if at most, bad if above); between the two the rule abstains.
RULES = {
    "marks": ("(n_symbols + n_exclamations) / n_words", 0.05, 0.3),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "word_length": ("abs(word_chars / n_words - 6)", 2.5, 5.0),
}


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules use. A NULL text counts as empty.

    ``n_repeat_words`` counts the words that lie in a window of three words found more than once in the
    text. Window hashes are sorted with their position in the low bits, so equal windows are
    neighbours; the work stays inside the row, in n log n.
    """
    text = F.coalesce("text", F.lit(""))
    d = docs.select("doc_id", text.alias("text"), words(text).alias("w"))
    d = d.select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        _count_of("text", SYMBOLS).alias("n_symbols"),
        _count_of("text", "!").alias("n_exclamations"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.expr("transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2)))").alias("h"),
        F.expr("cast(ceil(log2(size(w) + 1)) as int)").alias("bits"))
    d = d.withColumn("s", F.expr("""sort_array(transform(slice(h, 1, greatest(size(h) - 2, 0)),
        (x, i) -> shiftleft(shiftright(x, bits), bits) + i))"""))
    at = "cast({} - shiftleft(shiftright({}, bits), bits) as int)"
    here, before, after = (at.format(x, x) for x in ("x", "get(s, i - 1)", "get(s, i + 1)"))
    d = d.withColumn("p", F.expr(f"""sort_array(transform(filter(s, (x, i) ->
        (i > 0 and shiftright(x, bits) = shiftright(get(s, i - 1), bits) and get(h, {here}) = get(h, {before}))
        or (i + 1 < size(s) and shiftright(x, bits) = shiftright(get(s, i + 1), bits)
            and get(h, {here}) = get(h, {after}))), x -> {here}))"""))
    return d.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(p, named_struct('n', 0L, 'upto', 0L), (a, x) -> named_struct(
            'n', a.n + x + 3 - greatest(a.upto, cast(x as bigint)), 'upto', x + 3L), a -> a.n)""").alias("n_repeat_words"))


def _count_of(column: str, characters: str) -> Column:
    return (F.length(column) - F.length(F.translate(column, characters, ""))).cast("long")


def votes(measured: DataFrame) -> DataFrame:
    """One column per rule: 1 good, 0 bad, NULL abstains. Documents without words get no votes."""
    for name, (measure, good, bad) in RULES.items():
        x = F.when(F.col("n_words") > 0, F.expr(measure))
        measured = measured.withColumn(f"vote_{name}", F.when(x <= good, 1).when(x > bad, 0))
    return measured


def estimate(voted: DataFrame, rounds: int = 25, good_share: float = 0.8, passes: tuple = (0.999, 0.8),
             belief: float = 0.001) -> dict:
    """Estimate the share of good documents and each rule's accuracy on good and bad ones.

    Returns ``{"good": share, rule: (P(votes good | good), P(votes good | bad))}``. It starts from
    ``good_share`` and ``passes``: a bad document has one or two defects, so it still passes most rules.
    That start also counts as ``belief`` times the corpus in observations, which keeps the two classes
    from turning into, say, two styles of good text. Each round is one aggregation over the patterns.
    """
    names = [f"vote_{r}" for r in RULES]
    patterns = voted.groupBy(*names).agg(F.count("*").alias("docs")).coalesce(1).checkpoint()
    model = {"good": good_share} | {r: passes for r in RULES}
    for _ in range(rounds):
        p = patterns.withColumn("p", posterior(model))
        good, bad = F.col("docs") * F.col("p"), F.col("docs") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum(bad).alias("bad")]
        for r in RULES:
            v = F.col(f"vote_{r}")
            sums += [F.sum(F.when(v.isNotNull(), good)).alias(f"good_{r}"), F.sum(F.when(v == 1, good)).alias(f"yes_good_{r}"),
                     F.sum(F.when(v.isNotNull(), bad)).alias(f"bad_{r}"), F.sum(F.when(v == 1, bad)).alias(f"yes_bad_{r}")]
        s = {k: v or 0.0 for k, v in p.agg(*sums).first().asDict().items()}
        held = belief * (s["good"] + s["bad"]) + 1
        new = {"good": (s["good"] + held * good_share) / (s["good"] + s["bad"] + held)}
        for r in RULES:
            new[r] = tuple((s[f"yes_{c}_{r}"] + held * start) / (s[f"{c}_{r}"] + held)
                           for c, start in zip(("good", "bad"), passes))
        moved = max(abs(a - b) for k in RULES for a, b in zip(new[k], model[k]))
        model = new
        if moved < 1e-4:
            break
    return model


def posterior(model: dict) -> Column:
    """Probability that a document with these votes is good."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for r in RULES:
        g, b = model[r]
        odds += F.coalesce(F.when(F.col(f"vote_{r}") == 1, math.log(g / b))
                           .when(F.col(f"vote_{r}") == 0, math.log((1 - g) / (1 - b))), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``base_failed``: under 50 words, or over half of the words repeated. ``kept``: not failed, and
    ``p_good`` at least ``least``. NULL and empty texts fail; repeated rows each get their row; an empty
    table gives an empty one. The measures go to the checkpoint folder, so the texts are read once.
    """
    voted = votes(measures(docs)).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.withColumn("p_good", posterior(estimate(voted.where(~failed)))).withColumn("base_failed", failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("p_good") >= least)).alias("kept"), "p_good")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality judgement of every document."""
    return judge_quality(table(spark, data_dir, "documents"))

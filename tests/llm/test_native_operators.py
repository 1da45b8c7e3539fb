"""Line dedup, quality rules and mixing against plain Python versions."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, mixing, quality

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "a b", "a b a b a b", "same line\nsame line\n\nsame line", "x " * 3000, "é ü   tail", "# $ | <b>"]


def prose(n, seed=0):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(n))


def test_measures_match_plain_counts(texts):
    rows = ODD + [prose(n, n) + "\n" + prose(30, 1) for n in (40, 200, 900)] + ["one two three four " * 20]
    got = {r.doc_id: r for r in quality.measures(texts(rows)).collect()}
    for i, text in enumerate(rows):
        text = text or ""
        w = WORD.findall(text)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        count = collections.Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), sum(text.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(repeated))


def test_quality_keeps_prose_and_drops_decorated_text(texts):
    rows = [prose(80, n) for n in range(60)] + [prose(80, n).replace(" ", "$$$ ") for n in range(8)] + ODD
    judged = {r.doc_id: r for r in quality.judge_quality(texts(rows)).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i].kept for i in range(60)) and not any(judged[i].kept for i in range(60, 68))
    assert judged[68].base_failed and not judged[68].kept
    assert quality.judge_quality(texts([])).count() == 0


def test_site_lines_go_only_where_they_are_frequent(spark):
    rows = [(i, "a" if i < 40 else "b", ["menu", f"own {i}", " "] if i != 3 else None) for i in range(50)] + [(99, None, ["menu"])]
    pages = spark.createDataFrame(rows, "_site long, site string, lines array<string>")
    got = {r._site: r.lines for r in line_dedup.drop_site_lines(pages, "lines", "site", ratio=0.5, least_pages=20).collect()}
    assert got[0] == ["own 0", " "] and got[3] is None
    assert got[45] == ["menu", "own 45", " "]  # ten pages are too few
    assert got[99] == ["menu"]


def test_small_sites_lose_their_repeated_lines(spark):
    rows = [(0, "a", ["menu", "one"]), (1, "a", ["menu", "two"]), (2, "b", ["menu", "copied"]), (3, "b", ["menu", "copied"]),
            (4, "b", ["menu", "own"]), (5, "c", ["menu", "alone"]), (6, "d", ["menu", "copied"]), (7, "d", ["menu", "copied"])]
    pages = spark.createDataFrame(rows, "id long, site string, lines array<string>")
    got = {r.id: r.lines for r in line_dedup.drop_site_lines(pages, "lines", "site").collect()}
    assert got == {0: ["one"], 1: ["two"], 2: ["copied"], 3: ["copied"], 4: ["own"], 5: ["menu", "alone"], 6: ["menu", "copied"], 7: ["menu", "copied"]}


def test_html_lines(spark):
    html = "<html><style>p{}</style><p class=x>One <b>two</b></p><!-- no --><script>var t='</p>'</script>three\nfour"
    got = spark.createDataFrame([(html,), (None,)], "h string").select(line_dedup.html_lines(F.col("h")).alias("x")).collect()
    assert [r.x for r in got] == [["One two", "three", "four"], []]


def test_words_inside_sentences_stay(spark):
    # Made-up pages of one site that all stress the same word.
    pages = [(i, "site", f"<p>You must <b>not</b><!-- > --> drink water number {i} &amp; &lt;go&gt;</p><div>Imprint<br/>Home</div>") for i in range(5)]
    df = spark.createDataFrame(pages, "page_id long, host string, html string").withColumn("lines", line_dedup.html_lines(F.col("html")))
    got = {r.page_id: r.lines for r in line_dedup.drop_site_lines(df, "lines", "host").collect()}
    assert got == {i: [f"You must not drink water number {i} & <go>"] for i in range(5)}


def test_line_dedup_equals_a_plain_count(spark):
    draw = random.Random(8)
    lines = ["", " home ", "home", "imprint", "terms", *(f"text {i}" for i in range(60))]
    pages = [(i, draw.choice(["a", "b", "c", None]), draw.choices(lines, [8, 4, 4, 3, 2] + [1] * 60, k=draw.randint(0, 9)), "x") for i in range(80)]
    pages += [(100 + i, p[1], p[2], "copy") for i, p in enumerate(pages[:10])] + [(200, "a", None, "null")]
    df = spark.createDataFrame(pages, "page_id long, host string, lines array<string>, _site string")
    got = {r.page_id: r.lines for r in line_dedup.drop_site_lines(df, "lines", "host", ratio=0.1).collect()}
    different = {(host, tuple(dict.fromkeys(x.strip() for x in text if x.strip()))) for _, host, text, _ in pages if text is not None}

    def common(line, host):
        on = sum(line in text for site, text in different if site == host)
        return host is not None and line and on >= 2 and on > 0.1 * sum(site == host for site, _ in different)

    assert got == {i: text and [x for x in text if not common(x.strip(), host)] for i, host, text, _ in pages}


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_is_one(spark, size):
    got = [r.p for r in spark.range(size).select(mixing.permuted("id", F.lit(size), F.lit(5)).alias("p")).collect()]
    assert sorted(got) == list(range(size))


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while True:
        rate = left / max(1e-9, sum(weight[s] for s in free))
        over = [s for s in free if rate * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: rate * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            free.remove(s)


def test_mix_meets_targets_and_repeats_itself(texts):
    rows = [prose(n % 90 + 1, n) for n in range(120)] + ODD + ["copy of a text"] * 3
    docs = texts(rows, lambda i: None if i % 11 == 0 else "abcde"[i * i % 5])
    how = {"block_words": 16, "shard_slots": 8}
    got = mixing.mix(docs, **how).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = plain_targets(sizes)
    for s in sizes:
        assert abs(next(r.target for r in got if r.source == s) - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 1
    again = mixing.mix(docs.repartition(7), **how).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in again}
    places = [(x.shard, x.place) for r in got for x in r.runs]
    assert max(p for _, p in places) < 8 and max(s for s, _ in places) > 1
    mixed = mixing.mixed_documents(docs, **how)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(texts([])).count() == 0

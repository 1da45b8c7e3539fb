"""Finds secrets in text: known token formats, and values that would be hard to guess.

A value that stands where a credential is expected counts as a secret if it would take many guesses. The
number of guesses is that of the cheapest way to split the value into parts an attacker tries first:
common words, dates, repeats, keyboard walks, and brute force for the rest.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.texts import table

# Words that passwords are commonly made of, most frequent first.
COMMON_WORDS = """password admin welcome login letmein secret dragon monkey football baseball master shadow sunshine
princess superman batman michael jordan hunter trustno charlie thomas jessica flower summer winter spring autumn hello
freedom whatever computer internet server root user test guest default changeme example sample token love qwerty pass
the and for you that with this from have not are""".split()
# Rows of a keyboard; a walk follows one of them in either direction.
KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
# Digits that can replace letters in a word.
LEET = str.maketrans("0134578@$", "oleastbas")
DATE = re.compile(r"(?:(?:19|20)\d\d)(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d", re.A)

def _either_case(pattern: str) -> str:
    """``pattern`` with each ASCII letter in either case."""
    return re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", pattern)


ASSIGN = re.compile(_either_case("(password|passwd|secret|token|api_?key)") + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
# More places where a credential is expected; its value is judged by guesses.
CONTEXT = re.compile(_either_case("(?:pass(?:word|phrase|code|wd)?|pwd|secret|token|credentials?|auth|bearer|api[_-]?key|private[_-]?key|access[_-]?key)")
                     + r"""["']?\x20*(?:[:=]|=>)\x20*["']?([^\s"'<>,;]{6,})""")
KINDS = ["assign", "access", "hex", "guess"]
# log10 of the guesses that make a value a secret: those for eight random characters.
LEAST_LOG10 = 8.0


def _parts(value: str) -> Iterator[tuple[int, int, float]]:
    """Parts (start, end, log10 of the guesses) that are cheaper to guess than by brute force."""
    low = value.lower()
    plain = low.translate(LEET)
    for rank, word in enumerate(COMMON_WORDS):
        at = plain.find(word)
        while at >= 0:
            end = at + len(word)
            variants = (1 if value[at:end] == low[at:end] else 2) * (1 if low[at:end] == word else 2)
            yield at, end, math.log10((rank + 2) * variants)
            at = plain.find(word, at + 1)
    for m in DATE.finditer(value):
        yield m.start(), m.end(), math.log10(120 * (1 if len(m[0]) == 4 else 366))
    for m in re.finditer(r"(.{1,8}?)\1+", value, re.S):
        yield m.start(), m.end(), len(m[1]) + math.log10(len(m[0]) // len(m[1]))
    for keys in (*KEYBOARD, *(k[::-1] for k in KEYBOARD)):
        at = 0
        while at < len(low) - 2:
            end = at + 1
            while end < len(low) and low[end - 1: end + 1] in keys:
                end += 1
            if end - at >= 3:
                yield at, end, math.log10(2 * len(KEYBOARD) * len(keys) * (end - at))
            at = end


@lru_cache(100_000)
def guesses_log10(value: str) -> float:
    """log10 of the guesses for ``value``: the least over all ways to split it into parts.

    One character by brute force costs a factor of ten. An attacker must also guess the split, so each
    further part costs a factor of two.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _parts(value):
        ending.setdefault(end, []).append((start, cost))
    least = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        least[end] = min([least[end - 1] + 1, *(least[a] + cost + math.log10(2) * (a > 0) for a, cost in ending.get(end, ()))])
    return least[-1]


def find_secrets(text: str, least_log10: float = LEAST_LOG10) -> list[tuple[int, int, str]]:
    """Secrets as (start, end, kind) in code points, by start and then by kind in the order of KINDS.

    ``guess`` marks the value itself, found in a credential's place and needing 10 ** ``least_log10`` guesses.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(*m.span(1), "guess") for m in CONTEXT.finditer(text) if guesses_log10(m[1]) >= least_log10]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def scan_secrets(docs: DataFrame, least_log10: float = LEAST_LOG10) -> DataFrame:
    """Secrets in ``text`` for each row of ``docs``.

    Returns doc_id, the counts n_assign, n_access, n_hex and n_guess, base_sha256 (of the spans of the
    three fixed formats) and spans, all of them as ``kind:start:end`` joined by commas. NULL and empty texts have none;
    repeated rows each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "", least_log10) for t in batch["text"]]
            show = [[f"{k}:{a}:{b}" for a, b, k in x] for x in found]
            base = [hashlib.sha256(",".join(s for s in x if not s.startswith("guess")).encode()).hexdigest() for x in show]
            counts = [pa.array([sum(s.startswith(k) for s in x) for x in show], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *counts, pa.array(base, pa.string()), pa.array([",".join(x) for x in show], pa.string())],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(table(spark, data_dir, "documents"))

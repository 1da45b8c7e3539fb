"""Conversation repair against a search of all edits, and its repaired turns against the audit."""

import hashlib
import random
import re

from tidemark.llm import conversations as conv

INITIALS = {conv.SYSTEM: "s", conv.USER: "u", conv.ASSISTANT: "a", conv.OTHER: "x"}
SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns, most_inserts=3):
    """Every audit with few inserts that gives a sound conversation, with its cost."""
    def walk(i, roles, audit, cost, inserts):
        if i == len(turns) and SOUND.fullmatch(roles):
            yield cost, audit
        if inserts < most_inserts:
            for role in "ua":
                yield from walk(i, roles + role, audit + "I", cost + 2, inserts + 1)
        if i < len(turns):
            speaker, fault = divmod(turns[i], 4)
            yield from walk(i + 1, roles, audit + "D", cost + 3, inserts)
            if fault not in (conv.BLANK, conv.DUPLICATE):
                extra = fault == conv.TRUNCATED
                yield from walk(i + 1, roles + INITIALS[speaker], audit + "K", cost + extra, inserts)
                for role in "ua":
                    yield from walk(i + 1, roles + role, audit + "R", cost + 2 + extra, inserts)
    return min(walk(0, "", "", 0, 0))


def test_edits_equal_a_search_of_all():
    draw = random.Random(4)
    made = [bytes(draw.choices(range(16), [9, 2, 2, 2] * 4, k=draw.randint(0, 4))) for _ in range(200)]
    for turns in made:
        assert conv.cheapest_edits(turns) == all_repairs(turns), list(turns)


def test_long_conversation():
    pair = bytes([4 * conv.USER, 4 * conv.ASSISTANT])
    assert conv.cheapest_edits(pair * 20_000) == (0, "K" * 40_000)
    assert conv.cheapest_edits(pair * 5000 + bytes([4 * conv.SYSTEM]) + pair * 5000) == (3, "K" * 10_000 + "D" + "K" * 10_000)


# Made-up turns: (conversation, turn, role, text).
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!\n "),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "Two"),
    (3, 2, "user", "\t"), (4, None, "assistant", "First."), (4, 0, "user", "Second."), (4, 3, None, "Third."), (5, 1, "user", None),
    (None, 0, "user", "Nobody?"), (None, 1, "assistant", "Nobody."),
]
WANT = {
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hello!\n "),
    2: (3, 0, 1, 1, 1, 4, "KDK", "user:One.\nassistant:Two"),
    3: (0, 1, 0, 0, 0, 3, "D", ""),
    4: (2, 0, 0, 0, 1, 4, "IKKR", "user:\nassistant:First.\nuser:Second.\nassistant:Third."),
    5: (0, 1, 0, 0, 0, 3, "D", ""),
    6: (0, 0, 0, 0, 0, 0, "", ""),
    None: (0, 0, 0, 0, 0, 0, "KK", "user:Nobody?\nassistant:Nobody."),
}


def test_report(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, digest string").repartition(3)
    every = spark.createDataFrame([(i,) for i in WANT for _ in range(2)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conv.repair_report(turns, every).collect()}
    assert got == {i: (*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest()) for i, w in WANT.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conv.audit_conversations(turns).count() == conv.repair_report(turns, turns).count() == 0

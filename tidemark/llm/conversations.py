"""Repairs conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A sound conversation has at most one system turn, then one or more pairs of a user's and an assistant's turn. The
cheapest edits to get there are a shortest path through a lattice: its nodes are the turns read so far and the
speaker expected next. A bidirectional Dijkstra search walks it from both ends, so faults at one end don't spread
the search over the whole conversation.

Edits and their costs: Keep 0, Rerole to user or assistant 2, Delete 3, Insert an empty turn 2. Blank and duplicate
turns have to be deleted; a truncated turn that stays adds 1. The audit is the edits' initials in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
# Where the conversation stands: no turn yet, or after a system, user or assistant turn. It may end at START or AFTER_ASSISTANT.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The state after the next user or assistant turn, and which turn that is.
NEXT = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
SPEAKER = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string"


def kept_state(state: int, speaker: int) -> int | None:
    """The state after a turn that stays as it is, or None if it may not stand there."""
    if speaker == SYSTEM:
        return AFTER_SYSTEM if state == START else None
    wanted = {AFTER_USER: USER, AFTER_ASSISTANT: ASSISTANT}[NEXT[state]]
    return NEXT[state] if speaker == wanted else None


def edits(turn: int) -> list[tuple[int, int, int, str]]:
    """Edits of a turn (4 x speaker + fault) as (state before, state after, cost, initial)."""
    speaker, fault = divmod(turn, 4)
    out = []
    for state in NEXT:
        out.append((state, state, 3, "D"))
        if fault not in (BLANK, DUPLICATE):
            extra = int(fault == TRUNCATED)
            if (kept := kept_state(state, speaker)) is not None:
                out.append((state, kept, extra, "K"))
            out.append((state, NEXT[state], 2 + extra, "R"))
    return out


INSERTS = [(state, after, 2, "I") for state, after in NEXT.items()]
EDITS = [edits(turn) for turn in range(16)]


def steps(turns: bytes, node: int, forward: bool) -> Iterator[tuple[int, int, str]]:
    """Neighbours of a lattice node (4 x turns read + state) with the cost and initial of the edit between them."""
    read, state = divmod(node, 4)
    for before, after, cost, initial in INSERTS:
        if (before if forward else after) == state:
            yield 4 * read + (after if forward else before), cost, initial
    if forward and read < len(turns):
        for before, after, cost, initial in EDITS[turns[read]]:
            if before == state:
                yield 4 * read + 4 + after, cost, initial
    if not forward and read:
        for before, after, cost, initial in EDITS[turns[read - 1]]:
            if after == state:
                yield 4 * read - 4 + before, cost, initial


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost to repair the turns, each 4 x speaker + fault, and the ASCII-least audit of that cost."""
    ends = [4 * len(turns) + START, 4 * len(turns) + AFTER_ASSISTANT]
    seen, done = ({START: 0}, dict.fromkeys(ends, 0)), ({}, {})
    heaps, best = ([(0, START)], [(0, end) for end in ends]), float("inf")
    # Once the two fronts together cost more than the best crossing, every crossing of that cost has been met.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        if node in seen[1 - side]:
            best = min(best, cost + seen[1 - side][node])
        for other, more, _ in steps(turns, node, side == 0):
            if cost + more < seen[side].get(other, float("inf")):
                seen[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))
                if other in seen[1 - side]:
                    best = min(best, cost + more + seen[1 - side][other])
    there, back = done[0], dict.fromkeys(ends, 0) | done[1]
    # Nodes of the forward side from which a crossing of the best cost is reached.
    open_nodes = [node for node, cost in there.items() if cost + back.get(node, float("inf")) == best
                  or any(cost + more + back.get(other, float("inf")) == best for other, more, _ in steps(turns, node, True))]
    on_path = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for other, more, _ in steps(turns, node, False):
            if other not in on_path and there.get(other, float("inf")) + more == there[node]:
                on_path.add(other)
                open_nodes.append(other)
    # Each initial leads to one node, so taking the least one at every step gives the least audit.
    node, cost, audit = START, 0, []
    while cost < best or node not in ends:
        initial, more, node = min((initial, more, other) for other, more, initial in steps(turns, node, True)
                                  if other in on_path and there[other] == cost + more or cost + more + back.get(other, float("inf")) == best)
        cost += more
        audit.append(initial)
    return int(best), "".join(audit)


def in_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns with a digest of role and text, and their order within a conversation: by turn (NULL first), role, then text."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))) \
        .withColumn("head", F.substring("text", 1, 64))
    return rows, [F.asc_nulls_first("turn"), F.col("role"), F.col("head"), F.col("digest")]


def each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.Table]]:
    """Conversations one by one, from rows that lie together."""
    held, current = [], None
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            if held and ids[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = ids[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, ``gaps`` (turn numbers missing between the least and
    the greatest), the numbers of blank, duplicate (role and text seen earlier) and truncated turns, each turn counted
    for its first fault, ``illegal`` (neighbours who may not follow each other), and the edits' cost and audit. A NULL
    role or text counts as one space, NULL turns come first, and turns that tie go by role and text. Conversations of
    any length are repaired whole, a task holds a few bytes of each turn and none of the text. An empty table gives
    no rows, and other columns are ignored.
    """
    rows, order = in_order(turns)
    trimmed = F.rtrim("text", F.lit(SPACE))
    first = F.substring("role", 1, 1)
    speaker = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(OTHER)
    # The text goes no further than the first step: what is left of it are its fault, its digest and its first letters.
    small = rows.select("conv_id", "turn", "role", "head", "digest", F.substring(trimmed, -1, 1).alias("last"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(F.col("last").isin(".", "!", "?"), NO_FAULT).otherwise(TRUNCATED))
    copies = small.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))))
    coded = copies.select("conv_id", "turn", "role", "head", "digest", (speaker * 4 + fault).cast("tinyint").alias("code"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, table in each_conversation(batches):
            codes = table["code"].to_numpy().astype(np.uint8)
            numbers = table["turn"].drop_null().to_numpy()
            gaps = int(numbers[-1] - numbers[0]) + 1 - len(np.unique(numbers)) if len(numbers) else 0
            who, faults = codes // 4, np.bincount(codes % 4, minlength=4).tolist()
            legal = np.isin(who[:-1] * 4 + who[1:], (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
            cost, audit = cheapest_edits(codes.tobytes())
            values = [conversation, gaps, *faults[1:], int((~legal).sum()), cost, audit]
            yield pa.RecordBatch.from_pydict({c.split()[0]: [v] for c, v in zip(AUDITS.split(", "), values)}, schema=arrow_schema(AUDITS))

    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", "turn", "code").mapInArrow(run, AUDITS)


def arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, columns.split(", "))])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its audit: conv_id, position (from 0), role and text.

    ``audits`` comes from ``audit_conversations`` for the same turns. A conversation's rows lie together and in order.
    The audit travels ahead of the turns, which pass through one by one, so a long conversation's text is never held.
    """
    rows, order = in_order(turns)
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                          F.lit(None).cast("binary").alias("digest"), F.lit("").alias("head"), "audit")
    both = plans.unionByName(rows.withColumn("audit", F.lit(None).cast("string")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            out = []

            def inserts() -> None:
                nonlocal at, state, position
                while at < len(audit) and audit[at] == "I":
                    at, state = at + 1, NEXT[state]
                    out.append((conversation, position, SPEAKER[state], ""))
                    position += 1

            for conversation, plan, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if plan is not None:
                    audit, at, state, position = plan, 0, START, 0
                    inserts()
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = AFTER_SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
                    out.append((conversation, position, role if edit == "K" else SPEAKER[state], text))
                    position += 1
                inserts()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 4, arrow_schema(TURNS))], schema=arrow_schema(TURNS))

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(run, TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every row of ``conversations`` (conv_id), with a digest of its repaired turns.

    ``repaired_sha256`` is that of the lines ``role:text``, joined by newlines. A conversation without turns has zeros,
    an empty audit and the digest of an empty text.
    """
    audits = audit_conversations(turns).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema("conv_id long, repaired_sha256 string")
        current, digest = None, None
        for batch in batches:
            ended = []
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest:
                        ended.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update((("\n" if position else "") + f"{role}:{text}").encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ended) if ended else [[]] * 2, schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)

    digests = repaired_turns(turns, audits).mapInArrow(run, "conv_id long, repaired_sha256 string").alias("d")
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().alias("c")
    joined = every.join(audits.alias("a"), F.expr("c.conv_id <=> a.conv_id"), "left").join(digests, F.expr("c.conv_id <=> d.conv_id"), "left")
    counts = [F.coalesce(f"a.{c}", F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("c.conv_id", *counts, F.coalesce("a.audit", F.lit("")).alias("audit"),
                         F.coalesce("d.repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

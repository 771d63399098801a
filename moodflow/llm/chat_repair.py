"""Repair conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn.  Turns can be kept (free), given
another role (2) or deleted (3), and empty turns can be inserted (2).  Blank and
repeated turns have to go; a turn whose text breaks off costs 1 more if it stays.

The edits of a conversation are the cheapest way through a lattice: one step for
every turn, with the role expected next as its state.  It is searched from both
ends at once.  The two searches stop when no cheaper way can be found and every
equally cheap crossing between them is known; of all cheapest ways, the one whose
audit (the first letters of its edits) comes first in ASCII order is taken.

Turns stream through the tasks in order.  The search sees one letter for each
turn and works on blocks of a long conversation, so no conversation is ever held
in memory with its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched, groupby, pairwise
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodflow.llm.line_dedup import WHITE_SPACE

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
TURNS_PER_BLOCK = 10_000


def expected(state: int) -> int:
    """The state after a user or assistant turn that fits here."""
    return ASSISTANT if state == USER else USER


def after(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; none if it does not fit."""
    if initial == "s" and state == START:
        return SYSTEM
    return expected(state) if initial == NAMES[expected(state)][0] else None


def steps(initial: str, fault: str | None) -> list[tuple[int, str, int, int]]:
    """All ``(state, edit, next state, cost)`` that deal with one turn, in the order of their letters."""
    found = [(state, DELETE, state, COSTS[DELETE]) for state in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        found += [(state, KEEP, after(state, initial), COSTS[KEEP] + extra)
                  for state in range(4) if after(state, initial) is not None]
        found += [(state, REROLE, expected(state), COSTS[REROLE] + extra) for state in range(4)]
    return found


class Lattice:
    """The ways through a block of turns; nodes are ``(turns dealt with, state)``.

    Only the last block may insert turns after its last turn: before it, they belong to the next block.
    """

    def __init__(self, turns: list[tuple[str, str | None]], last: bool):
        self.end, self.last = len(turns), last
        known: dict[tuple, tuple[list, list]] = {}
        for turn in set(turns):
            forward, backward = [[] for _ in range(4)], [[] for _ in range(4)]
            for state, edit, to, cost in steps(*turn):
                forward[state].append((edit, to, cost))
                backward[to].append((edit, state, cost))
            known[turn] = forward, backward
        self.turns = [known[turn] for turn in turns]

    def arcs(self, node: tuple[int, int], backward: bool = False) -> Iterator[tuple[str, tuple[int, int], int]]:
        at, state = node
        if at < self.end or self.last:
            if not backward:
                yield INSERT, (at, expected(state)), COSTS[INSERT]
            else:
                for other in range(4):
                    if expected(other) == state:
                        yield INSERT, (at, other), COSTS[INSERT]
        if not backward and at < self.end:
            for edit, to, cost in self.turns[at][0][state]:
                yield edit, (at + 1, to), cost
        elif backward and at > 0:
            for edit, to, cost in self.turns[at - 1][1][state]:
                yield edit, (at - 1, to), cost

    def cheapest(self, entry: int, exits: Iterable[int]) -> tuple[int, str] | None:
        """Cost and audit of the best way from state ``entry`` to one of ``exits``."""
        start = (0, entry)
        cost = [{start: 0}, {(self.end, state): 0 for state in exits}]
        heaps = [[(c, node) for node, c in side.items()] for side in cost]
        settled: list[set] = [set(), set()]
        best = min((cost[1][node] for node in cost[0] if node in cost[1]), default=inf)
        while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
            side = int(heaps[1][0][0] < heaps[0][0][0])
            so_far, node = heappop(heaps[side])
            if node in settled[side]:
                continue
            settled[side].add(node)
            for _, other, step in self.arcs(node, backward=side == 1):
                if so_far + step < cost[side].get(other, inf):
                    cost[side][other] = so_far + step
                    heappush(heaps[side], (so_far + step, other))
                    best = min(best, so_far + step + cost[1 - side].get(other, inf))
        return None if best == inf else (best, self._first_audit(start, best, cost, settled))

    def _first_audit(self, start, best, cost, settled) -> str:
        """The first audit in ASCII order, joined over all equally cheap crossings of the two searches."""
        left = {node: rest for node, rest in cost[1].items() if node in settled[1] or rest == 0}
        for so_far, node in sorted(((cost[0][node], node) for node in settled[0]), reverse=True):
            if any(left.get(to) == best - so_far - step for _, to, step in self.arcs(node)):
                left[node] = best - so_far
        audit, node = [], start
        while node[0] < self.end or left.get(node, 0) > 0:
            rest = left[node]
            edit, node = min((edit, to) for edit, to, step in self.arcs(node) if left.get(to) == rest - step)
            audit.append(edit)
        return "".join(audit)


def cheapest_edits(turns: Iterable[tuple[str, str | None]], block: int = TURNS_PER_BLOCK) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given the role initial and the fault of each turn.

    Ways through a block are found for every pair of states at its ends.  All end with a turn, so none of two audits
    of a block begins with the other, and the blocks can be joined from the last to the first by comparing one
    block's audits at a time.
    """
    blocks = [list(b) for b in batched(turns, block)] or [[]]
    rest = {state: (0, None) for state in COMPLETE}
    for number in range(len(blocks) - 1, -1, -1):
        last = number == len(blocks) - 1
        lattice = Lattice(blocks[number], last)
        found = {}
        for entry in range(4) if number else [START]:
            ways = []
            for exits in [COMPLETE] if last else [[state] for state in rest]:
                way = lattice.cheapest(entry, exits)
                if way:
                    cost, following = (0, None) if last else rest[exits[0]]
                    ways.append((way[0] + cost, way[1], following))
            if ways:
                cost, audit, following = min(ways, key=itemgetter(0, 1))
                found[entry] = cost, (audit, following)
        rest = found
    cost, chain = rest[START]
    audits = []
    while chain:
        audit, chain = chain
        audits.append(audit)
    return cost, "".join(audits)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with ``text_key`` (tells equal texts apart from others) and their first ``fault``, if any."""
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    keyed = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"),
                         (F.coalesce(trimmed, F.lit("")) == "").alias("blank"),
                         F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("ended"), "truncated"))
    return keyed.select("conv_id", "turn", "role", "text_key", fault.alias("fault"))


def in_order(rows: DataFrame, *first: Column | str) -> DataFrame:
    """Each conversation's rows next to each other, by turn (nulls first), then role and text key."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text_key")


def stream_conversations(rows: DataFrame, work, schema: T.StructType) -> DataFrame:
    """Run ``work(conv_id, rows)``, which yields rows of ``schema``, over conversations whose rows are in order."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        results = (out for conv_id, group in groupby(told, itemgetter(0)) for out in work(conv_id, group))
        for chunk in batched(results, 500):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*chunk), arrow)]
            yield pa.record_batch(columns, schema=arrow)
    return rows.mapInArrow(run, schema)


def _plan(conv_id, rows) -> Iterator[tuple]:
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = latest = None
    numbers, turns = 0, []
    for _, turn, role, _, fault in rows:
        if turn is not None and turn != latest:
            first = turn if first is None else first
            latest, numbers = turn, numbers + 1
        if fault:
            counts[fault] += 1
        turns.append((role[:1], fault))
    illegal = sum((a[0], b[0]) not in LEGAL_PAIRS for a, b in pairwise(turns))
    gaps = latest - first + 1 - numbers if numbers else 0
    yield conv_id, gaps, *counts.values(), illegal, *cheapest_edits(turns)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and best edits of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; the turns that are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``. ! ?`` at the end), each counted for
    its first fault; ``illegal`` neighbours by role; ``cost`` and ``audit`` of the edits.  Null roles and texts are
    empty; turns without a number come first; turns with the same number go by role, then text key.  Rows without a
    conversation form one of their own.  Other columns are ignored.  An empty table gives an empty result.
    """
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(name, T.LongType()) for name in longs],
                           T.StructField("audit", T.StringType())])
    return stream_conversations(in_order(with_faults(turns)), _plan, schema)


def _repair(conv_id, rows) -> Iterator[tuple]:
    """Apply the audit, which comes first, to the turns that follow it."""
    state, position = START, 0
    audit = next(rows)[-1]
    for edit in audit:
        role, text = None, ""
        if edit != INSERT:
            _, _, _, role, text, *_ = next(rows)
        if edit == DELETE:
            continue
        state = after(state, role[:1]) if edit == KEEP else expected(state)
        yield conv_id, position, role if edit == KEEP else NAMES[state], text, edit
        position += 1


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text, edit``, one row per turn, in order."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), F.md5(text.cast("binary")).alias("text_key"), F.lit(None).cast("string").alias("audit"))
    both = rows.unionByName(plans.select("conv_id", F.lit(0).alias("kind"), "audit"), allowMissingColumns=True)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("edit", T.StringType())])
    return stream_conversations(in_order(both, "kind"), _repair, schema)


def _digest(conv_id, rows) -> Iterator[tuple]:
    digest = sha256()
    for _, position, role, text, _ in rows:
        digest.update(f"{'\n' if position else ''}{role}:{text}".encode())
    yield conv_id, digest.hexdigest()


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plans of all conversations with the digest of what they repair: lines of ``role:text``."""
    plans = plan_repairs(turns)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    digests = stream_conversations(repaired_turns(turns, plans), _digest, schema).withColumnRenamed("conv_id", "id")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))

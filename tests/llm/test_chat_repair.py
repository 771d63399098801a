"""The cheapest repair of a conversation, compared with a search through all edits.  All turns here are made up."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from moodflow.llm.chat_repair import cheapest_edits, plan_repairs, repair_digests, repaired_turns


def plain_search(turns):
    """Try edits in the order of their cost until nothing as cheap is left."""
    best, heap = None, [(0, "", 0, "")]
    while heap:
        cost, audit, done, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        ways = [(2, "I", 0, role) for role in "ua"]
        if done < len(turns):
            initial, fault = turns[done]
            ways.append((3, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                ways += [(extra, "K", 1, initial or "?")] + [(2 + extra, "R", 1, role) for role in "ua"]
        for step, edit, rows, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + step, audit + edit, done + rows, roles + role))


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_edits_are_the_cheapest_and_first_in_order(block):
    rng = random.Random(block)
    for _ in range(400):
        turns = [(rng.choice(["s", "s", "u", "u", "a", "a", "x", ""]),
                  rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(7))]
        assert cheapest_edits(turns, block) == plain_search(turns), turns


def test_long_conversations_are_repaired_in_blocks():
    turns = [("u", None), ("a", None)] * 700 + [("u", "truncated")]
    assert cheapest_edits(turns, block=100) == cheapest_edits(turns) == (3, "K" * 1400 + "D")


SCHEMA = "conv_id long, turn int, role string, text string, edit string"


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, None, "system", "Be brief."), (1, 2, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", " \t\x0b"),
            (1, 6, "assistant", "Well, I"), (2, 0, None, None), (3, 0, "user", "x" * 100_000 + "?"), (None, 0, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    plans = plan_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 1, 1, 1, 2, 7, "KKDDK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "KI"),
                     None: (0, 0, 0, 0, 0, 2, "IK")}
    repaired = [tuple(r) for r in repaired_turns(turns, plans).where("conv_id = 1").orderBy("position").collect()]
    assert repaired == [(1, 0, "system", "Be brief.", "K"), (1, 1, "user", "Hi!", "K"), (1, 2, "assistant", "Well, I", "K")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(turns).collect()}
    assert digests[1] == sha256("system:Be brief.\nuser:Hi!\nassistant:Well, I".encode()).hexdigest()
    assert digests[2] == sha256(b"").hexdigest()
    assert digests[None] == sha256(b"user:\nassistant:Yes.").hexdigest()
    assert repair_digests(turns.limit(0)).count() == 0

"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from supplyspark.llm.repair import EditCosts, SharedEndings, judge_conversations, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """(cost, edits, repaired turns) by a search in the order of cost and edits; turns are (fault, role, text)."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(waiting)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, list(out)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        writable = [r for r in ("user", "assistant") if (state, r[0]) in NEXT]
        for role in writable:
            heapq.heappush(waiting, (cost + 5, edits + "I", at, NEXT[state, role[0]], (*out, (role, ""))))
        if at < len(turns):
            fault, role, text = turns[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, state, out))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if (state, role[:1]) in NEXT:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, NEXT[state, role[:1]], (*out, (role, text))))
                for new in writable:
                    heapq.heappush(waiting, (cost + 1 + extra, edits + "R", at + 1, NEXT[state, new[0]], (*out, (new, text))))


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append(("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated", role, text))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations():
    # Invented turns: few different texts, so that all faults are frequent.
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "So it is. ", "ümlaut…", " "]
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    return {c: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(0, 9))] for c in range(300)} | {
        900: [("user", f"Question {i}?") if i % 2 == 0 else ("assistant", "No end") for i in range(5000)]}


def test_repairs_are_the_cheapest_and_first_in_order(spark, conversations):
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit("an unrelated column"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    judged = judge_conversations(turns, ids)
    got = {r["conv_id"]: r for r in repair_digests(turns, judged).collect()}
    assert set(got) == set(conversations)
    repaired = {}
    for r in repaired_turns(turns, judged).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for c, told in conversations.items():
        found = faults(told)
        cost, edits, out = cheapest(found)
        row = got[c]
        assert (row["cost"], row["audit"]) == (cost, edits), (c, found)
        assert repaired.get(c, []) == out
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [sum(f == k for f, _, _ in found) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(told, told[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_turn_numbers_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "First?"), (1, 4, "assistant", "Last."), (1, 2, None, "Hm."), (1, 2, None, "Hm."),
            (2, None, "user", None), (None, 0, "user", "Nobody's."), (3, 7, "user", "Alone?")]
    got = {r["conv_id"]: r for r in judge_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["illegal"], got[1]["audit"]) == (1, 1, 3, "KDDK")
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["cost"]) == (0, 1, "D", 2)
    assert (got[3]["gaps"], got[3]["audit"]) == (0, "D")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_digests(none, judge_conversations(none)).count() == 0


def test_shared_endings_are_worked_out_once():
    automaton = SharedEndings(EditCosts())
    for signature in sorted(("suauaua", "uauaua", "xuaua", "Uaua", "aua"), key=lambda s: s[::-1]):
        automaton.plan(signature)
    assert automaton.nodes - 1 == len({s[i:] for s in ("suauaua", "uauaua", "xuaua", "Uaua", "aua") for i in range(len(s))})

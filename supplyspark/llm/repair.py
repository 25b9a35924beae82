"""Repair of conversations whose turns are lost, empty, repeated, cut off or ascribed to the wrong role.

A conversation's signature has one character per turn: who speaks, and whether
the turn must go or is cut off.  The cheapest repair depends on the signature
alone, and its rest from any turn on only on the signature's ending and on the
grammar's state there.  All distinct signatures therefore form one automaton that
shares endings (a DAWG built from the end): each node is an ending, and its cheapest
repairs, one per state of the grammar, are worked out once for all conversations that end so.

Signatures are sorted from their last character on, so a task builds its part of the
automaton along one path and forgets what no later signature can share.  Turns
stream by in order, one conversation after the other; no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.operators import look_up
from supplyspark.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}

# Grammar of a sound conversation, s?(ua)+ or nothing: 0 is its start, 1 follows the system, 2 a user, 3 an assistant.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
WRITTEN = ("user", "user", "assistant", "user")  # the role that an edit can put in each state
STATES = range(len(WRITTEN))
GOES = "x"  # signature of a turn that must be deleted


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit; `truncated` is added for a cut-off turn that stays."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass
class Findings:
    """What is wrong with one conversation, and its signature."""

    conv_id: int
    signature: str = ""
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0


def _with_turns(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """The rows of `heads` and `turns`, in the order in which tasks read them: a head, then its conversation's turns."""
    order = ["conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest"]
    both = heads.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(*order)


def _read(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        text.alias("text"), F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("digest"))


def find_faults(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of `conversations` or `turns`: its signature and how often each fault occurs."""
    last = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    told = _read(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    ordered = _with_turns(told, ids.union(told.select("conv_id")).distinct())
    kinds = {"conv_id": "long", "signature": "string"}
    schema = ", ".join(f"{f.name} {kinds.get(f.name, 'long')}" for f in fields(Findings))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, is_turn, turn, role, digest, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not is_turn:
                    if now:
                        done.append(_close(now, marks, numbers))
                    now, marks, seen, before, numbers = Findings(conv), [], set(), None, []
                    continue
                initial = role[:1]
                if before is not None and before + initial not in LEGAL_PAIRS:
                    now.illegal += 1
                before = initial
                if turn is not None:
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
                mark = initial if initial in ("s", "u", "a") else "o"
                if not end:
                    now.blank, mark = now.blank + 1, GOES
                elif digest in seen:
                    now.duplicate, mark = now.duplicate + 1, GOES
                elif end not in ENDINGS:
                    now.truncated, mark = now.truncated + 1, mark.upper()
                seen.add(digest)
                marks.append(mark)
            if done:
                yield _table(done)
                done = []
        if now:
            yield _table([_close(now, marks, numbers)])

    return ordered.select("conv_id", "is_turn", "turn", "role", "digest", "last").mapInArrow(judge, schema)


def _close(found: Findings, marks: list[str], numbers: list[int]) -> Findings:
    """Complete the findings; `numbers` has the smallest and the largest turn and how many differ."""
    found.signature = "".join(marks)
    found.gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return found


def _table(done: list[Findings]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([vars(f) for f in done])


class SharedEndings:
    """The path of the automaton for one signature, from its end; `plan` reuses what the signature before it shares.

    A node holds, for each state of the grammar, the cost to go, the next edit and the state after it.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.path: list[tuple] = [self._with_inserts([(0, "", s) if s in FINAL else None for s in STATES])]
        self.marks: list[str] = []
        self.nodes = 1

    def _with_inserts(self, options: list[tuple | None]) -> tuple:
        """The cheapest edit per state, given the best one that takes a turn; ties go to the edit that comes first in ASCII."""
        best = [o or (float("inf"), "", 0) for o in options]
        for _ in range(2):  # more than two inserted turns in a row lead back to a state that was cheaper before
            for s in STATES:
                to = MOVES[s, WRITTEN[s][0]]
                best[s] = min(best[s], (self.costs.insert + best[to][0], "I", to))
        return tuple(best)

    def _node(self, mark: str, rest: tuple) -> tuple:
        """The node of an ending that begins with `mark` and goes on as `rest`."""
        self.nodes += 1
        c = self.costs
        extra = c.truncated if mark.isupper() else 0
        options = []
        for s in STATES:
            ways = [(c.delete + rest[s][0], "D", s)]
            if mark != GOES:
                written = MOVES[s, WRITTEN[s][0]]
                ways.append((c.rerole + extra + rest[written][0], "R", written))
                if (kept := MOVES.get((s, mark.lower()))) is not None:
                    ways.append((c.keep + extra + rest[kept][0], "K", kept))
            options.append(min(ways))
        return self._with_inserts(options)

    def plan(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        marks = signature[::-1]
        shared = 0
        while shared < min(len(marks), len(self.marks)) and marks[shared] == self.marks[shared]:
            shared += 1
        del self.path[shared + 1:]
        self.marks[shared:] = marks[shared:]
        for mark in marks[shared:]:
            self.path.append(self._node(mark, self.path[-1]))
        edits, state, at = [], 0, len(marks)
        while (edit := self.path[at][state][1]):
            edits.append(edit)
            state, at = self.path[at][state][2], at - (edit != "I")
        return self.path[-1][0][0], "".join(edits)


def plan_repairs(signatures: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """(signature, cost, audit) for every distinct value of the column `signature`; `audit` lists the edits' initials."""
    distinct = signatures.select("signature").distinct()
    backwards = distinct.select(F.reverse("signature").alias("ending"), "signature").repartitionByRange("ending").sortWithinPartitions("ending")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SharedEndings(costs)
        for batch in batches:
            known = batch.column(0).to_pylist()
            planned = [automaton.plan(s) for s in known]
            yield pa.RecordBatch.from_arrays(
                [pa.array(known, pa.string()), pa.array([p[0] for p in planned], pa.int64()), pa.array([p[1] for p in planned], pa.string())],
                ["signature", "cost", "audit"])

    return backwards.select("signature").mapInArrow(solve, "signature string, cost long, audit string")


def judge_conversations(turns: DataFrame, conversations: DataFrame | None = None, costs: EditCosts = EditCosts()) -> DataFrame:
    """Faults and the cheapest repair of each conversation in `turns` (conv_id, turn, role, text).

    Returns conv_id, signature, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost and
    audit: the edits in order, (K)eep, (R)erole, (D)elete, (I)nsert, the first in ASCII order among equally cheap ones.

    Turns follow their number, those without one first; turns with the same number are
    ordered by role, then by a digest of their text.  A turn counts for its first fault
    only.  NULL roles and texts count as one space, rows without conv_id are left out, other columns are ignored.
    Ids of `conversations` that have no turns are reported with zeros.
    """
    checkpoint_root(turns.sparkSession)
    found = find_faults(turns, turns if conversations is None else conversations).checkpoint()
    return look_up(found, plan_repairs(found, costs).checkpoint(), ["signature"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str, str]]:
    """(conv_id, edit, role, text) for each turn of the repaired conversations, and one with the edit "" ahead of each conversation."""
    def inserted() -> Iterator[tuple[int, str, str, str]]:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            yield now, "I", WRITTEN[state], ""
            state, at = MOVES[state, WRITTEN[state][0]], at + 1

    now, audit, at, state = None, "", 0, 0
    for batch in batches:
        for conv, is_turn, role, text, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not is_turn:
                yield from inserted()
                now, audit, at, state = conv, edits, 0, 0
                yield now, "", "", ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = role if edit == "K" else WRITTEN[state]
                state = MOVES[state, role[0]]
                yield now, edit, role, text
    yield from inserted()


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns (conv_id, turn from 0, role, text, edit) after the repairs that `judge_conversations` found."""
    ordered = _with_turns(_read(turns), judged.select("conv_id", "audit"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, number = [], 0
        for conv, edit, role, text in _repaired(batches):
            number = number + 1 if edit else -1
            if edit:
                rows.append({"conv_id": conv, "turn": number, "role": role, "text": text, "edit": edit})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return ordered.select("conv_id", "is_turn", "role", "text", "audit").mapInArrow(
        repair, "conv_id long, turn long, role string, text string, edit string")


def repair_digests(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """`judged` with repaired_sha256: the digest of the repaired turns as `role:text`, joined by line breaks."""
    ordered = _with_turns(_read(turns), judged.select("conv_id", "audit"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, sha, started = [], None, None, False
        for conv, edit, role, text in _repaired(batches):
            if edit:
                sha.update(("\n" if started else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                started = True
                continue
            if sha:
                done.append({"conv_id": now, "repaired_sha256": sha.hexdigest()})
            now, sha, started = conv, hashlib.sha256(), False
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if sha:
            yield pa.RecordBatch.from_pylist([*done, {"conv_id": now, "repaired_sha256": sha.hexdigest()}])

    digests = ordered.select("conv_id", "is_turn", "role", "text", "audit").mapInArrow(digest, "conv_id long, repaired_sha256 string")
    return judged.join(digests, "conv_id")

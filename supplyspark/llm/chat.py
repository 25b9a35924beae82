"""Chat formatting: conversations become training text with a loss flag per segment.

A template declares, as data, how each role's turn is marked, which roles'
text is trained on, and a finite-state machine of the allowed turn order.
Everything runs as column expressions.  A conversation is one output row, so
its turns meet in one task; no other grouping takes place.

Control strings that occur inside a message get a backslash after their first
character, and one that already has backslashes there gets one more.  That
keeps them apart from real marks and can be undone exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss rule and turn order of a chat format.

    marks: opening and closing mark of each known role.
    other: opening mark, end of the role's name and closing mark for any other role.
    trained: roles whose text carries loss.
    moves: (state, role) to next state; the machine begins in `start`.
    final: states in which a conversation may end.
    Every mark begins with one of the characters in `heads` and holds none of them further on.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[:]", "[/ROLE]")
    trained: frozenset[str] = frozenset({"assistant"})
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    start: str = "start"
    final: frozenset[str] = frozenset({"answered"})
    heads: str = "[<"

    def __post_init__(self):
        for mark in self.controls():
            if mark[0] not in self.heads or any(c in self.heads or c == "\\" for c in mark[1:]):
                raise ValueError(f"mark {mark!r} must begin with one of {self.heads!r} and hold none later")

    def controls(self) -> list[str]:
        return [m for pair in self.marks.values() for m in pair] + list(self.other)

    def _control_pattern(self, between: str) -> str:
        """Regex of any control string with backslashes after its first character."""
        heads = "".join("\\" + c for c in self.heads)
        tails = "|".join(sorted({re.escape(m[1:]) for m in self.controls()}, key=len, reverse=True))
        firsts = {m[1:]: m[0] for m in self.controls()}
        if len(firsts) != len(set(self.controls())):
            raise ValueError("two marks differ in their first character only")
        return f"([{heads}]){between}({tails})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(r"\\(\\*)"), r"$1$2$3")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, n_turns, segments (array of text and loss flag, in order),
    formatted (all segments joined), valid (the turn order is allowed and may
    end there) and first_violation (number of the first turn out of order, from 1).

    Turns follow `turn`; turns without a number come last, and equal numbers
    are ordered by role, then text.  Repeated rows are turns of their own.
    NULL text and NULL roles count as empty; an empty or unknown role is
    formatted with its name and is out of order.  Conversations that break the
    order are formatted all the same.  Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    checked = gathered.withColumn("order", _walk(F.col("turns"), template))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    done = checked.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"), "order")
    return done.select(
        "conv_id", "n_turns", "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        (F.col("order.violation").isNull() & F.col("order.state").isin(*sorted(template.final))).alias("valid"),
        F.col("order.violation").alias("first_violation"))


def _walk(turns: Column, template: ChatTemplate) -> Column:
    """The machine's last state and the number of the first turn that no move allows."""
    pairs = [F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state} {role}", to)]
    moves = F.create_map(*pairs)
    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("violation"))

    def step(now: Column, t: Column) -> Column:
        to = F.element_at(moves, F.concat_ws(" ", now["state"], t["role"]))
        broken = F.when(to.isNull(), now["at"] + 1)
        return F.struct(F.coalesce(to, now["state"]).alias("state"), (now["at"] + 1).alias("at"),
                        F.coalesce(now["violation"], broken).alias("violation"))

    return F.aggregate(turns, begin, step)


def _segments(turn: Column, template: ChatTemplate) -> Column:
    role = turn["role"]
    opening = F.concat(F.lit(template.other[0]), template.escape(role), F.lit(template.other[1]))
    closing = F.lit(template.other[2])
    for name, (before, after) in template.marks.items():
        opening = F.when(role == name, F.lit(before)).otherwise(opening)
        closing = F.when(role == name, F.lit(after)).otherwise(closing)
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(piece(opening, F.lit(False)),
                   piece(template.escape(turn["text"]), role.isin(*sorted(template.trained))),
                   piece(closing, F.lit(False)))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of formatted conversations, as they were before formatting."""
    closings = "|".join(re.escape(m) for m in [*(after for _, after in template.marks.values()), template.other[2]])
    pieces = F.split(formatted, closings)
    begin, colon, _ = template.other

    def read(piece: Column) -> Column:
        name = F.substring_index(F.substr(piece, F.lit(len(begin) + 1)), colon, 1)
        text = F.substr(piece, F.length(name) + len(begin) + len(colon) + 1)
        turn = F.struct(template.unescape(name).alias("role"), template.unescape(text).alias("text"))
        for role, (before, _) in template.marks.items():
            known = F.struct(F.lit(role).alias("role"),
                             template.unescape(F.substr(piece, F.lit(len(before) + 1))).alias("text"))
            turn = F.when(piece.startswith(before), known).otherwise(turn)
        return turn

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that carries loss, as it was before formatting, joined without separators."""
    flagged = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(flagged, lambda s: template.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and reads them back: digests of all turns and of the trained text.

    Comparing the digests with those of the source shows that formatting lost nothing.
    """
    done = format_conversations(turns, template).select(
        "*", read_turns(F.col("formatted"), template).alias("read"),
        trained_text(F.col("segments"), template).alias("trained"))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid", "first_violation")

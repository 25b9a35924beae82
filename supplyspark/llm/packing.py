"""Packing tokenised examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and tokens that bear
loss.  It is filled step by step: of the waiting pieces that still fit, the one
whose needs have the largest dot product with the room left goes in.  When
nothing fits, a waiting piece is cut to fill the rest.  Each partition packs
its own rows as they stream by, so nothing is shuffled and memory holds one
batch and a bounded pool of pieces.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level vocabularies in rank files.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_BLANKS = 100_000  # white space characters in a row; the rank files' encoder gives up on a million


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Tokens `start` to `start + len(ids)` of one example; the first `free` of them bear no loss."""

    doc: int | None
    start: int
    ids: np.ndarray
    free: int
    total: int

    @property
    def loss(self) -> int:
        return len(self.ids) - self.free

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        first = Piece(self.doc, self.start, self.ids[:at], min(self.free, at), self.total)
        return first, Piece(self.doc, self.start + at, self.ids[at:], max(0, self.free - at), self.total)


def load_encoder(path: str):
    """A function from a text to its token ids, for a tokenizers (.json) or rank (.tiktoken) file.

    Rank files hold the same vocabularies and give the same ids several times as fast.  They cannot
    encode very long runs of white space, so texts with such runs go through the .json file beside them.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    beside = cache(lambda: load_encoder(path.removesuffix(".tiktoken") + ".json"))

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANKS and any(m.end() - m.start() >= LONG_BLANKS for m in re.finditer(r"\s+", text)):
            return beside()(text)
        return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)

    return encode


class Packer:
    """Packs pieces into sequences within the limits; `sequences` are done, `waiting` are not placed yet."""

    def __init__(self, limits: Limits, pool: int):
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.pool, self.limits = pool, limits
        self.waiting: list[Piece] = []
        self.sequences: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Cuts off what fills sequences by itself and keeps the rest waiting."""
        while len(piece.ids):
            most = min(self.limits.tokens, piece.free + self.limits.loss_tokens)
            first, piece = piece.cut(most) if len(piece.ids) > most else (piece, piece.cut(len(piece.ids))[1])
            if len(first.ids) == self.limits.tokens:
                self.sequences.append([first])
            else:
                self.waiting.append(first)
        if len(self.waiting) >= 2 * self.pool:
            self.pack(self.pool)

    def pack(self, keep: int = 0) -> None:
        """Fills sequences until at most `keep` pieces wait."""
        pieces = self.waiting
        needs = np.array([[len(p.ids), 1, p.loss] for p in pieces], dtype=np.float64).reshape(-1, 3) / self.size
        there = np.ones(len(pieces), dtype=bool)
        while there.sum() > keep:
            room, chosen = np.ones(3), []
            while room[0] > 1e-9 and there.any():
                fits = there & (needs <= room + 1e-9).all(axis=1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, needs @ room, -1.0)))
                    there[best] = False
                    chosen.append(pieces[best])
                    room = room - needs[best]
                    continue
                best = int(np.argmax(np.where(there, needs[:, 0], -1.0)))
                at = min(round(room[0] * self.size[0]), pieces[best].free + round(room[2] * self.size[2]))
                if at <= 0 or room[1] < 1e-9:
                    break
                first, pieces[best] = pieces[best].cut(at)
                needs[best] = np.array([len(pieces[best].ids), 1, pieces[best].loss]) / self.size
                chosen.append(first)
                room = room - np.array([at, 1, first.loss]) / self.size
            self.sequences.append(chosen)
        self.waiting = [p for p, left in zip(pieces, there, strict=True) if left]

    def finish(self) -> None:
        """Packs what waits; a last, partly filled sequence becomes ones whose lengths are powers of two."""
        self.pack()
        if not self.sequences or sum(len(p.ids) for p in self.sequences[-1]) == self.limits.tokens:
            return
        left = self.sequences.pop()
        while length := sum(len(p.ids) for p in left):
            room, now = 1 << (length.bit_length() - 1), []
            while room:
                first, rest = left[0].cut(min(room, len(left[0].ids)))
                left = ([rest] if len(rest.ids) else []) + left[1:]
                now.append(first)
                room -= len(first.ids)
            self.sequences.append(now)


def pack_documents(documents: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 0,
                   prompt: str | None = None, pool: int = 1024) -> DataFrame:
    """Pieces of all rows of `documents` (doc_id, text), each placed in a sequence.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit), loss_tokens, doc_tokens, sequence_id and
    offset (tokens of the sequence before the piece).

    A document is its text's ids and `end_id`; with `prompt`, the ids of that
    column come first and bear no loss.  NULL text counts as empty, which leaves `end_id` alone.
    Documents of any length are cut freely, and each token lies in exactly one
    piece.  A sequence is short only if it has reached another limit than that of tokens, or as the last of a
    partition, which is split into lengths that are powers of two.  Repeated rows are packed again, a NULL doc_id stays NULL, and other columns are
    ignored.  Every executor must be able to open `tokenizer_file`.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = load_encoder(tokenizer_file), Packer(limits, pool)
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc, before, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                head = encode(before) if before else []
                ids = np.array([*head, *encode(text), end_id], dtype="<u4")
                packer.add(Piece(doc, 0, ids, len(head), len(ids)))
                if len(packer.sequences) >= 1000:
                    yield _rows(packer.sequences, done)
                    done += len(packer.sequences)
                    packer.sequences = []
        packer.finish()
        if packer.sequences:
            yield _rows(packer.sequences, done)

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(prompt, F.lit("")) if prompt else F.lit("")).alias("prompt"),
        F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
                                 "sequence_id long, offset long")


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    columns = [[], [], [], [], [], [], [], []]
    for number, pieces in enumerate(sequences, first_id):
        offset = 0
        for p in pieces:
            row = (p.doc, p.start, len(p.ids), p.ids.tobytes(), p.loss, p.total, number, offset)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += len(p.ids)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

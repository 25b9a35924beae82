"""Exact de-duplication by an exchange of Golomb-coded fingerprints.

Each partition sends short fingerprints of its texts, sorted and Golomb-coded,
to the owners of the fingerprint ranges.  An owner answers each sender with a
bitmap of the fingerprints that others sent too.  Only documents marked by
these bitmaps are suspects; their texts are shuffled and compared byte by byte.

Fingerprints have eight bits more than the number of documents needs, so about
one text in 256 is suspected for nothing, and gaps between them are short to code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.bloom import rows_with_keys, rows_without_keys
from supplyspark.llm.text import SPACES
from supplyspark.session import checkpoint_root
from supplyspark.sources.rows import ROW, locate_rows

SPARE_BITS = 8
OWNER_SIZE = 1 << 22  # documents for each owner at most, on average
SENDER_SIZE = 1 << 20  # documents sent together at most


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted, distinct, non-negative integers by their gaps, with a power of two as divisor.

    The quotients come first, in unary, then the remainders, all of one width.
    """
    if not len(values):
        return b""
    values = values.astype(np.int64)
    gaps = np.diff(values, prepend=0)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    return np.array([len(values), width, len(unary)], dtype="<i8").tobytes() + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that `golomb_encode` was given."""
    if not code:
        return np.empty(0, dtype=np.int64)
    n, width, bits = (int(x) for x in np.frombuffer(code[:24], dtype="<i8"))
    body = np.frombuffer(code[24:], dtype=np.uint8)
    ends = np.flatnonzero(np.unpackbits(body[: -(-bits // 8)], count=bits))
    rest = np.unpackbits(body[-(-bits // 8):], count=n * width).reshape(n, width).astype(np.int64)
    return np.cumsum(((np.diff(ends, prepend=-1) - 1) << width) + (rest << np.arange(width)).sum(axis=1))


def find_copies(documents: DataFrame) -> DataFrame:
    """Which rows of `documents` (doc_id, text) are copies, and which of the copies stays.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size
    (rows with that text), kept (doc_id is keep_id) and text_sha256 (of the
    text with its white space made equal).

    Texts are equal if they are identical after each run of ASCII white space
    is replaced by one space.  NULL text counts as empty, and empty texts are copies of each other.
    Rows without a doc_id are left out.  Rows that repeat a doc_id
    with the same text count for the group size and are kept or dropped together.
    """
    texts = _even_texts(documents)
    groups = _groups(texts, F.col("doc_id")).withColumnRenamed("first", "keep_id")
    marked = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return marked.join(groups, F.col("text_sha256") == F.col("same"), "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """`documents` with one row for each text: of equal texts, as in `find_copies`, the one with the smallest doc_id.

    Rows that repeat both doc_id and text are copies too, and the first in the stored table stays.
    Rows without a doc_id all stay.
    """
    rows = locate_rows(documents)
    texts, own = _even_texts(rows, *ROW), F.struct("doc_id", *ROW)
    copies = (texts.select(own.alias("own"), F.sha2("text", 256).alias("text_sha256"))
              .join(_groups(texts, own), F.col("text_sha256") == F.col("same")).where("own != first"))
    placed = rows.withColumn("_place", F.struct(*ROW))
    return rows_without_keys(placed, "_place", copies.select(F.struct(*[F.col("own")[c].alias(c) for c in ROW]))).select(*documents.columns)


def _even_texts(documents: DataFrame, *others: str) -> DataFrame:
    """doc_id, text with its white space made equal, and `others`, of the rows that have a doc_id."""
    return documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ").alias("text"), *others)


def _groups(texts: DataFrame, order: Column) -> DataFrame:
    """same (SHA-256), first (smallest `order`) and group_size of every text that more than one row has."""
    checkpoint_root(texts.sparkSession)
    suspects = rows_with_keys(texts, "doc_id", find_suspects(texts))
    return (suspects.groupBy("text").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1").select(F.sha2("text", 256).alias("same"), "first", "group_size"))


def find_suspects(texts: DataFrame) -> DataFrame:
    """doc_id of every row of `texts` (doc_id, text) whose fingerprint occurs more than once."""
    spark = texts.sparkSession
    total = texts.select("doc_id").count()
    bits = math.ceil(math.log2(total + 1)) + SPARE_BITS
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // OWNER_SIZE))
    owner_bits = min(bits, math.ceil(math.log2(parts)))
    prints = texts.select(F.spark_partition_id().cast("long").alias("part"), "doc_id",
                          F.shiftrightunsigned(F.xxhash64("text"), 64 - bits).alias("print"))
    sent = prints.mapInArrow(_sender(bits - owner_bits), "sender long, owner long, code binary, ids binary, fresh binary").checkpoint()
    answers = sent.select("sender", "owner", "code").groupBy("owner").applyInArrow(_find_shared, "sender long, owner long, shared binary")
    return sent.select("sender", "owner", "ids", "fresh").join(answers, ["sender", "owner"]).mapInArrow(_name_suspects, "doc_id long")


def _sender(range_bits: int):
    """Codes a partition's fingerprints for their owners; the top bits name the owner, the rest are sent.

    ids are the documents in fingerprint order, fresh marks those that begin a new fingerprint.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SENDER_SIZE:
                yield code(held, number)
                held, size, number = [], 0, number + 1
        if size:
            yield code(held, number)

    def code(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        part, ids, prints = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        order = np.lexsort((ids, prints))
        ids, prints = ids[order].astype("<i8"), prints[order]
        fresh = np.diff(prints, prepend=-1) > 0
        owners = prints >> range_bits
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = [[], [], [], [], []]
        for first, last in zip(starts, [*starts[1:], len(ids)], strict=True):
            own = prints[first:last][fresh[first:last]] - (owners[first] << range_bits)
            row = ((int(part[0]) << 20) + number, int(owners[first]), golomb_encode(own), ids[first:last].tobytes(),
                   np.packbits(fresh[first:last]).tobytes())
            for column, value in zip(rows, row, strict=True):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
                                          ["sender", "owner", "code", "ids", "fresh"])

    return send


def _find_shared(codes: pa.Table) -> pa.Table:
    """For each sender of an owner, a bitmap of its fingerprints that another sender has too."""
    lists = [golomb_decode(code) for code in codes["code"].to_pylist()]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    marks = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"sender": codes["sender"], "owner": codes["owner"],
                     "shared": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())})


def _name_suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents whose fingerprint is shared with another sender or repeated at their own."""
    for batch in batches:
        found = [np.empty(0, dtype=np.int64)]
        for ids, fresh, shared in zip(*(batch.column(c).to_pylist() for c in ("ids", "fresh", "shared")), strict=True):
            ids = np.frombuffer(ids, dtype="<i8")
            place = np.cumsum(np.unpackbits(np.frombuffer(fresh, dtype=np.uint8), count=len(ids))) - 1
            repeated = np.bincount(place) > 1
            shared = np.unpackbits(np.frombuffer(shared, dtype=np.uint8), count=len(repeated)).astype(bool)
            found.append(ids[(repeated | shared)[place]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["doc_id"])

"""A blocked Bloom filter made of DataFrame operations.

The filter is a table of at most `blocks` rows.  A key's hash picks one row,
so a lookup is one hash-join probe; in that row the key owns one bit in each
of eight 64-bit words.  The number of blocks bounds the table's size (72 bytes
a row), which is why it may be broadcast whatever the number of keys.  More
keys raise the share of false positives and never cause a false negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
DEFAULT_BLOCKS = 1 << 16  # 4.7 MB


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """The key's bit in one word of its block: six bits of a second hash."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("bits"), key), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def build_filter(keys: DataFrame, key: Column, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """The filter of all non-NULL values of `key`: one row per block in use."""
    return (keys.where(key.isNotNull())
            .groupBy(_block(key, blocks).alias("_block"))
            .agg(*[F.bit_or(_bit(key, w)).alias(f"_word{w}") for w in range(WORDS)]))


def with_possible_hits(rows: DataFrame, key: Column, bloom: DataFrame, name: str,
                       blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """`rows` with boolean `name`: false where `key` is certainly not among the filter's keys."""
    hit = F.lit(True)
    for w in range(WORDS):
        hit = hit & (F.col(f"_word{w}").bitwiseAND(_bit(key, w)) != 0)
    return (rows.join(F.broadcast(bloom), _block(key, blocks) == F.col("_block"), "left")
            .select(*[rows[c] for c in rows.columns], F.coalesce(hit & key.isNotNull(), F.lit(False)).alias(name)))


def rows_with_keys(rows: DataFrame, column: str, keys: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """The rows whose `column` is among the values of the one-column table `keys`.

    The filter keeps rows that cannot match, and all they carry, out of the shuffle.
    """
    possible, keys = _sorted_out(rows, column, keys, blocks)
    return possible.where("hit").join(keys, "key", "left_semi").select("row.*")


def rows_without_keys(rows: DataFrame, column: str, keys: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """The rows whose `column` is not among the values of `keys`; rows with a NULL there stay."""
    possible, keys = _sorted_out(rows, column, keys, blocks)
    certain = possible.where(~F.col("hit")).select("row.*")
    return certain.union(possible.where("hit").join(keys, "key", "left_anti").select("row.*"))


def look_up(rows: DataFrame, column: str, table: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """`rows` with the other columns of `table`, matched on its first column, which holds no value twice.

    A left join in which rows that have no match stay where they are.
    """
    values = table.columns[1:]
    table = table.withColumnRenamed(table.columns[0], "key")
    possible, _ = _sorted_out(rows, column, table.select("key"), blocks)
    nothing = [F.lit(None).cast(table.schema[v].dataType).alias(v) for v in values]
    certain = possible.where(~F.col("hit")).select("row.*", *nothing)
    return certain.union(possible.where("hit").join(table, "key", "left").select("row.*", *values))


def _sorted_out(rows: DataFrame, column: str, keys: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    keys = keys.toDF("key").where(F.col("key").isNotNull())
    packed = rows.select(F.col(column).alias("key"), F.struct("*").alias("row"))
    bloom = build_filter(keys, F.col("key"), blocks)
    return with_possible_hits(packed, F.col("key"), bloom, "hit", blocks), keys

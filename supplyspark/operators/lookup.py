"""Joins of tables that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled(table: DataFrame) -> DataFrame:
    """`table` for a join that shuffles both sides, however small Spark takes the table to be.

    Spark judges a stored table by its compressed files.  One that looks small may hold millions of rows, which the
    driver would gather and every executor would hold whole.
    """
    return table.hint("merge")


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """`rows` joined to `table` on `keys`, with the keys and columns of `rows` first.

    A key may hold any share of `rows`: adaptive execution splits it over
    several tasks.  It does so only if both sides come straight from a shuffle,
    hence the extra one for `table`, which may be an aggregate, and only if no later step relies
    on how the join is partitioned, hence key columns that end with the join.
    """
    own = {k: f"_lookup_{k}" for k in keys}
    left = rows.withColumns({name: F.col(k) for k, name in own.items()})
    right = shuffled(table.hint("rebalance").withColumnsRenamed(own))
    return left.join(right, list(own.values()), how).drop(*own.values())

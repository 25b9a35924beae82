"""Keep-first de-duplication that does not funnel a hot key into one task.

The usual `row_number() over (partition by key order by ...)` sends every
copy of a key to one task, and so does any join by key.  Here one aggregate
finds the smallest ordering tuple of each key together with the place of its
row; it is partial on the map side, so a hot key collapses before the shuffle.
The first copies are then matched back by that place, the row's file and its
position there, which spreads evenly whatever the keys are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.operators.lookup import shuffled
from supplyspark.sources.rows import ROW, locate_rows


def nulls_last(c: Column) -> list[Column]:
    """Two sort fields that order `c` ascending with NULLs after every value."""
    return [c.isNull(), c]


def mark_first_copies(df: DataFrame, key: Column, order: list[Column], flag: str = "is_first",
                      examine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add boolean `flag`: true for the first row of each non-NULL `key` in `order` (NULLs last).

    Rows whose key is NULL have a NULL flag: they have no copies to compare.
    Ties in `order` are broken by the row's place, so exactly one row per key
    is first; tied rows are identical in `order`, so which of them is first
    does not change the result's rows.  `df` may bring the columns ROW itself.

    `examine` looks further into the rows that are no copies, before the wide rows of `df` are moved.  It gets the first
    copies and the rows without a key, with the columns `copy_key`, those of `order` and ROW, and returns ROW with
    columns to add to `df`.  They are NULL for copies, and a first copy that it leaves out counts as a copy.
    """
    names = df.select(*order).columns
    fields = [x.alias(f"o{i}_{j}") for i, c in enumerate(order) for j, x in enumerate(nulls_last(c))]
    rows = df if set(ROW) <= set(df.columns) else locate_rows(df)
    found = (
        rows.where(key.isNotNull()).groupBy(key.alias("copy_key"))
        .agg(F.min(F.struct(*fields, *ROW)).alias("first"))
        .select("copy_key", *(F.col(f"first.o{i}_1").alias(c) for i, c in enumerate(names)), *(f"first.{c}" for c in ROW))
    )
    if examine:
        firsts = examine(found.unionByName(rows.where(key.isNull()).select(key.alias("copy_key"), *order, *ROW)))
    else:
        firsts = found.select(*ROW)
    is_first = F.when(key.isNotNull(), F.col("_first_hit").isNotNull())
    added = [c for c in firsts.columns if c not in ROW]
    return rows.join(shuffled(firsts.withColumn("_first_hit", F.lit(True))), ROW, "left").select(
        *df.columns, is_first.alias(flag), *added)

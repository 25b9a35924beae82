"""Sequential numbering 1..N in a sort order, without a single-partition window.

`row_number() over (order by code)` moves every row to one task.  Instead the
rows are range-partitioned on the sort columns and sorted within each
partition; a small aggregate counts rows per partition, a running sum over
those counts (one row per partition, a bounded table) gives each partition's
offset, and that table is broadcast back.  The number of a row is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add long column `name` = 1..N following `order` (sort expressions, e.g. `col.asc_nulls_last()`).

    Rows equal in `order` get consecutive numbers; the remaining columns
    break such ties so that the numbering is the same on every run.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns]
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order, *tie_break)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    # Range boundaries are sampled from the input; materialising the numbered rows once makes the
    # per-partition counts and the positions agree, whether or not Spark reuses the exchange.
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    offsets = (
        ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name))
    )

"""Running sums per group that stay parallel when one group is very large.

A window `partitionBy(key).orderBy(...)` puts each group in one task.  Here
rows are range-partitioned on (key, order), which cuts a long group into
chunks held by different tasks.  Each chunk's total is summed per (key,
chunk); a running sum over those totals (at most one row per chunk of a
group) gives every chunk the sum of the group's earlier chunks, and the
running sum inside a chunk finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.operators.lookup import shuffled
from supplyspark.sources.rows import keep


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add `name` = sum of `value` over the rows of the same `keys` up to this one in `order`.

    Rows tied on `order` are ordered by their remaining columns, so the
    result is the same on every run.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort = [F.col(c).asc_nulls_last() for c in [*keys, *order]]
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in order]
    # Range boundaries are sampled, so the chunking is materialised once: both uses below must
    # see the same chunk for every row even if a task is retried or the input order differs.
    ranged = keep(df.repartitionByRange(n, *sort).withColumn("_chunk", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_total"))
               .select(*keys, "_chunk", F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*sort[len(keys):], *tie_break).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_within", F.sum(value).over(within))
            .join(shuffled(offsets), [*keys, "_chunk"])
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_chunk", "_offset", "_within"))

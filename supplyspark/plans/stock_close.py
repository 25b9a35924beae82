"""Month-end stock close: each month's balance is the prior month's closing plus its movements.

The close runs once per calendar month, in order.  A run reads only the
previous month's snapshot and its own month's movements (a pruned partition
of the staged movements) and writes one snapshot folder for its month, so
re-closing a month replaces that month's rows and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.sources import storage

PAIR = ["item_key", "warehouse_key"]


def next_month(ym: int) -> int:
    year, month = divmod(ym, 100)
    return ym + 1 if month < 12 else (year + 1) * 100 + 1


def previous_month(ym: int) -> int:
    year, month = divmod(ym, 100)
    return ym - 1 if month > 1 else (year - 1) * 100 + 12


def stage_movements(movements: DataFrame, folder: str) -> str:
    """Write monthly movements (pair, year_month, qty_in, qty_out) partitioned by month."""
    path = f"{folder.rstrip('/')}/movements"
    (movements.select(*PAIR, "year_month", "qty_in", "qty_out")
     .write.mode("overwrite").partitionBy("year_month").parquet(path))
    return path


def close_month(spark: SparkSession, movements_path: str, folder: str, ym: int, first: bool = False) -> str:
    """Write the closing snapshot of month `ym` from the prior snapshot and this month's movements.

    Only the `first` month with movement starts from zero.  For any other, a
    missing or unfinished prior snapshot is an error: going on would lose all earlier stock.
    """
    root = folder.rstrip("/")
    prior_path = f"{root}/closing/year_month={previous_month(ym)}"
    moves = (spark.read.parquet(movements_path).where(F.col("year_month") == ym)
             .groupBy(*PAIR).agg(F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out")))
    if not first:
        if not storage.is_complete(spark, prior_path):
            raise FileNotFoundError(f"month {ym} cannot be closed: no complete snapshot of {previous_month(ym)}")
        prior = spark.read.parquet(prior_path).select(*PAIR, "closing_qty")
        joined = prior.join(moves, PAIR, "full")
    else:
        joined = moves.withColumn("closing_qty", F.lit(None).cast("long"))
    closing = joined.select(
        *PAIR,
        (F.coalesce("closing_qty", F.lit(0)) + F.coalesce("qty_in", F.lit(0)) - F.coalesce("qty_out", F.lit(0)))
        .cast("long").alias("closing_qty"))
    target = f"{root}/closing/year_month={ym}"
    closing.write.mode("overwrite").parquet(target)
    return target


def close_months(spark: SparkSession, movements: DataFrame, folder: str) -> DataFrame:
    """Close every month from the first to the last month with movement; returns all snapshots."""
    path = stage_movements(movements, folder)
    bounds = spark.read.parquet(path).agg(F.min("year_month"), F.max("year_month")).first()
    if bounds[0] is not None:
        ym = int(bounds[0])
        while ym <= int(bounds[1]):
            close_month(spark, path, folder, ym, first=ym == int(bounds[0]))
            ym = next_month(ym)
    return read_closing(spark, folder)


def read_closing(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = spark.read.option("basePath", f"{folder.rstrip('/')}/closing").parquet(
        f"{folder.rstrip('/')}/closing/year_month=*")
    return snapshots.select(*PAIR, F.col("year_month").cast("int").alias("year_month"), "closing_qty")

"""A key that holds half of all receipts does not end up in one task.  All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from supplyspark.plans import receipts

ROWS, LINES = 200_000, 20_000
SPLIT_SMALL_TABLES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def splitting(spark):
    for name, value in SPLIT_SMALL_TABLES.items():
        spark.conf.set(name, value)
    yield spark
    for name in SPLIT_SMALL_TABLES:
        spark.conf.unset(name)


@pytest.mark.parametrize("hot_id, hot_order, reasons", [
    ("'GRN-1'", None, {None: ROWS // 2 + 1, "duplicate_receipt_id": ROWS // 2 - 1}),
    ("null", None, {None: ROWS // 2, "other": ROWS // 2}),
    (None, "'PO-1'", {None: ROWS}),
    (None, "null", {None: ROWS // 2, "unknown_po_line": ROWS // 2}),
], ids=["one id", "no id", "one order line", "no order line"])
def test_half_of_all_receipts_on_one_key(splitting, scratch, hot_id, hot_order, reasons):
    spark = splitting
    own_id = F.concat(F.lit("GRN-X"), "id")
    own_order = F.concat(F.lit("PO-"), F.col("id") % LINES)
    half = lambda hot, own: own if hot is None else F.when(F.col("id") % 2 == 0, F.expr(hot)).otherwise(own)
    spark.range(ROWS, numPartitions=8).select(
        half(hot_id, own_id).alias("receipt_id"), F.lit("2025-01-01T00:00:00").alias("receipt_ts"),
        F.lit("WH-N01").alias("warehouse"),
        F.struct(half(hot_order, own_order).alias("number"), F.lit("1").alias("line")).alias("po_ref"),
        F.lit("3").alias("qty"), F.lit("2025-01-02").cast("timestamp_ntz").alias("_ingested_at"),
        F.xxhash64("id").cast("string").alias("_source_file"),
    ).write.parquet(f"{scratch}/raw")
    orders = spark.range(LINES).select(F.concat(F.lit("PO-"), "id").alias("po_number"), F.lit(1).alias("po_line"))

    classified = receipts.classify_receipts(spark.read.parquet(f"{scratch}/raw"), orders)
    classified.withColumn("task", F.spark_partition_id()).write.parquet(f"{scratch}/classified")
    written = spark.read.parquet(f"{scratch}/classified")
    assert {r.reason: r["count"] for r in written.groupBy("reason").count().collect()} == reasons
    sizes = [r["count"] for r in written.groupBy("task").count().collect()]
    assert max(sizes) <= 2 * ROWS / 8

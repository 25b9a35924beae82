"""How receipts that were posted late have changed month-end stock since the months were closed.

Two times matter: the day a receipt is dated and the moment it was loaded.  A
late receipt changes every month from its own to the last one that was closed when it
was loaded.  It is written down as a rise in the first of them and a fall after the
last; a running sum over the months then gives what each month lacked at its close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.functions import code, year_month
from supplyspark.operators import shuffled
from supplyspark.plans.analysis import dense_stock_to_date
from supplyspark.plans.gold import PO_KEY

CLOSING_DAY = 2  # day of the next month at whose start a month is closed


def late_receipts(classified: DataFrame) -> DataFrame:
    """Accepted quantity per PO line and warehouse that came after a close: the first month it changed and the one after the last."""
    closed_before = year_month(F.date_sub(F.to_date("_ingested_at"), CLOSING_DAY - 1))
    return (classified.where("reason is null")
            .select(F.col("_po_number").alias("po_number"), F.col("_po_line").alias("po_line"), code("warehouse").alias("warehouse_code"),
                    year_month("_ts").alias("first"), closed_before.alias("after"), F.col("_qty").alias("qty"))
            .where(F.col("first") < F.col("after"))
            .groupBy(*PO_KEY, "warehouse_code", "first", "after").agg(F.sum("qty").alias("qty")))


def restated_stock(inventory: DataFrame, classified: DataFrame, purchase_orders: DataFrame, items: DataFrame,
                   warehouses: DataFrame) -> DataFrame:
    """Per warehouse and month: closing stock as first closed and as known now, and what late receipts added.

    `inventory` is the monthly fact, `classified` the receipts with their load times; the dimensions are keyed.
    """
    late = (late_receipts(classified).join(shuffled(purchase_orders.select(*PO_KEY, "item_code")), PO_KEY)
            .join(items.select("item_code", "unit_cost"), "item_code"))
    value = F.coalesce(F.col("qty") * F.col("unit_cost"), F.lit(0)).cast("decimal(38,2)")
    step = lambda month, sign: F.struct(F.col(month).alias("year_month"), F.lit(sign).alias("sign"))
    steps = late.select("warehouse_code", F.col("qty").alias("late_qty"), value.alias("late_value"),
                        F.explode(F.array(step("first", 1), step("after", -1))).alias("step"))
    changes = steps.groupBy("warehouse_code", "step.year_month").agg(
        F.sum(F.col("late_qty") * F.col("step.sign")).alias("late_qty"), F.sum(F.col("late_value") * F.col("step.sign")).alias("late_value"))
    stock = (dense_stock_to_date(inventory).groupBy("warehouse_key", "year_month").agg(F.sum("closing_qty").alias("closing_qty_now"))
             .join(warehouses.select("warehouse_key", "warehouse_code"), "warehouse_key"))
    so_far = Window.partitionBy("warehouse_code").orderBy("year_month")  # one row per month
    total = lambda name, kind: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind)
    restated = stock.join(changes, ["warehouse_code", "year_month"], "left").select(
        "warehouse_code", "year_month", "closing_qty_now", total("late_qty", "long").alias("restated_qty"),
        total("late_value", "decimal(38,2)").alias("restated_value"))
    return restated.select("warehouse_code", "year_month", (F.col("closing_qty_now") - F.col("restated_qty")).alias("closing_qty_at_close"),
                           "closing_qty_now", "restated_qty", "restated_value")

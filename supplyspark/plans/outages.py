"""Days on which an item was out of stock at a warehouse.

Stock changes only on days with movement, so the days between two of them
are one stretch with the same balance and are never written out one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.operators import shuffled
from supplyspark.plans.gold import PO_KEY
from supplyspark.sources.rows import keep

PAIR = ["item_code", "warehouse_code"]


def daily_changes(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame, items: DataFrame,
                  warehouses: DataFrame) -> DataFrame:
    """Units in minus units out per known item, known warehouse and day with movement.

    Receipts are summed per PO line and day before they meet the lines, so a busy line is a few rows.
    """
    received = (receipts.groupBy(*PO_KEY, "warehouse_code", F.col("receipt_date").alias("day")).agg(F.sum("received_qty").alias("change"))
                .join(shuffled(purchase_orders.select(*PO_KEY, "item_code")), PO_KEY))
    issued = issues.groupBy(*PAIR, F.col("issue_date").alias("day")).agg((-F.sum("issued_qty")).alias("change"))
    return (received.select(*PAIR, "day", "change").union(issued).groupBy(*PAIR, "day").agg(F.sum("change").alias("change"))
            .join(items.select("item_code"), "item_code", "left_semi").join(warehouses.select("warehouse_code"), "warehouse_code", "left_semi")
            .select(*PAIR, "day", "change"))


def out_of_stock_days(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame, items: DataFrame,
                      warehouses: DataFrame) -> DataFrame:
    """Per item and warehouse: days tracked, days with a balance of 0 or less, and the outages they form.

    Days are tracked from the pair's first movement to the end of the newest month with movement anywhere.
    """
    days = keep(daily_changes(receipts, purchase_orders, issues, items, warehouses))
    after_last = F.date_add(F.last_day(F.lit(days.agg(F.max("day")).first()[0]).cast("date")), 1)
    by_day = Window.partitionBy(*PAIR).orderBy("day")  # one row per day, so a window holds no more rows than the calendar
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = days.select(*PAIR, "day", (F.sum("change").over(so_far) <= 0).alias("is_out"),
                            F.datediff(F.coalesce(F.lead("day").over(by_day), after_last), "day").alias("days"))
    # An outage is told by the number of stretches in stock before it.
    outage = F.count_if(~F.col("is_out")).over(so_far).alias("outage")
    outages = stretches.select(*PAIR, "days", "is_out", outage).groupBy(*PAIR, "outage").agg(
        F.sum("days").alias("days"), F.sum(F.when(F.col("is_out"), F.col("days")).otherwise(0)).alias("out"))
    return outages.groupBy(*PAIR).agg(
        F.sum("days").alias("tracked_days"), F.sum("out").alias("out_of_stock_days"), F.count_if(F.col("out") > 0).alias("outages"),
        F.max("out").alias("longest_outage_days"), F.max_by("out", "outage").alias("current_outage_days"))

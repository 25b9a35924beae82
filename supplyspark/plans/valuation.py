"""First-in-first-out valuation, at the prices actually paid, of stock on hand and of issued goods.

Issues consume the oldest receipts first, so the stock a pair holds is made
of its newest receipt layers.  Layers are summed newest first with the
range-split running sum (a pair with a huge number of receipts is spread over
several tasks); each layer contributes the part of it that still fits under
the pair's closing quantity, priced at its PO line's unit price.

Issued goods are costed unit by unit: the units of a pair are numbered as they
come in and as they go out, so a receipt and a month of issues are two ranges of numbers, and
what they share was issued at that receipt's price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.functions import year_month
from supplyspark.operators import look_up
from supplyspark.operators.prefix import running_sum
from supplyspark.sources.rows import keep

PAIR = ["item_code", "warehouse_code"]


def receipt_layers(receipts: DataFrame, purchase_orders: DataFrame, when: str = "receipt_date") -> DataFrame:
    """One layer per accepted receipt and matching PO row: pair, day or time (the column `when`), quantity and unit price."""
    return look_up(receipts, purchase_orders.select("po_number", "po_line", "item_code", "unit_price"),
                   ["po_number", "po_line"]).select(
        "item_code", "warehouse_code", when, "receipt_id",
        F.col("received_qty").cast("long").alias("qty"), "unit_price")


def fifo_valuation(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame, items: DataFrame,
                   warehouses: DataFrame) -> DataFrame:
    """Per known item and warehouse: closing quantity, FIFO value at PO prices and value at standard cost."""
    layers = keep(receipt_layers(receipts, purchase_orders))
    flows = (layers.groupBy(*PAIR).agg(F.sum("qty").alias("_in"))
             .join(issues.groupBy(*PAIR).agg(F.sum("issued_qty").alias("_out")), PAIR, "full"))
    closing = flows.select(*PAIR, (F.coalesce("_in", F.lit(0)) - F.coalesce("_out", F.lit(0))).cast("long")
                           .alias("closing_qty"))
    keyed = (closing.join(items.select("item_code", "unit_cost"), "item_code")
             .join(warehouses.select("warehouse_code").distinct(), "warehouse_code"))
    newest_first = layers.withColumn("_age", -F.unix_date("receipt_date"))
    summed = running_sum(newest_first, PAIR, ["_age", "receipt_id"], "qty", "_newer_or_same")
    held = look_up(summed, keyed.select(*PAIR, "closing_qty"), PAIR).select(
        *PAIR, "unit_price",
        F.greatest(F.lit(0), F.least(F.col("qty"), F.col("closing_qty") - (F.col("_newer_or_same") - F.col("qty"))))
        .alias("_held"))
    value = held.groupBy(*PAIR).agg(F.sum(F.col("_held") * F.col("unit_price")).alias("_fifo"),
                                    F.count(F.when(F.col("_held") > 0, 1)).cast("long").alias("layers_held"))
    return keyed.join(value, PAIR, "left").select(
        *PAIR, "closing_qty",
        F.when(F.col("closing_qty") > 0, F.coalesce("_fifo", F.lit(0))).otherwise(F.lit(0))
        .cast("decimal(38,2)").alias("fifo_value"),
        (F.col("closing_qty") * F.col("unit_cost")).cast("decimal(38,2)").alias("standard_value"),
        F.coalesce("layers_held", F.lit(0)).cast("long").alias("layers_held"),
    )


def issued_stock_cost(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame, items: DataFrame,
                      warehouses: DataFrame) -> DataFrame:
    """Per warehouse and month: units issued, those without a known price, and what the others cost.

    The n-th unit issued costs the price of the n-th unit received, even if that came in later.
    A pair has one range of issued units per month, so all its ranges travel as one
    row to its receipts, which adaptive execution spreads over tasks however many there are.
    """
    known = (issues.join(items.select("item_code").distinct(), "item_code", "left_semi")
             .join(warehouses.select("warehouse_code").distinct(), "warehouse_code", "left_semi"))
    monthly = known.groupBy(*PAIR, year_month("issue_date").alias("year_month")).agg(F.sum("issued_qty").alias("qty"))
    so_far = F.sum("qty").over(Window.partitionBy(*PAIR).orderBy("year_month"))
    months = (monthly.withColumn("last", so_far).groupBy(*PAIR)
              .agg(F.collect_list(F.struct("year_month", (F.col("last") - F.col("qty")).alias("before"), "last")).alias("months")))
    received = running_sum(receipt_layers(receipts, purchase_orders, "receipt_ts"), PAIR, ["receipt_ts", "receipt_id"], "qty", "last")
    before = F.col("last") - F.col("qty")
    met = look_up(received.where("unit_price is not null"), months, PAIR).select(
        "warehouse_code", "unit_price", "last", before.alias("before"),
        F.explode(F.filter("months", lambda m: (m["before"] < F.col("last")) & (m["last"] > before))).alias("month"))
    units = F.least("last", "month.last") - F.greatest("before", "month.before")
    costed = (met.groupBy("warehouse_code", F.col("month.year_month").alias("year_month"))
              .agg(F.sum(units).alias("costed"), F.sum((units * F.col("unit_price")).cast("decimal(38,2)")).alias("cost")))
    issued = monthly.groupBy("warehouse_code", "year_month").agg(F.sum("qty").cast("long").alias("issued_qty"))
    return issued.join(costed, ["warehouse_code", "year_month"], "left").select(
        "warehouse_code", "year_month", "issued_qty",
        (F.col("issued_qty") - F.coalesce("costed", F.lit(0))).cast("long").alias("uncosted_qty"),
        F.coalesce("cost", F.lit(0)).cast("decimal(38,2)").alias("issue_cost"))

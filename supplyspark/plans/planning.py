"""Reports for buyers and stock planners over the gold tables: item classes, sourcing and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.operators import number_rows, shuffled
from supplyspark.operators.prefix import running_sum
from supplyspark.plans.reports import PAIR

A_PERCENT, B_PERCENT = 80, 95  # shares of all consumption at which class A and class B end
DAYS_PER_YEAR = 365


def abc_item_classes(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Every item ranked by the value it was issued for, with its class A, B or C.

    An item is in class A if the better-ranked ones make up less than 80% of
    the total, in B if less than 95%, so the item that crosses a limit is still in the
    better class.  Items never issued or without a cost have value 0 and class C.
    """
    issued = inventory.groupBy("item_key").agg(F.sum("qty_out").alias("qty"))
    value = F.coalesce(F.col("qty") * F.col("unit_cost"), F.lit(0)).cast("decimal(38,2)")
    valued = items.join(issued, "item_key", "left").select("item_key", "item_code", value.alias("consumption_value"))
    ranked = number_rows(valued, [F.col("consumption_value").desc(), F.col("item_key").asc()], "value_rank")
    total = ranked.agg(F.sum("consumption_value").cast("decimal(38,2)")).scalar()
    so_far = running_sum(ranked, [], ["value_rank"], "consumption_value", "so_far").withColumn("total", total)
    better = 100 * (F.col("so_far") - F.col("consumption_value"))
    return so_far.select(
        "value_rank", "item_code", "consumption_value",
        F.when(F.col("total") != 0, F.col("so_far").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(F.col("consumption_value") == 0, "C").when(better < A_PERCENT * F.col("total"), "A")
        .when(better < B_PERCENT * F.col("total"), "B").otherwise("C").alias("abc_class"),
    )


def item_sourcing_comparison(fact: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Price and delivery of every supplier of every item, and how many suppliers the item has.

    Lines are summed per item and supplier first, so the windows over one item hold a row per supplier.
    """
    priced, delivered = F.col("unit_price").isNotNull(), F.col("first_receipt_date").isNotNull()
    sums = (
        fact.join(items.select("item_key", "item_code"), "item_key")
        .join(suppliers.select("supplier_key", "supplier_code"), "supplier_key")
        .groupBy("item_code", "supplier_code").agg(
            F.count(F.lit(1)).alias("po_lines"),
            F.sum("ordered_qty").alias("ordered_qty"),
            F.sum(F.when(priced, F.col("order_value"))).alias("value"),
            F.sum(F.when(priced, F.col("ordered_qty"))).alias("priced_qty"),
            F.count(F.when(delivered, 1)).alias("delivered_lines"),
            F.avg(F.when(delivered, F.col("is_otif"))).alias("otif_rate"),
        )
    )
    price = F.when(F.col("priced_qty") != 0, F.col("value").cast("double") / F.col("priced_qty"))
    item = Window.partitionBy("item_code")
    compared = sums.withColumn("avg_unit_price", price).withColumns({
        "lowest": F.min("avg_unit_price").over(item), "item_suppliers": F.count(F.lit(1)).over(item)})
    return compared.select(
        "item_code", "supplier_code", "po_lines", "ordered_qty", "avg_unit_price",
        F.when(F.col("lowest") != 0, F.col("avg_unit_price") / F.col("lowest")).alias("price_ratio"),
        "delivered_lines", "otif_rate", "item_suppliers",
    )


def reorder_plan(inventory: DataFrame, fact: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """What to reorder for each item and warehouse with demand in the last twelve months.

    The reorder point is the demand expected during the item's mean lead time,
    rounded up to a whole unit.  The order fills the gap that stock and open orders leave.  Items never
    delivered have no lead time, hence neither figure.
    """
    newest = inventory.agg(F.max("year_month")).scalar()
    stock = inventory.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("year_month") > newest - 100, F.col("qty_out"))).alias("demand_qty"),
        F.max_by("closing_qty", "year_month").alias("on_hand_qty"),
    ).where("demand_qty > 0")
    open_orders = (fact.where("received_qty < ordered_qty").groupBy(*PAIR)
                   .agg(F.sum(F.col("ordered_qty") - F.col("received_qty")).alias("open_qty")))
    lead_times = fact.where("first_receipt_date is not null").groupBy("item_key").agg(
        F.sum("lead_time_days").alias("days"), F.count("lead_time_days").alias("lines"))
    # Rounded up in whole numbers, as a fraction in floating point could land on the wrong side.
    needed = F.expr(f"(cast(demand_qty as decimal(19,0)) * days + {DAYS_PER_YEAR} * lines - 1) div ({DAYS_PER_YEAR} * lines)")
    gap = F.col("reorder_point") - F.col("on_hand_qty") - F.col("on_order_qty")
    return (
        stock.join(shuffled(open_orders), PAIR, "left").join(lead_times, "item_key", "left")
        .join(items.select("item_key", "item_code"), "item_key")
        .join(warehouses.select("warehouse_key", "warehouse_code"), "warehouse_key")
        .withColumn("on_order_qty", F.coalesce("open_qty", F.lit(0)).cast("long"))
        .withColumn("reorder_point", F.when(F.col("days") < 0, 0).when(F.col("lines") > 0, needed).cast("long"))
        .select("item_code", "warehouse_code", "demand_qty", "on_hand_qty", "on_order_qty",
                F.when(F.col("lines") > 0, F.col("days") / F.col("lines")).alias("avg_lead_time_days"),
                "reorder_point", F.when(gap < 0, 0).otherwise(gap).cast("long").alias("order_qty"))
    )

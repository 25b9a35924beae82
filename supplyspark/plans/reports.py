"""Reporting views and headline KPIs over the gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.functions import pct_half_up
from supplyspark.operators import latest_per_key

PAIR = ["item_key", "warehouse_key"]


def delivered(fact: DataFrame) -> DataFrame:
    """PO lines with at least one accepted receipt."""
    return fact.where(F.col("first_receipt_date").isNotNull())


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row.

    Each part is unioned with the others' columns NULL, then one aggregate
    picks every column's single non-NULL value: scalar results meet without
    a join.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = [c for p in parts for c in p.columns]
    return union.agg(*[F.max(c).alias(c) for c in columns])


def supplier_scorecard(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier, over delivered lines only: count, OTIF / on-time / in-full %, lead time, value.

    The average lead time is truncated toward zero to whole days.
    """
    lines = delivered(fact).join(suppliers.select("supplier_key", "supplier_code", "supplier_name", "country"),
                                 "supplier_key")
    sums = lines.groupBy("supplier_code", "supplier_name", "country").agg(
        F.count(F.lit(1)).alias("po_lines"),
        F.sum("is_otif").alias("_otif"),
        F.sum("is_on_time").alias("_on_time"),
        F.sum("is_in_full").alias("_in_full"),
        F.sum("lead_time_days").alias("_lead"),
        F.sum("order_value").alias("_value"),
    )
    n = F.col("po_lines")
    return sums.select(
        "supplier_code", "supplier_name", "country", n.cast("long").alias("po_lines"),
        pct_half_up(F.col("_otif"), n, as_decimal=True).alias("otif_pct"),
        pct_half_up(F.col("_on_time"), n, as_decimal=True).alias("on_time_pct"),
        pct_half_up(F.col("_in_full"), n, as_decimal=True).alias("in_full_pct"),
        (F.col("_lead") / n).cast("int").alias("avg_lead_time_days"),
        F.col("_value").cast("decimal(38,2)").alias("order_value"),
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Each item-warehouse pair's latest monthly row: the stock it holds now."""
    return latest_per_key(inventory, PAIR, "year_month")


def stock_position(inventory: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock on hand by warehouse name and item category, from each pair's own latest month."""
    return (
        latest_stock(inventory)
        .join(items.select("item_key", "category"), "item_key")
        .join(warehouses.select("warehouse_key", "warehouse_name"), "warehouse_key")
        .groupBy("warehouse_name", "category")
        .agg(F.sum("closing_qty").cast("long").alias("closing_qty"),
             F.sum("closing_value").cast("decimal(38,2)").alias("closing_value"))
    )


def total_stock_value(inventory: DataFrame) -> DataFrame:
    """One row: the summed latest closing value of every pair."""
    return latest_stock(inventory).agg(F.sum("closing_value").cast("decimal(38,2)").alias("closing_stock_value"))


def delivery_kpis(fact: DataFrame) -> DataFrame:
    """One row over delivered lines: OTIF, on-time and in-full % and the exact median lead time."""
    lines = delivered(fact)
    sums = lines.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_otif").alias("_otif"),
        F.sum("is_on_time").alias("_on_time"),
        F.sum("is_in_full").alias("_in_full"),
        F.median("lead_time_days").cast("double").alias("median_lead_time_days"),
    )
    n = F.col("_n")
    return sums.select(
        pct_half_up(F.col("_otif"), n).alias("otif_pct"),
        pct_half_up(F.col("_on_time"), n).alias("on_time_pct"),
        pct_half_up(F.col("_in_full"), n).alias("in_full_pct"),
        "median_lead_time_days",
    )


def supplier_otif_pct(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """OTIF % per supplier code over delivered lines, rounded half up to one decimal."""
    lines = delivered(fact).join(suppliers.select("supplier_key", "supplier_code"), "supplier_key")
    sums = lines.groupBy("supplier_code").agg(F.count(F.lit(1)).alias("_n"), F.sum("is_otif").alias("_otif"))
    return sums.select("supplier_code", pct_half_up(F.col("_otif"), F.col("_n")).alias("otif_pct"))


def top_suppliers(fact: DataFrame, suppliers: DataFrame, k: int = 3, worst: bool = True) -> DataFrame:
    """The k suppliers with the lowest (or highest) rounded OTIF %, ties by supplier code.

    Ordering then `limit` is a top-k (each partition keeps its own k, then
    they merge), and only those k rows are numbered.
    """
    pct = F.col("otif_pct").asc() if worst else F.col("otif_pct").desc()
    top = supplier_otif_pct(fact, suppliers).orderBy(pct, F.col("supplier_code").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(pct, F.col("supplier_code").asc()))
    return top.select(position.cast("int").alias("position"), "supplier_code", "otif_pct")


def otif_loss(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """How many points of overall OTIF each supplier costs, and whether through late or short deliveries.

    A missed line counts once: without a promised date, late (enough came, but not in
    time), short (in time, but too little) or both.  Points are shares of the delivered lines of all suppliers.
    """
    missed = F.col("is_otif") == 0
    kind = (F.when(F.col("promised_date").isNull(), "unpromised").when(F.col("is_in_full") == 1, "late")
            .when(F.col("last_receipt_date") <= F.col("promised_date"), "short").otherwise("late_and_short"))
    lines = delivered(fact).join(suppliers.select("supplier_key", "supplier_code"), "supplier_key").withColumn("kind", F.when(missed, kind))
    counts = lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("delivered_lines"), F.count("kind").alias("missed_lines"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("unpromised", "late", "short", "late_and_short")])
    overall = counts.agg(F.sum("delivered_lines").alias("n")).scalar()
    points = lambda lines: F.lit(100.0) * F.col(lines) / overall
    return counts.select("*", points("missed_lines").alias("otif_loss_pts"), points("late_lines").alias("late_loss_pts"),
                         points("short_lines").alias("short_loss_pts"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected records per reason, sorted by reason."""
    return (quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rejects"))
            .orderBy("reason"))


def total_order_value(fact: DataFrame) -> DataFrame:
    """One row over every PO line, delivered or not: lines, ordered and received value."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("po_lines"),
        F.sum("order_value").cast("decimal(38,2)").alias("order_value"),
        F.sum("received_value").cast("decimal(38,2)").alias("received_value"),
    )


def kpi_summary(fact: DataFrame, suppliers: DataFrame, inventory: DataFrame, quarantine: DataFrame,
                raw_receipts: DataFrame, receipts: DataFrame) -> DataFrame:
    """The run summary: delivery KPIs, worst three suppliers, stock value, rejects and table sizes."""
    worst = top_suppliers(fact, suppliers, 3, worst=True).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "supplier_code"))),
                    lambda s: s["supplier_code"]).alias("worst_suppliers"))
    rejects = quarantine.agg(*[
        F.count(F.when(F.col("reason") == reason, 1)).cast("long").alias(f"{name}_rejects")
        for reason, name in [("duplicate_receipt_id", "duplicate"), ("non_positive_qty", "non_positive"),
                             ("unknown_po_line", "unknown_po_line"), ("other", "other")]
    ])
    sizes = [
        raw_receipts.agg(F.count(F.lit(1)).cast("long").alias("bronze_receipt_rows")),
        receipts.agg(F.count(F.lit(1)).cast("long").alias("silver_receipt_rows")),
        fact.agg(F.count(F.lit(1)).cast("long").alias("fact_po_line_rows")),
        inventory.agg(F.count(F.lit(1)).cast("long").alias("inventory_rows")),
    ]
    summary = one_row(delivery_kpis(fact), worst, total_stock_value(inventory), rejects, *sizes)
    return summary.select(
        "otif_pct", "on_time_pct", "in_full_pct", "median_lead_time_days",
        F.coalesce("worst_suppliers", F.array().cast("array<string>")).alias("worst_suppliers"),
        "closing_stock_value", "duplicate_rejects", "non_positive_rejects", "unknown_po_line_rejects",
        "other_rejects", "bronze_receipt_rows", "silver_receipt_rows", "fact_po_line_rows", "inventory_rows",
    )

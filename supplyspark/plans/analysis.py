"""Operational analyses on top of the model: backlog, variance, feed health, stock risk.

All of them aggregate with hash aggregates (partial on the map side) and join
dimensions by key; none sorts a whole table or gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.functions import code, strict_cast, year_month
from supplyspark.operators import look_up, shuffled
from supplyspark.operators.first_copy import nulls_last
from supplyspark.plans.receipts import REASONS, copy_order
from supplyspark.plans.reports import delivered

PAIR = ["item_key", "warehouse_key"]


def _month_number(d) -> F.Column:
    """Months since year 0 of a date, so that calendar-month gaps are a subtraction."""
    return F.year(d) * 12 + F.month(d)


def _month_index(ym) -> F.Column:
    """Months since year 0 of a yyyyMM integer."""
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("int")


def _with_supplier_code(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    return fact.join(suppliers.select("supplier_key", "supplier_code"), "supplier_key")


def open_po_backlog(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: PO lines not yet received in full, outstanding quantity and value."""
    open_lines = _with_supplier_code(fact, suppliers).where(
        F.col("ordered_qty").isNotNull() & (F.col("received_qty") < F.col("ordered_qty")))
    outstanding = F.col("ordered_qty").cast("long") - F.col("received_qty")
    return open_lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).cast("long").alias("open_lines"),
        F.sum(outstanding).cast("long").alias("open_qty"),
        F.sum(outstanding * F.col("unit_price")).cast("decimal(38,2)").alias("open_value"),
        F.min("order_date").alias("oldest_order_date"),
        F.count(F.when(F.col("first_receipt_date").isNull(), 1)).cast("long").alias("undelivered_lines"),
    )


def supplier_median_lead_time(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum lead time per supplier over delivered lines.

    The exact median keeps one count per distinct lead time per group, which
    the bounded range of lead times keeps small even for a very large supplier.
    """
    lines = _with_supplier_code(delivered(fact), suppliers)
    return lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_lines"),
        F.median("lead_time_days").cast("double").alias("median_lead_time_days"),
        F.min("lead_time_days").cast("int").alias("min_lead_time_days"),
        F.max("lead_time_days").cast("int").alias("max_lead_time_days"),
    )


def approx_median_lead_time(fact: DataFrame, suppliers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median lead time per supplier from a quantile sketch: rank error about 1/accuracy of the lines."""
    lines = _with_supplier_code(delivered(fact), suppliers)
    return lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_lines"),
        F.percentile_approx("lead_time_days", 0.5, accuracy).cast("int").alias("approx_median_lead_time_days"),
    )


def approx_distinct_items(fact: DataFrame, suppliers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct items ordered per supplier and order month, from mergeable HLL sketches.

    Small groups stay exact (the sketch keeps individual hashes until it fills).
    """
    lines = _with_supplier_code(fact, suppliers)
    return lines.groupBy("supplier_code", year_month("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).cast("long").alias("po_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_key", lg_config_k)).cast("double").alias("approx_distinct_items"),
    )


def sampled_otif(fact: DataFrame, calendar: DataFrame, fraction: float = 0.05, seed: int = 20240401) -> DataFrame:
    """OTIF per fiscal year estimated from a Bernoulli sample of delivered lines.

    Every delivered line is kept independently with probability `fraction`:
    the draw is a hash of the seed and the line's key, so reruns agree on any
    cluster layout or partitioning.  Fiscal years whose lines all fall out of
    the sample still appear, with 0 sampled lines and a NULL estimate.
    """
    lines = delivered(fact).join(F.broadcast(calendar.select(F.col("date").alias("order_date"), "fiscal_year")),
                                 "order_date")
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("po_number"), F.col("po_line")), F.lit(buckets))
    kept = draw < F.lit(int(fraction * buckets))
    return lines.withColumn("_kept", kept).groupBy("fiscal_year").agg(
        F.count(F.when(F.col("_kept"), 1)).cast("long").alias("sampled_lines"),
        F.avg(F.when(F.col("_kept"), F.col("is_otif"))).cast("double").alias("otif_rate_estimate"),
    )


def purchase_price_variance(fact: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Ordered value at PO prices against the same quantities at standard cost, per supplier."""
    lines = (_with_supplier_code(fact, suppliers).join(items.select("item_key", "unit_cost"), "item_key")
             .where(F.col("ordered_qty").isNotNull() & F.col("unit_price").isNotNull()
                    & F.col("unit_cost").isNotNull()))
    out = lines.groupBy("supplier_code").agg(
        F.count(F.lit(1)).cast("long").alias("priced_lines"),
        F.sum(F.col("ordered_qty") * F.col("unit_price")).cast("decimal(38,2)").alias("order_value"),
        F.sum(F.col("ordered_qty") * F.col("unit_cost")).cast("decimal(38,2)").alias("standard_value"),
    )
    return out.withColumn("variance", (F.col("order_value") - F.col("standard_value")).cast("decimal(38,2)"))


def warehouse_codes_repaired(classified: DataFrame) -> DataFrame:
    """Accepted receipts per conformed warehouse code whose raw code was lower-cased or padded."""
    accepted = classified.where(F.col("reason").isNull()).select(
        "warehouse", code("warehouse").alias("warehouse_code"))
    repaired = F.col("warehouse").isNotNull() & (F.col("warehouse") != F.col("warehouse_code"))
    out = accepted.groupBy("warehouse_code").agg(
        F.count(F.when(repaired, 1)).cast("long").alias("repaired"),
        F.count(F.lit(1)).cast("long").alias("accepted"),
    )
    return out.where(F.col("repaired") > 0)


def dropped_stock_issues(raw_issues: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Issues that never reach inventory, by first reason: non-positive quantity, unknown item or warehouse.

    Issues are first summed per (item code, warehouse code, quantity sign),
    so a very frequently issued item is one row before it meets the masters.
    """
    qty = strict_cast("issued_qty", "int", "issued_qty")
    grouped = raw_issues.select(
        code("item_code").alias("item_code"), code("warehouse_code").alias("warehouse_code"),
        qty.alias("qty"),
    ).groupBy("item_code", "warehouse_code", F.coalesce(F.col("qty") > 0, F.lit(False)).alias("_positive")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("qty").alias("_qty"))
    known_items = items.select("item_code").where(F.col("item_code").isNotNull()).distinct() \
        .withColumn("_item_known", F.lit(True))
    known_warehouses = warehouses.select("warehouse_code").where(F.col("warehouse_code").isNotNull()).distinct() \
        .withColumn("_warehouse_known", F.lit(True))
    labelled = (grouped.join(known_items, "item_code", "left").join(known_warehouses, "warehouse_code", "left")
                .withColumn("reason", F.when(~F.col("_positive"), "non_positive_qty")
                            .when(F.col("_item_known").isNull(), "unknown_item")
                            .when(F.col("_warehouse_known").isNull(), "unknown_warehouse")))
    return labelled.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.sum("_rows").cast("long").alias("issue_rows"), F.sum("_qty").cast("long").alias("issued_qty"))


def negative_stock_pairs(inventory: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Item-warehouse pairs whose running balance ever went below zero."""
    negative = F.col("closing_qty") < 0
    per_pair = inventory.groupBy(*PAIR).agg(
        F.min(F.when(negative, F.col("year_month"))).alias("first_negative_month"),
        F.count(F.when(negative, 1)).cast("long").alias("negative_months"),
        F.min("closing_qty").cast("long").alias("min_closing_qty"),
        F.max(F.struct("year_month", "closing_qty")).alias("_latest"),
    ).where(F.col("negative_months") > 0)
    return (per_pair.join(items.select("item_key", "item_code"), "item_key")
            .join(warehouses.select("warehouse_key", "warehouse_code"), "warehouse_key")
            .select("item_code", "warehouse_code", F.col("first_negative_month").cast("int"), "negative_months",
                    "min_closing_qty", F.col("_latest.closing_qty").cast("long").alias("latest_closing_qty")))


def receipt_rejects_by_source_file(classification: DataFrame) -> DataFrame:
    """Per landed receipt file: records read, accepted, and rejected per reason."""
    return classification.groupBy("_source_file").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("accepted"),
        *[F.count(F.when(F.col("reason") == r, 1)).cast("long").alias(r) for r in REASONS],
    )


def late_posted_receipts(classified: DataFrame) -> DataFrame:
    """How late accepted receipts were loaded, per warehouse and receipt month.

    A normal file lands in the month after the receipt; two or more calendar
    months later counts as late.
    """
    accepted = classified.where(F.col("reason").isNull()).select(
        code("warehouse").alias("warehouse_code"),
        F.to_date("_ts").alias("receipt_date"),
        F.to_date("_ingested_at").alias("ingest_date"),
    )
    late = (_month_number(F.col("ingest_date")) - _month_number(F.col("receipt_date"))) >= 2
    return accepted.groupBy("warehouse_code", year_month("receipt_date").alias("year_month")).agg(
        F.count(F.lit(1)).cast("long").alias("receipts"),
        F.count(F.when(late, 1)).cast("long").alias("late_receipts"),
        F.max(F.datediff("ingest_date", "receipt_date")).cast("int").alias("max_ingest_lag_days"),
    )


def over_receipt_lines(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """PO lines received beyond their ordered quantity, with the excess quantity and value."""
    over = _with_supplier_code(fact, suppliers).where(
        F.col("ordered_qty").isNotNull() & (F.col("received_qty") > F.col("ordered_qty")))
    excess = (F.col("received_qty") - F.col("ordered_qty")).cast("long")
    return over.select(
        "po_number", "po_line", "supplier_code", "ordered_qty", "received_qty",
        excess.alias("excess_qty"), (excess * F.col("unit_price")).cast("decimal(38,2)").alias("excess_value"),
    )


def delivery_delay_histogram(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines per supplier and whole days of first-delivery delay against the promise (negative = early)."""
    lines = _with_supplier_code(delivered(fact), suppliers).where(F.col("promised_date").isNotNull())
    return lines.groupBy("supplier_code", F.datediff("first_receipt_date", "promised_date").cast("int")
                         .alias("delay_days")).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def spend_cube(fact: DataFrame, suppliers: DataFrame, items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ordered and received value by supplier country, item category and fiscal year of the order."""
    lines = (fact.join(suppliers.select("supplier_key", "country"), "supplier_key")
             .join(items.select("item_key", "category"), "item_key")
             .join(F.broadcast(calendar.select(F.col("date").alias("order_date"), "fiscal_year")), "order_date"))
    return lines.groupBy("country", "category", "fiscal_year").agg(
        F.count(F.lit(1)).cast("long").alias("po_lines"),
        F.sum("order_value").cast("decimal(38,2)").alias("order_value"),
        F.sum("received_value").cast("decimal(38,2)").alias("received_value"),
    )


def conflicting_receipt_copies(raw_receipts: DataFrame) -> DataFrame:
    """Receipt ids sent more than once whose copies disagree, with the copy that was kept.

    The kept copy is the first in the classification order (load time, then
    raw values); the smallest ordering tuple is found by a hash aggregate.
    """
    from supplyspark.functions import trim_spaces

    fields = [x.alias(f"o{i}_{j}") for i, c in enumerate(copy_order()) for j, x in enumerate(nulls_last(c))]
    ids = raw_receipts.withColumn("_id", F.nullif(trim_spaces("receipt_id"), F.lit(""))).where(
        F.col("_id").isNotNull())
    version = F.struct("receipt_ts", "warehouse", "po_ref", "qty")
    out = ids.groupBy("_id").agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.count_distinct(version).cast("long").alias("versions"),
        F.min(F.struct(*fields, F.col("qty").alias("kept_qty"), F.col("receipt_ts").alias("kept_ts"))).alias("_k"),
        F.count_distinct("_source_file").cast("long").alias("files"),
    )
    return out.where(F.col("versions") > 1).select(
        F.col("_id").alias("receipt_id"), "copies", "versions",
        F.col("_k.kept_qty").alias("kept_qty"), F.col("_k.kept_ts").alias("kept_receipt_ts"), "files")


def dense_monthly_stock(inventory: DataFrame, last_month: int) -> DataFrame:
    """Every pair in every month from its first movement to `last_month`, quiet months carried.

    Each pair expands to at most one row per month of the history, and the
    carry-forward window runs per pair over those rows.
    """
    last_index = (last_month // 100) * 12 + last_month % 100 - 1
    skeleton = (inventory.groupBy(*PAIR).agg(F.min("year_month").alias("_first"))
                .select(*PAIR, F.explode(F.sequence(_month_index(F.col("_first")), F.lit(last_index))).alias("_m"))
                .select(*PAIR, ((F.floor(F.col("_m") / 12) * 100) + F.col("_m") % 12 + 1).cast("int")
                        .alias("year_month")))
    joined = skeleton.join(shuffled(inventory), [*PAIR, "year_month"], "left")
    carry = Window.partitionBy(*PAIR).orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *PAIR, "year_month",
        F.coalesce("qty_in", F.lit(0)).cast("long").alias("qty_in"),
        F.coalesce("qty_out", F.lit(0)).cast("long").alias("qty_out"),
        F.last("closing_qty", ignorenulls=True).over(carry).cast("long").alias("closing_qty"),
        F.last("closing_value", ignorenulls=True).over(carry).cast("decimal(18,2)").alias("closing_value"),
    )


def dense_stock_to_date(inventory: DataFrame) -> DataFrame:
    """`dense_monthly_stock` up to the newest month in `inventory`, which is read first and should be stored."""
    last = inventory.agg(F.max("year_month")).first()[0]
    return dense_monthly_stock(inventory, int(last)) if last is not None else dense_monthly_stock(inventory, 0).limit(0)


def receipt_running_totals(receipts: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per accepted receipt of a uniquely keyed PO line: running received quantity and completion.

    Receipts of a line are ordered by time, then id.  `completes_line` marks
    the first receipt whose running total reaches the ordered quantity.
    """
    from supplyspark.operators.prefix import running_sum

    key = ["po_number", "po_line"]
    unique_lines = (purchase_orders.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.first("ordered_qty").alias("ordered_qty"),
        F.first("promised_date").alias("promised_date")).where(F.col("_n") == 1).drop("_n"))
    lines = look_up(receipts, unique_lines, key)
    totals = running_sum(lines, key, ["receipt_ts", "receipt_id"], "received_qty", "cumulative_qty")
    before = F.col("cumulative_qty") - F.col("received_qty")
    completes = (F.col("cumulative_qty") >= F.col("ordered_qty")) & ((before < F.col("ordered_qty")) | (before == 0))
    return totals.select(
        "receipt_id", "po_number", "po_line", "receipt_ts", "received_qty",
        F.col("cumulative_qty").cast("long").alias("cumulative_qty"), "ordered_qty",
        F.when(F.coalesce(completes, F.lit(False)), 1).otherwise(0).cast("int").alias("completes_line"),
        F.when(F.coalesce(F.col("receipt_date") <= F.col("promised_date"), F.lit(False)), 1).otherwise(0)
        .cast("int").alias("on_or_before_promise"),
    )

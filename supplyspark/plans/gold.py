"""Gold: calendar, dimensions with surrogate keys, and the two facts.

Joins of receipts to purchase-order lines pre-aggregate receipts first, so a
PO line with a huge number of receipts becomes a handful of rows (one per
receipt day or month) before any shuffle on the line key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyspark.functions import date_key, days_between, fiscal_year, year_month
from supplyspark.operators import number_rows, shuffled

PO_KEY = ["po_number", "po_line"]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date, fiscal_start_month: int = 4) -> DataFrame:
    """One row per day from `start` to `end` inclusive, with calendar and fiscal attributes."""
    first, last = _date(start), _date(end)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, max(days, 0), numPartitions=1).select(d.alias("date")).select(
        "date",
        date_key("date").alias("date_key"),
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
        year_month("date").alias("year_month"),
        F.quarter("date").cast("int").alias("quarter"),
        fiscal_year("date", fiscal_start_month).alias("fiscal_year"),
    )


def _dimension(silver: DataFrame, code_col: str, key: str) -> DataFrame:
    # Masters are conformed row by row from a file scan, so the numbering needs no materialisation.
    numbered = number_rows(silver, [F.col(code_col).asc_nulls_last()], key)
    return numbered.select(key, *silver.columns)


def dim_item(items: DataFrame) -> DataFrame:
    """Items keyed 1..N in item-code order (NULL codes last); keys are renumbered on every build."""
    return _dimension(items, "item_code", "item_key")


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Suppliers keyed 1..N in supplier-code order."""
    return _dimension(suppliers, "supplier_code", "supplier_key")


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    """Warehouses keyed 1..N in warehouse-code order."""
    return _dimension(warehouses, "warehouse_code", "warehouse_key")


def receipts_by_day(receipts: DataFrame) -> DataFrame:
    """Accepted quantity per PO line and receipt day (map-side combined)."""
    return receipts.groupBy(*PO_KEY, "receipt_date").agg(F.sum("received_qty").alias("qty"))


def receipt_rollup(receipts: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per PO line: total received, received by the promised date, first and last receipt day.

    Receipts pair with every PO row of their key, so a key present k times
    counts each receipt k times, as the fact does.
    """
    pairs = receipts_by_day(receipts).join(shuffled(purchase_orders.select(*PO_KEY, "promised_date")), PO_KEY)
    return pairs.groupBy(*PO_KEY).agg(
        F.sum("qty").cast("long").alias("received_qty"),
        F.coalesce(F.sum(F.when(F.col("receipt_date") <= F.col("promised_date"), F.col("qty"))), F.lit(0))
        .cast("long").alias("received_by_promise_qty"),
        F.min("receipt_date").alias("first_receipt_date"),
        F.max("receipt_date").alias("last_receipt_date"),
    )


def _flag(condition) -> F.Column:
    return F.when(F.coalesce(condition, F.lit(False)), 1).otherwise(0).cast("int")


def received_lines(purchase_orders: DataFrame, rollup: DataFrame, suppliers: DataFrame, items: DataFrame,
                   warehouses: DataFrame) -> DataFrame:
    """PO lines whose three codes match the dimensions, with their keys and what `rollup` says about their receipts."""
    return (
        purchase_orders.join(shuffled(rollup), PO_KEY, "left")
        .join(suppliers.select("supplier_code", "supplier_key"), "supplier_code")
        .join(items.select("item_code", "item_key"), "item_code")
        .join(warehouses.select("warehouse_code", "warehouse_key"), "warehouse_code")
    )


def delivery_columns() -> list[Column]:
    """The columns of the PO-line fact, from those of `received_lines`."""
    received = F.coalesce(F.col("received_qty"), F.lit(0)).cast("long")
    by_promise = F.coalesce(F.col("received_by_promise_qty"), F.lit(0))
    return [
        *[F.col(c) for c in ("po_number", "po_line", "supplier_key", "item_key", "warehouse_key", "order_date", "promised_date",
                             "ordered_qty", "unit_price", "first_receipt_date", "last_receipt_date")],
        (F.col("ordered_qty") * F.col("unit_price")).cast("decimal(18,2)").alias("order_value"),
        received.alias("received_qty"),
        (received * F.col("unit_price")).cast("decimal(18,2)").alias("received_value"),
        days_between("order_date", "first_receipt_date").cast("int").alias("lead_time_days"),
        _flag(F.col("first_receipt_date") <= F.col("promised_date")).alias("is_on_time"),
        _flag(received >= F.col("ordered_qty")).alias("is_in_full"),
        _flag(by_promise >= F.col("ordered_qty")).alias("is_otif"),
        date_key("order_date").alias("order_date_key"),
    ]


def fact_po_line(purchase_orders: DataFrame, rollup: DataFrame, suppliers: DataFrame, items: DataFrame,
                 warehouses: DataFrame) -> DataFrame:
    """One row per PO line whose three codes match the dimensions, with delivery measures.

    `rollup` is `receipt_rollup`; the dimensions are keyed.  Undelivered lines
    keep NULL receipt dates, zero quantities and 0 flags (an undelivered line
    ordering 0 or less is still in full).
    """
    return received_lines(purchase_orders, rollup, suppliers, items, warehouses).select(*delivery_columns())


def stock_movements(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame) -> DataFrame:
    """One ledger of movements: receipts in (item from the PO line, warehouse from the receipt), issues out."""
    inflow = receipts.join(shuffled(purchase_orders.select(*PO_KEY, "item_code")), PO_KEY).select(
        "item_code", "warehouse_code", year_month("receipt_date").alias("year_month"),
        F.col("received_qty").cast("int").alias("qty_in"), F.lit(0).alias("qty_out"),
    )
    outflow = issues.select(
        "item_code", "warehouse_code", year_month("issue_date").alias("year_month"),
        F.lit(0).alias("qty_in"), F.col("issued_qty").cast("int").alias("qty_out"),
    )
    return inflow.unionByName(outflow)


def monthly_movements(receipts: DataFrame, purchase_orders: DataFrame, issues: DataFrame) -> DataFrame:
    """Inflow and outflow per item code, warehouse code and month (codes not yet checked).

    Receipts are summed per PO line, warehouse and month before they meet the
    PO lines, and issues per item, warehouse and month, so no hot key reaches
    a shuffle un-aggregated.
    """
    received = (
        receipts.groupBy(*PO_KEY, "warehouse_code", year_month("receipt_date").alias("year_month"))
        .agg(F.sum("received_qty").alias("qty"))
        .join(shuffled(purchase_orders.select(*PO_KEY, "item_code")), PO_KEY)
        .groupBy("item_code", "warehouse_code", "year_month")
        .agg(F.sum("qty").alias("qty_in"), F.lit(0).cast("long").alias("qty_out"))
    )
    issued = (
        issues.groupBy("item_code", "warehouse_code", year_month("issue_date").alias("year_month"))
        .agg(F.lit(0).cast("long").alias("qty_in"), F.sum("issued_qty").alias("qty_out"))
    )
    return (
        received.unionByName(issued)
        .groupBy("item_code", "warehouse_code", "year_month")
        .agg(F.sum("qty_in").cast("long").alias("qty_in"), F.sum("qty_out").cast("long").alias("qty_out"))
    )


def keyed_movements(monthly: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Monthly movements of known items and warehouses, with their keys and the item's unit cost."""
    return (
        monthly.join(items.select("item_code", "item_key", "unit_cost"), "item_code")
        .join(warehouses.select("warehouse_code", "warehouse_key"), "warehouse_code")
    )


def running_balances(keyed: DataFrame) -> DataFrame:
    """Closing quantity and value after each month of `keyed` (keys, year_month, qty_in, qty_out, unit_cost)."""
    pair = Window.partitionBy("item_key", "warehouse_key").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("qty_in") - F.col("qty_out")).over(pair).cast("long")
    return keyed.select(
        "item_key", "warehouse_key", "year_month", "qty_in", "qty_out", "unit_cost",
        closing.alias("closing_qty"),
    ).select(
        "item_key", "warehouse_key", "year_month", "qty_in", "qty_out", "closing_qty",
        (F.col("closing_qty") * F.col("unit_cost")).cast("decimal(18,2)").alias("closing_value"),
    )


def fact_inventory_monthly(monthly: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Monthly flow and running closing balance per item and warehouse, months with movement only.

    The balance runs from zero over the pair's months (each pair has at most
    one row per month, so window partitions are bounded by the date span).
    Stock value uses the item's current unit cost.
    """
    return running_balances(keyed_movements(monthly, items, warehouses))

"""Silver: conformed, typed copies of the bronze feeds.

Masters and purchase orders are not filtered or de-duplicated here; a
duplicated key is visible downstream and caught by the quality gate.  CSV
values must parse, so a bad value fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.functions import code, strict_cast, strict_date, trim_spaces


def conform_items(raw: DataFrame) -> DataFrame:
    """Item master: conformed codes and unit of measure, trimmed text, cost as decimal(12,2)."""
    return raw.select(
        code("item_code").alias("item_code"),
        trim_spaces("item_name").alias("item_name"),
        trim_spaces("category").alias("category"),
        code("uom").alias("uom"),
        strict_cast("unit_cost", "decimal(12,2)", "unit_cost").alias("unit_cost"),
    )


def conform_suppliers(raw: DataFrame) -> DataFrame:
    """Supplier master: conformed code, trimmed name and country."""
    return raw.select(
        code("supplier_code").alias("supplier_code"),
        trim_spaces("supplier_name").alias("supplier_name"),
        trim_spaces("country").alias("country"),
    )


def conform_warehouses(raw: DataFrame) -> DataFrame:
    """Warehouse master: conformed code, trimmed name and region."""
    return raw.select(
        code("warehouse_code").alias("warehouse_code"),
        trim_spaces("warehouse_name").alias("warehouse_name"),
        trim_spaces("region").alias("region"),
    )


def conform_purchase_orders(raw: DataFrame) -> DataFrame:
    """PO lines, typed.  The PO number keeps its case; the three foreign codes are conformed."""
    return raw.select(
        trim_spaces("po_number").alias("po_number"),
        strict_cast("po_line", "int", "po_line").alias("po_line"),
        code("supplier_code").alias("supplier_code"),
        code("item_code").alias("item_code"),
        code("warehouse_code").alias("warehouse_code"),
        strict_date("order_date", "order_date").alias("order_date"),
        strict_date("promised_date", "promised_date").alias("promised_date"),
        strict_cast("ordered_qty", "int", "ordered_qty").alias("ordered_qty"),
        strict_cast("unit_price", "decimal(12,2)", "unit_price").alias("unit_price"),
    )


def typed_stock_issues(raw: DataFrame) -> DataFrame:
    """Every issue row typed and conformed, before any row is dropped."""
    return raw.select(
        strict_date("issue_date", "issue_date").alias("issue_date"),
        code("item_code").alias("item_code"),
        code("warehouse_code").alias("warehouse_code"),
        strict_cast("issued_qty", "int", "issued_qty").alias("issued_qty"),
    )


def conform_stock_issues(raw: DataFrame) -> DataFrame:
    """Issues with a positive quantity; identical rows are separate issues and all stay.

    The date is part of the condition, though it never changes it, so that an
    unreadable date fails the job on rows that the quantity drops, too.
    """
    readable = F.coalesce(F.datediff("issue_date", "issue_date"), F.lit(0))
    return typed_stock_issues(raw).where(readable + F.col("issued_qty") > 0)

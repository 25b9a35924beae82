"""A small hand-worked data set with known answers (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from supplyspark.plans.layers import Lakehouse
from supplyspark.schemas import BRONZE
from supplyspark.sources.landed import Bronze

LOADED = dt.datetime(2025, 3, 1, 6, 0)
CALENDAR = (dt.date(2024, 1, 1), dt.date(2026, 3, 31))

ITEMS = [(" itm-1 ", "Spares", "Bearing", "10.00", "ea"), ("ITM-2", "Packaging", "Box", "2.50", "EA")]
SUPPLIERS = [("SUP-A", "Alpha", "India"), ("SUP-B", "Beta", "India"), ("SUP-C", "Gamma", "Japan")]
WAREHOUSES = [("WH-N", "North", "North"), ("WH-S", "South", "South")]
ORDERS = [
    ("PO-1", "1", "SUP-A", "ITM-1", "WH-N", "2024-01-10", "10", "2024-01-20", "11.00"),
    ("PO-1", "2", "SUP-A", "ITM-2", "WH-N", "2024-01-10", "100", "2024-01-20", "2.00"),
    ("PO-2", "1", "SUP-B", "ITM-1", "WH-S", "2024-02-29", "20", "2024-03-05", "9.50"),
    ("PO-3", "1", "SUP-B", "ITM-1", "WH-N", "2025-01-15", "5", "2025-01-25", "12.00"),
    ("PO-4", "1", "SUP-C", "ITM-2", "WH-S", "2025-02-01", "8", "2025-02-10", "2.25"),
]
RECEIPTS = [
    ("G1", "2024-01-20T23:59:59", "wh-n ", ("PO-1", "1"), "10"),
    ("G1", "2024-01-20T23:59:59", "wh-n ", ("PO-1", "1"), "10"),
    ("G2", "2024-01-17T00:00:00", "WH-N", ("PO-1", "2"), "60"),
    ("G3", "2024-02-05T00:00:00", "WH-N", ("PO-1", "2"), "40"),
    ("G4", "2024-03-07T00:00:00", "WH-S", ("PO-2", "1"), "15"),
    ("G5", "2025-01-24T00:00:00", "WH-N", ("PO-3", "1"), "6"),
    ("G6", "2025-02-09T00:00:00", "WH-S", ("PO-4", "1"), "-8"),
    ("G7", "2025-02-09T00:00:00", "WH-S", ("PO-9", "1"), "3"),
    ("G8", "2025-02-09T00:00:00", "WH-S", ("PO-9", "1"), "0"),
]
ISSUES = [
    ("2024-01-25", "ITM-1", "WH-N", "4"),
    ("2024-02-10", "ITM-2", "WH-N", "30"),
    ("2024-04-01", "ITM-1", "WH-S", "20"),
    ("2024-04-02", "ITM-2", "WH-N", "0"),
]


def _frame(spark, rows, name, source):
    return spark.createDataFrame([(*r, LOADED, source) for r in rows], BRONZE[name])


def bronze(spark, items=ITEMS, suppliers=SUPPLIERS, warehouses=WAREHOUSES, orders=ORDERS, receipts=RECEIPTS,
           issues=ISSUES) -> Bronze:
    return Bronze(
        items=_frame(spark, items, "bronze_items", "items.csv"),
        suppliers=_frame(spark, suppliers, "bronze_suppliers", "suppliers.csv"),
        warehouses=_frame(spark, warehouses, "bronze_warehouses", "warehouses.csv"),
        purchase_orders=_frame(spark, orders, "bronze_purchase_orders", "purchase_orders.csv"),
        stock_issues=_frame(spark, issues, "bronze_stock_issues", "stock_issues.csv"),
        goods_receipts=_frame(spark, receipts, "bronze_goods_receipts", "landing/goods_receipts/grn.json"),
    )


def model(spark, **changes) -> Lakehouse:
    return Lakehouse(spark, bronze(spark, **changes), calendar=CALENDAR)

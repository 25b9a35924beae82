"""Silver and gold tables derived lazily from one set of bronze tables.

`Lakehouse` names every table of the model as a DataFrame.  Nothing runs
until a table is read or written; a table asked for twice is the same plan,
so Spark can reuse its exchanges within one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supplyspark.plans import gold, receipts, silver
from supplyspark.plans.measures import Dimensions
from supplyspark.sources.landed import Bronze, read_landed
from supplyspark.sources.rows import keep

# Calendar covering the fiscal years (April to March) of the order history.
CALENDAR_START = dt.date(2023, 4, 1)
CALENDAR_END = dt.date(2026, 3, 31)
FISCAL_START_MONTH = 4


class Lakehouse:
    """The medallion model over one bronze load."""

    def __init__(self, spark: SparkSession, bronze: Bronze, calendar: tuple[dt.date, dt.date] | None = None,
                 fiscal_start_month: int = FISCAL_START_MONTH):
        self.spark = spark
        self.bronze = bronze
        self.calendar = calendar or (CALENDAR_START, CALENDAR_END)
        self.fiscal_start_month = fiscal_start_month

    @classmethod
    def from_landed(cls, spark: SparkSession, folder: str, **kwargs) -> "Lakehouse":
        """Model over the landed Parquet tables in `folder`."""
        return cls(spark, read_landed(spark, folder), **kwargs)

    def materialize(self, *names: str) -> "Lakehouse":
        """Write the named tables once to the shared checkpoint folder and read them from there.

        For reports that use a table in several branches of one plan: each
        branch would otherwise rebuild it.  Later tables built from a
        materialised one read the written copy.
        """
        for name in names:
            self.__dict__[name] = keep(getattr(self, name))
        return self

    def use(self, tables: dict[str, DataFrame]) -> "Lakehouse":
        """Take the given tables, such as stored ones, instead of building them."""
        self.__dict__.update(tables)
        return self

    # Silver
    @cached_property
    def silver_items(self) -> DataFrame:
        return silver.conform_items(self.bronze.items)

    @cached_property
    def silver_suppliers(self) -> DataFrame:
        return silver.conform_suppliers(self.bronze.suppliers)

    @cached_property
    def silver_warehouses(self) -> DataFrame:
        return silver.conform_warehouses(self.bronze.warehouses)

    @cached_property
    def silver_purchase_orders(self) -> DataFrame:
        return silver.conform_purchase_orders(self.bronze.purchase_orders)

    @cached_property
    def silver_stock_issues(self) -> DataFrame:
        return silver.conform_stock_issues(self.bronze.stock_issues)

    @cached_property
    def classified_receipts(self) -> DataFrame:
        return receipts.classify_receipts(self.bronze.goods_receipts, self.silver_purchase_orders)

    @cached_property
    def receipt_classification(self) -> DataFrame:
        return receipts.receipt_classification(self.classified_receipts)

    @cached_property
    def silver_goods_receipts(self) -> DataFrame:
        return receipts.accepted_receipts(self.classified_receipts)

    @cached_property
    def silver_receipts_quarantine(self) -> DataFrame:
        return receipts.quarantined_receipts(self.classified_receipts)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_items": self.silver_items,
            "silver_suppliers": self.silver_suppliers,
            "silver_warehouses": self.silver_warehouses,
            "silver_purchase_orders": self.silver_purchase_orders,
            "silver_goods_receipts": self.silver_goods_receipts,
            "silver_receipts_quarantine": self.silver_receipts_quarantine,
            "silver_stock_issues": self.silver_stock_issues,
        }

    # Gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.calendar[0], self.calendar[1], self.fiscal_start_month)

    @cached_property
    def dim_item(self) -> DataFrame:
        return gold.dim_item(self.silver_items)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return gold.dim_supplier(self.silver_suppliers)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return gold.dim_warehouse(self.silver_warehouses)

    @cached_property
    def receipt_rollup(self) -> DataFrame:
        return gold.receipt_rollup(self.silver_goods_receipts, self.silver_purchase_orders)

    @cached_property
    def fact_po_line(self) -> DataFrame:
        return gold.fact_po_line(self.silver_purchase_orders, self.receipt_rollup, self.dim_supplier,
                                 self.dim_item, self.dim_warehouse)

    @cached_property
    def stock_movements(self) -> DataFrame:
        return gold.stock_movements(self.silver_goods_receipts, self.silver_purchase_orders,
                                    self.silver_stock_issues)

    @cached_property
    def monthly_movements(self) -> DataFrame:
        return gold.monthly_movements(self.silver_goods_receipts, self.silver_purchase_orders,
                                      self.silver_stock_issues)

    @cached_property
    def fact_inventory_monthly(self) -> DataFrame:
        return gold.fact_inventory_monthly(self.monthly_movements, self.dim_item, self.dim_warehouse)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_item": self.dim_item,
            "dim_supplier": self.dim_supplier,
            "dim_warehouse": self.dim_warehouse,
            "fact_po_line": self.fact_po_line,
            "fact_inventory_monthly": self.fact_inventory_monthly,
        }

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.dim_supplier, self.dim_item, self.dim_warehouse, self.dim_date)

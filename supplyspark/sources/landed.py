"""The six raw feeds as bronze DataFrames.

A folder of landed Parquet tables (one per feed, named as the source system
exports them) is read with the declared bronze schemas; column pruning and
filter pushdown reach the scan because nothing is cast at this layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from supplyspark.schemas import BRONZE

# Landed table name for each bronze table.
LANDED_NAMES = {
    "bronze_items": "item_master",
    "bronze_suppliers": "supplier_master",
    "bronze_warehouses": "warehouse_master",
    "bronze_purchase_orders": "purchase_orders",
    "bronze_stock_issues": "stock_issues",
    "bronze_goods_receipts": "goods_receipts",
}


@dataclass(frozen=True)
class Bronze:
    """Raw feeds: every source value is text, plus `_ingested_at` and `_source_file`."""

    items: DataFrame
    suppliers: DataFrame
    warehouses: DataFrame
    purchase_orders: DataFrame
    stock_issues: DataFrame
    goods_receipts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "bronze_items": self.items,
            "bronze_suppliers": self.suppliers,
            "bronze_warehouses": self.warehouses,
            "bronze_purchase_orders": self.purchase_orders,
            "bronze_stock_issues": self.stock_issues,
            "bronze_goods_receipts": self.goods_receipts,
        }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Bronze":
        return cls(**{name[len("bronze_"):]: tables[name] for name in BRONZE})


def read_landed_table(spark: SparkSession, folder: str, bronze_name: str) -> DataFrame:
    """One landed table read with its declared schema (no schema-inference job over file footers)."""
    path = f"{folder.rstrip('/')}/{LANDED_NAMES[bronze_name]}.parquet"
    return spark.read.schema(BRONZE[bronze_name]).parquet(path)


def read_landed(spark: SparkSession, folder: str) -> Bronze:
    """Bronze DataFrames over the landed Parquet tables in `folder`."""
    return Bronze.from_tables({name: read_landed_table(spark, folder, name) for name in BRONZE})

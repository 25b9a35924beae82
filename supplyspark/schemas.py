"""Declared schemas of every table, so nothing is inferred.

Bronze tables keep source text untouched plus two lineage columns; silver
and gold tables are typed.  `GOLD` is what readers bind to, and the schema
check compares built tables against it.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DateType()
MONEY = DecimalType(12, 2)
VALUE = DecimalType(18, 2)

LINEAGE = [("_ingested_at", TimestampType()), ("_source_file", S)]

# Source columns of each landed feed, in file order.
ITEM_COLUMNS = ["item_code", "category", "item_name", "unit_cost", "uom"]
SUPPLIER_COLUMNS = ["supplier_code", "supplier_name", "country"]
WAREHOUSE_COLUMNS = ["warehouse_code", "warehouse_name", "region"]
PURCHASE_ORDER_COLUMNS = [
    "po_number", "po_line", "supplier_code", "item_code", "warehouse_code",
    "order_date", "ordered_qty", "promised_date", "unit_price",
]
STOCK_ISSUE_COLUMNS = ["issue_date", "item_code", "warehouse_code", "issued_qty"]

PO_REF = _struct(("number", S), ("line", S))
RECEIPT_RECORD = _struct(
    ("receipt_id", S), ("receipt_ts", S), ("warehouse", S), ("po_ref", PO_REF), ("qty", S),
)

BRONZE = {
    "bronze_items": _struct(*[(c, S) for c in ITEM_COLUMNS], *LINEAGE),
    "bronze_suppliers": _struct(*[(c, S) for c in SUPPLIER_COLUMNS], *LINEAGE),
    "bronze_warehouses": _struct(*[(c, S) for c in WAREHOUSE_COLUMNS], *LINEAGE),
    "bronze_purchase_orders": _struct(*[(c, S) for c in PURCHASE_ORDER_COLUMNS], *LINEAGE),
    "bronze_stock_issues": _struct(*[(c, S) for c in STOCK_ISSUE_COLUMNS], *LINEAGE),
    "bronze_goods_receipts": StructType(RECEIPT_RECORD.fields + [StructField(n, t, True) for n, t in LINEAGE]),
}

SILVER = {
    "silver_items": _struct(("item_code", S), ("item_name", S), ("category", S), ("uom", S), ("unit_cost", MONEY)),
    "silver_suppliers": _struct(("supplier_code", S), ("supplier_name", S), ("country", S)),
    "silver_warehouses": _struct(("warehouse_code", S), ("warehouse_name", S), ("region", S)),
    "silver_purchase_orders": _struct(
        ("po_number", S), ("po_line", I), ("supplier_code", S), ("item_code", S), ("warehouse_code", S),
        ("order_date", D), ("promised_date", D), ("ordered_qty", I), ("unit_price", MONEY),
    ),
    "silver_goods_receipts": _struct(
        ("receipt_id", S), ("receipt_ts", TimestampNTZType()), ("receipt_date", D), ("warehouse_code", S),
        ("po_number", S), ("po_line", I), ("received_qty", I),
    ),
    "silver_receipts_quarantine": _struct(
        ("receipt_id", S), ("receipt_ts", S), ("po_number", S), ("qty", S), ("reason", S),
    ),
    "silver_stock_issues": _struct(("issue_date", D), ("item_code", S), ("warehouse_code", S), ("issued_qty", I)),
}

GOLD = {
    "dim_date": _struct(
        ("date", D), ("date_key", I), ("year", I), ("month", I), ("month_name", S),
        ("year_month", I), ("quarter", I), ("fiscal_year", I),
    ),
    "dim_item": _struct(
        ("item_key", L), ("item_code", S), ("item_name", S), ("category", S), ("uom", S), ("unit_cost", MONEY),
    ),
    "dim_supplier": _struct(("supplier_key", L), ("supplier_code", S), ("supplier_name", S), ("country", S)),
    "dim_warehouse": _struct(("warehouse_key", L), ("warehouse_code", S), ("warehouse_name", S), ("region", S)),
    "fact_po_line": _struct(
        ("po_number", S), ("po_line", I), ("supplier_key", L), ("item_key", L), ("warehouse_key", L),
        ("order_date", D), ("promised_date", D), ("ordered_qty", I), ("unit_price", MONEY),
        ("first_receipt_date", D), ("last_receipt_date", D), ("order_value", VALUE), ("received_qty", L),
        ("received_value", VALUE), ("lead_time_days", I), ("is_on_time", I), ("is_in_full", I),
        ("is_otif", I), ("order_date_key", I),
    ),
    "fact_inventory_monthly": _struct(
        ("item_key", L), ("warehouse_key", L), ("year_month", I), ("qty_in", L), ("qty_out", L),
        ("closing_qty", L), ("closing_value", VALUE),
    ),
}

GOLD_TABLES = list(GOLD)
SILVER_TABLES = list(SILVER)
BRONZE_TABLES = list(BRONZE)

CHECK_REPORT = _struct(("check_name", S), ("failures", L))
ROW_COUNTS = _struct(("table_name", S), ("row_count", L))


def conform_to(df, schema: StructType):
    """Select and cast `df`'s columns to exactly `schema`, in its order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

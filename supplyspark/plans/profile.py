"""Profile of the raw feeds: what each source column holds before anything is typed or cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.functions import iso_date, local_timestamp, trim_spaces, whole_int
from supplyspark.schemas import LINEAGE
from supplyspark.sources.landed import LANDED_NAMES, Bronze

# How the conformed tables read the columns that are not text; each returns NULL for an unreadable value.
READERS = {
    "number": lambda text: text.try_cast("int"),
    "money": lambda text: text.try_cast("decimal(12,2)"),
    "date": iso_date,
    "time": local_timestamp,
    "quantity": whole_int,
}
KINDS = {
    "item_master": {"unit_cost": "money"},
    "purchase_orders": {"po_line": "number", "order_date": "date", "ordered_qty": "number", "promised_date": "date",
                        "unit_price": "money"},
    "stock_issues": {"issue_date": "date", "issued_qty": "number"},
    "goods_receipts": {"receipt_ts": "time", "po_ref.line": "number", "qty": "quantity"},
}


def _source_columns(table: DataFrame) -> list[str]:
    """Names of the source's own columns; the fields of a nested reference count one by one."""
    lineage = {name for name, _ in LINEAGE}
    return [f"{f.name}.{inner}" if inner else f.name for f in table.schema.fields if f.name not in lineage
            for inner in (f.dataType.names if f.dataType.typeName() == "struct" else [None])]


def _entries(columns: dict[int, Column], rows: int) -> Column:
    """One row (number, value, rows) for each numbered column."""
    return F.explode(F.array(*[F.struct(F.lit(number).alias("number"), value.alias("value"), F.lit(rows).alias("rows"))
                               for number, value in columns.items()])).alias("entry")


def feed_profile(bronze: Bronze) -> DataFrame:
    """One row per source column: gaps, padding, distinct values, range and unreadable values.

    All feeds are counted value by value in one shuffle.  A frequent value is one row per task by then, and
    every figure follows from the distinct values and how often each occurs.  Columns go by number until the end, as
    their names would take more memory than most values.
    """
    feeds = [(LANDED_NAMES[name], table) for name, table in bronze.tables().items()]
    columns = [(name, c) for name, table in feeds for c in _source_columns(table)]
    nothing = {number: F.lit(None).cast("string") for number in range(len(columns))}
    values = feeds[0][1].sparkSession.range(1).select(_entries(nothing, 0))  # columns without rows are listed, too
    for name, table in feeds:
        values = values.union(table.select(_entries({n: F.col(c) for n, (of, c) in enumerate(columns) if of == name}, 1)))
    counted = values.select("entry.*").groupBy("number", "value").agg(F.sum("rows").alias("rows"))
    value, trimmed = F.col("value"), trim_spaces("value")
    unreadable = F.lit(False)
    for kind, read in READERS.items():
        of_kind = [n for n, (name, c) in enumerate(columns) if KINDS.get(name, {}).get(c) == kind]
        unreadable = F.when(F.col("number").isin(of_kind), value.isNotNull() & read(value).isNull()).otherwise(unreadable)
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("long")
    names = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for name, c in columns])
    return counted.groupBy("number").agg(
        F.sum("rows").cast("long").alias("row_count"),
        rows_where(value.isNull()).alias("null_count"),
        rows_where(trimmed == "").alias("blank_count"),
        rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"),
        rows_where(unreadable).alias("unreadable_count"),
    ).withColumn("named", names[F.col("number")]).select("named.*", "*").drop("named", "number")

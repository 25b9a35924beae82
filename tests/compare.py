"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED = ["item_master", "supplier_master", "warehouse_master", "purchase_orders", "goods_receipts", "stock_issues"]

SPARK_TO_DUCKDB = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP WITH TIME ZONE", "boolean": "BOOLEAN",
}


def data_folder(scale: str) -> str:
    """Folder of landed tables for one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_type_as_duckdb(simple: str) -> str:
    if simple.startswith("decimal"):
        return simple.upper()
    if simple.startswith("array<"):
        return spark_type_as_duckdb(simple[6:-1]) + "[]"
    return SPARK_TO_DUCKDB.get(simple, simple.upper())


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query: names, types, then rows."""
    problems = []
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    want_types = [str(t) for t in rel.types]
    got_cols = df.columns
    got_types = [spark_type_as_duckdb(f.dataType.simpleString()) for f in df.schema.fields]
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
    elif got_types != want_types:
        problems.append(f"types {got_types} != {want_types}")
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(rel.fetchall())
    if got != want:
        missing = [r for r in want if r not in got][:3]
        extra = [r for r in got if r not in want][:3]
        problems.append(f"rows differ: spark {len(got)} vs duckdb {len(want)}; missing {missing}; extra {extra}")
    return problems

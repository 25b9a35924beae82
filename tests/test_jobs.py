"""Ingest, build and publish jobs on small landing folders made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from supplyspark.plans import jobs
from tests.example import ISSUES, ITEMS, ORDERS, RECEIPTS, SUPPLIERS, WAREHOUSES


def _csv(path, header, rows):
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n') or v != v.strip():
            return '"' + v.replace('"', '""') + '"'
        return v
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(header) + "\n")
        for r in rows:
            out.write(",".join(field(v) for v in r) + "\n")


def make_landing(root, items=ITEMS, receipts=RECEIPTS, orders=ORDERS):
    landing = os.path.join(root, "landing")
    os.makedirs(os.path.join(landing, "goods_receipts"))
    _csv(os.path.join(landing, "items.csv"), ["item_code", "category", "item_name", "unit_cost", "uom"], items)
    _csv(os.path.join(landing, "suppliers.csv"), ["supplier_code", "supplier_name", "country"], SUPPLIERS)
    _csv(os.path.join(landing, "warehouses.csv"), ["warehouse_code", "warehouse_name", "region"], WAREHOUSES)
    _csv(os.path.join(landing, "purchase_orders.csv"),
         ["po_number", "po_line", "supplier_code", "item_code", "warehouse_code", "order_date", "ordered_qty",
          "promised_date", "unit_price"], orders)
    _csv(os.path.join(landing, "stock_issues.csv"), ["issue_date", "item_code", "warehouse_code", "issued_qty"],
         ISSUES)
    half = len(receipts) // 2
    for name, part in [("grn_a.json", receipts[:half]), ("grn_b.json", receipts[half:])]:
        records = [{"receipt_id": r[0], "receipt_ts": r[1], "warehouse": r[2],
                    "po_ref": None if r[3] is None else {"number": r[3][0], "line": int(r[3][1])},
                    "qty": None if r[4] is None else (int(r[4]) if r[4].lstrip("-").isdigit() else r[4])}
                   for r in part]
        with open(os.path.join(landing, "goods_receipts", name), "w") as out:
            json.dump(records, out)
    return landing


# Made-up master names with commas, quotes, line breaks, padding and accents.
TRICKY_ITEMS = [
    (" itm-1 ", "Spares", 'Bearing, "sealed"\nsecond line', "10.00", "ea"),
    ("ITM-2", "Packaging", "  Boîte µ-fine  ", "2.50", "EA"),
]


def test_csv_and_json_round_trip(spark, scratch):
    landing = make_landing(scratch, items=TRICKY_ITEMS)
    tables = jobs.read_landing(spark, landing, dt.datetime(2026, 4, 2, 5, 30))
    items = sorted(tuple(r) for r in tables["bronze_items"].select(
        "item_code", "category", "item_name", "unit_cost", "uom").collect())
    assert items == sorted(TRICKY_ITEMS)
    assert {r[0] for r in tables["bronze_items"].select("_source_file").collect()} == {"items.csv"}
    receipts = tables["bronze_goods_receipts"]
    assert receipts.count() == len(RECEIPTS)
    row = receipts.where(F.col("receipt_id") == "G2").first()
    assert (row["qty"], row["po_ref"]["line"]) == ("60", "2")
    assert all(r[0].endswith(".json") and "goods_receipts/" in r[0]
               for r in receipts.select("_source_file").collect())


def test_truncated_json_fails_the_load(spark, scratch):
    landing = make_landing(scratch)
    with open(os.path.join(landing, "goods_receipts", "grn_c.json"), "w") as out:
        out.write('[{"receipt_id": "G9", "qty": 1')
    bronze = os.path.join(scratch, "bronze")
    with pytest.raises(Exception):
        jobs.bronze_load(spark, landing, bronze).collect()
    assert jobs.current_version(spark, bronze) is None


def test_ragged_csv_fails(spark, scratch):
    landing = make_landing(scratch)
    with open(os.path.join(landing, "stock_issues.csv"), "a") as out:
        out.write("2024-05-01,ITM-1\n")
    with pytest.raises(Exception):
        jobs.read_landing(spark, landing, tables=["bronze_stock_issues"])["bronze_stock_issues"].collect()


def test_restart_after_stop_equals_one_run(spark, scratch):
    landing = make_landing(scratch)
    root = os.path.join(scratch, "lake")

    def stop(step):
        if step == "silver":
            raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        jobs.daily_load(spark, landing, root, after_step=stop)
    assert jobs.current_version(spark, os.path.join(root, "published")) is None
    jobs.daily_load(spark, landing, root)
    first = {n: sorted(map(tuple, df.collect())) for n, df in jobs.published_gold(spark, root).items()}
    jobs.daily_load(spark, landing, root)
    again = {n: sorted(map(tuple, df.collect())) for n, df in jobs.published_gold(spark, root).items()}
    assert first == again
    assert len(first["fact_po_line"]) == 5

"""Incremental refresh, issue cost and restated stock against full builds and plain-Python versions (all rows made up)."""

import datetime as dt
import random
import subprocess
import sys
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from supplyspark.functions import year_month
from supplyspark.plans import outages, restatement, valuation
from supplyspark.plans.layers import Lakehouse
from supplyspark.schemas import BRONZE
from tests import example

MONTHS = [(2024, m) for m in range(1, 9)]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A model over random orders, receipts and issues: late, repeated, contradicting and faulty receipts over seven loads."""
    draw = random.Random(3)
    orders = [(f"PO-{i}", "1", draw.choice(["SUP-A", "SUP-B", "SUP-X"]), draw.choice(["ITM-1", "ITM-2", "ITM-3"]), draw.choice(["WH-N", "WH-S"]),
               f"2024-{draw.randrange(1, 6):02d}-{draw.randrange(1, 29):02d}", str(draw.randrange(0, 40)), f"2024-0{draw.randrange(2, 9)}-15",
               draw.choice(["1.25", "3.10", "2.00", None])) for i in range(40)]
    receipts = []
    for i in range(260):
        year, month = draw.choice(MONTHS[:7])
        loaded = dt.datetime(2024, min(month + draw.choice([1, 1, 1, 2, 3]), 9), draw.choice([1, 1, 1, 2]), 0, 0)
        row = (f"G{i:03d}", f"2024-{month:02d}-{draw.randrange(1, 29):02d}T0{draw.randrange(10)}:00:00", draw.choice(["WH-N", " wh-s", "WH-?"]),
               (f"PO-{draw.randrange(43)}", "1"), draw.choice(["1", "7", "12", "30", "0", "x"]))
        receipts.append((*row, loaded, "a.json"))
        if draw.random() < 0.2:  # a copy of the same id with another quantity, in the same load or later
            receipts.append((*row[:4], "5", draw.choice([loaded, dt.datetime(2024, 9, 20)]), "b.json"))
    receipts += [(None, "2024-03-03", "WH-N", None, "4", dt.datetime(2024, 4, 1), "a.json")] * 2
    issues = [(f"2024-{draw.randrange(1, 9):02d}-10", draw.choice(["ITM-1", "itm-2", "ITM-9"]), draw.choice(["WH-N", "WH-S"]), str(draw.randrange(-2, 60)))
              for _ in range(60)]
    folder = tmp_path_factory.mktemp("receipts")
    spark.createDataFrame(receipts, BRONZE["bronze_goods_receipts"]).repartition(3).write.parquet(f"{folder}/all")
    bronze = example.bronze(spark, orders=orders, issues=issues, items=[*example.ITEMS, ("ITM-3", "Spares", "Belt", None, "EA")])
    return Lakehouse(spark, replace(bronze, goods_receipts=spark.read.schema(BRONZE["bronze_goods_receipts"]).parquet(f"{folder}/all")),
                     calendar=example.CALENDAR)


def rows(table):
    return sorted(map(repr, table.collect()))


def up_to(model, load):
    """The same model without the receipts loaded later."""
    early = model.bronze.goods_receipts.where(F.col("_ingested_at") <= F.lit(load))
    return Lakehouse(model.spark, replace(model.bronze, goods_receipts=early), calendar=example.CALENDAR)


def without(model, wrong):
    """The same model without the receipts that `wrong` holds for."""
    return Lakehouse(model.spark, replace(model.bronze, goods_receipts=model.bronze.goods_receipts.where(~wrong)), calendar=example.CALENDAR)


def test_issued_units_cost_what_was_paid_for_them_in_turn(made_up):
    m = made_up
    prices = {(r["po_number"], r["po_line"]): r for r in m.silver_purchase_orders.collect()}
    paid, wanted = defaultdict(list), defaultdict(lambda: [0, 0, Decimal(0)])
    for r in sorted(m.silver_goods_receipts.collect(), key=lambda r: (r["receipt_ts"], r["receipt_id"])):
        line = prices[r["po_number"], r["po_line"]]
        paid[line["item_code"], r["warehouse_code"]] += [line["unit_price"]] * r["received_qty"]
    for r in sorted(m.silver_stock_issues.collect(), key=lambda r: r["issue_date"]):
        if r["item_code"] not in ("ITM-1", "ITM-2"):
            continue
        out = wanted[r["warehouse_code"], r["issue_date"].year * 100 + r["issue_date"].month]
        units = paid[r["item_code"], r["warehouse_code"]]
        for _ in range(r["issued_qty"]):
            price = units.pop(0) if units else None
            out[0] += 1
            out[1] += price is None
            out[2] += price or 0
    got = valuation.issued_stock_cost(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues, m.silver_items, m.silver_warehouses)
    assert {(r[0], r[1]): [r[2], r[3], r[4]] for r in got.collect()} == dict(wanted)
    assert any(v[1] for v in wanted.values()) and any(v[2] for v in wanted.values())


def test_late_receipts_restate_the_months_closed_before_they_came(spark, made_up):
    m = made_up
    months = lambda a, b: [y * 100 + k for y in (2024,) for k in range(1, 13) if a <= y * 100 + k <= b]
    inventory = m.fact_inventory_monthly.collect()
    houses = {r["warehouse_key"]: r["warehouse_code"] for r in m.dim_warehouse.collect()}
    newest = max(r["year_month"] for r in inventory)
    wanted = {}
    for pair in {(r["item_key"], r["warehouse_key"]) for r in inventory}:
        own = {r["year_month"]: r["closing_qty"] for r in inventory if (r["item_key"], r["warehouse_key"]) == pair}
        for month in months(min(own), newest):
            row = wanted.setdefault((houses[pair[1]], month), [0, 0, Decimal(0)])
            row[0] += own[max(k for k in own if k <= month)]
    items = {r["po_number"]: r["item_code"] for r in m.silver_purchase_orders.collect()}
    costs = {r["item_code"]: r["unit_cost"] for r in m.dim_item.collect()}
    for r in m.classified_receipts.where("reason is null").collect():
        house = r["warehouse"].strip().upper()
        for month in months(r["_ts"].year * 100 + r["_ts"].month, newest):
            closed = dt.datetime(month // 100, month % 100 + 1, 2)
            if r["_ingested_at"] >= closed and house in houses.values():
                wanted[house, month][1] += r["_qty"]
                wanted[house, month][2] += r["_qty"] * (costs[items[r["_po_number"]]] or 0)
    got = restatement.restated_stock(m.fact_inventory_monthly, m.classified_receipts, m.silver_purchase_orders, m.dim_item, m.dim_warehouse)
    assert {(r[0], r[1]): list(r)[2:] for r in got.collect()} == {k: [now - late, now, late, value] for k, (now, late, value) in wanted.items()}
    assert any(v[1] for v in wanted.values())


def test_days_out_of_stock_equal_a_walk_through_the_calendar(made_up):
    m = made_up
    lines = {r["po_number"]: r["item_code"] for r in m.silver_purchase_orders.collect()}
    moves = [(lines[r["po_number"]], r["warehouse_code"], r["receipt_date"], r["received_qty"]) for r in m.silver_goods_receipts.collect()]
    moves += [(r["item_code"], r["warehouse_code"], r["issue_date"], -r["issued_qty"]) for r in m.silver_stock_issues.collect()]
    changes = defaultdict(Counter)
    for item, house, day, qty in moves:
        if item in ("ITM-1", "ITM-2", "ITM-3") and house in ("WH-N", "WH-S"):
            changes[item, house][day] += qty
    newest = max(day for own in changes.values() for day in own)
    end, wanted = dt.date(newest.year, newest.month + 1, 1), {}
    for pair, own in changes.items():
        day, balance, runs, tracked = min(own), 0, [0], 0
        while day < end:
            balance, tracked = balance + own[day], tracked + 1
            runs = [*runs[:-1], runs[-1] + 1] if balance <= 0 else [*runs, 0]
            day += dt.timedelta(1)
        wanted[pair] = (tracked, sum(runs), sum(r > 0 for r in runs), max(runs), runs[-1])
    got = outages.out_of_stock_days(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues, m.silver_items, m.silver_warehouses)
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == wanted
    assert any(v[2] > 1 for v in wanted.values()) and any(v[4] for v in wanted.values())


def test_a_later_application_finds_and_replaces_tables_by_name(tmp_path):
    """Two applications one after the other, each a process of its own, with the same warehouse."""
    program = """if True:
        import sys
        from supplyspark import catalog
        from supplyspark.session import build_session
        from supplyspark.sources.sinks import current_table, replace_table
        spark = build_session("local[1]", **{"spark.sql.warehouse.dir": sys.argv[1]})
        folder = catalog.table_folder(spark, "silver_items")
        if sys.argv[2] == "second":
            assert current_table(spark, folder).count() == 3
        replace_table(spark.range(3 if sys.argv[2] == "first" else 5), folder)
        print("rows", current_table(spark, folder).count())
    """
    root = str(Path(__file__).resolve().parents[1])
    for name, count in (("first", 3), ("second", 5)):
        done = subprocess.run([sys.executable, "-c", program, str(tmp_path), name], cwd=root, capture_output=True, text=True, timeout=300)
        assert f"rows {count}" in done.stdout, done.stderr[-2000:]

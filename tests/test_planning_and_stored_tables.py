"""Planning reports on hand-worked rows, the feed profile, and jobs over stored tables (all rows made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from supplyspark.plans import jobs, planning, profile, reports
from supplyspark.plans.receipts import classify_receipts
from supplyspark.sources import storage
from tests import example


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _inventory(spark, rows):
    return spark.createDataFrame(rows, "item_key long, warehouse_key long, year_month int, qty_out long, closing_qty long")


def _items(spark, costs):
    return spark.createDataFrame([(k, f"I{k}", c) for k, c in costs.items()], "item_key long, item_code string, unit_cost string"
                                 ).withColumn("unit_cost", F.col("unit_cost").cast("decimal(12,2)"))


def test_item_that_crosses_a_limit_keeps_the_better_class(spark):
    inventory = _inventory(spark, [(1, 1, 202401, 50, 0), (1, 2, 202402, 30, 0), (2, 1, 202401, 15, 0), (3, 1, 202401, 5, 0),
                                   (5, 1, 202401, 9, 0)])
    items = _items(spark, {1: "1.00", 2: "1.00", 3: "1.00", 4: "1.00", 5: None})
    rows = planning.abc_item_classes(inventory, items).orderBy("value_rank").collect()
    assert [(r.value_rank, r.item_code, int(r.consumption_value), r.cumulative_share, r.abc_class) for r in rows] == [
        (1, "I1", 80, 0.8, "A"), (2, "I2", 15, 0.95, "B"), (3, "I3", 5, 1.0, "C"), (4, "I4", 0, 1.0, "C"), (5, "I5", 0, 1.0, "C")]


def test_items_without_any_issue_have_no_share(spark):
    rows = planning.abc_item_classes(_inventory(spark, []), _items(spark, {1: "1.00"})).collect()
    assert [(r.cumulative_share, r.abc_class) for r in rows] == [(None, "C")]


def test_sourcing_compares_the_suppliers_of_an_item(spark):
    m = example.model(spark)
    rows = {(r.item_code, r.supplier_code): r for r in
            planning.item_sourcing_comparison(m.fact_po_line, m.dim_item, m.dim_supplier).collect()}
    a, b = rows["ITM-1", "SUP-A"], rows["ITM-1", "SUP-B"]
    assert (a.po_lines, a.ordered_qty, a.avg_unit_price, a.otif_rate, a.item_suppliers) == (1, 10, 11.0, 1.0, 2)
    assert (b.po_lines, b.ordered_qty, b.avg_unit_price, b.price_ratio, b.delivered_lines, b.otif_rate) == (2, 25, 10.0, 1.0, 2, 0.5)
    assert a.price_ratio == pytest.approx(1.1)
    undelivered = rows["ITM-2", "SUP-C"]
    assert (undelivered.delivered_lines, undelivered.otif_rate) == (0, None)


def test_reorder_point_is_rounded_up_and_old_demand_is_left_out(spark):
    inventory = _inventory(spark, [(1, 1, 202403, 1000, 7), (1, 1, 202404, 365, 5), (1, 1, 202503, 1, 4), (2, 1, 202403, 9, 0),
                                   (3, 1, 202501, 8, -2)])
    fact = spark.createDataFrame([(1, 1, 10, 4, 10, "x"), (1, 2, 10, 10, 10, "x"), (1, 1, 3, 5, 10, "x"), (3, 1, 6, 0, None, None)],
                                 "item_key long, warehouse_key long, ordered_qty int, received_qty long, lead_time_days int, "
                                 "first_receipt_date string")
    warehouses = spark.createDataFrame([(1, "W1"), (2, "W2")], "warehouse_key long, warehouse_code string")
    rows = planning.reorder_plan(inventory, fact, _items(spark, {1: "1", 2: "1", 3: "1"}), warehouses).orderBy("item_code").collect()
    # 366 units a year and ten days of lead time: 10.03 units, so 11; four in stock and six on order leave one.
    assert [tuple(r) for r in rows] == [("I1", "W1", 366, 4, 6, 10.0, 11, 1), ("I3", "W1", 8, -2, 6, None, None, None)]


def test_profile_counts_gaps_padding_and_unreadable_values(spark):
    orders = [("PO-1", "1", " S", "I", "", "2024-13-01", "x", None, "1.5"), ("PO-1", "1", "S", "I", "  ", "2024-01-01", "7", None, "1.5")]
    rows = {(r.table_name, r.column_name): r for r in
            profile.feed_profile(example.bronze(spark, orders=orders, issues=[])).collect()}
    assert len(rows) == 30
    get = lambda column, *names: tuple(rows["purchase_orders", column][n] for n in names)
    assert get("supplier_code", "padded_count", "distinct_count", "min_value", "max_value", "max_length") == (1, 2, " S", "S", 2)
    assert get("warehouse_code", "blank_count", "padded_count") == (2, 0)
    assert get("promised_date", "null_count", "distinct_count", "min_value", "unreadable_count") == (2, 0, None, 0)
    assert [get(c, "unreadable_count")[0] for c in ("order_date", "ordered_qty", "unit_price")] == [1, 1, 0]
    assert rows["stock_issues", "issued_qty"].row_count == 0
    assert rows["goods_receipts", "po_ref.line"].row_count == len(example.RECEIPTS)


GOOD = '{"receipt_id": "G\\u00e9\\n1", "qty": 12.50, "po_ref": {"number": "P", "line": 1}, "warehouse": null}'


@pytest.mark.parametrize("bad", ['{"receipt_id": "G2"', '[{"receipt_id": "G2"}]', "null", "", '{"qty": "1"} {"qty": "2"}',
                                 '{"qty": "1"}, {"qty": "2"}', '{"qty": "1"}]'])
def test_a_malformed_line_leaves_the_earlier_receipts_in_place(spark, scratch, bad):
    path = f"{scratch}/history.jsonl"
    with open(path, "w") as out:
        out.write(GOOD + "\n")
    jobs.load_receipt_history(spark, path, f"{scratch}/bronze")
    before = jobs.current_version(spark, f"{scratch}/bronze")
    with open(f"{scratch}/broken.jsonl", "w") as out:
        out.write(f"{GOOD}\n{bad}\n{GOOD}\n")
    with pytest.raises(Exception):
        jobs.load_receipt_history(spark, f"{scratch}/broken.jsonl", f"{scratch}/bronze")
    assert jobs.current_version(spark, f"{scratch}/bronze") == before


def test_replay_gives_the_tables_of_one_classification_with_all_orders(spark, scratch):
    receipts = [*example.RECEIPTS, ("G9", "not a time", "WH-S", ("PO-4", "1"), "3"), ("G10", "2025-02-09", "WH-S", ("PO-4", "1"), "3")]
    m = example.model(spark, receipts=receipts)
    orders = m.silver_purchase_orders
    jobs.store_receipts(spark, classify_receipts(m.bronze.goods_receipts, orders.where("po_number < 'PO-3'")), scratch)
    assert {r.receipt_id for r in jobs.replay_quarantine(spark, scratch, orders).collect()} == {"G5", "G10"}
    after = jobs.stored_receipts(spark, scratch)
    assert _same(after["silver_goods_receipts"], m.silver_goods_receipts)
    assert _same(after["silver_receipts_quarantine"], m.silver_receipts_quarantine)
    assert jobs.replay_quarantine(spark, scratch, orders).count() == 0


def test_reports_come_from_published_gold_and_change_together(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.refresh_reports(spark, scratch)
    m = example.model(spark)
    jobs.export_gold(spark, m.gold_tables(), f"{scratch}/gold")
    storage.set_current(spark, f"{scratch}/published", f"{scratch}/gold")
    counts = {r.report_name: r.row_count for r in jobs.refresh_reports(spark, scratch).collect()}
    kept = jobs.stored_reports(spark, scratch)
    assert _same(kept["supplier_scorecard"], reports.supplier_scorecard(m.fact_po_line, m.dim_supplier))
    assert _same(kept["stock_position"], reports.stock_position(m.fact_inventory_monthly, m.dim_item, m.dim_warehouse))
    assert counts == {name: report.count() for name, report in kept.items()}

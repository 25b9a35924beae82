"""Exact values on the hand-worked example: facts, reports, measures and checks."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from supplyspark.plans import measures, reports
from tests.example import model


@pytest.fixture(scope="module")
def m(spark):
    return model(spark)


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def _sorted(rows):
    return sorted(rows, key=_key)


def _rows(df, *cols):
    return _sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_receipt_reasons(m):
    got = _rows(m.receipt_classification, "receipt_id", "reason")
    assert got == _sorted([("G1", None), ("G1", "duplicate_receipt_id"), ("G2", None), ("G3", None), ("G4", None),
                           ("G5", None), ("G6", "non_positive_qty"), ("G7", "unknown_po_line"),
                           ("G8", "non_positive_qty")])


def test_accepted_receipts_are_conformed(m):
    rows = {r["receipt_id"]: r for r in m.silver_goods_receipts.collect()}
    assert sorted(rows) == ["G1", "G2", "G3", "G4", "G5"]
    assert rows["G1"]["warehouse_code"] == "WH-N"
    assert str(rows["G1"]["receipt_date"]) == "2024-01-20"


def test_fact_po_line(m):
    fact = m.fact_po_line
    got = _rows(fact, "po_number", "po_line", "order_value", "received_qty", "received_value", "lead_time_days",
                "is_on_time", "is_in_full", "is_otif")
    assert got == _sorted([
        ("PO-1", 1, D("110.00"), 10, D("110.00"), 10, 1, 1, 1),
        ("PO-1", 2, D("200.00"), 100, D("200.00"), 7, 1, 1, 0),
        ("PO-2", 1, D("190.00"), 15, D("142.50"), 7, 0, 0, 0),
        ("PO-3", 1, D("60.00"), 6, D("72.00"), 9, 1, 1, 1),
        ("PO-4", 1, D("18.00"), 0, D("0.00"), None, 0, 0, 0),
    ])


def test_fact_inventory_monthly(m):
    inv = (m.fact_inventory_monthly.join(m.dim_item, "item_key").join(m.dim_warehouse, "warehouse_key"))
    got = _rows(inv, "item_code", "warehouse_code", "year_month", "qty_in", "qty_out", "closing_qty", "closing_value")
    assert got == _sorted([
        ("ITM-1", "WH-N", 202401, 10, 4, 6, D("60.00")),
        ("ITM-1", "WH-N", 202501, 6, 0, 12, D("120.00")),
        ("ITM-1", "WH-S", 202403, 15, 0, 15, D("150.00")),
        ("ITM-1", "WH-S", 202404, 0, 20, -5, D("-50.00")),
        ("ITM-2", "WH-N", 202401, 60, 0, 60, D("150.00")),
        ("ITM-2", "WH-N", 202402, 40, 30, 70, D("175.00")),
    ])


def test_supplier_scorecard(m):
    got = _rows(reports.supplier_scorecard(m.fact_po_line, m.dim_supplier), "supplier_code", "po_lines", "otif_pct",
                "on_time_pct", "in_full_pct", "avg_lead_time_days", "order_value")
    assert got == _sorted([("SUP-A", 2, D("50.0"), D("100.0"), D("100.0"), 8, D("310.00")),
                           ("SUP-B", 2, D("50.0"), D("50.0"), D("50.0"), 8, D("250.00"))])


def test_stock_position_and_value(m):
    got = _rows(reports.stock_position(m.fact_inventory_monthly, m.dim_item, m.dim_warehouse),
                "warehouse_name", "category", "closing_qty", "closing_value")
    assert got == _sorted([("North", "Packaging", 70, D("175.00")), ("North", "Spares", 12, D("120.00")),
                           ("South", "Spares", -5, D("-50.00"))])
    assert reports.total_stock_value(m.fact_inventory_monthly).first()[0] == D("245.00")


def test_delivery_kpis_and_top_suppliers(m):
    k = reports.delivery_kpis(m.fact_po_line).first()
    assert (k.otif_pct, k.on_time_pct, k.in_full_pct, k.median_lead_time_days) == (50.0, 75.0, 75.0, 8.0)
    worst = _rows(reports.top_suppliers(m.fact_po_line, m.dim_supplier), "position", "supplier_code", "otif_pct")
    assert worst == _sorted([(1, "SUP-A", 50.0), (2, "SUP-B", 50.0)])


def test_ungrouped_delivery_measures(m):
    names = ["po_lines", "order_value", "received_value", "delivered_lines", "otif_rate", "on_time_rate",
             "in_full_rate", "avg_lead_time"]
    row = measures.delivery_measures(m.fact_po_line, m.dimensions, [], names).first()
    assert tuple(row) == (5, D("578.00"), D("524.50"), 4, 0.5, 0.75, 0.75, 8.25)


def test_prior_year_and_change(m):
    by_year = {r["year"]: r for r in measures.otif_with_prior_year(m.fact_po_line, m.dimensions, ["year"]).collect()}
    assert by_year[2025]["otif_rate_py"] == pytest.approx(1 / 3)
    assert by_year[2025]["otif_change_pts"] == pytest.approx(66.6667, abs=1e-3)
    assert by_year[2024]["otif_rate_py"] is None and by_year[2024]["otif_change_pts"] is None
    month = {r["year_month"]: r for r in
             measures.otif_with_prior_year(m.fact_po_line, m.dimensions, ["year_month"]).collect()}
    assert month[202502]["otif_rate_py"] == 0.0 and month[202502]["otif_change_pts"] is None


def test_supplier_rank(m):
    rates = measures.delivery_measures(m.fact_po_line, m.dimensions, ["supplier_code"], ["otif_rate"])
    ranked = measures.rank_within(rates, [], "otif_rate", "otif_rank")
    assert _rows(ranked, "supplier_code", "otif_rank") == _sorted([("SUP-A", 2), ("SUP-B", 2), ("SUP-C", 1)])


def test_inventory_measures(m):
    star = measures.inventory_star(m.fact_inventory_monthly, m.dimensions, [])
    closing = star.withColumn("_all", F.lit(1))
    q = measures.semi_additive_closing(closing, ["_all"], "closing_qty", "q").first()
    v = measures.semi_additive_closing(closing, ["_all"], "closing_value", "v").first()
    assert (q["year_month"], q["q"], v["v"]) == (202501, 12, D("120.00"))
    flows = star.agg(F.sum("qty_in"), F.sum("qty_out")).first()
    assert tuple(flows) == (131, 54)


def test_inventory_refuses_unrelated_dimensions(m):
    with pytest.raises(ValueError):
        measures.inventory_star(m.fact_inventory_monthly, m.dimensions, ["supplier_code"])
    with pytest.raises(ValueError):
        measures.inventory_slice(m.fact_inventory_monthly, m.dimensions, ["region"], where={"fiscal_year": 2025})


def test_named_measures(m):
    d = m.dimensions
    assert measures.po_lines_measure(m.fact_po_line, d).first()[0] == 5
    assert measures.otif_rate_measure(m.fact_po_line, d, ["supplier_code"], {"supplier_code": "SUP-B"}).first()[1] == 0.5
    ranks = {r[0]: r[1] for r in measures.supplier_otif_rank(m.fact_po_line, d, ["supplier_code"]).collect()}
    assert ranks == {"SUP-A": 2, "SUP-B": 2, "SUP-C": 1}
    assert measures.supplier_otif_rank(m.fact_po_line, d, ["year"]).where("supplier_otif_rank IS NOT NULL").count() == 0
    change = {r[0]: r[1] for r in measures.otif_change_pts(m.fact_po_line, d, ["year"]).collect()}
    assert change[2025] == pytest.approx(66.6667, abs=1e-3) and change[2024] is None
    inv = m.fact_inventory_monthly
    assert tuple(measures.closing_stock_qty(inv, d).first()) == (202501, 12)
    assert tuple(measures.closing_stock_value(inv, d).first()) == (202501, D("120.00"))
    assert measures.qty_received(inv, d).first()[0] == 131 and measures.qty_issued(inv, d).first()[0] == 54
    by_wh = {r[0]: r[1] for r in measures.qty_issued(inv, d, ["warehouse_code"]).collect()}
    assert by_wh == {"WH-N": 34, "WH-S": 20}

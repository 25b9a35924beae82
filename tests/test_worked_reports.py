"""Operational reports and the prior-year rate, worked out by hand on the made-up example."""

import datetime as dt
from decimal import Decimal as D

import pytest

from supplyspark.plans import analysis, measures, reports
from tests.example import model


@pytest.fixture(scope="module")
def m(spark):
    return model(spark).materialize("classified_receipts", "fact_po_line", "fact_inventory_monthly")


def rows(table):
    return {tuple(r) for r in table.collect()}


def test_prior_year_rate_covers_leap_days_and_months_without_lines_of_their_own(m):
    # The order of 29 February 2024 counts for February 2025; nothing was ordered in 2026.
    assert rows(measures.otif_prior_year(m.fact_po_line, m.dimensions, ["category", "year_month"])) == {
        ("Spares", 202501, 1.0), ("Packaging", 202501, 0.0), ("Spares", 202502, 0.0), ("Spares", 202601, 1.0), ("Packaging", 202602, None)}


def test_backlog_and_over_receipts(m):
    assert rows(analysis.open_po_backlog(m.fact_po_line, m.dim_supplier)) == {
        ("SUP-B", 1, 5, D("47.50"), dt.date(2024, 2, 29), 0), ("SUP-C", 1, 8, D("18.00"), dt.date(2025, 2, 1), 1)}
    assert rows(analysis.over_receipt_lines(m.fact_po_line, m.dim_supplier)) == {("PO-3", 1, "SUP-B", 5, 6, 1, D("12.00"))}


def test_lead_times_and_delays(m):
    assert rows(analysis.supplier_median_lead_time(m.fact_po_line, m.dim_supplier)) == {("SUP-A", 2, 8.5, 7, 10), ("SUP-B", 2, 8.0, 7, 9)}
    assert rows(analysis.delivery_delay_histogram(m.fact_po_line, m.dim_supplier)) == {
        ("SUP-A", 0, 1), ("SUP-A", -3, 1), ("SUP-B", 2, 1), ("SUP-B", -1, 1)}


def test_points_of_otif_lost_by_supplier(spark, m):
    assert rows(reports.otif_loss(m.fact_po_line, m.dim_supplier)) == {
        ("SUP-A", 2, 1, 0, 1, 0, 0, 25.0, 25.0, 0.0), ("SUP-B", 2, 1, 0, 0, 0, 1, 25.0, 0.0, 0.0)}
    # PO-2 received 15 of 20: had it been promised for later, it would only be short.
    for promised, loss in (("2024-03-10", (0, 0, 1, 0, 100.0, 0.0, 100.0)), (None, (1, 0, 0, 0, 100.0, 0.0, 0.0))):
        changed = model(spark, orders=[("PO-2", "1", "SUP-B", "ITM-1", "WH-S", "2024-02-29", "20", promised, "9.50")])
        assert rows(reports.otif_loss(changed.fact_po_line, changed.dim_supplier)) == {("SUP-B", 1, 1, *loss)}


def test_prices_and_spend(m):
    assert rows(analysis.purchase_price_variance(m.fact_po_line, m.dim_supplier, m.dim_item)) == {
        ("SUP-A", 2, D("310.00"), D("350.00"), D("-40.00")), ("SUP-B", 2, D("250.00"), D("250.00"), D("0.00")),
        ("SUP-C", 1, D("18.00"), D("20.00"), D("-2.00"))}
    assert rows(analysis.spend_cube(m.fact_po_line, m.dim_supplier, m.dim_item, m.dim_date)) == {
        ("India", "Spares", 2024, 2, D("300.00"), D("252.50")), ("India", "Packaging", 2024, 1, D("200.00"), D("200.00")),
        ("India", "Spares", 2025, 1, D("60.00"), D("72.00")), ("Japan", "Packaging", 2025, 1, D("18.00"), D("0.00"))}
    assert rows(reports.total_order_value(m.fact_po_line)) == {(5, D("578.00"), D("524.50"))}


def test_stock_reports(m):
    assert rows(analysis.negative_stock_pairs(m.fact_inventory_monthly, m.dim_item, m.dim_warehouse)) == {("ITM-1", "WH-S", 202404, 1, -5, -5)}
    assert rows(measures.inventory_slice(m.fact_inventory_monthly, m.dimensions, ["region"],
                                         {"category": "Spares", "year_month": (202501, 202512)})) == {("North", 6, 0, 12)}
    dense = analysis.dense_stock_to_date(m.fact_inventory_monthly).join(m.dim_item, "item_key").join(m.dim_warehouse, "warehouse_key")
    got = {(r["item_code"], r["warehouse_code"], r["year_month"]): (r["qty_in"], r["qty_out"], r["closing_qty"], r["closing_value"])
           for r in dense.collect()}
    months = [202401 + i for i in range(12)] + [202501]
    assert got == {
        **{("ITM-1", "WH-N", k): (10, 4, 6, D("60.00")) if k == 202401 else (0, 0, 6, D("60.00")) for k in months[:-1]},
        ("ITM-1", "WH-N", 202501): (6, 0, 12, D("120.00")),
        ("ITM-1", "WH-S", 202403): (15, 0, 15, D("150.00")),
        **{("ITM-1", "WH-S", k): (0, 20 if k == 202404 else 0, -5, D("-50.00")) for k in months[3:]},
        ("ITM-2", "WH-N", 202401): (60, 0, 60, D("150.00")),
        **{("ITM-2", "WH-N", k): (40, 30, 70, D("175.00")) if k == 202402 else (0, 0, 70, D("175.00")) for k in months[1:]}}


def test_summary_of_a_run(m):
    summary = reports.kpi_summary(m.fact_po_line, m.dim_supplier, m.fact_inventory_monthly, m.silver_receipts_quarantine,
                                  m.bronze.goods_receipts, m.silver_goods_receipts).first()
    assert tuple(summary) == (50.0, 75.0, 75.0, 8.0, ["SUP-A", "SUP-B"], D("245.00"), 1, 2, 1, 0, 9, 5, 5, 6)

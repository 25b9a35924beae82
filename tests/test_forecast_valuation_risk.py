"""Forecast and FIFO valuation against plain-Python versions on made-up rows; risk model quality."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from supplyspark.plans import forecast, risk, valuation
from tests.compare import data_folder


def _smooth(series, alpha):
    level = None
    for x in series:
        level = x if level is None else alpha * x + (1 - alpha) * level
    return level


def test_forecast_matches_recursive_smoothing(spark):
    rng = random.Random(3)
    issues = []
    for pair in [("I1", "W1"), ("I2", "W1"), ("I1", "W2")]:
        for month in range(1, 13):
            if rng.random() < 0.7:
                for _ in range(rng.randint(1, 3)):
                    issues.append((dt.date(2024, month, rng.randint(1, 28)), pair[0], pair[1], rng.randint(1, 50)))
    issues.append((dt.date(2024, 5, 3), "UNKNOWN", "W1", 7))
    df = spark.createDataFrame(issues, "issue_date date, item_code string, warehouse_code string, issued_qty int")
    items = spark.createDataFrame([("I1",), ("I2",)], "item_code string")
    warehouses = spark.createDataFrame([("W1",), ("W2",)], "warehouse_code string")
    got = {(r.item_code, r.warehouse_code): r for r in
           forecast.item_demand_forecast(df, items, warehouses, 202412, alpha=0.3).collect()}
    assert set(got) == {("I1", "W1"), ("I2", "W1"), ("I1", "W2")}
    for pair, row in got.items():
        monthly = {}
        for d, i, w, q in issues:
            if (i, w) == pair:
                monthly[d.month] = monthly.get(d.month, 0) + q
        first = min(monthly)
        want = _smooth([monthly.get(m, 0) for m in range(first, 13)], 0.3)
        back = _smooth([monthly.get(m, 0) for m in range(first, 12)], 0.3) if first < 12 else None
        assert row.forecast_month == 202501
        assert row.forecast_qty == pytest.approx(want)
        assert row.backtest_qty == pytest.approx(back or 0.0)
        assert row.last_month_qty == monthly.get(12, 0)


def test_fifo_value_matches_layer_walk(spark):
    # Made-up receipts: (id, day, item, warehouse, qty, price); issues consume the oldest first.
    receipts = [("R1", 1, "I1", "W1", 10, "2.00"), ("R2", 5, "I1", "W1", 5, "3.00"), ("R3", 9, "I1", "W1", 4, "5.00"),
                ("R4", 2, "I2", "W1", 3, "1.00"), ("R5", 3, "I1", "W2", 6, "4.00")]
    issued = {("I1", "W1"): 12, ("I2", "W1"): 5, ("I1", "W2"): 0}
    rec = spark.createDataFrame(
        [(rid, dt.date(2024, 1, day), w, f"PO-{rid}", 1, q) for rid, day, i, w, q, p in receipts],
        "receipt_id string, receipt_date date, warehouse_code string, po_number string, po_line int, received_qty int")
    po = spark.createDataFrame([(f"PO-{rid}", 1, i, Decimal(p)) for rid, day, i, w, q, p in receipts],
                               "po_number string, po_line int, item_code string, unit_price decimal(12,2)")
    iss = spark.createDataFrame([(i, w, q) for (i, w), q in issued.items() if q],
                                "item_code string, warehouse_code string, issued_qty int")
    items = spark.createDataFrame([("I1", Decimal("2.50")), ("I2", Decimal("1.00"))], "item_code string, unit_cost decimal(12,2)")
    warehouses = spark.createDataFrame([("W1",), ("W2",)], "warehouse_code string")
    got = {(r.item_code, r.warehouse_code): r for r in
           valuation.fifo_valuation(rec, po, iss, items, warehouses).collect()}
    for pair, out in issued.items():
        layers = sorted((day, q, Decimal(p)) for rid, day, i, w, q, p in receipts if (i, w) == pair)
        remaining_out, value, held = out, Decimal("0"), 0
        for day, q, p in layers:
            used = min(q, remaining_out)
            remaining_out -= used
            if q - used > 0:
                value += (q - used) * p
                held += 1
        closing = sum(q for _, q, _ in layers) - out
        assert got[pair].closing_qty == closing
        assert got[pair].fifo_value == (value if closing > 0 else Decimal("0"))
        assert got[pair].layers_held == (held if closing > 0 else 0)


def test_late_risk_model_quality(spark, scratch):
    from supplyspark.plans.layers import Lakehouse

    m = Lakehouse.from_landed(spark, data_folder("sf0.01"))
    examples = risk.delivery_examples(m.fact_po_line, m.dim_supplier, m.dim_item, m.dim_warehouse)
    scored, quality = risk.train_and_score(spark, examples, dt.date(2025, 4, 1), scratch)
    assert quality["scored_lines"] == scored.count() > 0
    assert quality["auc"] >= 0.6
    assert abs(quality["mean_probability"] - quality["late_rate"]) <= 0.05
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    assert risk.load_model(scratch) is not None

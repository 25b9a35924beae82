"""Physical-plan properties that matter at scale.

Batch queries stay in the JVM (no Python evaluation of rows), read only the
columns they need, and never move a fact-sized input into a single partition:
the only single-partition exchanges allowed are over per-partition offset
tables (one row per partition), over a top-k's k rows, and the final step of
a global aggregate after map-side partial aggregation (one row per task).
"""

import pytest

from supplyspark import catalog
from supplyspark.plans.layers import Lakehouse
from supplyspark.schemas import GOLD, SILVER
from tests.compare import data_folder

BATCH = [
    "receipt_classification", "silver_goods_receipts", "fact_po_line", "fact_inventory_monthly", "dim_item",
    "supplier_scorecard", "stock_position", "delivery_kpis", "worst_suppliers_otif", "dq_check_report",
    "audit_invariants", "otif_rate_by_supplier_month", "otif_change_pts_by_region_fiscal_year",
    "supplier_otif_rank_by_fiscal_year", "closing_stock_qty_by_category", "inventory_star_slice",
    "open_po_backlog", "negative_stock_pairs", "receipt_running_totals", "conflicting_receipt_copies",
    "item_demand_forecast", "kpi_summary", "spend_by_country_category_fiscal_year",
]
WRITTEN = {**SILVER, **GOLD}  # their functions write the table; the plan that builds it is the model's
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
BOUNDED_MARKERS = ["_part", "_chunk", "GlobalLimit", "TakeOrderedAndProject", "CollectLimit", "position",
                   "keys=[], functions=[partial_", "keys=[], functions=[merge_"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_is_jvm_side_and_never_single_task_over_facts(spark, name):
    folder = data_folder("sf0.001")
    built = getattr(Lakehouse.from_landed(spark, folder), name) if name in WRITTEN else getattr(catalog, name)(spark, folder)
    plan = _plan(built)
    assert not [n for n in PYTHON_NODES if n in plan]
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            window = "\n".join(lines[max(0, i - 4): i + 4])
            assert any(m in window for m in BOUNDED_MARKERS), window


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(catalog.delivery_kpis(spark, data_folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "stock_issues" in line]
    assert not scans
    issue_plan = _plan(catalog.qty_issued_by_warehouse_month(spark, data_folder("sf0.001")))
    issue_scans = [line for line in issue_plan.splitlines() if "FileScan parquet" in line and "stock_issues" in line]
    assert issue_scans and all("_source_file" not in s for s in issue_scans)

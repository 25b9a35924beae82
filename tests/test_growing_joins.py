"""Tables that grow with the data are never sent whole to the driver, however small their files look."""

import pytest

from supplyspark import catalog
from supplyspark.plans import jobs
from supplyspark.plans.layers import Lakehouse
from supplyspark.plans.measures import rank_within
from supplyspark.plans.profile import feed_profile
from supplyspark.plans.valuation import fifo_valuation
from supplyspark.sources.landed import LANDED_NAMES
from tests.example import CALENDAR, bronze


@pytest.mark.parametrize("table", ["classified_receipts", "receipt_rollup", "stock_movements", "monthly_movements"])
def test_no_growing_table_is_broadcast(spark, table):
    rows = getattr(Lakehouse(spark, bronze(spark), calendar=CALENDAR), table)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_whole_receipts_are_shuffled_once(spark):
    """Copies and order lines are found from ids and order numbers alone."""
    plan = Lakehouse(spark, bronze(spark), calendar=CALENDAR).classified_receipts._jdf.queryExecution()
    steps = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    assert len([s for s in steps if ") Exchange" in s and "warehouse#" in s.split("Arguments")[0]]) == 1


def test_ranking_reads_its_rates_once(spark, scratch):
    """The rates may stand for a whole fact, which the numbering builds and the result must not build again."""
    spark.createDataFrame([("a", 0.5), ("b", None), ("c", 0.5), ("d", 0.9)], "member string, rate double").write.parquet(scratch + "/rates")
    ranked = rank_within(spark.read.parquet(scratch + "/rates"), [], "rate", "place")
    assert sorted((r.member, r.place) for r in ranked.collect()) == [("a", 2), ("b", 1), ("c", 2), ("d", 3)]
    assert ranked.inputFiles() == []


def test_shared_tables_are_stored_in_compressed_columns(spark):
    shared = Lakehouse(spark, bronze(spark), calendar=CALENDAR).materialize("classified_receipts").classified_receipts
    assert shared.inputFiles() and all(name.endswith(".parquet") for name in shared.inputFiles())


def test_profile_moves_no_column_names(spark):
    plan = feed_profile(bronze(spark))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("column_name" in line for line in exchanges)


def _landed(spark, folder):
    for name, table in bronze(spark).tables().items():
        table.write.parquet(f"{folder}/{LANDED_NAMES[name]}.parquet")
    return folder


def _reads_raw_receipts(table):
    return any("goods_receipts.parquet/" in name for name in table.inputFiles())


@pytest.mark.parametrize("query, job", [("export_gold", "export_gold"), ("gold_schema_check", "gold_build")])
def test_both_facts_are_built_from_receipts_classified_once(spark, scratch, monkeypatch, query, job):
    given, run = [], getattr(jobs, job)
    monkeypatch.setattr(jobs, job, lambda session, tables, folder: given.append(tables) or run(session, tables, folder))
    getattr(catalog, query)(spark, _landed(spark, scratch + "/landed"))
    assert not any(_reads_raw_receipts(table) for name, table in given[0].items() if name != "silver_receipts_quarantine")


def test_valuation_builds_its_layers_once(spark, scratch):
    m = Lakehouse.from_landed(spark, _landed(spark, scratch + "/landed"))
    valued = fifo_valuation(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues, m.silver_items, m.silver_warehouses)
    assert not _reads_raw_receipts(valued)

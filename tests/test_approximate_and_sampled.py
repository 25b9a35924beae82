"""Sketch-based and sampled estimates stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from supplyspark import catalog
from supplyspark.plans import analysis
from tests.compare import data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def test_approx_distinct_items(spark, folder):
    from supplyspark.plans.layers import Lakehouse

    m = Lakehouse.from_landed(spark, folder)
    approx = analysis.approx_distinct_items(m.fact_po_line, m.dim_supplier)
    exact = (m.fact_po_line.join(m.dim_supplier, "supplier_key")
             .groupBy("supplier_code", (F.year("order_date") * 100 + F.month("order_date")).alias("year_month"))
             .agg(F.count_distinct("item_key").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, ["supplier_code", "year_month"]).collect()
    assert rows and len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["po_lines"] == r["n"]
        if r["exact"] < 20:
            assert r["approx_distinct_items"] == r["exact"]
        else:
            assert abs(r["approx_distinct_items"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_median_rank_error(spark, folder):
    from supplyspark.plans.layers import Lakehouse

    m = Lakehouse.from_landed(spark, folder)
    approx = {r["supplier_code"]: r for r in analysis.approx_median_lead_time(m.fact_po_line, m.dim_supplier).collect()}
    lines = (m.fact_po_line.where(F.col("first_receipt_date").isNotNull()).join(m.dim_supplier, "supplier_key")
             .groupBy("supplier_code").agg(F.sort_array(F.collect_list("lead_time_days")).alias("v")).collect())
    for r in lines:
        values, got = r["v"], approx[r["supplier_code"]]
        n = len(values)
        assert got["delivered_lines"] == n
        v = got["approx_median_lead_time_days"]
        assert v in values
        ranks = [i for i, x in enumerate(values) if x == v]
        middle = (n - 1) / 2
        assert min(abs(i - middle) for i in ranks) <= max(1, 0.01 * n)


def test_sampled_otif_is_repeatable_and_close(spark, folder):
    first = {r["fiscal_year"]: r for r in catalog.sampled_otif_estimate(spark, folder).collect()}
    again = {r["fiscal_year"]: r for r in catalog.sampled_otif_estimate(spark, folder).collect()}
    assert first == again
    exact = {r["fiscal_year"]: r for r in catalog.supplier_otif_trend(spark, folder)
             .groupBy("fiscal_year").agg(F.sum("delivered_lines").alias("d")).collect()}
    assert set(first) == {fy for fy, r in exact.items() if r["d"] > 0}
    for year, r in first.items():
        expected = 0.05 * exact[year]["d"]
        assert abs(r["sampled_lines"] - expected) <= 5 * expected ** 0.5

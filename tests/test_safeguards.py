"""What must hold when a job stops half-way, a value is unreadable or a table is very large."""

import pytest
from pyspark.sql import functions as F

from supplyspark.operators.numbering import number_rows
from supplyspark.plans import stock_close
from supplyspark.plans.silver import conform_stock_issues
from supplyspark.sources import storage
from supplyspark.sources.sinks import compact_table, current_table


def test_a_stop_while_publishing_leaves_the_old_version(spark, scratch, monkeypatch):
    storage.set_current(spark, scratch, "old")
    with monkeypatch.context() as m:
        m.setattr(storage, "write_text", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            storage.set_current(spark, scratch, "new")
    assert storage.get_current(spark, scratch) == "old"
    for version in map(str, range(12)):
        storage.set_current(spark, scratch, version)
    assert storage.get_current(spark, scratch) == "11"


def test_a_month_without_its_prior_snapshot_is_not_closed(spark, scratch):
    moves = spark.createDataFrame([(1, 1, 202401, 5, 0), (1, 1, 202402, 1, 2)],
                                  "item_key long, warehouse_key long, year_month int, qty_in long, qty_out long")
    path = stock_close.stage_movements(moves, scratch)
    with pytest.raises(FileNotFoundError):
        stock_close.close_month(spark, path, scratch, 202402)
    closed = stock_close.close_months(spark, moves, scratch)
    assert sorted((r.year_month, r.closing_qty) for r in closed.collect()) == [(202401, 5), (202402, 4)]


def test_an_impossible_date_fails_also_on_a_dropped_issue(spark):
    # The date is invalid on purpose.
    raw = spark.createDataFrame([("2024-13-45", "a", "b", "0")], "issue_date string, item_code string, warehouse_code string, issued_qty string")
    with pytest.raises(Exception, match="issue_date|2024-13-45"):
        conform_stock_issues(raw).collect()


def test_compaction_writes_few_files(spark, scratch):
    spark.range(20_000).repartition(1).write.parquet(f"{scratch}/many")
    compact = compact_table(spark, f"{scratch}/many", f"{scratch}/few", ["id"])
    assert len(compact.inputFiles()) <= 2 and compact.count() == 20_000


def test_numbers_follow_the_order_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        codes = spark.range(100_000, numPartitions=7).select(F.lpad(F.pmod(F.col("id") * 7919, F.lit(100_000)).cast("string"), 6, "0").alias("code"))
        numbered = number_rows(codes, [F.col("code").asc_nulls_last()], "key")
        assert numbered.where(F.col("key") != F.col("code").cast("long") + 1).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("by", [[], ["region"]])
def test_otif_change_needs_no_calendar_column(spark, by):
    from supplyspark.plans.layers import Lakehouse
    from supplyspark.plans.measures import otif_change_pts
    from tests.compare import data_folder

    model = Lakehouse.from_landed(spark, data_folder("sf0.001"))
    rows = otif_change_pts(model.fact_po_line, model.dimensions, by).collect()
    assert len(rows) >= 1 and rows[0].otif_change_pts is not None


@pytest.mark.parametrize("name", ["silver_items", "silver_stock_issues", "silver_receipts_quarantine", "dim_supplier", "fact_po_line"])
def test_a_table_is_written_and_a_second_run_replaces_it(spark, name):
    from supplyspark import catalog
    from tests.compare import data_folder, normalise

    folder = catalog.table_folder(spark, name)
    build = getattr(catalog, name)
    small, odd = build(spark, data_folder("sf0.001")), build(spark, data_folder("odd"))
    rows = lambda df: normalise(tuple(r) for r in df.collect())
    assert rows(current_table(spark, folder)) == rows(odd)
    assert rows(small) != rows(odd)

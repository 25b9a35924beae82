"""Every named table and report of the model, computed from a folder of landed feeds.

Each function takes a SparkSession and the folder holding the six landed
Parquet tables (item_master, supplier_master, warehouse_master,
purchase_orders, goods_receipts, stock_issues) and returns a DataFrame.  The
functions named after a silver or gold table write it first, in place of its
previous version, and return what was written; reports are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.plans import (
    analysis,
    forecast,
    jobs,
    measures,
    outages,
    planning,
    profile,
    quality,
    reports,
    restatement,
    risk,
    stock_close,
    stored,
    valuation,
)
from supplyspark.plans.layers import Lakehouse
from supplyspark.schemas import GOLD, SILVER
from supplyspark.session import scratch_folder, table_home
from supplyspark.sources.sinks import compact_table, replace_table


def _model(spark: SparkSession, folder: str) -> Lakehouse:
    return Lakehouse.from_landed(spark, folder)


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the versions of a silver or gold table are kept; any application reads it with `current_table`."""
    return f"{table_home(spark)}/{name}"


def _replace(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a silver or gold table in place of its previous version; returns what was written."""
    return replace_table(table, table_folder(spark, name), {**SILVER, **GOLD}[name])


def _replace_receipts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the accepted and the quarantined receipts, both from one stored classification."""
    model = _model(spark, folder).materialize("classified_receipts")
    return {name: _replace(spark, name, getattr(model, name))
            for name in ("silver_goods_receipts", "silver_receipts_quarantine")}


# Silver
def silver_items(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "silver_items", _model(spark, folder).silver_items)


def silver_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "silver_suppliers", _model(spark, folder).silver_suppliers)


def silver_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "silver_warehouses", _model(spark, folder).silver_warehouses)


def silver_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "silver_purchase_orders", _model(spark, folder).silver_purchase_orders)


def silver_stock_issues(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "silver_stock_issues", _model(spark, folder).silver_stock_issues)


def receipt_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).receipt_classification


def silver_goods_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _replace_receipts(spark, folder)["silver_goods_receipts"]


def silver_receipts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _replace_receipts(spark, folder)["silver_receipts_quarantine"]


# Gold
def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "dim_item", _model(spark, folder).dim_item)


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "dim_supplier", _model(spark, folder).dim_supplier)


def dim_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "dim_warehouse", _model(spark, folder).dim_warehouse)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_date


def receipt_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).receipt_rollup


def fact_po_line(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "fact_po_line", _model(spark, folder).fact_po_line)


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stock_movements


def monthly_movements(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).monthly_movements


def fact_inventory_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _replace(spark, "fact_inventory_monthly", _model(spark, folder).fact_inventory_monthly)


# Reports
def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.supplier_scorecard(m.fact_po_line, m.dim_supplier)


def stock_position(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.stock_position(m.fact_inventory_monthly, m.dim_item, m.dim_warehouse)


def delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_kpis(_model(spark, folder).fact_po_line)


def total_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_stock_value(_model(spark, folder).fact_inventory_monthly)


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_stock(_model(spark, folder).fact_inventory_monthly)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarantine_summary(_model(spark, folder).silver_receipts_quarantine)


def worst_suppliers_otif(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.top_suppliers(m.fact_po_line, m.dim_supplier, 3, worst=True)


def best_suppliers_otif(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.top_suppliers(m.fact_po_line, m.dim_supplier, 3, worst=False)


def total_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_order_value(_model(spark, folder).fact_po_line)


def otif_loss_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.otif_loss(m.fact_po_line, m.dim_supplier)


def _shared(spark: SparkSession, folder: str, *tables: str) -> Lakehouse:
    """The model with the named tables materialised, for reports that read them in several branches."""
    return _model(spark, folder).materialize(*(tables or ("classified_receipts", "fact_po_line",
                                                          "fact_inventory_monthly")))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return reports.kpi_summary(m.fact_po_line, m.dim_supplier, m.fact_inventory_monthly,
                               m.silver_receipts_quarantine, m.bronze.goods_receipts, m.silver_goods_receipts)


# Quality
def dq_check_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder, "classified_receipts", "fact_po_line")
    return quality.check_report(m.bronze.goods_receipts, m.silver_goods_receipts, m.silver_receipts_quarantine,
                                m.silver_purchase_orders, m.fact_po_line, m.silver_warehouses)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_gate(spark, dq_check_report(spark, folder))


def audit_invariants(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return quality.audit_invariants(m.silver_goods_receipts, m.fact_po_line, m.fact_inventory_monthly)


# Delivery measures
def _delivery(spark, folder, by, names, where=None):
    m = _model(spark, folder)
    return measures.delivery_measures(m.fact_po_line, m.dimensions, by, names, where)


def po_lines_by_supplier_month(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["supplier_code", "year_month"], ["po_lines"])


def order_value_by_category_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["category", "fiscal_year"], ["order_value"])


def received_value_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["region", "year_month"], ["received_value"])


def delivered_lines_by_supplier_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["supplier_code", "fiscal_year"], ["delivered_lines"])


def otif_rate_by_supplier_month(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["supplier_code", "year_month"], ["otif_rate"])


def on_time_rate_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["warehouse_code", "year_month"], ["on_time_rate"])


def in_full_rate_by_category_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["category", "year", "quarter"], ["in_full_rate"])


def avg_lead_time_by_supplier_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["supplier_code", "fiscal_year"], ["avg_lead_time"])


def otif_prior_year_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return measures.otif_prior_year(m.fact_po_line, m.dimensions, ["category", "year_month"])


def otif_change_pts_by_region_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    out = measures.otif_with_prior_year(m.fact_po_line, m.dimensions, ["region", "fiscal_year"])
    return out.select("region", "fiscal_year", "otif_rate", "otif_rate_py", "otif_change_pts")


def supplier_otif_rank_by_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    rates = measures.delivery_measures(m.fact_po_line, m.dimensions, ["fiscal_year", "supplier_code"], ["otif_rate"])
    return measures.rank_within(rates, ["fiscal_year"], "otif_rate", "otif_rank")


def supplier_otif_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    out = measures.otif_with_prior_year(m.fact_po_line, m.dimensions, ["supplier_code", "fiscal_year"])
    return out.select("supplier_code", "fiscal_year", F.col("_lines").cast("long").alias("po_lines"),
                      F.col("_delivered").cast("long").alias("delivered_lines"),
                      "otif_rate", "otif_rate_py", "otif_change_pts")


def delivery_star_slice(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery(spark, folder, ["region", "category"],
                     ["po_lines", "order_value", "delivered_lines", "otif_rate"],
                     where={"fiscal_year": 2025, "country": "India"})


# Inventory measures
def _inventory(spark, folder, by):
    m = _model(spark, folder)
    return measures.inventory_star(m.fact_inventory_monthly, m.dimensions, by)


def closing_stock_qty_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = _inventory(spark, folder, ["category"])
    return measures.semi_additive_closing(star, ["category"], "closing_qty", "closing_stock_qty").select(
        "category", "year_month", F.col("closing_stock_qty").cast("long").alias("closing_stock_qty"))


def closing_stock_value_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    star = _inventory(spark, folder, ["warehouse_code"])
    return measures.semi_additive_closing(star, ["warehouse_code"], "closing_value", "closing_stock_value").select(
        "warehouse_code", "year_month", F.col("closing_stock_value").cast("decimal(38,2)").alias("closing_stock_value"))


def qty_received_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    star = _inventory(spark, folder, ["category", "year_month"])
    return star.groupBy("category", "year_month").agg(F.sum("qty_in").cast("long").alias("qty_received"))


def qty_issued_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    star = _inventory(spark, folder, ["warehouse_code", "year_month"])
    return star.groupBy("warehouse_code", "year_month").agg(F.sum("qty_out").cast("long").alias("qty_issued"))


def inventory_star_slice(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return measures.inventory_slice(m.fact_inventory_monthly, m.dimensions, by=["region"],
                                    where={"category": "Spares", "year_month": (202501, 202512)})


# Operational analyses
def open_po_backlog(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.open_po_backlog(m.fact_po_line, m.dim_supplier)


def supplier_median_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.supplier_median_lead_time(m.fact_po_line, m.dim_supplier)


def approx_median_lead_time_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.approx_median_lead_time(m.fact_po_line, m.dim_supplier)


def approx_distinct_items_by_supplier_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.approx_distinct_items(m.fact_po_line, m.dim_supplier)


def sampled_otif_estimate(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.sampled_otif(m.fact_po_line, m.dim_date, fraction=0.05)


def purchase_price_variance_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.purchase_price_variance(m.fact_po_line, m.dim_supplier, m.dim_item)


def warehouse_codes_repaired(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.warehouse_codes_repaired(_model(spark, folder).classified_receipts)


def dropped_stock_issues(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.dropped_stock_issues(m.bronze.stock_issues, m.silver_items, m.silver_warehouses)


def negative_stock_pairs(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.negative_stock_pairs(m.fact_inventory_monthly, m.dim_item, m.dim_warehouse)


def receipt_rejects_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.receipt_rejects_by_source_file(_model(spark, folder).receipt_classification)


def late_posted_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.late_posted_receipts(_model(spark, folder).classified_receipts)


def over_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.over_receipt_lines(m.fact_po_line, m.dim_supplier)


def delivery_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.delivery_delay_histogram(m.fact_po_line, m.dim_supplier)


def spend_by_country_category_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.spend_cube(m.fact_po_line, m.dim_supplier, m.dim_item, m.dim_date)


def conflicting_receipt_copies(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.conflicting_receipt_copies(_model(spark, folder).bronze.goods_receipts)


def receipt_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.receipt_running_totals(m.silver_goods_receipts, m.silver_purchase_orders)


def dense_monthly_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Dense monthly balances up to the newest month in the inventory fact (read first, one value)."""
    # Materialising the fact keeps that read from building the whole inventory twice.
    return analysis.dense_stock_to_date(_shared(spark, folder, "fact_inventory_monthly").fact_inventory_monthly)


def monthly_stock_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close every month in order into a run-private folder under the shared checkpoint folder."""
    m = _model(spark, folder)
    work = scratch_folder(spark, "monthly-stock-close")
    return stock_close.close_months(spark, m.fact_inventory_monthly, work)


# Buying and stock planning
def abc_item_classes(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return planning.abc_item_classes(m.fact_inventory_monthly, m.dim_item)


def item_sourcing_comparison(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return planning.item_sourcing_comparison(m.fact_po_line, m.dim_item, m.dim_supplier)


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return planning.reorder_plan(m.fact_inventory_monthly, m.fact_po_line, m.dim_item, m.dim_warehouse)


# Build jobs, writing under the shared checkpoint folder
def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder)
    return jobs.row_counts(spark, {**m.bronze.tables(), **m.silver_tables(), **m.gold_tables()})


def raw_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feed_profile(_model(spark, folder).bronze)


def rebuild_from_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store a full load by table name, then rebuild the purchase orders and what depends on them from there."""
    stored.store_load(spark, _model(spark, folder).bronze, table_home(spark))
    return stored.rebuild(spark, table_home(spark), "silver_purchase_orders")


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write all silver tables, each in place of its previous version."""
    names = [name for name in stored.INPUTS if name in SILVER]
    return jobs.row_counts(spark, stored.store_tables(_model(spark, folder), names, table_home(spark)))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar, the dimensions and the facts from freshly written silver tables."""
    written = stored.store_tables(_model(spark, folder), list(stored.INPUTS), table_home(spark))
    return jobs.row_counts(spark, {name: table for name, table in written.items() if name in GOLD})


def export_gold(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder, "silver_goods_receipts")
    return jobs.export_gold(spark, m.gold_tables(), scratch_folder(spark, "export"))


def compact_gold_table(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    work = scratch_folder(spark, "compact")
    jobs.write_tables({"fact_po_line": m.fact_po_line}, f"{work}/gold", GOLD)
    return compact_table(spark, f"{work}/gold/fact_po_line", f"{work}/compacted/fact_po_line",
                         ["order_date_key", "supplier_key"])


def gold_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder, "silver_goods_receipts")
    work = scratch_folder(spark, "schema-check")
    jobs.gold_build(spark, m.silver_tables(), work)
    return quality.schema_differences(spark, jobs.read_gold_as_written(spark, work))


# Forecasting, valuation and risk
def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's issues per item and warehouse, after the newest month of issues (read first)."""
    m = _model(spark, folder)
    last = m.silver_stock_issues.agg(F.max("issue_date")).first()[0]
    last_month = last.year * 100 + last.month if last else 190001
    return forecast.item_demand_forecast(m.silver_stock_issues, m.silver_items, m.silver_warehouses, last_month)


def fifo_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return valuation.fifo_valuation(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues,
                                    m.silver_items, m.silver_warehouses)


def issued_stock_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return valuation.issued_stock_cost(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues,
                                       m.silver_items, m.silver_warehouses)


def restated_stock_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _shared(spark, folder, "classified_receipts", "fact_inventory_monthly")
    return restatement.restated_stock(m.fact_inventory_monthly, m.classified_receipts, m.silver_purchase_orders,
                                      m.dim_item, m.dim_warehouse)


def out_of_stock_days(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return outages.out_of_stock_days(m.silver_goods_receipts, m.silver_purchase_orders, m.silver_stock_issues,
                                     m.silver_items, m.silver_warehouses)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train before 2025-04-01, score later lines, and save the model under the checkpoint folder."""
    import datetime as dt

    m = _model(spark, folder)
    examples = risk.delivery_examples(m.fact_po_line, m.dim_supplier, m.dim_item, m.dim_warehouse)
    scored, _ = risk.train_and_score(spark, examples, dt.date(2025, 4, 1), scratch_folder(spark, "late-risk-model"))
    return scored

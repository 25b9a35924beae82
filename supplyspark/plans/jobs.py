"""The batch jobs: ingest landed files, build silver and gold, gate, publish.

Every job writes whole tables (replace on write) and reads them back for the
next layer, so lineage is cut at each layer and an executor lost late in the
run never forces a recomputation from raw files.  Publishing is a pointer
switch: gold is written to a run-private folder, checked there, and only
then named as the current version in a small marker file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.plans import gold, quality, receipts, reports, silver
from supplyspark.plans.layers import CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH
from supplyspark.schemas import (
    BRONZE,
    GOLD,
    ITEM_COLUMNS,
    PURCHASE_ORDER_COLUMNS,
    SILVER,
    STOCK_ISSUE_COLUMNS,
    SUPPLIER_COLUMNS,
    WAREHOUSE_COLUMNS,
    conform_to,
)
from supplyspark.sources import storage
from supplyspark.sources.files import ingest_csv, ingest_json, ingest_json_lines, stamp_lineage
from supplyspark.sources.landed import Bronze
from supplyspark.sources.rows import keep
from supplyspark.sources.sinks import read_table, replace_table, save_table

# Landing-zone layout: file (or glob) of each feed relative to the landing folder, its CSV
# columns (None for the JSON receipts) and whether values may hold line breaks.
LANDING_FILES = {
    "bronze_items": ("items.csv", ITEM_COLUMNS, True),
    "bronze_suppliers": ("suppliers.csv", SUPPLIER_COLUMNS, True),
    "bronze_warehouses": ("warehouses.csv", WAREHOUSE_COLUMNS, True),
    "bronze_purchase_orders": ("purchase_orders.csv", PURCHASE_ORDER_COLUMNS, False),
    "bronze_stock_issues": ("stock_issues.csv", STOCK_ISSUE_COLUMNS, False),
    "bronze_goods_receipts": ("goods_receipts/*.json", None, True),
}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, all counted in one job."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts_of_written(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return row_counts(spark, {name: spark.read.parquet(path) for name, path in paths.items()})


def read_landing(spark: SparkSession, landing: str, ingested_at: dt.datetime | None = None,
                 tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Bronze DataFrames over the landing folder: CSV exports and monthly JSON receipt files.

    One load time stamps every row of the load; CSV rows record the bare file
    name and JSON rows the full path of their file.
    """
    stamp = ingested_at or dt.datetime.now().replace(microsecond=0)
    out = {}
    for name in tables or list(LANDING_FILES):
        relative, columns, multi_line = LANDING_FILES[name]
        path = f"{landing.rstrip('/')}/{relative}"
        if columns is None:
            df = stamp_lineage(ingest_json(spark, path), stamp, full_path=True)
        else:
            df = stamp_lineage(ingest_csv(spark, path, columns, multi_line), stamp)
        out[name] = conform_to(df, BRONZE[name])
    return out


def write_tables(tables: dict[str, DataFrame], folder: str, schemas: dict) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        save_table(df, path, schemas.get(name))
        paths[name] = path
    return paths


def bronze_load(spark: SparkSession, landing: str, folder: str, ingested_at: dt.datetime | None = None,
                tables: list[str] | None = None) -> DataFrame:
    """Land the feeds as bronze tables in a new version under `folder`, then make it current.

    A malformed or unreadable file fails the write of its table, so the new
    version is never made current and readers keep the previous one.
    """
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    paths = write_tables(read_landing(spark, landing, ingested_at, tables), version, BRONZE)
    storage.set_current(spark, folder, version)
    return _counts_of_written(spark, paths)


def load_receipt_history(spark: SparkSession, export: str, folder: str,
                         ingested_at: dt.datetime | None = None) -> DataFrame:
    """Replace the bronze receipt table in `folder` by an export with one JSON record per line.

    A malformed line fails the load and leaves the earlier table current.
    """
    stamp = ingested_at or dt.datetime.now().replace(microsecond=0)
    receipts_read = stamp_lineage(ingest_json_lines(spark, export), stamp, full_path=True)
    return replace_table(receipts_read, folder, BRONZE["bronze_goods_receipts"])


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the version readers currently see, if any."""
    return storage.get_current(spark, folder)


def read_bronze(spark: SparkSession, folder: str) -> Bronze:
    return Bronze.from_tables({name: read_table(spark, f"{folder.rstrip('/')}/{name}", schema)
                               for name, schema in BRONZE.items()})


def silver_build(spark: SparkSession, bronze: Bronze, folder: str) -> dict[str, str]:
    """Write the seven silver tables to `folder`; receipts are classified once, for both receipt tables."""
    root = folder.rstrip("/")
    conformed = {
        "silver_items": silver.conform_items(bronze.items),
        "silver_suppliers": silver.conform_suppliers(bronze.suppliers),
        "silver_warehouses": silver.conform_warehouses(bronze.warehouses),
        "silver_purchase_orders": silver.conform_purchase_orders(bronze.purchase_orders),
        "silver_stock_issues": silver.conform_stock_issues(bronze.stock_issues),
    }
    paths = write_tables(conformed, root, SILVER)
    purchase_orders = read_table(spark, paths["silver_purchase_orders"], SILVER["silver_purchase_orders"])
    classified_path = f"{root}/_receipt_classification"
    save_table(receipts.classify_receipts(bronze.goods_receipts, purchase_orders), classified_path)
    classified = spark.read.parquet(classified_path)
    paths.update(write_tables({
        "silver_goods_receipts": receipts.accepted_receipts(classified),
        "silver_receipts_quarantine": receipts.quarantined_receipts(classified),
    }, root, SILVER))
    return paths


def store_receipts(spark: SparkSession, classified: DataFrame, folder: str) -> None:
    """Store classified receipts with the accepted and the quarantined ones; all three become current together."""
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    save_table(classified, f"{version}/receipt_classification")
    stored = spark.read.parquet(f"{version}/receipt_classification")
    write_tables({
        "silver_goods_receipts": receipts.accepted_receipts(stored),
        "silver_receipts_quarantine": receipts.quarantined_receipts(stored),
    }, version, SILVER)
    storage.set_current(spark, folder, version)


def stored_receipts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that `store_receipts` wrote last."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no receipts have been stored in {folder}")
    names = ["receipt_classification", "silver_goods_receipts", "silver_receipts_quarantine"]
    return {name: read_table(spark, f"{version}/{name}", SILVER.get(name)) for name in names}


def replay_quarantine(spark: SparkSession, folder: str, purchase_orders: DataFrame) -> DataFrame:
    """Judge stored receipts again that lacked their PO line, now that `purchase_orders` (silver) has more.

    Recovered receipts move to the accepted ones, and those that stay rejected
    for another reason get that reason.  Returns the recovered receipts; a second replay finds none.
    """
    before = stored_receipts(spark, folder)["receipt_classification"]
    judged = keep(receipts.judge_again(before, purchase_orders))
    others = before.where(F.coalesce("reason", F.lit("")) != "unknown_po_line")
    store_receipts(spark, others.unionByName(judged), folder)
    return receipts.accepted_receipts(judged)


def read_silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{folder.rstrip('/')}/{name}", schema) for name, schema in SILVER.items()}


def gold_build(spark: SparkSession, silver_tables: dict[str, DataFrame], folder: str,
               calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
               fiscal_start_month: int = FISCAL_START_MONTH) -> dict[str, str]:
    """Write calendar and dimensions, then both facts keyed from the written dimensions."""
    root = folder.rstrip("/")
    s = silver_tables
    paths = write_tables({
        "dim_date": gold.dim_date(spark, calendar[0], calendar[1], fiscal_start_month),
        "dim_item": gold.dim_item(s["silver_items"]),
        "dim_supplier": gold.dim_supplier(s["silver_suppliers"]),
        "dim_warehouse": gold.dim_warehouse(s["silver_warehouses"]),
    }, root, GOLD)
    dims = {name: read_table(spark, paths[name], GOLD[name]) for name in paths}
    po, accepted = s["silver_purchase_orders"], s["silver_goods_receipts"]
    rollup = gold.receipt_rollup(accepted, po)
    monthly = gold.monthly_movements(accepted, po, s["silver_stock_issues"])
    paths.update(write_tables({
        "fact_po_line": gold.fact_po_line(po, rollup, dims["dim_supplier"], dims["dim_item"], dims["dim_warehouse"]),
        "fact_inventory_monthly": gold.fact_inventory_monthly(monthly, dims["dim_item"], dims["dim_warehouse"]),
    }, root, GOLD))
    return paths


def read_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{folder.rstrip('/')}/{name}", schema) for name, schema in GOLD.items()}


def read_gold_as_written(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Gold tables exactly as stored, with no casts, for checking what readers will bind to."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in GOLD}


def export_gold(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the calendar and five gold tables, one folder each, and count rows read back."""
    return _counts_of_written(spark, write_tables({n: tables[n] for n in GOLD}, folder, GOLD))


def check_staged(spark: SparkSession, bronze: Bronze, silver_tables: dict[str, DataFrame],
                 gold_tables: dict[str, DataFrame]) -> DataFrame:
    """Run the quality gate over staged tables; raises QualityGateError on any failure."""
    s = silver_tables
    report = quality.check_report(bronze.goods_receipts, s["silver_goods_receipts"], s["silver_receipts_quarantine"],
                                  s["silver_purchase_orders"], gold_tables["fact_po_line"], s["silver_warehouses"])
    return quality.quality_gate(spark, report)


STEPS = ["bronze", "silver", "gold", "gate", "publish"]


def daily_load(spark: SparkSession, landing: str, root: str, run_id: str | None = None,
               ingested_at: dt.datetime | None = None,
               after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest, build silver and gold in a run-private staging folder, gate, then publish gold.

    The run id defaults to a fingerprint of the landing files, so a rerun on
    the same files resumes the same staging folder: steps whose tables were
    fully written are skipped, and a run already published changes nothing.
    Gold becomes visible only by switching the pointer in `root/published` to the
    staged gold folder after the gate passes; on any failure the previously
    published version stays current.  Returns the gate's five report rows.
    """
    base = root.rstrip("/")
    run = run_id or storage.fingerprint(spark, landing)
    stage = f"{base}/runs/{run}"

    def done(step: str) -> bool:
        return storage.exists(spark, f"{stage}/_{step}_done")

    def mark(step: str) -> None:
        storage.write_text(spark, f"{stage}/_{step}_done", run)

    stamp = ingested_at or dt.datetime.now().replace(microsecond=0)

    if not done("bronze"):
        write_tables(read_landing(spark, landing, stamp), f"{stage}/bronze", BRONZE)
        mark("bronze")
    if after_step:
        after_step("bronze")
    bronze = read_bronze(spark, f"{stage}/bronze")
    if not done("silver"):
        silver_build(spark, bronze, f"{stage}/silver")
        mark("silver")
    if after_step:
        after_step("silver")
    silver_tables = read_silver(spark, f"{stage}/silver")
    if not done("gold"):
        gold_build(spark, silver_tables, f"{stage}/gold")
        mark("gold")
    if after_step:
        after_step("gold")
    gold_tables = read_gold(spark, f"{stage}/gold")
    report = check_staged(spark, bronze, silver_tables, gold_tables)
    if after_step:
        after_step("gate")
    if current_version(spark, f"{base}/published") != f"{stage}/gold":
        storage.set_current(spark, f"{base}/published", f"{stage}/gold")
    if after_step:
        after_step("publish")
    return report


def published_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The gold tables readers currently see."""
    current = current_version(spark, f"{root.rstrip('/')}/published")
    if current is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return read_gold(spark, current)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the supplier scorecard and the stock position, both from the gold tables now published.

    The published version is looked up once, so a load published meanwhile
    cannot mix with it.  Both reports are written to a new folder and become current together.
    Returns (report_name, row_count, total_value).
    """
    gold_tables = published_gold(spark, root)
    built = {
        "supplier_scorecard": reports.supplier_scorecard(gold_tables["fact_po_line"], gold_tables["dim_supplier"]),
        "stock_position": reports.stock_position(gold_tables["fact_inventory_monthly"], gold_tables["dim_item"],
                                                 gold_tables["dim_warehouse"]),
    }
    folder = f"{root.rstrip('/')}/reports"
    version = f"{folder}/v-{uuid.uuid4().hex[:12]}"
    write_tables(built, version, {})
    storage.set_current(spark, folder, version)
    total = lambda name, value: spark.read.parquet(f"{version}/{name}").agg(
        F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
        F.sum(value).cast("decimal(38,2)").alias("total_value"))
    return total("supplier_scorecard", "order_value").union(total("stock_position", "closing_value"))


def stored_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports readers currently see, both of one refresh."""
    current = current_version(spark, f"{root.rstrip('/')}/reports")
    if current is None:
        raise FileNotFoundError(f"no reports have been stored under {root}")
    return {name: spark.read.parquet(f"{current}/{name}") for name in ("supplier_scorecard", "stock_position")}

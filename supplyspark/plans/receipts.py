"""Goods receipts: de-duplicate, validate and split into accepted and quarantined.

Each raw record is classified exactly once.  Both silver tables are filters
of that one classification, so they can never disagree and together they
always account for every raw record.

Rules, first match wins:

* ``duplicate_receipt_id``: not the first copy of its trimmed receipt id
  (copies ordered by load time, then raw values), even if the first copy is bad;
* ``non_positive_qty``: the quantity is a whole number <= 0;
* ``unknown_po_line``: no purchase-order line has the referenced (number, line);
* ``other``: the id, timestamp or quantity is missing or unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.functions import code, local_timestamp, trim_spaces, whole_int
from supplyspark.operators import first_matching, look_up, mark_first_copies, shuffled
from supplyspark.sources.rows import ROW, locate_rows

REASONS = ["duplicate_receipt_id", "non_positive_qty", "unknown_po_line", "other"]


def copy_order() -> list:
    """Order of the copies of one receipt id: load time, then the raw values (NULLs last)."""
    return [
        F.col("_ingested_at"), F.col("receipt_ts"), F.col("po_ref.number"), F.col("po_ref.line"),
        F.col("qty"), F.col("warehouse"), F.col("receipt_id"), F.col("_source_file"),
    ]


def receipt_id() -> Column:
    """The trimmed id of a raw receipt, NULL if it has none."""
    return F.nullif(trim_spaces("receipt_id"), F.lit(""))


def po_reference(number: str, line: str) -> dict[str, Column]:
    """The typed PO number and line that a raw receipt refers to."""
    return {"_po_number": trim_spaces(F.col(number)), "_po_line": F.col(line).try_cast("int")}


def typed_receipts(raw: DataFrame) -> DataFrame:
    """Raw receipt columns plus their typed readings (NULL where missing or unparseable)."""
    return raw.select(
        "*",
        receipt_id().alias("_id"),
        local_timestamp("receipt_ts").alias("_ts"),
        whole_int("qty").alias("_qty"),
        *[c.alias(name) for name, c in po_reference("po_ref.number", "po_ref.line").items()],
    )


def classify_receipts(raw: DataFrame, purchase_orders: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every raw receipt with its typed values and `reason` (NULL = accepted).

    `raw` is the bronze receipt table; `purchase_orders` is silver.  Receipts whose id is in
    `earlier` (receipt_id), those of loads before, are copies.
    """
    return with_reasons(typed_receipts(dedupe_receipts(raw, purchase_orders, earlier))).drop(*ROW)


def dedupe_receipts(raw: DataFrame, purchase_orders: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Raw receipts with `_is_first`: true for the first copy of each trimmed receipt id, false for its
    other copies, NULL where the id is missing; and with `_po_known`, which copies do not need.

    Ids and order lines are compared by themselves, so that whole receipts are moved only once.
    """
    def examine(firsts: DataFrame) -> DataFrame:
        new = firsts if earlier is None else without_earlier(firsts, earlier)
        referring = new.select(*ROW, *[c.alias(name) for name, c in po_reference("number", "line").items()])
        return match_po_lines(referring, purchase_orders).select(*ROW, "_po_known")

    return mark_first_copies(raw, receipt_id(), copy_order(), flag="_is_first", examine=examine)


def without_earlier(firsts: DataFrame, earlier: DataFrame) -> DataFrame:
    """First copies (`copy_key`) whose id is not in `earlier` (receipt_id), and all receipts without an id.

    There is one first copy for each id, so ids with many copies meet in no task.
    """
    seen = earlier.select(F.col("receipt_id").alias("copy_key"))
    unseen = firsts.where(F.col("copy_key").isNotNull()).join(shuffled(seen), "copy_key", "left_anti")
    return unseen.unionByName(firsts.where(F.col("copy_key").isNull()))


def judge_again(classified: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Those classified receipts that lacked their PO line, with the reason they have against `purchase_orders`.

    The reasons of all others do not depend on later orders: a copy stays a copy
    and a bad quantity stays bad.
    """
    waiting = classified.where(F.col("reason") == "unknown_po_line").drop("_po_known", "reason")
    return with_reasons(match_po_lines(locate_rows(waiting), purchase_orders)).drop(*ROW)


def with_reasons(receipts: DataFrame) -> DataFrame:
    """Add `reason` to typed receipts that carry `_is_first` and `_po_known`."""
    return receipts.withColumn("reason", first_matching([
        ("duplicate_receipt_id", F.col("_is_first") == F.lit(False)),
        ("non_positive_qty", F.col("_qty") <= 0),
        ("unknown_po_line", F.col("_po_known").isNull()),
        ("other", F.col("_id").isNull() | F.col("_ts").isNull() | F.col("_qty").isNull()),
    ]))


def match_po_lines(receipts: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Add `_po_known`: true if a purchase-order line has the receipt's (number, line), else NULL.

    Receipts without a full reference match nothing, so they are spread by
    their position instead of meeting at one key.
    """
    referenced = F.col("_po_number").isNotNull() & F.col("_po_line").isNotNull()
    keyed = (receipts
             .withColumn("_number", F.when(referenced, F.col("_po_number")).otherwise(F.col("_row_index").cast("string")))
             .withColumn("_line", F.when(referenced, F.col("_po_line"))))
    known = (
        purchase_orders.select(F.col("po_number").alias("_number"), F.col("po_line").alias("_line"))
        .where(F.col("_number").isNotNull() & F.col("_line").isNotNull())
        .distinct()
        .withColumn("_po_known", F.lit(True))
    )
    return look_up(keyed, known, ["_number", "_line"], "left").drop("_number", "_line")


def receipt_classification(classified: DataFrame) -> DataFrame:
    """Raw values of each record with its reason, one row per raw record."""
    return classified.select(
        "receipt_id", "receipt_ts", "warehouse",
        F.col("po_ref.number").alias("po_number"), F.col("po_ref.line").alias("po_line"),
        "qty", "_source_file", "reason",
    )


def accepted_receipts(classified: DataFrame, *also: str) -> DataFrame:
    """Silver goods receipts: accepted records, typed, codes conformed; `also` names further columns to keep."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("_id").alias("receipt_id"),
        F.col("_ts").alias("receipt_ts"),
        F.to_date("_ts").alias("receipt_date"),
        code("warehouse").alias("warehouse_code"),
        F.col("_po_number").alias("po_number"),
        F.col("_po_line").alias("po_line"),
        F.col("_qty").alias("received_qty"),
        *also,
    )


def quarantined_receipts(classified: DataFrame, *also: str) -> DataFrame:
    """Rejected records with their raw, untrimmed values and one reason; `also` names further columns to keep."""
    return classified.where(F.col("reason").isNotNull()).select(
        "receipt_id", "receipt_ts", F.col("po_ref.number").alias("po_number"), "qty", "reason", *also,
    )


def valid_receipts(raw: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Accepted receipts: first copy, positive quantity, known PO line, parseable values."""
    return accepted_receipts(classify_receipts(raw, purchase_orders))


def quarantine_receipts(raw: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Rejected receipts with their raw values and the first reason that applies."""
    return quarantined_receipts(classify_receipts(raw, purchase_orders))

"""Properties of the receipt classification on random made-up feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyspark.plans import receipts, silver
from supplyspark.schemas import BRONZE
from tests.example import ORDERS, _frame

IDS = st.one_of(st.none(), st.sampled_from(["G1", " G1", "G2", "G2 ", "G3", "", "g1"]))
TIMES = st.sampled_from(["2024-01-20T10:00:00", "2024-01-20 10:00:00", "2024-01-21", "2024-01-20T10:00:00.5",
                         "20/01/2024 10:00", None, "2024-02-30T00:00:00"])
QTYS = st.sampled_from(["10", "-3", "0", "12.5", "n/a", None, "+4", "99999999999"])
REFS = st.one_of(st.none(), st.tuples(st.sampled_from(["PO-1", "PO-1 ", "PO-9", "PO-2"]), st.sampled_from(["1", "2", "x"])))
LOADS = st.sampled_from([dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 10)])
ROW = st.tuples(IDS, TIMES, st.sampled_from(["WH-N", " wh-s", None]), REFS, QTYS, LOADS, st.sampled_from(["a.json", "b.json"]))


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_classification_invariants(spark, rows):
    raw = spark.createDataFrame(rows, BRONZE["bronze_goods_receipts"])
    orders = silver.conform_purchase_orders(_frame(spark, ORDERS, "bronze_purchase_orders", "po.csv"))
    classified = receipts.classify_receipts(raw, orders)
    accepted = receipts.accepted_receipts(classified)
    quarantined = receipts.quarantined_receipts(classified)
    assert accepted.count() + quarantined.count() == len(rows)
    assert accepted.groupBy("receipt_id").count().where("count > 1").count() == 0
    assert accepted.where("received_qty <= 0 OR receipt_ts IS NULL OR receipt_id IS NULL").count() == 0
    firsts = classified.where(F.col("reason").isNull() | (F.col("reason") != "duplicate_receipt_id"))
    per_id = firsts.where(F.col("_id").isNotNull()).groupBy("_id").count()
    assert per_id.where("count != 1").count() == 0

    shuffled = spark.createDataFrame(list(reversed(rows)), BRONZE["bronze_goods_receipts"]).repartition(3)
    again = receipts.receipt_classification(receipts.classify_receipts(shuffled, orders))
    first = receipts.receipt_classification(classified)
    assert sorted(map(tuple, first.collect()), key=_key) == sorted(map(tuple, again.collect()), key=_key)

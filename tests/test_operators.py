"""Scalable operators agree with their plain, single-task equivalents on small made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyspark.operators import first_matching, mark_first_copies, number_rows
from supplyspark.operators.prefix import running_sum


def test_number_rows_matches_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["b", "a", None, "c", "a "]), rng.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "code string, v int")
    got = number_rows(df, [F.col("code").asc_nulls_last()], "k", partitions=7)
    keys = sorted(r["k"] for r in got.collect())
    assert keys == list(range(1, 301))
    order = [(r["code"] is None, r["code"] or "") for r in got.orderBy("k").collect()]
    assert order == sorted(order)


def test_running_sum_matches_window(spark):
    rng = random.Random(11)
    # one very large group and many small ones
    rows = [("hot", i, rng.randint(1, 9)) for i in range(400)] + \
        [(f"k{rng.randint(0, 40)}", i, rng.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, t int, q int")
    got = {(r["key"], r["t"]): r["c"] for r in running_sum(df, ["key"], ["t"], "q", "c", partitions=6).collect()}
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r["key"], r["t"]): r["c"] for r in df.withColumn("c", F.sum("q").over(w)).collect()}
    assert got == want


def test_first_copies_one_per_key_in_order(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", None, "z"), ("b", 2, "w"), (None, 1, "n"),
            (None, 1, "n")]
    df = spark.createDataFrame(rows, "id string, t int, v string")
    out = mark_first_copies(df, F.col("id"), [F.col("t"), F.col("v")], flag="first").collect()
    firsts = sorted((r["id"], r["t"], r["v"]) for r in out if r["first"])
    assert firsts == [("a", 1, "y"), ("b", 2, "w")]
    assert sum(1 for r in out if r["first"] is None) == 2
    assert sum(1 for r in out if r["first"] is False) == 3


def test_first_matching_rule_wins_and_null_is_false(spark):
    df = spark.createDataFrame([(1, None), (0, 5), (None, None)], "a int, b int")
    label = first_matching([("A", F.col("a") == 1), ("B", F.col("b") > 1)])
    assert [r[0] for r in df.select(label).collect()] == ["A", "B", None]


def test_first_copies_ignore_input_order(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 0, "y"), ("b", 5, "z"), (None, 2, "q")] * 3
    one = spark.createDataFrame(rows, "id string, t int, v string")
    two = spark.createDataFrame(list(reversed(rows)), "id string, t int, v string").repartition(4)
    flags = [sorted((tuple(r) for r in mark_first_copies(d, F.col("id"), [F.col("t")], flag="f").collect()),
                    key=lambda t: tuple(str(x) for x in t)) for d in (one, two)]
    assert flags[0] == flags[1]
    assert sum(1 for r in flags[0] if r[3] is True) == 2

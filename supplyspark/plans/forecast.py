"""Next-month demand forecast per item and warehouse from the stock-issue history.

Simple exponential smoothing, started at the pair's first month of issues:
s_first = x_first and s_t = a * x_t + (1 - a) * s_(t-1), with quiet months
counting as 0.  Unrolled, the forecast after month T is a weighted sum,

    s_T = (1 - a)^(T - first) * x_first + sum over later months t of a * (1 - a)^(T - t) * x_t,

so it is one hash aggregate per pair over its months with issues: no window,
no per-pair ordering, and quiet months need no rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.functions import year_month

PAIR = ["item_code", "warehouse_code"]


def month_index(ym) -> F.Column:
    """Months since year 0 of a yyyyMM integer."""
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("int")


def index_to_month(idx) -> F.Column:
    return (F.floor(idx / 12) * 100 + idx % 12 + 1).cast("int")


def monthly_issues(issues: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units issued per known item, known warehouse and month."""
    known_items = items.select("item_code").where(F.col("item_code").isNotNull()).distinct()
    known_warehouses = warehouses.select("warehouse_code").where(F.col("warehouse_code").isNotNull()).distinct()
    return (issues.groupBy(*PAIR, year_month("issue_date").alias("year_month"))
            .agg(F.sum("issued_qty").cast("long").alias("qty"))
            .join(known_items, "item_code", "left_semi")
            .join(known_warehouses, "warehouse_code", "left_semi"))


def smoothed_forecast(monthly: DataFrame, last_month: int, alpha: float = 0.3) -> DataFrame:
    """Forecast of the month after `last_month` for every pair with issues up to then."""
    last = (last_month // 100) * 12 + last_month % 100 - 1
    rows = monthly.where(F.col("year_month") <= last_month).withColumn("_m", month_index(F.col("year_month")))
    firsts = rows.groupBy(*PAIR).agg(F.min("_m").alias("_first"))
    weight = F.pow(F.lit(1.0 - alpha), F.lit(last) - F.col("_m"))
    weighted = rows.join(firsts, PAIR).select(
        *PAIR, "_m", "qty", "_first",
        (F.when(F.col("_m") == F.col("_first"), weight).otherwise(weight * alpha) * F.col("qty")).alias("_w"))
    return weighted.groupBy(*PAIR).agg(
        F.sum("_w").alias("forecast_qty"),
        F.sum(F.when(F.col("_m") == last, F.col("qty")).otherwise(0)).cast("long").alias("last_month_qty"),
        F.count(F.lit(1)).cast("long").alias("months_with_issues"),
        (F.lit(last) - F.min("_first") + 1).cast("int").alias("months_of_history"),
    ).select(*PAIR, index_to_month(F.lit(last + 1)).alias("forecast_month"), "forecast_qty", "last_month_qty",
             "months_with_issues", "months_of_history")


def item_demand_forecast(issues: DataFrame, items: DataFrame, warehouses: DataFrame, last_month: int,
                         alpha: float = 0.3) -> DataFrame:
    """Forecast of next month's issues per pair, with a back-test of the same method one month earlier.

    `backtest_qty` is the forecast the method would have made for `last_month`
    from the months before it, next to `last_month_qty`, what was issued.
    """
    monthly = monthly_issues(issues, items, warehouses)
    previous = last_month - 1 if last_month % 100 > 1 else (last_month // 100 - 1) * 100 + 12
    now = smoothed_forecast(monthly, last_month, alpha)
    before = smoothed_forecast(monthly, previous, alpha).select(*PAIR, F.col("forecast_qty").alias("backtest_qty"))
    return now.join(before, PAIR, "left").select(
        *PAIR, "forecast_month", F.col("forecast_qty").cast("double"), "last_month_qty",
        F.coalesce("backtest_qty", F.lit(0.0)).cast("double").alias("backtest_qty"),
        "months_with_issues", "months_of_history")

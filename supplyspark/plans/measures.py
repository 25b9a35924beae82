"""Measures over the two stars, evaluated under a caller's grouping and filters.

The delivery star is `fact_po_line` with supplier, item and warehouse
attributes (joined by surrogate key) and the calendar of the order date.  The
inventory star is `fact_inventory_monthly` with item and warehouse attributes
only; it has no link to suppliers or to the order calendar, so slicing it by
those raises instead of being silently ignored.

Ratios are always recomputed from the group's own sums, never averaged from
finer groups.  A "blank" measure is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.functions import ratio, shift_one_year
from supplyspark.session import checkpoint_root

SUPPLIER_ATTRS = ["supplier_code", "supplier_name", "country"]
ITEM_ATTRS = ["item_code", "item_name", "category", "uom", "unit_cost"]
WAREHOUSE_ATTRS = ["warehouse_code", "warehouse_name", "region"]
CALENDAR_ATTRS = ["date", "date_key", "year", "month", "month_name", "year_month", "quarter", "fiscal_year"]


@dataclass(frozen=True)
class Dimensions:
    """The keyed dimensions and the calendar a star is evaluated against."""

    supplier: DataFrame
    item: DataFrame
    warehouse: DataFrame
    calendar: DataFrame


def _needs(names: list[str], attrs: list[str]) -> bool:
    return any(n in attrs for n in names)


def delivery_star(fact: DataFrame, dims: Dimensions, attributes: list[str], shift_years: int = 0) -> DataFrame:
    """PO lines inside the calendar with the named dimension attributes.

    Only the dimensions that supply a requested attribute are joined: every
    fact key exists in its dimension, so the other joins could not change
    the rows.  The calendar always filters, on the order date, or with
    `shift_years=1` on the order date one year later (for prior-year
    measures; the shifted date must fall inside the calendar too).  The
    calendar is bounded by its two dates, so it is broadcast.
    """
    star = fact
    if _needs(attributes, SUPPLIER_ATTRS):
        star = star.join(dims.supplier.select("supplier_key", *SUPPLIER_ATTRS), "supplier_key")
    if _needs(attributes, ITEM_ATTRS):
        star = star.join(dims.item.select("item_key", *ITEM_ATTRS), "item_key")
    if _needs(attributes, WAREHOUSE_ATTRS):
        star = star.join(dims.warehouse.select("warehouse_key", *WAREHOUSE_ATTRS), "warehouse_key")
    calendar = F.broadcast(dims.calendar)
    if shift_years or not _needs(attributes, CALENDAR_ATTRS):
        star = star.join(calendar.select(F.col("date").alias("order_date")), "order_date", "left_semi")
    if not shift_years and not _needs(attributes, CALENDAR_ATTRS):
        return star
    shifted = shift_one_year("order_date") if shift_years == 1 else F.add_months("order_date", 12 * shift_years)
    star = star.withColumn("_star_date", shifted if shift_years else F.col("order_date"))
    return star.join(calendar.withColumnRenamed("date", "_star_date"), "_star_date")


def inventory_star(fact: DataFrame, dims: Dimensions, attributes: list[str]) -> DataFrame:
    """Monthly inventory with item and warehouse attributes; `year_month` is the fact's own."""
    unrelated = [a for a in attributes if a in SUPPLIER_ATTRS or (a in CALENDAR_ATTRS and a != "year_month")]
    if unrelated:
        raise ValueError(f"inventory has no relationship to {unrelated}; slice it by item, warehouse or year_month")
    unknown = [a for a in attributes if a not in ITEM_ATTRS + WAREHOUSE_ATTRS + ["year_month"]]
    if unknown:
        raise ValueError(f"unknown inventory attributes {unknown}")
    star = fact
    if _needs(attributes, ITEM_ATTRS):
        star = star.join(dims.item.select("item_key", *ITEM_ATTRS), "item_key")
    if _needs(attributes, WAREHOUSE_ATTRS):
        star = star.join(dims.warehouse.select("warehouse_key", *WAREHOUSE_ATTRS), "warehouse_key")
    return star


# Delivery measures, as aggregate expressions over star rows.
def po_lines() -> Column:
    return F.count(F.lit(1)).cast("long")


def order_value() -> Column:
    return F.sum("order_value").cast("decimal(38,2)")


def received_value() -> Column:
    return F.sum("received_value").cast("decimal(38,2)")


def delivered_lines() -> Column:
    """Lines with a first receipt; blank (NULL) when there are none."""
    return F.nullif(F.count("first_receipt_date"), F.lit(0)).cast("long")


def flag_rate(flag: str) -> Column:
    """Sum of a 0/1 flag over all lines divided by delivered lines.

    Undelivered lines ordering 0 or less carry in-full and OTIF flags, so
    these rates can exceed 1, exactly as the measures are defined.
    """
    return ratio(F.sum(flag), delivered_lines())


def otif_rate() -> Column:
    return flag_rate("is_otif")


def on_time_rate() -> Column:
    return flag_rate("is_on_time")


def in_full_rate() -> Column:
    return flag_rate("is_in_full")


def avg_lead_time() -> Column:
    return F.avg("lead_time_days").cast("double")


DELIVERY_MEASURES = {
    "po_lines": po_lines,
    "order_value": order_value,
    "received_value": received_value,
    "delivered_lines": delivered_lines,
    "otif_rate": otif_rate,
    "on_time_rate": on_time_rate,
    "in_full_rate": in_full_rate,
    "avg_lead_time": avg_lead_time,
}


def _filter(df: DataFrame, where: dict[str, object] | None) -> DataFrame:
    """Equality filters; a tuple (low, high) is an inclusive range, a list a set of values."""
    for column, value in (where or {}).items():
        if isinstance(value, tuple):
            df = df.where(F.col(column).between(value[0], value[1]))
        elif isinstance(value, list):
            df = df.where(F.col(column).isin(value))
        else:
            df = df.where(F.col(column) == F.lit(value))
    return df


def delivery_measures(fact: DataFrame, dims: Dimensions, by: list[str], measures: list[str],
                      where: dict[str, object] | None = None) -> DataFrame:
    """Delivery measures grouped by dimension attributes, after attribute filters."""
    star = delivery_star(fact, dims, [*by, *(where or {})])
    star = _filter(star, where)
    return star.groupBy(*by).agg(*[DELIVERY_MEASURES[m]().alias(m) for m in measures])


def otif_with_prior_year(fact: DataFrame, dims: Dimensions, by: list[str],
                         where: dict[str, object] | None = None) -> DataFrame:
    """OTIF rate, prior-year OTIF rate and the change in points, per group.

    Each line counts twice in one aggregation, on its order date and a year
    later, so each group's prior year is whatever landed in it from a year
    earlier; the fact is read once, and missing periods are handled without a
    lag.  Groups exist where current lines exist.
    """
    attrs = [*by, *(where or {})]
    star = delivery_star(fact, dims, [a for a in attrs if a not in CALENDAR_ATTRS])
    dates = F.array(F.struct(F.col("order_date").alias("date"), F.lit(False).alias("_prior")),
                    F.struct(shift_one_year("order_date").alias("date"), F.lit(True).alias("_prior")))
    twice = star.withColumn("_as", F.explode(dates)).select("*", "_as.*")
    rows = _filter(twice.join(F.broadcast(dims.calendar.select(*CALENDAR_ATTRS)), "date"), where)
    now, then = ~F.col("_prior"), F.col("_prior")
    sums = rows.groupBy(*by).agg(
        F.sum(F.when(now, 1).otherwise(0)).alias("_lines"),
        F.sum(F.when(now, F.col("is_otif"))).alias("_otif"),
        F.count(F.when(now, F.col("first_receipt_date"))).alias("_delivered"),
        F.sum(F.when(then, F.col("is_otif"))).alias("_otif_py"),
        F.count(F.when(then, F.col("first_receipt_date"))).alias("_delivered_py"),
    )
    rate = ratio(F.col("_otif"), F.nullif(F.col("_delivered"), F.lit(0)))
    rate_py = ratio(F.col("_otif_py"), F.nullif(F.col("_delivered_py"), F.lit(0)))
    return sums.where(F.col("_lines") > 0).select(
        *by, "_lines", "_delivered",
        rate.alias("otif_rate"), rate_py.alias("otif_rate_py"),
        ((rate - rate_py) * 100).alias("otif_change_pts"),
    )


def otif_prior_year(fact: DataFrame, dims: Dimensions, by: list[str],
                    where: dict[str, object] | None = None) -> DataFrame:
    """OTIF rate of the lines ordered one year before each group's period.

    Groups are those reached by at least one shifted line inside the calendar.
    """
    attrs = [*by, *(where or {})]
    shifted = _filter(delivery_star(fact, dims, attrs, shift_years=1), where)
    return shifted.groupBy(*by).agg(otif_rate().alias("otif_rate_py"))


def semi_additive_closing(star: DataFrame, by: list[str], column: str, name: str) -> DataFrame:
    """Sum of `column` at each group's latest `year_month` only (never across months).

    Pairs that did not move in that month have no row there and so are left
    out: this is the measure's definition, unlike the stock-on-hand report.
    """
    per_month = star.groupBy(*by, "year_month").agg(F.sum(column).alias("_total"))
    latest = per_month.groupBy(*by).agg(F.max(F.struct("year_month", "_total")).alias("_m"))
    return latest.select(*by, F.col("_m.year_month").alias("year_month"), F.col("_m._total").alias(name))


def rank_within(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Dense ascending rank of `value` within each group, a NULL value ranking as 0 (worst).

    Equal values share a rank and the next rank follows without gaps.  The
    distinct (group, value) pairs are numbered in one global order with the
    range-partitioned numbering, and a value's rank is its number minus its
    group's first number, plus one; no window holds a whole group, however
    many members it has.  `df` is stored first, as both the numbering and the result read it.
    """
    from supplyspark.operators import number_rows

    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_rank_value", F.coalesce(F.col(value).cast("double"), F.lit(0.0))).checkpoint()
    values = keyed.select(*groups, "_rank_value").distinct()
    order = [F.col(g).asc_nulls_last() for g in groups] + [F.col("_rank_value").asc()]
    numbered = number_rows(values, order, "_idx")
    if groups:
        starts = numbered.groupBy(*groups).agg(F.min("_idx").alias("_start"))
        numbered = _join_null_safe(numbered, starts, groups)
    else:
        numbered = numbered.withColumn("_start", F.lit(1).cast("long"))
    ranks = numbered.select(*groups, "_rank_value", (F.col("_idx") - F.col("_start") + 1).cast("int").alias(name))
    return _join_null_safe(keyed, ranks, [*groups, "_rank_value"]).drop("_rank_value")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on `keys` where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def inventory_slice(fact: DataFrame, dims: Dimensions, by: list[str],
                    where: dict[str, object] | None = None) -> DataFrame:
    """Inventory measures for a slice: units received and issued, and closing stock at the
    group's latest month within the filter (semi-additive)."""
    star = _filter(inventory_star(fact, dims, [*by, *(where or {})]), where)
    per_month = star.groupBy(*by, "year_month").agg(
        F.sum("qty_in").alias("_in"), F.sum("qty_out").alias("_out"), F.sum("closing_qty").alias("_closing"))
    out = per_month.groupBy(*by).agg(
        F.sum("_in").cast("long").alias("qty_received"),
        F.sum("_out").cast("long").alias("qty_issued"),
        F.max(F.struct("year_month", "_closing")).alias("_latest"))
    return out.select(*by, "qty_received", "qty_issued",
                      F.col("_latest._closing").cast("long").alias("closing_stock_qty"))


# Named measures with the signature (fact, dims, by, where).  Each returns the `by` columns and one value.
def _named(name: str):
    def measure(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (), where: dict | None = None) -> DataFrame:
        return delivery_measures(fact, dims, list(by), [name], where)

    measure.__name__ = name
    measure.__doc__ = f"The `{name}` measure per `by` group, after `where` filters."
    return measure


po_lines_measure = _named("po_lines")
order_value_measure = _named("order_value")
received_value_measure = _named("received_value")
delivered_lines_measure = _named("delivered_lines")
otif_rate_measure = _named("otif_rate")
on_time_rate_measure = _named("on_time_rate")
in_full_rate_measure = _named("in_full_rate")
avg_lead_time_measure = _named("avg_lead_time")


def otif_change_pts(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
                    where: dict | None = None) -> DataFrame:
    """(OTIF rate - prior-year OTIF rate) * 100 per group; NULL if either side is blank."""
    return otif_with_prior_year(fact, dims, list(by), where).select(*by, "otif_change_pts")


def supplier_otif_rank(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
                       where: dict | None = None) -> DataFrame:
    """Dense rank of OTIF rate among the suppliers with lines in each cell, 1 = worst.

    A supplier without deliveries ranks as a rate of 0.  Ranks are compared
    within the groups of the other `by` attributes, and are blank unless `by`
    holds `supplier_code`.
    """
    by = list(by)
    rates = delivery_measures(fact, dims, by, ["otif_rate"], where)
    if "supplier_code" not in by:
        return rates.select(*by, F.lit(None).cast("int").alias("supplier_otif_rank"))
    others = [c for c in by if c != "supplier_code"]
    return rank_within(rates, others, "otif_rate", "supplier_otif_rank").select(*by, "supplier_otif_rank")


def closing_stock_qty(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
                      where: dict | None = None) -> DataFrame:
    """Closing quantity at each group's latest month present (semi-additive)."""
    by = list(by)
    star = _filter(inventory_star(fact, dims, [*by, *(where or {})]), where).withColumn("_all", F.lit(1))
    out = semi_additive_closing(star, [*by, "_all"], "closing_qty", "closing_stock_qty")
    return out.select(*by, "year_month", F.col("closing_stock_qty").cast("long"))


def closing_stock_value(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
                        where: dict | None = None) -> DataFrame:
    """Closing value at each group's latest month present (semi-additive)."""
    by = list(by)
    star = _filter(inventory_star(fact, dims, [*by, *(where or {})]), where).withColumn("_all", F.lit(1))
    out = semi_additive_closing(star, [*by, "_all"], "closing_value", "closing_stock_value")
    return out.select(*by, "year_month", F.col("closing_stock_value").cast("decimal(38,2)"))


def qty_received(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
                 where: dict | None = None) -> DataFrame:
    """Units received per group."""
    by = list(by)
    star = _filter(inventory_star(fact, dims, [*by, *(where or {})]), where)
    return star.groupBy(*by).agg(F.sum("qty_in").cast("long").alias("qty_received"))


def qty_issued(fact: DataFrame, dims: Dimensions, by: list[str] | tuple = (),
               where: dict | None = None) -> DataFrame:
    """Units issued per group."""
    by = list(by)
    star = _filter(inventory_star(fact, dims, [*by, *(where or {})]), where)
    return star.groupBy(*by).agg(F.sum("qty_out").cast("long").alias("qty_issued"))

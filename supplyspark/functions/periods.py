"""Calendar arithmetic used by facts, measures and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: Column | str) -> Column:
    """yyyyMM as an int, e.g. 202403."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an int, e.g. 20240305."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from `start` to `end`; negative when `end` comes first."""
    return F.datediff(_col(end), _col(start))


def fiscal_year(d: Column | str, start_month: int = 4) -> Column:
    """Fiscal year named after the calendar year it ends in (April start: 2024-04-01 is FY2025)."""
    d = _col(d)
    if start_month == 1:
        return F.year(d).cast("int")
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def shift_one_year(d: Column | str) -> Column:
    """The same day one year later; 29 February becomes 28 February."""
    return F.add_months(_col(d), 12)

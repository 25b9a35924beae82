"""Column expressions shared by every layer: codes, strict parsing, periods and rates."""

from supplyspark.functions.parse import iso_date, local_timestamp, strict_cast, strict_date, whole_int
from supplyspark.functions.periods import date_key, days_between, fiscal_year, shift_one_year, year_month
from supplyspark.functions.rates import pct_half_up, ratio, tenths_half_up
from supplyspark.functions.text import code, trim_spaces

__all__ = [
    "code",
    "date_key",
    "days_between",
    "fiscal_year",
    "iso_date",
    "local_timestamp",
    "pct_half_up",
    "ratio",
    "shift_one_year",
    "strict_cast",
    "strict_date",
    "tenths_half_up",
    "trim_spaces",
    "whole_int",
    "year_month",
]

"""Parsing raw text into typed values.

Two policies exist.  CSV exports (masters, orders, issues) must be clean, so
`strict_*` fails the job on any non-NULL value that does not parse.  Receipts
come from a noisy warehouse feed, so their parsers return NULL ("missing")
and the record is quarantined instead.  Both work regardless of the
session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# yyyy-MM-dd, optionally followed by T or a space and HH:mm:ss with an optional fraction.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, to: str, what: str) -> Column:
    """Cast text to `to`; NULL stays NULL, anything unparseable raises."""
    raw = _col(c)
    parsed = raw.try_cast(to)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot parse {what} as {to}: '"), raw, F.lit("'")))
                  .cast(to)).otherwise(parsed)


def iso_date(c: Column | str) -> Column:
    """yyyy-MM-dd text as a date, else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(ISO_DATE), raw.try_cast("date"))


def strict_date(c: Column | str, what: str) -> Column:
    """Read yyyy-MM-dd text as a date; an impossible or malformed date raises."""
    raw = _col(c)
    parsed = iso_date(raw)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot parse {what} as yyyy-MM-dd: '"), raw, F.lit("'")))
                  .cast("date")).otherwise(parsed)


def whole_int(c: Column | str) -> Column:
    """Text holding a whole 32-bit integer, else NULL (so '12.5' and 'n/a' are NULL)."""
    raw = _col(c)
    return F.when(raw.rlike(WHOLE_NUMBER), raw.try_cast("int"))


def local_timestamp(c: Column | str) -> Column:
    """Zone-less ISO local date-time as timestamp_ntz, else NULL; no zone shift is applied."""
    raw = _col(c)
    return F.when(raw.rlike(ISO_LOCAL_DATE_TIME), raw.try_cast("timestamp_ntz"))

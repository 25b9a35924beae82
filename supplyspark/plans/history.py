"""Every version of a master table's rows, with the days between which it was valid.

Full exports of a master land in turn.  A version is a distinct row; it is open
while the exports go on holding it and closed by the first that lacks it.  Each landing
reads and writes only the open versions and adds those it closes as a part of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from supplyspark.session import checkpoint_root
from supplyspark.sources.parts import PartedTables

OPEN, CLOSED = "open", "closed"


def _dated(columns: StructType) -> StructType:
    return StructType([*columns.fields]).add("valid_from", DateType()).add("valid_to", DateType())


def land_export(export: DataFrame, folder: str, landed: dt.date) -> bool:
    """Bring the history in `folder` up to date with a full `export` that landed on a day; returns whether it changed.

    Exports must land in the order of their days.  The latest may land again and changes nothing;
    another one for the same day is refused, because versions are told apart by day.
    Rows are compared as a whole, NULL equal to NULL, and repeats in an export count once.
    """
    spark, day = export.sparkSession, landed.isoformat()
    tables, columns, schema = PartedTables(spark, folder), export.columns, _dated(export.schema)
    latest = (tables.parts(CLOSED) or [""])[-1]
    if day < latest:
        raise ValueError(f"the export of {day} landed after that of {latest}")
    checkpoint_root(spark)
    known = tables.read(OPEN, schema).select(*columns, "valid_from", F.lit(False).alias("held"))
    both = (known.union(export.select("*", F.lit(None).cast("date"), F.lit(True)))
            .groupBy(*columns).agg(F.max("valid_from").alias("valid_from"), F.max("held").alias("held")).checkpoint())
    if day == latest:
        if not both.where("not held or valid_from is null").isEmpty():
            raise ValueError(f"another export has landed on {day}")
        return False
    still = both.where("held").withColumns({"valid_from": F.coalesce("valid_from", F.lit(landed)), "valid_to": F.lit(None)})
    ended = both.where("not held").withColumn("valid_to", F.lit(landed))
    tables.publish({OPEN: tables.write(still, OPEN, schema, "now"), CLOSED: tables.write(ended, CLOSED, schema, day)})
    return True


def versions(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """All versions with `valid_from` (included) and `valid_to` (not included, NULL while open)."""
    tables = PartedTables(spark, folder)
    return tables.read(OPEN, _dated(columns)).union(tables.read(CLOSED, _dated(columns)))

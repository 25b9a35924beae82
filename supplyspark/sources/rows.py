"""Where each row of a stored table lies: a key that every table has and that spreads evenly."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.session import scratch_folder

ROW = ["_row_file", "_row_index"]


def keep(table: DataFrame) -> DataFrame:
    """Write `table` once to the shared checkpoint folder and return what was written.

    For a table that is read more than once.  Its columns are compressed, and its last step runs
    once: a checkpoint stores rows as they lie in memory and computes them twice.
    """
    path = scratch_folder(table.sparkSession, "kept")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def locate_rows(table: DataFrame) -> DataFrame:
    """Add the columns ROW: the file of each row and its position there, the same on every read.

    `table` is a stored Parquet table, possibly filtered or with columns added
    or left out.  Rows that do not come from Parquet files are written to the
    shared checkpoint folder first.
    """
    position = ["*", "_metadata.file_path as _row_file", "_metadata.row_index as _row_index"]
    try:
        return table.selectExpr(*position)
    except AnalysisException:
        return keep(table).selectExpr(*position)


def in_stored_order(table: DataFrame) -> DataFrame:
    """`table` in the order in which it was written; Spark reads large files first and joins small ones.

    Rows are range-partitioned and sorted by file and position.  Files are numbered, and a longer number is a higher one.
    """
    order = [F.length(ROW[0]), *map(F.col, ROW)]
    return locate_rows(table).repartitionByRange(*order).sortWithinPartitions(*order).select(*table.columns)

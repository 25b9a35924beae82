"""Writing tables: plain Parquet folders, tables with versions, and compaction.

Without a transactional table format, a table that has readers is replaced by
writing a new folder and then switching them to it (`replace_table`); a failed
write therefore never leaves a half-written table where readers look.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from supplyspark.schemas import conform_to
from supplyspark.sources import storage


def save_table(df: DataFrame, path: str, schema: StructType | None = None,
               partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what was there."""
    out = conform_to(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A written table; with its declared schema no footer-reading job is needed."""
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def replace_table(df: DataFrame, folder: str, schema: StructType | None = None) -> DataFrame:
    """Write `df` as a new version of the table in `folder`, make it current and return what was written.

    Readers see the previous version until the new one is complete, and those
    that already read it can finish: earlier versions are left in place.
    """
    spark = df.sparkSession
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    save_table(df, version, schema)
    storage.set_current(spark, folder, version)
    return read_table(spark, version, schema)


def current_table(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a table written by `replace_table`."""
    version = storage.get_current(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no table has been written to {folder}")
    return read_table(spark, version, schema)


def compact_table(spark: SparkSession, source: str, target: str, sort_by: list[str],
                  files: int | None = None) -> DataFrame:
    """Rewrite the table at `source` into `target` as range-partitioned, sorted files.

    Rows are unchanged.  Range partitioning on the sort columns gives each
    file a narrow, non-overlapping key range, so readers filtering on those
    columns skip most files by their min/max statistics.  Without `files`,
    adaptive execution merges small ranges up to its advisory partition size.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a folder other than the one it reads")
    df = spark.read.parquet(source)
    ranged = df.repartitionByRange(files, *sort_by) if files else df.repartitionByRange(*sort_by)
    (ranged.sortWithinPartitions(*sort_by)
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)

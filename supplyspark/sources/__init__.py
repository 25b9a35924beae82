"""Reading landed feeds and writing tables."""

from supplyspark.sources.landed import Bronze, read_landed
from supplyspark.sources.sinks import compact_table, current_table, read_table, replace_table, save_table

__all__ = [
    "Bronze",
    "compact_table",
    "current_table",
    "read_landed",
    "read_table",
    "replace_table",
    "save_table",
]

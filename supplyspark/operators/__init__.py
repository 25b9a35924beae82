"""Reusable DataFrame steps, parameterised by column names.

Each one is written to hold at scale: no global single-partition sort, hot
keys pre-aggregated before a shuffle, broadcasts only of data whose size is
bounded by a setting rather than by the data.
"""

from supplyspark.operators.first_copy import mark_first_copies
from supplyspark.operators.lookup import look_up, shuffled
from supplyspark.operators.numbering import number_rows
from supplyspark.operators.rules import first_matching

__all__ = ["first_matching", "look_up", "mark_first_copies", "number_rows", "shuffled"]

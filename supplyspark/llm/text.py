"""Text helpers shared by the document operations, as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of `text` (runs of anything but ASCII white space); none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words, as long; 0 for NULL."""
    return F.size(words(text)).cast("long")


def sample_rows(rows: DataFrame, most: int) -> DataFrame:
    """About `most` random rows, or all of them if there are no more; each partition draws its own."""
    total = rows.count()
    return rows if total <= most else rows.sample(most / total, seed=0)


def sample_groups(rows: DataFrame, column: str, sizes: dict[str, int], most: int) -> DataFrame:
    """About `most` random rows, as even as `sizes` (rows for each value of `column`) allow; small groups stay whole."""
    left, level = most, 0.0
    for i, size in enumerate(sorted(sizes.values())):
        level = left / (len(sizes) - i)
        if size > level:
            return rows.sampleBy(column, {k: min(1.0, level / n) for k, n in sizes.items()}, seed=0)
        left -= size
    return rows

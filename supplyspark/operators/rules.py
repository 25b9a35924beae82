"""Ordered rules: the first rule whose condition holds names the outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching(rules: list[tuple[str, Column]], default: Column | None = None) -> Column:
    """Label of the first (label, condition) pair whose condition is true, else `default`.

    A NULL condition counts as false, so a rule never fires on missing input.
    """
    out = None
    for label, condition in rules:
        cond = F.coalesce(condition, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return default if default is not None else F.lit(None).cast("string")
    return out.otherwise(default) if default is not None else out

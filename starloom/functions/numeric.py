"""Ratios with the NULL and zero rules the marts use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def mean_of(total: Column, count: Column) -> Column:
    """Average as double from a sum and a count (sum skipped NULLs, count did not)."""
    return ratio(total, count)

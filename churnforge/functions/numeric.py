"""Numeric helpers: exact money sums, safe ratios, half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def money_sum(col: str | Column) -> Column:
    """Sum of cent amounts, exact and independent of summation order, returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def money_mean(col: str | Column) -> Column:
    """Mean of cent amounts: the exact cent sum divided by the count, null when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(money_sum(c), F.count(c).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round half away from zero at ``places`` decimals via the exact decimal representation."""
    return F.round(col.cast("decimal(38,10)"), places).cast("double")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))

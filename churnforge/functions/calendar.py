"""Retail calendar: monthly demand multipliers and fixed promotion days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasonal demand multiplier by month, January to December.
SEASONAL_MULTIPLIERS = [0.8, 0.85, 0.95, 1.0, 1.0, 0.95, 1.05, 1.0, 0.95, 1.1, 1.3, 1.4]


def seasonal_multiplier(date_col: str | Column) -> Column:
    """Demand multiplier of the month of ``date_col`` (null for a null date)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.element_at(F.array(*[F.lit(m) for m in SEASONAL_MULTIPLIERS]), F.month(d))


def is_promotion_day(date_col: str | Column) -> Column:
    """Fixed promotion days: a Friday from 22 to 28 November, a Monday from 25 to 30 November, or 20 to 26
    December. ``weekday`` counts Monday as 0."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    m, dom, wd = F.month(d), F.dayofmonth(d), F.weekday(d)
    black_friday = (m == 11) & (wd == 4) & dom.between(22, 28)
    cyber_monday = (m == 11) & (wd == 0) & dom.between(25, 30)
    holidays = (m == 12) & dom.between(20, 26)
    return black_friday | cyber_monday | holidays

"""One-row results used as values: scalar subqueries instead of joins with a one-row frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as a struct value (null when it has no row; more than one row fails)."""
    return one_row.select(F.struct(*one_row.columns)).scalar()


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of an at-most-one-row frame added as constants (nulls when it is empty)."""
    return df.select("*", scalar_row(one_row).alias("_row")).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_row.{c}").alias(c) for c in one_row.columns]
    )

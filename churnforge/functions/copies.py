"""Counting and restoring exact copies without sending a large group of copies through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_CHUNK = 10_000


def count_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """One row per distinct row with its number of copies (partial aggregation collapses copies map-side)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str = "_copies", index_col: str | None = None,
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """Restore ``count_col`` copies of each row, optionally numbering them 0..count-1 in ``index_col``.

    Counts are first split into chunks of at most ``chunk`` copies and the chunk rows are spread over tasks,
    so a row with millions of copies is expanded by many tasks in parallel.
    """
    n = F.col(count_col).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
        F.ceil(n / chunk).cast("long") - 1, F.lit(-1).cast("long")))))
    spread = chunks.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    rows = spread.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), size - 1)))
    if index_col:
        rows = rows.withColumn(index_col, F.col("_chunk") * chunk + F.col("_j"))
    return rows.drop("_chunk", "_j", count_col)

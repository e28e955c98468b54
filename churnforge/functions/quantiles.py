"""Exact percentiles with linear interpolation that scale to very large groups.

Spark's built-in ``percentile`` keeps every distinct value of a group in one hash map inside one task. Here equal values
are first counted, which partial aggregation does before the shuffle; running counts over ordered ranges then tell which
values stand at the wanted positions.

The result equals the exact percentile at position ``q * (n - 1)`` over the sorted non-null values, interpolated
linearly between the two neighbouring order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.running import running_sums_before


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """One row per group of ``keys`` (one row overall when ``keys`` is empty and the input has values).

    Groups whose values are all null are absent; callers join the result back to their group rows.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    counted = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_sums_before(counted, keys, "_v", ["_c"], buckets)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_c_before")) & (rank < F.col("_c_before") + F.col("_c")), F.col("_v")))

    wanted = []
    for i, q in enumerate(probs):
        position = F.lit(float(q)) * (F.col("_c_total") - 1).cast("double")
        wanted += [at(F.floor(position)).alias(f"_low{i}"), at(F.ceil(position)).alias(f"_high{i}"),
                   F.max(position - F.floor(position)).alias(f"_part{i}")]
    picked = placed.groupBy(*keys).agg(F.max("_c_total").alias("_n"), *wanted).where(F.col("_n").isNotNull())
    return picked.select(*keys, *[
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}")).alias(name) for i, name in enumerate(names)])

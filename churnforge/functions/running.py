"""Running totals along an ordered column, computed in parallel ranges.

A window ordered over a whole group runs in one task. Here the rows are first written in order of group and order
columns, range by range, so a large group spans many ranges. Each range's running sum runs in its own task, and the
totals of the ranges before it, one small row per group and range, become its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.session import run_dir

_RANGE = "_range"


def _in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None) -> DataFrame:
    """``df`` with the number of each row's range in the order of ``order``.

    Ranges are cut by sampling, so two reads of one plan could cut them differently: the rows are written once to
    shared storage. Without ``ranges`` their number follows the size of the data."""
    cut = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    path = run_dir(df.sparkSession, "ordered")
    cut.withColumn(_RANGE, F.spark_partition_id()).write.parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(_RANGE, T.IntegerType())])
    return df.sparkSession.read.schema(schema).parquet(path)


def running_sums_before(
    df: DataFrame, keys: Sequence[str], order_col: str | Sequence[str], sum_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """For rows that are unique per (keys, order columns): add ``<c>_before``, the sum of ``c`` over rows of the
    same keys that come strictly earlier in the order, and ``<c>_total``, the sum over the whole group.

    Rows with a null key are left out. ``buckets`` fixes the number of ranges.
    """
    keys, order = list(keys), [order_col] if isinstance(order_col, str) else list(order_col)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    placed = _in_ranges(df, [*keys, *order], buckets)
    per_range = placed.groupBy(*keys, _RANGE).agg(*[F.sum(c).alias(f"_sum_{c}") for c in sum_cols])
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys, _RANGE,
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols],
        *[F.sum(f"_sum_{c}").over(whole).alias(f"{c}_total") for c in sum_cols],
    )
    inside = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(offsets, [*keys, _RANGE]).select(
        *df.columns,
        *[(F.col(f"_offset_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_before") for c in sum_cols],
        *[F.col(f"{c}_total") for c in sum_cols],
    )


def ordered_positions(df: DataFrame, first: str, second: str, name: str, buckets: int | None = None) -> DataFrame:
    """0-based position of each row in the order (first, second), for rows unique per (first, second).

    Ranges are cut on both columns, so a value of ``first`` shared by a large share of the rows is ranked by many tasks.
    """
    ranked = running_sums_before(df.withColumn("_one", F.lit(1)), [], [first, second], ["_one"], buckets)
    return ranked.withColumnRenamed("_one_before", name).drop("_one", "_one_total")

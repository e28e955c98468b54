"""Current rows of the purchase change feed.

The purchase table is a change feed: a correction repeats a ``transaction_id`` with a later
``_change_timestamp``. The current purchase set keeps, per non-null id, its latest version; rows without an id
are all kept, with exact repeats counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once (a hash shuffle on all columns; partial dedup happens map-side)."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep each key's row with the greatest ``order_col``.

    Exact repeats collapse automatically. Distinct rows tied on ``order_col`` are broken by the remaining
    columns so the choice is repeatable. Shuffles once on the key; rows with a null key must be removed by the
    caller, because they would all meet in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order_col]
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_purchases(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every purchase, with ``columns`` (default: all) besides the id.

    Non-null ids: latest ``_change_timestamp`` per id (one shuffle on the nearly unique id, so no hot key; a
    per-partition top-1 runs before the shuffle). Only the requested columns travel through that shuffle: they
    also break ties between distinct versions with the same change time, which the rule leaves open.
    Null ids: every distinct row, compared on all columns (a small share of the feed). The two branches never
    share a key, so a union is exact.
    """
    keep = [c for c in purchases.columns if columns is None or c in columns or c in ("transaction_id", "_change_timestamp")]
    keyed = latest_per_key(
        purchases.where(F.col("transaction_id").isNotNull()).select(*keep), "transaction_id", "_change_timestamp"
    )
    unkeyed = distinct_rows(purchases.where(F.col("transaction_id").isNull())).select(*keep)
    return keyed.unionByName(unkeyed)


CURRENT_PURCHASES_SQL = """
current_purchases AS (
    SELECT * EXCLUDE (_pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY _change_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
                     transaction_date DESC NULLS LAST, channel DESC NULLS LAST, num_items DESC NULLS LAST,
                     is_promotion DESC NULLS LAST, discount_applied DESC NULLS LAST) AS _pick
        FROM purchases WHERE transaction_id IS NOT NULL)
    WHERE _pick = 1
    UNION ALL
    SELECT DISTINCT * FROM purchases WHERE transaction_id IS NULL
)"""

"""Feature lookups for training and serving: latest row per key, key lookups and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.copies import count_copies, expand_copies
from churnforge.functions.dates import utc_date
from churnforge.operators.features import CUSTOMER_FEATURES_SQL, FEATURE_COLUMNS
from churnforge.sources.purchases import distinct_rows

SNAPSHOT_COLUMNS = ["customer_id", "feature_ts"] + FEATURE_COLUMNS


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Each key's row with the greatest ``order_col`` (ties broken by the other columns, so repeatable).

    ``max`` over a struct led by ``order_col`` is a mergeable aggregate: every task keeps one row per key
    before the shuffle, so a key holding a large share of the rows is no hot partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    latest = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col] + others]).select(*df.columns)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """The online snapshot: each customer's feature row with the greatest feature_ts."""
    return latest_per_key(history.select(*SNAPSHOT_COLUMNS), ["customer_id"], "feature_ts")


def incremental_snapshot(previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold new feature rows into a published snapshot; a row never replaces one with a later feature_ts.

    Only keys present in ``new_rows`` are recomputed; the result holds one row per key of either input.
    """
    touched = new_rows.select("customer_id").distinct()
    kept = previous.join(touched, "customer_id", "left_anti")
    contenders = previous.join(touched, "customer_id", "left_semi").unionByName(new_rows.select(*SNAPSHOT_COLUMNS))
    return kept.unionByName(latest_snapshot(contenders))


def training_set(labels: DataFrame, features: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Every label row with its customer's features attached by key (nulls for unknown customers).

    The feature side has one row per key; if one customer holds many label rows, adaptive execution splits
    that skewed partition of the label side.
    """
    return labels.join(features.select("customer_id", *feature_names), "customer_id", "left").select(
        *labels.columns, *feature_names
    )


def _first_label_day(ts: Column) -> Column:
    """The first date whose 00:00 UTC is at or after the instant ``ts``."""
    day = utc_date(ts)
    midnight = F.unix_micros(ts) % F.lit(86_400_000_000) == 0
    return F.when(midnight, day).otherwise(F.date_add(day, 1))


def point_in_time_lookup(labels: DataFrame, history: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """As-of join: for each label, the customer's latest feature row with feature_ts at or before the label
    date 00:00 UTC; never a later one.

    Both sides are first reduced per (customer, day): feature rows to the latest one that becomes visible
    on that label day, labels to a count of identical rows. A window per customer then carries the latest
    visible feature row forward, over at most one row per day and side, however many rows the customer
    has. Label repeats are restored at the end.
    """
    cols = ["feature_ts", *feature_names]
    visible = distinct_rows(history.select("customer_id", *cols)).withColumn(
        "_day", _first_label_day(F.col("feature_ts"))
    )
    per_day = visible.groupBy("customer_id", "_day").agg(F.max(F.struct(*cols)).alias("_feat"))
    label_days = count_copies(labels)
    stream = per_day.select("customer_id", "_day", F.lit(0).alias("_side"), "_feat",
                            F.lit(None).cast(label_days.schema["label_date"].dataType).alias("label_date"),
                            F.lit(None).cast("int").alias("churn_label"), F.lit(None).cast("long").alias("_copies")
                            ).unionByName(
        label_days.select("customer_id", F.col("label_date").alias("_day"), F.lit(1).alias("_side"),
                          F.lit(None).cast(per_day.schema["_feat"].dataType).alias("_feat"),
                          "label_date", "churn_label", "_copies")
    )
    carry = Window.partitionBy("customer_id").orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding, 0)
    matched = stream.select("*", F.last("_feat", ignorenulls=True).over(carry).alias("_asof")).where(F.col("_side") == 1)
    expanded = expand_copies(matched.select("customer_id", "label_date", "churn_label", "_asof", "_copies"))
    return expanded.select("customer_id", "label_date", "churn_label", *[F.col(f"_asof.{c}").alias(c) for c in cols])


_FEATURES = ", ".join(FEATURE_COLUMNS)
_LATEST_SNAPSHOT_SQL = f"""
SELECT customer_id, feature_ts, {_FEATURES} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feature_ts DESC, {', '.join(c + ' DESC NULLS LAST' for c in FEATURE_COLUMNS)}) AS _pick
    FROM (SELECT DISTINCT customer_id, feature_ts, {_FEATURES} FROM {{source}}))
WHERE _pick = 1
"""

LATEST_SNAPSHOT_SQL = _LATEST_SNAPSHOT_SQL.format(source="feature_snapshots")

UPSERT_FEATURES_SQL = f"""
WITH target AS ({_LATEST_SNAPSHOT_SQL.format(source="(SELECT * FROM feature_snapshots WHERE feature_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00')").strip()}),
source AS ({_LATEST_SNAPSHOT_SQL.format(source="(SELECT * FROM feature_snapshots WHERE feature_ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00')").strip()})
SELECT * FROM target WHERE customer_id NOT IN (SELECT customer_id FROM source)
UNION ALL SELECT * FROM source
"""

POINT_IN_TIME_LOOKUP_SQL = f"""
WITH h AS (SELECT DISTINCT customer_id, feature_ts, {_FEATURES} FROM feature_snapshots),
m AS (SELECT l.customer_id, l.label_date, l.churn_label, l._row,
             arg_max(struct_pack(feature_ts := h.feature_ts, {', '.join(f'{c} := h.{c}' for c in FEATURE_COLUMNS)}),
                     (h.feature_ts, {', '.join(f'h.{c}' for c in FEATURE_COLUMNS)})) AS f
      FROM (SELECT *, row_number() OVER () AS _row FROM churn_labels) l
      LEFT JOIN h ON h.customer_id = l.customer_id
                 AND h.feature_ts <= CAST(l.label_date AS TIMESTAMP) AT TIME ZONE 'UTC'
      GROUP BY l.customer_id, l.label_date, l.churn_label, l._row)
SELECT customer_id, label_date, churn_label, f.feature_ts AS feature_ts, {', '.join(f'f.{c} AS {c}' for c in FEATURE_COLUMNS)}
FROM m
"""

_FEATURES_HEAD, _, _FEATURES_TAIL = CUSTOMER_FEATURES_SQL.strip().partition("\nSELECT s.customer_id")

TRAINING_SET_SQL = f"""{_FEATURES_HEAD},
features AS (SELECT s.customer_id{_FEATURES_TAIL})
SELECT l.customer_id, l.label_date, l.churn_label, {', '.join(f'f.{c}' for c in FEATURE_COLUMNS)}
FROM churn_labels l LEFT JOIN features f USING (customer_id)
"""

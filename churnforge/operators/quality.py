"""Quality checks of the customer feature table.

Each check is one aggregate over the table (one scan, partial aggregation on every task). Exact percentiles
come from :func:`exact_percentiles`, which never funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit
from churnforge.functions.numeric import count_if, ratio
from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.subquery import attach_row
from churnforge.operators.features import CUSTOMER_FEATURES_SQL, FEATURE_COLUMNS

# Age range accepted by validation, and the recency (days) beyond which a customer counts as stale.
MIN_AGE, MAX_AGE = 18, 100
STALE_AFTER_DAYS = 60


class FeatureValidationError(ValueError):
    """Computed features break a write-gating rule."""


def null_counts(features: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per non-key column: its position among them and its null count, from one aggregate."""
    cols = [c for c in features.columns if c != key]
    counts = features.agg(*[count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', {i + 1}, `{c}`" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, position, null_count)").select(
        "column_name", F.col("position").cast("int"), F.col("null_count").cast("long")
    )


VALIDATION_RULES = [
    (1, "nulls", "Null values found in features"),
    (2, "invalid_age", "Invalid age values found"),
    (3, "negative_spend", "Negative spend values found"),
]


def validation_report(features: DataFrame) -> DataFrame:
    """Three rows, in rule order, with the number of violating rows of each rule (one aggregate)."""
    any_null = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    counts = features.agg(
        count_if(any_null).alias("nulls"),
        count_if((F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE)).alias("invalid_age"),
        count_if(F.col("total_spend_30d") < 0).alias("negative_spend"),
    )
    stack = ", ".join(f"{o}, '{r}', `{r}`, '{m}'" for o, r, m in VALIDATION_RULES)
    return counts.selectExpr(f"stack(3, {stack}) AS (rule_order, rule, violating_rows, message)").select(
        F.col("rule_order").cast("int"), "rule", F.col("violating_rows").cast("long"), "message"
    )


def raise_on_violation(report_rows) -> None:
    """Raise the message of the first rule, by rule order, that has violations."""
    for row in sorted(report_rows, key=lambda r: r["rule_order"]):
        if row["violating_rows"] > 0:
            raise FeatureValidationError(row["message"])


def validate_features(features: DataFrame) -> bool:
    """Gate a feature write: raise the first failing rule's message, else return True. One Spark action."""
    raise_on_violation(validation_report(features).collect())
    return True


def _completeness_cols(total: str = "total_rows"):
    return [
        F.count(F.lit(1)).alias(total),
        count_if(F.col("age").isNull()).alias("null_age"),
        count_if(F.col("total_spend_30d").isNull()).alias("null_spend"),
        count_if(F.col("days_since_last_transaction").isNull()).alias("null_recency"),
    ]


def _completeness_rate():
    nulls = F.col("null_age") + F.col("null_spend") + F.col("null_recency")
    return (F.lit(1.0) - ratio(nulls, F.col("total_rows") * 3)).alias("completeness_rate")


def feature_completeness(features: DataFrame) -> DataFrame:
    return features.agg(*_completeness_cols()).select("*", _completeness_rate())


def _range_cols():
    return [
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("total_spend_30d").alias("min_spend"),
        F.max("total_spend_30d").alias("max_spend"),
        F.min("days_since_last_transaction").alias("min_recency"),
        F.max("days_since_last_transaction").alias("max_recency"),
        count_if((F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE)).alias("invalid_age_count"),
        count_if(F.col("total_spend_30d") < 0).alias("negative_spend_count"),
    ]


def feature_ranges(features: DataFrame) -> DataFrame:
    return features.agg(*_range_cols())


def _freshness_cols():
    rec = F.col("days_since_last_transaction")
    return [
        F.max(rec).alias("oldest_activity_days"),
        F.avg(rec).alias("avg_recency_days"),
        count_if(rec > STALE_AFTER_DAYS).alias("stale_count"),
        F.count(F.lit(1)).alias("total_count"),
    ]


def _p95_recency(features: DataFrame, name: str) -> DataFrame:
    return exact_percentiles(features, [], "days_since_last_transaction", [0.95], [name])


def feature_freshness(features: DataFrame) -> DataFrame:
    base = features.agg(*_freshness_cols())
    out = attach_row(base, _p95_recency(features, "p95_recency_days"))
    return out.select(
        "oldest_activity_days", "avg_recency_days", "p95_recency_days", "stale_count", "total_count",
        ratio(F.col("stale_count"), F.col("total_count")).alias("stale_fraction"),
    )


def quality_report(features: DataFrame, report_ts=None) -> DataFrame:
    """Completeness, ranges and freshness of one snapshot of the table, in one row with a report time.

    Callers that read a table being rewritten should persist or checkpoint it first so all parts see the
    same snapshot; the aggregate parts come from one scan.
    """
    base = features.agg(*_completeness_cols(), *_range_cols(), *_freshness_cols())
    out = attach_row(base, _p95_recency(features, "p95_recency_days"))
    ts = F.current_timestamp() if report_ts is None else F.lit(report_ts).cast("timestamp")
    return out.select(
        ts.alias("report_ts"),
        "total_rows", "null_age", "null_spend", "null_recency", _completeness_rate(),
        "min_age", "max_age", "min_spend", "max_spend", "min_recency", "max_recency",
        "invalid_age_count", "negative_spend_count",
        "oldest_activity_days", "avg_recency_days", "p95_recency_days", "stale_count", "total_count",
        ratio(F.col("stale_count"), F.col("total_count")).alias("stale_fraction"),
    )


def feature_quality_dashboard(features: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = features.agg(
        F.count(F.lit(1)).alias("total_features"),
        count_if(F.col("age").isNull()).alias("null_age_count"),
        count_if(F.col("total_spend_30d").isNull()).alias("null_spend_count"),
        F.avg("total_spend_30d").alias("avg_spend"),
    )
    out = attach_row(base, _p95_recency(features, "p95_recency"))
    return out.select(date_lit(as_of).alias("check_date"), "total_features", "null_age_count", "null_spend_count",
                      "avg_spend", "p95_recency")


def freshness_summary(features: DataFrame) -> DataFrame:
    rec = F.col("days_since_last_transaction")
    return features.agg(
        F.max(rec).alias("oldest_activity_days"),
        F.count(F.lit(1)).alias("total_customers"),
        count_if(rec > STALE_AFTER_DAYS).alias("stale_customers"),
    ).select("*", ratio(F.col("stale_customers"), F.col("total_customers")).alias("stale_fraction"))


def mean_drift(features: DataFrame, column: str = "total_spend_30d", baseline_mean: float = 2500.0,
               threshold: float = 0.20) -> DataFrame:
    """Relative change of a column's mean against a stored baseline mean, flagged above ``threshold``."""
    cur = F.avg(column)
    rel = F.when(F.lit(baseline_mean) != 0, F.abs(cur - F.lit(baseline_mean)) / F.lit(abs(baseline_mean)))
    return features.agg(cur.alias("current_mean"), rel.alias("relative_change")).select(
        F.lit(column).alias("column_name"),
        "current_mean",
        F.lit(float(baseline_mean)).alias("baseline_mean"),
        "relative_change",
        (F.col("relative_change") > threshold).alias("drift_detected"),
    )


def _over_features(select: str) -> str:
    """SQL over the feature table built by the customer-features SQL."""
    body = CUSTOMER_FEATURES_SQL.strip()
    assert body.startswith("WITH ")
    head, _, tail = body.partition("\nSELECT s.customer_id")
    return f"{head},\nfeatures AS (SELECT s.customer_id{tail})\n{select}"


NULL_COUNTS_SQL = _over_features(
    "SELECT column_name, CAST(position AS INTEGER) AS position, CAST(null_count AS BIGINT) AS null_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM features"
        for i, c in enumerate(FEATURE_COLUMNS)
    )
    + ")"
)

VALIDATE_FEATURES_SQL = _over_features(
    "SELECT * FROM ("
    "SELECT 1 AS rule_order, 'nulls' AS rule, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c in FEATURE_COLUMNS)
    + ") AS violating_rows, 'Null values found in features' AS message FROM features "
    "UNION ALL SELECT 2, 'invalid_age', count(*) FILTER (WHERE age < 18 OR age > 100), 'Invalid age values found' FROM features "
    "UNION ALL SELECT 3, 'negative_spend', count(*) FILTER (WHERE total_spend_30d < 0), 'Negative spend values found' FROM features)"
)

FEATURE_COMPLETENESS_SQL = _over_features(
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE age IS NULL) AS null_age, "
    "count(*) FILTER (WHERE total_spend_30d IS NULL) AS null_spend, "
    "count(*) FILTER (WHERE days_since_last_transaction IS NULL) AS null_recency, "
    "1 - (count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE total_spend_30d IS NULL) "
    "+ count(*) FILTER (WHERE days_since_last_transaction IS NULL))::DOUBLE / nullif(3 * count(*), 0) AS completeness_rate "
    "FROM features"
)

FEATURE_RANGES_SQL = _over_features(
    "SELECT min(age) AS min_age, max(age) AS max_age, min(total_spend_30d) AS min_spend, max(total_spend_30d) AS max_spend, "
    "min(days_since_last_transaction) AS min_recency, max(days_since_last_transaction) AS max_recency, "
    "count(*) FILTER (WHERE age < 18 OR age > 100) AS invalid_age_count, "
    "count(*) FILTER (WHERE total_spend_30d < 0) AS negative_spend_count FROM features"
)

FEATURE_FRESHNESS_SQL = _over_features(
    "SELECT max(days_since_last_transaction) AS oldest_activity_days, avg(days_since_last_transaction) AS avg_recency_days, "
    "quantile_cont(days_since_last_transaction, 0.95) AS p95_recency_days, "
    "count(*) FILTER (WHERE days_since_last_transaction > 60) AS stale_count, count(*) AS total_count, "
    "(count(*) FILTER (WHERE days_since_last_transaction > 60))::DOUBLE / nullif(count(*), 0) AS stale_fraction FROM features"
)

FEATURE_QUALITY_DASHBOARD_SQL = _over_features(
    f"SELECT DATE '{DEFAULT_AS_OF}' AS check_date, count(*) AS total_features, "
    "count(*) FILTER (WHERE age IS NULL) AS null_age_count, count(*) FILTER (WHERE total_spend_30d IS NULL) AS null_spend_count, "
    "avg(total_spend_30d) AS avg_spend, quantile_cont(days_since_last_transaction, 0.95) AS p95_recency FROM features"
)

FRESHNESS_VIEW_SQL = _over_features(
    "SELECT max(days_since_last_transaction) AS oldest_activity_days, count(*) AS total_customers, "
    "count(*) FILTER (WHERE days_since_last_transaction > 60) AS stale_customers, "
    "(count(*) FILTER (WHERE days_since_last_transaction > 60))::DOUBLE / nullif(count(*), 0) AS stale_fraction FROM features"
)

MEAN_DRIFT_SQL = _over_features(
    "SELECT 'total_spend_30d' AS column_name, avg(total_spend_30d) AS current_mean, 2500.0::DOUBLE AS baseline_mean, "
    "abs(avg(total_spend_30d) - 2500.0) / 2500.0 AS relative_change, "
    "abs(avg(total_spend_30d) - 2500.0) / 2500.0 > 0.20 AS drift_detected FROM features"
)

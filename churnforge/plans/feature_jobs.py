"""Feature jobs over a folder of raw tables (``<base_dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge import DEFAULT_AS_OF
from churnforge.operators import features as feat
from churnforge.sources.purchases import current_purchases
from churnforge.sources.raw import read_raw


def customer_features(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nine churn features per customer from all of their current purchases."""
    return feat.customer_features(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of)


def customer_features_windowed(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Customer features whose count, spend and mean cover only the last ``days`` days."""
    return feat.customer_features(
        read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of, window_days=days
    )


def transaction_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer count, spend, mean and latest date over all current purchases, unknown customers included."""
    return feat.transaction_aggregates(current_purchases(read_raw(spark, base_dir, "purchases"), feat.FEATURE_INPUTS))


def recent_activity(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Per customer: number and value of purchases in the ``days`` days up to ``as_of``."""
    return feat.recent_activity(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of, days)


def churn_risk_score(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule-based churn risk per customer from recent activity, segment and tenure."""
    return feat.churn_risk_score(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of)


def churn_label_draw(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """A seeded churn label per customer drawn from the rule-based risk score."""
    return feat.churn_label_draw(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of, seed)

"""Quality reports, raw-table profiles and commerce read-outs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge import DEFAULT_AS_OF
from churnforge.operators import commerce, profiling, quality
from churnforge.operators.features import customer_features as _features
from churnforge.session import run_dir
from churnforge.sources.purchases import current_purchases
from churnforge.sources.raw import read_raw


def feature_table(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer feature table as computed at ``as_of``, written once to the shared folder.

    Reports read the table several times (aggregates, quantile sketches, subqueries). Reading a written copy
    keeps each of those a scan of one row per customer instead of a recomputation over the purchase feed,
    and cuts the lineage, so a lost executor re-reads files rather than recomputing features.
    """
    path = run_dir(spark, "features")
    _features(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of).write.parquet(path)
    return spark.read.parquet(path)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in every non-key column of the feature table."""
    return quality.null_counts(feature_table(spark, base_dir))


def validate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the three write-gating rules, in rule order."""
    return quality.validation_report(feature_table(spark, base_dir))


def feature_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of age, spend and recency and the overall completeness rate."""
    return quality.feature_completeness(feature_table(spark, base_dir))


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value ranges and impossible-value counts of the main features."""
    return quality.feature_ranges(feature_table(spark, base_dir))


def feature_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer inactivity: maximum, mean and exact p95 recency and the stale share."""
    return quality.feature_freshness(feature_table(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, ranges and freshness in one row with a report time."""
    return quality.quality_report(feature_table(spark, base_dir))


def feature_quality_dashboard(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard tile: table size, null counts, mean spend and p95 recency."""
    return quality.feature_quality_dashboard(feature_table(spark, base_dir, as_of), as_of)


def freshness_view(spark: SparkSession, base_dir: str, view_name: str = "feature_freshness") -> DataFrame:
    """Customer inactivity summary, registered as a named view and read back through it."""
    quality.freshness_summary(feature_table(spark, base_dir)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def mean_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change of mean customer spend against the stored baseline mean."""
    return quality.mean_drift(feature_table(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the raw customer table."""
    return profiling.customer_profile(read_raw(spark, base_dir, "shoppers"))


def transaction_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of current purchases."""
    return profiling.transaction_profile(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"))


def label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the churn labels."""
    return profiling.label_summary(read_raw(spark, base_dir, "churn_labels"))


def daily_metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchase count, revenue and mean value, one row per calendar day of the span."""
    return profiling.daily_metrics_rollup(read_raw(spark, base_dir, "purchases"))


def daily_series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days covered, date range and mean daily count and revenue of the daily series."""
    return profiling.daily_series_summary(daily_metrics_rollup(spark, base_dir))


def value_distribution(spark: SparkSession, base_dir: str, column: str = "channel") -> DataFrame:
    """Count, share and rank of each purchase channel."""
    return profiling.value_distribution(current_purchases(read_raw(spark, base_dir, "purchases"), [column]), column)


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the numeric customer columns age and income."""
    return profiling.describe_columns(read_raw(spark, base_dir, "shoppers"), ["age", "income"])


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows against distinct natural keys for each main table."""
    def r(name: str) -> DataFrame:
        return read_raw(spark, base_dir, name)

    return profiling.key_uniqueness([
        ("shoppers", r("shoppers"), ["customer_id"]),
        ("purchases", r("purchases"), ["transaction_id"]),
        ("basket_lines", r("basket_lines"), ["transaction_id", "line_number"]),
        ("web_events", r("web_events"), ["event_id"]),
        ("churn_labels", r("churn_labels"), ["customer_id"]),
    ])


def activity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who purchased against customers on record."""
    return profiling.activity_coverage(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"))


def referential_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and churn labels that refer to unknown customers."""
    return profiling.referential_integrity(read_raw(spark, base_dir, "shoppers"), [
        ("purchases", read_raw(spark, base_dir, "purchases")),
        ("churn_labels", read_raw(spark, base_dir, "churn_labels")),
    ])


def date_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last purchase date and the days between them."""
    return profiling.date_span(read_raw(spark, base_dir, "purchases"))


def raw_data_rules(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations of the basic validity rules of raw customers and purchases."""
    return profiling.raw_data_rules(read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of)


def raw_data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row health report of raw customers, purchases and labels."""
    return profiling.raw_data_quality_report(
        read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"),
        read_raw(spark, base_dir, "churn_labels"),
    )


def preview_latest(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The newest purchase rows by transaction date, ranked."""
    return profiling.preview_latest(read_raw(spark, base_dir, "purchases"), k)


def seasonal_multiplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase row with the demand multiplier of its month."""
    return commerce.with_seasonal_multiplier(read_raw(spark, base_dir, "purchases"))


def promotion_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each date of the purchase span marked as a fixed promotion day or not, with purchase counts."""
    return commerce.promotion_calendar(read_raw(spark, base_dir, "purchases"))


def basket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket value of each purchase from its lines, catalog prices, season and promotion."""
    return commerce.basket_totals(
        read_raw(spark, base_dir, "basket_lines"), read_raw(spark, base_dir, "products"),
        read_raw(spark, base_dir, "purchases"),
    )


def ab_test_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion per experiment variant and the treatment's lift."""
    return commerce.ab_test_lift(read_raw(spark, base_dir, "ab_assignments"), read_raw(spark, base_dir, "ab_outcomes"))

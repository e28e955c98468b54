"""Jobs that review purchases and predictions customer by customer, and keep what they find as tables.

Jobs that write take ``store_root``, where their tables stay from run to run; without it they work in a fresh folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.operators import behaviour, outcomes, purchase_review
from churnforge.operators.features import CUSTOMER_FEATURES_SQL
from churnforge.plans.feature_jobs import customer_features
from churnforge.plans.store_jobs import open_store
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore
from churnforge.store.lookups import KeyLookup, WindowLookup, attach_features, save_lookups

_HEAD, _, _TAIL = CUSTOMER_FEATURES_SQL.strip().partition("\nSELECT s.customer_id")


def _replace(store: FeatureStore, name: str, rows: DataFrame, comment: str, keys: tuple[str, ...] = ()) -> DataFrame:
    store.create_table(name, rows.schema, keys, comment)
    store.overwrite(name, rows)
    return store.read(name)


def clean_purchase_feed(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Split the current purchases into a clean table and a quarantine with the reason of each rejection; both, read back."""
    store = open_store(spark, "purchases", store_root)
    reviewed = purchase_review.reviewed_purchases(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "shoppers"), as_of)
    table = "reviewed_purchases"
    store.create_table(table, reviewed.withColumn("is_clean", F.lit(True)).schema, (), "Current purchases by review result", ["is_clean"])
    store.overwrite(table, reviewed.withColumn("is_clean", F.col("reject_reason").isNull()))
    for name, clean in (("clean_purchases", True), ("purchase_quarantine", False)):
        dropped = ", ".join(c for c in reviewed.columns if not (clean and c == "reject_reason"))
        spark.sql(f"CREATE OR REPLACE VIEW {store.qualified(name)} AS SELECT {dropped} FROM {store.qualified(table)} WHERE is_clean = {clean}")
    return store.read(table).drop("is_clean")


def purchase_cohort_retention(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many customers of each month's newcomers keep buying in the months after."""
    return purchase_review.cohort_retention(read_raw(spark, base_dir, "purchases"), as_of)


def retention_campaign_list(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """High-value customers expected to churn, most valuable first."""
    return purchase_review.campaign_list(read_raw(spark, base_dir, "prediction_log"), customer_features(spark, base_dir, as_of))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every product, the products bought in the same baskets, most frequent first."""
    return behaviour.bought_together(read_raw(spark, base_dir, "basket_lines"), read_raw(spark, base_dir, "products"))


def email_purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the e-mail click of the week before it that it is credited to."""
    return behaviour.email_attribution(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "web_events"))


def unusual_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose amount is far from what the customer usually spends."""
    return behaviour.unusual_purchases(read_raw(spark, base_dir, "purchases"))


def backfill_prediction_outcomes(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the prediction log with the outcomes known by now."""
    store = open_store(spark, "outcomes", store_root)
    found = outcomes.backfill_outcomes(read_raw(spark, base_dir, "prediction_log"), read_raw(spark, base_dir, "churn_labels"))
    return _replace(store, "prediction_outcomes", found, "Served predictions with their outcomes", ("request_id",))


def prediction_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every churn model version by segment, city and age of the customers."""
    return outcomes.prediction_fairness(read_raw(spark, base_dir, "prediction_log"), read_raw(spark, base_dir, "shoppers"))


CHURN_LOOKUPS = (
    KeyLookup("customer_features", "customer_id", ("total_spend_30d", "days_since_last_transaction")),
    WindowLookup("web_events", "customer_id", "event_ts", "label_date", 30, {"events_30d": "event_id", "sessions_30d": "session_id"}),
    KeyLookup("city_profile", "city", ("city_customers", "city_avg_income"), any_case=True),
)


def city_profile(customers: DataFrame) -> DataFrame:
    """Customers and mean income of every city."""
    return customers.where("city IS NOT NULL").groupBy(outcomes.plain_city(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("city_customers"), F.avg("income").alias("city_avg_income"))


def multi_lookup_training_set(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, lookups=CHURN_LOOKUPS,
                              store_root: str | None = None) -> DataFrame:
    """Every churn label with features from several tables, each looked up by its own key. The lookups are kept with the set."""
    store, customers = open_store(spark, "training", store_root), read_raw(spark, base_dir, "shoppers")
    _replace(store, "customer_features", customer_features(spark, base_dir, as_of), "Customer churn features", ("customer_id",))
    _replace(store, "city_profile", city_profile(customers), "Customers and income by city", ("city",))
    labels = read_raw(spark, base_dir, "churn_labels").join(customers.select("customer_id", "city"), "customer_id", "left")
    found = attach_features(labels, lookups, lambda name: store.read(name) if store.exists(name) else read_raw(spark, base_dir, name))
    save_lookups(store, "churn_training_set", lookups)
    return _replace(store, "churn_training_set", found.drop("city"), "Churn labels with looked-up features")


MULTI_LOOKUP_TRAINING_SET_SQL = f"""
{_HEAD},
features AS (SELECT s.customer_id{_TAIL}),
cities AS (SELECT lower(trim(city)) AS city, count(*) AS city_customers, avg(income) AS city_avg_income FROM shoppers WHERE city IS NOT NULL GROUP BY 1),
events AS (SELECT l.customer_id, l.label_date, count(DISTINCT event_id) AS events_30d, count(DISTINCT session_id) AS sessions_30d
           FROM (SELECT DISTINCT customer_id, label_date FROM churn_labels) l JOIN web_events e ON e.customer_id = l.customer_id
            AND timezone('UTC', event_ts) < label_date AND timezone('UTC', event_ts) >= label_date - INTERVAL 30 DAY GROUP BY 1, 2)
SELECT l.customer_id, l.label_date, churn_label, total_spend_30d, days_since_last_transaction, coalesce(events_30d, 0) AS events_30d,
       coalesce(sessions_30d, 0) AS sessions_30d, city_customers, city_avg_income
FROM churn_labels l LEFT JOIN features f USING (customer_id) LEFT JOIN events e ON e.customer_id = l.customer_id AND e.label_date = l.label_date
LEFT JOIN shoppers s ON s.customer_id = l.customer_id LEFT JOIN cities c ON c.city = lower(trim(s.city))
"""

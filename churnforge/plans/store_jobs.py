"""Feature-store jobs over a folder of raw tables. Each returns what it wrote, read back through the catalog.

Jobs that take ``store_root`` keep their tables there from run to run. Without it, and in all other jobs, a run works in
its own namespace and folder under the cluster's shared folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import day_start
from churnforge.operators import lookup, sampling
from churnforge.operators.features import FEATURE_TABLE_COLUMNS
from churnforge.operators.quality import FeatureValidationError
from churnforge.plans import refresh
from churnforge.plans.report_jobs import feature_table
from churnforge.session import run_dir
from churnforge.sources.raw import RAW_SCHEMAS, read_raw
from churnforge.store import FeatureStore
from churnforge.store.schema import align_schema

# Sort keys that give each landed table key-ordered files.
LANDING_ORDER = {
    "shoppers": ["customer_id"],
    "products": ["product_id"],
    "purchases": ["customer_id", "transaction_date"],
    "basket_lines": ["transaction_id", "line_number"],
    "web_events": ["event_ts"],
    "churn_labels": ["customer_id", "label_date"],
    "ab_assignments": ["customer_id"],
    "ab_outcomes": ["customer_id"],
    "prediction_log": ["request_ts"],
    "feature_snapshots": ["customer_id", "feature_ts"],
    "job_runs": ["run_ts"],
    "endpoint_status": ["endpoint"],
}


def new_store(spark: SparkSession, purpose: str) -> FeatureStore:
    """A store in a fresh folder and namespace for one run."""
    return FeatureStore(spark, run_dir(spark, purpose), namespace=f"{purpose}_{uuid.uuid4().hex[:8]}")


def open_store(spark: SparkSession, purpose: str, root: str | None) -> FeatureStore:
    """The store kept under ``root`` with the tables of earlier runs, or a fresh one without ``root``."""
    if root is None:
        return new_store(spark, purpose)
    store = FeatureStore(spark, root, namespace=f"store_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}")
    store.attach()
    return store


def land_tables(store: FeatureStore, spark: SparkSession, base_dir: str) -> list[tuple[str, int, int]]:
    """Read every raw table with its declared schema, convert NaN to null, drop the hidden customer segment,
    overwrite the landed table with key-ordered files in one write, and refresh its statistics."""
    out = []
    for name in RAW_SCHEMAS:
        df = read_raw(spark, base_dir, name)
        if name == "shoppers":
            df = df.drop("segment")
        target = name
        store.create_table(target, df.schema, (), None)
        store.overwrite(target, df, cluster_by=LANDING_ORDER[name])
        store.analyze(target)
        out.append((name, store.read(target).count(), len(df.columns)))
    return out


def land_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the twelve raw tables with declared schemas; one row per table with rows and columns landed."""
    store = new_store(spark, "landing")
    rows = land_tables(store, spark, base_dir)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def create_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the keyed customer feature table (a second call changes nothing); list its columns."""
    store = new_store(spark, "feature_store")
    for _ in range(2):
        store.create_table(refresh.FEATURE_TABLE, refresh.FEATURE_SCHEMA, ["customer_id"], refresh.FEATURE_DESCRIPTION)
    return store.columns(refresh.FEATURE_TABLE)


TABLE_COMMENTS = {
    "shoppers": "Customers with age and join date; segment is not landed",
    "products": "Product catalog",
    "purchases": "Purchase change feed, one row per version of a transaction",
    "basket_lines": "Products in each purchase",
    "web_events": "Site, app and e-mail activity",
    "churn_labels": "Observed churn outcome per customer and date",
    "ab_assignments": "Experiment variant per customer",
    "ab_outcomes": "Experiment result per customer",
    "prediction_log": "Requests to the churn-scoring service",
    "feature_snapshots": "Computed feature rows from scheduled runs",
    "job_runs": "Runs of scheduled jobs",
    "endpoint_status": "Current state of each scoring endpoint",
}


def describe_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw tables, create the feature table, set comments and list every table of the namespace."""
    store = new_store(spark, "feature_store")
    land_tables(store, spark, base_dir)
    store.create_table(refresh.FEATURE_TABLE, refresh.FEATURE_SCHEMA, ["customer_id"], refresh.FEATURE_DESCRIPTION)
    for name, comment in TABLE_COMMENTS.items():
        store.set_comment(name, comment)
    return store.describe()


def _snapshot_split(spark: SparkSession, base_dir: str):
    history = read_raw(spark, base_dir, "feature_snapshots")
    split = day_start("2025-12-01")
    target = lookup.latest_snapshot(history.where(F.col("feature_ts") < split))
    source = lookup.latest_snapshot(history.where(F.col("feature_ts") >= split))
    return target, source


def upsert_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the December feature rows into a table holding the earlier rows; read the merged table back."""
    target, source = _snapshot_split(spark, base_dir)
    store = new_store(spark, "feature_store")
    store.create_table("customer_features", target.schema, ["customer_id"], refresh.FEATURE_DESCRIPTION)
    store.overwrite("customer_features", target)
    store.merge("customer_features", source)
    return store.read("customer_features")


def align_schema_job(spark: SparkSession, base_dir: str, mode: str = "project") -> DataFrame:
    """Bring the feature rows to the customer feature table's schema."""
    return align_schema(read_raw(spark, base_dir, "feature_snapshots"), refresh.FEATURE_SCHEMA, mode)


def compact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the purchase table into fewer key-ordered files with fresh statistics; rows are unchanged."""
    store = new_store(spark, "landing")
    purchases = read_raw(spark, base_dir, "purchases")
    store.create_table("purchases", purchases.schema, (), "Purchase change feed")
    store.overwrite("purchases", purchases)
    store.compact("purchases", ["customer_id", "transaction_date"])
    return store.read("purchases")


def online_snapshot_publish(spark: SparkSession, base_dir: str, mode: str = "full", store_root: str | None = None) -> DataFrame:
    """Publish the latest feature row per customer from the feature history and log the sync."""
    store = open_store(spark, "online", store_root)
    return refresh.online_publish(store, read_raw(spark, base_dir, "feature_snapshots"), mode)


def append_with_new_ids(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers who joined after ``as_of`` are appended with ids continuing after the largest existing id."""
    customers = read_raw(spark, base_dir, "shoppers")
    existing, batch = sampling.split_by_join_date(customers, as_of)
    store = new_store(spark, "customers")
    store.create_table("customers", customers.schema, ["customer_id"], "Customer table")
    store.overwrite("customers", existing)
    current = store.read("customers")
    store.append("customers", sampling.continue_ids(current, batch))
    return store.read("customers")


def sample_rows(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable 10% sample of customers."""
    return sampling.sample_rows(read_raw(spark, base_dir, "shoppers"), fraction, seed)


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every churn label row with its customer's eight features."""
    return lookup.training_set(read_raw(spark, base_dir, "churn_labels"), feature_table(spark, base_dir))


def point_in_time_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every churn label row with the customer's latest feature row known at the label date."""
    return lookup.point_in_time_lookup(read_raw(spark, base_dir, "churn_labels"), read_raw(spark, base_dir, "feature_snapshots"))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 train/test split of labelled customers keeping class shares."""
    return sampling.stratified_split(sampling.latest_labels(read_raw(spark, base_dir, "churn_labels")))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the training part."""
    return sampling.class_weights(stratified_split(spark, base_dir))


def daily_feature_refresh(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Run the daily refresh of the customer features and return the table after the run.

    When validation fails the run is logged as failed and the table keeps its previous rows (a fresh one has none).
    """
    store = open_store(spark, "feature_store", store_root)
    try:
        refresh.daily_feature_refresh(store, read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), as_of)
    except FeatureValidationError:
        pass
    return store.read(refresh.FEATURE_TABLE).select(*FEATURE_TABLE_COLUMNS)


def incremental_feature_refresh(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """The customer features after an incremental run; on a fresh table a second run follows, which finds no new rows."""
    store = open_store(spark, "feature_store", store_root)
    customers, purchases = read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases")
    for _ in range(1 if store_root else 2):
        refresh.incremental_feature_refresh(store, customers, purchases, as_of)
    return store.read(refresh.FEATURE_TABLE).select(*FEATURE_TABLE_COLUMNS)


def feature_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly dated feature snapshots for every Sunday of the last quarter of 2025, partitioned by date."""
    store = new_store(spark, "history")
    path = refresh.backfill_history(store, read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"),
                                    refresh.weekly_dates())
    return spark.read.parquet(path).select("feature_date", *FEATURE_TABLE_COLUMNS)


# ---- SQL of the same results, for DuckDB ------------------------------------------------------------------

CREATE_FEATURE_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'customer_id', 'bigint', TRUE), (2, 'age', 'int', FALSE),
                      (3, 'customer_tenure_days', 'int', FALSE), (4, 'total_transactions_30d', 'bigint', FALSE),
                      (5, 'total_spend_30d', 'double', FALSE), (6, 'avg_transaction_value_30d', 'double', FALSE),
                      (7, 'days_since_last_transaction', 'int', FALSE), (8, 'is_high_value', 'int', FALSE),
                      (9, 'is_frequent_buyer', 'int', FALSE)) AS t(position, column_name, data_type, is_key)
"""

COMPACT_TABLE_SQL = "SELECT * FROM purchases"

ALIGN_SCHEMA_SQL = """
SELECT customer_id, age, customer_tenure_days, total_transactions_30d, total_spend_30d, avg_transaction_value_30d,
       days_since_last_transaction, is_high_value, is_frequent_buyer FROM feature_snapshots
"""

LAND_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"{len(schema.fields) - (1 if name == 'shoppers' else 0)} AS column_count FROM {name}"
    for name, schema in RAW_SCHEMAS.items()
)


def _describe_tables_sql() -> str:
    rows = []
    for name, schema in RAW_SCHEMAS.items():
        cols = [f.name for f in schema.fields if not (name == "shoppers" and f.name == "segment")]
        rows.append((name, TABLE_COMMENTS[name], [], cols))
    rows.append((refresh.FEATURE_TABLE, refresh.FEATURE_DESCRIPTION, ["customer_id"], refresh.FEATURE_SCHEMA.names))

    def arr(items):
        return "CAST([" + ", ".join(f"'{i}'" for i in items) + "] AS VARCHAR[])"

    values = ",\n       ".join(f"('{n}', '{c}', {arr(k)}, {arr(cols)})" for n, c, k, cols in rows)
    return f"SELECT * FROM (VALUES {values}) AS t(table_name, comment, primary_key, columns)"


DESCRIBE_TABLES_SQL = _describe_tables_sql()

"""Feature-table refresh jobs: the daily full refresh, the incremental refresh and dated backfills."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import as_date
from churnforge.functions.numeric import money_mean, money_sum
from churnforge.operators.features import (
    CUSTOMER_FEATURES_SQL,
    FEATURE_COLUMNS,
    FEATURE_INPUTS,
    FEATURE_TABLE_COLUMNS,
    customer_features,
    features_from_aggregates,
    transaction_aggregates,
)
from churnforge.operators.lookup import latest_snapshot
from churnforge.operators.quality import FeatureValidationError, raise_on_violation, validation_report
from churnforge.sources.purchases import current_purchases
from churnforge.store import FeatureStore
from churnforge.store.tables import delete_folder
from churnforge.store.schema import SYNC_LOG, SYNC_LOG_SCHEMA
from churnforge.streaming.snapshot_publish import fold_into_snapshot

FEATURE_TABLE = "customer_features"
ONLINE_TABLE = "customer_features_online"
RUN_LOG = "feature_computation_metrics"
WATERMARK = "feature_refresh_watermark"
AGGREGATES = "customer_purchase_aggregates"
HISTORY_TABLE = "customer_features_history"

FEATURE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("customer_tenure_days", T.IntegerType()),
    T.StructField("total_transactions_30d", T.LongType()),
    T.StructField("total_spend_30d", T.DoubleType()),
    T.StructField("avg_transaction_value_30d", T.DoubleType()),
    T.StructField("days_since_last_transaction", T.IntegerType()),
    T.StructField("is_high_value", T.IntegerType()),
    T.StructField("is_frequent_buyer", T.IntegerType()),
])
STAMPED_SCHEMA = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("_update_timestamp", T.TimestampType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("num_customers_processed", T.LongType()), T.StructField("num_features_computed", T.LongType()),
    T.StructField("duration_seconds", T.DoubleType()), T.StructField("rows_per_second", T.DoubleType()),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
])
WATERMARK_SCHEMA = T.StructType([
    T.StructField("high_water_mark", T.TimestampType()), T.StructField("as_of", T.DateType()),
    T.StructField("saved_at", T.TimestampType()),
])
FEATURE_DESCRIPTION = "Customer churn features, one row per customer"


def ensure_feature_tables(store: FeatureStore) -> None:
    store.create_table(FEATURE_TABLE, FEATURE_SCHEMA, ["customer_id"], FEATURE_DESCRIPTION)
    store.create_table(ONLINE_TABLE, FEATURE_SCHEMA, ["customer_id"], "Latest feature row per customer for serving")
    store.create_table(RUN_LOG, RUN_LOG_SCHEMA, ["run_id"], "One row per feature computation run")
    store.create_table(SYNC_LOG, SYNC_LOG_SCHEMA, (), "One row per publish of an online table")


def log_run(store: FeatureStore, run_id: str, started: float, customers: int, features: int, status: str,
            error: str | None = None) -> None:
    """Append one run row; throughput is rows per second of wall time (0 for a zero duration)."""
    duration = max(time.time() - started, 0.0)
    rate = customers / duration if duration > 0 else 0.0
    row = [(run_id, dt.datetime.fromtimestamp(started, dt.timezone.utc), int(customers),
            int(features), float(duration), float(rate), status, error)]
    store.append(RUN_LOG, store.spark.createDataFrame(row, RUN_LOG_SCHEMA))


def publish(store: FeatureStore, source: str = FEATURE_TABLE, target: str = ONLINE_TABLE) -> None:
    """Copy the source table to the serving table and record the sync."""
    store.overwrite(target, store.read(source), sort_by=["customer_id"])
    store.append(SYNC_LOG, store.spark.createDataFrame(
        [(target, "SUCCESS", dt.datetime.now(dt.timezone.utc), None)], SYNC_LOG_SCHEMA))


@dataclass
class RunResult:
    run_id: str
    status: str
    customers: int
    error: str | None = None


def daily_feature_refresh(store: FeatureStore, customers: DataFrame, purchases: DataFrame,
                          as_of: str = DEFAULT_AS_OF) -> RunResult:
    """Compute, validate, merge, log and publish.

    The features are written once to a staging folder on shared storage; validation reads the staged files
    (one aggregate), so nothing is recomputed and a lost executor only re-runs its own tasks. On a rule
    failure the feature table keeps its rows, a failed run with zero counts is logged, nothing is published,
    and :class:`FeatureValidationError` is raised with the first failing rule's message.
    """
    spark = store.spark
    ensure_feature_tables(store)
    run_id, started = uuid.uuid4().hex, time.time()
    staged_path = f"{store.root}/_staging/{run_id}"
    try:
        customer_features(customers, purchases, as_of).write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        raise_on_violation(validation_report(staged).collect())
        store.merge(FEATURE_TABLE, staged, ["customer_id"], staged=True)
        n = staged.count()
    except FeatureValidationError as exc:
        log_run(store, run_id, started, 0, 0, "failed", str(exc))
        raise
    except Exception as exc:
        log_run(store, run_id, started, 0, 0, "failed", f"{type(exc).__name__}: {exc}")
        raise
    log_run(store, run_id, started, n, len(FEATURE_TABLE_COLUMNS) - 1, "success")
    publish(store)
    return RunResult(run_id, "success", n)


def _read_watermark(store: FeatureStore):
    if not store.exists(WATERMARK):
        return None, None
    row = store.read(WATERMARK).orderBy(F.col("saved_at").desc()).limit(1).collect()
    return (row[0]["high_water_mark"], row[0]["as_of"]) if row else (None, None)


def incremental_feature_refresh(store: FeatureStore, customers: DataFrame, purchases: DataFrame,
                                as_of: str = DEFAULT_AS_OF, parts: int = 16) -> RunResult:
    """Refresh features from purchase rows whose change time is above the saved high-water mark.

    The store keeps the purchase aggregates of every customer. Those of customers with changes are recomputed from
    their full history up to the new mark (not by adding deltas), and all features are then derived from the current
    customer rows and the aggregates at ``as_of``. A run stopped at any point can therefore be repeated, and new
    customers, changed customer rows and a later date are taken up without reading old purchases. The aggregates are split by
    customer into ``parts`` when first written, and later runs rewrite only those with changes. Every run is logged, failed
    ones too.
    """
    run_id, started = uuid.uuid4().hex, time.time()
    store.create_table(RUN_LOG, RUN_LOG_SCHEMA, ["run_id"], "One row per feature computation run")
    try:
        changed = _refresh_changes(store, customers, purchases, as_of, parts)
    except Exception as exc:
        log_run(store, run_id, started, 0, 0, "failed", f"{type(exc).__name__}: {exc}")
        raise
    log_run(store, run_id, started, changed, len(FEATURE_TABLE_COLUMNS) - 1, "success")
    return RunResult(run_id, "success", changed)


def _refresh_changes(store: FeatureStore, customers: DataFrame, purchases: DataFrame, as_of: str, parts: int) -> int:
    """Take up the changes since the saved mark; returns the number of customers that they concern."""
    spark = store.spark
    store.create_table(FEATURE_TABLE, STAMPED_SCHEMA, ["customer_id"], FEATURE_DESCRIPTION)
    store.create_table(WATERMARK, WATERMARK_SCHEMA, (), "High-water mark of processed purchase changes")
    mark, _ = _read_watermark(store)
    changed = purchases if mark is None else purchases.where(F.col("_change_timestamp") > F.lit(mark))
    new_mark = changed.agg(F.max("_change_timestamp")).first()[0]
    if new_mark is not None:
        visible = purchases.where(F.col("_change_timestamp") <= F.lit(new_mark))
        if mark is not None:
            # a correction may move a purchase to another customer: every customer that any version of a changed
            # transaction belongs to is recomputed
            changed_ids = changed.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
            owners = visible.join(changed_ids, "transaction_id", "left_semi").select("customer_id")
            touched = changed.select("customer_id").unionByName(owners).where(F.col("customer_id").isNotNull()).distinct()
            visible = visible.join(touched, "customer_id", "left_semi")
        else:
            touched = visible.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        current = current_purchases(visible, FEATURE_INPUTS).where(F.col("customer_id").isNotNull())
        update = touched.join(transaction_aggregates(current), "customer_id", "left").withColumn("_update_timestamp", F.current_timestamp())
        path = f"{store.root}/_staging/{uuid.uuid4().hex}"
        update.write.parquet(path)
        update = spark.read.parquet(path)
        store.create_table(AGGREGATES, update.schema, ["customer_id"], "Purchase aggregates per customer up to the high-water mark", parts=parts)
        store.merge(AGGREGATES, update, ["customer_id"], staged=True)
        changed_customers = update.count()
        delete_folder(spark, path)
    else:
        new_mark, changed_customers = mark, 0
    if store.exists(AGGREGATES):
        aggregates = store.read(AGGREGATES)
        stamps = aggregates.select("customer_id", "_update_timestamp")
        features = features_from_aggregates(customers, aggregates.drop("_update_timestamp"), as_of).join(stamps, "customer_id", "left")
    else:
        features = customer_features(customers, purchases.limit(0), as_of).withColumn("_update_timestamp", F.lit(None).cast("timestamp"))
    features = features.withColumn("_update_timestamp", F.coalesce("_update_timestamp", F.current_timestamp()))
    store.overwrite(FEATURE_TABLE, features.select(*STAMPED_SCHEMA.names), sort_by=["customer_id"])
    store.append(WATERMARK, spark.createDataFrame([(new_mark, as_date(as_of), dt.datetime.now(dt.timezone.utc))], WATERMARK_SCHEMA))
    return changed_customers


def weekly_dates(first: str = "2025-10-05", last: str = "2025-12-28", step_days: int = 7) -> list[dt.date]:
    d, end, out = as_date(first), as_date(last), []
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=step_days)
    return out


def features_at_dates(customers: DataFrame, purchases: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Features of every customer at each feature date, using only purchase rows that existed before it.

    One plan for all dates. A single window over each transaction's versions finds when the next version
    arrived, so each version knows the feature dates on which it is the current one; only then are rows
    repeated per date, and they go straight into a partial aggregation per (date, customer). The shuffle
    carries one copy of each purchase version and the per-(date, customer) aggregates, not one copy per date.
    """
    date_list = F.array(*[F.lit(d) for d in dates])
    cols = ["_change_timestamp", "transaction_id", "customer_id", "amount", "transaction_date"]

    def cutoff(d):
        return F.timestamp_micros(F.unix_date(d).cast("long") * 86_400_000_000)

    order = [F.col("_change_timestamp").asc()] + [F.col(c).asc_nulls_first() for c in cols[2:]]
    versions = purchases.where(F.col("transaction_id").isNotNull()).select(*cols).withColumn(
        "_next", F.lead("_change_timestamp").over(Window.partitionBy("transaction_id").orderBy(*order))
    )
    keyed = versions.withColumn("feature_date", F.explode(F.filter(
        date_list,
        lambda d: (F.col("_change_timestamp") < cutoff(d)) & (F.col("_next").isNull() | (F.col("_next") >= cutoff(d))),
    )))
    unkeyed = purchases.where(F.col("transaction_id").isNull()).dropDuplicates().select(*cols).withColumn(
        "feature_date", F.explode(F.filter(date_list, lambda d: F.col("_change_timestamp") < cutoff(d)))
    )
    current = keyed.drop("_next").unionByName(unkeyed).where(F.col("customer_id").isNotNull())
    aggregates = current.groupBy("feature_date", "customer_id").agg(
        F.count("transaction_id").alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        money_mean("amount").alias("avg_amount"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    dated_customers = customers.select("customer_id", "age", "customer_since_date").withColumn(
        "feature_date", F.explode(date_list)
    )
    return features_from_aggregates(dated_customers, aggregates, F.col("feature_date"), ("customer_id", "feature_date"))


def backfill_history(store: FeatureStore, customers: DataFrame, purchases: DataFrame, dates: Sequence[dt.date]) -> str:
    """Write dated feature snapshots partitioned by feature_date, replacing only the given dates."""
    path = f"{store.root}/{HISTORY_TABLE}"
    rows = features_at_dates(customers, purchases, dates)
    # range partitions over (date, customer) give balanced tasks, each writing a key-ordered slice of one or
    # two dates, however many customers a date holds
    rows.repartitionByRange("feature_date", "customer_id").sortWithinPartitions("feature_date", "customer_id") \
        .write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("feature_date").parquet(path)
    register_history(store, path)
    return path


def register_history(store: FeatureStore, path: str) -> None:
    """Expose the history folder as a date-partitioned catalog table and pick up new date partitions."""
    name = store.qualified(HISTORY_TABLE)
    if not store.exists(HISTORY_TABLE):
        store.spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION '{path}' "
            "COMMENT 'Dated customer feature snapshots' TBLPROPERTIES ('primary_key'='customer_id,feature_date')"
        )
        store.save_spec(HISTORY_TABLE)
    store.spark.catalog.recoverPartitions(f"{store.namespace}.{HISTORY_TABLE}")
    store.spark.sql(f"REFRESH TABLE {name}")


def online_publish(store: FeatureStore, history: DataFrame, mode: str = "full", parts: int = 16) -> DataFrame:
    """Publish the latest feature row per customer, fully or incrementally, and record the sync.

    A new snapshot table is split by customer into ``parts``; an incremental publish rewrites only those it touches."""
    spark = store.spark
    snapshot_schema = T.StructType([FEATURE_SCHEMA.fields[0], T.StructField("feature_ts", T.TimestampType())]
                                   + FEATURE_SCHEMA.fields[1:])
    store.create_table("online_snapshot", snapshot_schema, ["customer_id"], "Latest feature row per customer", parts=parts)
    store.create_table(SYNC_LOG, SYNC_LOG_SCHEMA, (), "One row per publish of an online table")
    if mode == "full":
        store.overwrite("online_snapshot", latest_snapshot(history.where("customer_id IS NOT NULL")))
    elif mode == "incremental":
        fold_into_snapshot(store, "online_snapshot", history)
    else:
        raise ValueError(f"unknown publish mode {mode!r}")
    store.append(SYNC_LOG, spark.createDataFrame(
        [("online_snapshot", "SUCCESS", dt.datetime.now(dt.timezone.utc), None)], SYNC_LOG_SCHEMA))
    return store.read("online_snapshot")




_HEAD, _, _TAIL = CUSTOMER_FEATURES_SQL.strip().partition("\nSELECT s.customer_id")

DAILY_FEATURE_REFRESH_SQL = f"""{_HEAD},
features AS (SELECT s.customer_id{_TAIL})
SELECT * FROM features
WHERE (SELECT count(*) FROM features
       WHERE {' OR '.join(f'{c} IS NULL' for c in FEATURE_COLUMNS)}
          OR age < 18 OR age > 100 OR total_spend_30d < 0) = 0
"""

INCREMENTAL_FEATURE_REFRESH_SQL = CUSTOMER_FEATURES_SQL

FEATURE_HISTORY_BACKFILL_SQL = """
WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2025-10-05', DATE '2025-12-28', INTERVAL 7 DAY)) AS DATE) AS d),
visible AS (SELECT dates.d, p.* FROM dates JOIN purchases p ON p._change_timestamp < CAST(dates.d AS TIMESTAMP) AT TIME ZONE 'UTC'),
cur AS (
    SELECT * EXCLUDE (_pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY d, transaction_id ORDER BY _change_timestamp DESC, customer_id DESC NULLS LAST,
                                     amount DESC NULLS LAST, transaction_date DESC NULLS LAST, channel DESC NULLS LAST,
                                     num_items DESC NULLS LAST, is_promotion DESC NULLS LAST, discount_applied DESC NULLS LAST) AS _pick
        FROM visible WHERE transaction_id IS NOT NULL) WHERE _pick = 1
    UNION ALL SELECT DISTINCT * FROM visible WHERE transaction_id IS NULL),
agg AS (SELECT d, customer_id, count(transaction_id) AS n,
               CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS spend, count(amount) AS n_amount,
               max(transaction_date) AS last_date
        FROM cur WHERE customer_id IS NOT NULL GROUP BY d, customer_id)
SELECT dates.d AS feature_date, s.customer_id, s.age, CAST(dates.d - s.customer_since_date AS INTEGER) AS customer_tenure_days,
       CAST(coalesce(a.n, 0) AS BIGINT) AS total_transactions_30d, coalesce(a.spend, 0.0) AS total_spend_30d,
       coalesce(a.spend / nullif(a.n_amount, 0)::DOUBLE, 0.0) AS avg_transaction_value_30d,
       CAST(coalesce(dates.d - a.last_date, 999) AS INTEGER) AS days_since_last_transaction,
       CASE WHEN coalesce(a.spend, 0.0) > 1000 THEN 1 ELSE 0 END AS is_high_value,
       CASE WHEN coalesce(a.n, 0) >= 5 THEN 1 ELSE 0 END AS is_frequent_buyer
FROM shoppers s CROSS JOIN dates LEFT JOIN agg a ON a.customer_id = s.customer_id AND a.d = dates.d
"""

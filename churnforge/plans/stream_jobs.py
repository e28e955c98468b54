"""Alerting and streaming jobs over a folder of raw tables.

The streams read the raw table's files from ``base_dir`` as a file stream and run until all available input
is processed (an ``availableNow`` trigger); their checkpoints and tables live in a fresh folder under the
cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.operators.alerts import evaluate_alerts, history_rows
from churnforge.plans.report_jobs import feature_table
from churnforge.plans.store_jobs import new_store, open_store
from churnforge.sources.raw import read_raw
from churnforge.streaming import abandoned_carts, engagement, event_ingest, log_monitoring, snapshot_publish
from churnforge.streaming.sources import read_stream


def _run_checks(spark: SparkSession, base_dir: str, as_of: str):
    store = new_store(spark, "monitoring")
    log_monitoring.ensure_tables(store)
    alerts, errors = evaluate_alerts(spark, lambda: feature_table(spark, base_dir, as_of), lambda: read_raw(spark, base_dir, "prediction_log"),
                                     lambda: read_raw(spark, base_dir, "endpoint_status"), as_of)
    store.append(log_monitoring.ALERT_HISTORY, history_rows(spark, alerts, errors))
    return store, alerts


def monitoring_checks(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run every monitoring check once; record raised alerts in the alert history and return them."""
    return _run_checks(spark, base_dir, as_of)[1]


def alert_history(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the checks once and read the alert history back, newest first."""
    store, _ = _run_checks(spark, base_dir, as_of)
    return store.read(log_monitoring.ALERT_HISTORY).drop("batch_id").orderBy(F.col("alert_ts").desc(), "severity", "message")


def snapshot_stream_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feature rows into the online snapshot; return the snapshot after all input is processed."""
    store = new_store(spark, "online")
    query = snapshot_publish.run_snapshot_stream(
        spark, read_stream(spark, base_dir, "feature_snapshots"), store, f"{store.root}/_checkpoints/snapshot"
    )
    query.awaitTermination()
    return store.read(snapshot_publish.SNAPSHOT)


def live_engagement_features(spark: SparkSession, base_dir: str, interval: str | None = None, store_root: str | None = None) -> DataFrame:
    """Keep engagement features per customer current from the event stream; return them after the waiting input.

    With ``interval`` the stream runs until it is stopped. ``store_root`` keeps tables and progress from run to run."""
    store = open_store(spark, "engagement", store_root)
    engagement.run_engagement(spark, read_stream(spark, base_dir, "web_events"), store, f"{store.root}/_checkpoints/engagement", interval).awaitTermination()
    return store.read(engagement.FEATURES)


def abandoned_cart_stream(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, interval: str | None = None, store_root: str | None = None) -> DataFrame:
    """Keep the table of abandoned carts current from the event stream; return it after the waiting input.

    ``interval`` and ``store_root`` work as for the engagement features."""
    store = open_store(spark, "carts", store_root)
    stream = read_stream(spark, base_dir, "web_events")
    abandoned_carts.run_cart_watch(spark, stream, store, f"{store.root}/_checkpoints/carts", as_of, interval).awaitTermination()
    return store.read(abandoned_carts.CARTS)


def web_event_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream web events into the event table (first-received copy per event id); return the table."""
    store = new_store(spark, "events")
    table = f"{store.root}/web_events"
    query = event_ingest.run_event_ingest(spark, read_stream(spark, base_dir, "web_events"), table,
                                          f"{store.root}/_checkpoints/web_events")
    query.awaitTermination()
    return spark.read.parquet(table).select(*event_ingest.EVENT_COLUMNS, "event_date")


def inference_log_stream_monitoring(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monitor the prediction log as a stream; return the alerts raised by the last processed batch."""
    store = new_store(spark, "monitoring")
    query = log_monitoring.run_log_monitoring(
        spark, read_stream(spark, base_dir, "prediction_log"), store, feature_table(spark, base_dir, as_of),
        read_raw(spark, base_dir, "endpoint_status"), f"{store.root}/_checkpoints/prediction_log", as_of,
    )
    query.awaitTermination()
    return log_monitoring.last_batch_alerts(store)

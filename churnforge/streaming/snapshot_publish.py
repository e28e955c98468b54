"""Keep the online snapshot current from a stream of feature rows.

The snapshot is split by customer, so a micro-batch rewrites only the parts that hold its customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators.lookup import SNAPSHOT_COLUMNS, incremental_snapshot, latest_snapshot
from churnforge.store import FeatureStore
from churnforge.store.schema import SYNC_LOG, SYNC_LOG_SCHEMA

SNAPSHOT = "online_snapshot"


def ensure_tables(store: FeatureStore, schema, parts: int = 16) -> None:
    store.create_table(SNAPSHOT, schema, ["customer_id"], "Latest feature row per customer", parts=parts)
    store.create_table(SYNC_LOG, SYNC_LOG_SCHEMA, (), "One row per published batch")


def fold_into_snapshot(store: FeatureStore, snapshot: str, rows: DataFrame) -> None:
    """Merge the newest of these rows per customer into the snapshot, unless it holds a later one."""
    newest = latest_snapshot(rows.where("customer_id IS NOT NULL"))
    store.merge(snapshot, incremental_snapshot(store.matching(snapshot, newest), newest))


def publish_batch(store: FeatureStore, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the snapshot (older rows never win) and log the sync once per batch id."""
    fold_into_snapshot(store, SNAPSHOT, batch)
    logged = store.read(SYNC_LOG).where(F.col("batch_id") == batch_id).limit(1).count() > 0
    if not logged:
        now = dt.datetime.now(dt.timezone.utc)
        store.append(SYNC_LOG, store.spark.createDataFrame([(SNAPSHOT, "SUCCESS", now, int(batch_id))], SYNC_LOG_SCHEMA))


def run_snapshot_stream(spark: SparkSession, stream: DataFrame, store: FeatureStore, checkpoint: str,
                        interval: str | None = None, parts: int = 16):
    """Start the publishing stream. ``interval`` ('1 hour', '5 minutes') sets a processing-time trigger;
    without it the stream processes what is there and stops. A new snapshot table is split into ``parts``: with more of them,
    small batches rewrite less. Returns the streaming query."""
    ensure_tables(store, stream.select(*SNAPSHOT_COLUMNS).schema, parts)
    writer = stream.writeStream.foreachBatch(lambda df, i: publish_batch(store, df, i)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()

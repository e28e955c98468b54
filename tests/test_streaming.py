"""Streams equal their batch versions, also across a stop and restart, and replayed batches change nothing."""

import shutil
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnforge.operators.lookup import latest_snapshot
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore
from churnforge.streaming import engagement, event_ingest, snapshot_publish
from churnforge.streaming.sources import read_stream

from .helpers import rows_of


def land_in_parts(df, folder, parts, order_col):
    """Write the table as several files in arrival order, one file per call, as an upstream feed would."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_stream_survives_restart(spark, scratch, data_root):
    history = read_raw(spark, f"{data_root}/odd", "feature_snapshots")
    landing = f"{scratch}/landing"
    store = FeatureStore(spark, f"{scratch}/store", namespace=f"s_{uuid.uuid4().hex[:8]}")
    checkpoint = f"{scratch}/checkpoint"
    pieces = history.randomSplit([0.5, 0.5], seed=3)
    land_in_parts(pieces[0], landing, 3, "feature_ts")

    def run():
        stream = read_stream(spark, landing, "feature_snapshots", files_per_trigger=1, file_pattern="*.parquet")
        snapshot_publish.run_snapshot_stream(spark, stream, store, checkpoint).awaitTermination()

    run()
    land_in_parts(pieces[1], landing, 2, "customer_id")  # later files hold rows older than published ones
    run()
    assert rows_of(store.read(snapshot_publish.SNAPSHOT)) == rows_of(latest_snapshot(history))
    assert store.read(snapshot_publish.SYNC_LOG).select("batch_id").distinct().count() == 5
    before = rows_of(store.read(snapshot_publish.SNAPSHOT))
    snapshot_publish.publish_batch(store, pieces[0], 0)  # a replayed batch
    assert rows_of(store.read(snapshot_publish.SNAPSHOT)) == before
    assert store.read(snapshot_publish.SYNC_LOG).count() == 5


def test_event_ingest_keeps_first_copy_across_restart(spark, scratch, data_root):
    events = read_raw(spark, f"{data_root}/odd", "web_events")
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/checkpoint"
    cut = events.agg(F.expr("percentile_approx(received_ts, 0.5)")).first()[0]
    land_in_parts(events.where(F.col("received_ts") <= cut), landing, 2, "received_ts")

    def run():
        stream = read_stream(spark, landing, "web_events", files_per_trigger=1, file_pattern="*.parquet")
        event_ingest.run_event_ingest(spark, stream, table, checkpoint).awaitTermination()

    run()
    land_in_parts(events.where(F.col("received_ts") > cut), landing, 2, "received_ts")
    run()
    got = spark.read.parquet(table).select(*event_ingest.EVENT_COLUMNS, "event_date")
    assert rows_of(got) == rows_of(event_ingest.first_copies(events))
    event_ingest.ingest_batch(spark, events.limit(50), table, f"{scratch}/staging")  # replay
    assert spark.read.parquet(table).count() == got.count()


def test_a_stop_while_partitions_are_replaced_loses_no_event(spark, scratch, data_root, monkeypatch):
    events = read_raw(spark, f"{data_root}/odd", "web_events")
    table, staging = f"{scratch}/events", f"{scratch}/staging"
    late = events.withColumn("received_ts", F.col("received_ts") + F.expr("INTERVAL 1 DAY"))
    event_ingest.ingest_batch(spark, late, table, staging, 0)
    write = event_ingest._write_events

    def stopped(rows, path, mode):
        if mode == "overwrite":  # the old partitions are gone, the new ones not in place yet
            first = rows.agg(F.min("event_date")).first()[0]
            shutil.rmtree(f"{table}/event_date={first}")
            raise KeyboardInterrupt("stopped")
        write(rows, path, mode)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(event_ingest, "_write_events", stopped)
        event_ingest.ingest_batch(spark, events, table, staging, 1)
    event_ingest.ingest_batch(spark, events, table, staging, 1)
    got = spark.read.parquet(table).select(*event_ingest.EVENT_COLUMNS, "event_date")
    assert rows_of(got) == rows_of(event_ingest.first_copies(events))


def test_engagement_is_the_same_however_the_input_is_split(spark, scratch, data_root):
    events = read_raw(spark, f"{data_root}/odd", "web_events").where("event_id < '4'")
    want = rows_of(engagement.engagement(engagement.count_visits(event_ingest.first_copies(events))))
    for order in ("received_ts", "event_id", "session_id"):  # in order of arrival, mixed, earlier copies late
        landing, store = f"{scratch}/{order}", FeatureStore(spark, f"{scratch}/store-{order}", namespace=f"s_{uuid.uuid4().hex[:8]}")
        for part in events.orderBy(F.col("received_ts").desc()).randomSplit([0.6, 0.4], seed=5):
            land_in_parts(part, landing, 1, order)
            stream = read_stream(spark, landing, "web_events", files_per_trigger=1, file_pattern="*.parquet")
            engagement.run_engagement(spark, stream, store, f"{scratch}/progress-{order}", None).awaitTermination()
        assert rows_of(store.read(engagement.FEATURES)) == want
        engagement.engagement_batch(store, part, 1)  # a replayed batch
        assert rows_of(store.read(engagement.FEATURES)) == want

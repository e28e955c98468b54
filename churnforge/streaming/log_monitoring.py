"""Re-run the monitoring checks whenever new prediction-log rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import utc_date
from churnforge.operators.alerts import HISTORY_STRUCT, evaluate_alerts, history_rows
from churnforge.sources.raw import RAW_SCHEMAS
from churnforge.store import FeatureStore

MONITORED_LOG = "monitored_prediction_log"
ALERT_HISTORY = "alert_history"
BATCH_ALERTS = "batch_alerts"
BATCHES = "monitored_batches"
BATCH_ALERT_STRUCT = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("metric_value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])
BATCHES_STRUCT = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("processed_at", T.TimestampType())])


def ensure_tables(store: FeatureStore) -> None:
    store.create_table(MONITORED_LOG, RAW_SCHEMAS["prediction_log"], ["request_id"], "Prediction-log rows received so far")
    store.create_table(ALERT_HISTORY, HISTORY_STRUCT, (), "Alerts raised, one row per alert")
    store.create_table(BATCH_ALERTS, BATCH_ALERT_STRUCT, (), "Alerts raised per monitored batch")
    store.create_table(BATCHES, BATCHES_STRUCT, ["batch_id"], "Monitored batches")


def monitor_batch(store: FeatureStore, batch: DataFrame, batch_id: int, features: DataFrame, status: DataFrame,
                  as_of: str = DEFAULT_AS_OF) -> None:
    """Append new log rows (by request id, so a replay adds nothing), then evaluate the checks over all rows
    received so far and record the batch's alerts once per batch id."""
    spark = store.spark
    rows = batch.dropDuplicates(["request_id"])
    dates = [r[0] for r in rows.select(utc_date("request_ts")).distinct().collect()]
    known = store.read(MONITORED_LOG).where(utc_date("request_ts").isin(dates)).select("request_id") if dates else None
    new_rows = rows if known is None else rows.join(known, "request_id", "left_anti")
    store.append(MONITORED_LOG, new_rows)
    if store.read(BATCHES).where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return
    alerts, errors = evaluate_alerts(spark, features, store.read(MONITORED_LOG), status, as_of)
    for table, found in ((ALERT_HISTORY, history_rows(spark, alerts, errors, batch_id)),
                         (BATCH_ALERTS, alerts.select(F.lit(batch_id).cast("long").alias("batch_id"), "*"))):
        if store.read(table).where(F.col("batch_id") == batch_id).isEmpty():  # a run stopped midway may have written it
            store.append(table, found)
    store.append(BATCHES, spark.createDataFrame([(int(batch_id), dt.datetime.now(dt.timezone.utc))],
                                                BATCHES_STRUCT))


def last_batch_alerts(store: FeatureStore) -> DataFrame:
    """The alerts raised by the most recently processed batch."""
    last = store.read(BATCHES).agg(F.max("batch_id").alias("batch_id"))
    return store.read(BATCH_ALERTS).join(last, "batch_id", "left_semi").select("rule", "severity", "metric_value", "threshold")


def run_log_monitoring(spark: SparkSession, stream: DataFrame, store: FeatureStore, features: DataFrame,
                       status: DataFrame, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                       interval: str | None = None):
    ensure_tables(store)
    writer = stream.writeStream.foreachBatch(
        lambda df, i: monitor_batch(store, df, i, features, status, as_of)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()

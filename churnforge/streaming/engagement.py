"""Engagement features per customer, kept current from the event stream.

An event counts with the values of the copy received first, however late that copy arrives. So nothing is added to the features
for good: each micro-batch goes into the event table, which keeps the first copy of every event; the partial
results of the dates it touches are derived anew from that table; and the features follow from the partial results. Repeating a
batch, or finishing one that stopped, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.numeric import count_if
from churnforge.store import FeatureStore
from churnforge.streaming.event_ingest import ingest_batch

FEATURES = "customer_engagement"
EVENT_KINDS = {"email_opens": ["email_open"], "email_clicks": ["email_click"], "cart_adds": ["cart_add", "add_to_cart"], "purchases": ["purchase"]}


def count_visits(events: DataFrame) -> DataFrame:
    """Counts per date, customer and session: few rows, even for a customer with a large share of all events."""
    kind = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))
    return events.where("customer_id IS NOT NULL").groupBy("event_date", "customer_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"), *[count_if(kind.isin(names)).alias(c) for c, names in EVENT_KINDS.items()], F.max("event_ts").alias("last_event_ts"))


def engagement(visits: DataFrame) -> DataFrame:
    """One row per customer from the counts of all dates. Sessions may span dates and count once."""
    return visits.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("events", *EVENT_KINDS)], F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_date").alias("active_days"), F.max("last_event_ts").alias("last_event_ts"))


def engagement_batch(store: FeatureStore, batch: DataFrame, batch_id: int) -> None:
    """Take one micro-batch of events into the event table, the partial results of its dates and the features."""
    spark, events, partial = store.spark, f"{store.root}/events", f"{store.root}/visits"
    dates = ingest_batch(spark, batch, events, f"{store.root}/events_staging", batch_id)
    if not dates:
        return
    touched = spark.read.parquet(events).where(F.col("event_date").isin(dates))
    count_visits(touched).repartitionByRange("event_date", "customer_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(partial)
    found = engagement(spark.read.parquet(partial))
    store.create_table(FEATURES, found.schema, ["customer_id"], "Engagement features per customer")
    store.overwrite(FEATURES, found)


def run_engagement(spark: SparkSession, stream: DataFrame, store: FeatureStore, checkpoint: str, interval: str | None = "5 minutes"):
    """Start the stream; returns the streaming query. Without ``interval`` it stops after the waiting input."""
    writer = stream.writeStream.foreachBatch(lambda df, i: engagement_batch(store, df, i)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


ENGAGEMENT_SQL = r"""
WITH firsts AS (SELECT *, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS pick FROM web_events) WHERE pick = 1)
SELECT customer_id, count(*) AS events, count(*) FILTER (kind = 'email_open') AS email_opens, count(*) FILTER (kind = 'email_click') AS email_clicks,
       count(*) FILTER (kind IN ('cart_add', 'add_to_cart')) AS cart_adds, count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT session_id) AS sessions, count(DISTINCT CAST(timezone('UTC', event_ts) AS DATE)) AS active_days, max(event_ts) AS last_event_ts
FROM firsts WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

"""Abandoned carts, kept current from the event stream.

A cart is abandoned when nothing follows its last cart event for a day. So a customer abandons at most one cart a day, and what
a day holds comes down to one row: its first and last moments, and the cart events left after its last purchase. These rows are
derived anew for the dates that a micro-batch touches, from an event table that keeps the first copy of every event; the
abandoned carts follow from them. Late events correct earlier results, and repeating a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import day_start
from churnforge.functions.numeric import count_if
from churnforge.store import FeatureStore
from churnforge.streaming.engagement import EVENT_KINDS
from churnforge.streaming.event_ingest import ingest_batch

CARTS = "abandoned_carts"
PATIENCE = "INTERVAL 24 HOURS"


def cart_days(events: DataFrame) -> DataFrame:
    """One row per customer and date with cart or purchase events. Both steps combine rows before they are shuffled, and no
    window runs over a busy customer's events."""
    kind = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))
    seen = events.where("customer_id IS NOT NULL").select("event_date", "customer_id", "event_ts", kind.isin(EVENT_KINDS["cart_adds"]).alias("is_cart"),
                                                          kind.isin(EVENT_KINDS["purchases"]).alias("is_purchase")).where("is_cart OR is_purchase")
    moments = seen.groupBy("event_date", "customer_id", "event_ts").agg(count_if(F.col("is_cart")).alias("carts"), F.max("is_purchase").alias("bought"))
    bought = seen.where("is_purchase").groupBy("event_date", "customer_id").agg(F.max("event_ts").alias("last_purchase"))
    left = F.col("last_purchase").isNull() | (F.col("event_ts") > F.col("last_purchase"))
    return moments.join(bought, ["event_date", "customer_id"], "left").groupBy("event_date", "customer_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.max("last_purchase").alias("last_purchase"),
        F.sum(F.when(left, F.col("carts")).otherwise(0)).alias("carts_left"))


def abandoned_carts(days: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, times and sizes of the carts abandoned by ``as_of``. The windows run over one row per day of a customer."""
    history = Window.partitionBy("customer_id").orderBy("event_date")
    after = F.col("last_ts") + F.expr(PATIENCE)
    following = F.lead("first_ts").over(history)
    ends = (F.col("carts_left") > 0) & (following.isNull() | (following > after)) & (after <= day_start(as_of))
    marked = days.withColumn("abandoned", ends)
    # A new cart starts on a day with a purchase, and after an abandoned one.
    starts = F.col("last_purchase").isNotNull() | F.coalesce(F.lag("abandoned").over(history), F.lit(False))
    carts = marked.withColumn("starts", starts.cast("int")).withColumn("cart", F.sum("starts").over(history))
    filled = F.sum("carts_left").over(Window.partitionBy("customer_id", "cart").orderBy("event_date"))
    return carts.withColumn("cart_adds", filled).where("abandoned").select("customer_id", F.col("last_ts").alias("abandoned_ts"), "cart_adds")


def cart_batch(store: FeatureStore, batch: DataFrame, batch_id: int, as_of: str = DEFAULT_AS_OF) -> None:
    """Take one micro-batch into the event table, the rows of its dates and the table of abandoned carts."""
    spark, events, partial = store.spark, f"{store.root}/events", f"{store.root}/cart_days"
    dates = ingest_batch(spark, batch, events, f"{store.root}/events_staging", batch_id)
    if not dates:
        return
    touched = cart_days(spark.read.parquet(events).where(F.col("event_date").isin(dates)))
    touched.repartitionByRange("event_date", "customer_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "event_date").parquet(partial)
    found = abandoned_carts(spark.read.schema(touched.schema).parquet(partial), as_of)
    store.create_table(CARTS, found.schema, ["customer_id", "abandoned_ts"], "Carts that customers filled and left for a day")
    store.overwrite(CARTS, found)


def run_cart_watch(spark: SparkSession, stream: DataFrame, store: FeatureStore, checkpoint: str, as_of: str = DEFAULT_AS_OF, interval: str | None = "5 minutes"):
    """Start the stream; returns the streaming query. Without ``interval`` it stops after the waiting input."""
    writer = stream.writeStream.foreachBatch(lambda df, i: cart_batch(store, df, i, as_of)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


ABANDONED_CARTS_SQL = r"""
WITH firsts AS (SELECT *, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS pick FROM web_events) WHERE pick = 1 AND customer_id IS NOT NULL),
carts AS (SELECT customer_id, event_ts FROM firsts WHERE kind IN ('cart_add', 'add_to_cart')),
buys AS (SELECT customer_id, event_ts FROM firsts WHERE kind = 'purchase'),
ends AS (SELECT DISTINCT customer_id, event_ts AS t FROM carts c
         WHERE event_ts + INTERVAL 24 HOUR <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
           AND NOT EXISTS (SELECT 1 FROM buys b WHERE b.customer_id = c.customer_id AND b.event_ts >= c.event_ts AND b.event_ts <= c.event_ts + INTERVAL 24 HOUR)
           AND NOT EXISTS (SELECT 1 FROM carts d WHERE d.customer_id = c.customer_id AND d.event_ts > c.event_ts AND d.event_ts <= c.event_ts + INTERVAL 24 HOUR)),
breaks AS (SELECT e.customer_id, e.t, greatest((SELECT max(event_ts) FROM buys b WHERE b.customer_id = e.customer_id AND b.event_ts < e.t),
                                               (SELECT max(p.t) FROM ends p WHERE p.customer_id = e.customer_id AND p.t < e.t)) AS since FROM ends e)
SELECT b.customer_id, b.t AS abandoned_ts, count(*) AS cart_adds
FROM breaks b JOIN carts c ON c.customer_id = b.customer_id AND c.event_ts <= b.t AND (since IS NULL OR c.event_ts > since) GROUP BY 1, 2
"""

"""Land web and e-mail events from a stream, keeping the first-received copy of each event id.

The event table itself is the de-duplication state: it is partitioned by event date, and a re-sent copy has
the same event time, so each micro-batch is checked only against the partitions of the dates it touches.
Late events are kept however late they arrive (no watermark drops them).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.dates import utc_date
from churnforge.store.tables import delete_folder

EVENT_COLUMNS = ["event_id", "customer_id", "event_ts", "received_ts", "event_type", "channel", "session_id", "page_path"]


def first_copies(batch: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest received_ts (ties by the other columns)."""
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_ts")]
    first = batch.groupBy("event_id").agg(F.min(F.struct("received_ts", *others)).alias("_r"))
    return first.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in ["received_ts"] + others]).select(
        *EVENT_COLUMNS
    ).withColumn("event_date", utc_date("event_ts"))


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _write_events(rows: DataFrame, table_path: str, mode: str) -> None:
    """Write events into their date partitions. Range partitions over (date, event id) keep tasks balanced
    even when one date holds most of a batch, and each task writes to one or two date folders."""
    ordered = rows.repartitionByRange("event_date", "event_id").sortWithinPartitions("event_date", "event_id")
    writer = ordered.write.mode(mode).partitionBy("event_date")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path)


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_batch(spark: SparkSession, batch: DataFrame, table_path: str, staging_root: str, batch_id: int = 0) -> list[dt.date]:
    """Append the batch's events not yet in the table; replaying a batch appends nothing twice. Returns the dates of its events.

    If a copy in this batch was received earlier than the stored one (input out of received order), the
    affected date partitions are rewritten with the earlier copy. The new partitions are first written beside the table under
    the batch's number. A stop while they replace the old ones loses nothing: the batch is then repeated, and starts
    by putting them in place again.
    """
    redo = f"{staging_root}/batch-{batch_id}"
    if _exists(spark, f"{redo}/_SUCCESS"):
        _write_events(spark.read.parquet(redo), table_path, "overwrite")
    incoming = first_copies(batch).cache()
    dates = [r["event_date"] for r in incoming.select("event_date").distinct().collect()]
    if not dates:
        incoming.unpersist()
        return dates
    table = _read_if_there(spark, table_path)
    if table is None:  # first batch
        _write_events(incoming, table_path, "append")
        incoming.unpersist()
        return dates
    stored = table.where(F.col("event_date").isin(dates))
    known = stored.select("event_id", F.col("received_ts").alias("_stored_ts"))
    fresh = incoming.join(known, "event_id", "left_anti")
    earlier = incoming.join(known, "event_id").where(F.col("received_ts") < F.col("_stored_ts")).drop("_stored_ts")
    if earlier.limit(1).count() > 0:
        redo_dates = [r["event_date"] for r in earlier.select("event_date").distinct().collect()]
        current = spark.read.parquet(table_path).where(F.col("event_date").isin(redo_dates))
        replaced = first_copies(current.select(*EVENT_COLUMNS).unionByName(earlier.select(*EVENT_COLUMNS)))
        new = f"{staging_root}/{uuid.uuid4().hex}"
        fresh.write.parquet(new)  # compared with the stored events before their files are replaced
        fresh = spark.read.parquet(new)
        replaced.write.mode("overwrite").parquet(redo)
        _write_events(spark.read.parquet(redo), table_path, "overwrite")
        delete_folder(spark, redo)
    _write_events(fresh, table_path, "append")
    incoming.unpersist()
    return dates


def run_event_ingest(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                     interval: str | None = None):
    """Start the ingest stream; returns the streaming query."""
    staging_root = f"{table_path.rstrip('/')}_staging"
    writer = stream.writeStream.foreachBatch(lambda df, i: ingest_batch(spark, df, table_path, staging_root, i) and None).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


FIRST_COPIES_SQL = """
SELECT event_id, customer_id, event_ts, received_ts, event_type, channel, session_id, page_path,
       CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts, customer_id, event_ts, event_type, channel,
                                   session_id, page_path) AS _pick FROM web_events)
WHERE _pick = 1
"""

"""Bring a frame to a target table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The log of publishes to serving tables; ``batch_id`` is set for publishes from a stream.
SYNC_LOG = "online_sync_log"
SYNC_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("sync_status", T.StringType()),
    T.StructField("last_sync_time", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])


def _fit(df: DataFrame, field: T.StructField):
    """The source column cast to the target type; a non-null value that does not fit fails the job."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    src = F.col(field.name)
    cast = src.try_cast(field.dataType)
    msg = F.lit(f"value of {field.name} does not fit {field.dataType.simpleString()}")
    return F.when(src.isNotNull() & cast.isNull(), F.raise_error(msg).cast(field.dataType)).otherwise(cast).alias(field.name)


def align_schema(df: DataFrame, target: T.StructType, mode: str = "project") -> DataFrame:
    """``project``: exactly the target columns in target order and types (missing ones null, extra dropped).
    ``add``: all source columns plus missing target columns as nulls. ``replace``: the source as it is, to
    become the table's new schema."""
    if mode == "project":
        return df.select(*[_fit(df, f) for f in target.fields])
    if mode == "add":
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields if f.name not in df.columns]
        return df.select("*", *missing)
    if mode == "replace":
        return df
    raise ValueError(f"unknown schema mode {mode!r}")

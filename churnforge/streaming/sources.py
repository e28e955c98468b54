"""Streaming reads of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge.sources.raw import RAW_SCHEMAS, table_path


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of a raw table from ``folder`` with its declared schema.

    The table is a folder ``<name>.parquet`` of part files or a single file of that name. ``file_pattern`` selects the
    table's files inside a shared landing folder instead; ``files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern is None and _is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", file_pattern or f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()

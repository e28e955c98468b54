"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnforge.session import run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps start from files that outlive any executor, and the shuffle
    files that made them are freed at once."""
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``staged`` wrote in this run and that no later step reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


_watched: list[list[str]] = []


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for the intermediate tables of one operator."""
    path = run_dir(spark, purpose)
    for made in _watched:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables of all operators called inside the block when it ends.

    What the operators return must be written before that, since it may still read them."""
    made: list[str] = []
    _watched.append(made)
    try:
        yield
    finally:
        _watched[:] = [other for other in _watched if other is not made]
        for path in made:
            discard(spark, path)

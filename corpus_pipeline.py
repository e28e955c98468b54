"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; all but the last return the columns they were given.
``run`` writes every stage to the shared folder and reads it back, so a lost executor costs at most one stage, and then deletes
what the stage before it left there.

Null and empty texts are judged like all others by quality, count as equal texts, and are never near-duplicates. Repeated rows
are equal texts, of which one stays. An empty table passes through all stages. Columns of any name are carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import jobs
from churnforge.llm.exact_duplicates import drop_exact_duplicates
from churnforge.llm.near_duplicates import drop_near_duplicates
from churnforge.llm.packing import pack_documents
from churnforge.llm.quality_model import quality_score, train_quality_model
from churnforge.llm.staging import discard, temporary_tables
from churnforge.session import run_dir
from churnforge.sources.raw import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the ``labels`` table."""
    model = train_quality_model(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return docs.where(quality_score(spark, model, "text") >= jobs.QUALITY_CUT)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Half of the tokens, mixed by form, language and source; no document is used twice."""
    mixed = jobs.mixed_documents(docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source"), max_epochs=1)
    return mixed.select(*[F.col("document")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed sequences."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        with temporary_tables(spark):
            stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            discard(spark, f"{folder}/{number - 1}")
    return docs

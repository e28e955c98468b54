"""Jobs over a folder of corpus tables (``documents``, ``labels``, ``pages``, ``conversations``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import (
    byte_bpe, exact_duplicates, language, line_rules, mixing, near_duplicates, packing, perspective, quality_model, repeats, url_filter, vector_codes, whitening,
)
from churnforge.llm.url_filter import Rule
from churnforge.sources.raw import table_path

#: Hand-kept URL rules: hosts (with subdomains) and path prefixes.
URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
QUALITY_CUT = 0.3
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}
FORM_WEIGHTS = {"article": 3.0, "long": 1.0, "short": 1.0}


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def fold(key: Column, folds: int) -> Column:
    """A fixed fold of 0 to ``folds`` - 1 for each id; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant, with training masks."""
    return perspective.rotate_perspectives(_read(spark, base_dir, "conversations"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = _read(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train_language_model(docs.where(~held_out), key="doc_id")
    return docs.select("doc_id", held_out.alias("held_out"), language.detect_language(spark, model, "text").alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; the labels of a fifth of the documents are held out of training."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality_model.train_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_read(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL; the model learns from the URLs that the rules judge."""
    pages = _read(spark, base_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.labelled_urls(pages, URL_RULES))


def line_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the verdict of line-first cleaning for every document."""
    docs = _read(spark, base_dir, "documents").select("doc_id", line_rules.clean_lines("text").alias("found"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return docs.select("doc_id", "found.*").withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & ~F.col("rejected")).alias("kept"), "failed_lines", "lost_share")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.find_near_duplicates(_read(spark, base_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates.find_exact_duplicates(_read(spark, base_dir, "documents"))


def text_form(text: Column) -> Column:
    """The domain of a document by its extent: short notes, articles, long reads."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "short").when(size < 10_000, "article").otherwise("long")


def mixed_documents(docs: DataFrame, max_epochs: int = 4) -> DataFrame:
    """Half of the tokens of ``docs``, mixed by form, language and source."""
    levels = {"form": text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, {"form": FORM_WEIGHTS, "lang": LANGUAGE_WEIGHTS}, share=0.5, max_epochs=max_epochs)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of a training mix, with the epoch in which each is used."""
    return mixed_documents(_read(spark, base_dir, "documents")).select("doc_id", text_form(F.col("text")).alias("form"), "lang", "source", "mix_epoch")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when 100-byte strings that occurred earlier in the corpus are removed."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = repeats.find_repeats(_read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(_read(spark, base_dir, "embeddings"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text decoded from them."""
    encoded = _read(spark, base_dir, "documents").select("doc_id", byte_bpe.encode_bytes(F.col("text")).alias("tokens"))
    return encoded.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), F.sha2("tokens.ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_bytes(F.col("tokens")), 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding and how much it loses."""
    return vector_codes.compress_vectors(_read(spark, base_dir, "embeddings"))

"""URL filter: a short list of hand-kept rules, and for all other URLs a logistic regression on hashed character
n-grams of host and path, trained from a small table of labelled URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def pattern(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case; empty for
    null or when there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty for null or when there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, or null. The rules are part of the plan: keep them few."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), len(r.host), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_ngrams(host: Column, path: Column, smallest: int = 3, largest: int = 5) -> Column:
    """Character n-grams of host and path; those of the host are marked, so the same letters in a path differ."""
    def grams(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    whole = [(F.concat(F.lit("^"), host, F.lit("$")), "h:"), (F.concat(path, F.lit("$")), "p:")]
    return F.concat(*[grams(text, mark, n) for text, mark in whole for n in range(smallest, largest + 1)])


def train_url_model(labelled: DataFrame, buckets: int = 1 << 16, regularisation: float = 1e-3) -> PipelineModel | None:
    """Fit on a small labelled table (``host``, ``path``, ``blocked`` 0/1). Returns None when it lacks a label."""
    rows = labelled.where("blocked IS NOT NULL").select(url_ngrams(F.col("host"), F.col("path")).alias("grams"), F.col("blocked").cast("double").alias("blocked")).persist()
    try:
        if rows.select(F.count_distinct("blocked")).first()[0] < 2:
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
            LogisticRegression(featuresCol="features", labelCol="blocked", regParam=regularisation, maxIter=50),
        ]).fit(rows)
    finally:
        rows.unpersist()


def labelled_urls(pages: DataFrame, rules: list[Rule], max_rows: int = 20_000) -> DataFrame:
    """A table of about ``max_rows`` distinct URLs at most that the rules judge, as labels for the model."""
    judged = (pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct()
              .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules)).where("hit IS NOT NULL"))
    share = min(1.0, max_rows / max(1, judged.count()))
    return judged.where(F.pmod(F.xxhash64("host", "path"), F.lit(1_000_003)) < share * 1_000_003).select(
        "host", "path", (F.col("hit.verdict") == "block").cast("int").alias("blocked"))


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, rule, verdict, blocked_score.

    The longest fitting rule decides; ``rule`` is null where the model does. ``blocked_score`` is the model's
    probability of ``block``. URLs that are null or hold no ``://`` have an empty host and path and are judged by the
    model. Without labels for both verdicts the model allows everything.
    """
    model = train_url_model(labelled)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = judged.withColumn("blocked_score", F.lit(0.0))
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(judged.withColumn("grams", url_ngrams(F.col("host"), F.col("path")))).withColumn(
            "blocked_score", vector_to_array("probability")[1])
    by_model = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                         F.coalesce(F.col("hit.verdict"), by_model).alias("verdict"), "blocked_score")

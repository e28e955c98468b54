"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of each language in Spark and keeps one matrix of log-probabilities, whose size is
languages x buckets. The matrix is broadcast; a batch of texts is scored by gathering the entries of the n-grams that
occur in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.text import blocks

UNKNOWN = "und"
BLOCK = 1 << 19
#: More distinct labels than this are no languages; the matrix would outgrow the driver and the broadcast.
MOST_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[l, b]``: log-probability of bucket ``b`` in language ``l``; ``log_priors[l]``: of the language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def ngram_buckets(pieces: list[str], buckets: int, orders: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram (1 to ``orders`` characters, lower case) in the pieces, as a matrix with a
    row per order, and the column at which each piece starts. Pieces never share an n-gram."""
    pad = " " * (orders - 1)
    padded = [pad + p.lower() for p in pieces]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in padded])[:-1]]).astype(np.int64)
    out = np.empty((orders, len(codes)), dtype=np.uint32)
    rolled = np.zeros(len(codes), dtype=np.uint32)
    for k in range(orders):
        rolled[k:] = rolled[k:] * np.uint32(0x01000193) + codes[:len(codes) - k] + np.uint32(k + 1)
        spread = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        out[k] = (spread ^ (spread >> np.uint32(13))) % np.uint32(buckets)
        out[k, (starts[:, None] + np.arange(k)).ravel()] = 0  # these reach back into the piece before
    return out, starts


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str | None = None, max_rows_per_language: int = 4000,
                         buckets: int = 1 << 16, orders: int = 3, smoothing: float = 0.1, seed: int = 7) -> LanguageModel:
    """Fit on a random sample of about ``max_rows_per_language`` labelled texts of each language.

    The draw depends on the text and, if given, on the column ``key``, not on how the table is stored. With a key, copies of one
    text are drawn one by one; nothing is learned from it. Rows without text or language are left out. More than ``MOST_LANGUAGES`` labels are refused with an error. The counts per (language, bucket) are summed by Spark, so the driver
    receives at most languages x buckets numbers. Without any labelled row the model knows no language.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *([F.col(key)] if key else []), F.col(text)), F.lit(1 << 32)) / float(1 << 32)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), draw.alias("draw")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(totals) > MOST_LANGUAGES:
        raise ValueError(f"column {lang!r} holds more than {MOST_LANGUAGES} different labels")
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, buckets), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows_per_language / totals[k]))])
    sample = rows.where(F.col("draw") < share[F.col("lang")]).drop("draw")  # by row: many copies of one text must not enter together

    def count(batches):
        index = {k: i for i, k in enumerate(languages)}
        sums = np.zeros((len(languages), buckets), dtype=np.int64)
        for batch in batches:
            texts, langs = (batch.column(c).to_pylist() for c in ("text", "lang"))
            for block in blocks(texts, BLOCK, orders - 1):
                found, starts = ngram_buckets([p for _, p in block], buckets, orders)
                for (i, _), a, b in zip(block, starts, [*starts[1:], found.shape[1]], strict=True):
                    sums[index[langs[i]]] += np.bincount(found[:, a:b].ravel(), minlength=buckets)
        k, b = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"k": k.astype(np.int32), "b": b.astype(np.int32), "n": sums[k, b]})

    counts = np.full((len(languages), buckets), smoothing)
    summed = sample.mapInArrow(count, "k int, b int, n long").groupBy("k", "b").agg(F.sum("n").alias("n")).toPandas()
    counts[summed["k"], summed["b"]] += summed["n"]
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    priors = np.array([totals[k] for k in languages], dtype=float)
    return LanguageModel(languages, log_probs, np.log(priors / priors.sum()))


def classify(texts: list[str | None], model: LanguageModel, orders: int = 3) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability; ``und`` and 0 where there is no letter."""
    scores = np.tile(model.log_priors, (len(texts), 1))
    for block in blocks(texts, BLOCK, orders - 1):
        found, starts = ngram_buckets([p for _, p in block], model.log_probs.shape[1], orders)
        owners = [i for i, _ in block]
        for k, row in enumerate(model.log_probs):
            np.add.at(scores[:, k], owners, np.add.reduceat(row[found].sum(axis=0, dtype=np.float64), starts))
    known = np.array([bool(model.languages and t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    if not len(texts) or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = scores.argmax(axis=1)
    top = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)], np.where(known, top, 0.0)


def detect_language(spark: SparkSession, model: LanguageModel, text: str | Column, orders: int = 3) -> Column:
    """A column ``struct<lang_pred string, score double>`` for whole texts. Null, empty and letterless texts give
    ``und`` with score 0. The model is broadcast once (languages x buckets floats)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def detect(column: pa.Array) -> pa.Array:
        langs, scores = classify(column.to_pylist(), shared.value, orders)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return detect(F.col(text) if isinstance(text, str) else text)

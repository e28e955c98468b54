"""Quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics of each text into a linear model. Its normal
equations are sums over rows, so each partition adds up its own part; the ridge solution is then calibrated to
probabilities by isotonic regression on rows that the fit did not see.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Character groups whose share of a text's bytes is a statistic.
GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n", "!", "?", "|", "#*$%&<>=~^_@\\", ".,", ";:'\"()[]{}-/+`"]
_GROUP_OF = np.full(256, len(GROUPS))
for _k, _chars in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _chars]] = _k
N_STATS = len(GROUPS) + 6


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random projection, ridge weights and the points of the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray


def statistics(text: str | None) -> np.ndarray:
    """Length, character shares and repetition of one whole text; all zero for an empty one."""
    out = np.zeros(N_STATS)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return out
    sizes = np.bincount(_GROUP_OF, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=len(GROUPS) + 1)
    out[:len(GROUPS) + 1] = np.sqrt(sizes / len(data))
    lines = [x for x in data.split(b"\n") if x.strip()]
    out[len(GROUPS) + 1:] = [
        np.log1p(len(words)), len(data) / len(words) / 10, sum(a == b for a, b in pairwise(words)) / len(words),
        len(set(words)) / len(words), 1 - len(set(lines)) / len(lines),
    ]
    return out


def fourier(stats: np.ndarray, model: QualityModel) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel; the last column is the intercept."""
    scaled = np.clip((stats - model.mean) / model.scale, -8, 8)
    waves = np.cos(scaled @ model.directions + model.phases) * np.sqrt(2 / len(model.phases))
    return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the block centres and means of the best non-decreasing fit of ``y`` on ``x``."""
    merged: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist(), strict=True)):
        merged.append([a, b, 1.0])
        while len(merged) > 1 and (merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2] or merged[-2][0] == merged[-1][0] * merged[-2][2]):
            last = merged.pop()
            merged[-1] = [p + q for p, q in zip(merged[-1], last, strict=True)]
    found = np.array(merged)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000,
                        features: int = 384, ridge: float = 1e-3, width: float = 4.0, seed: int = 7) -> QualityModel | None:
    """Fit on a random sample of about ``max_rows`` labelled documents (``labels``: doc_id and a 0/1 column).

    Four fifths of the sample give the normal equations, summed per partition; the rest calibrates. Rows without a
    label or a document are left out. Returns None when the sample lacks one of the two labels.
    """
    marked = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("y")).where("id IS NOT NULL AND y IN (0, 1)")
    share = min(1.0, max_rows / max(1, marked.count()))
    drawn = lambda id_: F.pmod(F.xxhash64(id_, F.lit(seed)), F.lit(1_000_003)) < share * 1_000_003
    measure = F.arrow_udf(lambda t: pa.array([statistics(x) for x in t.to_pylist()], pa.list_(pa.float64())), "array<double>")
    sample = (docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body")).where(drawn("id")).select("id", measure("body").alias("stats"))
              .join(marked.where(drawn("id")), "id").withColumn("fold", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(5))).persist())
    try:
        seen = sample.select(F.count("*").alias("n"), F.avg("y").alias("p"), *[
            f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for i in range(N_STATS) for f in (F.avg, F.stddev_pop)]).first()
        if not seen["n"] or seen["p"] in (0, 1):
            return None
        rng = np.random.default_rng(seed)
        blank = QualityModel(
            np.array([seen[f"avg{i}"] for i in range(N_STATS)]), np.maximum([seen[f"stddev_pop{i}"] for i in range(N_STATS)], 1e-3),
            rng.normal(size=(N_STATS, features)) / width, rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

        def add_up(batches):
            total = np.zeros((features + 1, features + 2))
            for batch in batches:
                if batch.num_rows:
                    z = fourier(np.array(batch.column("stats").to_pylist()), blank)
                    total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        parts = sample.where("fold > 0").select("stats", "y").coalesce(8).mapInArrow(add_up, "part binary").collect()
        total = sum(np.frombuffer(p["part"]).reshape(features + 1, features + 2) for p in parts)
        weights = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) * np.eye(features + 1) / features, total[:, -1])
        rest = sample.where("fold = 0").select("stats", "y").toPandas()
        if not len(rest):
            rest = sample.select("stats", "y").toPandas()
        x, y = isotonic(fourier(np.array(rest["stats"].tolist()), blank) @ weights, rest["y"].to_numpy())
        return QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights, x, y)
    finally:
        sample.unpersist()


def quality_score(spark: SparkSession, model: QualityModel | None, text: str | Column) -> Column:
    """The probability (0 to 1) that a whole text is of good quality. Null counts as empty; empty texts are scored as
    any other. Without a model every text scores 0.5. Ties on the calibrated curve keep the order of the raw score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        model = shared.value
        if model is None or not len(column):
            return pa.array([0.5] * len(column), pa.float64())
        raw = fourier(np.array([statistics(t) for t in column.to_pylist()]), model) @ model.weights
        steps = np.interp(raw, model.curve_x, model.curve_y)
        return pa.array(np.clip(0.98 * steps + 0.02 * np.clip(raw, 0, 1), 0, 1), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)

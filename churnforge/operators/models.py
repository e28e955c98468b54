"""Churn models with MLlib: training data, weighted logistic regression, random forest, evaluation, scoring.

Training never collects rows to the driver: features are assembled into vectors and fitted by MLlib's
distributed solvers. Evaluation metrics are Spark aggregates (exact AUC through bucketed running sums).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.numeric import count_if, ratio
from churnforge.functions.subquery import attach_row
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.operators.monitoring import roc_auc_by_group
from churnforge.operators.sampling import latest_labels

LABEL = "churn_label"
WEIGHT = "class_weight"


def eligible_examples(labels: DataFrame, features: DataFrame, feature_names=FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(examples, excluded): one labelled row per customer known to the feature table with every feature set,
    and the labelled customers left out (unknown or with a null feature)."""
    reduced = latest_labels(labels)
    complete = F.lit(True)
    for c in feature_names:
        complete = complete & F.col(c).isNotNull()
    joined = reduced.join(features.select("customer_id", *feature_names, F.lit(True).alias("_known")), "customer_id", "left")
    ok = F.coalesce(F.col("_known"), F.lit(False)) & complete
    examples = joined.where(ok).select("customer_id", *feature_names, F.col(LABEL).cast("int").alias(LABEL))
    excluded = joined.where(~ok).select("customer_id")
    return examples, excluded


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Attach n / (k * n_c) to each row, from the rows of ``df`` (a tiny class-count aggregate)."""
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    weights = attach_row(counts, totals).select(LABEL, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(WEIGHT))
    # one row per class: a size bound that holds at any data volume
    return df.join(F.broadcast(weights), LABEL)


@dataclass
class LogisticSettings:
    """Weighted L2 logistic regression minimising 0.5 |w|^2 + C sum_i v_i logloss_i (intercept unpenalised).

    MLlib minimises (1 / sum v) sum_i v_i logloss_i + regParam / 2 |w|^2, the same optimum when
    regParam = 1 / (C sum v). Features stay unscaled (``standardization=False``).
    """

    C: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-10


def logistic_pipeline(weight_total: float, settings: LogisticSettings, feature_names=FEATURE_COLUMNS) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, maxIter=settings.max_iter, tol=settings.tol,
        regParam=1.0 / (settings.C * weight_total), elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return Pipeline(stages=[assembler, lr])


def fit_logistic(train: DataFrame, settings: LogisticSettings | None = None, feature_names=FEATURE_COLUMNS) -> PipelineModel:
    settings = settings or LogisticSettings()
    weighted = with_balanced_weights(train).cache()
    total = weighted.agg(F.sum(WEIGHT)).first()[0] or 1.0
    model = logistic_pipeline(float(total), settings, feature_names).fit(weighted)
    weighted.unpersist()
    return model


def coefficients(model: PipelineModel, feature_names=FEATURE_COLUMNS) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [(n, float(c)) for n, c in zip(feature_names, lr.coefficients.toArray())] + [("(intercept)", float(lr.intercept))]


def explain(features: DataFrame, terms: list[tuple[str, float]]) -> DataFrame:
    """One row per customer and feature: its value, and its part in the log-odds compared with the average customer.

    ``terms`` are the coefficients of a logistic model and its intercept. Customers with a null feature are left out. The
    reasons of a customer are ranked inside their own row, without a shuffle; ties go by feature name."""
    weights = dict(terms)
    names = [n for n, _ in terms if n != "(intercept)"]
    rows = features.select("customer_id", *names).dropna(subset=names)
    placed = attach_row(rows, rows.agg(*[F.avg(n).alias(f"_mean_{n}") for n in names]))
    odds = F.lit(weights["(intercept)"])
    for n in names:
        odds = odds + weights[n] * F.col(n)
    parts = [(n, F.col(n).cast("double"), weights[n] * (F.col(n) - F.col(f"_mean_{n}"))) for n in names]
    reasons = F.sort_array(F.array(*[F.struct((-c).alias("order"), F.lit(n).alias("feature"), v.alias("value"), c.alias("contribution")) for n, v, c in parts]))
    return placed.select("customer_id", F.posexplode(reasons).alias("at", "r"), (1 / (1 + F.exp(-odds))).alias("probability")).select(
        "customer_id", "r.feature", "r.value", "r.contribution", (F.col("at") + 1).alias("reason_rank"), "probability")


def fit_random_forest(train: DataFrame, feature_names=FEATURE_COLUMNS, trees: int = 100, depth: int = 10,
                      seed: int = 42, rows_per_task: int = 100_000) -> PipelineModel:
    """Random forest on unscaled features. Rows are hash-partitioned and sorted by key first so the bootstrap
    samples, which MLlib draws per partition, do not depend on how the input happened to be laid out.
    The number of partitions follows from the number of rows alone."""
    partitions = max(8, -(-train.count() // rows_per_task))
    stable = train.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler, rf]).fit(stable)


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` (of label 1) and ``prediction`` = probability > 0.5."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    keep = [c for c in rows.columns]
    return scored.select(*keep, p1.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 (class 1; 0 on a zero denominator) and exact ROC AUC, one row."""
    y, p = F.col(LABEL), F.col("prediction")
    counts = scored.agg(
        F.count(F.lit(1)).alias("_n"), count_if(p == y).alias("_hit"), count_if((p == 1) & (y == 1)).alias("_tp"),
        count_if(p == 1).alias("_pp"), count_if(y == 1).alias("_ap"),
    )
    zero = F.lit(0.0)
    precision = F.coalesce(ratio(F.col("_tp"), F.col("_pp")), zero)
    recall = F.coalesce(ratio(F.col("_tp"), F.col("_ap")), zero)
    metrics = counts.select(
        F.coalesce(ratio(F.col("_hit"), F.col("_n")), zero).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        F.coalesce(F.try_divide(2 * precision * recall, precision + recall), zero).alias("f1"),
    )
    auc = roc_auc_by_group(scored.select(F.col("probability").alias("score"), F.col(LABEL).alias("label")), [])
    return attach_row(metrics, auc.select("roc_auc"))

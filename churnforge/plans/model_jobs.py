"""Churn model jobs: training with a held-out evaluation, tuning, importances and batch scoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.keyed_random import keyed_uniform
from churnforge.operators import logistic_batch, models, sampling
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.plans.report_jobs import feature_table
from churnforge.plans.refresh import FEATURE_DESCRIPTION, FEATURE_SCHEMA, FEATURE_TABLE
from churnforge.plans.store_jobs import new_store, open_store
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore
from churnforge.store.models import ModelRegistry

MODEL_NAME = "churn_model"
FOREST_NAME = "churn_model_rf"


def split_examples(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, seed: int = 42,
                   features: DataFrame | None = None):
    """(train, test, n_excluded): eligible labelled customers split 80/20 by class."""
    features = features if features is not None else feature_table(spark, base_dir, as_of)
    examples, excluded = models.eligible_examples(read_raw(spark, base_dir, "churn_labels"), features)
    examples = examples.cache()
    split = sampling.stratified_split(examples.select("customer_id", models.LABEL), seed=seed)
    tagged = examples.join(split.select("customer_id", "split"), "customer_id").cache()
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return train, test, excluded.count()


def train_and_register(registry: ModelRegistry, spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                       seed: int = 42, features: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Fit the weighted logistic model on the training part, evaluate on the test part, save the model as a new
    version and append the run. Returns the one-row result and the model version."""
    train, test, n_excluded = split_examples(spark, base_dir, as_of, seed, features)
    settings = models.LogisticSettings()
    model = models.fit_logistic(train, settings)
    metrics = models.evaluate(models.churn_probability(model, test)).first().asDict()
    n_train, n_test = train.count(), test.count()
    version = registry.save(MODEL_NAME, model, FEATURE_COLUMNS, train.select(*FEATURE_COLUMNS).schema)
    coefs = dict(models.coefficients(model))
    registry.log_run(
        MODEL_NAME, version,
        {"C": settings.C, "max_iter": settings.max_iter, "class_weight": "balanced", "test_share": 0.2, "seed": seed},
        {**metrics, "n_train": n_train, "n_test": n_test},
        {k: abs(v) for k, v in coefs.items() if k != "(intercept)"},
    )
    row = spark.createDataFrame(
        [(n_train, n_test, n_excluded, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"],
          metrics["roc_auc"])],
        "n_train bigint, n_test bigint, n_excluded bigint, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double",
    )
    return row, version


def _registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(new_store(spark, "models"))


def churn_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, evaluate on the held-out part and record the churn model; one row of sizes and metrics."""
    row, _ = train_and_register(_registry(spark), spark, base_dir)
    return row


def log_training_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recorded training run: parameters, metrics and coefficient magnitudes of a new model version."""
    registry = _registry(spark)
    train_and_register(registry, spark, base_dir)
    return registry.runs()


def _eligible(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    examples, _ = models.eligible_examples(read_raw(spark, base_dir, "churn_labels"), feature_table(spark, base_dir, as_of))
    return examples


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic model fitted on all eligible labelled customers."""
    examples = _eligible(spark, base_dir)
    model = models.fit_logistic(examples)
    _registry(spark).save(MODEL_NAME, model, FEATURE_COLUMNS, examples.select(*FEATURE_COLUMNS).schema)
    return spark.createDataFrame(models.coefficients(model), "term string, coefficient double")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by absolute coefficient of the logistic model."""
    coefs = train_logistic(spark, base_dir).where(F.col("term") != "(intercept)")
    return coefs.select(F.col("term").alias("feature"), F.abs("coefficient").alias("importance")).select(
        "feature", "importance",
        F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int").alias("rank"),
    )


def churn_reasons(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How much each feature raises or lowers every customer's churn score, strongest reason for churn first."""
    model = models.fit_logistic(_eligible(spark, base_dir, as_of))
    return models.explain(feature_table(spark, base_dir, as_of), models.coefficients(model))


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree forest on the same split; held-out accuracy and ROC AUC."""
    train, test, _ = split_examples(spark, base_dir)
    model = models.fit_random_forest(train)
    _registry(spark).save(FOREST_NAME, model, FEATURE_COLUMNS, train.select(*FEATURE_COLUMNS).schema)
    m = models.evaluate(models.churn_probability(model, test)).first()
    return spark.createDataFrame([(train.count(), test.count(), m["accuracy"], m["roc_auc"])],
                                 "n_train bigint, n_test bigint, accuracy double, roc_auc double")


def tune_logistic(spark: SparkSession, base_dir: str, trials: int = 100, folds: int = 4, seed: int = 42) -> DataFrame:
    """Random search over C (log-uniform in [e^-5, e^2]) and max_iter (100, 200, ..., 1000), scored by mean
    held-out accuracy over folds keyed by customer id. Only the training part is used.

    All trials x folds models are fitted together: each Newton iteration is one pass over the training rows.
    """
    train, _, _ = split_examples(spark, base_dir, seed=seed)
    data = train.withColumn("_fold", F.floor(keyed_uniform(seed, "fold", "customer_id") * folds).cast("int"))
    draws = spark.range(1, trials + 1).select(
        F.col("id").cast("int").alias("trial"),
        F.exp(F.lit(-5.0) + F.lit(7.0) * keyed_uniform(seed, "tune_c", "id")).alias("c"),
        ((F.floor(keyed_uniform(seed, "tune_iter", "id") * 10) + 1) * 100).cast("int").alias("max_iter"),
    ).orderBy("trial").collect()
    problems = [(t, k) for t in range(len(draws)) for k in range(folds)]
    hold = [k for _, k in problems]
    weights = logistic_batch.fit_many(
        data, FEATURE_COLUMNS, models.LABEL, "_fold", hold,
        [draws[t]["c"] for t, _ in problems], [draws[t]["max_iter"] for t, _ in problems],
    )
    acc = logistic_batch.held_out_accuracy(data, FEATURE_COLUMNS, models.LABEL, "_fold", hold, weights)
    rows = []
    for t, d in enumerate(draws):
        scores = [acc[i] for i, (tt, _) in enumerate(problems) if tt == t and not math.isnan(acc[i])]
        rows.append((d["trial"], float(d["c"]), int(d["max_iter"]), float(sum(scores) / len(scores)) if scores else None))
    best = max(rows, key=lambda r: (-1.0 if r[3] is None else r[3], -r[0]))[0]
    return spark.createDataFrame(
        [(t, c, it, a, t == best) for t, c, it, a in rows],
        "trial int, c double, max_iter int, mean_cv_accuracy double, is_best boolean",
    )


def score_keys(registry: ModelRegistry, store: FeatureStore, keys: DataFrame, features: DataFrame | None = None,
               name: str = MODEL_NAME, version: int | None = None) -> DataFrame:
    """Score keys with a saved model: look up its features by key, predict, overwrite the predictions table and
    append the scored rows to the prediction log. Keys without a complete feature row get null scores.

    Features come from the store's table that was saved with the model, unless given."""
    model, meta = registry.load(name, version)
    cols = meta["features"]
    if features is None:
        features = store.read(meta["lookup_table"]).withColumnRenamed(meta["lookup_key"], "customer_id")
    keys = keys.select("customer_id").distinct()
    looked_up = keys.join(features.select("customer_id", *cols), "customer_id", "left")
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    scored = models.churn_probability(model, looked_up.where(complete)).select("customer_id", "prediction", "probability")
    missing = looked_up.where(~complete).select(
        "customer_id", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability")
    )
    result = scored.unionByName(missing).withColumn("model_version", F.lit(meta["version"]).cast("int"))
    store.create_table("churn_predictions", result.schema, ["customer_id"], "Latest batch churn predictions")
    store.overwrite("churn_predictions", result, sort_by=["customer_id"])
    written = store.read("churn_predictions")
    log = written.select(F.lit(name).alias("model_name"), "model_version", "customer_id", "prediction", "probability",
                         F.current_timestamp().alias("scored_at"))
    store.create_table("batch_prediction_log", log.schema, (), "Append-only log of batch-scored rows")
    store.append("batch_prediction_log", log)
    return written


def score_batch(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Score every customer by key with the newest churn model of the store.

    What the store lacks is made first: the customer feature table, and a trained model."""
    store = open_store(spark, "models", store_root)
    registry = ModelRegistry(store)
    if store.create_table(FEATURE_TABLE, FEATURE_SCHEMA, ["customer_id"], FEATURE_DESCRIPTION):
        store.overwrite(FEATURE_TABLE, feature_table(spark, base_dir, as_of), sort_by=["customer_id"])
    if registry.next_version(MODEL_NAME) == 1:
        train_and_register(registry, spark, base_dir, as_of, features=store.read(FEATURE_TABLE))
    return score_keys(registry, store, read_raw(spark, base_dir, "shoppers"))


"""Weekly releases of the churn model: a new model goes into production only if it does better on the newest labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.dates import as_date, day_start
from churnforge.operators import models
from churnforge.operators.features import FEATURE_COLUMNS, customer_features
from churnforge.plans.backtest import features_at_labels
from churnforge.plans.model_jobs import MODEL_NAME, score_keys
from churnforge.plans.refresh import weekly_dates
from churnforge.plans.store_jobs import open_store
from churnforge.session import run_dir
from churnforge.sources.purchases import distinct_rows
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore
from churnforge.store.models import ModelRegistry

RELEASES = "model_releases"
RESULT = ("release_date date, candidate_version int, n_train long, n_test long, candidate_roc_auc double, production_roc_auc double, promoted boolean, "
          "production_version int")
TEST_DAYS = 7


def dated_examples(labels: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct labels with the features known on their date; labels with a missing feature are left out."""
    rows = distinct_rows(labels)
    return rows.join(features_at_labels(rows, customers, purchases), ["customer_id", "label_date"]).dropna(subset=FEATURE_COLUMNS)


def release(store: FeatureStore, examples: DataFrame, release_date: str | dt.date) -> None:
    """Train a candidate on the labels up to a week before ``release_date``, compare it with the production model on the labels
    of that week, promote the better one and record the release. A recorded release is not repeated.

    Candidates are numbered by their releases: one whose release stopped before it was recorded leaves a saved model, but the
    next attempt trains it anew and takes the next number."""
    day, registry = as_date(release_date), ModelRegistry(store)
    store.create_table(RELEASES, store.spark.createDataFrame([], RESULT).schema, ["release_date"], "Weekly releases of the churn model")
    if not store.read(RELEASES).where(F.col("release_date") == F.lit(day)).isEmpty():
        return
    start = F.lit(day - dt.timedelta(TEST_DAYS))
    train = examples.where(F.col("label_date") < start)
    test = examples.where((F.col("label_date") >= start) & (F.col("label_date") < F.lit(day)))
    classes = {r[models.LABEL]: r["count"] for r in train.groupBy(models.LABEL).count().collect()}

    def quality(model) -> float | None:
        return models.evaluate(models.churn_probability(model, test)).first()["roc_auc"]

    current = registry.production_version(MODEL_NAME)
    current_auc = quality(registry.load(MODEL_NAME, current)[0]) if current else None
    version = auc = None
    if len(classes) == 2:
        candidate = models.fit_logistic(train)
        version, auc = registry.save(MODEL_NAME, candidate, FEATURE_COLUMNS, train.select(*FEATURE_COLUMNS).schema), quality(candidate)
    promoted = version is not None and (current is None or auc is not None and (current_auc is None or auc > current_auc))
    if promoted:
        registry.promote(MODEL_NAME, version)
    row = (day, version, sum(classes.values()), test.count(), auc, current_auc, promoted, version if promoted else current)
    registry.log_run(MODEL_NAME, version, {"release_date": day, "C": models.LogisticSettings().C, "class_weight": "balanced"},
                     {"n_train": row[2], "n_test": row[3], "candidate_roc_auc": auc, "production_roc_auc": current_auc}, {})
    store.append(RELEASES, store.spark.createDataFrame([row], RESULT))


def weekly_model_release(spark: SparkSession, base_dir: str, first: str = "2025-11-16", last: str = "2025-12-28", store_root: str | None = None) -> DataFrame:
    """Release the churn model every week from ``first`` to ``last``, score all customers after each release and report the releases."""
    store = open_store(spark, "releases", store_root)
    labels, customers, purchases = (read_raw(spark, base_dir, name) for name in ("churn_labels", "shoppers", "purchases"))
    folder, days = run_dir(spark, "release-examples"), weekly_dates(first, last)
    dated_examples(labels.where(F.col("label_date") < F.lit(days[-1])), customers, purchases).write.parquet(folder)
    for day in days:
        release(store, spark.read.parquet(folder), day)
        registry = ModelRegistry(store)
        version = registry.production_version(MODEL_NAME)
        if version:
            known = customer_features(customers, purchases.where(F.col("_change_timestamp") < day_start(day)), str(day))
            score_keys(registry, store, customers, known, version=version)
    return store.read(RELEASES).where(F.col("release_date").isin(days))

"""Backtest of the churn model: trained on past labels and tested on the week after, cutoff by cutoff.

Every label has the features that were known on its own date: purchases count in the version that had arrived by then. All
cutoffs are fitted together, with one pass over the labels for each step of the solver."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import count_if, money_mean, money_sum, ratio
from churnforge.operators import logistic_batch
from churnforge.operators.features import FEATURE_COLUMNS, features_from_aggregates
from churnforge.operators.models import LABEL, LogisticSettings
from churnforge.operators.monitoring import roc_auc_by_group
from churnforge.plans.refresh import weekly_dates
from churnforge.plans.store_jobs import open_store
from churnforge.session import run_dir
from churnforge.sources.purchases import distinct_rows
from churnforge.sources.raw import read_raw
from churnforge.store.models import ModelRegistry

MODEL_NAME = "churn_model_backtest"
RESULT = ("cutoff date, n_train long, n_test long, n_excluded long, test_churn_rate double, accuracy double, precision double, recall double, "
          "f1 double, roc_auc double")
_METRICS = ("test_churn_rate", "accuracy", "precision", "recall", "f1", "roc_auc")


def features_at_labels(labels: DataFrame, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Features for each customer_id and label_date, from the purchase versions that had arrived before that date (UTC).

    A version counts from its own arrival to that of the next one, found once for all dates. Purchases meet only the label
    dates of their customer, and are aggregated at once."""
    columns = ["_change_timestamp", "transaction_id", "customer_id", "amount", "transaction_date"]
    pairs = labels.select("customer_id", "label_date").distinct()
    order = [F.col("_change_timestamp").asc(), *[F.col(c).asc_nulls_first() for c in columns[2:]]]
    keyed = purchases.where("transaction_id IS NOT NULL").select(*columns).withColumn(
        "_next", F.lead("_change_timestamp").over(Window.partitionBy("transaction_id").orderBy(*order)))
    unkeyed = distinct_rows(purchases.where("transaction_id IS NULL")).select(*columns, F.lit(None).cast("timestamp").alias("_next"))
    midnight = F.timestamp_micros(F.unix_date("label_date").cast("long") * 86_400_000_000)
    known = keyed.union(unkeyed).join(pairs, "customer_id").where(
        (F.col("_change_timestamp") < midnight) & (F.col("_next").isNull() | (F.col("_next") >= midnight)))
    totals = known.groupBy("customer_id", "label_date").agg(
        F.count("transaction_id").alias("transaction_count"), money_sum("amount").alias("total_amount"), money_mean("amount").alias("avg_amount"),
        F.max("transaction_date").alias("last_transaction_date"))
    return features_from_aggregates(customers.join(pairs, "customer_id"), totals, F.col("label_date"), ("customer_id", "label_date"))


def backtest(labels: DataFrame, customers: DataFrame, purchases: DataFrame, cutoffs: Sequence[dt.date], folder: str) -> DataFrame:
    """One row per cutoff (a week apart, in order): sizes of both parts and the quality on the week from the cutoff on."""
    spark = labels.sparkSession
    # Period 0 is everything before the first cutoff, period k the week from the k-th cutoff on.
    since = F.datediff("label_date", F.lit(cutoffs[0]))
    period = F.when(since < 0, 0).otherwise(F.floor(since / 7) + 1).cast("int")
    dated = distinct_rows(labels).withColumn("period", period).where(F.col("period") <= len(cutoffs))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    dated.join(features_at_labels(dated, customers, purchases), ["customer_id", "label_date"], "left").withColumn(
        "complete", complete).write.parquet(folder)
    rows = spark.read.parquet(folder)
    good = rows.where("complete")
    sizes = {(r["period"], r["complete"], r[LABEL]): r["n"] for r in rows.groupBy("period", "complete", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}

    def count(wanted) -> int:
        return sum(n for key, n in sizes.items() if wanted(*key))

    both = [k for k in range(1, len(cutoffs) + 1) if all(count(lambda p, ok, y, k=k, label=label: ok and p < k and y == label) for label in (0, 1))]
    found = {}
    if both:
        settings = LogisticSettings()
        weights = logistic_batch.fit_many(good, FEATURE_COLUMNS, LABEL, "period", both, [settings.C] * len(both), [settings.max_iter] * len(both), earlier_only=True)
        models = spark.createDataFrame([(k, w.tolist()) for k, w in zip(both, weights, strict=True)], "period int, w array<double>")
        margin = F.col("w")[len(FEATURE_COLUMNS)]
        for i, c in enumerate(FEATURE_COLUMNS):
            margin = margin + F.col("w")[i] * F.col(c)
        scored = good.join(F.broadcast(models), "period").select("period", F.col(LABEL).alias("label"), (1 / (1 + F.exp(-margin))).alias("score"))  # one row per cutoff
        p, y = F.col("score") > 0.5, F.col("label") == 1
        totals = scored.groupBy("period").agg(F.count(F.lit(1)).alias("n"), count_if(p == y).alias("right"), count_if(p & y).alias("caught"),
                                              count_if(p).alias("chosen"), count_if(y).alias("churned"))
        zero = F.lit(0.0)
        quality = totals.select("period", ratio(F.col("right"), F.col("n")).alias("accuracy"), F.coalesce(ratio(F.col("caught"), F.col("chosen")), zero).alias("precision"),
                                F.coalesce(ratio(F.col("caught"), F.col("churned")), zero).alias("recall"),
                                F.coalesce(ratio(2 * F.col("caught"), F.col("chosen") + F.col("churned")), zero).alias("f1"))
        found = {r["period"]: r for r in quality.join(roc_auc_by_group(scored, ["period"]).select("period", "roc_auc"), "period").collect()}
    out = []
    for k, cutoff in enumerate(cutoffs, 1):
        n_test = count(lambda p, ok, y, k=k: ok and p == k)
        churned = count(lambda p, ok, y, k=k: ok and p == k and y == 1)
        metrics = [found[k][m] for m in _METRICS[1:]] if k in found else [None] * 5
        out.append((cutoff, count(lambda p, ok, y, k=k: ok and p < k), n_test, count(lambda p, ok, y, k=k: not ok and p <= k), churned / n_test if n_test else None, *metrics))
    return spark.createDataFrame(out, RESULT)


def churn_model_backtest(spark: SparkSession, base_dir: str, first: str = "2025-11-09", last: str = "2025-12-28", store_root: str | None = None) -> DataFrame:
    """Backtest the churn model at weekly cutoffs and record a run for each."""
    store, cutoffs = open_store(spark, "backtest", store_root), weekly_dates(first, last)
    labels, customers, purchases = (read_raw(spark, base_dir, name) for name in ("churn_labels", "shoppers", "purchases"))
    result = backtest(labels, customers, purchases, cutoffs, run_dir(spark, "backtest-labels"))
    registry = ModelRegistry(store)
    for row in result.collect():
        registry.log_run(MODEL_NAME, None, {"cutoff": row["cutoff"], "C": LogisticSettings().C, "class_weight": "balanced"}, {m: row[m] for m in ("n_train", "n_test", *_METRICS)}, {})
    return result

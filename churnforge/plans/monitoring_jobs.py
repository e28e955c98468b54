"""Monitoring jobs: served predictions, endpoints, job runs, feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.operators import drift, monitoring, operations
from churnforge.plans.refresh import RUN_LOG, RUN_LOG_SCHEMA
from churnforge.plans.store_jobs import open_store
from churnforge.session import shared_dir
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "prediction_log")


def model_performance_7d(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily served-prediction volume, confidence, positive rate and latency, last seven days."""
    return monitoring.model_performance(_log(spark, base_dir), as_of, 7)


def accuracy_trend(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily accuracy of served predictions against known outcomes, last 30 days."""
    return monitoring.accuracy_trend(_log(spark, base_dir), as_of, 30)


def hourly_latency(spark: SparkSession, base_dir: str, report_date: str = "2025-12-31") -> DataFrame:
    """Serving latency by UTC hour of one day."""
    return monitoring.hourly_latency(_log(spark, base_dir), report_date)


def prediction_metrics(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Served-prediction metrics of churn_model version 2 over the week up to ``as_of``."""
    return monitoring.prediction_metrics(_log(spark, base_dir), "churn_model", 2, as_of=as_of)


def prediction_drift(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Positive-rate drift of the latest day against the preceding week."""
    return monitoring.prediction_drift(_log(spark, base_dir), as_of)


def endpoint_health(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Traffic, latency, error rate and health per scoring endpoint."""
    return monitoring.endpoint_health(_log(spark, base_dir), read_raw(spark, base_dir, "endpoint_status"), as_of)


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of served predictions per model version."""
    return monitoring.classification_metrics(_log(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of served churn scores per model version."""
    return monitoring.roc_auc(_log(spark, base_dir))


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based latency percentiles per endpoint and day over the whole log."""
    return monitoring.approx_latency_percentiles(_log(spark, base_dir))


def approx_distinct_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily distinct customers and sessions of the web event log."""
    return monitoring.approx_distinct_visitors(read_raw(spark, base_dir, "web_events"))


def log_computation(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Record the feature-computation runs, failed ones too, in the store's computation metrics log and return the log.

    A run that the log holds already is brought up to date, so that the job can be repeated while runs go on."""
    store = open_store(spark, "runs", store_root)
    store.create_table(RUN_LOG, RUN_LOG_SCHEMA, ["run_id"], "One row per feature computation run")
    store.merge(RUN_LOG, _runs(spark, base_dir))
    return store.read(RUN_LOG)


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations.computation_log(read_raw(spark, base_dir, "job_runs"))


def computation_health(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily feature-computation runs, last 30 days, with best throughput."""
    return operations.computation_daily(_runs(spark, base_dir), as_of, 30, "max")


def computation_performance(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                            view_name: str = "feature_computation_performance") -> DataFrame:
    """Daily feature-computation runs, last seven days, with mean throughput, as a named view."""
    operations.computation_daily(_runs(spark, base_dir), as_of, 7, "avg").createOrReplaceTempView(view_name)
    return spark.table(view_name)


def job_success_rate(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs, successes, success rate and mean minutes per job and day, last week."""
    return operations.job_success_rate(read_raw(spark, base_dir, "job_runs"), as_of)


def compute_cost(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily compute units and cost per cluster, last 30 days."""
    return operations.compute_cost(read_raw(spark, base_dir, "job_runs"), as_of)


def sync_status(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest sync status and minutes since it, per published table."""
    runs = read_raw(spark, base_dir, "job_runs")
    return operations.sync_status(runs.where(F.col("job_name") == operations.PUBLISH_JOB), as_of)


def snapshot_lag(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest feature row time and its age in minutes."""
    return operations.snapshot_lag(read_raw(spark, base_dir, "feature_snapshots"), as_of)


def completeness_trend(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily completeness of computed feature rows, last 30 days."""
    return operations.completeness_trend(read_raw(spark, base_dir, "feature_snapshots"), as_of)


def _monitoring_store(spark: SparkSession) -> FeatureStore:
    store = FeatureStore(spark, f"{shared_dir(spark)}/monitoring", namespace="churn_monitoring")
    store.attach()  # tables of earlier sessions
    return store


def baseline_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every feature column, stored as the drift baseline and read back."""
    stats = drift.baseline_stats(read_raw(spark, base_dir, "feature_snapshots"))
    store = _monitoring_store(spark)
    store.create_table("feature_baseline", stats.schema, ["feature_name"], "Baseline statistics for drift checks")
    store.overwrite("feature_baseline", stats)
    return store.read("feature_baseline")


def ks_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS drift test per feature; the rows are appended to the feature drift log and returned."""
    check_ts = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    run = drift.ks_feature_drift(read_raw(spark, base_dir, "feature_snapshots"), check_ts=F.lit(check_ts))
    store = _monitoring_store(spark)
    store.create_table("feature_drift_log", run.schema, (), "Feature drift checks, one row per feature and check")
    store.append("feature_drift_log", run)
    return store.read("feature_drift_log").where(F.col("check_ts") == F.lit(check_ts))


def drifted_features_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features that one drift check, run and logged now, flags as drifted."""
    return drift.drifted_features_report(ks_feature_drift(spark, base_dir))

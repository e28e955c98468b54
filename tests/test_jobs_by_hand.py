"""Jobs held against hand-computed or repeatable results on small made-up inputs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.operators import quality
from churnforge.operators.alerts import evaluate_alerts
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.plans import model_jobs, monitoring_jobs, refresh, stream_jobs
from churnforge.plans.report_jobs import feature_table
from churnforge.sources.raw import RAW_SCHEMAS, read_raw
from churnforge.store import FeatureStore
from churnforge.streaming import log_monitoring

from .helpers import rows_of
from .test_lookup_and_models import made_up_examples


def test_features_are_ranked_by_size_of_their_coefficient(spark, monkeypatch):
    terms = [("age", -0.5), ("spend", 2.0), ("recency", 0.5), ("(intercept)", 9.0)]
    monkeypatch.setattr(model_jobs, "train_logistic", lambda *_: spark.createDataFrame(terms, "term string, coefficient double"))
    assert rows_of(model_jobs.feature_importance(spark, "")) == [("age", 0.5, 2), ("recency", 0.5, 3), ("spend", 2.0, 1)]


def test_tuning_finds_a_perfect_rule_whatever_the_layout(spark, monkeypatch):
    examples, _, _ = made_up_examples(spark, 120)
    for c in FEATURE_COLUMNS:  # only recency says anything, and it says all
        examples = examples.withColumn(c, F.when(F.col("customer_id") % 2 == 0, 5.0).otherwise(-5.0) if c == "days_since_last_transaction" else F.lit(0.0))
    examples = examples.withColumn("churn_label", (F.col("customer_id") % 2 == 0).cast("int"))
    found = []
    for rows in (examples, examples.repartition(5)):
        monkeypatch.setattr(model_jobs, "split_examples", lambda *_, rows=rows, **__: (rows, None, 0))
        found.append(rows_of(model_jobs.tune_logistic(spark, "", trials=3, folds=2)))
    assert found[0] == found[1]
    assert [(trial, accuracy, best) for trial, _, _, accuracy, best in found[0]] == [(1, 1.0, True), (2, 1.0, False), (3, 1.0, False)]
    assert all(0.0067 < c < 7.39 and steps in range(100, 1001, 100) for _, c, steps, _, _ in found[0])


def test_quality_report_of_four_customers(spark):
    columns = "customer_id long, age int, total_spend_30d double, days_since_last_transaction int"
    rows = [(1, 30, 10.0, 0), (2, None, -5.0, 10), (3, 150, None, 100), (4, 40, 20.0, None)]
    got = quality.quality_report(spark.createDataFrame(rows, columns), dt.datetime(2026, 1, 1)).first().asDict()
    expected = {"total_rows": 4, "null_age": 1, "null_spend": 1, "null_recency": 1, "min_age": 30, "max_age": 150, "min_spend": -5.0, "max_spend": 20.0,
                "min_recency": 0, "max_recency": 100, "invalid_age_count": 1, "negative_spend_count": 1, "oldest_activity_days": 100, "stale_count": 1}
    assert {k: got[k] for k in expected} == expected
    assert got["completeness_rate"] == pytest.approx(1 - 3 / 12) and got["avg_recency_days"] == pytest.approx(110 / 3)


def test_runs_are_logged_once_and_brought_up_to_date(spark, scratch):
    def runs(*rows):
        columns = {"run_id": None, "job_name": "feature_computation", "run_ts": dt.datetime(2026, 1, 1), "duration_seconds": 2.0, "rows_processed": 10}
        made = [{**columns, "run_id": run, "status": status, "job_name": job} for run, status, job in rows]
        data = [tuple(r.get(f.name) for f in RAW_SCHEMAS["job_runs"]) for r in made]
        folder = f"{scratch}/{uuid.uuid4().hex}"
        spark.createDataFrame(data, RAW_SCHEMAS["job_runs"]).write.parquet(f"{folder}/job_runs.parquet")
        return folder

    def logged(folder):
        return [(r[0], r[5], r[6]) for r in rows_of(monitoring_jobs.log_computation(spark, folder, f"{scratch}/store"))]

    assert logged(runs(("a", "running", "feature_computation"), ("x", "SUCCESS", "publish"))) == [("a", 5.0, "running")]
    assert logged(runs(("a", "failed", "feature_computation"), ("b", "success", "feature_computation"))) == [("a", 5.0, "failed"), ("b", 5.0, "success")]


def test_incremental_refresh_logs_failed_runs_too(spark, scratch, data_root):
    store = FeatureStore(spark, scratch, f"j_{uuid.uuid4().hex[:8]}")
    customers, purchases = (read_raw(spark, f"{data_root}/sf0.001", name) for name in ("shoppers", "purchases"))
    with pytest.raises(Exception):
        refresh.incremental_feature_refresh(store, customers.drop("age"), purchases)
    refresh.incremental_feature_refresh(store, customers, purchases)
    customers_with_purchases = purchases.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    runs = store.read(refresh.RUN_LOG).orderBy("run_timestamp").collect()
    assert [(r.status, r.num_customers_processed) for r in runs] == [("failed", 0), ("success", customers_with_purchases)]


def test_a_replayed_log_batch_is_recorded_once(spark, scratch, data_root):
    base = f"{data_root}/sf0.001"
    log, status = read_raw(spark, base, "prediction_log"), read_raw(spark, base, "endpoint_status")
    features = feature_table(spark, base).cache()
    store = FeatureStore(spark, scratch, f"j_{uuid.uuid4().hex[:8]}")
    log_monitoring.ensure_tables(store)
    for batch_id, odd in ((0, 0), (1, 1), (1, 1)):  # the second batch arrives twice, as after a restart
        log_monitoring.monitor_batch(store, log.where(F.col("request_id") % 2 == odd), batch_id, features, status)
    alerts, errors = evaluate_alerts(spark, features, log, status)
    assert not errors and rows_of(log_monitoring.last_batch_alerts(store)) == rows_of(alerts)
    assert store.read(log_monitoring.MONITORED_LOG).count() == log.count()
    recorded = store.read(log_monitoring.ALERT_HISTORY).where("batch_id = 1")
    assert sorted(r.severity for r in recorded.collect()) == sorted(r.severity for r in alerts.collect())


def test_alert_history_tells_what_was_raised(spark, data_root):
    base = f"{data_root}/sf0.001"
    raised = {r.rule: r.severity for r in stream_jobs.monitoring_checks(spark, base).collect()}
    history = stream_jobs.alert_history(spark, base).collect()
    assert raised and {r.message.split("]")[0][1:]: r.severity for r in history} == raised
    assert [r.alert_ts for r in history] == sorted((r.alert_ts for r in history), reverse=True)

"""Monitors on empty inputs and at their thresholds (made-up request-log rows)."""

import datetime as dt

from churnforge.operators import monitoring, quality
from churnforge.operators.alerts import evaluate_alerts
from churnforge.plans.refresh import FEATURE_SCHEMA
from churnforge.sources.raw import RAW_SCHEMAS

TS = dt.datetime


def log(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["prediction_log"])


def req(i, endpoint, ts, prediction, latency, error=False, model="churn_model", version=2, label=None, conf=0.7):
    return (i, endpoint, model, version, i, ts, None if error else prediction, None if error else conf, latency, error, label)


def test_empty_inputs_give_counts_of_zero_and_null_rates(spark):
    empty = log(spark, [])
    m = monitoring.prediction_metrics(empty).first()
    assert m.total_predictions == 0 and m.avg_confidence is None and m.positive_rate is None and m.p95_latency_ms is None
    d = monitoring.prediction_drift(empty).first()
    assert d.baseline_positive_rate is None and d.drift_percentage is None and d.drift_detected is None
    features = spark.createDataFrame([], FEATURE_SCHEMA)
    f = quality.feature_freshness(features).first()
    assert f.total_count == 0 and f.stale_fraction is None and f.p95_recency_days is None
    c = quality.feature_completeness(features).first()
    assert c.total_rows == 0 and c.completeness_rate is None
    assert [r.violating_rows for r in quality.validation_report(features).collect()] == [0, 0, 0]


def test_drift_windows_share_a_day_and_zero_baseline(spark):
    as_of = "2026-01-01"
    rows = [req(1, "e", TS(2025, 12, 31, 12), 0, 10.0), req(2, "e", TS(2026, 1, 1, 1), 1, 10.0),
            req(3, "e", TS(2025, 12, 25), 0, 10.0), req(4, "e", TS(2025, 12, 24), 1, 10.0, error=True)]
    d = monitoring.prediction_drift(log(spark, rows), as_of).first()
    # baseline dates 12-24..12-31 hold requests 1, 3, 4 (a failed request counts as 0); current 12-31..01-01 holds 1, 2
    assert d.baseline_positive_rate == 0.0 and d.current_positive_rate == 0.5
    assert d.drift_percentage == 0.0 and d.drift_detected is False


def test_endpoint_health_rules(spark):
    as_of = "2026-01-01"
    day = TS(2025, 12, 31, 10)
    rows = [req(i, "fast", day, 1, 100.0) for i in range(40)]
    rows += [req(100 + i, "slow", day, 1, 100.0 if i < 30 else 900.0) for i in range(40)]
    rows += [req(200 + i, "errors", day, 1, 100.0, error=i < 2) for i in range(40)]  # 5% errors is not below 5%
    rows += [req(300, "old", TS(2025, 12, 30, 23, 59), 1, 100.0)]  # outside the 24 hours
    status = spark.createDataFrame([(e, "READY", TS(2025, 12, 31)) for e in ("fast", "slow", "errors", "idle")] +
                                   [("old", "NOT_READY", TS(2025, 12, 31))], RAW_SCHEMAS["endpoint_status"])
    h = {r.endpoint: r for r in monitoring.endpoint_health(log(spark, rows), status, as_of).collect()}
    assert h["fast"].healthy is True and h["fast"].requests == 40
    assert h["slow"].healthy is False and h["slow"].p95_latency_ms > 500
    assert h["errors"].error_rate == 0.05 and h["errors"].healthy is False
    assert h["idle"].requests == 0 and h["idle"].error_rate is None and h["idle"].healthy is False
    assert h["old"].requests == 0 and h["old"].healthy is False


def test_alert_rules_fire_only_past_thresholds(spark):
    features = spark.createDataFrame([(i, 30, 100, 1, 10.0, 10.0, 61 if i < 3 else 5, 0, 0) for i in range(10)], FEATURE_SCHEMA)
    status = spark.createDataFrame([("churn-scoring-prod", "READY", TS(2025, 12, 31))], RAW_SCHEMAS["endpoint_status"])
    rows = [req(i, "churn-scoring-prod", TS(2025, 12, 31, 5), 0, 100.0) for i in range(30)]
    alerts, errors = evaluate_alerts(spark, features, log(spark, rows), status)
    fired = {r.rule: r for r in alerts.collect()}
    assert errors == []
    assert set(fired) == {"staleness_high"}  # 3 of 10 customers idle for more than 60 days
    assert fired["staleness_high"].metric_value == 0.3 and fired["staleness_high"].threshold == 0.2
    missing = spark.createDataFrame([], RAW_SCHEMAS["endpoint_status"])
    alerts, _ = evaluate_alerts(spark, features, log(spark, rows), missing)
    assert "endpoint_unhealthy" in {r.rule for r in alerts.collect()}
    broken = features.drop("age")  # a check that cannot run is reported, the others still run
    alerts, errors = evaluate_alerts(spark, broken, log(spark, rows), status)
    assert [e[0] for e in errors] == ["completeness_low"]
    assert "staleness_high" in {r.rule for r in alerts.collect()}


def test_mean_drift_edges(spark):
    features = spark.createDataFrame([(1, 30, 1, 1, None, 0.0, 1, 0, 0)], FEATURE_SCHEMA)
    r = quality.mean_drift(features, baseline_mean=2500.0).first()
    assert r.current_mean is None and r.relative_change is None and r.drift_detected is None
    r = quality.mean_drift(features.fillna({"total_spend_30d": 5.0}), baseline_mean=0.0).first()
    assert r.relative_change is None


def test_drifted_features_report_ranking(spark):
    from pyspark.sql import functions as F

    from churnforge.operators.drift import drifted_features_report

    now = TS(2026, 1, 10)
    rows = [(TS(2026, 1, 9), "b", 1.0, 2.0, 1.0, 0.3, 0.01, True),
            (TS(2026, 1, 9), "a", 1.0, 2.0, 1.0, 0.3, 0.01, True),
            (TS(2026, 1, 8), "c", 0.0, 2.0, None, 0.4, 0.001, True),
            (TS(2026, 1, 8), "d", 1.0, 5.0, 4.0, 0.5, 0.001, True),
            (TS(2026, 1, 9), "e", 1.0, 1.0, 0.0, 0.01, 0.9, False),
            (TS(2025, 12, 1), "f", 1.0, 9.0, 8.0, 0.9, 0.0, True)]
    log_df = spark.createDataFrame(rows, "check_ts timestamp, feature_name string, baseline_mean double, current_mean double, "
                                         "drift_percentage double, ks_statistic double, p_value double, drift_detected boolean")
    got = [(r.rank, r.feature_name) for r in drifted_features_report(log_df, F.lit(now)).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b"), (4, "c")]

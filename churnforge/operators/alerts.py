"""Alert rules over the quality, serving and endpoint monitors.

Each check is its own small aggregate, evaluated separately so one failing check (a missing table, a bad
input) is recorded as an error while the others still run. Fired rules become rows; the history table keeps
time, channel, severity, message and recipients.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge import DEFAULT_AS_OF
from churnforge.operators import monitoring, quality


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    threshold: float
    message: str


# The five alert rules, their severities and thresholds.
RULES = {
    "completeness_low": Rule("completeness_low", "warning", 0.95, "Feature completeness {v:.4f} is below {t}"),
    "staleness_high": Rule("staleness_high", "warning", 0.20, "Stale customer share {v:.4f} is above {t}"),
    "latency_high": Rule("latency_high", "warning", 500.0, "p95 serving latency {v:.1f} ms is above {t} ms"),
    "prediction_drift": Rule("prediction_drift", "critical", 0.15, "Positive-rate drift {v:.4f} is above {t}"),
    "endpoint_unhealthy": Rule("endpoint_unhealthy", "critical", 0.0, "Scoring endpoint is unhealthy"),
}
ALERT_SCHEMA = "rule string, severity string, metric_value double, threshold double"
HISTORY_SCHEMA = "alert_ts timestamp, channel string, severity string, message string, recipients string, batch_id bigint"
HISTORY_STRUCT = T.StructType([
    T.StructField("alert_ts", T.TimestampType()), T.StructField("channel", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("recipients", T.StringType()), T.StructField("batch_id", T.LongType()),
])
# Delivery channel and recipient group per severity.
CHANNELS = {"warning": ("email", "ml-team"), "critical": ("chat", "on-call"), "error": ("email", "ml-team")}


Source = DataFrame | Callable[[], DataFrame]


def _loader(source: Source, keep: bool = False) -> Callable[[], DataFrame]:
    """Load an input when a check first asks for it, so a missing table fails only the checks that need it."""
    @cache
    def load() -> DataFrame:
        df = source() if callable(source) else source
        return df.persist() if keep else df

    return load


def _checks(features: Callable[[], DataFrame], log: Callable[[], DataFrame], status: Callable[[], DataFrame], as_of: str, model_name: str, model_version: int,
            endpoint: str) -> dict[str, Callable[[], tuple[float | None, bool]]]:
    """Per rule: a function returning (metric value, fired)."""

    def completeness():
        v = quality.feature_completeness(features()).first()["completeness_rate"]
        return v, v is not None and v < RULES["completeness_low"].threshold

    def staleness():
        v = quality.freshness_summary(features()).first()["stale_fraction"]
        return v, v is not None and v > RULES["staleness_high"].threshold

    def latency():
        v = monitoring.prediction_metrics(log(), model_name, model_version, as_of=as_of).first()["p95_latency_ms"]
        return v, v is not None and v > RULES["latency_high"].threshold

    def drift():
        row = monitoring.prediction_drift(log(), as_of).first()
        return row["drift_percentage"], bool(row["drift_detected"]) if row["drift_detected"] is not None else False

    def endpoint_state():
        rows = monitoring.endpoint_health(log(), status(), as_of).where(F.col("endpoint") == endpoint).collect()
        healthy = bool(rows[0]["healthy"]) if rows else False
        return 0.0, not healthy

    return {"completeness_low": completeness, "staleness_high": staleness, "latency_high": latency,
            "prediction_drift": drift, "endpoint_unhealthy": endpoint_state}


def evaluate_alerts(spark: SparkSession, features: Source, log: Source, status: Source,
                    as_of: str = DEFAULT_AS_OF, model_name: str = "churn_model", model_version: int = 2,
                    endpoint: str = "churn-scoring-prod") -> tuple[DataFrame, list[tuple[str, str]]]:
    """(fired alerts, failed checks as (rule, error)). A rule whose metric is null fires nothing.

    Inputs are DataFrames or functions that load them."""
    fired, errors = [], []
    table = _loader(features, keep=True)
    for name, check in _checks(table, _loader(log), _loader(status), as_of, model_name, model_version, endpoint).items():
        try:
            value, hit = check()
        except Exception as exc:
            errors.append((name, f"{type(exc).__name__}: {exc}"))
            continue
        if hit and value is not None:
            rule = RULES[name]
            fired.append((name, rule.severity, float(value), float(rule.threshold)))
    if table.cache_info().currsize:
        table().unpersist()
    return spark.createDataFrame(fired, ALERT_SCHEMA), errors


def history_rows(spark: SparkSession, alerts: DataFrame, errors: list[tuple[str, str]], batch_id: int = -1) -> DataFrame:
    """Alert-history rows: time, channel, severity, message and recipients for each alert and failed check."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for a in alerts.collect():
        rule = RULES[a["rule"]]
        channel, recipients = CHANNELS[a["severity"]]
        rows.append((now, channel, a["severity"], f"[{a['rule']}] " + rule.message.format(v=a["metric_value"], t=rule.threshold),
                     recipients, batch_id))
    for name, err in errors:
        channel, recipients = CHANNELS["error"]
        rows.append((now, channel, "error", f"[{name}] check failed: {err}", recipients, batch_id))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _sub(sql: str) -> str:
    return "(" + sql.strip() + ")"


MONITORING_CHECKS_SQL = f"""
SELECT * FROM (
    SELECT 'completeness_low' AS rule, 'warning' AS severity, completeness_rate AS metric_value, 0.95::DOUBLE AS threshold
    FROM {_sub(quality.FEATURE_COMPLETENESS_SQL)} WHERE completeness_rate < 0.95
    UNION ALL
    SELECT 'staleness_high', 'warning', stale_fraction, 0.20::DOUBLE FROM {_sub(quality.FRESHNESS_VIEW_SQL)} WHERE stale_fraction > 0.20
    UNION ALL
    SELECT 'latency_high', 'warning', p95_latency_ms, 500.0 FROM {_sub(monitoring.PREDICTION_METRICS_SQL)} WHERE p95_latency_ms > 500
    UNION ALL
    SELECT 'prediction_drift', 'critical', drift_percentage, 0.15::DOUBLE FROM {_sub(monitoring.PREDICTION_DRIFT_SQL)} WHERE drift_detected
    UNION ALL
    SELECT 'endpoint_unhealthy', 'critical', 0.0::DOUBLE, 0.0::DOUBLE
    WHERE NOT coalesce((SELECT bool_and(healthy) FROM {_sub(monitoring.ENDPOINT_HEALTH_SQL)} WHERE endpoint = 'churn-scoring-prod'), FALSE)
)
"""

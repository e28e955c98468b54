"""Monitors of the churn-scoring service built on its request log.

Every monitor filters on the raw ``request_ts`` column (so the predicate reaches the Parquet scan), groups by
UTC date or hour derived from epoch microseconds, and aggregates with partial aggregation. Percentiles are
exact where a report needs them and sketch-based where the report promises only approximate values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import as_date, day_start, utc_date, utc_hour
from churnforge.functions.numeric import count_if, ratio
from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.running import running_sums_before
from churnforge.functions.subquery import attach_row

# Serving thresholds: latency p95 (ms), error rate and relative change of the positive rate.
LATENCY_P95_LIMIT_MS = 500
ERROR_RATE_LIMIT = 0.05
PREDICTION_DRIFT_LIMIT = 0.15
MINUTES_PER_DAY = 1440


def _positive_rate() -> Column:
    return ratio(count_if(F.col("prediction") == 1), F.count(F.lit(1)))


def model_performance(log: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per UTC date from ``as_of - days`` on (no upper bound): volume, confidence, positive rate, latency."""
    recent = log.where(F.col("request_ts") >= day_start(as_of, -days))
    return recent.groupBy(utc_date("request_ts").alias("prediction_date")).agg(
        F.count(F.lit(1)).alias("num_predictions"),
        F.avg("prediction_confidence").alias("avg_confidence"),
        _positive_rate().alias("positive_rate"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    ).orderBy(F.col("prediction_date").desc())


def accuracy_trend(log: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per UTC date: accuracy against known outcomes (a null on either side counts as wrong)."""
    recent = log.where(F.col("request_ts") >= day_start(as_of, -days))
    return recent.groupBy(utc_date("request_ts").alias("prediction_date")).agg(
        F.count(F.lit(1)).alias("num_predictions"),
        ratio(count_if(F.col("prediction") == F.col("actual_label")), F.count(F.lit(1))).alias("accuracy"),
        F.avg("prediction_confidence").alias("avg_confidence"),
        _positive_rate().alias("positive_rate"),
    ).orderBy(F.col("prediction_date").desc())


def hourly_latency(log: DataFrame, report_date: str = "2025-12-31") -> DataFrame:
    """Latency by UTC hour of one day: mean, exact p95 and p99, maximum."""
    day = log.where((F.col("request_ts") >= day_start(report_date)) & (F.col("request_ts") < day_start(report_date, 1)))
    day = day.select(utc_hour("request_ts").alias("hour"), "latency_ms")
    base = day.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    pct = exact_percentiles(day, ["hour"], "latency_ms", [0.95, 0.99], ["p95_latency_ms", "p99_latency_ms"])
    return base.join(pct, "hour", "left").select(
        "hour", "requests", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "max_latency_ms"
    ).orderBy("hour")


def prediction_metrics(log: DataFrame, model_name: str = "churn_model", model_version: int = 2,
                       start_date: str | None = None, end_date: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row for one model version over inclusive UTC dates (default ``as_of - 7`` to ``as_of``)."""
    start = start_date or (as_date(as_of) - dt.timedelta(days=7))
    end = end_date or as_date(as_of)
    rows = log.where(
        (F.col("model_name") == model_name) & (F.col("model_version") == model_version)
        & (F.col("request_ts") >= day_start(start)) & (F.col("request_ts") < day_start(end, 1))
    )
    base = rows.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.avg("prediction_confidence").alias("avg_confidence"),
        _positive_rate().alias("positive_rate"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    pct = exact_percentiles(rows, [], "latency_ms", [0.95, 0.99], ["p95_latency_ms", "p99_latency_ms"])
    return attach_row(base, pct)


def prediction_drift(log: DataFrame, as_of: str = DEFAULT_AS_OF, baseline_days: int = 7, current_days: int = 1,
                     model_name: str | None = None, model_version: int | None = None) -> DataFrame:
    """Positive rate of the current window against the baseline window, one scan with two conditional means.

    Windows are inclusive UTC date ranges ``[as_of - b - c, as_of - c]`` and ``[as_of - c, as_of]``.
    """
    rows = log
    if model_name is not None:
        rows = rows.where(F.col("model_name") == model_name)
    if model_version is not None:
        rows = rows.where(F.col("model_version") == model_version)
    b_lo, b_hi = -(baseline_days + current_days), -current_days
    c_lo, c_hi = -current_days, 0
    rows = rows.where((F.col("request_ts") >= day_start(as_of, b_lo)) & (F.col("request_ts") < day_start(as_of, c_hi + 1)))
    ts = F.col("request_ts")
    in_b = (ts >= day_start(as_of, b_lo)) & (ts < day_start(as_of, b_hi + 1))
    in_c = (ts >= day_start(as_of, c_lo)) & (ts < day_start(as_of, c_hi + 1))
    pos = F.when(F.col("prediction") == 1, 1.0).otherwise(0.0)
    rates = rows.agg(
        F.avg(F.when(in_b, pos)).alias("baseline_positive_rate"),
        F.avg(F.when(in_c, pos)).alias("current_positive_rate"),
    )
    b, c = F.col("baseline_positive_rate"), F.col("current_positive_rate")
    drift = F.when(b == 0, F.lit(0.0)).otherwise(F.abs(c - b) / b)
    return rates.select(
        "baseline_positive_rate", "current_positive_rate", drift.alias("drift_percentage"),
        (drift > PREDICTION_DRIFT_LIMIT).alias("drift_detected"),
    )


def endpoint_health(log: DataFrame, status: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Traffic, latency, error rate and a healthy flag per endpoint over the 24 hours before ``as_of``."""
    window = log.where((F.col("request_ts") >= day_start(as_of, -1)) & (F.col("request_ts") < day_start(as_of)))
    traffic = window.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        count_if(F.col("is_error")).alias("_errors"),
    )
    pct = exact_percentiles(window, ["endpoint"], "latency_ms", [0.95], ["p95_latency_ms"])
    states = status.select("endpoint", "state")
    joined = traffic.join(pct, "endpoint", "left").join(states, "endpoint", "full")
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    error_rate = ratio(F.col("_errors"), F.col("requests"))
    healthy = (F.col("state") == "READY") & (error_rate < ERROR_RATE_LIMIT) & (F.col("p95_latency_ms") < LATENCY_P95_LIMIT_MS)
    return joined.select(
        "endpoint",
        requests.alias("requests"),
        (requests / F.lit(float(MINUTES_PER_DAY))).alias("requests_per_minute"),
        "avg_latency_ms",
        "p95_latency_ms",
        error_rate.alias("error_rate"),
        "state",
        F.coalesce(healthy, F.lit(False)).alias("healthy"),
    )


def classification_metrics(log: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 (class 1) per model version, from one aggregate."""
    known = log.where(F.col("prediction").isNotNull() & F.col("actual_label").isNotNull())
    p, y = F.col("prediction"), F.col("actual_label")
    agg = known.groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(p == y).alias("_hit"),
        count_if((p == 1) & (y == 1)).alias("_tp"),
        count_if(p == 1).alias("_pp"),
        count_if(y == 1).alias("_ap"),
    )
    zero = F.lit(0.0)
    precision = F.coalesce(ratio(F.col("_tp"), F.col("_pp")), zero)
    recall = F.coalesce(ratio(F.col("_tp"), F.col("_ap")), zero)
    return agg.select(
        "model_name", "model_version", "rows",
        F.coalesce(ratio(F.col("_hit"), F.col("rows")), zero).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(F.try_divide(2 * precision * recall, precision + recall), zero).alias("f1"),
    )


def roc_auc_by_group(scored: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties counting half.

    Rows are first counted per distinct score (partial aggregation), then negatives below each score come
    from bucketed running sums, so no pair is ever materialised.
    """
    per_score = scored.groupBy(*keys, score).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) == 0).alias("neg")
    )
    ranked = running_sums_before(per_score, keys, score, ["neg"])
    agg = ranked.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    return agg.select(
        *keys, F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
    )


def roc_auc(log: DataFrame) -> DataFrame:
    """Exact AUC of served churn scores per model version; the churn score is the confidence of class 1."""
    known = log.where(
        F.col("prediction").isNotNull() & F.col("prediction_confidence").isNotNull() & F.col("actual_label").isNotNull()
    )
    scored = known.select(
        "model_name", "model_version",
        F.when(F.col("prediction") == 1, F.col("prediction_confidence"))
        .otherwise(F.lit(1.0) - F.col("prediction_confidence")).alias("score"),
        F.col("actual_label").alias("label"),
    )
    return roc_auc_by_group(scored, ["model_name", "model_version"])


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50, p95 and p99 per endpoint and UTC date (relative rank error about 1 / accuracy)."""
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("endpoint", utc_date("request_ts").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"), pct.alias("_p")
    ).select(
        "endpoint", "request_date", "requests",
        F.col("_p")[0].alias("p50_latency_ms"), F.col("_p")[1].alias("p95_latency_ms"), F.col("_p")[2].alias("p99_latency_ms"),
    )


def approx_distinct_visitors(events: DataFrame, precision: int = 14) -> DataFrame:
    """Per UTC date: exact event count and HyperLogLog estimates of distinct customers and sessions, in one pass.

    A sketch of 2^``precision`` registers errs by about 1 %. It keeps few values one by one, so small days are exact."""
    def distinct(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0)).cast("long")

    return events.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), distinct("customer_id").alias("approx_customers"), distinct("session_id").alias("approx_sessions"))


# ---- SQL of the same monitors, for DuckDB -----------------------------------------------------------------

_DAY = "CAST(timezone('UTC', request_ts) AS DATE)"

MODEL_PERFORMANCE_7D_SQL = f"""
SELECT {_DAY} AS prediction_date, count(*) AS num_predictions, avg(prediction_confidence) AS avg_confidence,
       (count(*) FILTER (WHERE prediction = 1))::DOUBLE / count(*) AS positive_rate, avg(latency_ms) AS avg_latency_ms
FROM prediction_log WHERE request_ts >= TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

ACCURACY_TREND_SQL = f"""
SELECT {_DAY} AS prediction_date, count(*) AS num_predictions,
       (count(*) FILTER (WHERE prediction = actual_label))::DOUBLE / count(*) AS accuracy,
       avg(prediction_confidence) AS avg_confidence,
       (count(*) FILTER (WHERE prediction = 1))::DOUBLE / count(*) AS positive_rate
FROM prediction_log WHERE request_ts >= TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

HOURLY_LATENCY_SQL = f"""
SELECT CAST(hour(timezone('UTC', request_ts)) AS INTEGER) AS hour, count(*) AS requests, avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM prediction_log WHERE {_DAY} = DATE '2025-12-31' GROUP BY 1 ORDER BY 1
"""

PREDICTION_METRICS_SQL = f"""
SELECT count(*) AS total_predictions, avg(prediction_confidence) AS avg_confidence,
       (count(*) FILTER (WHERE prediction = 1))::DOUBLE / nullif(count(*), 0) AS positive_rate,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM prediction_log
WHERE model_name = 'churn_model' AND model_version = 2
  AND {_DAY} BETWEEN DATE '{DEFAULT_AS_OF}' - INTERVAL 7 DAY AND DATE '{DEFAULT_AS_OF}'
"""

PREDICTION_DRIFT_SQL = f"""
WITH r AS (
  SELECT avg(CASE WHEN {_DAY} BETWEEN DATE '{DEFAULT_AS_OF}' - INTERVAL 8 DAY AND DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY
                  THEN CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END END)::DOUBLE AS b,
         avg(CASE WHEN {_DAY} BETWEEN DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY AND DATE '{DEFAULT_AS_OF}'
                  THEN CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END END)::DOUBLE AS c
  FROM prediction_log)
SELECT b AS baseline_positive_rate, c AS current_positive_rate,
       CASE WHEN b = 0 THEN 0.0 ELSE abs(c - b) / b END AS drift_percentage,
       CASE WHEN b = 0 THEN 0.0 ELSE abs(c - b) / b END > 0.15 AS drift_detected
FROM r
"""

ENDPOINT_HEALTH_SQL = f"""
WITH w AS (SELECT * FROM prediction_log
           WHERE request_ts >= TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00' - INTERVAL 1 DAY
             AND request_ts < TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00'),
t AS (SELECT endpoint, count(*) AS requests, avg(latency_ms) AS avg_latency_ms,
             quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
             (count(*) FILTER (WHERE is_error))::DOUBLE / count(*) AS error_rate FROM w GROUP BY endpoint)
SELECT coalesce(t.endpoint, s.endpoint) AS endpoint, CAST(coalesce(t.requests, 0) AS BIGINT) AS requests,
       coalesce(t.requests, 0) / 1440.0 AS requests_per_minute, t.avg_latency_ms, t.p95_latency_ms, t.error_rate,
       s.state, coalesce(s.state = 'READY' AND t.error_rate < 0.05 AND t.p95_latency_ms < 500, FALSE) AS healthy
FROM t FULL OUTER JOIN endpoint_status s ON t.endpoint = s.endpoint
"""

CLASSIFICATION_METRICS_SQL = """
WITH k AS (SELECT * FROM prediction_log WHERE prediction IS NOT NULL AND actual_label IS NOT NULL),
a AS (SELECT model_name, model_version, count(*) AS rows,
             count(*) FILTER (WHERE prediction = actual_label) AS hit,
             count(*) FILTER (WHERE prediction = 1 AND actual_label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1) AS pp, count(*) FILTER (WHERE actual_label = 1) AS ap
      FROM k GROUP BY ALL),
m AS (SELECT *, coalesce(tp::DOUBLE / nullif(pp, 0), 0.0) AS pr, coalesce(tp::DOUBLE / nullif(ap, 0), 0.0) AS rc FROM a)
SELECT model_name, model_version, rows, coalesce(hit::DOUBLE / nullif(rows, 0), 0.0) AS accuracy, pr AS precision,
       rc AS recall, coalesce(2 * pr * rc / nullif(pr + rc, 0), 0.0) AS f1
FROM m
"""

ROC_AUC_SQL = """
WITH s AS (SELECT model_name, model_version,
                  CASE WHEN prediction = 1 THEN prediction_confidence ELSE 1.0 - prediction_confidence END AS score,
                  actual_label AS label
           FROM prediction_log
           WHERE prediction IS NOT NULL AND prediction_confidence IS NOT NULL AND actual_label IS NOT NULL),
c AS (SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, model_version ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM c)
SELECT model_name, model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_before + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM r GROUP BY ALL
"""

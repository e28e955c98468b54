"""Operational monitors over the job-run log and the feature-row feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import day_start, utc_date, whole_minutes_between
from churnforge.functions.numeric import count_if, ratio
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.sources.purchases import distinct_rows

FEATURE_JOB = "feature_computation"
PUBLISH_JOB = "publish_online"


def computation_log(job_runs: DataFrame, job_name: str = FEATURE_JOB) -> DataFrame:
    """Feature-computation runs as rows of the computation metrics log, with throughput."""
    runs = job_runs.where(F.col("job_name") == job_name)
    return runs.select(
        "run_id",
        F.col("run_ts").alias("run_timestamp"),
        F.col("rows_processed").alias("num_customers_processed"),
        F.coalesce("features_computed", F.lit(0)).cast("long").alias("num_features_computed"),
        "duration_seconds",
        F.when(F.col("duration_seconds") == 0, F.lit(0.0))
        .otherwise(F.col("rows_processed") / F.col("duration_seconds")).alias("rows_per_second"),
        "status",
        "error_message",
    )


def computation_daily(metrics: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30, throughput: str = "max") -> DataFrame:
    """Per UTC date from ``as_of - days`` on: runs, mean duration, failed runs and best or mean throughput."""
    recent = metrics.where(F.col("run_timestamp") >= day_start(as_of, -days))
    tp = F.max("rows_per_second").alias("max_throughput") if throughput == "max" else F.avg("rows_per_second").alias(
        "avg_throughput"
    )
    return recent.groupBy(utc_date("run_timestamp").alias("run_date")).agg(
        F.count(F.lit(1)).alias("num_runs"),
        F.avg("duration_seconds").alias("avg_duration_sec"),
        count_if(F.col("status") == "failed").alias("failed_runs"),
        tp,
    ).orderBy(F.col("run_date").desc())


def job_success_rate(job_runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    recent = job_runs.where(F.col("run_ts") >= day_start(as_of, -days))
    ok = F.upper(F.col("status")) == "SUCCESS"
    return recent.groupBy(utc_date("run_ts").alias("run_date"), "job_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        count_if(ok).alias("successful_runs"),
        F.avg("duration_seconds").alias("_avg_sec"),
    ).select(
        "run_date", "job_name", "total_runs", "successful_runs",
        ratio(F.col("successful_runs"), F.col("total_runs")).alias("success_rate"),
        (F.col("_avg_sec") / 60).alias("avg_duration_minutes"),
    ).orderBy(F.col("run_date").desc(), F.col("job_name").asc())


def compute_cost(job_runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    recent = job_runs.where(F.col("run_ts") >= day_start(as_of, -days))
    return recent.groupBy(utc_date("run_ts").alias("usage_date"), "cluster_name").agg(
        F.sum("units_consumed").alias("total_units"),
        F.sum(F.col("units_consumed") * F.col("unit_cost")).alias("total_cost"),
        F.avg("cluster_uptime_hours").alias("avg_uptime_hours"),
    ).orderBy(F.col("usage_date").desc(), F.col("total_cost").desc())


def sync_status(sync_log: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per published table: status and time of its latest sync, and whole minutes since then.

    ``max`` of a (time, id, status) struct is a mergeable aggregate: each task keeps one row per table before
    the shuffle, so a table with many syncs is no hot key.
    """
    latest = sync_log.groupBy(F.col("target_table").alias("table_name")).agg(
        F.max(F.struct("run_ts", "run_id", "status")).alias("_last")
    )
    return latest.select(
        "table_name",
        F.col("_last.status").alias("sync_status"),
        F.col("_last.run_ts").alias("last_sync_time"),
        whole_minutes_between(F.col("_last.run_ts"), day_start(as_of)).alias("minutes_since_sync"),
    )


def snapshot_lag(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return snapshots.agg(F.max("feature_ts").alias("newest_feature_ts")).select(
        "newest_feature_ts", whole_minutes_between("newest_feature_ts", day_start(as_of)).alias("lag_minutes")
    )


def completeness_trend(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    rows = distinct_rows(snapshots).where(F.col("feature_ts") >= day_start(as_of, -days))
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in FEATURE_COLUMNS)
    n = F.count(F.lit(1))
    return rows.groupBy(utc_date("feature_ts").alias("check_date")).agg(
        n.alias("rows"),
        ratio(count_if(F.col("age").isNull()), n).alias("null_age_rate"),
        ratio(count_if(F.col("total_spend_30d").isNull()), n).alias("null_spend_rate"),
        F.avg(filled / F.lit(float(len(FEATURE_COLUMNS)))).alias("avg_completeness"),
    ).orderBy(F.col("check_date").desc())


_UTC = "timezone('UTC', {c})"
_AS_OF_TS = f"TIMESTAMPTZ '{DEFAULT_AS_OF} 00:00:00+00'"

LOG_COMPUTATION_SQL = """
SELECT run_id, run_ts AS run_timestamp, rows_processed AS num_customers_processed,
       CAST(coalesce(features_computed, 0) AS BIGINT) AS num_features_computed, duration_seconds,
       CASE WHEN duration_seconds = 0 THEN 0.0 ELSE rows_processed / duration_seconds END AS rows_per_second,
       status, error_message
FROM job_runs WHERE job_name = 'feature_computation'
"""


def _daily_runs_sql(days: int, agg: str, name: str) -> str:
    return f"""
WITH m AS ({LOG_COMPUTATION_SQL.strip()})
SELECT CAST({_UTC.format(c='run_timestamp')} AS DATE) AS run_date, count(*) AS num_runs,
       avg(duration_seconds) AS avg_duration_sec, count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       {agg}(rows_per_second) AS {name}
FROM m WHERE run_timestamp >= {_AS_OF_TS} - INTERVAL {days} DAY GROUP BY 1 ORDER BY 1 DESC
"""


COMPUTATION_HEALTH_SQL = _daily_runs_sql(30, "max", "max_throughput")
COMPUTATION_PERFORMANCE_SQL = _daily_runs_sql(7, "avg", "avg_throughput")

JOB_SUCCESS_RATE_SQL = f"""
SELECT CAST({_UTC.format(c='run_ts')} AS DATE) AS run_date, job_name, count(*) AS total_runs,
       count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS successful_runs,
       (count(*) FILTER (WHERE upper(status) = 'SUCCESS'))::DOUBLE / count(*) AS success_rate,
       avg(duration_seconds) / 60 AS avg_duration_minutes
FROM job_runs WHERE run_ts >= {_AS_OF_TS} - INTERVAL 7 DAY GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

COMPUTE_COST_SQL = f"""
SELECT CAST({_UTC.format(c='run_ts')} AS DATE) AS usage_date, cluster_name, sum(units_consumed) AS total_units,
       sum(units_consumed * unit_cost) AS total_cost, avg(cluster_uptime_hours) AS avg_uptime_hours
FROM job_runs WHERE run_ts >= {_AS_OF_TS} - INTERVAL 30 DAY GROUP BY 1, 2 ORDER BY 1 DESC, 4 DESC
"""

SYNC_STATUS_SQL = f"""
SELECT target_table AS table_name, arg_max(status, (run_ts, run_id)) AS sync_status, max(run_ts) AS last_sync_time,
       CAST(trunc(epoch_us({_AS_OF_TS} - max(run_ts)) / 60000000) AS BIGINT) AS minutes_since_sync
FROM job_runs WHERE job_name = 'publish_online' GROUP BY 1
"""

SNAPSHOT_LAG_SQL = f"""
SELECT max(feature_ts) AS newest_feature_ts,
       CAST(trunc(epoch_us({_AS_OF_TS} - max(feature_ts)) / 60000000) AS BIGINT) AS lag_minutes
FROM feature_snapshots
"""

COMPLETENESS_TREND_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feature_snapshots)
SELECT CAST({_UTC.format(c='feature_ts')} AS DATE) AS check_date, count(*) AS rows,
       (count(*) FILTER (WHERE age IS NULL))::DOUBLE / count(*) AS null_age_rate,
       (count(*) FILTER (WHERE total_spend_30d IS NULL))::DOUBLE / count(*) AS null_spend_rate,
       avg(({' + '.join(f'(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)' for c in FEATURE_COLUMNS)}) / 8.0) AS avg_completeness
FROM f WHERE feature_ts >= {_AS_OF_TS} - INTERVAL 30 DAY GROUP BY 1 ORDER BY 1 DESC
"""

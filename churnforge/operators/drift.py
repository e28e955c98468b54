"""Feature drift: stored baseline statistics and the two-sample Kolmogorov-Smirnov test per feature.

Features are turned into (feature, value) rows once; every statistic is then a grouped aggregate, and the
empirical distribution functions come from bucketed running sums over distinct values, so the test never
gathers a feature's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.functions.dates import day_start
from churnforge.functions.numeric import count_if
from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.running import running_sums_before
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.sources.purchases import distinct_rows

KS_SPLIT_DATE = "2025-12-01"
KS_P_THRESHOLD = 0.05
KS_SERIES_TERMS = 100
KS_SMALL_LAMBDA = 0.2


def feature_values(df: DataFrame, features: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """(feature_name, value) rows for the non-null values of each feature column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("value")) for c in features
    ])).alias("kv")
    kept = df.select(*extra).columns
    return df.select(*extra, pairs).select(*kept, "kv.*").where(F.col("value").isNotNull())


def _names(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature_name string")


def baseline_stats(snapshots: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, max, exact p50 and p95 per feature column (repeats counted once)."""
    values = feature_values(distinct_rows(snapshots), features)
    moments = values.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pct = exact_percentiles(values, ["feature_name"], "value", [0.5, 0.95], ["p50", "p95"])
    return _names(snapshots.sparkSession, features).join(moments, "feature_name", "left").join(
        pct, "feature_name", "left"
    ).select(
        "feature_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "stddev", "min", "max",
        "p50", "p95",
    )


def ks_p_value(lam: Column) -> Column:
    """Asymptotic Kolmogorov distribution tail: 2 * sum_k (-1)^(k-1) exp(-2 k^2 L^2), clipped to [0, 1]."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < KS_SMALL_LAMBDA, F.lit(1.0)).otherwise(p)


def ks_feature_drift(snapshots: DataFrame, split_ts: Column | None = None, threshold: float = KS_P_THRESHOLD,
                     features: Sequence[str] = FEATURE_COLUMNS, check_ts: Column | None = None) -> DataFrame:
    """Two-sample KS test per feature between rows before ``split_ts`` (baseline) and the rest (current)."""
    split = split_ts if split_ts is not None else day_start(KS_SPLIT_DATE)
    rows = distinct_rows(snapshots).withColumn("_base", F.col("feature_ts") < split)
    values = feature_values(rows, features, extra=[F.col("_base")])
    counts = values.groupBy("feature_name", "value").agg(
        count_if(F.col("_base")).alias("nb"), count_if(~F.col("_base")).alias("nc")
    )
    cdf = running_sums_before(counts, ["feature_name"], "value", ["nb", "nc"])
    gap = F.abs(
        (F.col("nb_before") + F.col("nb")) / F.col("nb_total").cast("double")
        - (F.col("nc_before") + F.col("nc")) / F.col("nc_total").cast("double")
    )
    stats = cdf.groupBy("feature_name").agg(
        F.max(F.when((F.col("nb_total") > 0) & (F.col("nc_total") > 0), gap)).alias("ks_statistic"),
        F.max("nb_total").alias("_n"),
        F.max("nc_total").alias("_m"),
    )
    means = values.groupBy("feature_name").agg(
        F.avg(F.when(F.col("_base"), F.col("value"))).alias("baseline_mean"),
        F.avg(F.when(~F.col("_base"), F.col("value"))).alias("current_mean"),
    )
    n, m = F.col("_n").cast("double"), F.col("_m").cast("double")
    lam = F.col("ks_statistic") * F.sqrt(n * m / (n + m))
    p_value = F.when(F.col("ks_statistic").isNotNull(), ks_p_value(lam))
    ts = F.current_timestamp() if check_ts is None else check_ts
    out = _names(snapshots.sparkSession, features).join(stats, "feature_name", "left").join(means, "feature_name", "left")
    return out.select(
        ts.alias("check_ts"),
        "feature_name",
        "baseline_mean",
        "current_mean",
        F.when(F.col("baseline_mean") != 0,
               F.abs(F.col("current_mean") - F.col("baseline_mean")) / F.abs(F.col("baseline_mean"))).alias("drift_percentage"),
        "ks_statistic",
        p_value.alias("p_value"),
        F.coalesce(p_value < threshold, F.lit(False)).alias("drift_detected"),
    )


def drifted_features_report(drift_log: DataFrame, now: Column | None = None, days: int = 7) -> DataFrame:
    """Features flagged as drifted within the last ``days`` days, largest relative mean change first."""
    now_ts = F.current_timestamp() if now is None else now
    recent = drift_log.where(F.col("drift_detected") & (F.col("check_ts") >= now_ts - F.make_interval(days=F.lit(days))))
    order = Window.orderBy(F.col("drift_percentage").desc_nulls_last(), F.col("feature_name").asc())
    return recent.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "feature_name", "baseline_mean", "current_mean", "drift_percentage", "ks_statistic", "p_value",
    )


BASELINE_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feature_snapshots),
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature_name, CAST({c} AS DOUBLE) AS v FROM f" for c in FEATURE_COLUMNS)})
SELECT feature_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.95) AS p95
FROM long GROUP BY feature_name
"""

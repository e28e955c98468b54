"""The nightly feature run against a store that outlasts it.

Every night starts anew: it opens the store, finds the tables by name, computes the features as of its date, sets bad rows aside,
merges the rest and publishes the snapshot. The run ledger says how far a night has come. What a night is going to merge is
written down before the first table changes, so a night that stopped is finished from there, and a finished one is not run
again."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.dates import as_date, day_start_micros
from churnforge.functions.numeric import count_if, money_sum
from churnforge.operators.features import FEATURE_COLUMNS, customer_features
from churnforge.operators.quality import MAX_AGE, MIN_AGE
from churnforge.plans import refresh
from churnforge.plans.store_jobs import open_store
from churnforge.session import run_dir
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore

LEDGER = "nightly_runs"
SET_ASIDE = "features_set_aside"
STALE_DAYS = 60
#: Purchases that landed before this hour (UTC) belong to the night.
CUTOFF_HOUR = 2
REPORT = "run_date date, inserted long, updated long, set_aside long, table_rows long, stale_customers long, total_spend double"
FEATURE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in refresh.FEATURE_SCHEMA)
LEDGER_SCHEMA = f"{REPORT}, status string, started_at timestamp, duration_seconds double, error_message string"


def rejection_reason() -> F.Column:
    """Why a feature row may not be merged; null for a good row."""
    missing = F.lit(False)
    for c in FEATURE_COLUMNS:
        missing = missing | F.col(c).isNull()
    return F.when(missing, "missing_feature").when(~F.col("age").between(MIN_AGE, MAX_AGE), "age_out_of_range").when(
        F.col("total_spend_30d") < 0, "negative_spend")


def _standing(store: FeatureStore) -> DataFrame:
    """The ledger without the steps of nights that were undone afterwards."""
    ledger = store.read(LEDGER)
    undone = ledger.where("status = 'undone'").groupBy("run_date").agg(F.max("started_at").alias("_undone_at"))
    return ledger.join(undone, "run_date", "left").where(F.col("_undone_at").isNull() | (F.col("started_at") > F.col("_undone_at"))).drop("_undone_at")


def _entries(store: FeatureStore, run_date: dt.date, status: str) -> list:
    return _standing(store).where((F.col("run_date") == F.lit(run_date)) & (F.col("status") == status)).orderBy("started_at").collect()


def _record(store: FeatureStore, run_date: dt.date, counts: Sequence, status: str, started: float, error: str | None = None) -> None:
    row = (run_date, *counts, status, dt.datetime.fromtimestamp(started, dt.timezone.utc), time.time() - started, error)
    store.append(LEDGER, store.spark.createDataFrame([row], LEDGER_SCHEMA))


def run_night(store: FeatureStore, customers: DataFrame, purchases: DataFrame, run_date: str | dt.date) -> None:
    """Run one night, or finish it if an earlier attempt stopped. A finished night is left alone.

    The features are written once, under the night's date; an attempt that finds them complete goes on with them. Merging
    the same rows again and publishing again change nothing, so the tables don't depend on where a night stopped."""
    day, spark, started = as_date(run_date), store.spark, time.time()
    refresh.ensure_feature_tables(store)
    store.create_table(LEDGER, spark.createDataFrame([], LEDGER_SCHEMA).schema, (), "One row per step of a nightly run")
    aside = spark.createDataFrame([], refresh.FEATURE_SCHEMA).select(F.lit(day).alias("run_date"), "*", F.lit("").alias("reason"))
    store.create_table(SET_ASIDE, aside.schema, ["run_date", "customer_id"], "Feature rows that nightly runs did not merge")
    if _entries(store, day, "success"):
        return
    path = f"{store.root}/_nights/{day}"
    try:
        planned = _entries(store, day, "planned")
        if not planned:
            cutoff = F.timestamp_micros(F.lit(day_start_micros(day) + CUTOFF_HOUR * 3_600_000_000))
            rows = customer_features(customers.where(F.col("customer_since_date") <= F.lit(day)), purchases.where(F.col("_change_timestamp") < cutoff), str(day))
            rows.withColumn("reason", rejection_reason()).write.mode("overwrite").parquet(path)
        staged = spark.read.parquet(path)
        good = staged.where("reason IS NULL").drop("reason")
        if not planned:
            known = good.join(store.read(refresh.FEATURE_TABLE).select("customer_id", F.lit(1).alias("known")), "customer_id", "left")
            new, old = known.agg(count_if(F.col("known").isNull()), count_if(F.col("known").isNotNull())).first()
            _record(store, day, (new, old, staged.where("reason IS NOT NULL").count(), None, None, None), "planned", started)
            planned = _entries(store, day, "planned")
        store.merge(SET_ASIDE, staged.where("reason IS NOT NULL").withColumn("run_date", F.lit(day)))
        store.merge(refresh.FEATURE_TABLE, good, staged=True)
        refresh.publish(store)
        after = store.read(refresh.FEATURE_TABLE).agg(
            F.count(F.lit(1)), count_if(F.col("days_since_last_transaction") > STALE_DAYS), F.coalesce(money_sum("total_spend_30d"), F.lit(0.0))).first()
        counts = planned[0]["inserted"], planned[0]["updated"], planned[0]["set_aside"]
        refresh.log_run(store, f"night-{day}", started, counts[0] + counts[1], len(FEATURE_COLUMNS), "success")
        _record(store, day, (*counts, *after), "success", started)
    except Exception as error:
        refresh.log_run(store, f"night-{day}", started, 0, 0, "failed", f"{type(error).__name__}: {error}")
        _record(store, day, (None,) * 6, "failed", started, f"{type(error).__name__}: {error}")
        raise


def nightly_feature_runs(spark: SparkSession, base_dir: str, first: str = "2025-12-26", last: str = "2026-01-01",
                         store_root: str | None = None) -> DataFrame:
    """Run the nights from ``first`` to ``last`` in order against one store and report each of them."""
    root, nights = store_root or run_dir(spark, "nightly"), refresh.weekly_dates(first, last, 1)
    for night in nights:
        run_night(open_store(spark, "nightly", root), read_raw(spark, base_dir, "shoppers"), read_raw(spark, base_dir, "purchases"), night)
    done = _standing(open_store(spark, "nightly", root)).where((F.col("status") == "success") & F.col("run_date").isin(nights))
    return done.select(*[part.split()[0] for part in REPORT.split(", ")])


def roll_back(store: FeatureStore, restore_to: str | dt.date) -> None:
    """Bring the feature table and its snapshot back to how they stood after the night ``restore_to``.

    What each night merged is still stored under its date, so the table is the latest such row of every customer up to that
    night. The later nights are marked as undone once the tables are back, and can then run again. A rollback that stopped is
    simply repeated; a night that isn't stored is refused before anything changes."""
    day, spark, started = as_date(restore_to), store.spark, time.time()
    steps = _standing(store).select("run_date", "status").distinct().collect() if store.exists(LEDGER) else []
    nights = sorted(r["run_date"] for r in steps if r["status"] == "success")
    if day not in nights:
        raise LookupError(f"night {day} is not stored; stored nights: {', '.join(map(str, nights)) or 'none'}")
    merged = [spark.read.schema(f"{FEATURE_DDL}, reason string").parquet(f"{store.root}/_nights/{n}").where("reason IS NULL").withColumn("run_date", F.lit(n))
              for n in nights if n <= day]
    rows = merged[0]
    for more in merged[1:]:
        rows = rows.unionByName(more)
    latest = rows.groupBy("customer_id").agg(F.max(F.struct("run_date", *FEATURE_COLUMNS)).alias("row"))
    store.overwrite(refresh.FEATURE_TABLE, latest.select("customer_id", "row.*").drop("run_date"), sort_by=["customer_id"])
    store.overwrite(SET_ASIDE, store.read(SET_ASIDE).where(F.col("run_date") <= F.lit(day)))
    refresh.publish(store)
    for night in sorted({r["run_date"] for r in steps if r["run_date"] > day}):
        _record(store, night, (None,) * 6, "undone", time.time())
    refresh.log_run(store, f"rollback-{day}", started, store.read(refresh.FEATURE_TABLE).count(), len(FEATURE_COLUMNS), "success")


def rollback_feature_table(spark: SparkSession, base_dir: str, restore_to: str = "2025-12-29", store_root: str | None = None) -> DataFrame:
    """Run the nights that the store lacks, undo those after ``restore_to`` and return the feature table as it then stands."""
    root = store_root or run_dir(spark, "nightly")
    nightly_feature_runs(spark, base_dir, store_root=root)
    store = open_store(spark, "nightly", root)
    roll_back(store, restore_to)
    return store.read(refresh.FEATURE_TABLE)

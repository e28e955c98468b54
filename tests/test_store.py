"""Feature-store laws: idempotent upserts, key checks, atomic rewrites, re-attachment, refresh jobs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.operators.features import customer_features
from churnforge.operators.quality import FeatureValidationError
from churnforge.plans import refresh
from churnforge.sources.raw import RAW_SCHEMAS, read_raw
from churnforge.store import FeatureStore, KeyViolation
from churnforge.store.schema import align_schema

from .helpers import rows_of

SCHEMA = "customer_id bigint, score double, note string"


def store_in(spark, scratch):
    return FeatureStore(spark, scratch, namespace=f"t_{uuid.uuid4().hex[:8]}")


def test_upsert_updates_inserts_keeps_and_is_idempotent(spark, scratch):
    store = store_in(spark, scratch)
    target = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c")], SCHEMA)
    store.create_table("t", target.schema, ["customer_id"], "test table")
    assert store.create_table("t", target.schema, ["customer_id"], "again") is False
    store.overwrite("t", target)
    source = spark.createDataFrame([(2, None, "B"), (4, 4.0, "d")], SCHEMA)  # a null overwrites a stored value
    store.merge("t", source)
    once = rows_of(store.read("t"))
    assert once == [(1, 1.0, "a"), (2, None, "B"), (3, 3.0, "c"), (4, 4.0, "d")]
    store.merge("t", source)
    assert rows_of(store.read("t")) == once


@pytest.mark.parametrize("bad", [[(None, 1.0, "x")], [(5, 1.0, "x"), (5, 2.0, "y")]])
def test_upsert_rejects_bad_keys_and_keeps_target(spark, scratch, bad):
    store = store_in(spark, scratch)
    target = spark.createDataFrame([(1, 1.0, "a")], SCHEMA)
    store.create_table("t", target.schema, ["customer_id"])
    store.overwrite("t", target)
    location = store.location("t")
    with pytest.raises(KeyViolation):
        store.merge("t", spark.createDataFrame(bad, SCHEMA))
    assert store.location("t") == location
    assert rows_of(store.read("t")) == [(1, 1.0, "a")]


def test_compaction_keeps_rows_and_switches_location(spark, scratch, data_root):
    store = store_in(spark, scratch)
    purchases = read_raw(spark, f"{data_root}/odd", "purchases")
    store.create_table("p", purchases.schema)
    store.overwrite("p", purchases.repartition(9))
    before, old = rows_of(store.read("p")), store.location("p")
    store.compact("p", ["customer_id", "transaction_date"])
    assert store.location("p") != old
    assert rows_of(store.read("p")) == before
    store.compact("p", ["customer_id", "transaction_date"])
    assert rows_of(store.read("p")) == before


def test_tables_are_found_again_from_saved_specs(spark, scratch):
    store = store_in(spark, scratch)
    df = spark.createDataFrame([(1, 1.0, "a")], SCHEMA)
    store.create_table("t", df.schema, ["customer_id"], "kept across sessions")
    store.overwrite("t", df)
    spark.sql(f"DROP TABLE {store.qualified('t')}")  # the catalog forgets, as a new session would
    assert "t" in store.attach()
    assert store.primary_key("t") == ["customer_id"]
    assert rows_of(store.read("t")) == [(1, 1.0, "a")]
    assert store.describe().first().comment == "kept across sessions"


def test_align_schema_projects_casts_and_rejects_overflow(spark):
    df = spark.createDataFrame([(1, 5, "x"), (2, None, "y")], "customer_id bigint, age bigint, extra string")
    out = align_schema(df, refresh.FEATURE_SCHEMA, "project")
    assert out.columns == refresh.FEATURE_SCHEMA.names
    assert dict(out.dtypes)["age"] == "int"
    assert out.count() == 2 and out.where(F.col("total_spend_30d").isNotNull()).count() == 0
    big = spark.createDataFrame([(1, 2**40, "x")], "customer_id bigint, age bigint, extra string")
    with pytest.raises(Exception):
        align_schema(big, refresh.FEATURE_SCHEMA, "project").collect()
    assert "extra" in align_schema(df, refresh.FEATURE_SCHEMA, "add").columns


def _raw(spark, data_root):
    base = f"{data_root}/sf0.001"
    return read_raw(spark, base, "shoppers"), read_raw(spark, base, "purchases")


def test_daily_refresh_fails_closed_then_succeeds_on_valid_input(spark, scratch, data_root):
    customers, purchases = _raw(spark, data_root)
    store = store_in(spark, scratch)
    with pytest.raises(FeatureValidationError, match="Null values found in features"):
        refresh.daily_feature_refresh(store, customers, purchases)
    assert store.read(refresh.FEATURE_TABLE).count() == 0
    runs = store.read(refresh.RUN_LOG).collect()
    assert [(r.status, r.num_customers_processed) for r in runs] == [("failed", 0)]
    assert store.read(refresh.SYNC_LOG).count() == 0
    clean = customers.where(F.col("age").between(18, 100))
    refresh.daily_feature_refresh(store, clean, purchases)
    expected = rows_of(customer_features(clean, purchases))
    assert rows_of(store.read(refresh.FEATURE_TABLE)) == expected
    assert rows_of(store.read(refresh.ONLINE_TABLE)) == expected
    refresh.daily_feature_refresh(store, clean, purchases)
    assert rows_of(store.read(refresh.FEATURE_TABLE)) == expected
    assert store.read(refresh.RUN_LOG).where("status = 'success'").count() == 2


def test_incremental_refresh_equals_full_after_partial_runs(spark, scratch, data_root):
    customers, purchases = _raw(spark, data_root)
    store = store_in(spark, scratch)
    cuts = [dt.datetime(2025, 3, 1), dt.datetime(2025, 11, 1)]
    refresh.incremental_feature_refresh(store, customers, purchases.where(F.col("_change_timestamp") < cuts[0]), "2025-06-01")
    # a run that stopped before saving its mark is simply run again
    refresh.incremental_feature_refresh(store, customers, purchases.where(F.col("_change_timestamp") < cuts[1]), "2025-12-01")
    refresh.incremental_feature_refresh(store, customers, purchases.where(F.col("_change_timestamp") < cuts[1]), "2025-12-01")
    refresh.incremental_feature_refresh(store, customers, purchases, "2026-01-01")
    got = store.read(refresh.FEATURE_TABLE).select(*refresh.FEATURE_SCHEMA.names)
    assert rows_of(got) == rows_of(customer_features(customers, purchases, "2026-01-01"))
    # no new rows, as_of moves: only tenure and recency change
    refresh.incremental_feature_refresh(store, customers, purchases, "2026-01-05")
    got = store.read(refresh.FEATURE_TABLE).select(*refresh.FEATURE_SCHEMA.names)
    assert rows_of(got) == rows_of(customer_features(customers, purchases, "2026-01-05"))


def test_backfill_replaces_only_given_dates(spark, scratch, data_root):
    customers, purchases = _raw(spark, data_root)
    store = store_in(spark, scratch)
    dates = refresh.weekly_dates()
    path = refresh.backfill_history(store, customers, purchases, dates)
    hist = spark.read.parquet(path)
    d = dates[3]
    cutoff = dt.datetime(d.year, d.month, d.day)
    visible = purchases.where(F.col("_change_timestamp") < F.lit(cutoff))
    one_day = hist.where(F.col("feature_date") == d).select(*refresh.FEATURE_SCHEMA.names)
    assert rows_of(one_day) == rows_of(customer_features(customers, visible, d.isoformat()))
    untouched = rows_of(hist.where(F.col("feature_date") != dates[0]))
    refresh.backfill_history(store, customers.limit(3), purchases, [dates[0]])
    hist = spark.read.parquet(path)
    assert hist.where(F.col("feature_date") == dates[0]).count() == 3
    by_name = store.read(refresh.HISTORY_TABLE)
    assert by_name.count() == hist.count()
    assert by_name.where(F.col("feature_date") == dates[0]).count() == 3
    assert rows_of(hist.where(F.col("feature_date") != dates[0])) == untouched


def test_snapshot_publish_incremental_equals_full(spark, scratch, data_root):
    history = read_raw(spark, f"{data_root}/odd", "feature_snapshots")
    full = refresh.online_publish(store_in(spark, scratch), history, "full")
    store = store_in(spark, scratch + "/inc")
    early = history.where(F.col("feature_ts") < F.lit(dt.datetime(2025, 12, 1)))
    refresh.online_publish(store, early, "full")
    inc = refresh.online_publish(store, history.where(F.col("feature_ts") >= F.lit(dt.datetime(2025, 12, 1))), "incremental")
    assert rows_of(inc) == rows_of(full)
    refresh.online_publish(store, early, "incremental")  # older rows never replace newer ones
    assert rows_of(store.read("online_snapshot")) == rows_of(full)


def test_raw_loader_names_a_mismatched_table(spark, scratch):
    bad = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "customer_id bigint, age string").write.parquet(f"{bad}/shoppers.parquet")
    with pytest.raises(ValueError, match="shoppers"):
        read_raw(spark, bad, "shoppers")
    assert RAW_SCHEMAS["shoppers"].names[0] == "customer_id"

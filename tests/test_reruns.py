"""Jobs that keep state: repeated, interrupted and late runs give the result of one full run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnforge.functions.keyed_random import keyed_poisson
from churnforge.operators.alerts import evaluate_alerts
from churnforge.operators.features import FEATURE_TABLE_COLUMNS, customer_features
from churnforge.plans import refresh
from churnforge.sources.raw import RAW_SCHEMAS, read_raw
from churnforge.store import FeatureStore
from churnforge.streaming.sources import read_stream
from tests.helpers import rows_of


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_tables_stored_as_folder_or_file(spark, scratch, data_root, as_folder):
    rows = read_raw(spark, f"{data_root}/sf0.001", "feature_snapshots")
    if as_folder:
        rows.repartition(3).write.parquet(f"{scratch}/feature_snapshots.parquet")
    else:
        os.symlink(f"{data_root}/sf0.001/feature_snapshots.parquet", f"{scratch}/feature_snapshots.parquet")
    seen = []
    query = read_stream(spark, scratch, "feature_snapshots").writeStream.foreachBatch(lambda df, _: seen.append(df.count())).option(
        "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(seen) == rows.count() > 0


def test_incremental_refresh_survives_a_stop_new_customers_and_long_absence(spark, scratch):
    # Made-up customers and purchases: customer 1 last bought 999 days before the first date, customer 3 joins later.
    day = dt.date(2026, 1, 1)
    customer = lambda i: (i, 40, dt.date(2020, 1, 1), "mid_stable", 1, "x", "web", True)
    buy = lambda i, c, d, t: (t, i, c, 10.0, d, "web", 1, False, 0.0)
    old = spark.createDataFrame([customer(1), customer(2)], RAW_SCHEMAS["shoppers"])
    more = spark.createDataFrame([customer(1), customer(2), customer(3)], RAW_SCHEMAS["shoppers"])
    feed = [buy(1, 1, day - dt.timedelta(999), dt.datetime(2025, 1, 1)), buy(2, 2, day, dt.datetime(2025, 1, 2))]
    first = spark.createDataFrame(feed, RAW_SCHEMAS["purchases"])
    later = spark.createDataFrame([*feed, buy(3, 2, day, dt.datetime(2025, 1, 3))], RAW_SCHEMAS["purchases"])
    store = FeatureStore(spark, f"{scratch}/store", namespace="rerun_test")
    refresh.incremental_feature_refresh(store, old, first, "2026-01-01")
    append = store.append
    store.append = lambda name, rows, *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")) if name == refresh.WATERMARK else append(name, rows, *a, **k)
    with pytest.raises(RuntimeError):
        refresh.incremental_feature_refresh(store, more, later, "2026-01-05")
    store.append = append
    refresh.incremental_feature_refresh(store, more, later, "2026-01-05")
    expected = customer_features(more, later, "2026-01-05")
    assert rows_of(store.read(refresh.FEATURE_TABLE).select(*FEATURE_TABLE_COLUMNS)) == rows_of(expected.select(*FEATURE_TABLE_COLUMNS))


def test_a_missing_input_fails_only_its_own_checks(spark, data_root):
    def missing():
        raise FileNotFoundError("purchases")

    base = f"{data_root}/sf0.001"
    _, errors = evaluate_alerts(spark, missing, lambda: read_raw(spark, base, "prediction_log"), lambda: read_raw(spark, base, "endpoint_status"))
    assert sorted(name for name, _ in errors) == ["completeness_low", "staleness_high"]


def test_poisson_draws_have_no_ceiling(spark):
    for mean in (30.0, 450.0, 3000.0):
        row = spark.range(4000).select(keyed_poisson(5, "draw", mean, "id").alias("n")).agg(F.avg("n"), F.var_samp("n")).first()
        assert abs(row[0] - mean) < 5 * (mean / 4000) ** 0.5 and 0.85 < row[1] / mean < 1.15

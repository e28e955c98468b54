"""Stores that outlive a run: scheduled refreshes, partitioned tables, old versions and models found by name."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.__main__ import main
from churnforge.operators import models
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.plans import model_jobs, refresh, store_jobs
from churnforge.store import FeatureStore
from churnforge.store.models import ModelRegistry
from tests.test_lookup_and_models import made_up_examples


def store_at(spark, root, **kwargs):
    return FeatureStore(spark, root, namespace=f"s_{uuid.uuid4().hex[:8]}", **kwargs)


def test_two_scheduled_runs_update_one_table(spark, scratch, data_root):
    raw, root = f"{scratch}/raw", f"{scratch}/store"
    shoppers = spark.read.parquet(f"{data_root}/sf0.001/shoppers.parquet").where("age between 18 and 100")
    shoppers.write.parquet(f"{raw}/shoppers.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet").write.parquet(f"{raw}/purchases.parquet")
    for _ in range(2):
        main(["daily_feature_refresh", raw, "--store", root, "--rows", "1"])
    store = store_jobs.open_store(spark, "any", root)
    assert store.read(refresh.FEATURE_TABLE).count() == shoppers.select("customer_id").distinct().count()
    assert [r.status for r in store.read(refresh.RUN_LOG).collect()] == ["success"] * 2
    with pytest.raises(SystemExit):
        main(["customer_features", raw, "--store", root])


def test_partitioned_table_keeps_its_layout(spark, scratch):
    store = store_at(spark, scratch)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, part string")
    store.create_table("t", rows.schema, ["id"], None, ["part"])
    store.append("t", rows)
    store.overwrite("t", store.read("t").where("id = 2"))
    store.append("t", spark.createDataFrame([(3, "c")], rows.schema))
    again = store_at(spark, scratch)
    again.attach()
    for s in (store, again):
        assert sorted(map(tuple, s.read("t").collect())) == [(2, "b"), (3, "c")]
        assert s.partition_columns("t") == ["part"] and s.primary_key("t") == ["id"]


def test_only_own_replaced_versions_are_deleted(spark, scratch):
    first, rows = store_at(spark, scratch, retain_seconds=0), spark.range(3)
    first.create_table("t", rows.schema, ["id"])
    first.overwrite("t", rows)
    kept = first.location("t")
    second = store_at(spark, scratch, retain_seconds=0)
    second.attach()
    second.merge("t", spark.range(2, 5))
    second.merge("t", spark.range(5, 6))
    assert [r.id for r in second.read("t").orderBy("id").collect()] == [0, 1, 2, 3, 4, 5]
    versions = [v for v in os.listdir(f"{scratch}/t") if v.startswith("v")]
    assert sorted(versions) == sorted([os.path.basename(kept), os.path.basename(second.location("t"))])
    assert not os.listdir(f"{scratch}/_staging")


def test_scoring_needs_only_keys_and_a_model_name(spark, scratch):
    examples, _, _ = made_up_examples(spark)
    store = store_at(spark, scratch)
    registry = ModelRegistry(store)
    registry.save("m", models.fit_logistic(examples), FEATURE_COLUMNS, examples.select(*FEATURE_COLUMNS).schema)
    features = examples.drop("churn_label")
    store.create_table("customer_features", features.schema, ["customer_id"])
    store.overwrite("customer_features", features)
    got = model_jobs.score_keys(registry, store, spark.createDataFrame([(5,), (10_000,)], "customer_id long"), name="m").collect()
    assert {r.customer_id: r.probability is None for r in got} == {5: False, 10_000: True}


def test_training_run_is_recorded(spark, scratch, data_root):
    registry = ModelRegistry(store_at(spark, scratch))
    row, version = model_jobs.train_and_register(registry, spark, f"{data_root}/sf0.01")
    sizes, run = row.first(), registry.runs().first()
    assert version == 1 and sizes.n_test == -(-(sizes.n_train + sizes.n_test) // 5)
    assert run.metrics["n_train"] == sizes.n_train and set(run.importances) == set(FEATURE_COLUMNS)
    assert run.metrics["roc_auc"] == sizes.roc_auc


def test_forest_does_not_depend_on_the_layout(spark):
    examples, _, _ = made_up_examples(spark)
    fits = [models.fit_random_forest(e, trees=5, depth=4) for e in (examples, examples.repartition(5).orderBy(F.rand()))]
    scores = [{r.customer_id: r.probability for r in models.churn_probability(f, examples).collect()} for f in fits]
    assert scores[0] == scores[1]


def test_a_fault_while_reading_the_store_does_not_replace_its_tables(spark, scratch, monkeypatch):
    store_at(spark, scratch).create_table("t", spark.range(1).schema, ["id"])
    again = store_at(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "read", property(lambda self: (_ for _ in ()).throw(OSError("storage is away"))))
        with pytest.raises(OSError):
            again.attach()
    assert again.attach() == ["t"]
    (broken := f"{scratch}/_specs/part-broken.parquet") and open(broken, "wb").write(b"PAR1 no footer")
    with pytest.raises(Exception, match="part-broken"):
        store_at(spark, scratch).attach()

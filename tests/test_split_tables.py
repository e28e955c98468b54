"""Tables split by key: a merge rewrites only the parts that hold its keys."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.store import FeatureStore, KeyViolation
from churnforge.store.tables import PART

from .helpers import rows_of

SCHEMA = "customer_id bigint, score double"


def split_table(spark, scratch, parts=32, **settings):
    store = FeatureStore(spark, scratch, f"p_{uuid.uuid4().hex[:8]}", **settings)
    rows = spark.range(500).select(F.col("id").alias("customer_id"), F.lit(1.0).alias("score"))
    store.create_table("t", rows.schema, ["customer_id"], "split", parts=parts)
    store.overwrite("t", rows)
    return store


def files(store):
    return set(store.read("t").inputFiles())


def test_merge_rewrites_only_the_parts_of_its_keys(spark, scratch):
    store = split_table(spark, scratch)
    before = files(store)
    assert len(before) == 32 and store.read("t").columns == ["customer_id", "score"]
    source = spark.createDataFrame([(7, None), (9000, 2.0)], "customer_id int, score double")  # keys of a narrower type fall into the same parts
    store.merge("t", source)
    after = files(store)
    assert 1 <= len(after - before) <= 2 and len(after) == 32
    expected = [(i, None if i == 7 else 1.0) for i in range(500)] + [(9000, 2.0)]
    assert rows_of(store.read("t")) == sorted(expected, key=repr)
    store.merge("t", source)
    assert rows_of(store.read("t")) == sorted(expected, key=repr)
    assert rows_of(store.matching("t", source)) == [(7, None), (9000, 2.0)]


def test_a_new_session_finds_every_part(spark, scratch):
    store = split_table(spark, scratch)
    store.merge("t", spark.createDataFrame([(3, 5.0)], SCHEMA))
    again = FeatureStore(spark, scratch, f"p_{uuid.uuid4().hex[:8]}")
    assert again.attach() == ["t"]
    assert rows_of(again.read("t")) == rows_of(store.read("t")) and again.parts("t") == 32
    again.merge("t", spark.createDataFrame([(4, 6.0)], SCHEMA))
    assert {r.customer_id: r.score for r in again.read("t").where("score > 1").collect()} == {3: 5.0, 4: 6.0}
    assert [c.column_name for c in again.columns("t").collect()] == again.describe().first()["columns"] == ["customer_id", "score"]


def test_a_stop_before_the_switch_changes_nothing(spark, scratch, monkeypatch):
    store = split_table(spark, scratch)
    before = files(store)
    with monkeypatch.context() as patched:
        patched.setattr(store, "_part_paths", lambda name: (_ for _ in ()).throw(OSError("storage is away")))
        with pytest.raises(OSError):
            store.merge("t", spark.createDataFrame([(3, 5.0)], SCHEMA))
    assert files(store) == before
    store.merge("t", spark.createDataFrame([(3, 5.0)], SCHEMA))
    assert store.read("t").where("score = 5").count() == 1


def test_overwrite_empties_parts_and_replaced_folders_go(spark, scratch):
    store = split_table(spark, scratch, retain_seconds=0)
    store.overwrite("t", store.read("t").where("customer_id = 1"))
    store.compact("t", ["customer_id"])
    assert rows_of(store.read("t")) == [(1, 1.0)]
    left = [folder for folder, _, names in os.walk(f"{scratch}/t") if any(n.endswith(".parquet") for n in names) and PART in folder]
    assert len(left) == 1
    store.overwrite("t", store.read("t").limit(0))
    assert store.read("t").count() == 0
    store.merge("t", spark.createDataFrame([(1, 2.0)], SCHEMA))
    assert rows_of(store.read("t")) == [(1, 2.0)]


def test_what_a_split_table_refuses(spark, scratch):
    store = split_table(spark, scratch, parts=2)
    with pytest.raises(ValueError, match="merge"):
        store.append("t", store.read("t"))
    with pytest.raises(KeyViolation):
        store.merge("t", spark.createDataFrame([(1, 1.0), (1, 2.0)], SCHEMA))
    with pytest.raises(KeyViolation):
        store.merge("t", spark.createDataFrame([(1, 1.0)], SCHEMA), ["score"])
    with pytest.raises(ValueError, match="primary key"):
        store.create_table("u", store.read("t").schema, parts=2)

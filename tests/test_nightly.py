"""Nightly runs against one lasting store: each night alone, stopped anywhere, and against values worked out by hand."""

import datetime as dt

import pytest

from churnforge.plans import nightly, refresh
from churnforge.plans.store_jobs import open_store
from churnforge.store import FeatureStore

from .helpers import rows_of

D, T = dt.date, dt.datetime
SHOPPERS = "customer_id long, age int, customer_since_date date"
PURCHASES = ("_change_timestamp timestamp, transaction_id long, customer_id long, amount double, transaction_date date, channel string, "
             "num_items int, is_promotion boolean, discount_applied double")


def tables(spark):
    """Made-up customers and purchases around the two nights of 2 and 3 March."""
    shoppers = [(1, 30, D(2025, 1, 1)), (2, None, D(2025, 1, 1)), (3, 150, D(2025, 1, 1)), (4, 40, D(2025, 3, 3)), (5, 50, D(2025, 1, 1))]
    bought = [(T(2025, 3, 1, 9), 10, 1, 100.0, D(2025, 3, 1)), (T(2025, 3, 2, 1, 59), 11, 1, 50.5, D(2025, 3, 1)), (T(2025, 3, 2, 2), 11, 1, 5.5, D(2025, 3, 1)),
              (T(2025, 3, 2, 12), 12, 5, -20.0, D(2025, 3, 2))]
    return spark.createDataFrame(shoppers, SHOPPERS), spark.createDataFrame([(*b, "web", 1, False, 0.0) for b in bought], PURCHASES)


def report(store):
    rows = store.read(nightly.LEDGER).where("status = 'success'").orderBy("run_date").collect()
    return [tuple(r)[:7] for r in rows]


def run(spark, root):
    for day in ("2025-03-02", "2025-03-03"):
        nightly.run_night(open_store(spark, "nightly", root), *tables(spark), day)


def test_nights_match_values_worked_out_by_hand(spark, scratch):
    run(spark, scratch)
    store = open_store(spark, "nightly", scratch)
    # Night 1: 1 and 5 are good. Night 2: 5 has a negative spend and keeps its row, 4 has joined.
    assert report(store) == [(D(2025, 3, 2), 2, 0, 2, 2, 1, 150.5), (D(2025, 3, 3), 1, 1, 3, 3, 2, 105.5)]
    aside = store.read(nightly.SET_ASIDE).where("run_date = '2025-03-03'").collect()
    assert {r.customer_id: r.reason for r in aside} == {2: "missing_feature", 3: "age_out_of_range", 5: "negative_spend"}
    assert rows_of(store.read(refresh.ONLINE_TABLE)) == rows_of(store.read(refresh.FEATURE_TABLE))
    before = store.read(nightly.LEDGER).count()
    run(spark, scratch)  # finished nights are left alone
    assert store.read(nightly.LEDGER).count() == before


def test_a_night_stopped_at_every_write_in_turn_ends_with_the_same_tables(spark, scratch, monkeypatch):
    run(spark, f"{scratch}/whole")
    writes, limit = [], 0

    def stopping(write):
        def wrapped(self, name, *args, **kwargs):
            if name != refresh.RUN_LOG:
                writes.append(name)
                if len(writes) == limit:
                    raise KeyboardInterrupt("stopped")
            return write(self, name, *args, **kwargs)
        return wrapped

    with monkeypatch.context() as patched:
        for method in ("append", "overwrite"):
            patched.setattr(FeatureStore, method, stopping(getattr(FeatureStore, method)))
        for limit in (1, 2, 2, 3, 4, 5):  # the first writes down what the night will merge; later attempts go on from there
            writes.clear()
            with pytest.raises(KeyboardInterrupt):
                run(spark, f"{scratch}/stopped")
    run(spark, f"{scratch}/stopped")
    whole, stopped = (open_store(spark, "nightly", f"{scratch}/{name}") for name in ("whole", "stopped"))
    for table in (refresh.FEATURE_TABLE, refresh.ONLINE_TABLE, nightly.SET_ASIDE):
        assert rows_of(stopped.read(table)) == rows_of(whole.read(table))
    assert report(stopped) == report(whole)


def test_a_rollback_restores_the_earlier_night_and_the_undone_one_can_run_again(spark, scratch):
    nightly.run_night(open_store(spark, "nightly", scratch), *tables(spark), "2025-03-02")
    store = open_store(spark, "nightly", scratch)
    kept = refresh.FEATURE_TABLE, refresh.ONLINE_TABLE, nightly.SET_ASIDE
    first = [rows_of(store.read(t)) for t in kept]
    run(spark, scratch)
    second = [rows_of(store.read(t)) for t in kept]
    assert first[0] != second[0]
    with pytest.raises(LookupError, match="2025-03-01 is not stored"):
        nightly.roll_back(store, "2025-03-01")
    assert [rows_of(store.read(t)) for t in kept] == second
    for _ in range(2):  # the second rollback changes nothing
        nightly.roll_back(store, "2025-03-02")
        assert [rows_of(store.read(t)) for t in kept] == first
    run(spark, scratch)
    assert [rows_of(store.read(t)) for t in kept] == second
    assert store.read(refresh.RUN_LOG).where("run_id = 'rollback-2025-03-02' AND status = 'success'").count() == 2

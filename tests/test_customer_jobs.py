"""Purchase reviews, outcomes and customer groups on rows worked out by hand."""

import datetime as dt

import pytest

from churnforge.operators import outcomes, purchase_review
from churnforge.plans import customer_jobs, erasure
from churnforge.store import FeatureStore, lookups

from .helpers import rows_of
from .test_nightly import PURCHASES, SHOPPERS, D, T

LOG = ("request_id long, customer_id long, model_name string, model_version int, request_ts timestamp, prediction int, prediction_confidence double, "
       "actual_label int")


def purchases(spark, rows):
    """Made-up purchases from (change time, id, customer, amount, date)."""
    return spark.createDataFrame([(*r, "web", 1, False, 0.0) for r in rows], PURCHASES)


def test_the_first_broken_rule_of_the_latest_version_counts(spark):
    shoppers = spark.createDataFrame([(1, 30, D(2025, 1, 1))], SHOPPERS)
    old, new, day = T(2025, 2, 1), T(2025, 2, 2), D(2025, 2, 1)
    rows = [(old, 1, 1, 10.0, day), (new, 1, 1, -1.0, day), (old, None, None, None, day), (old, None, None, None, day), (old, 2, None, None, day), (old, 3, 9, None, day),
            (old, 4, 1, None, D(2024, 1, 1)), (old, 5, 1, 5000.0, day), (old, 6, 1, 5000.01, D(2024, 1, 1)), (old, 7, 1, 1.0, D(2024, 12, 31)), (old, 8, 1, 1.0, D(2026, 1, 2))]
    found = purchase_review.reviewed_purchases(purchases(spark, rows), shoppers).collect()
    assert sorted((r.transaction_id or 0, r.reject_reason) for r in found) == [
        (0, "transaction_missing"), (1, "amount_out_of_range"), (2, "customer_missing"), (3, "customer_unknown"), (4, "amount_missing"), (5, None),
        (6, "amount_out_of_range"), (7, "before_join"), (8, "in_future")]


def test_clean_feed_and_quarantine_hold_every_purchase_once_and_stay_the_same(spark, scratch, data_root):
    folder = f"{data_root}/odd"
    first = rows_of(customer_jobs.clean_purchase_feed(spark, folder, store_root=scratch))
    assert rows_of(customer_jobs.clean_purchase_feed(spark, folder, store_root=scratch)) == first
    store = customer_jobs.open_store(spark, "any", scratch)
    clean, rejected = store.read("clean_purchases"), store.read("purchase_quarantine")
    assert "reject_reason" not in clean.columns and rejected.where("reject_reason IS NULL").isEmpty()
    assert clean.count() + rejected.count() == len(first)


def test_cohorts_cover_months_in_which_nobody_bought(spark):
    old = T(2025, 12, 1)
    rows = [(old, 1, 1, 10.0, D(2025, 10, 5)), (old, 2, 1, 0.1, D(2025, 12, 31)), (old, 3, 1, 0.2, D(2025, 12, 1)), (old, 4, 2, None, D(2025, 10, 31)),
            (old, 5, 3, 7.0, D(2025, 12, 2)), (old, 6, 3, 7.0, D(2026, 1, 1)), (old, 7, None, 7.0, D(2025, 9, 1))]
    found = sorted(map(tuple, purchase_review.cohort_retention(purchases(spark, rows)).collect()))
    october, december = D(2025, 10, 1), D(2025, 12, 1)
    assert found == [(october, 0, 2, 2, 1.0, 10.0), (october, 1, 2, 0, 0.0, 0.0), (october, 2, 2, 1, 0.5, 0.3), (december, 0, 1, 1, 1.0, 7.0)]


def test_outcomes_come_from_the_first_label_on_or_after_the_request(spark):
    at = T(2025, 5, 5, 23, 59)
    log = spark.createDataFrame([
        (1, 1, "m", 1, at, 1, 0.9, None), (2, 1, "m", 1, at, 1, 0.9, 1), (3, 1, "m", 1, at, None, None, None), (4, None, "m", 1, at, 1, 0.9, None),
        (5, 2, "m", 1, at, 0, 0.9, None), (6, 1, "m", 1, T(2025, 5, 7), 0, 0.9, None)], LOG)
    labels = spark.createDataFrame([(1, D(2025, 5, 4), 1), (1, D(2025, 5, 5), 0), (1, D(2025, 5, 5), 0), (1, D(2025, 5, 9), 1), (2, D(2025, 5, 4), 1), (None, D(2025, 6, 1), 1)],
                                   "customer_id long, label_date date, churn_label int")
    found = outcomes.backfill_outcomes(log, labels)
    assert sorted((r.request_id, r.actual_label, r.outcome_date) for r in found.collect()) == [
        (1, 0, D(2025, 5, 5)), (2, 1, None), (3, None, None), (4, None, None), (5, None, None), (6, 1, D(2025, 5, 9))]
    again = outcomes.backfill_outcomes(found.drop("outcome_date"), labels)
    assert rows_of(again.drop("outcome_date")) == rows_of(found.drop("outcome_date"))


def test_groups_are_compared_with_all_requests_of_their_model_version(spark):
    people = spark.createDataFrame([(1, 18, "a", " ÉVRY "), (2, 101, None, "évry"), (3, None, "b", None)], "customer_id long, age int, segment string, city string")
    at = T(2025, 5, 5)
    rows = [(1, 1, 1), (1, 0, 1), (2, 1, 0), (3, 0, 0), (None, 0, 1), (9, 1, 1), (1, None, 1), (1, 1, None)]
    log = spark.createDataFrame([(i, c, "m", 1, at, p, 0.9, y) for i, (c, p, y) in enumerate(rows)], LOG)
    found = {(r.attribute, r.group_value): tuple(r)[4:] for r in outcomes.prediction_fairness(log, people).collect()}
    assert found == {("segment", "a"): (2, 0.5, 0.5, 0.5, None, 0.0), ("segment", "b"): (1, 0.0, 1.0, None, 0.0, 0.5), ("age_decade", "10"): (2, 0.5, 0.5, 0.5, None, 0.0),
                     ("city", "évry"): (3, 2 / 3, 1 / 3, 0.5, 1.0, 1 / 3 - 0.5)}


def test_campaign_ranks_customers_by_their_latest_prediction(spark):
    at = T(2025, 5, 5)
    log = spark.createDataFrame([(1, 1, "m", 1, at, 1, 0.6, None), (2, 1, "m", 2, at, 1, 0.7, None), (3, 2, "m", 1, at, 1, 0.8, None), (4, 3, "m", 1, at, 1, 0.9, None),
                                 (5, 3, "m", 1, at + dt.timedelta(1), 0, 0.9, None), (6, 4, "m", 1, at, 1, 0.9, None), (7, 4, "m", 1, at + dt.timedelta(1), None, None, None)], LOG)
    features = spark.createDataFrame([(1, 1500.001, 3, 1), (2, 1500.0, 4, 1), (3, 9000.0, 1, 1), (4, 2000.0, 9, 1), (5, 9999.0, 1, 1)],
                                     "customer_id long, total_spend_30d double, days_since_last_transaction int, is_high_value int")
    assert [tuple(r)[:4] for r in purchase_review.campaign_list(log, features).orderBy("campaign_rank").collect()] == [(1, 4, 0.9, 1), (2, 1, 0.7, 2), (3, 2, 0.8, 1)]


def test_lookups_are_repeated_from_keys_with_the_saved_rules(spark, scratch):
    """Made-up events around the edges of the window, and cities in other spellings."""
    store = customer_jobs.open_store(spark, "lookups", scratch)
    day = D(2025, 5, 31)
    events = [(1, "a", "s", T(2025, 5, 1)), (1, "a", "s", T(2025, 5, 1)), (1, "b", None, T(2025, 5, 30, 23, 59)), (1, "c", "t", T(2025, 5, 31)), (1, "d", "u", T(2025, 4, 30, 23))]
    tables = {
        "web_events": spark.createDataFrame(events, "customer_id long, event_id string, session_id string, event_ts timestamp"),
        "customer_features": spark.createDataFrame([(1, 5.0, 3)], "customer_id long, total_spend_30d double, days_since_last_transaction int"),
        "city_profile": spark.createDataFrame([("évry", 7, 2.5)], "city string, city_customers long, city_avg_income double"),
    }
    lookups.save_lookups(store, "set", customer_jobs.CHURN_LOOKUPS[:1])
    lookups.save_lookups(store, "set", customer_jobs.CHURN_LOOKUPS)
    saved = lookups.load_lookups(store, "set")
    rows = spark.createDataFrame([(1, day, " ÉVRY"), (1, day, " ÉVRY"), (2, day, None)], "customer_id long, label_date date, city string")
    found = sorted(map(tuple, lookups.attach_features(rows, saved, tables.get).drop("label_date", "city").collect()))
    assert found == [(1, 5.0, 3, 2, 1, 7, 2.5)] * 2 + [(2, None, None, 0, 0, None, None)]


def test_a_stopped_erasure_keeps_its_decision(spark, scratch, data_root, monkeypatch):
    folder, write = f"{data_root}/odd", FeatureStore.overwrite

    def stopped(self, name, *args, **kwargs):
        if name == "churn_labels":
            raise KeyboardInterrupt("stopped")
        return write(self, name, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(FeatureStore, "overwrite", stopped)
        erasure.erase_lapsed_customers(spark, folder, store_root=scratch)
    with monkeypatch.context() as patched:
        patched.setattr(erasure, "lapsed_customers", None)  # settled before the stop
        report = erasure.erase_lapsed_customers(spark, folder, store_root=scratch)
    assert rows_of(report) == rows_of(erasure.erase_lapsed_customers(spark, folder)) and report.count() == 9


def test_customers_lapse_by_any_version_of_their_purchases(spark):
    people = spark.createDataFrame([(1, 30, D(2024, 12, 31)), (2, 30, D(2024, 12, 31)), (3, 30, D(2025, 1, 1)), (4, 30, D(2020, 1, 1))], SHOPPERS)
    bought = purchases(spark, [(T(2025, 1, 1), 1, 1, 5.0, D(2024, 12, 31)), (T(2025, 1, 1), 2, 2, 5.0, D(2025, 1, 1)), (T(2025, 1, 2), 2, 2, 5.0, D(2024, 1, 1))])
    assert sorted(r[0] for r in erasure.lapsed_customers(people, bought, "2026-01-01", 365).collect()) == [1, 4]

"""The backtest uses nothing from after its dates, and its models equal those fitted one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnforge.operators import models
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.plans import backtest

from .test_nightly import PURCHASES, SHOPPERS, D, T

LABELS = "customer_id long, label_date date, churn_label int"


def test_features_are_those_known_on_the_label_date(spark):
    """Made-up versions of two purchases around two label dates."""
    people = spark.createDataFrame([(1, 30, D(2025, 1, 1)), (2, 40, D(2025, 1, 1))], SHOPPERS)
    rows = [(T(2025, 3, 1), 1, 1, 10.0, D(2025, 3, 1)), (T(2025, 3, 5), 1, 1, 99.0, D(2025, 3, 1)), (T(2025, 3, 9), 1, 2, 99.0, D(2025, 3, 1)),
            (T(2025, 3, 4, 23), 2, 1, 5.0, D(2025, 3, 4)), (T(2025, 3, 5), None, 1, 1.0, D(2025, 3, 5))]
    bought = spark.createDataFrame([(*r, "web", 1, False, 0.0) for r in rows], PURCHASES)
    labels = spark.createDataFrame([(1, D(2025, 3, 5), 0), (1, D(2025, 3, 6), 1), (1, D(2025, 3, 10), 1), (2, D(2025, 3, 6), 0), (9, D(2025, 3, 6), 0)], LABELS)
    found = {(r.customer_id, r.label_date.day): (r.total_transactions_30d, r.total_spend_30d, r.days_since_last_transaction)
             for r in backtest.features_at_labels(labels, people, bought).collect()}
    assert found == {(1, 5): (2, 15.0, 1), (1, 6): (2, 105.0, 1), (1, 10): (1, 6.0, 5), (2, 6): (0, 0.0, 999)}


def test_each_cutoff_matches_a_model_of_its_own(spark, scratch):
    rng, start, cutoffs = random.Random(2), D(2025, 3, 2), [D(2025, 3, 2), D(2025, 3, 9), D(2025, 3, 16), D(2025, 3, 23)]
    people = [(i, rng.randrange(18, 90) if i % 20 else None, D(2024, 1, 1) + dt.timedelta(rng.randrange(300))) for i in range(300)]
    bought = [(T(2025, 1, 1), i, i % 300, float(rng.randrange(1, 400)), D(2024, 12, 1 + i % 28), "web", 1, False, 0.0) for i in range(900)]
    labels = [(i, start + dt.timedelta(rng.randrange(0 if i < 250 else -5, 20) if i < 250 else -3), int(rng.random() < ((people[i][1] or 50) / 120))) for i in range(300)]
    labels += [labels[0], (999, D(2025, 3, 3), 1)]
    tables = spark.createDataFrame(labels, LABELS), spark.createDataFrame(people, SHOPPERS), spark.createDataFrame(bought, PURCHASES)
    rows = backtest.backtest(*tables, cutoffs, f"{scratch}/labels").collect()
    known = {i for i, age, _ in people if age is not None}
    unique = set(labels)
    for row, cutoff in zip(rows, cutoffs, strict=True):
        before = [x for x in unique if x[1] < cutoff]
        week = [x for x in unique if cutoff <= x[1] < cutoff + dt.timedelta(7)]
        assert row.n_train == sum(x[0] in known for x in before) and row.n_test == sum(x[0] in known for x in week)
        assert row.n_excluded == len(before) + len(week) - row.n_train - row.n_test
    assert rows[3].n_test == 0 and tuple(rows[3])[4:] == (None,) * 6
    data = spark.read.parquet(f"{scratch}/labels").where("complete").select("period", "churn_label", "customer_id", *FEATURE_COLUMNS)
    alone = models.evaluate(models.churn_probability(models.fit_logistic(data.where("period < 2")), data.where(F.col("period") == 2))).first()
    assert tuple(rows[1])[5:] == pytest.approx(tuple(alone), abs=1e-6)

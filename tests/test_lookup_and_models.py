"""Point-in-time lookups, splits, weights and models against brute-force versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.operators import logistic_batch, models
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.operators.lookup import point_in_time_lookup
from churnforge.sources.raw import RAW_SCHEMAS, read_raw


def test_point_in_time_never_uses_a_later_row(spark, data_root):
    labels = read_raw(spark, f"{data_root}/odd", "churn_labels")
    history = read_raw(spark, f"{data_root}/odd", "feature_snapshots")
    got = point_in_time_lookup(labels, history).collect()
    assert len(got) == labels.count()
    hist = {}
    for r in history.collect():
        hist.setdefault(r.customer_id, []).append(r)
    for r in got:
        label_ts = dt.datetime(r.label_date.year, r.label_date.month, r.label_date.day)
        candidates = [h.feature_ts for h in hist.get(r.customer_id, []) if h.feature_ts <= label_ts]
        assert r.feature_ts == (max(candidates) if candidates else None)


def test_point_in_time_at_midnight_and_copies(spark):
    h = [(1, dt.datetime(2025, 12, 1, 0, 0), 30, 1, 1, 1.0, 1.0, 1, 0, 0),
         (1, dt.datetime(2025, 12, 1, 0, 0, 1), 31, 1, 1, 1.0, 1.0, 1, 0, 0)]
    labels = spark.createDataFrame([(1, dt.date(2025, 12, 1), 1)] * 2 + [(2, dt.date(2025, 12, 1), 0)], RAW_SCHEMAS["churn_labels"])
    got = point_in_time_lookup(labels, spark.createDataFrame(h, RAW_SCHEMAS["feature_snapshots"])).collect()
    assert sorted((r.customer_id, r.age) for r in got) == [(1, 30), (1, 30), (2, None)]


def _newton(x, y, c=1.0):
    n, k = len(y), 2
    v = np.array([n / (k * (y == cls).sum()) for cls in y])
    xb = np.hstack([x, np.ones((n, 1))])
    ys = 2 * y - 1
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0
    for _ in range(100):
        s = 1 / (1 + np.exp(ys * (xb @ w)))
        g = reg @ w - c * xb.T @ (v * ys * s)
        h = reg + c * xb.T @ (xb * (v * s * (1 - s))[:, None])
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def made_up_examples(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(18, 80, n), rng.integers(1, 2000, n), rng.poisson(5, n), rng.gamma(2, 300, n),
                         rng.gamma(2, 50, n), rng.integers(0, 400, n), rng.integers(0, 2, n), rng.integers(0, 2, n)]).astype(float)
    logit = -1 + 0.01 * x[:, 5] - 0.2 * x[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i + 1, *map(float, x[i]), int(y[i])) for i in range(n)]
    schema = "customer_id bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", churn_label int"
    return spark.createDataFrame(rows, schema), x, y


def test_mllib_logistic_matches_newton(spark):
    df, x, y = made_up_examples(spark)
    model = models.fit_logistic(df)
    got = np.array([c for _, c in models.coefficients(model)])
    want = _newton(x, y)
    assert np.allclose(got, want, rtol=1e-4, atol=1e-7)


def test_batched_newton_matches_single_fits(spark):
    df, x, y = made_up_examples(spark, seed=2)
    folds = df.withColumn("_fold", (F.col("customer_id") % 3).cast("int"))
    hold = [-1, 0, 1]
    w = logistic_batch.fit_many(folds, FEATURE_COLUMNS, "churn_label", "_fold", hold, [1.0, 0.05, 2.0])
    assert np.allclose(w[0], _newton(x, y, 1.0), rtol=1e-6, atol=1e-9)
    keep = (np.arange(1, len(y) + 1) % 3) != 0
    assert np.allclose(w[1], _newton(x[keep], y[keep], 0.05), rtol=1e-6, atol=1e-9)
    acc = logistic_batch.held_out_accuracy(folds, FEATURE_COLUMNS, "churn_label", "_fold", [0], w[1:2])
    xb = np.hstack([x[~keep], np.ones(((~keep).sum(), 1))])
    assert acc[0] == pytest.approx(((xb @ w[1] > 0).astype(int) == y[~keep]).mean())


def test_evaluation_and_scoring_keep_unscorable_keys(spark, scratch):
    import uuid

    from churnforge.plans.model_jobs import score_keys
    from churnforge.store import FeatureStore
    from churnforge.store.models import ModelRegistry

    df, _, _ = made_up_examples(spark, seed=4)
    model = models.fit_logistic(df)
    metrics = models.evaluate(models.churn_probability(model, df)).first()
    assert 0 <= metrics.accuracy <= 1 and 0 <= metrics.roc_auc <= 1
    store = FeatureStore(spark, scratch, namespace=f"m_{uuid.uuid4().hex[:8]}")
    registry = ModelRegistry(store)
    version = registry.save("churn_model", model, FEATURE_COLUMNS, df.select(*FEATURE_COLUMNS).schema)
    assert version == 1 and registry.next_version("churn_model") == 2
    features = df.drop("churn_label").withColumn("age", F.when(F.col("customer_id") == 2, None).otherwise(F.col("age")))
    keys = spark.createDataFrame([(1,), (1,), (2,), (999,)], "customer_id bigint")
    out = {r.customer_id: r for r in score_keys(registry, store, keys, features).collect()}
    assert set(out) == {1, 2, 999}
    assert out[2].prediction is None and out[999].probability is None
    assert out[1].prediction == int(out[1].probability > 0.5) and out[1].model_version == 1

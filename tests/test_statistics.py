"""Distributed statistics against brute-force versions on made-up rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.running import running_sums_before
from churnforge.operators.drift import ks_feature_drift, ks_p_value
from churnforge.operators.monitoring import roc_auc_by_group
from churnforge.sources.raw import RAW_SCHEMAS, nan_to_null


def interp_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("buckets", [1, 4, 128])
def test_exact_percentiles_match_sorting(spark, buckets):
    rng = np.random.default_rng(7)
    g = rng.integers(0, 4, 3000)
    v = np.round(rng.exponential(50, 3000), 1)
    v[::11] = 5.0  # many ties
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[::13, "v"] = None  # nulls are ignored
    df = nan_to_null(spark.createDataFrame(pdf)).union(spark.createDataFrame([(9, None)], "g long, v double"))
    got = {r.g: (r.p0, r.p50, r.p95, r.p100) for r in
           exact_percentiles(df, ["g"], "v", [0.0, 0.5, 0.95, 1.0], ["p0", "p50", "p95", "p100"], buckets).collect()}
    assert 9 not in got  # a group with only nulls has no percentile row
    for key in range(4):
        vals = pdf[(pdf.g == key) & pdf.v.notna()].v.tolist()
        want = tuple(interp_quantile(vals, q) for q in (0.0, 0.5, 0.95, 1.0))
        assert got[key] == pytest.approx(want, rel=1e-12)


def test_global_percentile_of_single_value(spark):
    df = spark.createDataFrame([(3.0,)], "v double")
    assert exact_percentiles(df, [], "v", [0.95], ["p"]).first().p == 3.0
    empty = spark.createDataFrame([], "v double")
    assert exact_percentiles(empty, [], "v", [0.95], ["p"]).count() == 0


def test_running_sums_match_cumsum(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "o": rng.permutation(500).astype(float), "x": rng.integers(0, 9, 500)})
    out = running_sums_before(spark.createDataFrame(pdf), ["g"], "o", ["x"], buckets=8).toPandas()
    for _, r in out.iterrows():
        same = pdf[(pdf.g == r.g) & (pdf.o < r.o)]
        assert r.x_before == same.x.sum()
        assert r.x_total == pdf[pdf.g == r.g].x.sum()


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(400), 2)  # ties
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"m": 1, "score": scores, "label": labels}))
    r = roc_auc_by_group(df, ["m"]).first()
    assert r.positives == labels.sum() and r.negatives == (1 - labels).sum()
    assert r.roc_auc == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    one_class = spark.createDataFrame([(1, 0.3, 1), (1, 0.5, 1)], "m int, score double, label int")
    assert roc_auc_by_group(one_class, ["m"]).first().roc_auc is None


def brute_ks(a, b):
    xs = sorted(set(a) | set(b))
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in xs)


def test_ks_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    split = dt.datetime(2025, 12, 1)
    for i in range(300):
        base = i % 2 == 0
        ts = split - dt.timedelta(days=3) if base else split + dt.timedelta(hours=i)
        spend = float(np.round(rng.normal(100 if base else 115, 20), 0))
        age = None if i % 17 == 0 else int(rng.integers(20, 60))
        rows.append((i, ts, age, 10, 1, spend, spend, 5, 0, 0))
    df = spark.createDataFrame(rows, RAW_SCHEMAS["feature_snapshots"])
    out = {r.feature_name: r for r in ks_feature_drift(df).collect()}
    base = [r for r in rows if r[1] < split]
    cur = [r for r in rows if r[1] >= split]
    for name, idx in [("total_spend_30d", 5), ("age", 2)]:
        a = [r[idx] for r in base if r[idx] is not None]
        b = [r[idx] for r in cur if r[idx] is not None]
        d = brute_ks(a, b)
        lam = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
        p = 1.0 if lam < 0.2 else min(max(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101)), 0), 1)
        assert out[name].ks_statistic == pytest.approx(d, abs=1e-12)
        assert out[name].p_value == pytest.approx(p, abs=1e-9)
        assert out[name].drift_detected == (p < 0.05)
        assert out[name].baseline_mean == pytest.approx(sum(a) / len(a))
    assert out["customer_tenure_days"].ks_statistic == 0.0 and out["customer_tenure_days"].p_value == 1.0
    assert out["customer_tenure_days"].drift_percentage == 0.0


def test_ks_with_an_empty_side(spark):
    rows = [(1, dt.datetime(2025, 11, 1), 30, 10, 1, 5.0, 5.0, 5, 0, 0)]
    out = ks_feature_drift(spark.createDataFrame(rows, RAW_SCHEMAS["feature_snapshots"])).collect()
    assert all(r.ks_statistic is None and r.p_value is None and r.drift_detected is False for r in out)


def test_ks_p_value_series(spark):
    from pyspark.sql import functions as F

    vals = spark.range(1).select(ks_p_value(F.lit(0.1)).alias("a"), ks_p_value(F.lit(1.0)).alias("b"),
                                 ks_p_value(F.lit(3.0)).alias("c")).first()
    assert vals.a == 1.0
    assert vals.b == pytest.approx(0.26999967, abs=1e-7)
    assert vals.c < 1e-7


def test_copies_round_trip_with_a_large_group(spark):
    from churnforge.functions.copies import count_copies, expand_copies

    rows = [(1, "a")] * 2500 + [(2, "b")] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    counted = count_copies(df)
    assert sorted((r.k, r._copies) for r in counted.collect()) == [(1, 2500), (2, 3), (3, 1)]
    back = expand_copies(counted, "_copies", "_i", chunk=700)
    assert back.count() == len(rows)
    numbered = sorted(r._i for r in back.where("k = 1").collect())
    assert numbered == list(range(2500))


def test_ordered_positions_with_a_hot_first_value(spark):
    from churnforge.functions.running import ordered_positions

    rows = [(dt.date(2026, 1, 5), i) for i in range(900)] + [(dt.date(2026, 1, 2), 5000 + i) for i in range(40)]
    rows += [(dt.date(2026, 2, 1), 7)]
    df = spark.createDataFrame(rows, "d date, id long")
    got = {(r.d, r.id): r.pos for r in ordered_positions(df, "d", "id", "pos", buckets=8).collect()}
    want = {key: i for i, key in enumerate(sorted(rows))}
    assert got == want

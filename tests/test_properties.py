"""Property tests on generated small inputs (made-up rows), compared with plain-Python versions."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnforge.functions.quantiles import exact_percentiles
from churnforge.operators.features import customer_features
from churnforge.sources.purchases import current_purchases
from churnforge.sources.raw import RAW_SCHEMAS

SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2025, 1, 1)

purchase_rows = st.lists(
    st.tuples(
        st.integers(0, 30),                      # change time (minutes after BASE)
        st.one_of(st.none(), st.integers(1, 6)),  # transaction id
        st.one_of(st.none(), st.integers(1, 4)),  # customer id
        st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100)),
        st.integers(0, 400),                      # purchase day offset
    ),
    max_size=25,
)


def to_purchases(spark, rows):
    full = [(BASE + dt.timedelta(minutes=m), tid, cid, amt, dt.date(2025, 1, 1) + dt.timedelta(days=d), "web", 1, False, 0.0)
            for m, tid, cid, amt, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["purchases"]), full


def brute_current(full):
    rows = list(dict.fromkeys(full))  # exact repeats once
    keyed = {}
    for r in rows:
        if r[1] is not None:
            keyed.setdefault(r[1], []).append(r)
    latest = []
    for versions in keyed.values():
        top = max(v[0] for v in versions)
        latest.append([v for v in versions if v[0] == top])
    return [r for r in rows if r[1] is None], latest


@settings(**SETTINGS)
@given(purchase_rows)
def test_current_purchases_property(spark, rows):
    df, full = to_purchases(spark, rows)
    got = [tuple(r) for r in current_purchases(df).collect()]
    unkeyed, latest = brute_current(full)
    assert sorted((r for r in got if r[1] is None), key=repr) == sorted(unkeyed, key=repr)
    keyed_got = [r for r in got if r[1] is not None]
    assert len(keyed_got) == len(latest)
    for candidates in latest:
        assert sum(1 for r in keyed_got if r in candidates) == 1


@settings(**SETTINGS)
@given(purchase_rows)
def test_customer_features_property(spark, rows):
    df, full = to_purchases(spark, rows)
    customers = spark.createDataFrame([(c, 30, dt.date(2024, 1, 1), None, None, None, None, None) for c in (1, 2, 3)],
                                      RAW_SCHEMAS["shoppers"])
    got = {r.customer_id: r for r in customer_features(customers, df, "2026-01-01").collect()}
    unkeyed, latest = brute_current(full)
    if any(len(c) > 1 for c in latest):
        return  # distinct versions tied on change time: either may win, so the totals are not fixed
    current = unkeyed + [c[0] for c in latest]
    for cid in (1, 2, 3):
        mine = [r for r in current if r[2] == cid]
        amounts = [r[3] for r in mine if r[3] is not None]
        row = got[cid]
        assert row.total_transactions_30d == sum(1 for r in mine if r[1] is not None)
        assert math.isclose(row.total_spend_30d, round(sum(amounts), 2), abs_tol=1e-9)
        assert math.isclose(row.avg_transaction_value_30d, round(sum(amounts), 2) / len(amounts) if amounts else 0.0, abs_tol=1e-9)
        last = max((r[4] for r in mine), default=None)
        assert row.days_since_last_transaction == ((dt.date(2026, 1, 1) - last).days if last else 999)


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=60), st.sampled_from([1, 3, 16]))
def test_exact_percentiles_property(spark, values, buckets):
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "v double")
    rows = exact_percentiles(df, [], "v", [0.0, 0.25, 0.95, 1.0], ["a", "b", "c", "d"], buckets).collect()
    clean = sorted(v for v in values if v is not None)
    if not clean:
        assert rows == []
        return
    want = [float(np.quantile(clean, q, method="linear")) for q in (0.0, 0.25, 0.95, 1.0)]
    assert [rows[0][k] for k in "abcd"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_hot_customer_holding_a_third_of_purchases(spark):
    rng = np.random.default_rng(9)
    n = 3000
    cids = np.where(np.arange(n) % 3 == 0, 1, rng.integers(2, 200, n))
    amounts = np.round(rng.gamma(2, 80, n), 2)
    rows = [(BASE, i + 1, int(c), float(a), dt.date(2025, 1, 1) + dt.timedelta(days=int(i % 300)), "web", 1, False, 0.0)
            for i, (c, a) in enumerate(zip(cids, amounts))]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["purchases"]).repartition(6)
    customers = spark.createDataFrame([(c, 30, dt.date(2024, 1, 1), None, None, None, None, None) for c in range(1, 200)],
                                      RAW_SCHEMAS["shoppers"])
    got = {r.customer_id: r for r in customer_features(customers, df).collect()}
    hot = [r for r in rows if r[2] == 1]
    assert got[1].total_transactions_30d == len(hot) == n // 3
    assert math.isclose(got[1].total_spend_30d, round(sum(r[3] for r in hot), 2), abs_tol=1e-6)

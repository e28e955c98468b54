"""Customer features on small hand-built tables (made-up rows for the test), including odd rows."""

import datetime as dt

import pytest

from churnforge.operators.features import churn_label_draw, churn_risk_score, customer_features
from churnforge.operators.quality import FeatureValidationError, validate_features
from churnforge.sources.purchases import current_purchases
from churnforge.sources.raw import RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def customers(spark, rows):
    full = [(cid, age, since, seg, None, None, None, None) for cid, age, since, seg in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["shoppers"])


def purchases(spark, rows):
    full = [(ts, tid, cid, amt, d, "web", 1, False, 0.0) for ts, tid, cid, amt, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["purchases"])


def test_one_customer_one_purchase(spark):
    c = customers(spark, [(1, 25, D(2023, 1, 1), "mid_stable")])
    p = purchases(spark, [(TS(2025, 12, 31), 1, 1, 100.0, D(2025, 12, 31))])
    rows = customer_features(c, p, "2026-01-01").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_transactions_30d, r.total_spend_30d, r.avg_transaction_value_30d) == (1, 100.0, 100.0)
    assert r.days_since_last_transaction == 1
    assert r.customer_tenure_days == (D(2026, 1, 1) - D(2023, 1, 1)).days


def test_defaults_for_customers_without_purchases(spark):
    c = customers(spark, [(i, 30, D(2025, 1, 1), None) for i in range(1, 11)])
    p = purchases(spark, [])
    rows = customer_features(c, p).collect()
    assert len(rows) == 10
    assert {(r.total_transactions_30d, r.total_spend_30d, r.avg_transaction_value_30d, r.days_since_last_transaction,
             r.is_high_value, r.is_frequent_buyer) for r in rows} == {(0, 0.0, 0.0, 999, 0, 0)}


def test_current_purchase_rule_and_odd_rows(spark):
    c = customers(spark, [(1, None, D(2027, 1, 1), None), (2, 150, D(2020, 1, 1), "x")])
    p = purchases(spark, [
        (TS(2025, 1, 1), 10, 1, 50.0, D(2025, 1, 1)),
        (TS(2025, 1, 2), 10, 1, 70.0, D(2025, 1, 1)),  # correction replaces the first version
        (TS(2025, 1, 2), 10, 1, 70.0, D(2025, 1, 1)),  # exact repeat counts once
        (TS(2025, 2, 1), None, 1, 5.0, D(2025, 2, 1)),  # no id: counted in spend, not in the count
        (TS(2025, 2, 1), None, 1, 5.0, D(2025, 2, 1)),  # exact repeat of a row without id
        (TS(2025, 3, 1), 11, 1, None, D(2026, 2, 1)),  # null amount, future date
        (TS(2025, 3, 1), 12, 3, 999.0, D(2025, 3, 1)),  # unknown customer
        (TS(2025, 3, 1), 13, None, 999.0, D(2025, 3, 1)),  # null customer
    ])
    assert current_purchases(p).count() == 5
    r = {x.customer_id: x for x in customer_features(c, p, "2026-01-01").collect()}
    assert set(r) == {1, 2}
    one = r[1]
    assert one.total_transactions_30d == 2
    assert one.total_spend_30d == 75.0
    assert one.avg_transaction_value_30d == 37.5
    assert one.days_since_last_transaction == -31
    assert one.customer_tenure_days < 0 and one.age is None
    assert r[2].age == 150 and r[2].total_transactions_30d == 0


def test_windowed_features_cover_only_the_window(spark):
    c = customers(spark, [(1, 40, D(2020, 1, 1), None)])
    p = purchases(spark, [
        (TS(2025, 1, 1), 1, 1, 600.0, D(2025, 12, 3)),  # inside (as_of - 30, as_of]
        (TS(2025, 1, 1), 2, 1, 600.0, D(2025, 12, 2)),  # as_of - 30: the excluded lower edge
        (TS(2025, 1, 1), 3, 1, 600.0, D(2026, 1, 2)),  # after as_of
    ])
    r = customer_features(c, p, "2026-01-01", window_days=30).first()
    assert (r.total_transactions_30d, r.total_spend_30d, r.is_high_value) == (1, 600.0, 0)
    assert r.days_since_last_transaction == -1


def test_flag_thresholds_on_both_sides(spark):
    c = customers(spark, [(1, 30, D(2020, 1, 1), None), (2, 30, D(2020, 1, 1), None)])
    rows = [(TS(2025, 1, 1), i, 1, 250.0, D(2025, 6, 1)) for i in range(1, 5)]  # 4 purchases, 1000.00 spend
    rows += [(TS(2025, 1, 1), 100 + i, 2, 200.01, D(2025, 6, 1)) for i in range(5)]  # 5 purchases, 1000.05
    f = {x.customer_id: x for x in customer_features(c, purchases(spark, rows)).collect()}
    assert (f[1].is_high_value, f[1].is_frequent_buyer) == (0, 0)
    assert (f[2].is_high_value, f[2].is_frequent_buyer) == (1, 1)


def test_validation_passes_and_fails_in_rule_order(spark):
    schema = "customer_id bigint, age int, customer_tenure_days int, total_transactions_30d bigint, " \
             "total_spend_30d double, avg_transaction_value_30d double, days_since_last_transaction int, " \
             "is_high_value int, is_frequent_buyer int"
    ok = spark.createDataFrame([(1, 30, 365, 5, 500.0, 100.0, 2, 0, 1)], schema)
    assert validate_features(ok) is True
    assert validate_features(spark.createDataFrame([], schema)) is True
    with pytest.raises(FeatureValidationError, match="Invalid age"):
        validate_features(spark.createDataFrame([(1, 150, 365, 5, 500.0, 100.0, 2, 0, 1)], schema))
    with pytest.raises(FeatureValidationError, match="Null values"):
        validate_features(spark.createDataFrame([(1, 150, 365, 5, -1.0, None, 2, 0, 1)], schema))
    with pytest.raises(FeatureValidationError, match="Negative spend"):
        validate_features(spark.createDataFrame([(1, 18, 365, 5, -0.01, 1.0, 2, 0, 1)], schema))


def test_risk_score_terms_and_clipping(spark):
    c = customers(spark, [
        (1, 30, D(2025, 12, 20), "senior_declining"),  # 0.10 + 0.60 + 0.20 + 0.15 + 0.20 = 1.25 -> 0.95
        (2, 30, D(2020, 1, 1), "young_active"),
        (3, 30, D(2020, 1, 1), None),
    ])
    p = purchases(spark, [(TS(2025, 12, 1), i, 2, 60.0, D(2025, 12, 1)) for i in range(1, 3)]
                  + [(TS(2025, 12, 1), 9, 3, 100.0, D(2025, 11, 2))])
    s = {r.customer_id: r.churn_risk_score for r in churn_risk_score(c, p).collect()}
    assert s[1] == 0.95
    assert s[2] == 0.0  # 0.10 + 0 (two recent) + 0 (spend 120) - 0.15, clipped at 0
    assert s[3] == 0.40  # 0.10 + 0.30 (one recent, on the day as_of - 60) + 0 (spend 100 is not below 100)


def test_label_draw_is_layout_independent(spark):
    c = customers(spark, [(i, 30, D(2020, 1, 1), "mid_stable") for i in range(1, 401)])
    p = purchases(spark, [])
    a = sorted(churn_label_draw(c, p).collect())
    b = sorted(churn_label_draw(c.repartition(7).orderBy("age"), p).collect())
    assert a == b
    total = sum(r.churn_label for r in a)
    expected = sum(r.churn_probability for r in a)
    var = sum(r.churn_probability * (1 - r.churn_probability) for r in a)
    assert abs(total - expected) <= 4 * var ** 0.5


def test_preview_latest_with_a_day_window(spark):
    from churnforge.operators.profiling import preview_latest

    p = purchases(spark, [(TS(2025, 1, 1), i, 1, 1.0, D(2025, 12, 31) - dt.timedelta(days=i)) for i in range(20)])
    assert [r.transaction_id for r in preview_latest(p, 3).collect()] == [0, 1, 2]
    assert [r.rank for r in preview_latest(p, 10, days=4).collect()] == [1, 2, 3, 4, 5]


def test_rows_load_with_declared_schema(spark):
    from churnforge.sources.raw import rows_to_frame

    # made-up catalog rows; the NaN cost stands for a missing value from an upstream frame
    rows = [(1, "p1", "Books", 10.0, float("nan"), 5), (2, "p2", "Toys", 20.0, 12.0, 7)]
    df = rows_to_frame(spark, rows, "products", drop=("stock_quantity",))
    assert "stock_quantity" not in df.columns
    assert sorted((r.product_id, r.cost) for r in df.collect()) == [(1, None), (2, 12.0)]

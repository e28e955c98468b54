"""Generators: exact row laws, layout independence and distributions within 4 standard errors."""

import math

import pytest
from pyspark.sql import functions as F

from churnforge.generate import activity, catalog, corruption, customers
from churnforge.operators.features import customer_features
from churnforge.operators.quality import FeatureValidationError, validate_features
from churnforge.sources.raw import read_raw


def test_customers_laws_and_shares(spark):
    n = 6000
    df = customers.gen_customers(spark, n, 42, "2026-01-01").cache()
    assert df.count() == n and df.agg(F.min("customer_id"), F.max("customer_id")).first() == (1, n)
    assert df.where((F.col("age") < 18) | (F.col("age") > 80)).count() == 0
    rows = df.groupBy("segment").agg(F.count("*").alias("c"), F.avg("age").alias("a"),
                                     F.min(F.datediff(F.lit("2026-01-01"), "customer_since_date")).alias("lo"),
                                     F.max(F.datediff(F.lit("2026-01-01"), "customer_since_date")).alias("hi")).collect()
    for r in rows:
        share, mean, sd, lo, hi = customers.BASIC_SEGMENTS[r.segment]
        assert abs(r.c - n * share) <= 4 * math.sqrt(n * share * (1 - share))
        assert lo <= r.lo and r.hi < hi
        assert abs(r.a - (mean - 0.5)) <= 4 * sd / math.sqrt(r.c) + 0.1
    again = customers.gen_customers(spark, n, 42, "2026-01-01", partitions=13)
    assert df.exceptAll(again).count() == 0


def test_transactions_laws(spark):
    cust = customers.gen_customers(spark, 2000, 42, "2026-01-01")
    tx = activity.gen_transactions(cust, 42, "2026-01-01").cache()
    m = tx.count()
    assert tx.agg(F.min("transaction_id"), F.max("transaction_id"), F.countDistinct("transaction_id")).first() == (1, m, m)
    assert tx.where((F.col("amount") < 10) | (F.col("amount") > 5000)).count() == 0
    joined = tx.join(cust, "customer_id")
    assert joined.where((F.col("transaction_date") < F.col("customer_since_date")) |
                        (F.col("transaction_date") > F.lit("2026-01-01"))).count() == 0
    with pytest.raises(activity.GeneratorError):
        activity.gen_transactions(cust, days_range=60)


def test_daily_metrics_laws(spark):
    df = activity.gen_daily_metrics(spark, 365, 42, "2026-01-01").orderBy("date").collect()
    assert len(df) == 365 and str(df[-1].date) == "2026-01-01"
    assert all((b.date - a.date).days == 1 for a, b in zip(df, df[1:]))
    for r in df:
        assert abs(r.avg_transaction_value - r.total_revenue / max(r.transaction_count, 1)) <= 0.01
        if r.transaction_count:
            assert 160 - 0.01 <= r.total_revenue / r.transaction_count <= 240 + 0.01
    weekend = [r.transaction_count for r in df if r.date.weekday() >= 5]
    weekday = [r.transaction_count for r in df if r.date.weekday() < 5]
    assert abs((sum(weekend) / len(weekend)) / (sum(weekday) / len(weekday)) - 1.3) <= 0.05


def test_products_laws(spark):
    df = catalog.gen_products(spark, 3000, 42).collect()
    ranges = {c: (lo, hi) for c, lo, hi in catalog.CATEGORY_PRICES}
    for r in df:
        lo, hi = ranges[r.category]
        assert lo <= r.base_price <= hi
        assert r.cost == round(r.base_price * 0.6 + 1e-9, 2)
        assert 10 <= r.stock_quantity < 1000
        assert r.product_name == f"{r.category}_Product_{r.product_id}"
    for c in ranges:
        cnt = sum(1 for r in df if r.category == c)
        assert abs(cnt - 300) <= 4 * math.sqrt(3000 * 0.1 * 0.9)


def test_segmented_customers_blocks(spark):
    df = customers.gen_segmented_customers(spark, 1005, 42, "2026-01-01").cache()
    ends = dict(customers.detailed_block_ends(1005))
    assert df.count() == ends["new"]
    first = {r.segment: (r.lo, r.hi) for r in df.groupBy("segment").agg(F.min("customer_id").alias("lo"),
                                                                       F.max("customer_id").alias("hi")).collect()}
    assert first["premium"] == (1, ends["premium"])
    assert df.where((F.col("age") < 18) | (F.col("age") > 75) | (F.col("income") < 30000) | (F.col("income") > 200000)).count() == 0


def test_events_respect_subscription(spark):
    seg = customers.gen_segmented_customers(spark, 500, 42, "2026-01-01")
    ev = activity.gen_engagement_events(seg, 42, "2026-01-01")
    bad = ev.join(seg.where(~F.col("email_subscriber")), "customer_id").where(F.col("event_type").startswith("email_"))
    assert bad.count() == 0
    m = ev.count()
    assert ev.agg(F.max("event_id")).first()[0] == m


def test_clickstream_and_ab_test(spark):
    seg = customers.gen_segmented_customers(spark, 300, 42, "2026-01-01")
    clicks = activity.gen_clickstream(seg, 500, 42).collect()
    assert len(clicks) == 500 and {c.event_id for c in clicks} == {f"stream_{i}" for i in range(500)}
    a, o = activity.gen_ab_test(spark, 4000, seed=42)
    rows = o.collect()
    assert len(rows) == 4000
    for r in rows:
        assert (r.conversion_date is None) == (r.converted == 0)
        if r.converted:
            assert 0 <= (r.conversion_date - r.assignment_date).days < 7
        else:
            assert r.conversion_value == 0.0
    t = [r for r in rows if r.variant == "treatment"]
    rate = sum(r.converted for r in t) / len(t)
    assert abs(rate - 0.115) <= 4 * math.sqrt(0.115 * 0.885 / len(t))


def test_seasonal_transactions_have_distinct_products(spark, data_root):
    seg = customers.gen_segmented_customers(spark, 200, 42, "2026-01-01")
    products = read_raw(spark, f"{data_root}/sf0.001", "products")
    tx = catalog.gen_seasonal_transactions(seg, products, 42, "2026-01-01").cache()
    assert tx.where((F.col("num_items") < 1) | (F.col("num_items") > 4)).count() == 0
    assert tx.where(F.col("is_promotion") != (F.col("discount_applied") == 0.2)).count() == 0
    m = tx.count()
    assert tx.agg(F.countDistinct("transaction_id")).first()[0] == m


def test_corruption_counts_and_failing_validation(spark, data_root):
    base = f"{data_root}/sf0.01"  # large enough that floor(n x rate / 2) is above zero
    shoppers = read_raw(spark, base, "shoppers")
    clean = shoppers.where(F.col("age").between(18, 100))
    n = clean.count()
    k = int(n * 0.02 / 2)
    assert k > 0
    bad = corruption.corrupt_customers(clean, 0.02, 42).cache()
    changed = bad.alias("b").join(clean.alias("c"), "customer_id").where(~F.col("b.age").eqNullSafe(F.col("c.age")))
    values = {r.age for r in changed.select("b.age").collect()}
    assert changed.count() <= 2 * k and values <= {None, 150, -5, 999}
    v = [x for x in values if x is not None]
    assert len(v) == 1 and bad.where(F.col("age") == v[0]).count() == k
    purchases = read_raw(spark, base, "purchases")
    neg = corruption.corrupt_purchases(purchases.where(F.col("amount") > 0), 0.02, 42)
    assert neg.where(F.col("amount") < 0).count() == int(purchases.where(F.col("amount") > 0).count() * 0.02)
    with pytest.raises(FeatureValidationError):
        validate_features(customer_features(bad, purchases))


def test_dataset_bundle_is_consistent(spark, scratch):
    from churnforge.generate.dataset import PRESETS, DatasetSize, build_dataset

    assert PRESETS["small"].customers == 1000 and PRESETS["large"].days == 730
    counts = {r.table_name: r.rows for r in build_dataset(spark, f"{scratch}/d", DatasetSize(200, 5, 90, 50)).collect()}
    assert counts["customers"] == 200 and counts["labels"] == 200 and counts["daily_metrics"] == 90
    tx = spark.read.parquet(f"{scratch}/d/transactions")
    known = spark.read.parquet(f"{scratch}/d/customers").select("customer_id")
    assert tx.join(known, "customer_id", "left_anti").count() == 0

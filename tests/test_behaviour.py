"""Baskets, clicks before purchases, unusual amounts, abandoned carts and churn reasons on rows worked out by hand."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.operators import behaviour, models
from churnforge.operators.features import FEATURE_COLUMNS
from churnforge.sources.raw import read_raw
from churnforge.store import FeatureStore
from churnforge.streaming import abandoned_carts, event_ingest
from churnforge.streaming.sources import read_stream

from .helpers import rows_of
from .test_customer_jobs import purchases
from .test_nightly import D, T
from .test_streaming import land_in_parts

EVENTS = "event_id string, customer_id long, event_ts timestamp, received_ts timestamp, event_type string, channel string, session_id string, page_path string"


def events(spark, rows):
    """Made-up events from (customer, time, type), each received at once, or later copies with an id and a delay in hours."""
    full = [(r[3] if len(r) > 3 else f"e{i:02}", r[0], r[1], r[1] + dt.timedelta(hours=r[4] if len(r) > 4 else 0), r[2], "web", None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, EVENTS)


def test_baskets_count_each_product_once(spark):
    lines = [(1, 10, 1), (1, 10, 5), (1, 20, 1), (1, 30, 0), (2, 20, 1), (2, 10, 1), (3, 10, 1), (4, 10, 1), (4, 30, 2), (4, 99, 1), (5, 99, 1)]
    found = behaviour.bought_together(spark.createDataFrame(lines, "transaction_id long, product_id long, quantity int"),
                                      spark.createDataFrame([(10,), (20,), (30,), (40,)], "product_id long"))
    assert rows_of(found) == [(10, 20, 2, 0.5, 1.0, 1), (10, 30, 1, 0.25, 1.0, 2), (20, 10, 2, 1.0, 1.0, 1), (30, 10, 1, 1.0, 1.0, 1)]


def test_purchases_are_credited_to_the_last_click_of_the_week_before(spark):
    clicks = events(spark, [(1, T(2025, 5, 1), "email_click", "a"), (1, T(2025, 5, 8, 23, 59), " EMAIL_CLICK ", "b"), (1, T(2025, 5, 8, 23, 59), "email_click", "c"),
                            (1, T(2025, 5, 9), "email_open", "d"), (1, T(2025, 5, 9), "email_click", "d", 1), (None, T(2025, 5, 8), "email_click", "e")])
    now = T(2025, 6, 1)
    bought = purchases(spark, [(now, 1, 1, 5.0, D(2025, 5, 8)), (now, 2, 1, None, D(2025, 5, 7)), (now, 3, 1, 5.0, D(2025, 5, 15)), (now, 4, 1, 5.0, D(2025, 5, 16)),
                               (now, 5, 1, 5.0, D(2025, 4, 30)), (now, 6, None, 5.0, D(2025, 5, 8)), (now, 7, 2, 5.0, D(2025, 5, 8))])
    found = {r.transaction_id: r.click_id for r in behaviour.email_attribution(bought, clicks).collect()}
    assert found == {1: "c", 2: "a", 3: "c", 4: None, 5: None, 6: None, 7: None}


def test_unusual_amounts_stand_out_from_the_median(spark):
    """Customer 1 has an outlier, 2 too few purchases, 3 no spread."""
    amounts = [(1, a) for a in (10.0, 11.0, 12.0, 13.0, 14.0, 100.0)] + [(2, a) for a in (1.0, 2.0, 3.0, 900.0)] + [(3, a) for a in (5.0, 5.0, 5.0, 5.0, 900.0)]
    for scale in (1.0, 4.0):
        rows = [(T(2025, 5, 1), i, c, a * scale, D(2025, 5, 1)) for i, (c, a) in enumerate(amounts)]
        row, = behaviour.unusual_purchases(purchases(spark, rows)).collect()
        assert (row.transaction_id, row.usual_amount) == (5, 12.5 * scale) and row.score == pytest.approx(0.6745 * 87.5 / 1.5)


def test_carts_are_abandoned_after_a_day_without_cart_or_purchase(spark):
    day = dt.timedelta(days=1)
    at, tick = T(2025, 5, 1, 12), dt.timedelta(microseconds=1)
    rows = [(1, at, "cart_add"), (1, at + day, " ADD_TO_CART"), (1, at + 2 * day + tick, "cart_add"),  # the second is left, then the third
            (2, at, "cart_add"), (2, at + day, "purchase"), (2, at + day, "cart_add"),  # bought at the last moment; a cart event at the time of purchase is not left
            (3, at, "cart_add"), (3, at + tick, "purchase"), (3, at + 2 * tick, "cart_add"), (3, at + 2 * tick, "cart_add"), (3, at + 9 * day, "purchase"),
            (4, T(2025, 12, 31), "cart_add"), (5, T(2025, 12, 31) + tick, "cart_add"), (6, at, "page_view"), (None, at, "cart_add")]
    found = abandoned_carts.abandoned_carts(abandoned_carts.cart_days(event_ingest.first_copies(events(spark, rows))))
    assert sorted(map(tuple, found.collect())) == [(1, at + day, 2), (1, at + 2 * day + tick, 1), (3, at + 2 * tick, 2), (4, T(2025, 12, 31), 1)]


def test_abandoned_carts_are_the_same_however_the_input_is_split(spark, scratch, data_root):
    rows = read_raw(spark, f"{data_root}/odd", "web_events").where("event_id < '6'")
    want = rows_of(abandoned_carts.abandoned_carts(abandoned_carts.cart_days(event_ingest.first_copies(rows))))
    assert want
    store = FeatureStore(spark, f"{scratch}/store", namespace=f"s_{uuid.uuid4().hex[:8]}")
    for part in rows.orderBy(F.col("received_ts").desc()).randomSplit([0.6, 0.4], seed=5):  # the second start goes on after the first
        land_in_parts(part, f"{scratch}/landing", 1, "received_ts")
        stream = read_stream(spark, f"{scratch}/landing", "web_events", files_per_trigger=1, file_pattern="*.parquet")
        abandoned_carts.run_cart_watch(spark, stream, store, f"{scratch}/progress", interval=None).awaitTermination()
    assert rows_of(store.read(abandoned_carts.CARTS)) == want
    abandoned_carts.cart_batch(store, part, 1)  # a replayed batch
    assert rows_of(store.read(abandoned_carts.CARTS)) == want


def test_reasons_add_up_to_the_difference_from_the_average_customer(spark):
    rows = [(1, *[1.0] * 8), (2, *[float(i) for i in range(8)]), (3, None, *[1.0] * 7)]
    features = spark.createDataFrame(rows, ", ".join(["customer_id long", *[f"{c} double" for c in FEATURE_COLUMNS]]))
    terms = [(c, 0.1 * (i - 3)) for i, c in enumerate(FEATURE_COLUMNS)] + [("(intercept)", 0.5)]
    found = models.explain(features, terms).collect()
    odds = {k: 0.5 + sum(w * x for (_, w), x in zip(terms, row, strict=False)) for k, *row in rows[:2]}
    assert len(found) == 16
    for k in (1, 2):
        mine = sorted((r for r in found if r.customer_id == k), key=lambda r: r.reason_rank)
        assert sum(r.contribution for r in mine) == pytest.approx(odds[k] - sum(odds.values()) / 2)
        assert [r.reason_rank for r in mine] == list(range(1, 9)) and mine == sorted(mine, key=lambda r: (-r.contribution, r.feature))
        assert [r.probability for r in mine] == pytest.approx([1 / (1 + math.exp(-odds[k]))] * 8)

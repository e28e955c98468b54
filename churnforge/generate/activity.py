"""Purchases, daily series, engagement events, click bursts and experiments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit, day_start
from churnforge.functions.keyed_random import (
    keyed_exponential,
    keyed_gamma2,
    keyed_int,
    keyed_poisson,
    keyed_uniform,
    weighted_choice,
)
from churnforge.functions.numeric import round_half_up
from churnforge.functions.running import running_sums_before
from churnforge.functions.subquery import attach_row
from churnforge.generate.customers import by_segment

# Purchase count multiplier and mean amount per basic segment.
PURCHASE_MULTIPLIER = {"young_active": 1.5, "mid_stable": 1.0, "senior_declining": 0.5, "new_customer": 0.7}
MEAN_AMOUNT = {"young_active": 150.0, "mid_stable": 250.0, "senior_declining": 180.0, "new_customer": 120.0}
LAPSED_SHARE = 0.15
MIN_AMOUNT, MAX_AMOUNT = 10.0, 5000.0


class GeneratorError(ValueError):
    """Generator settings that cannot produce the promised rows."""


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Consecutive ids 1..m in ``order`` (unique per row), from bucketed running counts."""
    ranked = running_sums_before(df.withColumn("_one", F.lit(1)), [], order, ["_one"])
    return ranked.withColumn(name, (F.col("_one_before") + 1).cast("long")).drop("_one", "_one_before", "_one_total")


def repeat_rows(df: DataFrame, count_col: str, index: str = "_k") -> DataFrame:
    """One row per unit of ``count_col`` with a 1-based index (no rows for a count of 0)."""
    seq = F.when(F.col(count_col) > 0, F.sequence(F.lit(1), F.col(count_col).cast("int"))).otherwise(F.array().cast("array<int>"))
    return df.withColumn(index, F.explode(seq))


def gen_transactions(customers: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF, base_count: float = 15,
                     days_range: int = 365, lapsed_share: float = LAPSED_SHARE) -> DataFrame:
    """Poisson purchase counts by segment; lapsed customers buy [60, R) days ago, others Exp(30) days ago capped
    at R; purchases before the join date are dropped; Gamma(2) amounts by segment clipped to 10..5000."""
    if days_range <= 60:
        raise GeneratorError("the date range must exceed 60 days so lapsed customers have purchase days")
    seg = F.col("segment")
    mean_count = F.lit(float(base_count)) * by_segment(seg, PURCHASE_MULTIPLIER)
    per_customer = customers.select(
        "customer_id", "customer_since_date", "segment",
        keyed_poisson(seed, "n_purchases", mean_count, "customer_id").alias("_n"),
        (keyed_uniform(seed, "lapsed", "customer_id") < lapsed_share).alias("_lapsed"),
    )
    rows = repeat_rows(per_customer, "_n")
    days_ago = F.when(F.col("_lapsed"), keyed_int(seed, "lapsed_days", 60, days_range, "customer_id", "_k")).otherwise(
        F.least(F.floor(keyed_exponential(seed, "recency", 30.0, "customer_id", "_k")), F.lit(days_range))
    )
    amount = F.least(F.greatest(keyed_gamma2(seed, "amount", by_segment(seg, MEAN_AMOUNT), "customer_id", "_k"),
                                F.lit(MIN_AMOUNT)), F.lit(MAX_AMOUNT))
    dated = rows.select(
        "customer_id", "_k", F.date_sub(date_lit(as_of), days_ago.cast("int")).alias("transaction_date"),
        round_half_up(amount, 2).alias("amount"), "customer_since_date",
    ).where(F.col("transaction_date") >= F.col("customer_since_date"))
    numbered = number_rows(dated, ["customer_id", "_k"], "transaction_id")
    return numbered.select("transaction_id", "customer_id", "amount", "transaction_date")


def gen_daily_metrics(spark: SparkSession, days: int = 365, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """D consecutive dates ending on ``as_of``: Poisson counts with trend and weekend uplift, revenue per purchase
    U(160, 240)."""
    idx = spark.range(0, days).withColumnRenamed("id", "i")
    date = F.date_sub(date_lit(as_of), (F.lit(days - 1) - F.col("i")).cast("int"))
    df = idx.withColumn("date", date)
    weekend = F.weekday("date") >= 5
    mean = F.lit(100.0) * (F.lit(1.0) + F.lit(0.2) * F.col("i") / F.lit(float(days))) * F.when(weekend, 1.3).otherwise(1.0)
    counts = df.withColumn("transaction_count", keyed_poisson(seed, "daily_count", mean, "i"))
    revenue = F.col("transaction_count") * F.lit(200.0) * (F.lit(0.8) + F.lit(0.4) * keyed_uniform(seed, "daily_revenue", "i"))
    return counts.select(
        "date", F.col("transaction_count").cast("long"), round_half_up(revenue, 2).alias("total_revenue"),
        round_half_up(revenue / F.greatest(F.col("transaction_count"), F.lit(1)), 2).alias("avg_transaction_value"),
    )


# Engagement events: mean count by segment, and event-type mixes for subscribers and others.
EVENT_MEANS = {"premium": 50.0, "frequent": 40.0}
EVENT_MEAN_OTHER = 20.0
EVENT_TYPES = ["page_view", "email_open", "email_click", "search", "cart_add"]
SUBSCRIBER_MIX = [0.5, 0.2, 0.1, 0.15, 0.05]
NON_SUBSCRIBER_MIX = [0.6, 0.0, 0.0, 0.3, 0.1]


def gen_engagement_events(customers: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF, days_range: int = 365) -> DataFrame:
    """Poisson event counts by segment, Exp(15) days ago capped at R, type mix by e-mail subscription."""
    seg = F.col("segment")
    mean = F.coalesce(by_segment(seg, EVENT_MEANS), F.lit(EVENT_MEAN_OTHER))
    per_customer = customers.select(
        "customer_id", "email_subscriber", "preferred_channel",
        keyed_poisson(seed, "n_events", mean, "customer_id").alias("_n"),
    )
    rows = repeat_rows(per_customer, "_n")
    u = keyed_uniform(seed, "event_type", "customer_id", "_k")
    etype = F.when(F.col("email_subscriber"), weighted_choice(u, list(zip(EVENT_TYPES, SUBSCRIBER_MIX)))).otherwise(
        weighted_choice(u, [(t, w) for t, w in zip(EVENT_TYPES, NON_SUBSCRIBER_MIX) if w > 0])
    )
    days_ago = F.least(F.floor(keyed_exponential(seed, "event_days", 15.0, "customer_id", "_k")), F.lit(days_range))
    events = rows.select(
        "customer_id", "_k", F.date_sub(date_lit(as_of), days_ago.cast("int")).alias("event_date"), etype.alias("event_type"),
        F.col("preferred_channel").alias("channel"),
    )
    return number_rows(events, ["customer_id", "_k"], "event_id").select(
        "event_id", "customer_id", "event_date", "event_type", "channel"
    )


CLICK_TYPES = [("page_view", 0.6), ("product_view", 0.25), ("add_to_cart", 0.1), ("purchase", 0.05)]


def gen_clickstream(customers: DataFrame, num_events: int = 1000, seed: int = 42,
                    now: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Exactly ``num_events`` click events over the day before ``now``; customers drawn with replacement."""
    spark = customers.sparkSession
    indexed = number_rows(customers.select("customer_id"), ["customer_id"], "_idx")
    n_customers = indexed.agg(F.count(F.lit(1)).alias("_n"))
    now_ts = day_start(now) if isinstance(now, str) else F.lit(now)
    events = attach_row(spark.range(0, num_events).withColumnRenamed("id", "_i"), n_customers).select(
        "_i",
        (F.floor(keyed_uniform(seed, "click_customer", "_i") * F.col("_n")) + 1).cast("long").alias("_idx"),
        (now_ts - F.make_interval(mins=keyed_int(seed, "click_minute", 0, 1440, "_i").cast("int"))).alias("event_ts"),
        weighted_choice(keyed_uniform(seed, "click_type", "_i"), CLICK_TYPES).alias("event_type"),
        F.concat(F.lit("session_"), keyed_int(seed, "click_session", 1000, 9999, "_i").cast("string")).alias("session_id"),
    )
    return events.join(indexed, "_idx").select(
        F.concat(F.lit("stream_"), F.col("_i").cast("string")).alias("event_id"), "customer_id", "event_ts", "event_type",
        "session_id",
    )


def gen_ab_test(spark: SparkSession, n: int, control_rate: float = 0.10, lift: float = 0.15, seed: int = 42,
                as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(assignments, outcomes) for ids 1..n: 50/50 variants, conversion at the control rate or rate x (1 + lift),
    Gamma(2) values with mean 130 or 150, conversion 0..6 days after assignment."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    treat = keyed_uniform(seed, "variant", "customer_id") >= 0.5
    base = ids.select(
        "customer_id", F.when(treat, "treatment").otherwise("control").alias("variant"),
        F.date_sub(date_lit(as_of), keyed_int(seed, "assigned", 1, 30, "customer_id").cast("int")).alias("assignment_date"),
    )
    rate = F.when(F.col("variant") == "treatment", control_rate * (1 + lift)).otherwise(control_rate)
    conv = keyed_uniform(seed, "converted", "customer_id") < rate
    value = round_half_up(keyed_gamma2(seed, "value", F.when(F.col("variant") == "treatment", 150.0).otherwise(130.0),
                                       "customer_id"), 2)
    outcomes = base.select(
        "customer_id", "variant", "assignment_date",
        conv.cast("int").alias("converted"),
        F.when(conv, value).otherwise(F.lit(0.0)).alias("conversion_value"),
        F.when(conv, F.date_add("assignment_date", keyed_int(seed, "conv_days", 0, 7, "customer_id").cast("int")))
        .alias("conversion_date"),
    )
    return base, outcomes

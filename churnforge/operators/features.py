"""Customer churn features and labels.

The plan shape is the same for every feature job: aggregate current purchases per customer (partial
aggregation runs map-side, so a customer holding a large share of purchases costs one hash entry per task,
not a hot shuffle partition), then left-join the one-row-per-customer aggregate to the customer table.
Neither side of that join carries a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit
from churnforge.functions.keyed_random import keyed_uniform
from churnforge.functions.numeric import money_mean, money_sum
from churnforge.sources.purchases import CURRENT_PURCHASES_SQL, current_purchases

FEATURE_COLUMNS = [
    "age",
    "customer_tenure_days",
    "total_transactions_30d",
    "total_spend_30d",
    "avg_transaction_value_30d",
    "days_since_last_transaction",
    "is_high_value",
    "is_frequent_buyer",
]
FEATURE_TABLE_COLUMNS = ["customer_id"] + FEATURE_COLUMNS
# Purchase columns the features read; only these travel through the current-version shuffle.
FEATURE_INPUTS = ["customer_id", "amount", "transaction_date"]

# Thresholds of the two behaviour flags and the recency value of a customer who never purchased.
HIGH_VALUE_SPEND = 1000
FREQUENT_BUYER_COUNT = 5
NO_PURCHASE_RECENCY = 999


def transaction_aggregates(current: DataFrame, window_start: Column | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: purchase count, exact cent spend, mean amount and latest purchase date.

    With ``window_start`` the count, spend and mean cover only ``(window_start, as_of]`` while the latest date
    still covers all purchases.
    """
    in_window = F.lit(True)
    if window_start is not None:
        in_window = (F.col("transaction_date") > window_start) & (F.col("transaction_date") <= date_lit(as_of))
    amount = F.when(in_window, F.col("amount"))
    return current.groupBy("customer_id").agg(
        F.count(F.when(in_window, F.col("transaction_id"))).alias("transaction_count"),
        money_sum(amount).alias("total_amount"),
        money_mean(amount).alias("avg_amount"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def features_from_aggregates(customers: DataFrame, aggregates: DataFrame, as_of: str | Column,
                             keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Left-join per-customer aggregates to customer rows and derive the nine features.

    ``as_of`` may be a date string or a date column (one as-of date per row, as in dated backfills);
    ``keys`` are the join keys shared by both sides.
    """
    as_of_date = date_lit(as_of) if isinstance(as_of, str) else as_of
    extra = [k for k in keys if k != "customer_id"]
    joined = customers.select(*keys, "age", "customer_since_date").join(aggregates, list(keys), "left")
    count = F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long")
    spend = F.coalesce(F.col("total_amount"), F.lit(0.0))
    return joined.select(
        *extra,
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("age").cast("int").alias("age"),
        F.datediff(as_of_date, F.col("customer_since_date")).cast("int").alias("customer_tenure_days"),
        count.alias("total_transactions_30d"),
        spend.alias("total_spend_30d"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_transaction_value_30d"),
        F.coalesce(F.datediff(as_of_date, F.col("last_transaction_date")), F.lit(NO_PURCHASE_RECENCY))
        .cast("int")
        .alias("days_since_last_transaction"),
        F.when(spend > HIGH_VALUE_SPEND, 1).otherwise(0).cast("int").alias("is_high_value"),
        F.when(count >= FREQUENT_BUYER_COUNT, 1).otherwise(0).cast("int").alias("is_frequent_buyer"),
    )


def customer_features(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF,
                      window_days: int | None = None, already_current: bool = False) -> DataFrame:
    """Nine churn features per customer row.

    Count, spend and mean cover all current purchases (``window_days=None``), or only the ``window_days``
    days up to ``as_of``. Missing aggregates become 0, 0.0, 0.0 and a recency of 999. Purchases of unknown
    or null customers drop out in the left join.
    """
    current = purchases if already_current else current_purchases(purchases, FEATURE_INPUTS)
    current = current.where(F.col("customer_id").isNotNull())
    window_start = None if window_days is None else F.date_sub(date_lit(as_of), int(window_days))
    aggregates = transaction_aggregates(current, window_start, as_of)
    return features_from_aggregates(customers, aggregates, as_of)


def recent_activity(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Per customer row: count and cent spend of current purchases dated on or after ``as_of - days``."""
    recent = current_purchases(purchases, FEATURE_INPUTS).where(
        F.col("customer_id").isNotNull() & (F.col("transaction_date") >= F.date_sub(date_lit(as_of), days))
    )
    agg = recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("recent_count"), money_sum("amount").alias("recent_spend")
    )
    return customers.select("customer_id").join(agg, "customer_id", "left").select(
        "customer_id",
        F.coalesce("recent_count", F.lit(0)).cast("long").alias("recent_count"),
        F.coalesce("recent_spend", F.lit(0.0)).alias("recent_spend"),
    )


# Rule-based churn risk, in hundredths: base, activity, low spend, segment and short tenure terms.
RISK_BASE = 10
RISK_NO_RECENT = 60
RISK_ONE_RECENT = 30
RISK_LOW_SPEND = 20
RISK_LOW_SPEND_LIMIT = 100
RISK_SEGMENT = {"senior_declining": 15, "new_customer": 10, "young_active": -15}
RISK_SHORT_TENURE = 20
RISK_SHORT_TENURE_DAYS = 30
RISK_CAP = 95


def churn_risk_score(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Risk score in [0, 0.95], summed in integer hundredths so it is exact."""
    activity = recent_activity(customers, purchases, as_of, 60)
    base = customers.select("customer_id", "segment", "customer_since_date").join(activity, "customer_id", "left")
    segment_term = F.lit(0)
    for name, pts in RISK_SEGMENT.items():
        segment_term = F.when(F.col("segment") == name, F.lit(pts)).otherwise(segment_term)
    hundredths = (
        F.lit(RISK_BASE)
        + F.when(F.col("recent_count") == 0, RISK_NO_RECENT).when(F.col("recent_count") == 1, RISK_ONE_RECENT).otherwise(0)
        + F.when(F.col("recent_spend") < RISK_LOW_SPEND_LIMIT, RISK_LOW_SPEND).otherwise(0)
        + segment_term
        + F.when(F.datediff(date_lit(as_of), F.col("customer_since_date")) < RISK_SHORT_TENURE_DAYS, RISK_SHORT_TENURE)
        .otherwise(0)
    )
    clipped = F.least(F.greatest(hundredths, F.lit(0)), F.lit(RISK_CAP))
    return base.select("customer_id", (clipped.cast("double") / 100).alias("churn_risk_score"))


def churn_label_draw(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """A churn label per customer: 1 with the risk score's probability, from a draw keyed by seed and id."""
    scores = churn_risk_score(customers, purchases, as_of)
    prob = F.round(F.col("churn_risk_score"), 3)
    return scores.select(
        "customer_id",
        (keyed_uniform(seed, "churn_label", "customer_id") < prob).cast("int").alias("churn_label"),
        prob.alias("churn_probability"),
    )


def _features_sql(window_days: int | None = None, as_of: str = DEFAULT_AS_OF) -> str:
    in_window = "TRUE" if window_days is None else (
        f"transaction_date > DATE '{as_of}' - INTERVAL {window_days} DAY AND transaction_date <= DATE '{as_of}'"
    )
    return f"""
WITH {CURRENT_PURCHASES_SQL.strip()},
agg AS (
    SELECT customer_id,
           count(CASE WHEN {in_window} THEN transaction_id END) AS n,
           CAST(sum(CASE WHEN {in_window} THEN CAST(amount AS DECIMAL(20,2)) END) AS DOUBLE) AS spend,
           count(CASE WHEN {in_window} THEN amount END) AS n_amount,
           max(transaction_date) AS last_date
    FROM current_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT s.customer_id,
       s.age,
       CAST(DATE '{as_of}' - s.customer_since_date AS INTEGER) AS customer_tenure_days,
       CAST(coalesce(a.n, 0) AS BIGINT) AS total_transactions_30d,
       coalesce(a.spend, 0.0) AS total_spend_30d,
       coalesce(a.spend / nullif(a.n_amount, 0)::DOUBLE, 0.0) AS avg_transaction_value_30d,
       CAST(coalesce(DATE '{as_of}' - a.last_date, 999) AS INTEGER) AS days_since_last_transaction,
       CASE WHEN coalesce(a.spend, 0.0) > 1000 THEN 1 ELSE 0 END AS is_high_value,
       CASE WHEN coalesce(a.n, 0) >= 5 THEN 1 ELSE 0 END AS is_frequent_buyer
FROM shoppers s LEFT JOIN agg a USING (customer_id)
"""


CUSTOMER_FEATURES_SQL = _features_sql()
CUSTOMER_FEATURES_WINDOWED_SQL = _features_sql(30)

TRANSACTION_AGGREGATES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL.strip()}
SELECT customer_id,
       count(transaction_id) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) / nullif(count(amount), 0)::DOUBLE AS avg_amount,
       max(transaction_date) AS last_transaction_date
FROM current_purchases GROUP BY customer_id
"""

RECENT_ACTIVITY_SQL = f"""
WITH {CURRENT_PURCHASES_SQL.strip()},
agg AS (
    SELECT customer_id, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS spend
    FROM current_purchases
    WHERE customer_id IS NOT NULL AND transaction_date >= DATE '{DEFAULT_AS_OF}' - INTERVAL 60 DAY
    GROUP BY customer_id
)
SELECT s.customer_id, CAST(coalesce(a.n, 0) AS BIGINT) AS recent_count, coalesce(a.spend, 0.0) AS recent_spend
FROM shoppers s LEFT JOIN agg a USING (customer_id)
"""

CHURN_RISK_SCORE_SQL = f"""
WITH {CURRENT_PURCHASES_SQL.strip()},
agg AS (
    SELECT customer_id, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS spend
    FROM current_purchases
    WHERE customer_id IS NOT NULL AND transaction_date >= DATE '{DEFAULT_AS_OF}' - INTERVAL 60 DAY
    GROUP BY customer_id
),
pts AS (
    SELECT s.customer_id,
           10
           + CASE WHEN coalesce(a.n, 0) = 0 THEN 60 WHEN a.n = 1 THEN 30 ELSE 0 END
           + CASE WHEN coalesce(a.spend, 0.0) < 100 THEN 20 ELSE 0 END
           + CASE s.segment WHEN 'senior_declining' THEN 15 WHEN 'new_customer' THEN 10
                            WHEN 'young_active' THEN -15 ELSE 0 END
           + CASE WHEN DATE '{DEFAULT_AS_OF}' - s.customer_since_date < 30 THEN 20 ELSE 0 END AS h
    FROM shoppers s LEFT JOIN agg a USING (customer_id)
)
SELECT customer_id, CAST(least(greatest(h, 0), 95) AS DOUBLE) / 100 AS churn_risk_score FROM pts
"""

CHURN_LABEL_DRAW_SQL = f"""
WITH scores AS ({CHURN_RISK_SCORE_SQL.strip()})
SELECT customer_id,
       CAST(((('0x' || substr(md5(concat_ws('|', '42', 'churn_label', CAST(customer_id AS VARCHAR))), 1, 13))::BIGINT + 0.5)
             / 4503599627370496.0) < round(churn_risk_score, 3) AS INTEGER) AS churn_label,
       round(churn_risk_score, 3) AS churn_probability
FROM scores
"""

"""Reviews of the purchase feed: clean and rejected purchases, and how long customers keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit
from churnforge.functions.numeric import money_sum, ratio
from churnforge.sources.purchases import CURRENT_PURCHASES_SQL, current_purchases

PURCHASE_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "channel", "num_items", "is_promotion", "discount_applied"]
LARGEST_AMOUNT = 5000


def reviewed_purchases(purchases: DataFrame, customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every current purchase with ``reject_reason``: the first rule it breaks, null when it is clean.

    Customers join with one row each; purchases of one customer, however many, are split by adaptive execution."""
    known = customers.select(F.col("customer_id").alias("_known"), "customer_since_date")
    rows = current_purchases(purchases, PURCHASE_COLUMNS).join(known, F.col("customer_id") == F.col("_known"), "left")
    reason = (
        F.when(F.col("transaction_id").isNull(), "transaction_missing")
        .when(F.col("customer_id").isNull(), "customer_missing")
        .when(F.col("_known").isNull(), "customer_unknown")
        .when(F.col("amount").isNull(), "amount_missing")
        .when((F.col("amount") < 0) | (F.col("amount") > LARGEST_AMOUNT), "amount_out_of_range")
        .when(F.col("transaction_date") < F.col("customer_since_date"), "before_join")
        .when(F.col("transaction_date") > date_lit(as_of), "in_future")
    )
    return rows.select(*PURCHASE_COLUMNS, reason.alias("reject_reason"))


def cohort_retention(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per month of first purchase and month since then, also for months in which nobody of the cohort bought.

    Purchases are first reduced to one row per customer and month, so no customer is a hot key; the grid has one row per
    pair of months."""
    bought = current_purchases(purchases, ["customer_id", "amount", "transaction_date"]).where(
        F.col("customer_id").isNotNull() & (F.col("transaction_date") < date_lit(as_of)))
    monthly = bought.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(money_sum("amount").alias("revenue"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = monthly.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue"))
    last = (F.months_between(F.trunc(F.date_sub(date_lit(as_of), 1), "month"), F.col("cohort_month"))).cast("int")
    grid = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")).withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    none = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", none.alias("active_customers"), ratio(none, F.col("cohort_customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def campaign_list(log: DataFrame, features: DataFrame) -> DataFrame:
    """High-value customers whose latest prediction is churn, ranked by spend.

    The latest prediction per customer is a mergeable maximum. The rank is a global window over the customers on the list,
    which is the result itself."""
    served = log.where("prediction IS NOT NULL AND customer_id IS NOT NULL")
    latest = served.groupBy("customer_id").agg(F.max(F.struct("request_ts", "request_id", "prediction", "prediction_confidence", "model_version")).alias("p"))
    chosen = latest.where("p.prediction = 1").join(features.where("is_high_value = 1"), "customer_id")
    order = Window.orderBy(F.round(F.col("total_spend_30d").cast("decimal(38,6)"), 2).desc(), "customer_id")
    return chosen.select(F.row_number().over(order).cast("long").alias("campaign_rank"), "customer_id", "p.prediction_confidence", "p.model_version",
                         "p.request_ts", "total_spend_30d", "days_since_last_transaction")


REVIEWED_PURCHASES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL}
SELECT transaction_id, p.customer_id, amount, transaction_date, channel, num_items, is_promotion, discount_applied,
       CASE WHEN transaction_id IS NULL THEN 'transaction_missing' WHEN p.customer_id IS NULL THEN 'customer_missing'
            WHEN s.customer_id IS NULL THEN 'customer_unknown' WHEN amount IS NULL THEN 'amount_missing'
            WHEN amount < 0 OR amount > 5000 THEN 'amount_out_of_range' WHEN transaction_date < customer_since_date THEN 'before_join'
            WHEN transaction_date > DATE '2026-01-01' THEN 'in_future' END AS reject_reason
FROM current_purchases p LEFT JOIN shoppers s ON s.customer_id = p.customer_id
"""

COHORT_RETENTION_SQL = f"""
WITH {CURRENT_PURCHASES_SQL},
bought AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(amount AS DECIMAL(20,2)) AS amount
           FROM current_purchases WHERE customer_id IS NOT NULL AND transaction_date < DATE '2026-01-01'),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1),
grid AS (SELECT *, CAST(unnest(range(date_diff('month', cohort_month, DATE '2026-01-01'))) AS INTEGER) AS months_since FROM sizes),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS n, sum(amount) AS revenue
           FROM bought JOIN firsts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_customers::DOUBLE AS retention,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, months_since)
"""

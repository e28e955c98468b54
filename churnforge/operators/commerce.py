"""Retail calendar, basket valuation and experiment read-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.calendar import SEASONAL_MULTIPLIERS, is_promotion_day, seasonal_multiplier
from churnforge.functions.numeric import count_if, ratio
from churnforge.functions.subquery import attach_row
from churnforge.sources.purchases import CURRENT_PURCHASES_SQL, current_purchases, distinct_rows


def with_seasonal_multiplier(purchases: DataFrame) -> DataFrame:
    """Every purchase row, repeats included, with the demand multiplier of its month (a narrow projection)."""
    return purchases.select("transaction_id", "transaction_date",
                            seasonal_multiplier("transaction_date").alias("seasonal_multiplier"))


def promotion_calendar(purchases: DataFrame) -> DataFrame:
    """One row per date of the purchase span: fixed promotion day flag, purchases and promoted purchases."""
    cur = current_purchases(purchases, ["transaction_date", "is_promotion"])
    daily = cur.groupBy(F.col("transaction_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("purchases"), count_if(F.col("is_promotion")).alias("promoted_purchases")
    )
    span = cur.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    return days.join(daily, "calendar_date", "left").select(
        "calendar_date",
        is_promotion_day("calendar_date").alias("is_promotion_day"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("promoted_purchases", F.lit(0)).cast("long").alias("promoted_purchases"),
    )


def basket_totals(lines: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Value each purchase basket from its lines at seasonal, discounted prices, to cents (half up).

    The product catalog is small and fixed, but its size is not assumed: Spark's adaptive planner broadcasts it
    when its measured size is below the broadcast threshold. Lines are joined to their purchase on the nearly
    unique transaction id, so no hot key meets the shuffle.
    """
    cur = current_purchases(purchases.where(F.col("transaction_id").isNotNull()), ["transaction_date", "discount_applied"]).select(
        "transaction_id", "transaction_date", "discount_applied"
    )
    priced = distinct_rows(lines).join(
        products.select("product_id", "base_price", F.lit(True).alias("_known")), "product_id", "left"
    ).join(cur, "transaction_id")
    line_value = (
        F.col("base_price").cast("decimal(20,6)")
        * seasonal_multiplier("transaction_date").cast("decimal(6,3)")
        * (F.lit(1).cast("decimal(6,3)") - F.col("discount_applied").cast("decimal(6,3)"))
        * F.col("quantity").cast("decimal(12,0)")
    )
    return priced.groupBy("transaction_id").agg(
        F.round(F.coalesce(F.sum(F.when(F.col("_known"), line_value)), F.lit(0).cast("decimal(38,12)")), 2)
        .cast("double").alias("basket_value"),
        F.count_distinct(F.when(F.col("_known"), F.col("product_id"))).alias("num_products"),
        count_if(F.col("_known").isNull()).alias("unknown_lines"),
    )


def ab_test_lift(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Conversion rate per variant and the treatment's lift over control (no significance test)."""
    matched = assignments.where(F.col("variant").isNotNull()).join(outcomes, "customer_id")
    per_variant = matched.groupBy("variant").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("converted").cast("long").alias("conversions"),
        F.avg(F.when(F.col("converted") == 1, F.col("conversion_value"))).alias("mean_value"),
    ).select("variant", "customers", "conversions", ratio(F.col("conversions"), F.col("customers")).alias("conversion_rate"),
             "mean_value")
    rates = per_variant.agg(
        F.max(F.when(F.col("variant") == "treatment", F.col("conversion_rate"))).alias("_t"),
        F.max(F.when(F.col("variant") == "control", F.col("conversion_rate"))).alias("_c"),
    ).select(F.when(F.col("_c") != 0, F.col("_t") / F.col("_c") - 1).alias("lift"))
    return attach_row(per_variant, rates).select(
        "variant", "customers", "conversions", "conversion_rate", "mean_value", "lift"
    )


_MULT_CASE = "CASE month(transaction_date) " + " ".join(
    f"WHEN {i + 1} THEN {m}" for i, m in enumerate(SEASONAL_MULTIPLIERS)
) + " END"

SEASONAL_MULTIPLIER_SQL = f"""
SELECT transaction_id, transaction_date, CAST({_MULT_CASE} AS DOUBLE) AS seasonal_multiplier FROM purchases
"""

PROMOTION_CALENDAR_SQL = f"""
WITH {CURRENT_PURCHASES_SQL.strip()},
daily AS (SELECT transaction_date AS calendar_date, count(*) AS n, count(*) FILTER (WHERE is_promotion) AS p
          FROM current_purchases GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE)
                AS calendar_date FROM current_purchases)
SELECT calendar_date,
       (month(calendar_date) = 11 AND isodow(calendar_date) = 5 AND day(calendar_date) BETWEEN 22 AND 28)
       OR (month(calendar_date) = 11 AND isodow(calendar_date) = 1 AND day(calendar_date) BETWEEN 25 AND 30)
       OR (month(calendar_date) = 12 AND day(calendar_date) BETWEEN 20 AND 26) AS is_promotion_day,
       CAST(coalesce(n, 0) AS BIGINT) AS purchases, CAST(coalesce(p, 0) AS BIGINT) AS promoted_purchases
FROM days LEFT JOIN daily USING (calendar_date)
"""

BASKET_TOTALS_SQL = f"""
WITH {CURRENT_PURCHASES_SQL.strip()},
l AS (SELECT DISTINCT * FROM basket_lines),
j AS (SELECT l.transaction_id, l.product_id, l.quantity, pr.base_price, pr.product_id IS NOT NULL AS known,
             c.transaction_date, c.discount_applied
      FROM l LEFT JOIN products pr USING (product_id) JOIN current_purchases c USING (transaction_id))
SELECT transaction_id,
       CAST(round(coalesce(sum(CASE WHEN known THEN CAST(base_price AS DECIMAL(20,6))
                   * CAST({_MULT_CASE} AS DECIMAL(6,3)) * (1 - CAST(discount_applied AS DECIMAL(6,3)))
                   * CAST(quantity AS DECIMAL(12,0)) END), 0), 2) AS DOUBLE) AS basket_value,
       count(DISTINCT CASE WHEN known THEN product_id END) AS num_products,
       count(*) FILTER (WHERE NOT known) AS unknown_lines
FROM j GROUP BY transaction_id
"""

AB_TEST_LIFT_SQL = """
WITH m AS (SELECT a.variant, o.converted, o.conversion_value FROM ab_assignments a JOIN ab_outcomes o USING (customer_id)
           WHERE a.variant IS NOT NULL),
v AS (SELECT variant, count(*) AS customers, CAST(sum(converted) AS BIGINT) AS conversions,
             sum(converted)::DOUBLE / count(*) AS conversion_rate,
             avg(CASE WHEN converted = 1 THEN conversion_value END) AS mean_value FROM m GROUP BY variant)
SELECT variant, customers, conversions, conversion_rate, mean_value,
       (SELECT max(CASE WHEN variant = 'treatment' THEN conversion_rate END)
               / nullif(max(CASE WHEN variant = 'control' THEN conversion_rate END), 0) - 1 FROM v) AS lift
FROM v
"""

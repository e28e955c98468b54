"""What customers do around their purchases: products bought together, e-mail clicks before a purchase, unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.dates import utc_date
from churnforge.functions.numeric import ratio
from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.subquery import attach_row
from churnforge.sources.purchases import CURRENT_PURCHASES_SQL, current_purchases

ATTRIBUTION_DAYS = 7
MIN_PURCHASES = 5
#: Makes the median deviation of normally distributed amounts comparable with their standard deviation.
NORMAL_SCALE = 0.6745
UNUSUAL_SCORE = 3.5


def bought_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every product the other products of its baskets, with count, confidence, lift and rank.

    Equal baskets are counted first, so pairs are formed once for each different set of products, and only in one direction.
    A basket holds each product once, so neither it nor the list of pairs outgrows the catalog."""
    known = lines.where("quantity >= 1").join(products.select("product_id"), "product_id", "left_semi")
    baskets = known.groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("baskets"))
    first = baskets.where(F.size("items") > 1).select(F.posexplode("items").alias("at", "a"), "items", "n")
    pairs = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("together"))
    counted = pairs.join(single.select(F.col("item").alias("a"), F.col("baskets").alias("with_a")), "a").join(
        single.select(F.col("item").alias("b"), F.col("baskets").alias("with_b")), "b")
    total = attach_row(counted, baskets.agg(F.sum("n").alias("all_baskets")))
    lift = F.col("together") * F.col("all_baskets") / (F.col("with_a") * F.col("with_b"))

    def seen_from(one: str, other: str):
        return F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_product_id"), ratio(F.col("together"), F.col(f"with_{one}")).alias("confidence"))

    both = total.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("p"), F.col("together").alias("baskets_together"), lift.alias("lift"))
    order = Window.partitionBy("product_id").orderBy(F.col("baskets_together").desc(), "other_product_id")
    return both.select("p.product_id", "p.other_product_id", "baskets_together", "p.confidence", "lift").withColumn("other_rank", F.row_number().over(order))


def email_attribution(purchases: DataFrame, events: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Every current purchase with the customer's latest e-mail click of the ``days`` days before it, or nulls.

    Clicks come down to the last one of each customer and day, and from there to the last one as seen from each day that it
    can count for. So a purchase meets at most one row, found by equal customer and date, and none is repeated."""
    first = events.groupBy("event_id").agg(F.min(F.struct("received_ts", "customer_id", "event_ts", "event_type")).alias("e"))
    kind = F.lower(F.regexp_replace("e.event_type", r"^\s+|\s+$", ""))
    clicks = first.where((kind == "email_click") & F.col("e.customer_id").isNotNull()).select("e.customer_id", "e.event_ts", "event_id")
    daily = clicks.groupBy("customer_id", utc_date("event_ts").alias("day")).agg(F.max(F.struct("event_ts", "event_id")).alias("click"))
    counts_for = F.explode(F.sequence("day", F.date_add("day", days)))
    latest = daily.select("customer_id", counts_for.alias("transaction_date"), "click").groupBy("customer_id", "transaction_date").agg(F.max("click").alias("click"))
    columns = ["transaction_id", "customer_id", "transaction_date", "amount"]
    return current_purchases(purchases, columns).join(latest, ["customer_id", "transaction_date"], "left").select(
        *columns, F.col("click.event_id").alias("click_id"), F.col("click.event_ts").alias("click_ts"))


def unusual_purchases(purchases: DataFrame, min_purchases: int = MIN_PURCHASES, threshold: float = UNUSUAL_SCORE) -> DataFrame:
    """Purchases far from the customer's median amount, measured by the median distance of all their purchases from it.

    Unlike mean and standard deviation, medians don't move with the very amounts that are looked for. Both are exact and are
    found in parallel ranges, also for a customer with a large share of all purchases."""
    columns = ["transaction_id", "customer_id", "transaction_date", "amount"]
    rows = current_purchases(purchases, columns).where("customer_id IS NOT NULL AND amount IS NOT NULL").select(*columns)
    regular = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_purchases).select("customer_id")
    usual = exact_percentiles(rows.join(regular, "customer_id", "left_semi"), ["customer_id"], "amount", [0.5], ["usual_amount"])
    placed = rows.join(usual, "customer_id").withColumn("away", F.abs(F.col("amount") - F.col("usual_amount")))
    spread = exact_percentiles(placed, ["customer_id"], "away", [0.5], ["spread"]).where("spread > 0")
    return placed.join(spread, "customer_id").withColumn("score", NORMAL_SCALE * F.col("away") / F.col("spread")).where(
        F.col("score") > threshold).select(*columns, "usual_amount", "score")


BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT transaction_id, product_id FROM basket_lines WHERE quantity >= 1 AND product_id IN (SELECT product_id FROM products)),
single AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets_together
          FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT p.product_id, other_product_id, baskets_together, baskets_together / s.n AS confidence,
       (baskets_together / s.n) / (o.n / (SELECT count(DISTINCT transaction_id) FROM items)) AS lift,
       row_number() OVER (PARTITION BY p.product_id ORDER BY baskets_together DESC, other_product_id) AS other_rank
FROM pairs p JOIN single s ON s.product_id = p.product_id JOIN single o ON o.product_id = other_product_id
"""

EMAIL_ATTRIBUTION_SQL = rf"""
WITH {CURRENT_PURCHASES_SQL},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS pick FROM web_events) WHERE pick = 1),
clicks AS (SELECT customer_id, event_id, event_ts, CAST(timezone('UTC', event_ts) AS DATE) AS day FROM firsts
           WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'email_click'),
bought AS (SELECT *, row_number() OVER () AS row_id FROM current_purchases),
matched AS (SELECT row_id, max({{'ts': event_ts, 'id': event_id}}) AS click FROM bought b JOIN clicks c
            ON c.customer_id = b.customer_id AND day BETWEEN transaction_date - 7 AND transaction_date GROUP BY row_id)
SELECT transaction_id, customer_id, transaction_date, amount, click.id AS click_id, click.ts AS click_ts FROM bought LEFT JOIN matched USING (row_id)
"""

UNUSUAL_PURCHASES_SQL = f"""
WITH {CURRENT_PURCHASES_SQL},
placed AS (SELECT *, quantile_cont(amount, 0.5) OVER who AS usual_amount, count(*) OVER who AS n
           FROM current_purchases WHERE customer_id IS NOT NULL AND amount IS NOT NULL WINDOW who AS (PARTITION BY customer_id)),
spreads AS (SELECT *, quantile_cont(abs(amount - usual_amount), 0.5) OVER (PARTITION BY customer_id) AS spread FROM placed WHERE n >= 5)
SELECT transaction_id, customer_id, transaction_date, amount, usual_amount, 0.6745 * abs(amount - usual_amount) / spread AS score
FROM spreads WHERE spread > 0 AND 0.6745 * abs(amount - usual_amount) / spread > 3.5
"""

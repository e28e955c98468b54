"""Product catalog and multi-item seasonal purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.calendar import is_promotion_day, seasonal_multiplier
from churnforge.functions.dates import date_lit
from churnforge.functions.keyed_random import (
    keyed_exponential,
    keyed_int,
    keyed_poisson,
    keyed_uniform,
    weighted_choice,
)
from churnforge.functions.numeric import round_half_up
from churnforge.functions.running import running_sums_before
from churnforge.functions.subquery import attach_row
from churnforge.generate.activity import GeneratorError, number_rows, repeat_rows
from churnforge.generate.customers import by_segment

# Categories and their price ranges, in this order.
CATEGORY_PRICES = [
    ("Electronics", 50, 1000), ("Clothing", 20, 200), ("Home & Garden", 30, 500), ("Sports", 25, 300),
    ("Books", 10, 50), ("Toys", 15, 100), ("Beauty", 10, 150), ("Food", 5, 50), ("Automotive", 20, 500),
    ("Health", 15, 200),
]
COST_SHARE = 0.6

# Seasonal purchases: mean purchases per detailed segment, basket sizes, unit quantities, promotion and channel.
PURCHASES_BY_SEGMENT = {"premium": 25.0, "frequent": 18.0, "occasional": 8.0, "bargain": 12.0, "new": 5.0}
BASKET_SIZES = [(1, 0.5), (2, 0.3), (3, 0.15), (4, 0.05)]
QUANTITIES = [(1, 0.7), (2, 0.25), (3, 0.05)]
PROMOTION_PROBABILITY = 0.15
PROMOTION_DISCOUNT = 0.2
CHANNEL_SWITCH = 0.2
CHURNING_SHARE = 0.15
CHURNING_AFTER = 0.6


def gen_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Ids 1..n; uniform category; price uniform in its range to cents; cost 60% of price; stock [10, 1000)."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    k = (F.floor(keyed_uniform(seed, "category", "product_id") * len(CATEGORY_PRICES)) + 1).cast("int")
    cat = F.element_at(F.array(*[F.lit(c) for c, _, _ in CATEGORY_PRICES]), k)
    lo = F.element_at(F.array(*[F.lit(float(a)) for _, a, _ in CATEGORY_PRICES]), k)
    hi = F.element_at(F.array(*[F.lit(float(b)) for _, _, b in CATEGORY_PRICES]), k)
    price = round_half_up(lo + (hi - lo) * keyed_uniform(seed, "price", "product_id"), 2)
    df = ids.select("product_id", cat.alias("category"), price.alias("base_price"),
                    keyed_int(seed, "stock", 10, 1000, "product_id").cast("int").alias("stock_quantity"))
    return df.select(
        "product_id", F.concat("category", F.lit("_Product_"), F.col("product_id").cast("string")).alias("product_name"),
        "category", "base_price", round_half_up(F.col("base_price") * COST_SHARE, 2).alias("cost"), "stock_quantity",
    )


def weight_intervals(products: DataFrame, weight: F.Column, buckets_per_product: float = 1.0) -> DataFrame:
    """Each product's share [lo, hi) of the unit interval in product-id order, split into lookup buckets.

    A draw u is matched to the product whose interval holds it by an equi-join on ``floor(u x B)`` plus a range
    filter, so picking a product never pairs a draw with the whole catalog.
    """
    w = products.select("product_id", "base_price", weight.cast("double").alias("_w"))
    cum = running_sums_before(w, [], "product_id", ["_w"])
    n = products.count()
    b = max(1, int(n * buckets_per_product))
    spans = cum.select(
        "product_id", "base_price", (F.col("_w_before") / F.col("_w_total")).alias("_lo"),
        ((F.col("_w_before") + F.col("_w")) / F.col("_w_total")).alias("_hi"),
    ).where(F.col("_hi") > F.col("_lo"))
    first = F.floor(F.col("_lo") * b).cast("int")
    last = F.least(F.ceil(F.col("_hi") * b).cast("int") - 1, F.lit(b - 1))
    return spans.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last)))).withColumn("_B", F.lit(b))


def pick_products(lines: DataFrame, spans: DataFrame, u_col: str) -> DataFrame:
    """Each line with the product whose interval holds its draw.

    Both sides are shuffled: basket lines are exploded from customers, so Spark takes them for as small as the
    customer table and would collect them all on the driver for a broadcast.
    """
    b = spans.select("_B").limit(1)
    keyed = attach_row(lines, b).withColumn("_bucket", F.floor(F.col(u_col) * F.col("_B")).cast("int")).drop("_B")
    return keyed.hint("merge").join(spans.drop("_B"), "_bucket").where((F.col(u_col) >= F.col("_lo")) & (F.col(u_col) < F.col("_hi"))) \
        .drop("_bucket", "_lo", "_hi")


def gen_seasonal_transactions(customers: DataFrame, products: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF,
                              days_range: int = 365) -> DataFrame:
    """Multi-item purchases with seasonal prices, promotions, channel switching and, for premium customers,
    products chosen with probability proportional to price.

    Products are drawn independently per basket line and repeats inside a basket are merged, so each basket
    holds distinct products; ``num_items`` counts them.
    """
    if days_range <= 60:
        raise GeneratorError("the date range must exceed 60 days so churning customers have purchase days")
    seg = F.col("segment")
    per_customer = customers.select(
        "customer_id", "customer_since_date", "segment", "preferred_channel",
        keyed_poisson(seed, "n_seasonal", by_segment(seg, PURCHASES_BY_SEGMENT), "customer_id").alias("_n"),
        (keyed_uniform(seed, "churning", "customer_id") < CHURNING_SHARE).alias("_churning"),
    )
    txns = repeat_rows(per_customer, "_n")
    late = F.col("_churning") & (F.col("_k") - 1 > F.col("_n") * CHURNING_AFTER)
    days_ago = F.when(late, keyed_int(seed, "churn_days", 60, days_range, "customer_id", "_k")).otherwise(
        F.least(F.floor(keyed_exponential(seed, "recency", 30.0, "customer_id", "_k")), F.lit(days_range))
    )
    txns = txns.withColumn("transaction_date", F.date_sub(date_lit(as_of), days_ago.cast("int"))).where(
        F.col("transaction_date") >= F.col("customer_since_date")
    )
    promo = is_promotion_day("transaction_date") | (keyed_uniform(seed, "promotion", "customer_id", "_k") < PROMOTION_PROBABILITY)
    switch = keyed_uniform(seed, "switch", "customer_id", "_k") < CHANNEL_SWITCH
    other = F.element_at(F.array(F.lit("web"), F.lit("mobile"), F.lit("store")),
                         (F.floor(keyed_uniform(seed, "channel", "customer_id", "_k") * 3) + 1).cast("int"))
    txns = txns.select(
        "customer_id", "_k", "segment", "transaction_date", promo.alias("is_promotion"),
        F.when(switch, other).otherwise(F.col("preferred_channel")).alias("channel"),
        weighted_choice(keyed_uniform(seed, "basket", "customer_id", "_k"), BASKET_SIZES).cast("int").alias("_size"),
    )
    lines = repeat_rows(txns, "_size", "_line").withColumn("_u", keyed_uniform(seed, "product", "customer_id", "_k", "_line"))
    uniform_spans = weight_intervals(products, F.lit(1.0))
    price_spans = weight_intervals(products, F.col("base_price"))
    premium = pick_products(lines.where(F.col("segment") == "premium"), price_spans, "_u")
    others = pick_products(lines.where(F.col("segment") != "premium"), uniform_spans, "_u")
    picked = premium.unionByName(others).dropDuplicates(["customer_id", "_k", "product_id"])
    quantity = weighted_choice(keyed_uniform(seed, "quantity", "customer_id", "_k", "product_id"), QUANTITIES)
    discount = F.when(F.col("is_promotion"), PROMOTION_DISCOUNT).otherwise(0.0)
    valued = picked.withColumn(
        "_value", F.col("base_price") * seasonal_multiplier("transaction_date") * (1 - discount) * quantity
    )
    baskets = valued.groupBy("customer_id", "_k", "transaction_date", "channel", "is_promotion").agg(
        F.sum("_value").alias("_amount"), F.count(F.lit(1)).alias("num_items")
    )
    numbered = number_rows(baskets, ["customer_id", "_k"], "transaction_id")
    return numbered.select(
        "transaction_id", "customer_id", "transaction_date", round_half_up(F.col("_amount"), 2).alias("amount"),
        F.col("num_items").cast("int"), "channel", "is_promotion",
        F.when(F.col("is_promotion"), PROMOTION_DISCOUNT).otherwise(0.0).alias("discount_applied"),
    )

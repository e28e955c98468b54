"""A consistent bundle of generated tables, sized explicitly or by preset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnforge import DEFAULT_AS_OF
from churnforge.generate import activity, catalog, customers
from churnforge.operators.features import churn_label_draw


@dataclass(frozen=True)
class DatasetSize:
    customers: int
    base_purchases: float
    days: int
    products: int = 2000


# Size presets: customers, base purchases per customer and days of history.
PRESETS = {
    "small": DatasetSize(1_000, 10, 180),
    "medium": DatasetSize(10_000, 15, 365),
    "large": DatasetSize(100_000, 20, 730),
}

TABLES = ["customers", "transactions", "segmented_customers", "products", "seasonal_transactions", "events", "labels",
          "daily_metrics"]


def build_dataset(spark: SparkSession, out: str, size: DatasetSize | str = "medium", seed: int = 42,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Generate and write every table under ``out``; each is read back before the tables that depend on it,
    so later steps scan files instead of recomputing. Returns the row count of each table."""
    spec = PRESETS[size] if isinstance(size, str) else size
    cust = customers.gen_customers(spark, spec.customers, seed, as_of)
    cust.write.parquet(f"{out}/customers")
    cust = spark.read.parquet(f"{out}/customers")
    activity.gen_transactions(cust, seed, as_of, spec.base_purchases, spec.days).write.parquet(f"{out}/transactions")
    seg = customers.gen_segmented_customers(spark, spec.customers, seed, as_of)
    seg.write.parquet(f"{out}/segmented_customers")
    seg = spark.read.parquet(f"{out}/segmented_customers")
    catalog.gen_products(spark, spec.products, seed).write.parquet(f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    catalog.gen_seasonal_transactions(seg, products, seed, as_of, spec.days).write.parquet(f"{out}/seasonal_transactions")
    activity.gen_engagement_events(seg, seed, as_of, spec.days).write.parquet(f"{out}/events")
    tx = spark.read.parquet(f"{out}/transactions").selectExpr(
        "transaction_id", "customer_id", "amount", "transaction_date", "CAST(NULL AS TIMESTAMP) AS _change_timestamp")
    churn_label_draw(cust, tx, as_of, seed).write.parquet(f"{out}/labels")
    activity.gen_daily_metrics(spark, spec.days, seed, as_of).write.parquet(f"{out}/daily_metrics")
    counts = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")

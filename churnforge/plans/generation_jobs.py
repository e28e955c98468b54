"""Generator jobs: seeded tables sized from the given tables (n = rows of the customer or product table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge import DEFAULT_AS_OF
from churnforge.generate import activity, catalog, corruption, customers, dataset
from churnforge.session import run_dir
from churnforge.sources.raw import read_raw


def _n(spark: SparkSession, base_dir: str, table: str = "shoppers") -> int:
    return read_raw(spark, base_dir, table).count()


def gen_customers(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """As many seeded customers as the customer table holds, in four weighted segments."""
    return customers.gen_customers(spark, _n(spark, base_dir), seed, as_of)


def gen_transactions(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeded purchases of the generated customers."""
    return activity.gen_transactions(gen_customers(spark, base_dir, seed, as_of), seed, as_of)


def gen_daily_metrics(spark: SparkSession, base_dir: str, days: int = 365, seed: int = 42,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A seeded daily purchase series of ``days`` dates ending on ``as_of``."""
    read_raw(spark, base_dir, "shoppers")
    return activity.gen_daily_metrics(spark, days, seed, as_of)


def inject_quality_issues(spark: SparkSession, base_dir: str, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Corrupt the customer table (ages) and the purchases (amounts); both are written side by side and the
    corrupted customers are returned."""
    out = run_dir(spark, "corrupted")
    corruption.corrupt_customers(read_raw(spark, base_dir, "shoppers"), rate, seed).write.parquet(f"{out}/shoppers")
    corruption.corrupt_purchases(read_raw(spark, base_dir, "purchases"), rate, seed).write.parquet(f"{out}/purchases")
    return spark.read.parquet(f"{out}/shoppers")


def gen_products(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded products as the catalog holds."""
    return catalog.gen_products(spark, _n(spark, base_dir, "products"), seed)


def gen_segmented_customers(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeded customers in five marketing segments, sized from the customer table."""
    return customers.gen_segmented_customers(spark, _n(spark, base_dir), seed, as_of)


def gen_seasonal_transactions(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeded multi-item purchases of the segmented customers over the real product catalog."""
    return catalog.gen_seasonal_transactions(
        gen_segmented_customers(spark, base_dir, seed, as_of), read_raw(spark, base_dir, "products"), seed, as_of
    )


def gen_engagement_events(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seeded engagement events of the segmented customers."""
    return activity.gen_engagement_events(gen_segmented_customers(spark, base_dir, seed, as_of), seed, as_of)


def gen_clickstream(spark: SparkSession, base_dir: str, num_events: int = 1000, seed: int = 42,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A seeded burst of click events over the last day, from the segmented customers."""
    return activity.gen_clickstream(gen_segmented_customers(spark, base_dir, seed, as_of), num_events, seed, as_of)


def gen_ab_test(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A seeded two-variant experiment over as many customers as the customer table holds; assignments and
    outcomes are written as two tables and returned joined."""
    assignments, outcomes = activity.gen_ab_test(spark, _n(spark, base_dir), seed=seed, as_of=as_of)
    out = run_dir(spark, "ab_test")
    assignments.write.parquet(f"{out}/ab_assignments")
    outcomes.select("customer_id", "converted", "conversion_value", "conversion_date").write.parquet(f"{out}/ab_outcomes")
    return spark.read.parquet(f"{out}/ab_assignments").join(spark.read.parquet(f"{out}/ab_outcomes"), "customer_id")


def synthetic_dataset_build(spark: SparkSession, base_dir: str, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Generate a consistent set of customer, product, purchase, event and label tables sized like the given
    ones, write them, and report their row counts."""
    size = dataset.DatasetSize(_n(spark, base_dir), 15, 365, _n(spark, base_dir, "products"))
    return dataset.build_dataset(spark, run_dir(spark, "synthetic"), size, seed, as_of)

"""Data retention: customers who stopped buying are erased from every table that holds their data.

The given files are never changed: each table is written to the store without the erased rows. Who is erased is written down
before the first table, and every finished table is recorded, so an erasure that stopped goes on where it was."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import as_date, date_lit
from churnforge.plans.store_jobs import open_store
from churnforge.sources.raw import table_path

CUSTOMER_TABLES = ["shoppers", "purchases", "web_events", "churn_labels", "ab_assignments", "ab_outcomes", "prediction_log", "feature_snapshots"]
LEDGER = "erasures"
LEDGER_SCHEMA = "as_of date, table_name string, rows_before long, rows_erased long, rows_after long"


def lapsed_customers(customers: DataFrame, purchases: DataFrame, as_of: str, days: int) -> DataFrame:
    """Customers who joined before the retention period and bought nothing in it, by any version of a purchase."""
    start = F.date_sub(date_lit(as_of), days)
    return customers.where(F.col("customer_since_date") < start).select("customer_id").join(
        purchases.where(F.col("transaction_date") >= start).select("customer_id").distinct(), "customer_id", "left_anti").distinct()


def _settled(spark: SparkSession, path: str, decide) -> DataFrame:
    """The decision kept at ``path``; it is made if no complete one is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    decide().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def erase_lapsed_customers(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 365, store_root: str | None = None) -> DataFrame:
    """Write all customer tables without the customers who lapsed, and report the rows erased from each.

    An erasure is done once for each ``as_of`` of a store; a finished one is only reported again."""
    store, read = open_store(spark, "retention", store_root), lambda name: spark.read.parquet(table_path(base_dir, name))
    store.create_table(LEDGER, spark.createDataFrame([], LEDGER_SCHEMA).schema, ["as_of", "table_name"], "Rows erased from each table")
    decision = f"{store.root}/_erased/{as_date(as_of)}"
    erased = _settled(spark, f"{decision}/customers", lambda: lapsed_customers(read("shoppers"), read("purchases"), as_of, days))
    baskets = _settled(spark, f"{decision}/transactions", lambda: read("purchases").join(erased, "customer_id", "left_semi").select("transaction_id").distinct())
    mine = store.read(LEDGER).where(F.col("as_of") == date_lit(as_of))
    finished = {r["table_name"] for r in mine.select("table_name").collect()}
    for name in [*CUSTOMER_TABLES, "basket_lines"]:
        if name in finished:
            continue
        rows = read(name)
        gone, key = (baskets, "transaction_id") if name == "basket_lines" else (erased, "customer_id")
        store.create_table(name, rows.schema, (), "Without customers erased by data retention")
        store.overwrite(name, rows.join(gone, key, "left_anti"))
        before, after = rows.count(), store.read(name).count()
        store.append(LEDGER, spark.createDataFrame([(as_date(as_of), name, before, before - after, after)], LEDGER_SCHEMA))
    return store.read(LEDGER).where(F.col("as_of") == date_lit(as_of)).drop("as_of")


ERASE_LAPSED_CUSTOMERS_SQL = """
WITH erased AS (SELECT customer_id FROM shoppers WHERE customer_since_date < DATE '2026-01-01' - 365 AND customer_id NOT IN (
    SELECT customer_id FROM purchases WHERE transaction_date >= DATE '2026-01-01' - 365 AND customer_id IS NOT NULL)),
baskets AS (SELECT DISTINCT transaction_id FROM purchases JOIN erased USING (customer_id) WHERE transaction_id IS NOT NULL),
counts AS (
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) FILTER (customer_id IN (FROM erased)) AS rows_erased FROM {t}" for t in CUSTOMER_TABLES) + """
    UNION ALL SELECT 'basket_lines', count(*), count(*) FILTER (transaction_id IN (FROM baskets)) FROM basket_lines)
SELECT *, rows_before - rows_erased AS rows_after FROM counts
"""

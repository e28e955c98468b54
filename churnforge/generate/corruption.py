"""Controlled corruption of customer and purchase tables for validation tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.copies import count_copies, expand_copies
from churnforge.functions.keyed_random import keyed_uniform
from churnforge.functions.running import running_sums_before

# Impossible ages used for corruption; one of them is chosen per run.
BAD_AGES = [150, -5, 999]


def python_uniform(seed: int, purpose: str, *keys: object) -> float:
    """The keyed uniform draw of :func:`keyed_uniform`, computed on the driver for a single scalar draw."""
    text = "|".join([str(seed), purpose] + [str(k) for k in keys])
    h = int(hashlib.md5(text.encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2**52


def _pick_exactly(df: DataFrame, k: int, seed: int, purpose: str, key_cols: list[str]) -> DataFrame:
    """Add ``_picked``: true for exactly k rows, the k smallest keyed draws (ties by key)."""
    drawn = df.withColumn("_u", keyed_uniform(seed, purpose, *key_cols)).withColumn("_one", F.lit(1))
    ranked = running_sums_before(drawn, [], ["_u", *key_cols], ["_one"])
    return ranked.withColumn("_picked", F.col("_one_before") < k).drop("_u", "_one", "_one_before", "_one_total")


def corrupt_customers(customers: DataFrame, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """floor(n x rate / 2) random rows get a null age; an independent set of that size gets one impossible age
    V (drawn once), which wins where the sets overlap."""
    n = customers.count()
    k = int(n * rate / 2 + 1e-9)
    value = BAD_AGES[min(int(python_uniform(seed, "bad_age_value") * len(BAD_AGES)), len(BAD_AGES) - 1)]
    nulls = _pick_exactly(customers, k, seed, "null_age", ["customer_id"]).withColumnRenamed("_picked", "_null")
    bad = _pick_exactly(nulls, k, seed, "bad_age", ["customer_id"]).withColumnRenamed("_picked", "_bad")
    age = F.when(F.col("_bad"), F.lit(value)).when(F.col("_null"), F.lit(None)).otherwise(F.col("age")).cast("int")
    return bad.withColumn("age", age).select(*customers.columns)


def corrupt_purchases(purchases: DataFrame, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """floor(m x rate) random rows get amount = -|amount|. Rows are keyed by their content plus a copy number
    among exact repeats, so the choice does not depend on file layout. Copies are counted and re-expanded in
    chunks, so a row repeated millions of times is numbered by many tasks."""
    m = purchases.count()
    k = int(m * rate + 1e-9)
    cols = purchases.columns
    slots = expand_copies(count_copies(purchases), "_copies", "_copy")
    keyed = slots.withColumn("_row_key", F.md5(F.to_json(F.struct(*cols))))
    picked = _pick_exactly(keyed, k, seed, "negative_amount", ["_row_key", "_copy"])
    return picked.withColumn("amount", F.when(F.col("_picked"), -F.abs(F.col("amount"))).otherwise(F.col("amount"))) \
        .select(*cols)

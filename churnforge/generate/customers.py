"""Customer tables: basic churn segments and detailed marketing segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit
from churnforge.functions.keyed_random import keyed_int, keyed_normal, keyed_uniform, weighted_choice

# Basic segments: share, age mean and deviation, tenure-day range [low, high).
BASIC_SEGMENTS = {
    "young_active": (0.25, 28, 5, 180, 730),
    "mid_stable": (0.40, 42, 8, 730, 1825),
    "senior_declining": (0.20, 58, 7, 1095, 2555),
    "new_customer": (0.15, 35, 10, 1, 90),
}

# Detailed segments: share, mean age, mean income, tenure-day range, web / mobile / store preference.
DETAILED_SEGMENTS = {
    "premium": (0.10, 45, 100_000, 730, 2555, (0.4, 0.3, 0.3)),
    "frequent": (0.20, 35, 70_000, 180, 1095, (0.5, 0.4, 0.1)),
    "occasional": (0.40, 40, 60_000, 180, 1095, (0.3, 0.3, 0.4)),
    "bargain": (0.20, 50, 50_000, 180, 1095, (0.3, 0.3, 0.4)),
    "new": (0.10, 30, 55_000, 1, 90, (0.5, 0.4, 0.1)),
}
CITIES = ["New York", "Los Angeles", "Chicago", "Houston", "Phoenix"]
CHANNELS = ["web", "mobile", "store"]
AGE_SD, INCOME_SD = 8, 15_000


def by_segment(segment: Column, values: dict[str, object]) -> Column:
    """A column taking ``values[segment]`` per row."""
    expr = None
    for name, value in values.items():
        lit = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(segment == name, lit) if expr is None else expr.when(segment == name, lit)
    return expr


def gen_customers(spark: SparkSession, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF,
                  partitions: int | None = None) -> DataFrame:
    """Ids 1..n in four weighted segments; normal age clipped to 18..80 and truncated; uniform tenure."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    seg = weighted_choice(keyed_uniform(seed, "segment", "id"), [(s, v[0]) for s, v in BASIC_SEGMENTS.items()])
    df = ids.select(F.col("id").alias("customer_id"), seg.alias("segment"))
    segment = F.col("segment")
    mean = by_segment(segment, {s: float(v[1]) for s, v in BASIC_SEGMENTS.items()})
    sd = by_segment(segment, {s: float(v[2]) for s, v in BASIC_SEGMENTS.items()})
    age = F.floor(F.least(F.greatest(mean + sd * keyed_normal(seed, "age", "customer_id"), F.lit(18.0)), F.lit(80.0)))
    low = by_segment(segment, {s: v[3] for s, v in BASIC_SEGMENTS.items()})
    high = by_segment(segment, {s: v[4] for s, v in BASIC_SEGMENTS.items()})
    tenure = keyed_int(seed, "tenure", low, high, "customer_id")
    return df.select(
        "customer_id", age.cast("int").alias("age"),
        F.date_sub(date_lit(as_of), tenure.cast("int")).alias("customer_since_date"), "segment",
    )


def detailed_block_ends(n: int) -> list[tuple[str, int]]:
    """Contiguous id blocks of floor(n x share) per detailed segment, in order from id 1: (segment, last id)."""
    ends, total = [], 0
    for name, spec in DETAILED_SEGMENTS.items():
        total += int(n * spec[0] + 1e-9)
        ends.append((name, total))
    return ends


def gen_segmented_customers(spark: SparkSession, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five marketing segments in contiguous id blocks; age, income, tenure, city, channel and subscription."""
    ends = detailed_block_ends(n)
    total = ends[-1][1]
    ids = spark.range(1, total + 1).withColumnRenamed("id", "customer_id")
    seg = None
    for name, last in ends:
        seg = F.when(F.col("customer_id") <= last, F.lit(name)) if seg is None else seg.when(F.col("customer_id") <= last, F.lit(name))
    df = ids.withColumn("segment", seg)
    s = F.col("segment")
    spec = DETAILED_SEGMENTS
    age = F.floor(F.least(F.greatest(
        by_segment(s, {k: float(v[1]) for k, v in spec.items()}) + AGE_SD * keyed_normal(seed, "age", "customer_id"),
        F.lit(18.0)), F.lit(75.0)))
    income = F.floor(F.least(F.greatest(
        by_segment(s, {k: float(v[2]) for k, v in spec.items()}) + INCOME_SD * keyed_normal(seed, "income", "customer_id"),
        F.lit(30_000.0)), F.lit(200_000.0)))
    tenure = keyed_int(seed, "tenure", by_segment(s, {k: v[3] for k, v in spec.items()}),
                       by_segment(s, {k: v[4] for k, v in spec.items()}), "customer_id")
    city = F.element_at(F.array(*[F.lit(c) for c in CITIES]),
                        (F.floor(keyed_uniform(seed, "city", "customer_id") * len(CITIES)) + 1).cast("int"))
    u_channel = keyed_uniform(seed, "channel", "customer_id")
    channel = by_segment(s, {k: weighted_choice(u_channel, list(zip(CHANNELS, v[5]))) for k, v in spec.items()})
    return df.select(
        "customer_id", age.cast("int").alias("age"), income.cast("int").alias("income"), city.alias("city"),
        F.date_sub(date_lit(as_of), tenure.cast("int")).alias("customer_since_date"), "segment",
        channel.alias("preferred_channel"), (keyed_uniform(seed, "subscriber", "customer_id") < 0.6).alias("email_subscriber"),
    )

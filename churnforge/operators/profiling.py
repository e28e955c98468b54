"""Profiles and validity checks of the raw tables, run after landing and before features.

Checks that compare purchases with customers first count purchases per (customer, date): a customer who holds
a large share of all purchases then reaches the join as a few hundred rows, not millions, so the join never
meets a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge import DEFAULT_AS_OF
from churnforge.functions.dates import date_lit
from churnforge.functions.numeric import count_if, money_mean, money_sum, ratio
from churnforge.functions.quantiles import exact_percentiles
from churnforge.functions.subquery import attach_row
from churnforge.operators.quality import MAX_AGE, MIN_AGE
from churnforge.sources.purchases import CURRENT_PURCHASES_SQL, current_purchases, distinct_rows

# Purchase amounts outside this range break the raw-data rules; above LARGE_AMOUNT a purchase is suspicious.
AMOUNT_RULE_MIN, AMOUNT_RULE_MAX = 0, 5000
LARGE_AMOUNT = 10000


def _bad_age(age: Column) -> Column:
    return (age < MIN_AGE) | (age > MAX_AGE)


def customer_profile(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("age").isNull()).alias("null_ages"),
        count_if(_bad_age(F.col("age"))).alias("invalid_ages"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("mean_age"),
        F.min("customer_since_date").alias("first_join_date"),
        F.max("customer_since_date").alias("last_join_date"),
    )


def transaction_profile(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    cur = current_purchases(purchases, ["amount", "transaction_date"])
    stats = cur.agg(
        F.count(F.lit(1)).alias("transactions"),
        count_if(F.col("amount") < 0).alias("negative_amounts"),
        count_if(F.col("amount") > LARGE_AMOUNT).alias("large_amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        money_mean("amount").alias("mean_amount"),
        money_sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    n_customers = customers.agg(F.count(F.lit(1)).alias("_customers"))
    return attach_row(stats, n_customers).select(
        "transactions", "negative_amounts", "large_amounts", "min_amount", "max_amount", "mean_amount",
        "total_amount", "first_date", "last_date",
        ratio(F.col("transactions"), F.col("_customers")).alias("transactions_per_customer"),
    )


def label_summary(labels: DataFrame) -> DataFrame:
    return distinct_rows(labels).agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.count_distinct("customer_id").alias("labelled_customers"),
        count_if(F.col("churn_label") == 1).alias("churned"),
        count_if(F.col("churn_label") == 0).alias("active"),
    ).select("*", ratio(F.col("churned"), F.col("labelled_rows")).alias("churn_rate"))


def daily_metrics_rollup(purchases: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last purchase date, empty days included."""
    cur = current_purchases(purchases, ["amount", "transaction_date"])
    daily = cur.groupBy(F.col("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("transaction_count"), money_sum("amount").alias("total_revenue")
    )
    span = cur.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    out = days.join(daily, "date", "left")
    count = F.coalesce("transaction_count", F.lit(0)).cast("long")
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    return out.select(
        "date",
        count.alias("transaction_count"),
        revenue.alias("total_revenue"),
        (revenue / F.greatest(count, F.lit(1)).cast("double")).alias("avg_transaction_value"),
    )


def daily_series_summary(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("transaction_count").alias("mean_daily_count"),
        F.avg("total_revenue").alias("mean_daily_revenue"),
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count, share and rank of each non-null value of a categorical column.

    The window runs over one row per distinct value, which is small for a categorical column.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        "value",
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc())).alias("rank"),
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("kv")).select("kv.*")
    base = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_percentiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    named = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(base, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "stddev", "min", "q1", "median", "q3", "max",
    )


def key_uniqueness(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Rows against distinct keys per table; a null key value counts as one value."""
    parts = []
    for name, df, keys in tables:
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "rows", "distinct_keys",
            (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _purchases_per_customer_day(current: DataFrame) -> DataFrame:
    """Pre-aggregate before joining to customers so a hot customer collapses to one row per date."""
    return current.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n")
    )


def activity_coverage(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    buyers = current_purchases(purchases, ["customer_id"]).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = buyers.join(customers.select("customer_id"), "customer_id", "left_semi")
    out = attach_row(
        attach_row(customers.agg(F.count(F.lit(1)).alias("total_customers")),
                   buyers.agg(F.count(F.lit(1)).alias("transacting_customers"))),
        known.agg(F.count(F.lit(1)).alias("known_transacting_customers")),
    )
    return out.select("*", ratio(F.col("known_transacting_customers"), F.col("total_customers")).alias("coverage"))


def referential_integrity(customers: DataFrame, children: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows of each child table whose non-null customer_id is absent from the customers."""
    ids = customers.select("customer_id")
    parts = []
    for name, child in children:
        per_id = child.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_id.join(ids, "customer_id", "left_anti").select(
            F.lit(name).alias("child_table"), "customer_id", "rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_span(purchases: DataFrame) -> DataFrame:
    return purchases.agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")).select(
        "first_date", "last_date", F.datediff("last_date", "first_date").cast("int").alias("days_between")
    )


def raw_data_rules(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations per validity rule; a rule without violations still reports 0."""
    as_of_d = date_lit(as_of)
    cust = customers.agg(
        count_if(F.col("age").isNull()).alias("age_missing"),
        count_if(_bad_age(F.col("age"))).alias("age_out_of_range"),
        count_if(F.col("customer_since_date") > as_of_d).alias("join_date_in_future"),
    )
    cur = current_purchases(purchases, ["customer_id", "amount", "transaction_date"])
    purch = cur.agg(
        count_if(F.col("amount").isNull()).alias("amount_missing"),
        count_if((F.col("amount") < AMOUNT_RULE_MIN) | (F.col("amount") > AMOUNT_RULE_MAX)).alias("amount_out_of_range"),
        count_if(F.col("transaction_date") > as_of_d).alias("purchase_in_future"),
    )
    before = _purchases_per_customer_day(cur).join(customers.select("customer_id", "customer_since_date"), "customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("transaction_date") < F.col("customer_since_date"), F.col("_n"))), F.lit(0))
        .cast("long").alias("purchase_before_join")
    )
    wide = attach_row(attach_row(cust, purch), before)
    rules = [
        ("age_missing", "shoppers"), ("age_out_of_range", "shoppers"), ("join_date_in_future", "shoppers"),
        ("amount_missing", "purchases"), ("amount_out_of_range", "purchases"), ("purchase_before_join", "purchases"),
        ("purchase_in_future", "purchases"),
    ]
    stack = ", ".join(f"'{r}', '{t}', `{r}`" for r, t in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, table_name, violations)").select(
        "rule", "table_name", F.col("violations").cast("long")
    )


def raw_data_quality_report(customers: DataFrame, purchases: DataFrame, labels: DataFrame) -> DataFrame:
    cust = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("age").isNull()).alias("null_ages"),
        count_if(_bad_age(F.col("age"))).alias("bad_ages"),
    )
    cur = current_purchases(purchases, ["customer_id", "amount", "transaction_date"])
    purch = cur.agg(
        F.count(F.lit(1)).alias("purchases"),
        count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    per_day = _purchases_per_customer_day(cur).join(
        customers.select("customer_id", "customer_since_date", F.lit(True).alias("_known")), "customer_id", "left"
    )
    links = per_day.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_purchases"),
        F.coalesce(F.sum(F.when(F.col("transaction_date") < F.col("customer_since_date"), F.col("_n"))), F.lit(0))
        .cast("long").alias("purchases_before_join"),
        F.count_distinct(F.when(F.col("_known"), F.col("customer_id"))).alias("active_customers"),
    )
    lab = labels.agg(F.count_distinct("customer_id").alias("labelled_customers"))
    rate = distinct_rows(labels).agg(F.avg("churn_label").alias("churn_rate"))
    wide = attach_row(attach_row(attach_row(attach_row(cust, purch), links), lab), rate)
    return wide.select(
        "customers", "null_ages", "bad_ages", "purchases", "negative_amounts", "orphan_purchases",
        "purchases_before_join", "active_customers", "labelled_customers", "churn_rate", "first_date", "last_date",
    )


PREVIEW_ORDER = ["transaction_date", "_change_timestamp", "transaction_id", "customer_id", "amount"]


def preview_latest(purchases: DataFrame, k: int = 10, days: int | None = None) -> DataFrame:
    """The ``k`` newest purchase rows with their rank: a distributed top-k, then a window over k rows.

    With ``days``, only rows dated within ``days`` days of the newest purchase date are considered.
    """
    order = [F.col(c).desc_nulls_last() for c in PREVIEW_ORDER]
    if days is not None:
        newest = purchases.agg(F.max("transaction_date").alias("d")).select("d").scalar()
        purchases = purchases.where(F.col("transaction_date") >= F.date_sub(newest, days))
    top = purchases.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *purchases.columns)


# ---- SQL of the same checks, for DuckDB -------------------------------------------------------------------

_CUR = f"WITH {CURRENT_PURCHASES_SQL.strip()}"

CUSTOMER_PROFILE_SQL = """
SELECT count(*) AS customers, count(*) FILTER (WHERE age IS NULL) AS null_ages,
       count(*) FILTER (WHERE age < 18 OR age > 100) AS invalid_ages, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, min(customer_since_date) AS first_join_date, max(customer_since_date) AS last_join_date
FROM shoppers
"""

TRANSACTION_PROFILE_SQL = f"""{_CUR}
SELECT count(*) AS transactions, count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE amount > 10000) AS large_amounts, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) / nullif(count(amount), 0)::DOUBLE AS mean_amount,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS total_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*)::DOUBLE / nullif((SELECT count(*) FROM shoppers), 0) AS transactions_per_customer
FROM current_purchases
"""

LABEL_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM churn_labels)
SELECT count(*) AS labelled_rows, count(DISTINCT customer_id) AS labelled_customers,
       count(*) FILTER (WHERE churn_label = 1) AS churned, count(*) FILTER (WHERE churn_label = 0) AS active,
       (count(*) FILTER (WHERE churn_label = 1))::DOUBLE / nullif(count(*), 0) AS churn_rate
FROM l
"""

DAILY_METRICS_ROLLUP_SQL = f"""{_CUR},
daily AS (SELECT transaction_date AS date, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS rev
          FROM current_purchases GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM current_purchases)
SELECT d.date, CAST(coalesce(n, 0) AS BIGINT) AS transaction_count, coalesce(rev, 0.0) AS total_revenue,
       coalesce(rev, 0.0) / greatest(coalesce(n, 0), 1)::DOUBLE AS avg_transaction_value
FROM days d LEFT JOIN daily USING (date)
"""

DAILY_SERIES_SUMMARY_SQL = f"""
WITH series AS ({DAILY_METRICS_ROLLUP_SQL.strip()})
SELECT count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       avg(transaction_count) AS mean_daily_count, avg(total_revenue) AS mean_daily_revenue
FROM series
"""

VALUE_DISTRIBUTION_SQL = f"""{_CUR},
c AS (SELECT channel AS value, count(*) AS count FROM current_purchases WHERE channel IS NOT NULL GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM c
"""

DESCRIBE_COLUMNS_SQL = """
WITH long AS (SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM shoppers
              UNION ALL SELECT 'income', CAST(income AS DOUBLE) FROM shoppers)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY column_name
"""

KEY_UNIQUENESS_SQL = """
SELECT 'shoppers' AS table_name, 'customer_id' AS key_columns, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shoppers)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shoppers)) AS duplicate_rows FROM shoppers
UNION ALL
SELECT 'purchases', 'transaction_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM purchases)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM purchases)) FROM purchases
UNION ALL
SELECT 'basket_lines', 'transaction_id,line_number', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id, line_number FROM basket_lines)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, line_number FROM basket_lines)) FROM basket_lines
UNION ALL
SELECT 'web_events', 'event_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT event_id FROM web_events)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM web_events)) FROM web_events
UNION ALL
SELECT 'churn_labels', 'customer_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM churn_labels)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM churn_labels)) FROM churn_labels
"""

ACTIVITY_COVERAGE_SQL = f"""{_CUR},
b AS (SELECT DISTINCT customer_id FROM current_purchases WHERE customer_id IS NOT NULL)
SELECT (SELECT count(*) FROM shoppers) AS total_customers, (SELECT count(*) FROM b) AS transacting_customers,
       (SELECT count(*) FROM b WHERE customer_id IN (SELECT customer_id FROM shoppers)) AS known_transacting_customers,
       (SELECT count(*) FROM b WHERE customer_id IN (SELECT customer_id FROM shoppers))::DOUBLE
         / nullif((SELECT count(*) FROM shoppers), 0) AS coverage
"""

REFERENTIAL_INTEGRITY_SQL = """
SELECT 'purchases' AS child_table, customer_id, count(*) AS rows FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
UNION ALL
SELECT 'churn_labels', customer_id, count(*) FROM churn_labels
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
"""

DATE_SPAN_SQL = """
SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS days_between FROM purchases
"""

RAW_DATA_RULES_SQL = f"""{_CUR}
SELECT 'age_missing' AS rule, 'shoppers' AS table_name, (SELECT count(*) FROM shoppers WHERE age IS NULL) AS violations
UNION ALL SELECT 'age_out_of_range', 'shoppers', (SELECT count(*) FROM shoppers WHERE age < 18 OR age > 100)
UNION ALL SELECT 'join_date_in_future', 'shoppers', (SELECT count(*) FROM shoppers WHERE customer_since_date > DATE '{DEFAULT_AS_OF}')
UNION ALL SELECT 'amount_missing', 'purchases', (SELECT count(*) FROM current_purchases WHERE amount IS NULL)
UNION ALL SELECT 'amount_out_of_range', 'purchases', (SELECT count(*) FROM current_purchases WHERE amount < 0 OR amount > 5000)
UNION ALL SELECT 'purchase_before_join', 'purchases', (SELECT count(*) FROM current_purchases p JOIN shoppers s USING (customer_id)
                                                       WHERE p.transaction_date < s.customer_since_date)
UNION ALL SELECT 'purchase_in_future', 'purchases', (SELECT count(*) FROM current_purchases WHERE transaction_date > DATE '{DEFAULT_AS_OF}')
"""

RAW_DATA_QUALITY_REPORT_SQL = f"""{_CUR}
SELECT (SELECT count(*) FROM shoppers) AS customers,
       (SELECT count(*) FROM shoppers WHERE age IS NULL) AS null_ages,
       (SELECT count(*) FROM shoppers WHERE age < 18 OR age > 100) AS bad_ages,
       (SELECT count(*) FROM current_purchases) AS purchases,
       (SELECT count(*) FROM current_purchases WHERE amount < 0) AS negative_amounts,
       (SELECT count(*) FROM current_purchases WHERE customer_id IS NOT NULL
                                               AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS orphan_purchases,
       (SELECT count(*) FROM current_purchases p JOIN shoppers s USING (customer_id)
         WHERE p.transaction_date < s.customer_since_date) AS purchases_before_join,
       (SELECT count(DISTINCT p.customer_id) FROM current_purchases p JOIN shoppers s USING (customer_id)) AS active_customers,
       (SELECT count(DISTINCT customer_id) FROM churn_labels) AS labelled_customers,
       (SELECT avg(churn_label) FROM (SELECT DISTINCT * FROM churn_labels)) AS churn_rate,
       (SELECT min(transaction_date) FROM current_purchases) AS first_date,
       (SELECT max(transaction_date) FROM current_purchases) AS last_date
"""

PREVIEW_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_date DESC NULLS LAST, _change_timestamp DESC NULLS LAST,
              transaction_id DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST) AS INTEGER) AS rank,
       * FROM purchases
ORDER BY rank LIMIT 10
"""

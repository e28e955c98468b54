"""Outcomes of served predictions: filling them in as labels become known, and comparing customer groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.dates import utc_date
from churnforge.functions.numeric import count_if, ratio

LOG_COLUMNS = ["request_id", "customer_id", "model_name", "model_version", "request_ts", "prediction"]
YOUNGEST, OLDEST = 18, 100


def plain_city(city: Column) -> Column:
    """A city name without surrounding spaces, in lower case."""
    return F.lower(F.trim(city))


def backfill_outcomes(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Every request with its outcome: the one already in the log, else the customer's first label dated on or after it.

    Labels come down to one row per customer with a list of at most one label a day, so the join neither multiplies requests
    nor meets a hot key on the label side. Only outcomes that are missing are filled, so a second run changes nothing."""
    known = labels.where("customer_id IS NOT NULL").groupBy(F.col("customer_id").alias("_of")).agg(
        F.collect_set(F.struct("label_date", "churn_label")).alias("_labels"))
    asked = F.col("actual_label").isNull() & F.col("prediction").isNotNull()
    after = F.filter("_labels", lambda label: label["label_date"] >= utc_date("request_ts"))
    found = log.join(known, F.col("customer_id") == F.col("_of"), "left").withColumn("_found", F.when(asked, F.array_min(after)))
    return found.select(*LOG_COLUMNS, F.coalesce("actual_label", "_found.churn_label").cast("int").alias("actual_label"),
                        F.col("_found.label_date").alias("outcome_date"))


def prediction_fairness(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Quality of each model version for every customer group, beside its quality over all judged requests.

    Requests are counted once per customer and model version before customers are looked up, and all attributes are
    grouped in one pass."""
    p, y, one = F.col("prediction"), F.col("actual_label"), F.lit(1)
    judged = log.where(p.isNotNull() & y.isNotNull()).groupBy("model_name", "model_version", "customer_id").agg(
        F.count(one).alias("requests"), count_if(p == 1).alias("chosen"), count_if(p == y).alias("right"), count_if(y == 1).alias("churned"),
        count_if((p == 1) & (y == 1)).alias("caught"), count_if((p == 1) & (y == 0)).alias("alarms"), count_if(y == 0).alias("stayed"))
    counts = ["requests", "chosen", "right", "churned", "caught", "alarms", "stayed"]
    decade = F.when(F.col("age").between(YOUNGEST, OLDEST), (F.floor(F.col("age") / 10) * 10).cast("string"))
    groups = {"segment": F.col("segment"), "city": plain_city(F.col("city")), "age_decade": decade}
    listed = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("group_value")) for name, value in groups.items()])
    members = judged.join(customers.select("customer_id", F.explode(listed).alias("g")), "customer_id").where("g.group_value IS NOT NULL")
    found = members.groupBy("model_name", "model_version", "g.attribute", "g.group_value").agg(*[F.sum(c).alias(c) for c in counts])
    overall = judged.groupBy("model_name", "model_version").agg(ratio(F.sum("right"), F.sum("requests")).alias("overall"))
    accuracy = ratio(F.col("right"), F.col("requests"))
    return found.join(overall, ["model_name", "model_version"]).select(
        "model_name", "model_version", "attribute", "group_value", "requests", ratio(F.col("chosen"), F.col("requests")).alias("positive_rate"),
        accuracy.alias("accuracy"), ratio(F.col("caught"), F.col("churned")).alias("recall"),
        ratio(F.col("alarms"), F.col("stayed")).alias("false_positive_rate"), (accuracy - F.col("overall")).alias("accuracy_gap"))


BACKFILL_OUTCOMES_SQL = """
SELECT request_id, customer_id, model_name, model_version, request_ts, prediction, coalesce(actual_label, found.churn_label) AS actual_label,
       found.label_date AS outcome_date
FROM (SELECT p.*, (SELECT min({'label_date': label_date, 'churn_label': churn_label}) FROM churn_labels l
                   WHERE l.customer_id = p.customer_id AND p.actual_label IS NULL AND p.prediction IS NOT NULL
                     AND label_date >= CAST(timezone('UTC', request_ts) AS DATE)) AS found
      FROM prediction_log p)
"""

PREDICTION_FAIRNESS_SQL = """
WITH judged AS (SELECT * FROM prediction_log WHERE prediction IS NOT NULL AND actual_label IS NOT NULL),
overall AS (SELECT model_name, model_version, avg((prediction = actual_label)::INT) AS overall FROM judged GROUP BY 1, 2),
groups AS (
    SELECT customer_id, 'segment' AS attribute, segment AS group_value FROM shoppers
    UNION ALL SELECT customer_id, 'city', lower(trim(city)) FROM shoppers
    UNION ALL SELECT customer_id, 'age_decade', CAST(age // 10 * 10 AS VARCHAR) FROM shoppers WHERE age BETWEEN 18 AND 100)
SELECT model_name, model_version, attribute, group_value, count(*) AS requests, avg(prediction) AS positive_rate,
       avg((prediction = actual_label)::INT) AS accuracy, avg(prediction) FILTER (actual_label = 1) AS recall,
       avg(prediction) FILTER (actual_label = 0) AS false_positive_rate, avg((prediction = actual_label)::INT) - any_value(overall) AS accuracy_gap
FROM judged JOIN groups USING (customer_id) JOIN overall USING (model_name, model_version)
WHERE group_value IS NOT NULL GROUP BY 1, 2, 3, 4
"""

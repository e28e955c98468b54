"""churnforge: customer-churn feature engineering and model monitoring on Apache Spark.

Every job is a function from DataFrames (or a base directory of Parquet tables) to a DataFrame.
The heavy lifting is always a Spark plan: joins, aggregates, windows and Structured Streaming.
"""

DEFAULT_AS_OF = "2026-01-01"

__all__ = ["DEFAULT_AS_OF"]

"""Declared schemas of the raw tables and a loader that enforces them.

Each raw table is stored as ``<base_dir>/<name>.parquet``. Reading with the declared schema keeps the scan
typed (no inference pass) and lets Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _I, _D, _S, _DT, _TS, _BOOL = (
    T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", _B), ("age", _I), ("customer_since_date", _DT), ("segment", _S), ("income", _I),
        ("city", _S), ("preferred_channel", _S), ("email_subscriber", _BOOL),
    ),
    "products": _schema(
        ("product_id", _B), ("product_name", _S), ("category", _S), ("base_price", _D), ("cost", _D),
        ("stock_quantity", _I),
    ),
    "purchases": _schema(
        ("_change_timestamp", _TS), ("transaction_id", _B), ("customer_id", _B), ("amount", _D),
        ("transaction_date", _DT), ("channel", _S), ("num_items", _I), ("is_promotion", _BOOL),
        ("discount_applied", _D),
    ),
    "basket_lines": _schema(("transaction_id", _B), ("line_number", _I), ("product_id", _B), ("quantity", _I)),
    "web_events": _schema(
        ("event_id", _S), ("customer_id", _B), ("event_ts", _TS), ("received_ts", _TS), ("event_type", _S),
        ("channel", _S), ("session_id", _S), ("page_path", _S),
    ),
    "churn_labels": _schema(("customer_id", _B), ("label_date", _DT), ("churn_label", _I)),
    "ab_assignments": _schema(("customer_id", _B), ("variant", _S), ("assignment_date", _DT)),
    "ab_outcomes": _schema(
        ("customer_id", _B), ("converted", _I), ("conversion_value", _D), ("conversion_date", _DT),
    ),
    "prediction_log": _schema(
        ("request_id", _B), ("endpoint", _S), ("model_name", _S), ("model_version", _I), ("customer_id", _B),
        ("request_ts", _TS), ("prediction", _I), ("prediction_confidence", _D), ("latency_ms", _D),
        ("is_error", _BOOL), ("actual_label", _I),
    ),
    "feature_snapshots": _schema(
        ("customer_id", _B), ("feature_ts", _TS), ("age", _I), ("customer_tenure_days", _I),
        ("total_transactions_30d", _B), ("total_spend_30d", _D), ("avg_transaction_value_30d", _D),
        ("days_since_last_transaction", _I), ("is_high_value", _I), ("is_frequent_buyer", _I),
    ),
    "job_runs": _schema(
        ("run_id", _S), ("job_name", _S), ("target_table", _S), ("run_ts", _TS), ("status", _S),
        ("duration_seconds", _D), ("rows_processed", _B), ("features_computed", _B), ("error_message", _S),
        ("cluster_name", _S), ("units_consumed", _D), ("unit_cost", _D), ("cluster_uptime_hours", _D),
    ),
    "endpoint_status": _schema(("endpoint", _S), ("state", _S), ("checked_at", _TS)),
}


class SchemaMismatch(ValueError):
    """A raw file whose columns or types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes null, so that null checks and comparisons see a missing value."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Fail, naming the table, when the stored columns or types differ from the declaration."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"table {name!r} does not match its declared schema: missing {missing}, unexpected {extra}")


def read_raw(spark: SparkSession, base_dir: str, name: str, verify: bool = True, clean_nan: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    ``verify`` compares the file footer schema with the declaration first (a metadata read only), so a
    changed upstream file fails loudly instead of being silently cast.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(base_dir, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    df = spark.read.schema(declared).parquet(path)
    return nan_to_null(df) if clean_nan else df


def rows_to_frame(spark: SparkSession, rows, name: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Load in-memory rows (tuples, dicts or a pandas frame) as a raw table with its declared schema;
    NaN becomes null and ``drop`` removes columns that must not be landed (such as a hidden segment)."""
    df = nan_to_null(spark.createDataFrame(rows, RAW_SCHEMAS[name]))
    return df.drop(*drop) if drop else df


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, base_dir, n) for n in names]

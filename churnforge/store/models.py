"""Model registry: fitted pipelines saved by name and version with their feature lookups and input schema,
and an append-only table of training runs."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.store.tables import FeatureStore

REGISTRY = "model_registry"
RUNS = "training_runs"
PRODUCTION = "production_models"

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("lookup_table", T.StringType()), T.StructField("lookup_key", T.StringType()),
    T.StructField("input_schema", T.StringType()), T.StructField("created_at", T.TimestampType()),
])
RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("importances", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("created_at", T.TimestampType()),
])


class ModelRegistry:
    def __init__(self, store: FeatureStore):
        self.store = store
        store.create_table(REGISTRY, REGISTRY_SCHEMA, ["model_name", "version"], "Saved models by name and version")
        store.create_table(RUNS, RUNS_SCHEMA, ["run_id"], "Training runs with parameters, metrics and importances")

    def promote(self, name: str, version: int) -> None:
        """Put a saved version into production. Earlier promotions stay on record."""
        row = [(name, version, dt.datetime.now(dt.timezone.utc))]
        schema = "model_name string, version int, promoted_at timestamp"
        promotion = self.store.spark.createDataFrame(row, schema)
        self.store.create_table(PRODUCTION, promotion.schema, (), "Versions put into production, by time")
        self.store.append(PRODUCTION, promotion)

    def production_version(self, name: str) -> int | None:
        """The version promoted last; None before the first promotion."""
        if not self.store.exists(PRODUCTION):
            return None
        return self.store.read(PRODUCTION).where(F.col("model_name") == name).agg(F.max_by("version", "promoted_at")).first()[0]

    def next_version(self, name: str) -> int:
        latest = self.store.read(REGISTRY).where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        return int(latest or 0) + 1

    def save(self, name: str, model: PipelineModel, features: list[str], input_schema: T.StructType,
             lookup_table: str = "customer_features", lookup_key: str = "customer_id") -> int:
        version = self.next_version(name)
        path = f"{self.store.root}/models/{name}/v{version}-{uuid.uuid4().hex[:8]}"
        model.write().save(path)
        row = [(name, version, path, list(features), lookup_table, lookup_key, input_schema.json(),
                dt.datetime.now(dt.timezone.utc))]
        self.store.append(REGISTRY, self.store.spark.createDataFrame(row, REGISTRY_SCHEMA))
        return version

    def entry(self, name: str, version: int | None = None):
        rows = self.store.read(REGISTRY).where(F.col("model_name") == name)
        if version is not None:
            rows = rows.where(F.col("version") == version)
        found = rows.orderBy(F.col("version").desc()).limit(1).collect()
        if not found:
            raise LookupError(f"no saved model {name!r} version {version}")
        return found[0]

    def load(self, name: str, version: int | None = None) -> tuple[PipelineModel, dict]:
        e = self.entry(name, version)
        return PipelineModel.load(e["path"]), {
            "version": e["version"], "features": list(e["features"]), "lookup_table": e["lookup_table"],
            "lookup_key": e["lookup_key"], "input_schema": T.StructType.fromJson(json.loads(e["input_schema"])),
        }

    def log_run(self, name: str, version: int, params: dict, metrics: dict, importances: dict) -> str:
        run_id = uuid.uuid4().hex
        row = [(run_id, name, version, {k: str(v) for k, v in params.items()},
                {k: (None if v is None else float(v)) for k, v in metrics.items()},
                {k: float(v) for k, v in importances.items()}, dt.datetime.now(dt.timezone.utc))]
        self.store.append(RUNS, self.store.spark.createDataFrame(row, RUNS_SCHEMA))
        return run_id

    def runs(self) -> DataFrame:
        return self.store.read(RUNS)

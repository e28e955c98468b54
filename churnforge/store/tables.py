"""A feature store made of Parquet tables in the Spark session catalog.

Each table's rows live in versioned folders under the store root (a folder on storage every executor can
reach). A rewrite (merge, overwrite, compaction) writes a complete new version and then moves the catalog
table to it with one ``ALTER TABLE ... SET LOCATION``: readers see either all old or all new files. The key,
description and comment are kept in table properties and also written, by Spark, as a one-row spec beside the
data, so :meth:`FeatureStore.attach` can re-register the tables in a new session.

A keyed table that takes many small updates can be split into parts by a hash of its key. A merge then rewrites only the parts
that hold its keys and moves the catalog to them part by part: every reader sees the old or the new row of each key. The other
parts stay where they are, and the spec lists where each part lies.

Versions that a store object wrote and replaced itself are deleted once readers have had ``retain_seconds`` to finish;
versions of earlier runs stay until their owner removes them.

One writer per table is assumed. This is a job layer over Parquet, with no transaction log or time travel.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Size of the files that compaction writes.
FILE_BYTES = 256 << 20

#: Partition column of tables that are split by key. Readers of the store don't see it.
PART = "key_part"


class KeyViolation(ValueError):
    """A source frame with null or repeated key values."""


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def key_violations(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(rows with a null key, extra rows of repeated keys) in one aggregate and one shuffle."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row = df.agg(
        F.count(F.when(any_null, 1)).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("repeats"),
    ).first()
    return int(row["nulls"]), int(row["repeats"])


class FeatureStore:
    """Tables of one namespace whose data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "feature_store",
                 retain_seconds: float = 6 * 3600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.retain_seconds = retain_seconds
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/_namespace'")

    def _create(self, statement: str, split: bool = False) -> None:
        """Run a CREATE TABLE. Partitions are found in the table's folder, not listed in the catalog, so that moving the table
        to another folder moves all of them in one step. Only the parts of a ``split`` table are listed, each with its folder."""
        listed = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(listed)
        self.spark.conf.set(listed, str(split).lower())
        try:
            self.spark.sql(statement)
        finally:
            self.spark.conf.set(listed, before)

    # ---- naming ---------------------------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def _new_version(self, name: str) -> str:
        return f"{self.root}/{name}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def properties(self, name: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def primary_key(self, name: str) -> list[str]:
        keys = self.properties(name).get("primary_key", "")
        return [k for k in keys.split(",") if k]

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.namespace}.{name}") if c.isPartition]

    def parts(self, name: str) -> int:
        """Number of parts that the table is split into by key; 0 for a table in one piece."""
        return int(self.properties(name).get("key_parts", 0))

    # ---- create and describe --------------------------------------------------------------------------
    def create_table(self, name: str, schema: T.StructType, primary_key: Sequence[str] = (),
                     description: str | None = None, partition_by: Sequence[str] = (), parts: int = 0) -> bool:
        """Create an empty keyed table if absent. Returns False (and changes nothing) if it exists.

        ``parts`` splits it by key for cheap merges. The number is fixed from then on: choose it so that a part of the grown
        table has about ``FILE_BYTES``."""
        if self.exists(name):
            return False
        if parts:
            if not primary_key or partition_by:
                raise ValueError("a table split by key needs a primary key and no other partitions")
            schema, partition_by = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())]), [PART]
        path = self._new_version(name)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        props = {"primary_key": ",".join(primary_key)} | ({"key_parts": str(parts)} if parts else {})
        comment = f" COMMENT '{description.replace(chr(39), '')}'" if description else ""
        layout = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        prop_sql = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        self._create(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(schema)}) USING parquet{layout} "
            f"LOCATION '{path}'{comment} TBLPROPERTIES ({prop_sql})", bool(parts)
        )
        self._written.add(path)
        self.save_spec(name)
        return True

    def register(self, name: str, path: str, comment: str | None = None, primary_key: Sequence[str] = (),
                 schema: T.StructType | None = None, partition_by: Sequence[str] = (), parts: int = 0,
                 part_paths: dict[int, str] | None = None) -> None:
        """Register existing Parquet files as a table of the namespace (replacing an older registration)."""
        schema = schema or self.spark.read.parquet(path).schema
        layout = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        comment_sql = f" COMMENT '{comment.replace(chr(39), '')}'" if comment else ""
        self._create(
            f"CREATE TABLE {self.qualified(name)} ({_ddl(schema)}) USING parquet{layout} LOCATION '{path}'{comment_sql} "
            f"TBLPROPERTIES ('primary_key'='{','.join(primary_key)}'{f", 'key_parts'='{parts}'" if parts else ''})", bool(parts)
        )
        self._add_parts(name, part_paths or {})
        self.save_spec(name, part_paths)

    def set_comment(self, name: str, comment: str) -> None:
        self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS '{comment.replace(chr(39), '')}'")
        self.save_spec(name)

    def describe(self) -> DataFrame:
        """One row per table of the namespace: name, comment, declared key and column names in order."""
        rows = []
        for t in self.spark.catalog.listTables(self.namespace):
            if t.isTemporary:
                continue
            cols = [c.name for c in self.spark.catalog.listColumns(f"{self.namespace}.{t.name}") if c.name != PART]
            rows.append((t.name, t.description, self.primary_key(t.name), cols))
        schema = "table_name string, comment string, primary_key array<string>, columns array<string>"
        return self.spark.createDataFrame(rows, schema)

    def columns(self, name: str) -> DataFrame:
        """The table's columns with position, lower-case type name and key flag."""
        keys = set(self.primary_key(name))
        fields = self.read(name).schema.fields
        rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in keys) for i, f in enumerate(fields)]
        return self.spark.createDataFrame(rows, "position int, column_name string, data_type string, is_key boolean")

    # ---- specs saved beside the data -------------------------------------------------------------------
    def _last_specs(self) -> dict[str, dict]:
        """The newest spec of every table saved under the root."""
        try:
            specs = self.spark.read.parquet(f"{self.root}/_specs")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise  # the tables may exist: taking them for absent would replace them with empty ones
            return {}
        latest = specs.groupBy("name").agg(F.max(F.struct("saved_at", "spec")).alias("s")).select("name", "s.spec")
        return {row["name"]: json.loads(row["spec"]) for row in latest.collect()}

    def _part_paths(self, name: str) -> dict[int, str]:
        """The folder of each part of a split table; parts without rows have none."""
        return {int(k): path for k, path in self._last_specs().get(name, {}).get("part_paths", {}).items()}

    def save_spec(self, name: str, part_paths: dict[int, str] | None = None) -> None:
        if part_paths is None and self.parts(name):
            part_paths = self._part_paths(name)
        spec = {
            "name": name,
            "location": self.location(name),
            "comment": self.spark.catalog.getTable(f"{self.namespace}.{name}").description,
            "properties": self.properties(name),
            "schema": self.spark.table(f"{self.namespace}.{name}").schema.json(),
            "partition_by": self.partition_columns(name),
            "part_paths": part_paths or {},
            "saved_at": int(time.time() * 1000),
        }
        self.spark.createDataFrame([(name, json.dumps(spec), spec["saved_at"])], "name string, spec string, saved_at long") \
            .write.mode("append").parquet(f"{self.root}/_specs")

    def attach(self) -> list[str]:
        """Re-register, in this session, every table whose spec was saved under the root."""
        names = []
        for name, spec in self._last_specs().items():
            if not self.exists(name):
                props = spec["properties"]
                self.register(name, spec["location"], spec.get("comment"),
                              [k for k in props.get("primary_key", "").split(",") if k],
                              T.StructType.fromJson(json.loads(spec["schema"])) if "schema" in spec else None, spec.get("partition_by", []),
                              int(props.get("key_parts", 0)), {int(k): path for k, path in spec.get("part_paths", {}).items()})
            names.append(name)
        return names

    # ---- reads and writes -----------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}").drop(PART)

    def _retire(self, replaced: Sequence[str]) -> None:
        """Note folders that readers no longer find, and delete those of them whose time is up. Folders of earlier runs stay."""
        self._replaced += [(time.time(), old) for old in replaced if old in self._written]
        due = [old for at, old in self._replaced if at <= time.time() - self.retain_seconds]
        self._replaced = [(at, old) for at, old in self._replaced if old not in due]
        for old in due:
            delete_folder(self.spark, old)

    def _switch(self, name: str, path: str) -> None:
        before = self.location(name)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self.save_spec(name)
        self._written.add(path)
        self._retire([old for old in self._written if before.endswith(old)])

    # ---- tables split by key ---------------------------------------------------------------------------
    def _with_part(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows in the table's types, with the part that each belongs to."""
        schema = self.read(name).schema
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in rows.columns])
        return typed.withColumn(PART, F.pmod(F.xxhash64(*self.primary_key(name)), F.lit(self.parts(name))).cast("int"))

    def _add_parts(self, name: str, paths: dict[int, str]) -> None:
        if paths:
            parts = " ".join(f"PARTITION ({PART}={k}) LOCATION '{path}'" for k, path in paths.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {parts}")

    def _write_parts(self, name: str, rows: DataFrame, replaced: Sequence[int]) -> str:
        """Write rows that carry their part as a new version of the ``replaced`` parts, one file each, and switch to it."""
        path, keys = self._new_version(name), self.primary_key(name)
        rows.repartition(max(1, len(replaced)), PART).sortWithinPartitions(PART, *keys).write.partitionBy(PART).parquet(path)
        filled = {r[0] for r in self.spark.read.schema(rows.schema).parquet(path).select(PART).distinct().collect()}
        before, new = self._part_paths(name), {k: f"{path}/{PART}={k}" for k in filled}
        for k in sorted(filled & before.keys()):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} PARTITION ({PART}={k}) SET LOCATION '{new[k]}'")
        self._add_parts(name, {k: new[k] for k in sorted(filled - before.keys())})
        emptied = [k for k in replaced if k in before and k not in filled]
        for k in emptied:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({PART}={k})")  # keeps the files
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self.save_spec(name, {k: p for k, p in before.items() if k not in emptied} | new)
        self._written.update(new.values())
        self._retire([before[k] for k in [*(filled & before.keys()), *emptied]])
        return path

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """The table's rows whose key occurs in ``keys``. Of a table split by key, only the parts that can hold them are read."""
        columns = self.primary_key(name)
        wanted = keys.select(*columns)
        if not self.parts(name):
            return self.read(name).join(wanted, columns, "left_semi")
        touched = [r[0] for r in self._with_part(name, wanted).select(PART).distinct().collect()]  # at most one row per part
        return self.spark.table(f"{self.namespace}.{name}").where(F.col(PART).isin(touched)).drop(PART).join(wanted, columns, "left_semi")

    def overwrite(self, name: str, df: DataFrame, sort_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> str:
        """Replace all rows: write a complete new version, then switch readers to it in one step.

        ``cluster_by`` range-partitions and sorts the rows by those columns, giving key-ordered files with tight
        min/max statistics; ``sort_by`` only sorts within the existing partitions.
        """
        if self.exists(name) and self.parts(name):
            return self._write_parts(name, self._with_part(name, df), range(self.parts(name)))
        path = self._new_version(name)
        out = df.select(*self.read(name).columns) if self.exists(name) else df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        elif sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").partitionBy(*(self.partition_columns(name) if self.exists(name) else [])).parquet(path)
        self._switch(name, path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version without rewriting existing files. Tables split by key take merges instead."""
        if self.parts(name):
            raise ValueError(f"table {name!r} is split by key: merge the rows")
        target = self.read(name)
        parts = self.partition_columns(name)
        df.select(*target.columns).write.mode("append").partitionBy(*parts).parquet(self.location(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def merge(self, name: str, source: DataFrame, keys: Sequence[str] | None = None, staged: bool = False) -> str:
        """Upsert by key: source rows replace matching target rows (nulls included), new keys are inserted,
        other target rows are kept. A source with a null or repeated key is rejected before anything is
        merged. The merged table is written as a new version and swapped in at once; of a table split by key, only the
        parts that hold keys of the source.

        The source is read three times, so it is first written to a staging folder, unless it is ``staged`` already."""
        keys = list(keys or self.primary_key(name))
        if not keys:
            raise KeyViolation(f"table {name!r} declares no primary key")
        target = self.read(name)
        source = source.select(*target.columns)
        folder = None if staged else f"{self.root}/_staging/{uuid.uuid4().hex}"
        if folder:
            source.write.parquet(folder)
            source = self.spark.read.schema(source.schema).parquet(folder)
        try:
            nulls, repeats = key_violations(source, keys)
            if nulls or repeats:
                raise KeyViolation(f"source for {name!r} has {nulls} null keys and {repeats} repeated keys")
            if self.parts(name):
                if keys != self.primary_key(name):
                    raise KeyViolation(f"table {name!r} is split by {self.primary_key(name)} and can't be merged by {keys}")
                rows = self._with_part(name, source)
                touched = [r[0] for r in rows.select(PART).distinct().collect()]  # at most one row per part
                there = self.spark.table(f"{self.namespace}.{name}").where(F.col(PART).isin(touched))
                return self._write_parts(name, there.join(rows.select(*keys), keys, "left_anti").unionByName(rows), touched)
            kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
            return self.overwrite(name, kept.unionByName(source), sort_by=keys)
        finally:
            if folder:
                delete_folder(self.spark, folder)

    def compact(self, name: str, order_by: Sequence[str], target_files: int | None = None) -> str:
        """Rewrite into files of about ``FILE_BYTES``, range-partitioned and sorted by ``order_by``, then refresh statistics.

        Rows are unchanged. The new files carry tight min/max statistics per column, so later filters on the
        order columns skip whole row groups. A table split by key keeps its parts, each as one file ordered by key.
        """
        current = self.read(name)
        if self.parts(name):
            path = self.overwrite(name, current)
            self.analyze(name)
            return path
        size = int(str(current._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        files = target_files or max(1, -(-size // FILE_BYTES))
        path = self._new_version(name)
        current.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by).write.mode("errorifexists").partitionBy(
            *self.partition_columns(name)).parquet(path)
        self._switch(name, path)
        self.analyze(name)
        return path

    def analyze(self, name: str) -> None:
        """Refresh the table's size and row-count statistics used by the optimizer."""
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS")

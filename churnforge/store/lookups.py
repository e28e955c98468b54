"""Feature lookups as data: which table, by which key, which features. They are saved with a training set, so that a model can
repeat them later from keys alone."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.store.tables import FeatureStore

LOOKUPS = "training_set_lookups"
LOOKUPS_SCHEMA = T.StructType([T.StructField(c, t) for c, t in (
    ("training_set", T.StringType()), ("position", T.IntegerType()), ("kind", T.StringType()), ("lookup", T.StringType()))])
_DAY = 86_400_000_000


def _plain(name: Column) -> Column:
    return F.lower(F.trim(name))


@dataclass(frozen=True)
class KeyLookup:
    """``features`` of the row of ``table`` whose ``table_key`` equals the row's ``key``; null where there is none.

    The table has one row per key. With ``any_case``, case and spaces around the key don't matter."""

    table: str
    key: str
    features: tuple[str, ...]
    table_key: str | None = None
    any_case: bool = False

    def attach(self, rows: DataFrame, tables: Callable[[str], DataFrame]) -> DataFrame:
        form = _plain if self.any_case else (lambda c: c)
        found = tables(self.table).select(form(F.col(self.table_key or self.key)).alias("_key"), *self.features)
        return rows.join(found, form(F.col(self.key)) == F.col("_key"), "left").drop("_key")


@dataclass(frozen=True)
class WindowLookup:
    """Distinct values among the rows of ``table`` with the same ``key`` in the ``days`` days before the row's ``date``.

    ``counts`` maps each feature to the column it counts. The date itself (UTC) is not part of the window."""

    table: str
    key: str
    time: str
    date: str
    days: int
    counts: dict[str, str]

    def attach(self, rows: DataFrame, tables: Callable[[str], DataFrame]) -> DataFrame:
        asked = rows.select(F.col(self.key).alias("_key"), F.col(self.date).alias("_date")).distinct()
        happened = tables(self.table).select(self.key, F.unix_micros(self.time).alias("_time"), *dict.fromkeys(self.counts.values()))
        end = F.unix_date("_date").cast("long") * _DAY
        inside = (F.col(self.key) == F.col("_key")) & (F.col("_time") < end) & (F.col("_time") >= end - self.days * _DAY)
        found = happened.join(asked, inside).groupBy("_key", "_date").agg(*[F.count_distinct(c).alias(f) for f, c in self.counts.items()])
        joined = rows.join(found, (F.col(self.key) == F.col("_key")) & (F.col(self.date) == F.col("_date")), "left")
        return joined.select(*rows.columns, *[F.coalesce(f, F.lit(0)).cast("long").alias(f) for f in self.counts])


KINDS = {kind.__name__: kind for kind in (KeyLookup, WindowLookup)}


def attach_features(rows: DataFrame, lookups: Sequence[KeyLookup | WindowLookup], tables: Callable[[str], DataFrame]) -> DataFrame:
    """``rows`` with the features of all lookups, one row for each; ``tables`` opens a table by name."""
    for lookup in lookups:
        rows = lookup.attach(rows, tables)
    return rows


def save_lookups(store: FeatureStore, training_set: str, lookups: Sequence[KeyLookup | WindowLookup]) -> None:
    """Keep the lookups of a training set, replacing those of an earlier set of that name."""
    store.create_table(LOOKUPS, LOOKUPS_SCHEMA, ["training_set", "position"], "Feature lookups of each training set")
    rows = [(training_set, i, type(x).__name__, json.dumps(asdict(x))) for i, x in enumerate(lookups)]
    others = store.read(LOOKUPS).where(F.col("training_set") != training_set)
    store.overwrite(LOOKUPS, others.union(store.spark.createDataFrame(rows, LOOKUPS_SCHEMA)))


def load_lookups(store: FeatureStore, training_set: str) -> list[KeyLookup | WindowLookup]:
    """The lookups saved with a training set, in order."""
    rows = store.read(LOOKUPS).where(F.col("training_set") == training_set).orderBy("position").collect()
    return [KINDS[r["kind"]](**json.loads(r["lookup"])) for r in rows]

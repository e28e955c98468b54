"""Shared helpers for tables of vectors: whole-number entries and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_entries(vector: Column, scale: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` of every entry; null for a vector that is null or holds null, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix; all lists must have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type = np.int64) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``, an array of a fixed ``shape``.

    Each task adds up its batches, Spark adds up the tasks cell by cell, and only the finished array reaches the driver."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch)
                total = found if total is None else total + found
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "value": pa.array(total.ravel()[cells])})

    name = "long" if kind is np.int64 else "double"
    out = np.zeros(int(np.prod(shape)), kind)
    for cell, value in rows.mapInArrow(run, f"cell long, value {name}").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(shape)

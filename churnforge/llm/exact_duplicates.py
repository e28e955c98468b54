"""Exact deduplication by composable polynomial fingerprints.

A text is hashed in chunks that do not depend on each other; the fingerprint of a concatenation is the first part's
shifted by the length of the second, plus the second's. Texts with equal fingerprints are then compared chunk by chunk,
so the result does not rest on the hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.staging import staged, work_dir
from churnforge.llm.text import SPACE_CLASS

#: Two Mersenne-sized primes below 2^31 and a base for each.
FIELDS = ((2147483647, 1103515245), (2147483629, 1597334677))
#: Bytes hashed as one chunk: 16-bit units times powers below 2^31 add up to less than 2^63.
CHUNK_BYTES = 1 << 16
#: Characters compared at a time.
COMPARE_CHARS = 1 << 15


def _powers(prime: int, base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    for i in range(1, n):
        out[i] = int(out[i - 1]) * base % prime
    return out[::-1].copy()


_POWERS = [_powers(p, b, CHUNK_BYTES // 2) for p, b in FIELDS]


def chunk_hashes(data: bytes, prime: int, powers: np.ndarray) -> list[tuple[int, int]]:
    """(hash, number of 16-bit units) of each chunk; an odd last byte is padded with a zero byte."""
    units = np.frombuffer(data + b"\0" * (len(data) % 2), dtype="<u2").astype(np.uint64)
    size = len(powers)
    whole = len(units) // size * size
    out = [(int(h) % prime, size) for h in units[:whole].reshape(-1, size) @ powers] if whole else []
    rest = units[whole:]
    return [*out, (int(rest @ powers[size - len(rest):]) % prime, len(rest))] if len(rest) else out


def joined(left: tuple[int, int], right: tuple[int, int], prime: int, base: int) -> tuple[int, int]:
    """(hash, length) of two neighbouring parts from those of each: the left one is shifted by the right one's length."""
    return (left[0] * pow(base, right[1], prime) + right[0]) % prime, left[1] + right[1]


def fingerprint(text: str) -> int:
    """62 bits from both fields for one whole text of any length; its length in bytes belongs to the key as well."""
    data, out = text.encode("utf-8", "replace"), 0
    for (prime, base), powers in zip(FIELDS, _POWERS, strict=True):
        total = (0, 0)
        for part in chunk_hashes(data, prime, powers):
            total = joined(total, part, prime, base)
        out = out << 31 | total[0]
    return out


def fingerprints(text: Column) -> Column:
    """Column of fingerprints for non-null whole texts."""
    return F.arrow_udf(lambda t: pa.array([fingerprint(x) for x in t.to_pylist()], pa.int64()), "long")(text)


def normalised(text: Column) -> Column:
    """Null as empty, each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", " ")


def _grouped(docs: DataFrame, carried: list[str], key: str, text: str, hashed) -> DataFrame:
    """Every row of ``docs`` as ``source`` (a struct of the carried columns), with its group.

    Only texts whose fingerprint occurs more than once are compared, chunk by chunk: a group of equal fingerprints is
    one group of texts if each chunk position holds one distinct chunk, which partial aggregation finds without
    gathering the group. Should texts differ, they are told apart by the numbers of their chunks.
    """
    folder, same = work_dir(docs.sparkSession, "exact-duplicates"), ["print", "size"]
    rows = staged(docs.select(F.struct(*[F.col(c) for c in carried]).alias("source"), normalised(F.col(text)).alias("body")).select(
        "source", hashed(F.col("body")).alias("print"), F.octet_length("body").alias("size"), F.sha2("body", 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), f"{folder}/rows")
    repeated = staged(rows.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").select(*same), f"{folder}/repeated")
    suspects = rows.join(repeated, same).select(*same, "row", normalised(F.col("source")[text]).alias("body"))

    starts = F.sequence(F.lit(1), F.greatest(F.length("body"), F.lit(1)), F.lit(COMPARE_CHARS))
    chunks = suspects.select("*", F.explode(starts).alias("at")).select(*same, "row", "at", F.substring(F.col("body"), F.col("at"), F.lit(COMPARE_CHARS)).alias("chunk"))
    variants = chunks.groupBy(*same, "at", "chunk").agg(F.min("row").alias("variant"))
    collisions = staged(variants.groupBy(*same, "at").agg(F.count("*").alias("n")).where("n > 1").select(*same).distinct(), f"{folder}/collisions")
    versions = None
    if not collisions.isEmpty():
        unequal = chunks.join(collisions, same)
        numbers = unequal.groupBy(*same, "at", "chunk").agg(F.min("row").alias("variant"))
        versions = staged(unequal.join(numbers, [*same, "at", "chunk"]).groupBy("row").agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("at", "variant")))).alias("version")), f"{folder}/versions")

    told = rows.join(versions, "row", "left") if versions is not None else rows.withColumn("version", F.lit(None).cast("string"))
    told, id_ = told.withColumn("version", F.coalesce("version", F.lit(""))), F.col("source")[key]
    first = F.min(F.struct(id_.isNull().alias("missing"), id_.alias("id"), "row"))
    groups = staged(told.groupBy(*same, "version").agg(F.count("*").alias("group_size"), first.alias("first")).where("group_size > 1"), f"{folder}/groups")
    found = told.join(groups, [*same, "version"], "left")
    alone = F.col("first").isNull()
    return found.select(
        "source", "text_sha256", F.when(alone, id_).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (alone | (F.col("first.row") == F.col("row"))).alias("kept"))


def find_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed=fingerprints) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).

    Texts are equal when they are identical after ``normalised``; of equal ones the row with the smallest id stays. Null
    and empty texts form one group. A null id counts as larger than all others. Of rows that repeat the smallest id,
    one is kept. Other columns are ignored.
    """
    return _grouped(docs, [key, text], key, text, hashed).select(F.col("source")[key].alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    return _grouped(docs, docs.columns, key, text, fingerprints).where("kept").select(*[F.col("source")[c].alias(c) for c in docs.columns])

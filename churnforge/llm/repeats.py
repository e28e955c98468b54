"""Removal of passages that occur more than once in a corpus, by suffix sorting.

Equal strings of ``WIDTH`` bytes are brought together by an anchor inside them: the short gram with the smallest hash.
Each anchor stands for the run of windows that choose it. Anchors that occur once are dropped; around the others the
windows are suffix-sorted, and of equal ones the earliest stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.staging import discard, staged, work_dir
from churnforge.llm.suffixes import HashedText, repeated_windows
from churnforge.llm.text import mixed

WIDTH = 100
GRAM = 28
#: Contexts of one anchor that are sorted together; of larger groups, equal windows are found by an aggregate.
GROUP = 4096
_BLOCK = 1 << 19
_SPAN = "array<struct<start:long,end:long>>"


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Hash, hash of its context, first window, number of windows and lead (anchor minus first window) of each anchor of a
    text. The context is the stretch that all its windows cover.

    Every window of ``WIDTH`` bytes belongs to exactly one anchor, which depends on the bytes of the window only."""
    found, grams = [], WIDTH - GRAM + 1
    for at in range(0, len(data) - WIDTH + 1, _BLOCK):
        piece = np.frombuffer(data, np.uint8)[at:at + _BLOCK + WIDTH - 1]
        text = HashedText(piece, GRAM)
        hashes = mixed(text.hashes(np.arange(len(piece) - GRAM + 1), GRAM))
        keyed = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64)
        windows = len(piece) - WIDTH + 1
        padded = np.full(-(-len(keyed) // grams) * grams, np.iinfo(np.uint64).max)
        padded[:len(keyed)] = keyed
        rows = padded.reshape(-1, grams)
        onward = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        picks = (np.minimum(back[:windows], onward[grams - 1:grams - 1 + windows]) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(picks, prepend=-1))
        sizes = np.diff(np.append(first, windows))
        contexts = mixed(text.hashes(first, sizes + WIDTH - 1) + sizes.astype(np.uint64))
        found.append((hashes[picks[first]].view(np.int64), contexts.view(np.int64), first + at, sizes, picks[first] - first))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans."""
    edges = [0, *[x for span in spans for x in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _scan(texts: pa.Array) -> pa.Array:
    kinds = {"hash": pa.int64(), "context": pa.int64(), "start": pa.int64(), "n": pa.int32(), "lead": pa.int32()}
    offsets, parts = [0], []
    for text in texts:
        parts.append(anchors(text.as_py().encode("utf-8", "replace")))
        offsets.append(offsets[-1] + len(parts[-1][0]))
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[]] * 5
    values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _contexts(texts: pa.Array, asked: pa.Array) -> pa.Array:
    """The bytes of the context of each anchor asked for."""
    out = []
    for text, found in zip(texts, asked, strict=True):
        data = text.as_py().encode("utf-8", "replace")
        out.append([data[a["start"]:a["start"] + a["n"] + WIDTH - 1] for a in found.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _sorted_groups(batches):
    """Spans of repeated windows. Rows come sorted by group and, inside it, in the order of the corpus."""
    def solve(rows):
        number = {key: i for i, key in enumerate(dict.fromkeys(r[0] for r in rows))}
        flags = repeated_windows([r[4] for r in rows], np.array([number[r[0]] for r in rows]), np.array([r[1] for r in rows]), WIDTH)
        out = {"row": [], "start": [], "end": []}
        for (_, _, row, start, _), again in zip(rows, flags, strict=True):
            edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                for name, value in zip(out, (row, start + a, start + b - 1 + WIDTH), strict=True):
                    out[name].append(value)
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})

    held, size = [], 0
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("group", "lead", "row", "start", "context")], strict=True):
            if size > 1 << 19 and held[-1][0] != row[0]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield solve(held)


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, spans, kept_sha256.

    ``spans`` are the maximal byte ranges ``[start, end)`` of the UTF-8 text covered by 100-byte strings that also start
    earlier in the corpus: in a row with a smaller id, or further ahead in the same text. ``kept_sha256`` is the digest of
    the bytes outside the spans. Null counts as empty and as the largest id; rows with one id are ordered by
    an internal row number. Texts under 100 bytes lose nothing. Other columns are ignored.
    """
    folder, body = work_dir(docs.sparkSession, "repeats"), F.coalesce(F.col(text), F.lit(""))
    rows = staged(docs.select(F.col(key).alias("doc_id"), body.alias("body")).select(
        "doc_id", F.octet_length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("digest"), F.monotonically_increasing_id().alias("row"),
        F.arrow_udf(_scan, "array<struct<hash:long,context:long,start:long,n:int,lead:int>>")("body").alias("anchors")), f"{folder}/rows")
    slim = rows.select("doc_id", "n_bytes", "digest", "row")

    # Of equal texts only the first can hold a window's first occurrence; all others are repeats from end to end.
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    copied = staged(slim.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first.row").alias("first")), f"{folder}/copied")
    copies = staged(slim.join(copied, "digest").where("row <> first").select("row"), f"{folder}/copies")

    # Anchors that occur again, and the first occurrence of each context among them.
    found = rows.select("doc_id", "row", "anchors").join(copies, "row", "left_anti").select("doc_id", "row", F.explode("anchors").alias("anchor")).select("doc_id", "row", "anchor.*")
    shared = staged(found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), f"{folder}/shared")
    suspects, same = staged(found.join(shared, "hash"), f"{folder}/suspects"), ["hash", "context", "n", "lead"]
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row", "start")
    distinct = staged(suspects.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("times")), f"{folder}/distinct")
    again = suspects.join(distinct.where("times > 1"), same).where((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
    whole = staged(again.select("row", "start", (F.col("start") + F.col("n") + WIDTH - 1).alias("end")), f"{folder}/whole")
    discard(docs.sparkSession, f"{folder}/suspects")

    # Different contexts of one anchor may share some of their windows: fetch their bytes and sort them.
    crowds = distinct.groupBy("hash").agg(F.count("*").alias("members")).where("members > 1")
    asked = distinct.join(crowds, "hash").select("hash", "members", "n", "lead", "first", F.col("first.row").alias("row"), F.col("first.start").alias("start"))
    asked = staged(asked.groupBy("row").agg(F.collect_list(F.struct("start", "n", "hash", "members", "lead", "first")).alias("asked")).join(slim.select("row", "digest"), "row").drop("row"), f"{folder}/asked")
    texts = docs.select(body.alias("body")).withColumn("digest", F.sha2("body", 256))
    fetched = texts.join(asked, "digest").dropDuplicates(["digest"]).select(
        "asked", F.arrow_udf(_contexts, "array<binary>")("body", F.transform("asked", lambda a: F.struct(a["start"].alias("start"), a["n"].alias("n")))).alias("contexts"))
    crowded = staged(fetched.select(F.explode(F.arrays_zip("asked", "contexts")).alias("x")).select("x.asked.hash", "x.asked.members", "x.asked.lead", "x.asked.first", F.col("x.contexts").alias("context")), f"{folder}/contexts")
    some = crowded.where(F.col("members") <= GROUP).select(F.xxhash64("hash").alias("group"), "lead", "first", "context")
    partly = some.repartition("group").sortWithinPartitions("group", "first").select("group", "lead", "first.row", "first.start", "context").mapInArrow(
        _sorted_groups, "row long, start long, end long")

    # A passage may have any number of different surroundings: the windows of large groups are aggregated like whole contexts.
    windows = crowded.where(F.col("members") > GROUP).select("first", "context", F.explode(F.sequence(F.lit(0), F.octet_length("context") - WIDTH)).alias("i")).select(
        F.substring("context", F.col("i") + 1, F.lit(WIDTH)).alias("window"), F.struct("first.missing", "first.doc_id", "first.row", (F.col("first.start") + F.col("i")).alias("start")).alias("place"))
    earliest = staged(windows.groupBy("window").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").select("window", "first"), f"{folder}/windows")
    later = windows.join(earliest, "window").where((F.col("place.row") != F.col("first.row")) | (F.col("place.start") != F.col("first.start"))).select(
        "place.row", "place.start", (F.col("place.start") + WIDTH).alias("end"))

    spans = whole.union(partly).union(later).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = staged(spans.join(slim.select("row", "digest"), "row"), f"{folder}/spans")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for body, found in zip(texts, spans, strict=True):
            runs = merged([(s["start"], s["end"]) for s in found.as_py()])
            out.append({"spans": [{"start": a, "end": b} for a, b in runs], "kept_sha256": hashlib.sha256(without(body.as_py().encode("utf-8", "replace"), runs)).hexdigest()})
        return pa.array(out, pa.struct([("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_sha256", pa.string())]))

    cut = F.arrow_udf(cut, f"struct<spans:{_SPAN},kept_sha256:string>")
    cuts = staged(texts.join(spans, "digest").dropDuplicates(["digest"]).select("row", cut("body", "spans").alias("cut")), f"{folder}/cuts")
    everything = F.struct(F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))).alias("spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    nothing = F.struct(F.array().cast(_SPAN).alias("spans"), F.col("digest").alias("kept_sha256"))
    judged = slim.join(cuts, "row", "left").join(copies.withColumn("copy", F.lit(True)), "row", "left")
    result = F.when(F.col("copy") & (F.col("n_bytes") >= WIDTH), everything).otherwise(F.coalesce("cut", nothing))
    return judged.select("doc_id", "n_bytes", result.alias("result")).select("doc_id", "n_bytes", "result.*")

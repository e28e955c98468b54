"""Near-duplicate detection with DartMinHash signatures of word shingles.

Every unit of weight is a region into which darts are thrown: a hashed stream of arrival times, each dart
aimed at one coordinate of the signature. The earliest dart at a coordinate decides its value. Two texts agree at a
coordinate with a probability equal to their weighted Jaccard similarity, and the work per text is its length plus the
few hundred darts that can still be earliest. Each distinct shingle of a text has weight one, so that candidates are drawn
by the same similarity that links are checked by, however often a text repeats itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.components import connected_components
from churnforge.llm.staging import discard, staged, work_dir
from churnforge.llm.text import SPACE_CLASS, mixed, shingles

_STEP = np.uint64(0x9E3779B97F4A7C15)


def units(elements: np.ndarray) -> np.ndarray:
    """One id for each unit of weight: the n-th occurrence of an element is the same unit in every text."""
    order = np.sort(elements)
    first = np.flatnonzero(np.diff(order, prepend=order[:1] + np.uint64(1)))
    nth = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return mixed(order + nth.astype(np.uint64) * _STEP)


def dart_signature(regions: np.ndarray, coordinates: int) -> np.ndarray:
    """For each coordinate the region whose dart arrives first. ``regions`` are units of weight, at least one."""
    horizon = (np.log(coordinates) + 3) / len(regions)
    while True:
        cells, seeds, begun, step = regions, regions, np.zeros(len(regions)), 0
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(cells):
            width = int(min(1024, max(1, coordinates * horizon)))
            draws = mixed(seeds[:, None] + np.arange(step + 1, step + width + 1, dtype=np.uint64) * _STEP)
            gaps = np.log((draws >> np.uint64(11)).astype(np.float64) + 1) - 53 * np.log(2)
            times = begun[:, None] - np.cumsum(gaps, axis=1) / coordinates
            row, col = np.nonzero(times <= horizon)
            found.append((times[row, col], mixed(draws[row, col]) % np.uint64(coordinates), cells[row]))
            alive = times[:, -1] <= horizon
            cells, seeds, begun, step = cells[alive], seeds[alive], times[alive, -1], step + width
        times, aims, owners = (np.concatenate(x) for x in zip(*found, strict=True))
        latest_first = np.argsort(-times, kind="stable")
        out, hit = np.zeros(coordinates, dtype=np.uint64), np.zeros(coordinates, dtype=bool)
        out[aims[latest_first]] = owners[latest_first]
        hit[aims] = True
        if hit.all():
            return out
        horizon *= 2


def band_keys(text: str, words: int, bands: int, rows: int) -> list[int] | None:
    """A key per band, equal for texts that agree at all its coordinates; None for a text without words."""
    found = shingles(text, words)
    if not len(found):
        return None
    signature = dart_signature(units(np.unique(found)), bands * rows).reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys * _STEP + signature[:, k])
    return keys.view(np.int64).tolist()


def _bands(text: str, words: int, bands: int, rows: int) -> Column:
    return F.arrow_udf(lambda t: pa.array([band_keys(x, words, bands, rows) for x in t.to_pylist()], pa.list_(pa.int64())), "array<long>")(text)


def shingle_set(text: str, words: int = 5) -> bytes:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(shingles(text, words)).tobytes()


def similarity(left: bytes, right: bytes) -> float:
    """Jaccard similarity of two shingle sets."""
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    together = np.concatenate([a, b])
    together.sort(kind="stable")
    shared = np.count_nonzero(together[1:] == together[:-1])
    return shared / max(1, len(together) - shared)


def _comparable(text: Column) -> Column:
    """Lower case, with single spaces between words and none at the ends; null as empty."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", " ")))


def _shingled(stored: DataFrame, nodes: DataFrame, text: str, words: int) -> DataFrame:
    """``node, size, shingles`` of the given nodes."""
    sets = F.arrow_udf(lambda t: pa.array([shingle_set(x, words) for x in t.to_pylist()], pa.binary()), "binary")
    found = stored.select(F.col("row").alias("node"), F.col("source")[text].alias("text")).join(nodes, "node")
    return found.select("node", sets(_comparable(F.col("text"))).alias("shingles")).withColumn("size", (F.length("shingles") / 8).cast("int"))


def _tested(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes with the similarity of their texts."""
    compare = F.arrow_udf(lambda a, b: pa.array([similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64()), "double")
    left, right = (sets.select(F.col("node").alias(node), F.col("shingles").alias(name)) for node, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", compare("left", "right").alias("similarity"))


def _relabelled(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node, label`` of every linked node: the smallest label among its neighbours and itself.

    Equal labels mean that nodes are connected. The reverse does not hold yet."""
    both = links.select("a", "b").union(links.select("b", "a"))
    if labels is None:
        return both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    near = both.join(labels.select(F.col("node").alias("b"), "label"), "b", "left").select(F.col("a").alias("node"), F.coalesce("label", "b").alias("label"))
    return near.union(labels.select("node", "label")).groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("label"))


def _joined_labels(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``node, label, n`` of every labelled node: one label for everything connected, and how many nodes have it. Nodes with
    one label are connected already, so that only the links between labels are left to follow; a large group of near copies
    has few of them."""
    left, right = (labels.select(F.col("node").alias(node), F.col("label").alias(name)) for node, name in (("a", "left"), ("b", "right")))
    between = links.select("a", "b").join(left, "a").join(right, "b").where("left <> right").select(F.col("left").alias("a"), F.col("right").alias("b"))
    components = connected_components(between, folder).toDF("label", "component")
    joined = labels.join(components, "label", "left").select("node", F.coalesce("component", "label").alias("label"))
    return joined.join(joined.groupBy("label").agg(F.count("*").alias("n")), "label").select("node", "label", "n")


def _reach(place: Column, threshold: float) -> Column:
    """The size of the largest set that a set of ``size`` shingles can be linked to, if the first shingle they share is at ``place``."""
    return F.floor((F.col("size") - place + 1) * ((1 + threshold) / threshold) - F.col("size") + 1e-6)


def _unfinished(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of bands that may still be linked to a member with another label, with their labels and whether theirs is the
    main one of the band, that of the largest group.

    Of two linked sets the smaller one is in its core, and each is within the other's reach. Who is beyond the reach of all
    cores in a band, or cannot reach any of them, has no link to find there."""
    bounds = members.where("size <= reach").groupBy("band").agg(F.min("size").alias("smallest"), F.max("reach").alias("furthest"))
    able = members.join(bounds, "band").where("smallest <= reach AND size <= furthest").select("band", "node", "size", "reach").join(
        labels, "node", "left").withColumns({"label": F.coalesce("label", "node"), "n": F.coalesce("n", F.lit(1))})
    several = able.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.max(F.struct("n", "label")).alias("largest"))
    return able.join(several.where("least < most"), "band").select("band", "node", "size", "reach", "label", "n", F.expr("label = largest.label").alias("main"))


def _rare_shingles(sets: DataFrame, nodes: DataFrame, threshold: float, folder: str) -> DataFrame:
    """``band, node, size, reach``: the rarest shingles of every node, each one a band of the nodes that have it.

    All sets are sorted from rare to common shingles, in one order. Two sets with a similarity of at least t share t of the
    larger one and 2t / (1 + t) of the smaller one, so one of the first shingles of the smaller set, its core, is also among
    the first of the larger one. In the core a set reaches sets of its own size. No link is lost, and what many texts have in
    common comes last and forms no band unless they have little else."""
    def each(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            held = b"".join(batch.column("shingles").to_pylist())
            yield pa.RecordBatch.from_pydict({"node": np.repeat(batch.column("node").to_numpy(), sizes), "size": np.repeat(sizes, sizes),
                                              "shingle": np.frombuffer(held, np.int64)})

    spread = staged(sets.join(nodes, "node").select("node", "size", "shingles").mapInArrow(each, "node long, size int, shingle long"), f"{folder}/shingles")
    common = spread.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "shingle"))
    first = F.col("place") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    ranked = spread.join(common, "shingle", "left").withColumn("place", place).where(first & F.col("n").isNotNull())
    return ranked.select(F.col("shingle").alias("band"), "node", "size", _reach(F.col("place"), threshold).alias("reach"))


def _links(nodes: DataFrame, stored: DataFrame, text: str, words: int, threshold: float, folder: str) -> DataFrame:
    """``node, component`` of all nodes linked to another one by a similarity of at least ``threshold``.

    Members of a band are not paired with each other. In each round they meet a few leaders only, which then leave the
    band, having met everyone in it. A band is done when its remaining members are known to be connected, so a large group
    of near copies takes one round. What one leader does not connect is dealt out anew by rare shingles, so that texts which are
    alike, but not enough, seldom meet. Leaders come from the largest group of connected texts, and a few more in each round:
    a text at the edge of a large group meets some of the group until a link is found, not all of it. No link between
    components is missed whatever the size of a band."""
    spark = nodes.sparkSession
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    found = staged(members.join(shared, "band").select("band", "node"), f"{folder}/members")
    asked = staged(found.select("node").distinct(), f"{folder}/asked")  # its size is known when the texts are joined
    sets = staged(_shingled(stored, asked, text, words), f"{folder}/sets")
    open_ = staged(found.join(sets.select("node", "size"), "node").select(
        "band", "node", "size", _reach(F.lit(1), threshold).alias("reach"), F.col("node").alias("label"), F.lit(1).cast("long").alias("n"),
        F.lit(False).alias("main")), f"{folder}/members-0")
    step, leaders, tested, labels = 0, 1, None, None
    while not open_.isEmpty():
        here = f"{folder}/round-{step}"
        slot = F.pmod(F.xxhash64("node"), F.lit(leaders))
        lead = staged(open_.where("size <= reach").groupBy("band", slot.alias("slot")).agg(
            F.min(F.struct((-F.col("n")).alias("order"), "node", "label", "size", "reach", "main")).alias("lead")).select("band", "lead"), f"{here}/leaders")
        # Most members and leaders have the main label; they are not even compared with each other.
        others = lead.withColumn("main", F.explode(F.when(F.col("lead.main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
        pairs = open_.join(others, ["band", "main"]).where("label <> lead.label AND size <= lead.reach AND lead.size <= reach").select(
            F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct()
        needed = sets
        if tested is not None:
            pairs = staged(pairs.join(tested, ["a", "b"], "left_anti"), f"{here}/pairs")
            needed = staged(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"), f"{here}/sets")
        staged(_tested(pairs, needed), f"{folder}/tested/round={step}")
        tested = spark.read.parquet(f"{folder}/tested")
        links = tested.where(F.col("similarity") >= threshold)
        near = staged(_relabelled(labels, links), f"{here}/near")
        labels = staged(_joined_labels(near, links, f"{here}/components"), f"{folder}/labels-{step}")
        left = staged(open_.select("band", "node", "size", "reach").join(
            lead.select("band", F.col("lead.node").alias("node")), ["band", "node"], "left_anti"), f"{here}/left")
        open_ = _unfinished(left, labels)
        before, step = step, step + 1
        if before:
            leaders *= 4
        else:
            rest = staged(open_.select("node").distinct(), f"{here}/rest")
            open_ = _unfinished(staged(_rare_shingles(sets, rest, threshold, here), f"{here}/rare"), labels)
        open_ = staged(open_, f"{folder}/members-{step}")
        for done in (here, f"{folder}/members-{before}", f"{folder}/labels-{before - 1}"):
            discard(spark, done)
    if tested is None:
        return spark.createDataFrame([], "node long, component long")
    return labels.select("node", F.col("label").alias("component"))


def _classified(docs: DataFrame, carried: list[str], key: str, text: str, words: int, threshold: float, bands: int, rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as ``row, source`` (a struct of the carried columns), and what was found for each ``row``."""
    folder = work_dir(docs.sparkSession, "near-duplicates")
    row = F.monotonically_increasing_id()
    stored = staged(docs.select(F.struct(*[F.col(c) for c in carried]).alias("source"), _comparable(F.col(text)).alias("body")).select(
        "source", _bands("body", words, bands, rows).alias("bands"), row.alias("row"), F.sha2("body", 256).alias("same")).withColumn(
        "same", F.when(F.col("bands").isNull(), F.col("row").cast("string")).otherwise(F.col("same"))), f"{folder}/rows")
    slim = stored.select("row", "same", F.col("source")[key].alias("id"))

    # Rows with the same text are one node, named by its smallest row number.
    nodes = staged(stored.select("row", "same", "bands", F.col("source")[key].alias("id")).groupBy("same").agg(
        F.min("row").alias("node"), F.first("bands").alias("bands"), F.count("*").alias("n"),
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")), f"{folder}/nodes")
    components = _links(nodes, stored, text, words, threshold, f"{folder}/links")
    labelled = nodes.select("same", "node", "n", "first").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = labelled.groupBy("component").agg(F.sum("n").alias("class_size"), F.min("first").alias("first")).where("class_size > 1")
    classes = staged(labelled.select("same", "component").join(classes, "component").drop("component"), f"{folder}/classes")
    alone = F.col("first").isNull()
    found = staged(slim.join(classes, "same", "left").select(
        "row", F.col("id").alias("doc_id"), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"), (alone | (F.col("first.row") == F.col("row"))).alias("kept")), f"{folder}/found")
    for done in ("nodes", "links", "classes"):
        discard(docs.sparkSession, f"{folder}/{done}")
    return stored.select("row", "source"), found


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                         bands: int = 24, rows: int = 5) -> DataFrame:
    """One row per input row: doc_id, class_id, class_size, kept.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``; a class is everything connected by links, named by its smallest id, whose row is kept. Case and the
    kind of white space do not count. Texts shorter than a shingle are one shingle. Null texts and texts without words
    are like no other text. A null id counts as larger than all others; of rows that repeat the smallest id one is kept.
    Other columns are ignored.

    Candidates share all ``rows`` coordinates of one of ``bands`` bands; a pair at similarity 0.8 is missed by all
    bands once in about 14,000 cases, however many texts are alike. Every candidate pair is checked on its whole texts.
    """
    return _classified(docs, [key, text], key, text, words, threshold, bands, rows)[1].drop("row")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                         bands: int = 24, rows: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    stored, found = _classified(docs, docs.columns, key, text, words, threshold, bands, rows)
    # Written first: where Spark knows that few rows are dropped, it need not shuffle the texts to leave them out.
    dropped = staged(found.where("NOT kept").select("row"), f"{work_dir(docs.sparkSession, 'near-duplicates')}/dropped")
    return stored.join(dropped, "row", "left_anti").select(*[F.col("source")[c].alias(c) for c in docs.columns])

"""Compression of vectors to short codes: each part of a vector is replaced by the number of a similar part.

The codebooks are learned by Lloyd's rounds over two trees. One holds the parts of a block of vectors, with the bounding box,
number and sum of every node; the other holds the entries of the codebook. Pairs of nodes are compared by their boxes, and an entry
node that is farther from all parts of a node than another one goes out. Where a single entry is left, the node is assigned
as a whole by its stored sum. Only the parts in leaves between several entries are compared one by one, in whole numbers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.staging import staged, work_dir
from churnforge.llm.vectors import matrix, summed, whole_entries

#: Entries become whole numbers of 1/4096. Beyond ``LARGEST`` their squared distances could exceed 64 bits.
SCALE, LARGEST = 4096, 1 << 28
#: Vectors of a block, and parts of a leaf.
BLOCK, LEAF = 4096, 16


def _edges(n: int, depth: int) -> np.ndarray:
    """Where the nodes of one level begin and end; a node spans two nodes of the next level."""
    return (np.arange((1 << depth) + 1) * n) >> depth


@dataclass
class Tree:
    """A balanced tree over points: ``order`` sorts them so that every node is a run of them.

    ``low``, ``high`` and ``sums`` hold a row per node, level by level from the root; node i has the children 2i + 1 and 2i + 2."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return (len(self.low) + 1).bit_length() - 2

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """First point and end of every node."""
        levels = [_edges(len(self.points), d) for d in range(self.depth + 1)]
        return np.concatenate([e[:-1] for e in levels]), np.concatenate([e[1:] for e in levels])

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve every node along its widest dimension until no leaf holds more than ``leaf`` points."""
        n, order = len(points), np.arange(len(points))
        depth = max(0, (-(-n // leaf) - 1).bit_length())
        boxes = []
        for level in range(depth + 1):
            edges, here = _edges(n, level), points[order]
            low, high = np.minimum.reduceat(here, edges[:-1]), np.maximum.reduceat(here, edges[:-1])
            boxes.append((low, high, np.add.reduceat(here, edges[:-1])))
            if level < depth:
                node = np.repeat(np.arange(len(low)), np.diff(edges))
                order = order[np.lexsort((here[np.arange(n), (high - low).argmax(axis=1)[node]], node))]
        return cls(order, points[order], *map(np.concatenate, zip(*boxes, strict=True)))


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def nearest(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign every point of ``tree`` to the nearest row of ``book``, on ties to the first one.

    Returns node and entry of the nodes assigned as a whole, and place and entry of the points that were compared one by one."""
    size = 1 << (len(book) - 1).bit_length()  # a full tree; copies of the last entry lose every tie against it
    book = np.concatenate([book, np.repeat(book[-1:], size - len(book), axis=0)])
    entries = Tree.over(book, 1)
    begin, end = tree.edges()
    p, e, nodes = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    bottom, last = (1 << tree.depth) - 1, (1 << entries.depth) - 1  # first leaf of each tree
    while True:
        gap = np.maximum(np.maximum(tree.low[p] - entries.high[e], entries.low[e] - tree.high[p]), 0)
        reach = np.maximum(tree.high[p] - entries.low[e], entries.high[e] - tree.low[p])
        runs = np.flatnonzero(np.diff(p, prepend=-1))
        best = np.repeat(np.minimum.reduceat(_squares(reach), runs), np.diff(np.append(runs, len(p))))
        keep = _squares(gap) <= best
        p, e = p[keep], e[keep]
        runs = np.flatnonzero(np.diff(p, prepend=-1))
        alone = np.repeat(np.diff(np.append(runs, len(p))) == 1, np.diff(np.append(runs, len(p)))) & (e >= last)
        nodes.append((p[alone], e[alone]))
        p, e = p[~alone], e[~alone]
        if not len(p) or (p[0] >= bottom and e[0] >= last):
            break
        # Both trees go down a level, as far as they have one; pairs stay sorted by the node of points.
        if e[0] < last:
            p, e = np.repeat(p, 2), np.column_stack([2 * e + 1, 2 * e + 2]).ravel()
        if p[0] < bottom:
            p, e = np.concatenate([2 * p + 1, 2 * p + 2]), np.tile(e, 2)
            order = np.argsort(p, kind="stable")
            p, e = p[order], e[order]

    # Points of uncertain leaves against the entries left for their leaf.
    sizes = end[p] - begin[p]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begin[p], sizes)
    entry = np.repeat(entries.order[e - last], sizes)
    far = _squares(tree.points[place] - book[entry])
    order = np.lexsort((entry, far, place))
    first = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
    node, chosen = (np.concatenate(x) for x in zip(*nodes, strict=True))
    return node, entries.order[chosen - last], place[first], entry[first]


def _built(key: pa.DataType, label: pa.DataType, parts: int):
    """A row per block of vectors with a tree for each part."""
    names, binary = ("order", "points", "low", "high", "sums"), pa.binary()

    def run(batches):
        for batch in batches:
            for block in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                x = matrix(block.column("x"))
                if x.shape[1] % parts or np.abs(x).max(initial=0) >= LARGEST:
                    raise ValueError(f"vectors need a multiple of {parts} entries, each below {LARGEST // SCALE} in size")
                trees = [Tree.over(np.ascontiguousarray(part), LEAF) for part in np.split(x, parts, axis=1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.column("vec_id").to_pylist()], pa.list_(key)), pa.array([block.column("label").to_pylist()], pa.list_(label)),
                    pa.array([[{n: getattr(t, n).tobytes() for n in names} for t in trees]], pa.list_(pa.struct([(n, binary) for n in names])))],
                    ["vec_ids", "labels", "trees"])
    return run


def _trees(stored: pa.Scalar, width: int) -> list[Tree]:
    found = [{k: np.frombuffer(v, np.int64) for k, v in t.items()} for t in stored.as_py()]
    return [Tree(t["order"], *[t[k].reshape(-1, width) for k in ("points", "low", "high", "sums")]) for t in found]


def _round_sums(books: np.ndarray):
    """Number and sum of the parts assigned to every entry: (part, entry, dimensions + 1)."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for stored in batch.column("trees"):
            for into, tree, book in zip(total, _trees(stored, books.shape[2]), books, strict=True):
                node, chosen, place, entry = nearest(tree, book)
                begin, end = tree.edges()
                np.add.at(into, chosen, np.column_stack([tree.sums[node], (end - begin)[node]]))
                np.add.at(into, entry, np.column_stack([tree.points[place], np.ones_like(place)]))
        return total
    return part


def _coded(books: np.ndarray, key: pa.DataType, label: pa.DataType):
    """vec_id, label, code and error of every vector."""
    def run(batches):
        for batch in batches:
            for ids, labels, stored in zip(*[batch.column(c) for c in ("vec_ids", "labels", "trees")], strict=True):
                codes, error = np.zeros((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                for k, (tree, book) in enumerate(zip(_trees(stored, books.shape[2]), books, strict=True)):
                    node, chosen, place, entry = nearest(tree, book)
                    found = np.zeros(len(ids), np.int64)
                    begin, end = tree.edges()
                    for a, b, c in zip(begin[node].tolist(), end[node].tolist(), chosen.tolist(), strict=True):
                        found[a:b] = c
                    found[place] = entry
                    codes[tree.order, k] = found
                    error[tree.order] += _squares(tree.points - book[found])
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays([
                    ids.values.cast(key), labels.values.cast(label),
                    pa.array([text[a:b] for a, b in pairwise(range(0, len(text) + 1, 2 * len(books)))]), pa.array(error)], ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8,
                     entries: int = 16, rounds: int = 6) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error, codebooks_sha256.

    Vectors are cut into ``parts`` equal parts, each with a codebook of ``entries`` entries (256 at most) that starts from the
    vectors with the smallest ids. ``code`` gives two hex digits for each part, ``error`` the squared distance to what the code
    stands for, in whole units of 1/4096, and ``label_error`` its sum over the vectors with the same label.

    Vectors that are null or hold null, NaN or infinite entries are left out. The others must have one length, a multiple of
    ``parts``, and entries below 65,536 in size; else the job fails. Repeated rows are coded each; rows with one id start
    codebooks in the order of their entries, null ids last. Null labels form one group. With fewer vectors than ``entries``
    the codebooks are smaller; an empty table gives an empty result. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), whole_entries(F.col(vector), SCALE).alias("x")).where("x IS NOT NULL")
    names = {n: rows.schema[n].dataType.simpleString() for n in ("vec_id", "label")}
    kinds = [spark.createDataFrame([], rows.schema).toArrow().schema.field(n).type for n in names]
    tree = "struct<order:binary,points:binary,low:binary,high:binary,sums:binary>"
    first = [r["x"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()]
    if not first or not first[0]:
        return spark.createDataFrame([], f"vec_id {names['vec_id']}, code string, error long, label_error long, codebooks_sha256 string")
    blocks = staged(rows.mapInArrow(_built(*kinds, parts), f"vec_ids array<{names['vec_id']}>, labels array<{names['label']}>, trees array<{tree}>"), f"{folder}/blocks")

    books = np.array(np.split(np.array(first, np.int64), parts, axis=1))
    for _ in range(rounds):
        found = summed(blocks.select("trees"), _round_sums(books), (*books.shape[:2], books.shape[2] + 1))
        sums, counts = found[:, :, :-1], found[:, :, -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = staged(blocks.mapInArrow(_coded(books, *kinds), f"vec_id {names['vec_id']}, label {names['label']}, code string, error long"), f"{folder}/coded")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Whitening and vector codes against plain NumPy and whole-number versions."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from churnforge.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component int"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up vectors: nulls, null and non-finite entries, ties, repeated rows, columns named as internal ones."""
    rng = np.random.default_rng(3)
    rows = [(i, v, i % 3 or None, "a", 1) for i, v in enumerate(rng.normal(0, 0.2, (400, 16)).astype("f4").tolist(), 5)]
    bad = [None, [None] * 16, [float("nan")] + [0.0] * 15, [float("inf")] * 16]
    rows += [rows[7], rows[7], (1, rows[0][1], 2, "b", 2), (None, rows[3][1], 1, "c", 3)] + [(1000 + i, v, 1, "d", 4) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def kept(docs):
    return [r for r in docs.collect() if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])]


@pytest.mark.parametrize("operator", [whitening.whiten, vector_codes.compress_vectors])
def test_empty_tables_and_tables_without_vectors_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    assert operator(spark.createDataFrame([(1, None, 1, "a", 1)], SCHEMA)).count() == 0


def test_whitening_matches_a_plain_solve(odd):
    rows = kept(odd)
    x = np.floor(np.array([r["embedding"] for r in rows], float) * 64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    found = whitening.whiten(odd, components=5).collect()
    assert len(found) == 5 * len(rows)
    by_component = defaultdict(list)
    for r in found:
        by_component[r["component"]].append(r)
    far = sorted(int(d) for d in ((x * len(x) - x.sum(axis=0)) ** 2).sum(axis=1))
    for k, some in by_component.items():
        value, want = values[-k], centred @ vectors[:, -k] / np.sqrt(values[-k])
        got = {r["vec_id"]: r["whitened"] for r in some}
        sign = np.sign(want[0] * got[rows[0]["vec_id"]])
        assert all(abs(got[r["vec_id"]] - sign * w) < 1e-9 for r, w in zip(rows, want))
        assert sorted(r["deviation"] for r in some) == far
        assert all(abs(r["explained"] - value / values.sum()) < 1e-12 and r["identity_error"] < 1e-10 and r["n"] == len(x) for r in some)


@pytest.mark.parametrize("values", [[5, 5 + 1e-9, 5 - 1e-9, 2, 2, 1e-6, 0, 0], [1] * 8, range(8, 0, -1), [0] * 8, [1e9, 1e9 * (1 + 1e-12), 3, 3, 3, 1, 1, 1e-3]])
def test_eigenvectors_are_exact_for_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0].astype(np.longdouble)
    cov = turn @ np.diag(np.array(list(values), np.longdouble)) @ turn.T
    cov = (cov + cov.T) / 2
    found, vectors = whitening.eigenvectors(cov)
    scale = max(1e-30, float(np.abs(cov).max()))
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-16
    assert np.abs(cov @ vectors - vectors * found).max() / scale < 1e-16
    assert (np.diff(found) <= 0).all()


def test_a_table_without_variance_has_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "a", 1) for i in range(3)], SCHEMA)).count() == 0


def test_codes_match_plain_lloyd_rounds(spark, odd):
    for docs in (odd, odd.where("vec_id < 14")):
        rows = sorted(kept(docs), key=lambda r: (r["vec_id"] is None, r["vec_id"], r["embedding"]))
        x = np.floor(np.array([r["embedding"] for r in rows], float) * 4096).astype(int).reshape(len(rows), 8, -1)
        books = x[:16].transpose(1, 0, 2).copy()
        assign = lambda: ((x[:, :, None] - books[None]) ** 2).sum(-1)
        for _ in range(6):
            best = assign().argmin(-1)
            for part in range(8):
                for entry in range(books.shape[1]):
                    some = x[best[:, part] == entry, part]
                    if len(some):
                        books[part, entry] = some.sum(axis=0) // len(some)
        best, error = assign().argmin(-1), assign().min(-1).sum(-1)
        labels = defaultdict(int)
        for r, e in zip(rows, error):
            labels[r["label"]] += e
        digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
        want = sorted((str(r["vec_id"]), bytes(b.astype("u1")).hex(), e, labels[r["label"]], digest) for r, b, e in zip(rows, best, error))
        found = vector_codes.compress_vectors(docs).collect()
        assert sorted((str(r["vec_id"]), *r[1:]) for r in found) == want


def test_trees_of_blocks_find_the_nearest_entry_with_ties():
    rng = np.random.default_rng(4)
    for n, size, spread in ((1, 1, 3), (700, 16, 3), (4096, 16, 2000), (333, 5, 40)):
        points, book = rng.integers(-spread, spread, (n, 3)), rng.integers(-spread, spread, (size, 3))
        tree = vector_codes.Tree.over(points, vector_codes.LEAF)
        node, chosen, place, entry = vector_codes.nearest(tree, book)
        found, (begin, end) = np.full(n, -1), tree.edges()
        for a, b, c in zip(begin[node], end[node], chosen):
            assert (found[a:b] == -1).all()
            found[a:b] = c
        assert (found[place] == -1).all()
        found[place] = entry
        assert (found == ((tree.points[:, None] - book[None]) ** 2).sum(-1).argmin(-1)).all()


def test_embedding_jobs_cover_the_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert jobs.whitened_embeddings(spark, folder).groupBy("component").count().where(f"count = {n}").count() == 32
    assert jobs.embedding_codes(spark, folder).where("length(code) = 16").count() == n

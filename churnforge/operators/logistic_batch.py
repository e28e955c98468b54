"""Many weighted L2 logistic regressions on the same rows, fitted together by damped Newton steps.

Hyper-parameter search fits one model per (trial, fold). Fitting them one after another costs one distributed
solve each. Here every Newton iteration is a single pass over the data: each task computes, for every problem,
the loss, gradient and Hessian contributions of its rows (NumPy inside ``mapInPandas``); Spark sums them per
problem, and the small per-problem Newton systems are solved on the driver. The data never leaves the
executors; only (problems x (d + 1)^2) numbers do.

Problem p minimises 0.5 |w|^2 + C_p sum_i v_ip log(1 + exp(-y_i (w.x_i + b))) over the rows it trains on,
where v_ip is the balanced class weight of row i's class within p's training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.session import shared_dir


def _design(pdf: pd.DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = pdf[list(features)].to_numpy(dtype=float)
    x = np.hstack([x, np.ones((len(pdf), 1))])
    y = pdf["_y"].to_numpy(dtype=float)
    fold = pdf["_fold"].to_numpy()
    return x, y, fold


def _partial_sums(features: Sequence[str], w: np.ndarray, c: np.ndarray, hold_out: np.ndarray, class_w: np.ndarray,
                  earlier_only: bool = False):
    """A mapInPandas function: per problem, loss, gradient and Hessian sums of one task's rows."""
    d = len(features) + 1

    def run(batches):
        loss = np.zeros(len(w))
        grad = np.zeros((len(w), d))
        hess = np.zeros((len(w), d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x, y, fold = _design(pdf, features)
            ys = 2 * y - 1
            train = fold[:, None] < hold_out[None, :] if earlier_only else fold[:, None] != hold_out[None, :]
            v = np.where(train, class_w[:, y.astype(int)].T, 0.0) * c[None, :]
            m = ys[:, None] * (x @ w.T)
            s = np.exp(-np.logaddexp(0.0, m))
            loss += (v * np.logaddexp(0.0, -m)).sum(axis=0)
            grad -= (x.T @ (v * ys[:, None] * s)).T
            curv = v * s * (1 - s)
            hess += np.einsum("ip,ij,ik->pjk", curv, x, x, optimize=True)
        rows = []
        for p in range(len(w)):
            rows.append((p, float(loss[p]), grad[p].tolist(), hess[p].ravel().tolist()))
        yield pd.DataFrame(rows, columns=["problem", "loss", "grad", "hess"])

    return run


def _sum_arrays(col: str, size: int):
    return F.array(*[F.sum(F.col(col)[i]) for i in range(size)])


def fit_many(data: DataFrame, features: Sequence[str], label: str, fold_col: str, hold_out: Sequence[int],
             c_values: Sequence[float], max_iter: Sequence[int] | None = None, tol: float = 1e-9,
             earlier_only: bool = False) -> np.ndarray:
    """Fit one model per problem (C_p, held-out fold h_p; h_p = -1 trains on every row).

    With ``earlier_only`` folds are periods of time, and a problem trains on those before h_p only.

    Returns an array of shape (problems, d + 1): coefficients followed by the intercept.
    """
    shared_dir(data.sparkSession)
    # the iterations re-read these rows many times: cut their lineage with a reliable checkpoint on shared
    # storage and keep them cached, so a lost executor re-reads the checkpoint instead of recomputing features
    rows = data.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias("_y"),
                       F.col(fold_col).cast("int").alias("_fold")).checkpoint(eager=True).cache()
    hold = np.asarray(hold_out, dtype=int)
    c = np.asarray(c_values, dtype=float)
    caps = np.asarray(max_iter if max_iter is not None else [100] * len(c), dtype=int)
    counts = {(r["_fold"], r["_y"]): r["n"] for r in rows.groupBy("_fold", "_y").agg(F.count(F.lit(1)).alias("n")).collect()}
    labels = sorted({k[1] for k in counts})
    class_w = np.zeros((len(c), max(labels) + 1 if labels else 2))
    for p, h in enumerate(hold):
        per_class = {y: sum(n for (f, yy), n in counts.items() if yy == y and (f < h if earlier_only else f != h)) for y in labels}
        n, k = sum(per_class.values()), sum(1 for v in per_class.values() if v > 0)
        for y, nc in per_class.items():
            class_w[p, y] = n / (k * nc) if nc else 0.0

    d = len(features) + 1
    w = np.zeros((len(c), d))
    prev_w, prev_loss = w.copy(), np.full(len(c), np.inf)
    step, alpha = np.zeros_like(w), np.ones(len(c))
    done = np.zeros(len(c), dtype=bool)
    iters = np.zeros(len(c), dtype=int)
    schema = "problem int, loss double, grad array<double>, hess array<double>"
    reg = np.eye(d)
    reg[-1, -1] = 0.0
    while not done.all():
        sums = rows.mapInPandas(_partial_sums(features, w, c, hold, class_w, earlier_only), schema).groupBy("problem").agg(
            F.sum("loss").alias("loss"), _sum_arrays("grad", d).alias("grad"), _sum_arrays("hess", d * d).alias("hess")
        ).collect()
        if not sums:  # no training rows
            break
        for r in sums:
            p = r["problem"]
            if done[p]:
                continue
            loss = r["loss"] + 0.5 * float(w[p, :-1] @ w[p, :-1])
            if loss > prev_loss[p] * (1 + 1e-12) + 1e-300 and np.isfinite(prev_loss[p]):
                alpha[p] /= 2
                w[p] = prev_w[p] + alpha[p] * step[p]
                if alpha[p] < 1e-8:
                    w[p], done[p] = prev_w[p], True
                continue
            g = reg @ w[p] + np.asarray(r["grad"])
            h = reg + np.asarray(r["hess"]).reshape(d, d)
            prev_w[p], prev_loss[p] = w[p].copy(), loss
            step[p] = -np.linalg.solve(h, g)
            alpha[p] = 1.0
            iters[p] += 1
            if np.max(np.abs(step[p])) <= tol * (1 + np.max(np.abs(w[p]))) or iters[p] >= caps[p]:
                done[p] = True
                w[p] = w[p] + step[p]
            else:
                w[p] = w[p] + step[p]
    rows.unpersist()
    return w


def held_out_accuracy(data: DataFrame, features: Sequence[str], label: str, fold_col: str, hold_out: Sequence[int],
                      weights: np.ndarray) -> np.ndarray:
    """Accuracy of each problem's model on its held-out fold (prediction = probability > 0.5), one pass."""
    hold = np.asarray(hold_out, dtype=int)

    def run(batches):
        hits = np.zeros(len(hold))
        seen = np.zeros(len(hold))
        for pdf in batches:
            if pdf.empty:
                continue
            x, y, fold = _design(pdf, features)
            pred = (x @ weights.T > 0).astype(float)
            held = fold[:, None] == hold[None, :]
            hits += ((pred == y[:, None]) & held).sum(axis=0)
            seen += held.sum(axis=0)
        yield pd.DataFrame({"problem": np.arange(len(hold)), "hits": hits, "seen": seen})

    rows = data.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias("_y"),
                       F.col(fold_col).cast("int").alias("_fold"))
    out = rows.mapInPandas(run, "problem long, hits double, seen double").groupBy("problem").agg(
        F.sum("hits").alias("hits"), F.sum("seen").alias("seen")
    ).collect()
    acc = np.full(len(hold), np.nan)
    for r in out:
        acc[r["problem"]] = r["hits"] / r["seen"] if r["seen"] else np.nan
    return acc

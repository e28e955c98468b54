"""Repeatable random draws keyed by (seed, purpose, key).

``rand(seed)`` depends on how rows are partitioned, so a re-run on a different cluster layout would draw
different values. Here each draw is a pure function of the seed, a purpose string and the row's key: the first
13 hex digits of an MD5 digest give an integer h, and the uniform is ``(h + 0.5) / 2^52`` in (0, 1). The same
expression can be written in any SQL engine with MD5 and base conversion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def keyed_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) that depends only on ``seed``, ``purpose`` and the key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("␀")) for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_SCALE)


def keyed_normal(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + ":n1", *keys)
    u2 = keyed_uniform(seed, purpose + ":n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def keyed_exponential(seed: int, purpose: str, mean: float | Column, *keys: str | Column) -> Column:
    m = F.lit(mean) if not isinstance(mean, Column) else mean
    return -m * F.log(keyed_uniform(seed, purpose, *keys))


def keyed_gamma2(seed: int, purpose: str, mean: float | Column, *keys: str | Column) -> Column:
    """Gamma with shape 2 and the given mean: the sum of two exponentials with mean ``mean / 2``."""
    m = F.lit(mean) if not isinstance(mean, Column) else mean
    u1 = keyed_uniform(seed, purpose + ":g1", *keys)
    u2 = keyed_uniform(seed, purpose + ":g2", *keys)
    return -(m / 2) * F.log(u1 * u2)


def keyed_int(seed: int, purpose: str, low: int | Column, high: int | Column, *keys: str | Column) -> Column:
    """Uniform integer in [low, high)."""
    lo = F.lit(low) if not isinstance(low, Column) else low
    hi = F.lit(high) if not isinstance(high, Column) else high
    return (lo + F.floor(keyed_uniform(seed, purpose, *keys) * (hi - lo))).cast("long")


def keyed_poisson(seed: int, purpose: str, mean: float | Column, *keys: str | Column) -> Column:
    """Poisson draw by inverting the CDF with a running product.

    The CDF terms are accumulated by an array ``aggregate`` inside one expression, so the draw stays a
    JVM-side column expression.
    """
    lam = (F.lit(mean) if not isinstance(mean, Column) else mean).cast("double")
    u = keyed_uniform(seed, purpose, *keys)
    # state: (k, pmf, cdf, result); result is fixed the first time cdf reaches u
    # for large means the sum starts ten deviations below the mean, with the first term from Stirling's series
    first = F.when(lam < 400, 0).otherwise(F.floor(lam - 10 * F.sqrt(lam))).cast("int")
    n = F.greatest(first, F.lit(1)).cast("double")
    log_factorial = n * F.log(n) - n + F.log(2 * F.pi() * n) / 2 + 1 / (12 * n)
    start = F.when(first == 0, F.exp(-lam)).otherwise(F.exp(n * F.log(lam) - lam - log_factorial))
    init = F.struct(first.alias("k"), start.alias("p"), start.alias("c"), F.when(u <= start, first).alias("r"))

    def step(acc: Column, _x: Column) -> Column:
        k = acc["k"] + 1
        p = acc["p"] * lam / k
        c = acc["c"] + p
        r = F.coalesce(acc["r"], F.when(u <= c, k))
        return F.struct(k.alias("k"), p.alias("p"), c.alias("c"), r.alias("r"))

    # steps per row: up to lambda + 10 sqrt(lambda) + 10, beyond which the tail probability is far below the
    # resolution of the uniform draw
    steps = (F.ceil(lam + F.lit(10.0) * F.sqrt(lam) + F.lit(10.0)) - first).cast("int")
    out = F.aggregate(F.sequence(F.lit(1), steps), init, step)
    return F.coalesce(out["r"], out["k"]).cast("long")


def weighted_choice(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Pick a value by cumulative weights from one uniform draw (weights in the order given)."""
    total = sum(w for _, w in choices)
    expr = None
    acc = 0.0
    for value, weight in choices[:-1]:
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)

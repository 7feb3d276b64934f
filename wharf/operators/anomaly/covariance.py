"""Minimum covariance determinant (robust location and scatter) on Spark.

All rows are dealt into groups of bounded size.  Random starts run in every
group, refined by concentration steps inside it.  The best fits of all groups
are then refined together on the whole table, until the best determinant no
longer falls.  There, one step is three passes for all fits at once: two count
rows by distance to find the h-th smallest Mahalanobis distance of each fit, one
sums x and x x' of the rows at or below it.  Only these counts and the p x p
matrices are brought to the driver.
"""

from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.operators.grouping import spread_groups

#: Rows in which random starts look for a fit together.
GROUP_ROWS = 1500


def with_distance(pts: DataFrame, features: list[str], location: np.ndarray, precision: np.ndarray,
                  keep: list[str] | None = None, out: str = "_d2") -> DataFrame:
    """``keep`` columns plus the squared Mahalanobis distance, computed in Arrow batches.

    The fit (p + p*p numbers) travels with the function; the generated
    code of the plan does not change from one concentration step to the
    next, so nothing is recompiled per step.
    """
    keep = keep or features
    mu, prec = np.asarray(location, dtype=float), np.asarray(precision, dtype=float)
    types = {f.name: f.dataType.simpleString() for f in pts.schema.fields}

    def distance(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float) - mu
            d2 = np.einsum("ij,ij->i", x @ prec, x)
            yield pd.concat([pdf[keep].reset_index(drop=True), pd.Series(d2, name=out)], axis=1)

    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{out}` double"])
    cols = list(dict.fromkeys(keep + features))
    return pts.select(*cols).mapInPandas(distance, schema)


def _fit(x: np.ndarray):
    mu = x.mean(axis=0)
    cov = np.cov(x, rowvar=False, bias=True).reshape(x.shape[1], x.shape[1])
    return mu, cov


def _det(cov: np.ndarray) -> float:
    sign, logdet = np.linalg.slogdet(cov)
    return logdet if sign > 0 else -np.inf if sign == 0 else np.inf


def _c_steps(x: np.ndarray, h: int, mu, cov, steps: int):
    """Concentration steps: refit on the h rows of ``x`` closest under the current fit.

    Within one data set a step never raises the determinant; the starting
    fit may come from other rows, so the first step is always taken.
    """
    det = np.inf
    for _ in range(steps):
        prec = np.linalg.pinv(cov)
        d = np.einsum("ij,ij->i", (x - mu) @ prec, x - mu)
        idx = np.argsort(d, kind="stable")[:h]
        mu, cov = _fit(x[idx])
        new_det = _det(cov)
        if new_det >= det - 1e-12:
            break
        det = new_det
    return mu, cov


def _sample_candidates(x: np.ndarray, h_share: float, seed: int, starts: int, keep: int):
    rng = np.random.default_rng(seed)
    m, p = x.shape
    hs = max(p + 1, int(np.ceil(h_share * m)))
    found = []
    for _ in range(starts):
        size = min(m, p + 1)
        idx = rng.choice(m, size=size, replace=False)
        mu, cov = _fit(x[idx])
        while np.linalg.slogdet(cov)[0] <= 0 and size < m:
            size = min(m, size * 2)
            idx = rng.choice(m, size=size, replace=False)
            mu, cov = _fit(x[idx])
        mu, cov = _c_steps(x, hs, mu, cov, 2)
        found.append((_det(cov), mu, cov))
    found.sort(key=lambda t: t[0])
    best = []
    for _, mu, cov in found[:keep * 2]:
        mu, cov = _c_steps(x, hs, mu, cov, 50)
        best.append((_det(cov), mu, cov))
    best.sort(key=lambda t: t[0])
    return best[:keep]


def _group_fits(pts: DataFrame, features: list[str], n: int, h_share: float, seed: int, starts: int, keep: int) -> list[tuple]:
    """The ``keep`` best (location, covariance) of random starts in groups of about ``GROUP_ROWS`` rows, every row in one."""
    groups = max(1, n // GROUP_ROWS)
    each = max(2, starts // groups)

    def fit(key, pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(features)[features].to_numpy(dtype=float)
        best = _sample_candidates(x, h_share, seed + int(key[0]), each, keep)
        return pd.DataFrame({"det": [d for d, _, _ in best], "location": [mu.tolist() for _, mu, _ in best], "covariance": [c.ravel().tolist() for _, _, c in best]})

    # by place in the stored rows, so that copies of one row spread over the groups
    dealt = pts.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(groups)))
    fits = (spread_groups(dealt, ["_group"], groups).groupBy("_group").applyInPandas(fit, "det double, location array<double>, covariance array<double>")
            .where(~F.isnan("det")).orderBy("det", "location").limit(keep).collect())
    return [(np.array(r["location"]), np.array(r["covariance"]).reshape(len(features), -1)) for r in fits]


def _distances(x: np.ndarray, models: list[tuple]) -> np.ndarray:
    """Squared Mahalanobis distances of the rows of ``x``, a column for each (location, precision)."""
    return np.stack([np.abs(np.einsum("ij,ij->i", (x - mu) @ prec, x - mu)) for mu, prec in models], axis=1)


def _packed(pts: DataFrame, features: list[str]) -> DataFrame:
    """The points as blocks of numbers, which the many passes over all rows read without converting each value."""

    def pack(batches):
        for pdf in batches:
            yield pd.DataFrame({"block": [pdf[features].to_numpy(dtype=float).tobytes()]})

    return pts.select(*features).mapInPandas(pack, "block binary").checkpoint(eager=True)


def _points(batches, p: int):
    """The blocks of :func:`_packed` as arrays of ``p`` columns."""
    for pdf in batches:
        for block in pdf["block"]:
            yield np.frombuffer(block).reshape(-1, p)


def _cuts(blocks: DataFrame, models: list[tuple], rank: int) -> np.ndarray:
    """For each model, the ``rank``-th smallest distance of all rows, rounded up by less than one part in 2 ** 18.

    The bits of doubles that are not negative are in the order of their values.
    The first pass counts rows by the leading bits of their distances; the second
    divides the bin that holds the rank.  A task gives counts only, however many rows it reads.
    """
    chosen, before = np.zeros(len(models), dtype=np.int64), np.zeros(len(models), dtype=np.int64)
    for wider, shift in ((63, 46), (46, 34)):

        def bins(batches):
            found = [Counter() for _ in models]
            for x in _points(batches, len(models[0][0])):
                for i, bits in enumerate(_distances(x, models).T.copy().view(np.int64)):
                    values, counts = np.unique(bits[bits >> wider == chosen[i]] >> shift, return_counts=True)
                    found[i].update(dict(zip(values.tolist(), counts.tolist())))
            yield pd.DataFrame([(i, b, n) for i, counts in enumerate(found) for b, n in counts.items()], columns=["fit", "bin", "n"])

        counted = blocks.mapInPandas(bins, "fit int, bin bigint, n bigint").groupBy("fit", "bin").agg(F.sum("n").alias("n")).toPandas().sort_values(["fit", "bin"])
        following = chosen.copy()
        for i, rows in counted.groupby("fit"):
            reached = before[i] + rows["n"].to_numpy().cumsum()
            at = np.searchsorted(reached, rank)
            following[i], before[i] = rows["bin"].iloc[at], reached[at] - rows["n"].iloc[at]
        chosen = following
    return (((chosen + 1) << shift) - 1).view(np.float64)


def _concentrate(blocks: DataFrame, fits: list[tuple], h: int) -> list[tuple]:
    """One concentration step on all rows for each (location, covariance): (log determinant, location, covariance)."""
    p, models = len(fits[0][0]), [(mu, np.linalg.pinv(cov)) for mu, cov in fits]
    cuts = _cuts(blocks, models, h)

    def sums(batches):
        found = np.zeros((len(models), 1 + p + p * p))
        for x in _points(batches, p):
            for i, inside in enumerate((_distances(x, models) <= cuts).T):
                near = x[inside]
                found[i] += np.concatenate([[len(near)], near.sum(axis=0), (near.T @ near).ravel()])
        yield pd.DataFrame({"fit": np.repeat(np.arange(len(models)), found.shape[1]), "place": np.tile(np.arange(found.shape[1]), len(models)), "total": found.ravel()})

    totals = np.zeros((len(models), 1 + p + p * p))
    for r in blocks.mapInPandas(sums, "fit int, place int, total double").groupBy("fit", "place").agg(F.sum("total").alias("total")).collect():
        totals[r["fit"], r["place"]] = r["total"]
    out = []
    for m, *rest in totals:
        mu = np.array(rest[:p]) / m
        cov = np.array(rest[p:]).reshape(p, p) / m - np.outer(mu, mu)
        out.append((_det(cov), mu, cov))
    return out


def fit_mcd(df: DataFrame, features: list[str], seed: int = 42, starts: int = 500, keep: int = 10,
            tolerance: float = 1e-6):
    """(location, covariance, h) of the minimum-covariance-determinant fit of ``df``'s ``features``.

    Two steps on all rows leave the three best of ``keep`` fits; these go on
    until the best log determinant falls by less than ``tolerance``.
    """
    pts = df.select(*[F.col(c).cast("double").alias(c) for c in features]).checkpoint(eager=True)
    n = pts.count()
    h = (n + len(features) + 1) // 2
    fits, best = _group_fits(pts, features, n, h / n, seed, starts, keep), (np.inf, None, None)
    blocks = _packed(pts, features)
    for step in count(1):
        stepped = sorted(_concentrate(blocks, fits, h), key=lambda f: f[0])
        fallen, best = best[0] - stepped[0][0], min(best, stepped[0], key=lambda f: f[0])
        if step > 2 and not fallen > tolerance:
            return best[1], best[2], h
        fits = [(mu, cov) for _, mu, cov in (stepped if step < 2 else stepped[:3])]

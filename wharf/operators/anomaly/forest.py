"""Isolation forest on Spark: sampled tree growth on executors, broadcast scoring.

Each tree is grown on psi = min(N, max_samples) rows drawn without
replacement.  All rows are numbered once; every tree draws its positions, and
one join with those few draws fetches the rows.  Trees are grown in parallel
(one group per tree, psi rows each), collected (size bounded by trees x 2 psi
nodes) and broadcast; scoring is a vectorised pass over Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.anomaly.itree import grow_tree, height_limit, isolation_scores
from wharf.operators.grouping import spread_groups
from wharf.operators.ordering import global_positions

TREE_SCHEMA = ("tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
               "size array<bigint>")


def tree_samples(placed: DataFrame, n: int, trees: int, psi: int, seed: int, skip: tuple[int, int] = (0, 0)) -> DataFrame:
    """``psi`` rows for each ``_tree``, in the random order ``_draw``, from rows numbered by ``_pos`` up to ``n``.

    Positions from ``skip[0]`` up to (not including) ``skip[1]`` are never drawn.
    """
    start, end = skip

    def draw(batches):
        for pdf in batches:
            for t in pdf["id"]:
                at = np.random.default_rng([seed, 1, t]).choice(n - (end - start), size=psi, replace=False) + 1
                yield pd.DataFrame({"_tree": t, "_draw": np.arange(psi), "_pos": np.where(at >= start, at + (end - start), at) if end > start else at})

    draws = placed.sparkSession.range(trees).mapInPandas(draw, "_tree int, _draw int, _pos bigint")
    # trees x psi numbers, whatever the number of rows
    return placed.join(F.broadcast(draws), "_pos").drop("_pos")


def as_tree(row) -> tuple:
    """A row of ``TREE_SCHEMA`` as the arrays of a flat tree."""
    return (np.array(row["feature"], dtype=np.int32), np.array(row["threshold"]), np.array(row["left"], dtype=np.int32),
            np.array(row["right"], dtype=np.int32), np.array(row["size"], dtype=np.int64))


def fit_forest(df: DataFrame, id_col: str, features: list[str], trees: int = 200, max_samples: int = 1000,
               seed: int = 42, max_features: float = 1.0):
    """(list of flat trees, psi) for the rows of ``df``; features must be non-NULL numbers."""
    n = df.count()
    psi = max(1, min(n, max_samples))
    samples = tree_samples(global_positions(df.select(id_col, *features), [id_col]), n, trees, psi, seed)
    limit = height_limit(psi)
    nfeat = len(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["_tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        x = pdf.sort_values("_draw")[features].to_numpy(dtype=float)
        k = max(1, int(round(max_features * nfeat)))
        feats = np.sort(rng.choice(nfeat, size=k, replace=False)) if k < nfeat else None
        f, th, lf, rt, sz = grow_tree(x, rng, limit, feats)
        return pd.DataFrame({"tree": [t], "feature": [f.tolist()], "threshold": [th.tolist()],
                             "left": [lf.tolist()], "right": [rt.tolist()], "size": [sz.tolist()]})

    grown = spread_groups(samples, ["_tree"], trees).groupBy("_tree").applyInPandas(grow, TREE_SCHEMA)
    forest = [as_tree(r) for r in sorted(grown.collect(), key=lambda r: r["tree"])]
    return forest, psi


def score_forest(df: DataFrame, id_col: str, features: list[str], forest, psi: int, out_col: str = "anomaly_score") -> DataFrame:
    """``id_col`` and ``out_col`` = -s(x) (lower is more anomalous) for every row, in Arrow batches."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    id_type = df.schema[id_col].dataType.simpleString()

    def score(batches):
        model = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            yield pd.DataFrame({id_col: pdf[id_col], out_col: -isolation_scores(model, x, psi)})

    return df.select(id_col, *features).mapInPandas(score, f"{id_col} {id_type}, {out_col} double")


def quantile_cut(scored: DataFrame, score_col: str, share: float) -> float | None:
    """The ``share`` quantile of a score column with linear interpolation between order statistics.

    The two order statistics are read by their global rank, so the cut is
    exact at any number of rows.  Missing scores do not count; without any
    score there is no cut.
    """
    ranked = global_positions(scored.where(F.col(score_col).isNotNull()).select(score_col), [score_col])
    n = ranked.count()
    if n == 0:
        return None
    pos = (n - 1) * share
    lo = int(np.floor(pos))
    vals = [r[0] for r in ranked.where(F.col("_pos").isin(lo + 1, lo + 2)).orderBy("_pos").collect()]
    return float(vals[0] + (pos - lo) * (vals[-1] - vals[0]))


def flag_lowest(scored: DataFrame, score_col: str, share: float) -> Column:
    """True for rows whose score lies below the ``share`` quantile of all scores."""
    cut = quantile_cut(scored, score_col, share)
    return F.coalesce(F.col(score_col) < F.lit(cut), F.lit(False))

"""Exact k nearest neighbours and local outlier factor on Spark.

Points are partitioned into Voronoi cells around pivots drawn from the data
(a bounded sample), and each cell is cut into blocks of bounded size by a
hash, so no task holds more than one block of points, even when a third of
all rows sit in one spot.  Round one finds each point's k nearest within its
own cell; that k-distance bounds the search: by the triangle inequality a
cell j can only hold a closer point when d(q, pivot_j) - radius_j <= r_q,
so round two sends the point only to those cells.  The result is exact
(ties broken by the smaller id) and no pair list of a whole group is ever
materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.grouping import spread_groups
from wharf.operators.sampling import row_hash

#: Points compared with each other, dealt to one task on average, trees within a part, parts of one tree at most, and points sampled for each part.
LEAF_ROWS = 1500
TASK_ROWS = 50_000
PART_TREES = 3
MOST_PARTS = 4096
SAMPLED = 64
#: A neighbour in the list of a point.
PAIR = np.dtype([("dist", "f8"), ("nid", "i8")])


def _local_knn(pdf: pd.DataFrame, features: list[str], k: int) -> pd.DataFrame:
    data = pdf[pdf["_role"] == 0]
    queries = pdf[pdf["_role"] == 1]
    if data.empty or queries.empty:
        return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "nid": pd.Series([], dtype="int64"),
                             "dist": pd.Series([], dtype="float64")})
    x = data[features].to_numpy(dtype=float)
    xid = data["_id"].to_numpy(dtype=np.int64)
    q = queries[features].to_numpy(dtype=float)
    qid = queries["_id"].to_numpy(dtype=np.int64)
    chunk = max(1, int(4_000_000 // max(1, x.shape[0] * x.shape[1])))
    out_q, out_n, out_d = [], [], []
    for s in range(0, len(q), chunk):
        diff = q[s:s + chunk, None, :] - x[None, :, :]
        d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
        d[qid[s:s + chunk, None] == xid[None, :]] = np.inf
        kk = min(k, x.shape[0])
        kth = np.partition(d, kk - 1, axis=1)[:, kk - 1]
        for i in range(d.shape[0]):
            cand = np.flatnonzero(d[i] <= kth[i])
            order = np.lexsort((xid[cand], d[i, cand]))[:kk]
            pick = cand[order]
            pick = pick[np.isfinite(d[i, pick])]
            out_q.append(np.full(len(pick), qid[s + i]))
            out_n.append(xid[pick])
            out_d.append(d[i, pick])
    return pd.DataFrame({"qid": np.concatenate(out_q), "nid": np.concatenate(out_n), "dist": np.concatenate(out_d)})


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("dist", "nid")
    return (pairs.dropDuplicates(["qid", "nid"]).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def nearest_neighbours(df: DataFrame, id_col: str, features: list[str], k: int, seed: int = 42,
                       block_rows: int = 3000) -> DataFrame:
    """(qid, nid, dist, rank): the k nearest other rows of every row, ties to the smaller id.

    Rows with identical features are copies for the search: among copies
    only the k+1 smallest ids can ever be chosen as a neighbour (ties go to
    the smaller id), so only those take part in the distance search; every
    further copy simply gets the k smallest ids of its copies at distance 0.
    The first k+1 ids per feature vector are found with a per-task limited
    top-k, so a vector held by a third of all rows costs no single task.
    """
    head, copies = _set_copies_aside(df, id_col, features, k)
    return _search(head, features, k, seed, block_rows).unionByName(copies)


def _set_copies_aside(df: DataFrame, id_col: str, features: list[str], k: int) -> tuple[DataFrame, DataFrame]:
    """(points to search, neighbours of the other points): at most k + 1 points of each feature vector need a search."""
    pts = df.select(F.col(id_col).cast("long").alias("_id"), *[F.col(c).cast("double").alias(c) for c in features])
    w = Window.partitionBy(*features).orderBy("_id")
    ranked = pts.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") <= k + 1).checkpoint(eager=True)
    head = ranked.drop("_copy")
    tail = pts.join(head.select("_id"), "_id", "left_anti")
    firsts = ranked.where(F.col("_copy") <= k).select(*features, F.col("_id").alias("nid"), F.col("_copy").alias("rank"))
    return head, tail.join(firsts, features).select(F.col("_id").alias("qid"), "nid", F.lit(0.0).alias("dist"),
                                                    F.col("rank").cast("int").alias("rank"))


def _random_cuts(x: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and cuts of a tree that halves ``x`` ``depth`` times; the children of node i are 2i + 1 and 2i + 2."""
    directions, cuts = rng.normal(size=(2 ** depth - 1, x.shape[1])), np.zeros(2 ** depth - 1)
    node = np.zeros(len(x), dtype=np.int64)
    for i in range(len(cuts)):
        inside = node == i
        if inside.any():
            along = x[inside] @ directions[i]
            cuts[i] = np.median(along)
            node[inside] = 2 * i + 1 + (along > cuts[i])
    return directions, cuts


def _nearest_in_leaves(ids: np.ndarray, x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest points of each row within leaves of at most ``LEAF_ROWS``, which random cuts through the middle leave of ``x``.

    A row with fewer points in its leaf has infinite distances in the places left over.
    """
    nid, dist, waiting = np.full((len(x), k), -1), np.full((len(x), k), np.inf), [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF_ROWS:
            order = rows[np.argsort(x[rows] @ rng.normal(size=x.shape[1]), kind="stable")]
            waiting += [order[:len(order) // 2], order[len(order) // 2:]]
        elif len(rows) > 1:
            near, count = x[rows] - x[rows].mean(axis=0), min(k, len(rows) - 1)
            # squared distances but for a constant of each row, from one matrix product: they choose some points, which are then measured exactly
            rough = np.einsum("ij,ij->i", near, near) - 2 * (near @ near.T)
            np.fill_diagonal(rough, np.inf)
            some = np.argpartition(rough, min(count + 8, len(rows) - 1), axis=1)[:, :count + 8]
            squares = sum((column[:, None] - column[some]) ** 2 for column in x[rows].T.copy())
            squares[some == np.arange(len(rows))[:, None]] = np.inf
            best = np.lexsort((ids[rows][some], squares), axis=1)[:, :count]
            nid[rows, :count] = ids[rows][np.take_along_axis(some, best, axis=1)]
            dist[rows, :count] = np.sqrt(np.take_along_axis(squares, best, axis=1))
    return nid, dist


def _nearest_different(nid: np.ndarray, dist: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, id, distance, rank) of the k nearest different points in each row of ``nid``, which may name a point repeatedly."""
    order = np.lexsort((nid, dist), axis=1)
    nid, dist = np.take_along_axis(nid, order, axis=1), np.take_along_axis(dist, order, axis=1)
    new = np.isfinite(dist)
    new[:, 1:] &= (nid[:, 1:] != nid[:, :-1]) | (dist[:, 1:] != dist[:, :-1])
    rank = np.cumsum(new, axis=1)
    at = np.nonzero(new & (rank <= k))
    return at[0], nid[at], dist[at], rank[at]


def _nearest_in_part(ids: np.ndarray, x: np.ndarray, k: int, rng: np.random.Generator) -> pd.DataFrame:
    """One packed list for each point of a part: the k nearest that ``PART_TREES`` trees of random cuts find within it."""
    found = [_nearest_in_leaves(ids, x, k, rng) for _ in range(PART_TREES if len(x) > LEAF_ROWS else 1)]
    row, nid, dist, rank = _nearest_different(np.hstack([n for n, _ in found]), np.hstack([d for _, d in found]), k)
    pairs = np.full((len(x), k), np.array((np.inf, -1), dtype=PAIR))
    pairs["nid"][row, rank - 1], pairs["dist"][row, rank - 1] = nid, dist
    # first bytes first, then all second ones: equal bytes side by side take little room when lists move
    packed = np.ascontiguousarray(pairs.view(np.uint8).reshape(len(x), k, PAIR.itemsize).transpose(0, 2, 1))
    return pd.DataFrame({"qid": ids, "near": [p.tobytes() for p in packed]})


def _nearest_of_lists(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest different points in all lists of :func:`_nearest_in_part` that a point has."""
    pdf = pdf.sort_values("qid", kind="stable")
    packed = np.frombuffer(b"".join(pdf["near"]), dtype=np.uint8).reshape(len(pdf), PAIR.itemsize, k)
    pairs, (qid, row) = np.ascontiguousarray(packed.transpose(0, 2, 1)).view(PAIR).ravel(), np.unique(pdf["qid"].to_numpy(), return_inverse=True)
    row = np.repeat(row, k)
    column = np.arange(len(row)) - np.searchsorted(row, row)
    nid, dist = np.full((len(qid), column.max() + 1), -1), np.full((len(qid), column.max() + 1), np.inf)
    nid[row, column], dist[row, column] = pairs["nid"], pairs["dist"]
    row, nid, dist, rank = _nearest_different(nid, dist, k)
    return pd.DataFrame({"qid": qid[row], "nid": nid, "dist": dist, "rank": rank})


def near_neighbours(df: DataFrame, id_col: str, features: list[str], k: int, seed: int = 42, trees: int = 4) -> DataFrame:
    """(qid, nid, dist, rank) as :func:`nearest_neighbours`, nearly always the same rows, with bounded work per row.

    Each of ``trees`` sets of random cuts deals all points to tasks; these
    cuts come from a bounded sample.  A task goes on cutting its part by
    itself, in ``PART_TREES`` different ways, down to leaves of at most
    ``LEAF_ROWS``, and a point is compared with those of its leaves.  What one
    tree separates, others keep together.  A task gives one packed list for
    each of its points, and the lists of a point are merged, so no single pair
    is sorted or moved.
    """
    pts, copies = _set_copies_aside(df, id_col, features, k)
    depth = int(np.log2(np.clip(pts.count() // TASK_ROWS, 1, MOST_PARTS)))
    sample = pts.withColumn("_h", row_hash(pts, seed)).orderBy("_h", "_id").limit(SAMPLED << depth).toPandas()[features].to_numpy(dtype=float)
    model = pts.sparkSession.sparkContext.broadcast([_random_cuts(sample, depth, np.random.default_rng([seed, t])) for t in range(trees)])

    def deal(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            for t, (directions, cuts) in enumerate(model.value):
                node = np.zeros(len(x), dtype=np.int64)
                for _ in range(depth):
                    node = 2 * node + 1 + (np.einsum("ij,ij->i", x, directions[node]) > cuts[node])
                yield pdf.assign(_tree=np.int32(t), _part=node)

    def search(key, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_id")
        return _nearest_in_part(pdf["_id"].to_numpy(), pdf[features].to_numpy(dtype=float), k, np.random.default_rng([seed, 1, *map(int, key)]))

    schema = ", ".join(["_id bigint"] + [f"`{c}` double" for c in features] + ["_tree int", "_part bigint"])
    # as many parts as groups: a task holds no more when there are more points
    parts = trees << depth
    dealt = pts.mapInPandas(deal, schema).repartition(parts, "_tree", "_part")
    lists = dealt.groupBy("_tree", "_part").applyInPandas(search, "qid bigint, near binary")
    met = lists.withColumn("_part", F.pmod(F.xxhash64("qid"), F.lit(parts))).repartition(parts, "_part").groupBy("_part")
    return met.applyInPandas(lambda pdf: _nearest_of_lists(pdf, k), "qid bigint, nid bigint, dist double, rank int").unionByName(copies)


def _search(pts: DataFrame, features: list[str], k: int, seed: int, block_rows: int) -> DataFrame:
    """Exact k nearest neighbours among ``pts`` (columns _id and the features) by pivot cells and blocks."""
    spark = pts.sparkSession
    n = pts.count()
    n_pivots = int(min(256, max(4, n // 4000)))
    # the pivots are a bounded sample (at most 256 rows), drawn by seeded hash
    pivot_rows = pts.withColumn("_h", row_hash(pts, seed)).orderBy("_h", "_id").limit(n_pivots).collect()
    pivots = np.array([[r[c] for c in features] for r in pivot_rows], dtype=float)
    shared = spark.sparkContext.broadcast(pivots)

    def assign(batches):
        pv = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            d = np.sqrt(((x[:, None, :] - pv[None, :, :]) ** 2).sum(-1))
            cell = d.argmin(axis=1)
            pdf = pdf.assign(_cell=cell.astype(np.int32), _dp=d[np.arange(len(x)), cell])
            yield pdf

    schema = ", ".join(["_id bigint"] + [f"`{c}` double" for c in features] + ["_cell int", "_dp double"])
    located = pts.mapInPandas(assign, schema).checkpoint(eager=True)
    cells = {r["_cell"]: (r["n"], r["radius"]) for r in
             located.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"), F.max("_dp").alias("radius")).collect()}
    nsub = {c: max(1, math.ceil(v[0] / block_rows)) for c, v in cells.items()}
    radius = np.array([cells.get(c, (0, -np.inf))[1] for c in range(n_pivots)])
    sub_map = F.create_map(*[x for c, s in nsub.items() for x in (F.lit(c), F.lit(s))])
    data = located.select("_id", *features, "_cell", F.pmod(F.xxhash64("_id"), sub_map[F.col("_cell")]).cast("int").alias("_sub"),
                          F.lit(0).alias("_role"))

    def blocks_of(cell_col):
        return F.explode(F.sequence(F.lit(0), sub_map[cell_col] - 1))

    def knn_round(queries: DataFrame) -> DataFrame:
        # queries of a cell are cut into blocks too, so a group holds at most
        # block_rows data points and block_rows queries, even for a hot cell
        per_cell = {r["_cell"]: r["n"] for r in queries.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
        q_map = F.create_map(*[x for c, m in per_cell.items()
                               for x in (F.lit(c), F.lit(max(1, math.ceil(m / max(1, nsub.get(c, 1)) / block_rows))))])
        nq = F.coalesce(q_map[F.col("_cell")], F.lit(0))
        data_rep = data.select("*", F.explode(F.sequence(F.lit(0), nq - 1)).alias("_qsub")).where(nq > 0)
        q = queries.select("_id", *features, "_cell", "_sub", F.lit(1).alias("_role"),
                           F.pmod(F.xxhash64("_id", "_sub"), nq).cast("int").alias("_qsub"))
        groups = sum(nsub.get(c, 1) * max(1, math.ceil(m / max(1, nsub.get(c, 1)) / block_rows)) for c, m in per_cell.items())
        both = spread_groups(data_rep.unionByName(q), ["_cell", "_sub", "_qsub"], groups)
        return both.groupBy("_cell", "_sub", "_qsub").applyInPandas(lambda pdf: _local_knn(pdf, features, k),
                                                                    "qid bigint, nid bigint, dist double")

    q1 = located.select("_id", *features, "_cell", blocks_of(F.col("_cell")).alias("_sub"))
    first = _top_k(knn_round(q1), k).checkpoint(eager=True)
    bound = first.groupBy("qid").agg(F.max("dist").alias("_r"), F.count(F.lit(1)).alias("_m"))
    probe = located.join(bound, located["_id"] == bound["qid"], "left").select(
        "_id", *features, "_cell", F.when(F.col("_m") >= min(k, n - 1), F.col("_r")).otherwise(F.lit(float("inf"))).alias("_r"))
    shared_r = spark.sparkContext.broadcast(radius)

    def candidates(batches):
        pv, rad = shared.value, shared_r.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            d = np.sqrt(((x[:, None, :] - pv[None, :, :]) ** 2).sum(-1))
            ok = (d - rad[None, :]) <= pdf["_r"].to_numpy()[:, None]
            ok[np.arange(len(x)), pdf["_cell"].to_numpy()] = False
            rows, cols = np.nonzero(ok)
            out = pdf.iloc[rows][["_id", *features]].reset_index(drop=True)
            yield out.assign(_cell=cols.astype(np.int32))

    cand_schema = ", ".join(["_id bigint"] + [f"`{c}` double" for c in features] + ["_cell int"])
    q2 = probe.mapInPandas(candidates, cand_schema)
    q2 = q2.select("_id", *features, "_cell", blocks_of(F.col("_cell")).alias("_sub"))
    second = knn_round(q2)
    return _top_k(first.select("qid", "nid", "dist").unionByName(second), k)


def local_outlier_factor(neighbours: DataFrame) -> DataFrame:
    """(qid, lof) from a k-nearest-neighbour table (qid, nid, dist, rank).

    reach-dist(a, b) = max(k-distance(b), d(a, b)); lrd(a) = 1 / (mean
    reach-dist + 1e-10); LOF(a) = mean lrd of a's neighbours / lrd(a).
    Three joins and two aggregates over the neighbour table.
    """
    kdist = neighbours.groupBy("qid").agg(F.max("dist").alias("kdist"))
    reach = neighbours.join(kdist.withColumnRenamed("qid", "nid"), "nid").select(
        "qid", "nid", F.greatest("kdist", "dist").alias("reach"))
    lrd = reach.groupBy("qid").agg((1.0 / (F.avg("reach") + 1e-10)).alias("lrd"))
    nb_lrd = neighbours.select("qid", "nid").join(lrd.select(F.col("qid").alias("nid"), F.col("lrd").alias("nlrd")), "nid")
    mean_nb = nb_lrd.groupBy("qid").agg(F.avg("nlrd").alias("mean_nlrd"))
    return mean_nb.join(lrd, "qid").select("qid", (F.col("mean_nlrd") / F.col("lrd")).alias("lof"))

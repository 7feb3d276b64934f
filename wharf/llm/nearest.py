"""Approximate nearest neighbours by cosine, with multi-probe p-stable hashing.

Each table projects unit vectors on random Gaussian directions and cuts the
projections into cells.  A query looks into its own bucket and into the
neighbouring ones that its projections come closest to, in that order; the
vectors found there are compared exactly.  The more vectors there are, the more
projections tell them apart, so that a query meets an ever smaller share of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import shared_root
from wharf.sources.tables import read_table

#: On random unit vectors, whose neighbours have a cosine of 0.4 only, these find well over nine in ten.
TABLES = 16
WIDTH = 2.4
PROBES = 100
#: Nearest cell walls of a query that its probes may cross, and walls that one probe crosses at most.
WALLS = 9
CROSSED = 4
#: Vectors of one bucket compared by one task at most, and rows handed to a task on average.
BLOCK = 200_000
TASK_ROWS = 40_000


def projections_for(vectors: int) -> int:
    """Projections of a table: between two and three more for a hundred times as many vectors."""
    return int(6.3 + 0.37 * np.log2(max(vectors, 2)))


class StableHash:
    """Projections of all tables, the same for every worker."""

    def __init__(self, dimensions: int, projections: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(dimensions, TABLES * projections))
        self.shifts = rng.random(TABLES * projections) * WIDTH
        self.mixers = rng.integers(1, 1 << 62, (TABLES, projections))
        walls = min(WALLS, projections)
        crossed = [c for n in range(1, CROSSED + 1) for c in combinations(range(walls), n)]
        self.crossings = np.array([[w in c for w in range(walls)] for c in crossed], np.int64)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers and the places inside the cells, by vector, table and projection."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        at = ((unit @ self.directions + self.shifts) / WIDTH).reshape(len(vectors), TABLES, -1)
        return np.floor(at).astype(np.int64), at - np.floor(at)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """A number for each table's bucket."""
        return (self.cells(vectors)[0] * self.mixers).sum(axis=-1) + np.arange(TABLES)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Own bucket and the ``PROBES`` likeliest others of every table: those behind the nearest walls."""
        place = self.cells(vectors)[1]
        far = place > 0.5  # the nearer wall of each projection is the upper one
        distance, moved = np.where(far, 1 - place, place) ** 2, np.where(far, self.mixers, -self.mixers)
        nearest = np.argsort(distance, axis=-1)[..., :self.crossings.shape[1]]
        cost = np.take_along_axis(distance, nearest, axis=-1) @ self.crossings.T
        best = np.argsort(cost, axis=-1)[..., :PROBES]
        moves = (self.crossings[best] * np.take_along_axis(moved, nearest, axis=-1)[..., None, :]).sum(axis=-1)
        own = self.own(vectors)[..., None]
        return np.concatenate([own, own + moves], axis=-1).reshape(len(vectors), -1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of finite vectors other than zero."""
    v = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(key).alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))


def stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def nearest_in_buckets(candidates: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest candidates of each query in its buckets."""
    out = []
    if len(candidates) and len(queries):
        candidates = candidates.sort_values("bucket")
        ids, vectors, held = candidates["id"].to_numpy(), stack(candidates["v"]), candidates["bucket"].to_numpy()
        size = np.sqrt((vectors * vectors).sum(axis=1))
        for own, sought, buckets in zip(queries["id"], queries["v"], queries["buckets"], strict=True):
            buckets = np.unique(buckets)
            first, last = np.searchsorted(held, buckets, "left"), np.searchsorted(held, buckets, "right")
            there = last - first
            rows = np.repeat(last - np.cumsum(there), there) + np.arange(there.sum())
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            rows = rows[ids[rows] != own]
            if not len(rows):
                continue
            length = np.sqrt((sought * sought).sum())
            rough = vectors[rows] @ sought / size[rows] / length
            limit = np.partition(rough, -min(count, len(rows)))[-min(count, len(rows))]
            rows = rows[rough >= limit - 1e-9]
            score = (sought * vectors[rows]).sum(axis=1) / (length * size[rows])  # the same for equal vectors
            best = np.lexsort((ids[rows], -score))[:count]
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def compare(candidates: DataFrame, queries: DataFrame, rows: int, each: int, count: int) -> DataFrame:
    """Nearest pairs of candidates (bucket, id, v) and queries (id, v, buckets); ``rows`` candidates stand in ``each`` buckets."""
    blocks, tasks = -(-max(rows, 1) // BLOCK), -(-max(rows * each, 1) // TASK_ROWS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = candidates.withColumn("task", F.pmod(F.xxhash64("bucket", block), F.lit(tasks)))
    every = queries.select("id", F.explode("buckets").alias("bucket")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    # a query's vector goes to each task once, with the buckets to look into there
    asked = every.groupBy("id", F.pmod(F.xxhash64("bucket", "block"), F.lit(tasks)).alias("task")).agg(F.collect_set("bucket").alias("buckets"))
    sought = asked.join(queries.select("id", "v"), "id")

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_buckets(left, right, count)

    dealt, sought = dealt.repartition(tasks, "task"), sought.repartition(tasks, "task")
    return dealt.groupBy("task").cogroup(sought.groupBy("task")).applyInPandas(nearest, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest vectors found for every query, without the query itself.

    Vectors that are missing, zero, not finite or of an unusual length take no
    part.  Ties go to the smaller id.  A query whose buckets hold fewer than
    ``count`` vectors is compared with all of them.
    """
    shared_root(vectors.sparkSession)
    sound = usable(vectors, key, vector)
    usual = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = usual["n"] if usual else 0
    # of equal vectors only the smallest ids can be among the nearest
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates = sound.where(F.size("v") == dimensions).withColumn("n", first).where(F.col("n") <= count + 1).drop("n").checkpoint()
    asked = usable(queries, key, vector).where(F.size("v") == dimensions).dropDuplicates(["id"]).checkpoint()
    rows = candidates.count()
    hashing = vectors.sparkSession.sparkContext.broadcast(StableHash(dimensions, projections_for(rows)))

    def as_matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def own(column: pa.Array) -> pa.Array:
        return pa.array(list(hashing.value.own(as_matrix(column))), pa.list_(pa.int64()))

    def around(column: pa.Array) -> pa.Array:
        parts = np.array_split(as_matrix(column), 1 + len(column) // 100)
        return pa.array([row for part in parts if len(part) for row in hashing.value.probes(part)], pa.list_(pa.int64()))

    placed = candidates.select(F.explode(F.arrow_udf(own, "array<bigint>")("v")).alias("bucket"), "id", "v")
    probing = asked.select("id", "v", F.arrow_udf(around, "array<bigint>")("v").alias("buckets")).checkpoint()
    found = compare(placed, probing, rows, TABLES, count).distinct().checkpoint()
    enough = found.groupBy("query_id").count().where(F.col("count") >= count)
    short = asked.join(enough, F.col("id") == F.col("query_id"), "left_anti").checkpoint()
    if not short.isEmpty():
        one = F.lit(0).cast("bigint")
        found = found.unionByName(compare(candidates.select(one.alias("bucket"), "id", "v"), short.select("id", "v", F.array(one).alias("buckets")), rows, 1, count)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))

"""Exact search for the largest inner products, by the threshold algorithm.

Vectors are dealt into shards.  Each shard keeps one sorted list per dimension.
A query reads all lists from the end that raises its score, deeper and deeper,
and scores every vector it meets.  The values reached so far bound the score of
all vectors not met yet; the search of a shard stops once that bound cannot beat
the worst of the results held.  The results of the shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import shared_root
from wharf.sources.tables import read_table

#: Steps into which one unit of a component is cut.
SCALE = 256
#: Components beyond this size would not give scores of 64 bits.
LARGEST = 1 << 20
#: Vectors of one shard, and queries put to it by one task, on average.
SHARD = 10_000
ASKED = 5_000
#: Entries of each list read at first; every further round doubles the depth.
FIRST_DEPTH = 32
FOUND = "query_id bigint, vec_id bigint, score bigint"


class SortedLists:
    """The vectors of one shard in the order of each of their dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, whole = ids[by_id], vectors[by_id]
        # products of doubles are exact as long as the sums stay below 2**53
        exact = whole.shape[1] * float(np.abs(whole).max(initial=0)) ** 2 < 1 << 53
        self.vectors = whole.astype(np.float64) if exact else whole
        self.order = np.ascontiguousarray(np.argsort(whole, axis=0, kind="stable").T)
        self.values = np.take_along_axis(whole.T, self.order, axis=1)

    def best(self, own: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best vectors besides the query's own, ties to the smaller id."""
        size = len(self.ids)
        used = np.flatnonzero(query) if query.any() else np.arange(len(query))
        falling, rising = used[query[used] > 0], used[query[used] <= 0]
        exact = len(query) * float(np.abs(query).max(initial=0)) * float(np.abs(self.values).max(initial=0)) < 1 << 53
        vectors, weights = (self.vectors, query.astype(self.vectors.dtype)) if exact else (self.vectors.astype(np.int64), query)
        met = self.ids == own
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start, depth = 0, min(FIRST_DEPTH, size)
        while start < size:
            read = np.zeros(size, bool)
            read[self.order[falling, size - depth:size - start]] = True
            read[self.order[rising, start:depth]] = True
            new = np.flatnonzero(read & ~met)
            met |= read
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, (vectors[new] @ weights).astype(np.int64)])
            if len(places) > count:
                worst = np.partition(scores, -count)[-count]
                held = np.flatnonzero(scores >= worst)
                held = held[np.lexsort((places[held], -scores[held]))][:count]
                places, scores = places[held], scores[held]
            bound = query[falling] @ self.values[falling, size - depth] + query[rising] @ self.values[rising, depth - 1]
            if len(places) == count and bound < scores.min():
                break
            start, depth = depth, min(2 * depth, size)
        return self.ids[places], scores


def search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    if vectors.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    lists = SortedLists(vectors["id"].to_numpy(), np.stack(vectors["v"].to_numpy()))
    found = [(own, *lists.best(own, query, count)) for own, query in zip(queries["id"], queries["v"])]
    return pd.DataFrame({"query_id": np.repeat([own for own, _, _ in found], [len(ids) for _, ids, _ in found]),
                         "vec_id": np.concatenate([ids for _, ids, _ in found]), "score": np.concatenate([scores for _, _, scores in found])})


def in_steps(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) with components as whole numbers of steps, rounded down; without vectors that hold anything but numbers."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.coalesce(sound, F.lit(False)))
            .select(F.col(key).alias("id"), F.transform(exact, lambda x: F.floor(x * SCALE)).alias("v")))


def largest_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors with the largest inner product for every query, without the query itself.

    Ties go to the smaller id.  Vectors that are missing or empty, or hold a missing or
    not finite component or one of 2**20 or more, take no part; a query meets vectors
    of its own length only.  Of rows repeating an id, equal ones count once.
    """
    shared_root(vectors.sparkSession)
    # of equal vectors only the smallest ids can be among the results
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    held = in_steps(vectors, key, vector).distinct().withColumn("n", first).where(F.col("n") <= count + 1).drop("n").checkpoint()
    asked = in_steps(queries, key, vector).dropDuplicates(["id"]).checkpoint()
    shards, blocks = (-(-max(rows.count(), 1) // each) for rows, each in ((held, SHARD), (asked, ASKED)))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return rows.select("*", F.size("v").alias("length"), F.pmod(F.xxhash64("id"), F.lit(own_parts)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<bigint>")).alias(other))

    keys = ["length", "shard", "block"]
    left = dealt(held, "shard", shards, "block", blocks).repartition(shards * blocks, *keys)
    right = dealt(asked, "block", blocks, "shard", shards).repartition(shards * blocks, *keys)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda v, q: search_shard(v, q, count), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


EMBEDDING_PRODUCTS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id),
r AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score FROM s)
SELECT * FROM r WHERE rank <= 5
"""

"""Repeatable samples: uniform and stratified, both without replacement.

Rows are ranked by a seeded hash of their content, so the same seed on the
same table draws the same rows on any cluster layout.  A sample is a top-k
by that hash with a literal upper bound on k: each task keeps only its own
k best rows (per stratum) before the merge, so no task ever holds more
than k rows of the sample, whatever the table size or stratum skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(df: DataFrame, seed: int) -> Column:
    """Seeded 64-bit hash of every column of the row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def uniform_sample(df: DataFrame, n: Column, seed: int, max_n: int) -> DataFrame:
    """``n`` rows (``n <= max_n``) drawn uniformly without replacement; copies can each be drawn."""
    keyed = df.withColumn("_h", row_hash(df, seed))
    top = keyed.orderBy("_h", *df.columns).limit(max_n)
    # at most max_n rows remain, so numbering them in one task is bounded
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy("_h", *df.columns)))
    return ranked.where(F.col("_r") <= n).drop("_h", "_r")


def largest_remainder(counts: DataFrame, stratum: str, n: Column, total: Column) -> DataFrame:
    """Rows per stratum: floor(n*N_s/N), remaining rows to the largest remainders (ties: smaller stratum, NULL first).

    ``counts`` has one row per stratum (a small table), so its single
    ordered window is cheap.
    """
    # whole numbers throughout, so that equal remainders tie exactly
    share = F.col("_ns") * n
    base = counts.withColumn("_rest", share % total).withColumn("_base", ((share - F.col("_rest")) / total).cast("long"))
    left = n - F.sum("_base").over(Window.partitionBy(F.lit(1)))
    order = Window.orderBy(F.col("_rest").desc(), F.col(stratum).asc_nulls_first())
    return (base.withColumn("_rank", F.row_number().over(order))
            .withColumn("_alloc", F.col("_base") + F.when(F.col("_rank") <= left, 1).otherwise(0))
            .select(stratum, "_alloc"))


def stratified_sample(df: DataFrame, stratum: str, n: Column, seed: int, max_n: int) -> DataFrame:
    """Proportional stratified sample of ``n`` rows (largest-remainder allocation).

    Within a stratum the rows with the smallest seeded hash are drawn.  The
    per-stratum ranking is limited to ``max_n`` rows per stratum with a
    literal bound, which Spark applies per task before the shuffle, so a
    stratum holding a third of the table sends at most ``max_n`` rows per
    task.
    """
    counts = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_ns"))
    total = df.select(F.count(F.lit(1))).scalar()
    alloc = largest_remainder(counts, stratum, n, total)
    keyed = df.withColumn("_h", row_hash(df, seed))
    w = Window.partitionBy(stratum).orderBy("_h", *df.columns)
    ranked = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_n)
    # strata with a non-zero allocation number at most n <= max_n: a bounded broadcast
    alloc = F.broadcast(alloc.where(F.col("_alloc") > 0))
    joined = ranked.join(alloc, ranked[stratum].eqNullSafe(alloc[stratum]))
    return joined.where(F.col("_r") <= F.col("_alloc")).select(*[ranked[c] for c in df.columns])


def dummy_strata(df: DataFrame, seed: int, shares=(("A", 0.4), ("B", 0.3), ("C", 0.3)), column: str = "stratum") -> DataFrame:
    """Adds a made-up stratum for tables without a target: labels by seeded-hash buckets at the given shares."""
    u = row_hash(df, seed).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / float(0x7FFFFFFFFFFFFFFF)
    label, edge = F.lit(shares[-1][0]), 0.0
    bounds = []
    for name, share in shares[:-1]:
        edge += share
        bounds.append((name, edge))
    for name, upper in reversed(bounds):
        label = F.when(u < upper, name).otherwise(label)
    return df.withColumn(column, label)

"""Choosing training text by importance resampling.

Two generative models over hashed word n-grams, one of the wanted text and one
of the raw text, give every document an importance weight: the logarithm of
the ratio of its probabilities, per n-gram.  Adding Gumbel noise to the weights and taking
the largest draws documents without replacement, in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import bring_back, set_aside
from wharf.llm.textbytes import PIECE, bounded_sample, pieces, sum_vectors
from wharf.operators.ordering import global_positions
from wharf.session import shared_root
from wharf.sources.tables import read_table

BUCKET_BITS = 17
#: Occurrences that the raw model adds to every bucket of the wanted one.
PRIOR = 4.0
#: Documents of each label that the models and the sample size are fitted on, at most.
EXAMPLES = 40_000
#: Weights are divided by this before the Gumbel noise is added; a smaller one leaves less to chance.
TEMPERATURE = 0.02

#: 0 for white space and control characters, 1 for letters, digits and bytes outside ASCII, 2 for other signs.
KIND = np.array([0 if b <= 32 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_BASE = 6364136223846793005
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(2 * PIECE, _BASE, np.uint64)))
_INVERSES = np.cumprod(np.append(np.uint64(1), np.full(2 * PIECE, pow(_BASE, -1, 1 << 64), np.uint64)))
_REPEAT = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of texts, and the first entry of each text.

    A word that repeats the one before it counts as a repetition, not as itself.
    """
    kind = KIND[data]
    edge = np.ones(len(data), bool)
    edge[1:] = kind[1:] != kind[:-1]
    edge[starts] = True
    first = np.flatnonzero(edge)
    end = np.append(first[1:], len(data))
    real = kind[first] > 0
    first, end = first[real], end[real]
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)]))
    word = (sums[end] - sums[first]) * _INVERSES[first]
    text_first = np.searchsorted(first, starts)
    follows = np.ones(len(word), bool)
    follows[text_first[text_first < len(word)]] = False
    before = np.append(np.uint64(0), word[:-1])
    word = np.where(follows & (word == before), _REPEAT, word)
    before = np.where(follows, np.append(np.uint64(0), word[:-1]), np.uint64(1))
    both = np.stack([word, before * np.uint64(0xC2B2AE3D27D4EB4F) + word], axis=1).ravel()
    both ^= both >> np.uint64(32)
    return (both * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS), 2 * text_first


@dataclass(frozen=True)
class ImportanceModel:
    """Log-ratio of every bucket's probability in the wanted and in the raw text."""

    log_ratio: np.ndarray


def fit_importance(docs: DataFrame, wanted: Column, text: str = "text") -> ImportanceModel:
    """Both models from all rows: ``wanted`` marks those that the wanted text consists of."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            chosen = np.array(batch.column(1).to_pylist(), bool)
            for data, starts, rows in pieces(batch.column(0)):
                buckets, first = gram_buckets(data, starts)
                own = np.repeat(chosen[rows], np.diff(np.append(first, len(buckets))))
                totals[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
                totals[1] += np.bincount(buckets[own], minlength=1 << BUCKET_BITS)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"name": n, "part": part, "vector": v.tobytes()} for n, v in zip(("raw", "wanted"), totals, strict=True)],
                                         schema=pa.schema([("name", pa.string()), ("part", pa.int32()), ("vector", pa.binary())]))

    marked = docs.select(text, F.coalesce(wanted, F.lit(False)).alias("wanted")).where(F.col(text).isNotNull())
    sums = sum_vectors(marked.mapInArrow(count, "name string, part int, vector binary"))
    none = np.zeros(1 << BUCKET_BITS)
    raw, chosen = sums.get("raw", none).astype(float), sums.get("wanted", none).astype(float)
    if not chosen.any():
        return ImportanceModel(none.astype(np.float32))
    # the share that half of the wanted text's n-grams exceed: with it, such text weighs about 0 at any length
    share = np.divide(chosen, raw, out=np.zeros_like(raw), where=raw > 0)
    order = np.argsort(share)
    usual = share[order][np.searchsorted(np.cumsum(chosen[order]), chosen.sum() / 2)]
    # the wanted model leans on the raw one, so n-grams too rare to judge have a ratio near one, and an n-gram's occurrence in the text that is weighed says nothing
    return ImportanceModel(np.log((chosen + PRIOR) / (usual * np.maximum(raw - 1, 0) + PRIOR)).astype(np.float32))


def importance(spark: SparkSession, text: str, model: ImportanceModel) -> Column:
    """Log importance weight of each text per n-gram; a missing or blank text has none (null)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratio = shared.value.log_ratio
        for batch in batches:
            total, grams = np.zeros(len(batch)), np.zeros(len(batch))
            for data, starts, rows in pieces(batch):
                buckets, first = gram_buckets(data, starts)
                sums = np.append(0, np.cumsum(ratio[buckets], dtype=float))
                ends = np.append(first[1:], len(buckets))
                np.add.at(total, rows, sums[ends] - sums[first])
                np.add.at(grams, rows, ends - first)
            yield pa.array(total / np.maximum(grams, 1), mask=grams == 0)

    return weigh(F.col(text))


def sampling_key(weight: Column, identity: Column, seed: int = 0) -> Column:
    """Scaled weight plus Gumbel noise; the noise depends on the row's identity and the seed alone."""
    uniform = (F.pmod(F.xxhash64(identity, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight / TEMPERATURE - F.log(-F.log(uniform))


def last_key(keys: DataFrame, count: int) -> float:
    """The smallest of the ``count`` largest sampling keys; rows that tie with it are drawn too."""
    if count < 1:
        return float("inf")
    ranked = global_positions(keys.where(F.col("key").isNotNull()).select((-F.col("key")).alias("order")), ["order"])
    row = ranked.where(F.col("_pos") <= count).agg(F.max("order").alias("order")).first()
    return float("inf") if row["order"] is None else -row["order"]


def labelled_examples(labels: DataFrame) -> DataFrame:
    """At most ``EXAMPLES`` documents of either quality, drawn by a hash of their ids.

    A document labelled more than once has its lowest quality and counts as
    toxic if any of its labels says so; toxic text is never wanted.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"), F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic"))
    wanted, rejected = (bounded_sample(known.where(which), "doc_id", EXAMPLES // 2) for which in ("good and toxic = 0", "not good"))
    return wanted.unionByName(rejected).select(F.col("doc_id").alias("_example"), F.col("good").alias("_good"))


def weigh_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """``docs`` with ``_key``, its sampling key, and the key from which documents are drawn.

    As many documents are drawn as there are ones that weigh more than the
    middle between the lightest wanted and the heaviest rejected examples
    (leaving out one in two hundred of each).  Without rejected examples,
    twice the weight of the lightest wanted ones is the limit; without wanted
    ones all documents weigh the same, and those that have words are drawn.
    """
    examples = labelled_examples(labels).checkpoint()
    marked = docs.join(F.broadcast(examples), docs["doc_id"] == examples["_example"], "left")
    model = fit_importance(marked, F.col("_good"))
    weighed = docs.withColumn("_weight", importance(spark, "text", model)).withColumn("_key", sampling_key(F.col("_weight"), F.col("doc_id")))
    keys = weighed.select("doc_id", "_weight", F.col("_key").alias("key")).checkpoint()
    known = keys.join(F.broadcast(examples), F.col("doc_id") == F.col("_example")).where("_weight is not null")
    edge = known.agg(F.percentile_approx(F.when(F.col("_good"), F.col("_weight")), 0.005, 100_000).alias("light"),
                     F.percentile_approx(F.when(~F.col("_good"), F.col("_weight")), 0.995, 100_000).alias("heavy")).first()
    if edge["light"] is None:
        limit = float("-inf")
    else:
        limit = 2 * min(edge["light"], 0.0) if edge["heavy"] is None else (edge["light"] + edge["heavy"]) / 2
    return weighed, last_key(keys, keys.where(F.col("_weight") >= limit).count())


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight and sampling key of every document, and whether it is drawn."""
    shared_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighed, last = weigh_documents(spark, docs, read_table(spark, data_dir, "labels"))
    return weighed.select("doc_id", F.col("_weight").alias("log_weight"), F.col("_key").alias("sampling_key"),
                          F.coalesce(F.col("_key") >= last, F.lit(False)).alias("kept"))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the resampling draws; ones without words are never drawn."""
    shared_root(spark)
    weighed, last = weigh_documents(spark, set_aside(docs, "doc_id", "text"), read_table(spark, data_dir, "labels"))
    return bring_back(weighed.where(F.col("_key") >= last), docs.columns)

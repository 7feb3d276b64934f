"""Languages of a text as a mixture, estimated by expectation-maximisation.

Every language is a distribution over hashed byte n-grams.  A text is cut into
short stretches; expectation-maximisation finds the shares of the languages
that make its stretches most likely, and a penalty per language decides how
many of them the text needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.textbytes import pieces, sum_vectors
from wharf.sources.tables import read_table

GRAM = 4
BUCKETS = 1 << 15
#: N-grams per stretch of text.
STRETCH = 96
ROUNDS = 12
#: Weight of the penalty for one more language (0.5 is the Bayesian information criterion).
PENALTY = 1.0

LANGUAGES = "array<struct<lang:string,share:double>>"
LANGUAGES_ARROW = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
#: Upper-case ASCII letters as lower case, other ASCII characters that are not letters as spaces.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte; the last ones run into what follows."""
    letters = LETTERS[data]
    code = letters.copy()
    for k in range(1, GRAM):
        code[:-k] |= letters[k:] << np.uint32(8 * k)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every n-gram bucket for every language."""

    names: list[str]
    log_p: np.ndarray


def fit_languages(examples: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from all rows that have a text and a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist())
            for data, starts, rows in pieces(batch.column(0), GRAM - 1):
                buckets, ends = gram_buckets(data), np.append(starts[1:], len(data))
                for name in set(names[rows].tolist()):
                    own = [buckets[a:max(a, b - GRAM + 1)] for a, b, r in zip(starts, ends, rows, strict=True) if names[r] == name]
                    totals[name] = totals.get(name, 0) + np.bincount(np.concatenate(own), minlength=BUCKETS)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"name": k, "part": part, "vector": v.astype(np.int64).tobytes()} for k, v in totals.items()],
                                         schema=pa.schema([("name", pa.string()), ("part", pa.int32()), ("vector", pa.binary())]))

    known = examples.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = sum_vectors(known.mapInArrow(count, "name string, part int, vector binary"))
    names = sorted(counts)
    smoothed = np.array([counts[n] + 0.5 for n in names]).reshape(len(names), BUCKETS)
    return LanguageModel(names, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32))


def stretch_likelihoods(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(text row of each stretch, log-likelihood of each stretch by language)."""
    rows_out, scores = [np.empty(0, np.int64)], [np.empty((0, len(model.names)))]
    for data, starts, rows in pieces(texts, GRAM - 1):
        buckets, sizes = gram_buckets(data), np.diff(np.append(starts, len(data)))
        whole = np.ones(len(data), bool)  # n-grams that end inside their text; a shorter text keeps its first
        for k in range(1, GRAM):
            whole[(starts + sizes - k)[sizes > k]] = False
        cuts = [np.arange(s, s + max(n - GRAM + 1, 1), STRETCH) for s, n in zip(starts, sizes, strict=True)]
        at = np.concatenate(cuts)
        rows_out.append(np.repeat(rows, [len(c) for c in cuts]))
        scores.append(np.stack([np.add.reduceat(np.where(whole, p[buckets], 0), at) for p in model.log_p], axis=1))
    return np.concatenate(rows_out), np.concatenate(scores).astype(float)


def fit_shares(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood they reach."""
    text = np.repeat(np.arange(len(first)), sizes)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        with np.errstate(divide="ignore"):
            joint = scores + np.log(shares)[text]
        top = joint.max(axis=1, keepdims=True)
        weight = np.exp(joint - top)
        total = weight.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weight / total, first) / sizes[:, None]
    return shares, np.add.reduceat((top + np.log(total))[:, 0], first)


def mixtures(text_of: np.ndarray, scores: np.ndarray, texts: int) -> np.ndarray:
    """Language shares of every text; a text without stretches has none."""
    out = np.zeros((texts, scores.shape[1]))
    if not len(scores):
        return out
    present, first, sizes = np.unique(text_of, return_index=True, return_counts=True)
    alone = np.add.reduceat(scores, first)
    best = alone.argmax(axis=1)
    out[present, best] = 1
    # where every stretch prefers the same language, no mixture is more likely than that language
    mixed = np.flatnonzero(np.add.reduceat(scores.argmax(axis=1) != np.repeat(best, sizes), first))
    if not len(mixed):
        return out
    keep = np.isin(np.repeat(np.arange(len(first)), sizes), mixed)
    scores, sizes = scores[keep], sizes[mixed]
    first = np.append(0, np.cumsum(sizes)[:-1])
    order = (-fit_shares(scores, first, sizes, np.ones((len(mixed), scores.shape[1])))[0]).argsort(axis=1)
    reached = alone[mixed, best[mixed]]
    for count in range(2, scores.shape[1] + 1):
        allowed = np.zeros((len(mixed), scores.shape[1]))
        np.put_along_axis(allowed, order[:, :count], 1, axis=1)
        shares, likelihood = fit_shares(scores, first, sizes, allowed)
        better = likelihood - PENALTY * (count - 1) * np.log(sizes * STRETCH) > reached
        if not better.any():
            break
        out[present[mixed[better]]] = shares[better]
        reached = np.where(better, likelihood - PENALTY * (count - 1) * np.log(sizes * STRETCH), reached)
    return out


def language_shares(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """Languages of each text with their shares, largest first (ties by name).

    A missing text, one without a letter, and any text under a model without
    languages have an empty list.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(LANGUAGES)
    def estimate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for batch in batches:
            shares = mixtures(*stretch_likelihoods(batch, fitted), len(batch)) if fitted.names else np.zeros((len(batch), 0))
            yield pa.array([[{"lang": fitted.names[k], "share": float(row[k])} for k in np.argsort(-row, kind="stable") if row[k] > 0]
                            for row in shares], type=LANGUAGES_ARROW)

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return estimate(lettered)


def main_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, from a model of two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_shares(spark, "text", model).alias("languages"))
    main = F.try_element_at("languages", F.lit(1))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"))

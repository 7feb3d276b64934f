"""Texts that share most of their word n-grams, joined along chosen paths.

Every text is a set of word n-grams, embedded as a row of min-hashes.  A path
begins with all texts and is split on a sampled min-hash, so texts stay
together as long as they share the sampled token.  Buckets that are still large
are split again, a few times at most; what stays together then is compared
block by block.  Independent runs are repeated until a pair at the similarity
limit is missed with a small probability only.

All pairs of a bucket are compared.  A pair belongs to the first run that
brings it together, so each is counted once and only sums per text leave a
bucket, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.decontamination import WORD_BYTES
from wharf.llm.textbytes import pieces
from wharf.session import shared_root
from wharf.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Min-hashes of a text.
HASHES = 128
#: Texts that share less of their min-hashes are not similar.
POSSIBLE = 0.67
#: Independent runs, and splits of a run at most: a pair at the limit is missed by all runs once in 5000 times after the last split, and practically never after the first.
RUNS = 12
SPLITS = 3
#: Texts in a bucket that is not split further, and in a block of a larger one.
BUCKET = 500
#: Pairs compared at once, and word runs of a bucket counted at once.
PAIRS = 50_000
COLUMNS = 4096

_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.frombuffer(WORD_BYTES, np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``WORDS`` words, and the number of them in each text; a shorter text has one run."""
    letters = _BYTES[data]
    inside = letters != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts] = inside[starts]
    at = np.flatnonzero(begins)
    text = np.searchsorted(starts, at, side="right") - 1
    # a word's hash: its bytes, each weighed by its distance from the word's first byte
    place = np.arange(len(data)) - at[np.maximum(np.cumsum(begins) - 1, 0)] if len(at) else np.zeros(len(data), int)
    value = np.where(inside, mix((letters.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _BASE), np.uint64(0))
    word = mix(np.add.reduceat(value, at)) if len(at) else np.empty(0, np.uint64)
    counts = np.bincount(text, minlength=len(starts))
    first = np.append(0, np.cumsum(counts)[:-1])
    run = np.zeros(len(word), np.uint64)
    for k in range(WORDS):
        own = np.arange(len(word)) + k < (first + counts)[text]
        run[own] += word[np.flatnonzero(own) + k] * np.uint64(2 * k + 3) ** np.uint64(7)
    number = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    keep = np.arange(len(word)) - first[text] < number[text]
    return mix(run[keep]), number


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Min-hashes, a digest of the run of shingles and the number of shingles of every text."""
    least = np.full((len(texts), HASHES), np.iinfo(np.uint32).max, np.uint32)
    digest, total = np.zeros((len(texts), 2), np.uint64), np.zeros(len(texts), np.int64)
    for data, starts, rows in pieces(texts):
        found, number = shingles(data, starts)
        some = np.flatnonzero(number)
        if not len(some):
            continue
        first, own = np.append(0, np.cumsum(number[some])[:-1]), rows[some]
        for k, factor in enumerate(_FACTORS):
            np.minimum.at(least[:, k], own, np.minimum.reduceat(((found * factor) >> np.uint64(32)).astype(np.uint32), first))
        order = (np.arange(len(found)) - np.repeat(first, number[some]) + total[np.repeat(own, number[some])]).astype(np.uint64)
        for k in range(2):
            np.add.at(digest[:, k], own, np.add.reduceat(mix(found + (order + np.uint64(1)) * _FACTORS[k]), first))
        np.add.at(total, own, number[some])
    return least, digest, total


def text_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, digest, hashes) of every text; both are null for texts without words."""
    @F.arrow_udf("struct<digest:binary,hashes:binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            least, digest, total = signatures(batch)
            none = total == 0
            yield pa.StructArray.from_arrays([pa.array([None if n else d.tobytes() for d, n in zip(digest, none, strict=True)], pa.binary()),
                                              pa.array([None if n else h.tobytes() for h, n in zip(least, none, strict=True)], pa.binary())], ["digest", "hashes"])

    return docs.select(F.col(key).alias("key"), sign(text).alias("s")).select("key", "s.digest", "s.hashes")


def matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def chosen_paths(hashes: pa.Array) -> pa.Array:
    """The paths of a text after every split of every run; texts on the same path are split on the same token."""
    own = np.frombuffer(b"".join(hashes.to_pylist()), np.uint32).reshape(-1, HASHES).astype(np.uint64)
    out = np.empty((len(own), RUNS, SPLITS), np.int64)
    for run in range(RUNS):
        at, token = np.full(len(own), run + 1, np.uint64), np.full(len(own), run)
        for split in range(SPLITS):
            at = mix(mix(at * _BASE) + mix(own[np.arange(len(own)), token] + np.uint64(1)))
            out[:, run, split] = at.view(np.int64)
            token = RUNS + (mix(at) % np.uint64(HASHES - RUNS)).astype(int)
    return pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * RUNS * SPLITS, out.ravel())


def bucket_cells(sets: DataFrame) -> DataFrame:
    """Rows of (key, hashes, copies) dealt to the cells in which they are compared.

    Adds ``cell``, ``side``, ``run`` and ``buckets``, the text's bucket in every
    run.  A cell is a bucket or two blocks of a large one; texts of the same
    side are compared in another cell.
    """
    state = sets.select("key", F.posexplode(F.arrow_udf(chosen_paths, "array<bigint>")("hashes")).alias("step", "path"))
    sizes = state.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    steps = state.join(sizes, "path").groupBy("key").agg(F.collect_list(F.struct("step", "path", "size")).alias("steps"))

    def is_end(s: Column) -> Column:
        begins = (s["step"] % SPLITS == 0) | F.exists("steps", lambda t: (t["step"] == s["step"] - 1) & (t["size"] > BUCKET))
        return begins & ((s["size"] <= BUCKET) | (s["step"] % SPLITS == SPLITS - 1))

    ends = steps.select("key", F.filter("steps", is_end).alias("ends"))
    by_run = F.map_from_entries(F.transform("ends", lambda s: F.struct(F.floor(s["step"] / SPLITS).cast("int"), s["path"])))
    # a text that is alone in a run has a bucket of its own there
    buckets = ends.withColumn("by_run", by_run).select("key", "ends", F.transform(F.array(*map(F.lit, range(RUNS))), lambda run: F.coalesce(F.try_element_at("by_run", run), "key")).alias("buckets"))
    blocks = F.when(F.col("end.size") > BUCKET, F.ceil(F.col("end.size") / BUCKET)).otherwise(1).cast("bigint")
    dealt = buckets.select("key", "buckets", F.explode("ends").alias("end")).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("end.path", F.least("block", other), F.greatest("block", other)).alias("cell"), F.when(other == F.col("block"), F.col("key")).otherwise(F.col("block")).alias("side")))
    return dealt.select("key", "buckets", F.floor(F.col("end.step") / SPLITS).cast("int").alias("run"), F.explode(cells).alias("c")).select("key", "buckets", "run", "c.*").join(sets, "key")


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by cell, in frames that end with a cell."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = batch["cell"] == batch["cell"].iloc[-1]  # may go on in the next batch
        rest = batch[last]
        if not last.all():
            yield batch[~last].reset_index(drop=True)
    if rest is not None:
        yield rest.reset_index(drop=True)


def starts_of_cells(rows: pd.DataFrame) -> np.ndarray:
    return np.flatnonzero(np.append(True, np.diff(rows["cell"].to_numpy()) != 0))


def first_meetings(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that are compared in their cell and were together in no earlier run."""
    first, side, buckets = starts_of_cells(rows), rows["side"].to_numpy(), np.stack(rows["buckets"].to_list())
    earlier = np.arange(RUNS) < rows["run"].to_numpy()[:, None]
    sizes = np.diff(np.append(first, len(rows)))
    for size in np.unique(sizes[sizes > 1]):  # cells of one size at once
        i, j = np.triu_indices(size, 1)
        own = first[sizes == size]
        step = max(1, PAIRS // len(i))
        for at in range(0, len(own), step):
            for part in range(0, len(i), PAIRS):
                a, b = ((own[at:at + step, None] + k[part:part + PAIRS]).ravel() for k in (i, j))
                new = (side[a] != side[b]) & ~((buckets[a] == buckets[b]) & earlier[a]).any(axis=1)
                yield a[new], b[new]


def possible_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose min-hashes are like those of another text that they first meet in this cell."""
    for rows in whole_cells(batches):
        hashes, found = matrix(rows["hashes"]), np.zeros(len(rows), bool)
        for a, b in first_meetings(rows):
            near = (hashes[a] == hashes[b]).mean(axis=1) >= POSSIBLE
            found[a[near]] = found[b[near]] = True
        yield rows.loc[found, ["cell", "side", "run", "buckets", "key", "copies"]]


def word_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word runs of every text."""
    out: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for data, starts, rows in pieces(texts):
        found, number = shingles(data, starts)
        for row, part in zip(rows, np.split(found, np.cumsum(number)[:-1]), strict=True):
            out[row].append(part)
    return [np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64) for parts in out]


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """For all pairs of sets, whether their exact similarity reaches the limit."""
    sizes = np.array([len(s) for s in sets])
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), held_by > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for at in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [at, at + COLUMNS]))
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - at)), np.float32)
        part[row[own], column[own] - at] = 1
        both += part @ part.T
    return (both >= SIMILARITY * (sizes[:, None] + sizes - both)) & (both > 0)


def tree(links: np.ndarray) -> np.ndarray:
    """For every node, the one before it in a tree through its group; the first is its own."""
    before, open_ = np.arange(len(links)), np.ones(len(links), bool)
    for root in range(len(links)):
        queue = [root] if open_[root] else []
        open_[root] = False
        for at in queue:
            new = np.flatnonzero(links[at] & open_)
            open_[new] = False
            before[new] = at
            queue.extend(new.tolist())
    return before


def confirmed_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(a, b, links): a text, a similar one (itself, if there is none before it) and the copies of all similar ones first met in the cell."""
    for rows in whole_cells(batches):
        first = starts_of_cells(rows)
        for at, end in zip(first, np.append(first[1:], len(rows)), strict=True):
            own = rows.iloc[at:end]
            similar, links = similar_pairs(word_sets(pa.array(own["body"], pa.large_string()))), np.zeros((end - at, end - at), bool)
            for a, b in first_meetings(own):
                links[a, b] = links[b, a] = similar[a, b]
            key = own["key"].to_numpy()
            yield pd.DataFrame({"a": key, "b": key[tree(links)], "links": links @ own["copies"].to_numpy()})


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, group, links) of every row of ``docs``; ``key`` is a column of integers.

    ``group`` is the smallest key among all texts that are joined by a chain of
    links; a link means that two texts share at least ``SIMILARITY`` of their
    word runs.  ``links`` counts the other rows with the same words and those
    of linked texts.  A missing text or one without words is alone.  Rows that
    repeat a key count as copies.
    """
    shared_root(docs.sparkSession)
    members = text_sets(docs, key, text).checkpoint()
    texts = members.where("digest is not null").groupBy("digest").agg(F.min("key").alias("text"), F.first("hashes").alias("hashes"), F.count("*").alias("copies")).checkpoint()
    cells = bucket_cells(texts.select(F.col("text").alias("key"), "hashes", "copies"))
    possible = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        possible_texts, "cell bigint, side bigint, run int, buckets array<bigint>, key bigint, copies bigint").checkpoint()
    bodies = docs.select(F.col(key).alias("key"), F.col(text).alias("body")).join(possible.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    found = possible.join(bodies, "key").repartition("cell").sortWithinPartitions("cell").mapInPandas(confirmed_links, "a bigint, b bigint, links bigint").checkpoint()
    links = found.where("a != b").select("a", "b")
    copies = texts.select("text", "copies")
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = copies.join(components(links), F.col("text") == F.col("node"), "left").drop("node").join(linked, F.col("text") == F.col("node"), "left").select(
        "text", F.coalesce("component", "text").alias("group"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    named = members.select("key", "digest").join(texts.select("digest", "text"), "digest", "left").join(groups, "text", "left")
    return named.select(F.col("key").alias(key), F.coalesce("group", "key").alias("group"), F.coalesce("links", F.lit(0)).alias("links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of links of every document."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    firsts = similar_groups(docs.select("doc_id", "text")).where(F.col("doc_id") == F.col("group")).select("doc_id")
    return docs.join(firsts.distinct(), "doc_id", "left_semi").select(*docs.columns)

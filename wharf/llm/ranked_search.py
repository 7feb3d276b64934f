"""Ranked word search over whole documents, with Block-Max MaxScore.

An index holds, for every shard of documents and every term, the documents with
the term and its occurrences there, packed in blocks of 256 documents.  Each block
keeps the few (occurrences, length of document) pairs that can give its highest
score, so that the index stays right when the collection grows.

A search takes the lists of a query in the order of the most that they can add to
a score.  Lists that together cannot lift a document above the worst result held
are not walked: the other lists name the candidates, and a candidate is looked up
in them only where the maxima of its blocks leave it a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import shared_root
from wharf.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Terms are runs of ASCII letters and digits and of all signs beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of terms, A to Z in lower case; a space for any other byte.
KEPT = bytes(b if b > 127 or chr(b) in LOWER + "0123456789" else b + 32 if chr(b) in UPPER else 32 for b in range(256))

BLOCK = 256
#: Documents and bytes of text after which a shard is closed.
SHARD_DOCUMENTS = 1 << 15
SHARD_BYTES = 1 << 25
#: Bytes of a text split at once, and occurrences gathered before they are added up.
PIECE = 1 << 22
GATHERED = 1 << 22
#: Hash values by which terms are chosen for an index; as many rows at most tell which ones are asked for.
MARKS = 1 << 18
#: Queries put to a shard by one task, on average, and blocks searched at once.
QUERIES = 1000
WIDEST = 32

INDEX = ("shard bigint, term binary, found bigint, words bigint, ids binary, lengths binary, "
         "places binary, counts binary, width int, blocks binary, ends binary, tops binary")
FOUND = "query bigint, doc_id bigint, score bigint"


class Terms(dict):
    """A number for every term of a shard; -1 for those outside ``marks``."""

    def __init__(self, marks: np.ndarray | None):
        super().__init__()
        self.marks, self.names = marks, []

    def __missing__(self, term: bytes) -> int:
        self[term] = -1
        if self.marks is None or self.marks[crc32(term) % MARKS]:
            self[term] = len(self.names)
            self.names.append(term)
        return self[term]


class Shard:
    """Counts the terms of documents until enough have come together for one shard of the index."""

    def __init__(self, number: int, marks: np.ndarray | None):
        self.number, self.terms = number, Terms(marks)
        self.ids, self.lengths, self.bytes = [], [], 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.new, self.waiting = [], 0

    def add(self, doc: int, text: str) -> None:
        data = text.encode("utf-8", "replace").translate(KEPT)
        start, length = 0, 0
        while start < len(data):
            end = data.find(b" ", start + PIECE)
            end = len(data) if end < 0 else end
            words = data[start:end].split()
            numbers = np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words))
            self.new.append(numbers[numbers >= 0] * SHARD_DOCUMENTS + len(self.ids))
            self.waiting += len(words)
            start, length = end, length + len(words)
            if self.waiting > GATHERED:
                self.add_up()
        self.bytes += len(data)
        if length:
            self.ids.append(doc)
            self.lengths.append(length)

    def add_up(self) -> None:
        keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *self.new]), return_counts=True)
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        self.new, self.waiting = [], 0

    def full(self) -> bool:
        return len(self.ids) == SHARD_DOCUMENTS or self.bytes >= SHARD_BYTES

    def rows(self) -> pd.DataFrame:
        """One row about the documents, in the order of their ids, and one for each term."""
        self.add_up()
        by_id = np.argsort(self.ids, kind="stable")
        ids, lengths, place_of = np.array(self.ids, np.int64)[by_id], np.array(self.lengths, np.int64)[by_id], np.argsort(by_id)
        rows = [(self.number, None, len(ids), int(lengths.sum()), ids.tobytes(), lengths.tobytes(), *[None] * 6)]
        term, place = self.keys // SHARD_DOCUMENTS, place_of[self.keys % SHARD_DOCUMENTS]
        order = np.lexsort((place, term))
        term, place, counts = term[order], place[order], self.counts[order]
        # a block of a term starts where either changes
        starts = np.flatnonzero(np.diff(term * SHARD_DOCUMENTS + place // BLOCK, prepend=-1))
        block_term, blocks, ends = term[starts], place[starts] // BLOCK, np.append(starts[1:], len(term))[:len(starts)]
        # by falling counts in each block, only ever shorter documents can score higher
        own = np.repeat(np.arange(len(starts)), ends - starts)
        falling = np.lexsort((lengths[place], -counts, own))
        shortest = lengths[place[falling]] - own[falling] * (1 << 40)
        highest = falling[np.diff(np.minimum.accumulate(shortest), prepend=1 << 62) < 0] if len(falling) else falling
        tops = np.stack([blocks[own[highest]], counts[highest], lengths[place[highest]]], axis=1)

        firsts, first_blocks, first_tops = (np.searchsorted(of, np.arange(len(self.terms.names) + 1)) for of in (term, block_term, term[highest]))
        for i, name in enumerate(self.terms.names):
            a, b, c, d = firsts[i], firsts[i + 1], first_blocks[i], first_blocks[i + 1]
            kind = np.min_scalar_type(counts[a:b].max())
            rows.append((self.number, name, b - a, None, None, None, (place[a:b] % BLOCK).astype(np.uint8).tobytes(), counts[a:b].astype(kind).tobytes(), kind.itemsize,
                         blocks[c:d].astype(np.uint8).tobytes(), (ends[c:d] - a).astype(np.uint32).tobytes(), tops[first_tops[i]:first_tops[i + 1]].tobytes()))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in INDEX.split(", ")])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", terms: DataFrame | None = None) -> DataFrame:
    """Index of whole texts, for all terms or those in the column ``term`` of ``terms`` (and a few others).

    Documents without an id or without a term are left out.
    """
    marks = None
    if terms is not None:
        asked = terms.select((F.crc32("term") % MARKS).cast("int").alias("mark")).distinct().toPandas()
        marks = np.zeros(MARKS, bool)
        marks[asked["mark"].to_numpy(int)] = True

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        shard = Shard(number, marks)
        for frame in frames:
            for doc, words in zip(frame["id"], frame["text"]):
                shard.add(doc, words)
                if shard.full():
                    yield shard.rows()
                    number += 1
                    shard = Shard(number, marks)
        if shard.ids:
            yield shard.rows()

    return docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).mapInPandas(index, INDEX)


class Collection:
    """What scores need to know of all documents: how many there are, and how many terms they have."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def gain(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to a document's score: more with its occurrences, less with the document's length."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * (10 + 90 * lengths * self.documents // self.words))


class TermList:
    """The documents of a shard with one term."""

    def __init__(self, row, weight: int, lengths: np.ndarray, collection: Collection):
        self.weight, self.lengths, self.collection = weight, lengths, collection
        self.places, self.counts = np.frombuffer(row.places, np.uint8), np.frombuffer(row.counts, f"u{int(row.width)}")
        self.blocks, self.ends = np.frombuffer(row.blocks, np.uint8).astype(np.int64), np.frombuffer(row.ends, np.uint32).astype(np.int64)
        self.sizes = np.diff(self.ends, prepend=0)
        blocks, counts, sizes = np.frombuffer(row.tops, np.int64).reshape(-1, 3).T
        #: The most that the term adds to a score in each block.
        self.most = np.zeros(-(-len(lengths) // BLOCK), np.int64)
        np.maximum.at(self.most, blocks, weight * collection.gain(counts, sizes))

    def unpack(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents in the wanted blocks, ascending, and what the term adds to their scores."""
        chosen = np.flatnonzero(wanted[self.blocks])
        sizes = self.sizes[chosen]
        at = np.repeat(self.ends[chosen] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        places = np.repeat(self.blocks[chosen] * BLOCK, sizes) + self.places[at]
        return places, self.weight * self.collection.gain(self.counts[at].astype(np.int64), self.lengths[places])


def best_documents(lists: list[TermList], blocks: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``count`` documents that score highest above 0, best first; ties to the first place."""
    lists = sorted(lists, key=lambda one: one.most.max())
    together = np.cumsum([one.most.max() for one in lists])
    places, scores, beat = np.empty(0, np.int64), np.empty(0, np.int64), 0
    start, width = 0, 1
    while start < blocks:
        needed = int(np.searchsorted(together, beat, "right"))  # the lists before it cannot beat the worst result
        if needed == len(lists):
            break
        end = min(start + width, blocks)
        wanted = np.zeros(blocks, bool)
        wanted[start:end] = True
        sums = np.zeros((end - start) * BLOCK, np.int64)
        for one in lists[needed:]:
            at, gains = one.unpack(wanted)
            sums[at - start * BLOCK] += gains
        found = np.flatnonzero(sums)
        held, found = sums[found], found + start * BLOCK
        chance = np.sum([one.most for one in lists[:needed]], axis=0)[found // BLOCK] if needed else np.zeros(len(found), np.int64)
        for one in reversed(lists[:needed]):
            left = held + chance > beat
            found, held, chance = found[left], held[left], chance[left] - one.most[found[left] // BLOCK]
            if not len(found):
                break
            wanted[:] = False
            wanted[found // BLOCK] = True
            at, gains = one.unpack(wanted)
            nearest = np.searchsorted(at, found)
            there = np.flatnonzero(np.append(at, -1)[nearest] == found)
            held[there] += gains[nearest[there]]
        places, scores = np.concatenate([places, found]), np.concatenate([scores, held])
        best = np.lexsort((places, -scores))[:count]
        places, scores = places[best], scores[best]
        if len(scores) == count:
            beat = int(scores[-1])
        start, width = end, min(2 * width, WIDEST)
    return places, scores


def search_shard(rows: pd.DataFrame, collection: Collection, count: int) -> pd.DataFrame:
    """The best documents of one shard for each query; ``rows`` are the shard's, each term with the queries that have it."""
    about = rows[rows["term"].isna()].iloc[0]
    ids, lengths = np.frombuffer(about["ids"], np.int64), np.frombuffer(about["lengths"], np.int64)
    asked: dict[int, list[TermList]] = {}
    for row in rows[rows["term"].notna()].itertuples():
        one = TermList(row, int(row.weight), lengths, collection)
        for query in row.queries:
            asked.setdefault(query, []).append(one)
    found = [(query, *best_documents(lists, -(-len(ids) // BLOCK), count)) for query, lists in asked.items()]
    return pd.concat([pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64"),
                      *[pd.DataFrame({"query": query, "doc_id": ids[places], "score": scores}) for query, places, scores in found if len(places)]])


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(item, query, term): every term of each query once, and a number for the query; rows with the same key are one query."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)).cast("array<binary>")
    named = queries.select(F.struct(F.col(key)).alias("item"), F.explode(words).alias("term"))
    numbered = named.groupBy("item").agg(F.collect_set("term").alias("terms")).select("item", F.monotonically_increasing_id().alias("query"), "terms").checkpoint()
    return numbered.select("item", "query", F.explode("terms").alias("term"))


def search(index: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """(query, doc_id, score): the ``count`` best documents for each query of ``terms``, ties to the smaller id."""
    about = index.where(F.col("term").isNull())
    size = about.agg(F.count("*").alias("shards"), F.sum("found").alias("documents"), F.sum("words").alias("words")).first()
    collection = Collection(size["documents"] or 0, size["words"] or 1)
    groups = -(-max(terms.select("query").distinct().count(), 1) // QUERIES)
    rarity = (2.0 * collection.documents + 2) / (2 * F.sum("found") + 1)
    weights = index.where(F.col("term").isNotNull()).groupBy("term").agg(F.floor(1000 * F.log(rarity)).alias("weight"))
    asked = terms.join(weights, "term").groupBy("term", "weight", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group")).agg(F.collect_list("query").alias("queries"))
    everywhere = about.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))
    rows = index.join(asked, "term").unionByName(everywhere, allowMissingColumns=True).repartition(max(size["shards"] * groups // 2, 1), "shard", "group")
    found = rows.groupBy("shard", "group").applyInPandas(lambda shard: search_shard(shard, collection, count), FOUND)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", count: int = 10) -> DataFrame:
    """(key, rank, doc_id, score): the documents that score highest for each query, at most ``count`` and only above 0.

    A rare term counts more than a common one, further occurrences less than the
    first, and long documents less than short ones.  Queries without text or terms
    and documents that share no term with a query give no rows; a document whose
    row is repeated is found as often.
    """
    shared_root(docs.sparkSession)
    terms = query_terms(queries, key, text)
    index = build_index(docs, terms=terms).checkpoint()
    best = search(index, terms, count).join(terms.select("item", "query").distinct(), "query")
    return best.select(F.col("item").getField(key).alias(key), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = rf"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
everything AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, everything GROUP BY term),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), everything GROUP BY ALL),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""

"""Finding benchmark passages inside documents with a Wu-Manber search over words.

A window is a run of ``WINDOW`` consecutive words of a benchmark item (a
shorter item is one window).  The search looks at the last ``BLOCK`` words of
the current position: a shift table says how far no window can end, so most
words are never inspected; a zero shift selects the few windows that end with
this block, and comparing the words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import bring_back, set_aside
from wharf.sources.tables import read_table

WINDOW = 13
BLOCK = 3
#: Benchmark words held by one search table; a larger benchmark is searched with several tables.
TABLE_WORDS = 1_000_000

#: Bytes of words stay (digits, letters as lower case, everything outside ASCII); others become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,end:bigint>>,items:array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8; a missing text has none."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowTable:
    """Shift table and suffix buckets for windows whose lengths lie close together."""

    def __init__(self, windows: list[tuple[list[bytes], int, int, str]]):
        """``windows``: words of an item, first word and length of the window, item."""
        self.least = min(length for _, _, length, _ in windows)
        self.block = min(BLOCK, self.least)
        self.far = self.least - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = {}
        for item_words, first, length, item in windows:
            for at in range(self.far):
                key = tuple(item_words[first + at:first + at + self.block])
                self.shift[key] = min(self.shift.get(key, self.far), self.far - 1 - at)
            suffix = tuple(item_words[first + self.far - 1:first + self.least])
            start = tuple(item_words[first:first + self.block])
            self.buckets.setdefault(suffix, {}).setdefault(start, []).append((item_words, first, length, item))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """(first word, end word, item) of every occurrence."""
        at, last, block, far, shift = 0, len(text) - self.least, self.block, self.far, self.shift
        while at <= last:
            key = tuple(text[at + far - 1:at + far - 1 + block])
            jump = shift.get(key, far)
            if jump:
                at += jump
                continue
            for item_words, first, length, item in self.buckets[key].get(tuple(text[at:at + block]), ()):
                if text[at:at + length] == item_words[first:first + length]:
                    yield at, at + length, item
            at += 1


def window_tables(items: list[tuple[str, str]]) -> list[WindowTable]:
    """Search tables for (item, text) rows; windows of under half the length get a table of their own."""
    bands: dict[int, list] = {}
    for item, text in items:
        w = words(text)
        size = min(WINDOW, len(w))
        if size:
            bands.setdefault(WINDOW if size == WINDOW else size.bit_length(), []).extend(
                (w, first, size, item) for first in range(len(w) - size + 1))
    return [WindowTable(windows) for windows in bands.values()]


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching spans joined."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [{"first": a, "end": b} for a, b in out]


def search_column(spark: SparkSession, text: str, items: list[tuple[str, str]]) -> Column:
    """Struct column with the word count, hit spans and items found in a text column."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = window_tables(shared.value)
        for batch in batches:
            rows = []
            for value in batch:
                w = words(value.as_py())
                found = [hit for table in tables for hit in table.search(w)]
                rows.append({"n_words": len(w), "hits": merged([(a, b) for a, b, _ in found]), "items": sorted({i for _, _, i in found})})
            yield pa.array(rows, type=FOUND_ARROW)

    return search(F.col(text))


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about ``TABLE_WORDS`` words, each small enough to broadcast."""
    rows = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).cast("string"), F.col(text))
    block, size = [], 0
    for name, value in rows.distinct().toLocalIterator():
        block.append((name, value))
        size += value.count(" ") + 1
        if size >= TABLE_WORDS:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  into: str = "found") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``hits`` and ``items``.

    ``hits`` are the word spans covered by occurrences (end exclusive, joined
    where they touch), ``items`` the benchmark items with an occurring window,
    as sorted text.  A missing or empty text has no words; benchmark rows
    without an id or a text are ignored and repeated ones count once; an empty
    benchmark finds nothing.  All other columns and rows stay as they are; an
    existing column named ``into`` is replaced.
    """
    parts = [search_column(docs.sparkSession, text, block) for block in benchmark_blocks(benchmark, item, item_text)]
    if len(parts) == 1:
        return docs.withColumn(into, parts[0])
    names = [f"{into}_part_{i}" for i in range(len(parts))]
    split = docs.withColumns(dict(zip(names, parts, strict=True)))
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"{n}.hits") for n in names])))
    return split.withColumn(into, F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"), join_spans(spans).alias("hits"),
        F.array_sort(reduce(F.array_union, [F.col(f"{n}.items") for n in names])).alias("items"))).drop(*names)


def join_spans(spans: Column) -> Column:
    """Sorted spans with overlapping or touching ones joined, as :func:`merged` does for one table."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"), add)


def hit_words(found: str = "found") -> Column:
    """Words of a document that lie inside an occurrence."""
    return F.aggregate(F.col(f"{found}.hits"), F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated(found: str = "found") -> Column:
    """A document is contaminated if at least a twentieth of its words were hit."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that repeat benchmark passages."""
    found = find_passages(set_aside(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return bring_back(found.where(~is_contaminated()), docs.columns)

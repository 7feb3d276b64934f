"""Packing token sequences of one size with as little padding as best-fit allows.

Pieces are range-sorted by length, longest first, and matched in bulk: a run
of equally long pieces meets the run of sequences with the smallest gap that
fits, piece and sequence of the same rank come together, the gaps shrink, and
the sweep goes on to the next gap or length.  Runs are bounded by the sequence
length, not by the data, so the sweep itself is short at any size; ranking
and placing the pieces is the cluster's work.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tokens import WordEncoder
from wharf.operators.ordering import global_positions
from wharf.session import shared_root
from wharf.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = (0).to_bytes(4, "little")
#: Bytes of token ids handed to Spark at once.
BATCH_BYTES = 4 << 20


def sweep(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing matches of whole runs, from the number of pieces of each length.

    Rows of (first piece, first sequence, offset), in order of the pieces'
    positions from longest to shortest: from ``first piece`` on, pieces go to
    consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, number)
    free: list[int] = []
    matches, piece, opened = [], 0, 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(free, gap)
            gaps.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):  # no gap fits: as many new sequences as the rest of the run fills
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            gap = free[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], free[at]
            taken = min(left, number)
            matches.append((piece, first, capacity - gap))
            add(gap - length, first, taken)
            add(gap, first + taken, number - taken)
            piece += taken
            left -= taken
    return np.array(matches, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = (), capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in that sequence.

    Sequences are filled without gaps up to at most ``capacity``.  ``order``
    names columns that order pieces of equal length, so that a result can be
    repeated; ties beyond them are broken at will.  Rows without a length, or
    with one below 1, get no place (null); a length above the capacity is an
    error.  Existing columns named ``sequence_id`` or ``offset`` are replaced.
    """
    placed = F.coalesce(F.col(length) >= 1, F.lit(False))
    counts = {r[0]: r[1] for r in pieces.where(placed).groupBy(length).count().collect()}  # one row for each length up to the capacity
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} tokens does not fit into {capacity}")
    shared = pieces.sparkSession.sparkContext.broadcast(sweep(counts, capacity))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(positions: pa.Array) -> pa.Array:
        at, matches = positions.to_numpy(zero_copy_only=False) - 1, shared.value
        known = at < sum(counts.values())
        run = matches[np.searchsorted(matches[:, 0], at, side="right") - 1] if len(matches) else np.zeros((len(at), 3), np.int64)
        return pa.StructArray.from_arrays([pa.array(run[:, 1] + at - run[:, 0], mask=~known), pa.array(run[:, 2], mask=~known)], ["sequence_id", "offset"])

    keyed = pieces.withColumn("_longest", F.when(placed, -F.col(length)).otherwise(1))
    ranked = global_positions(keyed, ["_longest", *order])
    return ranked.withColumn("_place", place("_pos")).withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")}).drop(
        "_longest", "_pos", "_place")


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(key, piece, start, length, ids) of every text.

    A text's tokens and an end mark (0) are cut into pieces of ``capacity``;
    the last may be shorter, and a missing text is an end mark alone.  ``ids``
    holds little-endian 32-bit integers.  ``tokenizer`` is the path of a
    definition in which white space only separates words.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.select(F.col(key).alias("key")).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        names = ["key", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held, size = [], [], 0
            for row in range(len(batch)):
                ids = encoder.encode(batch.column(1)[row].as_py() or "") + END_OF_TEXT
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4))
                    held.append(part)
                size += len(ids)
                if size >= BATCH_BYTES or row == len(batch) - 1:
                    which, *numbers = map(list, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), pa.array(numbers[0], pa.int32()), *(
                        pa.array(n, pa.int64()) for n in numbers[1:]), pa.array(held, pa.binary())], names)
                    rows, held, size = [], [], 0

    found = docs.select(F.col(key).alias("key"), text).mapInArrow(cut, f"key {kind}, piece int, start bigint, length bigint, ids binary")
    return found.withColumnRenamed("key", key)


def sequence_ids(placed: DataFrame, ids: str = "ids") -> DataFrame:
    """(sequence_id, ids) with the token ids of all pieces of each sequence, in their places."""
    parts = F.sort_array(F.collect_list(F.struct("offset", ids)))
    joined: Column = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part[ids]))
    return placed.where("sequence_id is not null").groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias(ids))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces.checkpoint(), order=("doc_id", "piece"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most ``CAPACITY`` tokens."""
    shared_root(spark)
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer or default_tokenizer())


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all pieces of ``docs``."""
    shared_root(spark)
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer())


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

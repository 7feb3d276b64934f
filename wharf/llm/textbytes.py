"""Whole texts as arrays of bytes, and per-partition count vectors summed on the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import shared_root

#: Bytes worked on at once; a longer text is taken in several pieces.
PIECE = 1 << 20
#: Vectors added up by one task.
FAN_IN = 64


def pieces(texts: pa.Array, overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of a column of texts, in pieces of about ``PIECE`` bytes.

    Yields (bytes, first byte of each row part, row of each part).  A part that
    ends inside its text carries ``overlap`` more bytes, so that no n-gram is
    lost.  Missing and empty texts give no part.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    held, starts, rows, size = [], [], [], 0
    for row in range(len(column)):
        for at in range(int(ends[row]), int(ends[row + 1]), PIECE):
            part = data[at:min(at + PIECE + overlap, int(ends[row + 1]))]
            held.append(part)
            starts.append(size)
            rows.append(row)
            size += len(part)
            if size >= PIECE:
                yield np.concatenate(held), np.array(starts), np.array(rows)
                held, starts, rows, size = [], [], [], 0
    if held:
        yield np.concatenate(held), np.array(starts), np.array(rows)


def bounded_sample(rows: DataFrame, identity: str, count: int) -> DataFrame:
    """About ``count`` rows (all, if there are fewer; never over twice as many), drawn by a hash of their identity."""
    share = min(1.0, count / max(rows.count(), 1))
    place = F.pmod(F.xxhash64(F.lit("sample"), identity), F.lit(1 << 40))
    return rows.where(place < int(share * (1 << 40))).limit(2 * count)


def sum_vectors(vectors: DataFrame) -> dict[str, np.ndarray]:
    """Sums by ``name`` of the int64 vectors in rows of (name, part, vector); ``part`` numbers the tasks they come from.

    One vector per name reaches the driver; no task adds up more than ``FAN_IN``.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.int64) for v in rows["vector"])
        return pd.DataFrame({"name": rows["name"][:1], "part": rows["part"][:1] // FAN_IN, "vector": [total.tobytes()]})

    shared_root(vectors.sparkSession)
    vectors = vectors.checkpoint()
    last = vectors.agg(F.max("part")).first()[0] or 0
    while True:
        vectors = vectors.groupBy("name", F.expr(f"part div {FAN_IN}")).applyInPandas(add, "name string, part int, vector binary")
        last //= FAN_IN
        if not last:
            return {r["name"]: np.frombuffer(r["vector"], np.int64) for r in vectors.toLocalIterator()}

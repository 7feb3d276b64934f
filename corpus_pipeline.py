"""From raw documents to packed training sequences, in stages that are each stored.

Every stage takes the session, the documents that the stage before kept, and
the folder of tables, and returns the documents that go on.  The last one
returns the places of the documents' pieces in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wharf.llm import decontamination, identifiers, packing, resampling, similarity
from wharf.session import run_folder
from wharf.sources.tables import read_table

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", resampling.keep_good_text),
    ("near copies", similarity.keep_one_of_each_group),
    ("benchmark passages", decontamination.drop_contaminated),
    ("personal data", identifiers.mask_documents),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read again."""
    folder = run_folder(spark, "training-corpus")
    rows = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, rows, data_dir).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
    return rows

"""Working columns beside a table's own, whatever names those have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and all of a row's columns in the struct ``_row``."""
    return docs.select(F.struct("*").alias("_row"), *columns)


def bring_back(rows: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns set aside, with those in ``changed`` replaced or added at the end."""
    new = dict(changed or {})
    kept = [new.pop(c, F.col("_row").getField(c)).alias(c) for c in columns]
    return rows.select(*kept, *[value.alias(name) for name, value in new.items()])

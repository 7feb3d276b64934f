"""Feature encodings for anomaly models: ordinal codes and standard scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.operators.ordering import global_positions


def ordinal_codes(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """One row per ``id_col`` with ``<column>_code`` = rank of the value among the column's sorted distinct values (from 0).

    Values are compared by code point (Spark's binary string order); NULL
    stays NULL.  The distinct (column, value) pairs are numbered with a
    range-partitioned global position, not a one-task window, so a column
    with as many distinct values as rows still spreads over all tasks.
    """
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")) for c in columns])).alias("x")
    ).select(id_col, "x._col", "x._val").where(F.col("_val").isNotNull())
    values = long.select("_col", "_val").distinct()
    numbered = global_positions(values, ["_col", "_val"])
    first = numbered.groupBy("_col").agg(F.min("_pos").alias("_first"))
    codes = numbered.join(F.broadcast(first), "_col").select(
        "_col", "_val", (F.col("_pos") - F.col("_first")).cast("int").alias("_code"))
    coded = long.join(codes, ["_col", "_val"])
    wide = coded.groupBy(id_col).pivot("_col", columns).agg(F.first("_code"))
    ids = df.select(id_col).distinct()
    return ids.join(wide, id_col, "left").select(id_col, *[F.col(c).cast("int").alias(f"{c}_code") for c in columns])


def standardise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns replaced by (x - mean) / population std (x - mean when std is 0); NULL becomes 0.

    Means and deviations are one aggregate row, used as a single scalar
    subquery (a struct computed once and shipped to the tasks as a constant).
    """
    stats = df.select(F.struct(*[F.avg(c).alias(f"m_{c}") for c in columns],
                               *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).alias("s")).scalar()
    out = []
    for c in columns:
        centred = F.col(c) - stats[f"m_{c}"]
        z = F.when(stats[f"s_{c}"] == 0, centred).otherwise(centred / stats[f"s_{c}"])
        out.append(F.coalesce(z, F.lit(0.0)).alias(c))
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, *out)


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns scaled to [0, 1] over all rows ((x - min) / (max - min), 0 when max = min)."""
    stats = df.select(F.struct(*[F.min(c).alias(f"lo_{c}") for c in columns],
                               *[F.max(c).alias(f"hi_{c}") for c in columns]).alias("s")).scalar()
    out = []
    for c in columns:
        span = stats[f"hi_{c}"] - stats[f"lo_{c}"]
        out.append(F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - stats[f"lo_{c}"]) / span).alias(c))
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, *out)

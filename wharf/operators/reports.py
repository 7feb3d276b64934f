"""Report aggregates: totals over sales lines and score summaries over arrays of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grade bands of a score: lower bound and letter, highest first.
GRADE_BANDS = [(90, "A"), (80, "B"), (70, "C"), (60, "D")]


def sales_totals(df: DataFrame, quantity: str, price: str, threshold: float) -> DataFrame:
    """One row: record count, lines whose quantity x price exceeds ``threshold``, total quantity x price."""
    value = F.col(quantity) * F.col(price)
    return df.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(value > threshold).alias("high_value_records"),
                  F.sum(value).alias("total_value"))


def grade(score) -> F.Column:
    out = F.lit("F")
    for bound, letter in reversed(GRADE_BANDS):
        out = F.when(score >= bound, letter).otherwise(out)
    return out


def score_summary(df: DataFrame, id_col: str, name_col: str, scores: str, top_above: float = 85.0):
    """(per-row averages with a top flag, class average over all scores, grade distribution).

    Every row is summarised on its own (repeated ids are not merged), as a
    per-record report does; scores are exploded once and aggregated.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    flat = rows.select("_row", id_col, name_col, F.explode(scores).alias("score"))
    averages = flat.groupBy("_row", id_col, name_col).agg(F.avg("score").alias("average")).withColumn(
        "is_top", F.col("average") > top_above).drop("_row")
    class_average = flat.agg(F.avg("score").alias("class_average"))
    grades = flat.groupBy(grade(F.col("score")).alias("grade")).agg(F.count(F.lit(1)).alias("scores"))
    return averages, class_average, grades

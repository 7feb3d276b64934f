"""Exact percentiles per group, whatever the size of a group.

An aggregate that collects a group's values needs them all in one task.  Here
the values of all groups are put into one global order, in which every group
is a run of neighbouring positions.  A percentile is then one or two known
positions, looked up with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.operators.ordering import global_positions


def group_percentiles(df: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group: its number of values, and a column for every share of ``shares``.

    The percentile for share p of n sorted values is that at position
    1 + p * (n - 1), interpolated between neighbours (p = 0.5 is the median).
    Missing values do not count; a group without any has no row.
    """
    placed = global_positions(df.where(F.col(value).isNotNull()).select(*groups, value), [*groups, value])
    runs = placed.groupBy(*groups).agg(F.count("*").alias("values"), F.min("_pos").alias("_first"))

    def below(share: float) -> Column:
        return F.floor(share * (F.col("values") - 1))

    asked = F.explode(F.array(*[F.struct(F.lit(f"{name}_{side}").alias("name"), (F.col("_first") + below(share) + step).alias("_pos"))
                                for name, share in shares.items() for step, side in enumerate(("low", "high"))]))
    looked_up = runs.select(*groups, "values", asked.alias("_a")).select(*groups, "values", "_a.*").join(placed.select("_pos", value), "_pos")
    ends = looked_up.groupBy(*groups, "values").agg(*[F.max(F.when(F.col("name") == f"{name}_{side}", F.col(value))).cast("double").alias(f"_{name}_{side}")
                                                      for name in shares for side in ("low", "high")])

    def between(name: str, share: float) -> Column:
        low, high, part = F.col(f"_{name}_low"), F.col(f"_{name}_high"), share * (F.col("values") - 1) - below(share)
        return F.when(part == 0, low).when(part == 0.5, (low + high) / 2).otherwise(low + (high - low) * part)

    return ends.select(*groups, "values", *[between(name, share).alias(name) for name, share in shares.items()])

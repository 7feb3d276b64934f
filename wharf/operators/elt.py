"""Layered-load table operators: upserts, period overwrites, purges, key filters.

Stored tables are immutable here: each operator takes the stored rows and
the incoming rows and returns the next version, which a caller publishes
under a new path.  Deletes are anti joins, inserts are unions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key; a partial aggregate, so hot keys are combined per task first."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def rows_with_key_count(df: DataFrame, keys: list[str], at_least: int | None = None,
                        exactly: int | None = None, null_safe: bool = False) -> DataFrame:
    """Rows whose key is held by ``exactly`` / ``at_least`` rows of ``df``.

    Keys are counted with a partial aggregate and matched back with a semi
    join; adaptive execution splits the join partition of a hot key, so one
    key holding a third of the table does not land in one task.
    """
    counts = key_counts(df, keys)
    if exactly is not None:
        counts = counts.where(F.col("_n") == exactly)
    if at_least is not None:
        counts = counts.where(F.col("_n") >= at_least)
    counts = counts.drop("_n")
    if null_safe:
        k = counts.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
        cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in keys])
        return df.join(k, cond, "left_semi").select(*df.columns)
    return df.join(counts, keys, "left_semi").select(*df.columns)


def delete_matching(stored: DataFrame, incoming: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Stored rows whose key occurs in no incoming row (``DELETE ... USING``)."""
    probe = incoming.select(*keys).distinct()
    if null_safe:
        probe = probe.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
        cond = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(probe[f"_k_{c}"]) for c in keys])
        return stored.join(probe, cond, "left_anti").select(*stored.columns)
    return stored.join(probe, keys, "left_anti").select(*stored.columns)


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Delete the stored rows of every incoming key, then insert all incoming rows."""
    return delete_matching(stored, incoming, keys, null_safe).unionByName(incoming)


def overwrite_periods(stored: DataFrame, incoming: DataFrame, period: str) -> DataFrame:
    """Replace stored rows of every period present in ``incoming`` by incoming rows.

    A stored row with a NULL period never matches and stays.  The set of
    incoming periods is one row per distinct calendar value, so it is
    broadcast: its size is bounded by the calendar, not by the data.
    """
    periods = F.broadcast(incoming.select(period).where(F.col(period).isNotNull()).distinct())
    return stored.join(periods, period, "left_anti").select(*stored.columns).unionByName(incoming)


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name_col: str, value_col: str) -> DataFrame:
    """Wide period columns to rows (one output row per input row and column)."""
    return df.unpivot(ids, columns, name_col, value_col)

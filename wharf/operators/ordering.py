"""Global row positions over an explicit order, without a one-partition window.

``row_number() OVER (ORDER BY ...)`` without a partition moves every row
into one task.  Here the rows are range-partitioned on the order keys and
sorted within partitions; each partition counts its rows, the (tiny) table
of per-partition counts gives every partition its starting offset, and a
row's position is its partition's offset plus its index inside the
partition.  The numbered intermediate is checkpointed, so the two uses of
it (counts and rows) see the same partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import shared_root


def global_positions(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos`` = 1-based position in ``order`` (ties in any order)."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mid"))
    local = local.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)).drop("_mid")
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a bounded table, safe to number in one task and broadcast
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_off") + F.col("_idx") + 1).drop("_part", "_idx", "_off"))

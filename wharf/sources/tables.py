"""Reading the warehouse tables and the job parameter table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def param(params: DataFrame, name: str) -> Column:
    """Trimmed text value of one parameter as a scalar subquery.

    No row gives NULL; more than one row with the name fails the query,
    as a scalar subquery must.  The value is computed once and shipped to
    the tasks as a constant, so using it in a filter costs no join.
    """
    return (params.where(F.col("parameter_name") == F.lit(name))
            .select(F.trim("parameter_value").alias("v")).scalar())


def required_param(params: DataFrame, name: str) -> Column:
    """Like :func:`param`, but a missing row fails the query."""
    value = param(params, name)
    return F.when(value.isNull(), F.raise_error(F.lit(f"missing parameter {name}"))).otherwise(value)


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the Parquet tables in a data folder (listed through the Hadoop file-system API)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))

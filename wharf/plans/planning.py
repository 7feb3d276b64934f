"""Jobs over yearly plan lines with twelve month columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.elt import upsert
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table, required_param

MONTHS = [f"m{m:02d}" for m in range(1, 13)]
PLAN_KEY = ["ac_attribute", "sku_stockcode", "plan_line"]


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_months")


def monthly_plan(plans: DataFrame) -> DataFrame:
    """Plan summed per (attribute, stock code, line, year) and unpivoted to yyyyMM periods.

    Copies of one plan row count once.  The sum is a partial aggregate;
    the unpivot then multiplies the (much smaller) group rows by twelve.
    """
    year = F.trim("plan_year")
    once = plans.dropDuplicates(["plan_row_id"]).where(year.rlike("^[0-9]{4}$")).withColumn("_year", year)
    sums = once.groupBy(*PLAN_KEY, "_year").agg(*[F.sum(m).alias(m) for m in MONTHS])
    long = sums.unpivot([*PLAN_KEY, "_year"], MONTHS, "_month", "amount")
    return long.select(*PLAN_KEY, F.concat("_year", F.substring("_month", 2, 2)).alias("period"), "amount")


def plan_unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plan group and month with its summed amount and yyyyMM period."""
    return monthly_plan(_plans(spark, data_dir))


PLAN_UNPIVOT_MONTHS_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_row_id) rn FROM plan_months) WHERE rn = 1
           AND regexp_full_match(trim(plan_year), '[0-9]{4}')),
s AS (SELECT ac_attribute, sku_stockcode, plan_line, trim(plan_year) AS y, """ + ", ".join(
    f"sum({m}) AS {m}" for m in MONTHS) + """ FROM o GROUP BY ALL)
""" + "UNION ALL".join(
    f"\nSELECT ac_attribute, sku_stockcode, plan_line, y || '{m[1:]}' AS period, {m} AS amount FROM s\n" for m in MONTHS)


def latest_plan_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows of the latest four-digit plan year (one scalar maximum over the table)."""
    plans = _plans(spark, data_dir)
    year = F.trim("plan_year")
    latest = plans.where(year.rlike("^[0-9]{4}$")).select(F.max(year)).scalar()
    return plans.where(year == latest)


LATEST_PLAN_YEAR_SQL = """
SELECT * FROM plan_months WHERE trim(plan_year) =
  (SELECT max(trim(plan_year)) FROM plan_months WHERE regexp_full_match(trim(plan_year), '[0-9]{4}'))
"""


def delete_using_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows loaded before 2024 minus those matched by a later load, plus the later load."""
    plans = _plans(spark, data_dir)
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    stored, new = plans.where(F.col("loaded_at") < cut), plans.where(F.col("loaded_at") >= cut)
    return upsert(stored, new, ["ac_attribute", "sku_stockcode", "plan_year"])


DELETE_USING_JOIN_SQL = """
SELECT * FROM plan_months s WHERE loaded_at < TIMESTAMP '2024-01-01' AND NOT EXISTS (
  SELECT 1 FROM plan_months n WHERE n.loaded_at >= TIMESTAMP '2024-01-01'
  AND n.ac_attribute = s.ac_attribute AND n.sku_stockcode = s.sku_stockcode AND n.plan_year = s.plan_year)
UNION ALL
SELECT * FROM plan_months WHERE loaded_at >= TIMESTAMP '2024-01-01'
"""


def snapshot_append_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated snapshot of the monthly plan for the periods ending at the as-of month, added to earlier ones.

    Parameters 'as_of_date' and 'snapshot_periods' come from the parameter table.
    A repeated run replaces its snapshot.
    """
    params = read_table(spark, data_dir, "run_params")
    as_of = required_param(params, "as_of_date").cast("date")
    n = required_param(params, "snapshot_periods").cast("int")
    first = F.date_format(F.add_months(as_of, 1 - n), "yyyyMM")
    last = F.date_format(as_of, "yyyyMM")
    snap = (monthly_plan(_plans(spark, data_dir))
            .where((F.col("period") >= first) & (F.col("period") <= last))
            .select("*", as_of.alias("snapshot_date"), F.upper(F.date_format(as_of, "MMM")).alias("snapshot_month"),
                    F.year(as_of).alias("snapshot_year")))
    return TableStore.for_run(spark, "snapshot_append_window", out_dir).replace("plan_snapshot", snap, "snapshot_date")


SNAPSHOT_APPEND_WINDOW_SQL = (
    "WITH base AS (" + PLAN_UNPIVOT_MONTHS_SQL + """),
p AS (SELECT CAST(max(CASE WHEN parameter_name = 'as_of_date' THEN trim(parameter_value) END) AS DATE) AS d,
             CAST(max(CASE WHEN parameter_name = 'snapshot_periods' THEN trim(parameter_value) END) AS INTEGER) AS n
      FROM run_params)
SELECT base.*, p.d AS snapshot_date, upper(strftime(p.d, '%b')) AS snapshot_month, CAST(year(p.d) AS INTEGER) AS snapshot_year
FROM base, p
WHERE base.period >= strftime(p.d - to_months(p.n - 1), '%Y%m') AND base.period <= strftime(p.d, '%Y%m')
""")

"""Jobs over weekly grocery sales files (one header row per file dating its weeks)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.parsing import PLAIN_NUMBER, parse_dmy
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

DESCRIPTIVE = ["supp_id", "supp_name", "state", "banner_id", "banner", "customer_id", "customer"]
WEEKS = [1, 2, 3, 4, 5]
OUTPUT = ["file_name", "week_end_date", *DESCRIPTIVE, "gross_sales", "gross_cases"]


def _num(c) -> Column:
    t = F.trim(c if isinstance(c, Column) else F.col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def _dec(c) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(20,4)"))


def _all_null(columns) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNull()
    return out


def _any_slash(prefix: str = "gross_sales_wk") -> Column:
    out = F.lit(False)
    for w in WEEKS:
        out = out | F.coalesce(F.col(f"{prefix}{w}").contains("/"), F.lit(False))
    return out


def is_header() -> Column:
    """A file's header row: descriptive columns all NULL, week columns holding dates."""
    return _all_null(DESCRIPTIVE) & _any_slash()


def week_dates(files: DataFrame) -> DataFrame:
    """(file_name, week, week_end_date) from each file's header row(s)."""
    headers = files.where(is_header())
    return headers.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(w).alias("week"), parse_dmy(f"gross_sales_wk{w}").alias("week_end_date")) for w in WEEKS
    ])).alias("h")).select("file_name", "h.week", "h.week_end_date")


def weekly_rows(files: DataFrame) -> DataFrame:
    """Data rows unpivoted to one row per customer and week with non-zero sales, dated by the header.

    The header table holds five rows per file, so the join on
    (file_name, week) is against a table that grows with files, not lines.
    """
    data = files
    for c in DESCRIPTIVE:
        data = data.where(F.col(c).isNotNull())
    long = data.select("file_name", *DESCRIPTIVE, F.explode(F.array(*[
        F.struct(F.lit(w).alias("week"), _num(f"gross_sales_wk{w}").alias("gross_sales"),
                 _num(f"gross_cases_wk{w}").alias("gross_cases")) for w in WEEKS])).alias("x"))
    long = long.select("file_name", *DESCRIPTIVE, "x.week", "x.gross_sales", "x.gross_cases").where(
        F.col("gross_sales").isNotNull() & (F.col("gross_sales") != 0))
    return long.join(week_dates(files), ["file_name", "week"]).select(*OUTPUT)


def grocery_weekly_unpivot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly grocery files unpivoted to one row per customer and week; header rows leave the landing table."""
    files = read_table(spark, data_dir, "grocery_weekly")
    store = TableStore.for_run(spark, "grocery_weekly_unpivot", out_dir)
    store.overwrite("grocery_landing", files.where(~is_header()))
    return store.overwrite("grocery_work", weekly_rows(files))


GROCERY_WEEKLY_UNPIVOT_SQL = """
WITH h AS (SELECT * FROM grocery_weekly WHERE supp_id IS NULL AND supp_name IS NULL AND state IS NULL
             AND banner_id IS NULL AND banner IS NULL AND customer_id IS NULL AND customer IS NULL
             AND (coalesce(gross_sales_wk1 LIKE '%/%', false) OR coalesce(gross_sales_wk2 LIKE '%/%', false)
               OR coalesce(gross_sales_wk3 LIKE '%/%', false) OR coalesce(gross_sales_wk4 LIKE '%/%', false)
               OR coalesce(gross_sales_wk5 LIKE '%/%', false))),
hd AS (""" + "UNION ALL".join(
    f"""
  SELECT file_name, {w} AS week, CASE WHEN regexp_full_match(trim(gross_sales_wk{w}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN CAST(try_strptime(trim(gross_sales_wk{w}), '%d/%m/%Y') AS DATE) END AS week_end_date FROM h
""" for w in WEEKS) + """),
d AS (SELECT * FROM grocery_weekly WHERE supp_id IS NOT NULL AND supp_name IS NOT NULL AND state IS NOT NULL
        AND banner_id IS NOT NULL AND banner IS NOT NULL AND customer_id IS NOT NULL AND customer IS NOT NULL),
l AS (""" + "UNION ALL".join(
    f"""
  SELECT file_name, supp_id, supp_name, state, banner_id, banner, customer_id, customer, {w} AS week,
    CASE WHEN regexp_full_match(trim(gross_sales_wk{w}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(gross_sales_wk{w}) AS DOUBLE) END AS gross_sales,
    CASE WHEN regexp_full_match(trim(gross_cases_wk{w}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(gross_cases_wk{w}) AS DOUBLE) END AS gross_cases
  FROM d
""" for w in WEEKS) + """)
SELECT l.file_name, hd.week_end_date, supp_id, supp_name, state, banner_id, banner, customer_id, customer, gross_sales, gross_cases
FROM l JOIN hd ON l.file_name = hd.file_name AND l.week = hd.week
WHERE gross_sales IS NOT NULL AND gross_sales <> 0
"""


def proportional_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's weekly total row allocated over its customer rows in proportion to sales.

    Parts summing to the total keep their values; equal parts share evenly;
    otherwise total x part / sum (NULL when the sum is 0).  Sums and the
    equality test use exact decimals; the allocation is a double.
    """
    files = read_table(spark, data_dir, "grocery_weekly")
    totals = files.where(_all_null(DESCRIPTIVE) & ~_any_slash())
    one_total = totals.groupBy("file_name").count().where("count = 1").select("file_name")
    total_long = totals.join(one_total, "file_name", "left_semi").select("file_name", F.explode(F.array(*[
        F.struct(F.lit(w).alias("week"), _dec(f"gross_sales_wk{w}").alias("total_value")) for w in WEEKS
    ])).alias("t")).select("file_name", "t.week", "t.total_value").where(F.col("total_value").isNotNull())
    parts = files.where(F.col("customer_id").isNotNull()).select("file_name", "customer_id", F.explode(F.array(*[
        F.struct(F.lit(w).alias("week"), F.coalesce(_dec(f"gross_sales_wk{w}"), F.lit(0).cast("decimal(20,4)")).alias("part_value"))
        for w in WEEKS])).alias("p")).select("file_name", "customer_id", "p.week", "p.part_value")
    joined = parts.join(total_long, ["file_name", "week"])
    w = Window.partitionBy("file_name", "week")
    s = F.sum("part_value").over(w)
    total = F.col("total_value")
    allocated = (F.when(s == total, F.col("part_value").cast("double"))
                 .when(F.min("part_value").over(w) == F.max("part_value").over(w),
                       total.cast("double") / F.count(F.lit(1)).over(w))
                 .when(s != 0, total.cast("double") * F.col("part_value").cast("double") / s.cast("double")))
    return joined.select("file_name", "customer_id", "week", F.col("part_value").cast("double").alias("part_value"),
                         total.cast("double").alias("total_value"), allocated.alias("allocated"))


PROPORTIONAL_ALLOCATION_SQL = """
WITH t AS (SELECT * FROM grocery_weekly WHERE supp_id IS NULL AND supp_name IS NULL AND state IS NULL
             AND banner_id IS NULL AND banner IS NULL AND customer_id IS NULL AND customer IS NULL
             AND NOT (coalesce(gross_sales_wk1 LIKE '%/%', false) OR coalesce(gross_sales_wk2 LIKE '%/%', false)
               OR coalesce(gross_sales_wk3 LIKE '%/%', false) OR coalesce(gross_sales_wk4 LIKE '%/%', false)
               OR coalesce(gross_sales_wk5 LIKE '%/%', false))),
t1 AS (SELECT * FROM t WHERE file_name IN (SELECT file_name FROM t GROUP BY file_name HAVING count(*) = 1)),
tl AS (""" + "UNION ALL".join(
    f"""
  SELECT file_name, {w} AS week, CASE WHEN regexp_full_match(trim(gross_sales_wk{w}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(gross_sales_wk{w}) AS DECIMAL(20,4)) END AS total_value FROM t1
""" for w in WEEKS) + """),
pl AS (""" + "UNION ALL".join(
    f"""
  SELECT file_name, customer_id, {w} AS week, coalesce(CASE WHEN regexp_full_match(trim(gross_sales_wk{w}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(gross_sales_wk{w}) AS DECIMAL(20,4)) END, 0) AS part_value FROM grocery_weekly WHERE customer_id IS NOT NULL
""" for w in WEEKS) + """),
j AS (SELECT pl.*, tl.total_value, sum(part_value) OVER w AS s, min(part_value) OVER w AS mn, max(part_value) OVER w AS mx,
             count(*) OVER w AS n
      FROM pl JOIN tl USING (file_name, week) WHERE tl.total_value IS NOT NULL
      WINDOW w AS (PARTITION BY file_name, week))
SELECT file_name, customer_id, week, CAST(part_value AS DOUBLE) AS part_value, CAST(total_value AS DOUBLE) AS total_value,
  CASE WHEN s = total_value THEN CAST(part_value AS DOUBLE)
       WHEN mn = mx THEN CAST(total_value AS DOUBLE) / n
       WHEN s <> 0 THEN CAST(total_value AS DOUBLE) * CAST(part_value AS DOUBLE) / CAST(s AS DOUBLE) END AS allocated
FROM j
"""

"""Watching the sell-out feed: prices that are far off, files that arrive late, days without a file, months restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.parsing import parse_dmy, strip_zeros
from wharf.operators.quantiles import group_percentiles
from wharf.plans.sellout import SELLOUT_ITG_UPSERT_SQL, TYPED_SELLOUT_CTE
from wharf.sources.sellout import KEY, integrated_lines, latest_per_key, split_landing
from wharf.sources.tables import read_table

#: Landing files are named after their distributor and day.
FILE_NAME = r"(?s)^SELLOUT_(.+)_([0-9]{8})_[0-9]+\.csv\z"
#: A price so many times the usual one, or the usual one so many times the price, is listed.
FAR_OFF = 10


def sellout_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose unit price is ten times the usual price of their product or more, or a tenth or less.

    The usual price is the exact median over all lines of the product in the
    currency.  Products without a positive usual price list no line.
    """
    lines = integrated_lines(read_table(spark, data_dir, "sellout_lines")).where(F.col("qty") != 0).select(
        *KEY, strip_zeros("product_code").alias("product_key"), "currency", (F.col("gross_amt").cast("double") / F.col("qty")).alias("unit_price"))
    usual = group_percentiles(lines, ["product_key", "currency"], "unit_price", {"usual_price": 0.5}).where(F.col("usual_price") > 0).drop("values")
    ratio = F.col("unit_price") / F.col("usual_price")
    return (lines.join(usual, ["product_key", "currency"]).withColumn("ratio", ratio)
            .where((F.col("ratio") >= FAR_OFF) | (F.col("ratio") <= 1 / FAR_OFF))
            .select(*KEY, "product_key", "currency", "unit_price", "usual_price", "ratio"))


SELLOUT_PRICE_OUTLIERS_SQL = f"""
WITH itg AS ({SELLOUT_ITG_UPSERT_SQL}),
lines AS (SELECT dist_code, invoice_no, line_no, ltrim(product_code, '0') AS product_key, currency, CAST(gross_amt AS DOUBLE) / qty AS unit_price
          FROM itg WHERE qty <> 0),
priced AS (SELECT *, median(unit_price) OVER (PARTITION BY product_key, currency) AS usual_price FROM lines)
SELECT *, unit_price / usual_price AS ratio FROM priced
WHERE usual_price > 0 AND (unit_price / usual_price >= 10 OR unit_price / usual_price <= 0.1)
"""


def distributor_of(file_name: str) -> Column:
    return F.when(F.col(file_name).rlike(FILE_NAME), F.regexp_extract(file_name, FILE_NAME, 1))


def sellout_late_file_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from invoice date to the first load of its file, per distributor and invoice month: median and 95th percentile.

    A file counts once for every invoice date in it, however many lines that has.
    """
    lines = read_table(spark, data_dir, "sellout_lines").select("file_name", parse_dmy("invoice_date").alias("invoice_date"), "loaded_at")
    arrived = (lines.where(F.col("invoice_date").isNotNull() & F.col("file_name").rlike(FILE_NAME))
               .groupBy("file_name", "invoice_date").agg(F.min("loaded_at").alias("loaded_at")))
    lags = arrived.select(distributor_of("file_name").alias("dist_code"), F.trunc("invoice_date", "month").alias("month"),
                          F.datediff(F.col("loaded_at").cast("date"), "invoice_date").alias("days"))
    spread = group_percentiles(lags, ["dist_code", "month"], "days", {"median_days": 0.5, "p95_days": 0.95})
    return spread.withColumnRenamed("values", "files").select("dist_code", "month", "files", "median_days", "p95_days")


SELLOUT_LATE_FILE_LAG_SQL = r"""
WITH named AS (
  SELECT file_name, regexp_extract(file_name, '^SELLOUT_(.+)_([0-9]{8})_[0-9]+\.csv$', 1) AS dist_code, loaded_at,
    CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END AS invoice_date
  FROM sellout_lines),
firsts AS (SELECT dist_code, file_name, invoice_date, CAST(min(loaded_at) AS DATE) AS day
           FROM named WHERE dist_code <> '' AND invoice_date IS NOT NULL GROUP BY ALL),
arrived AS (SELECT *, day - invoice_date AS days FROM firsts)
SELECT dist_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS files,
  quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days
FROM arrived GROUP BY ALL
"""


def sellout_distributor_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a landing file between a distributor's first and last file, by the dates in the file names.

    Lines are reduced to one row per distributor and day first; only the days
    missing between two neighbouring dates are made.
    """
    names = read_table(spark, data_dir, "sellout_lines").select("file_name").distinct()
    day = F.try_to_date(F.regexp_extract("file_name", FILE_NAME, 2), "yyyyMMdd")
    days = names.where(F.col("file_name").rlike(FILE_NAME)).select(distributor_of("file_name").alias("dist_code"), day.alias("day")).dropna().distinct()
    after = F.lead("day").over(Window.partitionBy("dist_code").orderBy("day"))
    return (days.withColumn("next", after).where(F.datediff("next", "day") > 1)
            .select("dist_code", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("gap_date")))


SELLOUT_DISTRIBUTOR_FILE_GAPS_SQL = r"""
WITH days AS (
  SELECT DISTINCT regexp_extract(file_name, '^SELLOUT_(.+)_([0-9]{8})_[0-9]+\.csv$', 1) AS dist_code,
    CAST(try_strptime(regexp_extract(file_name, '^SELLOUT_(.+)_([0-9]{8})_[0-9]+\.csv$', 2), '%Y%m%d') AS DATE) AS day
  FROM sellout_lines WHERE regexp_matches(file_name, '^SELLOUT_(.+)_([0-9]{8})_[0-9]+\.csv$')),
spans AS (SELECT dist_code, min(day) AS a, max(day) AS b FROM days WHERE day IS NOT NULL GROUP BY dist_code),
every AS (SELECT dist_code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS gap_date FROM spans)
SELECT * FROM every ANTI JOIN days ON every.dist_code = days.dist_code AND every.gap_date = days.day
"""


def sellout_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reported sales of each invoice month changed in the months after, as files came late, again or corrected.

    A line's version is the latest load up to the end of a calendar month.  Where
    it changes, the old version is taken off its group and the new one added; the
    sums of these changes give every state without building any.
    """
    good, _ = split_landing(read_table(spark, data_dir, "sellout_lines"))
    group = ["dist_code", "currency", "invoice_month"]
    lines = good.select(*KEY, "currency", F.trunc("invoice_date", "month").alias("invoice_month"), F.coalesce("net_amt", F.lit(0)).cast("decimal(18,2)").alias("net_amt"),
                        "loaded_at", "run_id", F.trunc(F.col("loaded_at").cast("date"), "month").alias("known_month"))
    versions = latest_per_key(lines, [*KEY, "known_month"])
    before = F.lag(F.struct("currency", "invoice_month", "net_amt")).over(Window.partitionBy(*KEY).orderBy("known_month"))
    moves = versions.withColumn("before", before).select("dist_code", "known_month", F.explode(F.array_compact(F.array(
        F.struct("currency", "invoice_month", F.lit(1).alias("lines"), "net_amt"),
        F.when(F.col("before").isNotNull(), F.struct("before.currency", "before.invoice_month", F.lit(-1).alias("lines"), (-F.col("before.net_amt")).cast("decimal(18,2)").alias("net_amt")))))).alias("m"))
    changes = moves.select("dist_code", "known_month", "m.*").groupBy(*group, "known_month").agg(
        F.sum("lines").alias("more"), F.sum("net_amt").cast("decimal(28,2)").alias("change_amt")).where((F.col("more") != 0) | (F.col("change_amt") != 0))
    so_far = Window.partitionBy(*group).orderBy("known_month")
    return changes.select(*group, "known_month", F.sum("more").over(so_far).alias("lines"), F.sum("change_amt").over(so_far).cast("decimal(28,2)").alias("net_amt"), "change_amt")


SELLOUT_RESTATEMENT_HISTORY_SQL = f"""
WITH {TYPED_SELLOUT_CTE},
good AS (SELECT * FROM typed WHERE invoice_date IS NOT NULL AND qty IS NOT NULL AND gross_amt IS NOT NULL
  AND dist_code IS NOT NULL AND outlet_code IS NOT NULL AND product_code IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS DATE) AS m FROM good),
states AS (
  SELECT m, g.*, row_number() OVER (PARTITION BY m, dist_code, invoice_no, line_no ORDER BY loaded_at DESC, run_id DESC) AS rn
  FROM months JOIN good g ON g.loaded_at < m + INTERVAL 1 MONTH),
sums AS (SELECT m, dist_code, currency, CAST(date_trunc('month', invoice_date) AS DATE) AS im, count(*) AS lines, coalesce(sum(net_amt), 0) AS net FROM states WHERE rn = 1 GROUP BY ALL),
every AS (SELECT m, dist_code, currency, im, coalesce(lines, 0) AS lines, coalesce(net, 0) AS net
          FROM (SELECT * FROM months, (SELECT DISTINCT dist_code, currency, im FROM sums)) LEFT JOIN sums USING (m, dist_code, currency, im)),
steps AS (SELECT *, lines - lag(lines, 1, 0) OVER w AS more, net - lag(net, 1, 0) OVER w AS change FROM every WINDOW w AS (PARTITION BY dist_code, currency, im ORDER BY m))
SELECT dist_code, currency, im AS invoice_month, m AS known_month, lines, CAST(net AS DECIMAL(28,2)) AS net_amt, CAST(change AS DECIMAL(28,2)) AS change_amt
FROM steps WHERE more <> 0 OR change <> 0
"""

"""Jobs over the landed distributor sell-out lines.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that publish tables also take an optional output
folder (by default a fresh folder under the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.parsing import parse_number, strip_zeros
from wharf.operators.elt import rows_with_key_count
from wharf.operators.ordering import global_positions
from wharf.operators.validation import duplicate_key_rejects, null_key_rejects, validation_suite
from wharf.sources.sellout import (KEY, TYPED_COLUMNS, current_lines, latest_per_key, split_landing,
                                   type_lines)
from wharf.sources.store import TableStore
from wharf.sources.tables import param, read_table, required_param

# DuckDB text of the typed landing view and the current-line view, shared by
# the reference SQL of the jobs below.
TYPED_SELLOUT_CTE = r"""
typed AS (
  SELECT file_name, dist_code, invoice_no, line_no,
    CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(invoice_date), '%d/%m/%Y') AS DATE) END AS invoice_date,
    CASE WHEN regexp_full_match(trim(delivery_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(delivery_date), '%d/%m/%Y') AS DATE) END AS delivery_date,
    outlet_code, product_code,
    CASE WHEN regexp_full_match(trim(qty), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty) AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(trim(gross_amt), '[0-9]+(\.[0-9]+)?-') THEN -TRY_CAST(rtrim(trim(gross_amt), '-') AS DECIMAL(18,2))
         WHEN regexp_full_match(trim(gross_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(gross_amt) AS DECIMAL(18,2)) END AS gross_amt,
    CASE WHEN regexp_full_match(trim(disc_amt), '[0-9]+(\.[0-9]+)?-') THEN -TRY_CAST(rtrim(trim(disc_amt), '-') AS DECIMAL(18,2))
         WHEN regexp_full_match(trim(disc_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(disc_amt) AS DECIMAL(18,2)) END AS disc_amt,
    CASE WHEN regexp_full_match(trim(tax_amt), '[0-9]+(\.[0-9]+)?-') THEN -TRY_CAST(rtrim(trim(tax_amt), '-') AS DECIMAL(18,2))
         WHEN regexp_full_match(trim(tax_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(tax_amt) AS DECIMAL(18,2)) END AS tax_amt,
    CASE WHEN regexp_full_match(trim(net_amt), '[0-9]+(\.[0-9]+)?-') THEN -TRY_CAST(rtrim(trim(net_amt), '-') AS DECIMAL(18,2))
         WHEN regexp_full_match(trim(net_amt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(net_amt) AS DECIMAL(18,2)) END AS net_amt,
    upper(trim(currency)) AS currency, run_id, loaded_at
  FROM sellout_lines),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dist_code, invoice_no, line_no
                                 ORDER BY loaded_at DESC, run_id DESC) AS rn FROM typed)
  WHERE rn = 1)
"""


def sellout_validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rows for lines repeated within one load and lines missing a key part.

    Duplicate check on (run_id, invoice_no, line_no); null checks on the
    distributor, outlet and product codes.  Empty strings are values, not
    missing.
    """
    raw = read_table(spark, data_dir, "sellout_lines").select(
        "run_id", "invoice_no", "line_no", "dist_code", "outlet_code", "product_code")
    branches = [duplicate_key_rejects(raw, ["run_id", "invoice_no", "line_no"], "line_no",
                                      "Duplicate line_no present for invoice_no: ", "invoice_no")]
    for column in ("dist_code", "outlet_code", "product_code"):
        branches.append(null_key_rejects(raw, column, f"{column} is Null for invoice_no :", "invoice_no"))
    return validation_suite(branches)


SELLOUT_VALIDATION_REJECTS_SQL = """
SELECT CAST(line_no AS VARCHAR) AS error_value, 'line_no' AS validation_column,
       'Duplicate line_no present for invoice_no: ' || invoice_no AS validation, 'Y' AS reject
FROM sellout_lines GROUP BY run_id, invoice_no, line_no HAVING count(*) > 1
UNION
SELECT NULL, 'dist_code', 'dist_code is Null for invoice_no :' || invoice_no, 'Y' FROM sellout_lines WHERE dist_code IS NULL
UNION
SELECT NULL, 'outlet_code', 'outlet_code is Null for invoice_no :' || invoice_no, 'Y' FROM sellout_lines WHERE outlet_code IS NULL
UNION
SELECT NULL, 'product_code', 'product_code is Null for invoice_no :' || invoice_no, 'Y' FROM sellout_lines WHERE product_code IS NULL
"""


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_params")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(read_table(spark, data_dir, "sellout_lines"))


def sellout_landing_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the sell-out lines: typed work table, quarantine, raw history.

    Every landed row ends either in the typed work table or, with its raw
    text and a reason, in the quarantine; the raw history keeps the landed rows
    of every load once, stamped with the load time.  Returns the typed work table.
    """
    store = TableStore.for_run(spark, "sellout_landing_load", out_dir)
    raw = read_table(spark, data_dir, "sellout_lines")
    good, bad = split_landing(raw)
    store.append_loads("sellout_raw_history", raw, ["file_name", "run_id"])
    store.overwrite("sellout_quarantine", bad)
    return store.overwrite("sellout_work", good)


SELLOUT_LANDING_LOAD_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT * FROM typed
WHERE invoice_date IS NOT NULL AND qty IS NOT NULL AND gross_amt IS NOT NULL
  AND dist_code IS NOT NULL AND outlet_code IS NOT NULL AND product_code IS NOT NULL
"""


def duplicate_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of landed lines whose (dist_code, invoice_no, line_no) repeats."""
    raw = read_table(spark, data_dir, "sellout_lines")
    keyed = raw.where(F.col("dist_code").isNotNull() & F.col("invoice_no").isNotNull() & F.col("line_no").isNotNull())
    return rows_with_key_count(keyed, KEY, at_least=2)


DUPLICATE_ROWS_EXTRACT_SQL = """
SELECT s.* FROM sellout_lines s
JOIN (SELECT dist_code, invoice_no, line_no FROM sellout_lines
      WHERE dist_code IS NOT NULL AND invoice_no IS NOT NULL AND line_no IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 2) d
USING (dist_code, invoice_no, line_no)
"""


def latest_load_per_file(raw: DataFrame) -> DataFrame:
    """(file_name, run_id) of each file's latest load: greatest loaded_at, then run_id."""
    return raw.groupBy("file_name").agg(
        F.max_by("run_id", F.struct("loaded_at", "run_id")).alias("run_id"))


def sellout_file_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep only the rows of each file's latest load; earlier loads of the file are replaced.

    The latest-load table has one row per file, far fewer than lines; the
    semi join keeps the line table's partitioning.  Publishing the result
    again with the same landed files gives the same table.
    """
    raw = read_table(spark, data_dir, "sellout_lines")
    kept = raw.join(latest_load_per_file(raw), ["file_name", "run_id"], "left_semi").select(*raw.columns)
    store = TableStore.for_run(spark, "sellout_file_reload", out_dir)
    return store.overwrite("sellout_by_file", kept)


SELLOUT_FILE_RELOAD_SQL = """
SELECT s.* FROM sellout_lines s
JOIN (SELECT file_name, arg_max(run_id, (loaded_at, run_id)) AS run_id FROM sellout_lines GROUP BY file_name) l
USING (file_name, run_id)
"""


def sellout_itg_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integration table: each key from the latest load that carries it.

    Applying loads in (loaded_at, run_id) order with delete-then-insert per
    key leaves exactly the latest load's row per key, so the whole history
    is applied in one pass: a top-1 per key.  Quarantined rows (including
    those without a distributor) are not applied.
    """
    good, _ = split_landing(read_table(spark, data_dir, "sellout_lines"))
    store = TableStore.for_run(spark, "sellout_itg_upsert", out_dir)
    return store.overwrite("sellout_itg", latest_per_key(good))


SELLOUT_ITG_UPSERT_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
good AS (SELECT * FROM typed WHERE invoice_date IS NOT NULL AND qty IS NOT NULL AND gross_amt IS NOT NULL
  AND dist_code IS NOT NULL AND outlet_code IS NOT NULL AND product_code IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY dist_code, invoice_no, line_no
  ORDER BY loaded_at DESC, run_id DESC) rn FROM good) WHERE rn = 1
"""

NEW_LOAD_FROM = "2024-07-01 00:00:00"


def _stored_and_new(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    typed = type_lines(read_table(spark, data_dir, "sellout_lines"))
    cut = F.lit(NEW_LOAD_FROM).cast("timestamp_ntz")
    return typed.where(F.col("loaded_at") < cut), typed.where(F.col("loaded_at") >= cut)


def period_overwrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace stored lines of every invoice date present in a new load.

    Stored lines are those loaded before 2024-07-01, the new load those
    loaded on or after it.  The stored table is kept partitioned by invoice
    date and the new load is written with dynamic partition overwrite, so
    only the affected dates are rewritten; new lines without a date are
    appended, so stored lines without a date stay.
    """
    stored, new = _stored_and_new(spark, data_dir)
    store = TableStore.for_run(spark, "period_overwrite", out_dir)
    path = store.new_version("sellout_by_invoice_date")
    # rows are clustered by date before the partitioned write; a date with very many lines is split over several tasks
    stored.hint("rebalance", "invoice_date").write.mode("errorifexists").partitionBy("invoice_date").parquet(path)
    (new.where(F.col("invoice_date").isNotNull()).hint("rebalance", "invoice_date").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("invoice_date").parquet(path))
    new.where(F.col("invoice_date").isNull()).write.mode("append").partitionBy("invoice_date").parquet(path)
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


PERIOD_OVERWRITE_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT * FROM typed WHERE loaded_at >= TIMESTAMP '2024-07-01'
UNION ALL
SELECT * FROM typed t WHERE loaded_at < TIMESTAMP '2024-07-01'
  AND (invoice_date IS NULL OR invoice_date NOT IN (
       SELECT invoice_date FROM typed WHERE loaded_at >= TIMESTAMP '2024-07-01' AND invoice_date IS NOT NULL))
"""


def sellout_rolling_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purge the rolling window of recent invoice days and reload it from the new load.

    Window start = as_of_date minus rolling_days (both from the parameter
    table).  Stored lines before it (or without a date) stay; new-load
    lines on or after it come in.
    """
    params = _params(spark, data_dir)
    cutoff = F.date_sub(required_param(params, "as_of_date").cast("date"),
                        required_param(params, "rolling_days").cast("int"))
    stored, new = _stored_and_new(spark, data_dir)
    kept = stored.where(F.col("invoice_date").isNull() | (F.col("invoice_date") < cutoff))
    result = kept.unionByName(new.where(F.col("invoice_date") >= cutoff))
    store = TableStore.for_run(spark, "sellout_rolling_reload", out_dir)
    return store.overwrite("sellout_stored", result)


SELLOUT_ROLLING_RELOAD_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
p AS (SELECT CAST(max(CASE WHEN parameter_name = 'as_of_date' THEN trim(parameter_value) END) AS DATE)
           - CAST(max(CASE WHEN parameter_name = 'rolling_days' THEN trim(parameter_value) END) AS INTEGER) AS cutoff
      FROM run_params)
SELECT t.* FROM typed t, p WHERE loaded_at < TIMESTAMP '2024-07-01' AND (invoice_date IS NULL OR invoice_date < p.cutoff)
UNION ALL
SELECT t.* FROM typed t, p WHERE loaded_at >= TIMESTAMP '2024-07-01' AND invoice_date >= p.cutoff
"""


def sellout_fiscal_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines summed per distributor and fiscal week, dated by the week's last day.

    The calendar has one row per day, so its week table is broadcast: its
    size is fixed by the calendar span, not by the sales volume.
    """
    cal = read_table(spark, data_dir, "fiscal_calendar")
    weeks = cal.groupBy("fy_year", "fy_week").agg(F.max("cal_date").alias("week_end_date"))
    days = F.broadcast(cal.select(F.col("cal_date").alias("invoice_date"), "fy_year", "fy_week")
                       .join(F.broadcast(weeks), ["fy_year", "fy_week"]))
    lines = _current(spark, data_dir).where(F.col("invoice_date").isNotNull())
    return (lines.join(days, "invoice_date")
            .groupBy("dist_code", "fy_year", "fy_week", "week_end_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
                 F.sum("gross_amt").alias("gross_amt"), F.sum("net_amt").alias("net_amt"))
            .select("dist_code", "fy_year", "fy_week", "week_end_date", "lines", "qty", "gross_amt", "net_amt"))


SELLOUT_FISCAL_WEEK_SALES_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
wk AS (SELECT fy_year, fy_week, max(cal_date) AS week_end_date FROM fiscal_calendar GROUP BY ALL)
SELECT c.dist_code, f.fy_year, f.fy_week, wk.week_end_date, count(*) AS lines, sum(c.qty) AS qty,
       sum(c.gross_amt) AS gross_amt, sum(c.net_amt) AS net_amt
FROM cur c JOIN fiscal_calendar f ON c.invoice_date = f.cal_date JOIN wk USING (fy_year, fy_week)
GROUP BY ALL
"""


def with_home_rate(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """``lines`` with ``rate`` to the home currency and its ``rate_source``: the invoice month's rate, else the latest.

    Budget rates ('bdgt') above zero only; several rates on one date take
    the largest.  The rate table is a fixed reference table (monthly
    rates per currency pair), so both lookups are broadcast.
    """
    home = F.lower(param(_params(spark, data_dir), "home_currency"))
    rates = (read_table(spark, data_dir, "fx_rates")
             .where((F.col("rate_type") == "bdgt") & (F.col("exch_rate") > 0)
                    & (F.lower(F.trim("to_ccy")) == home))
             .select(F.lower(F.trim("from_ccy")).alias("ccy"), "valid_date", "exch_rate"))
    exact = rates.groupBy("ccy", "valid_date").agg(F.max("exch_rate").alias("exact_rate"))
    latest = rates.groupBy("ccy").agg(F.max(F.struct("valid_date", "exch_rate")).alias("_l")).select(
        "ccy", F.col("_l.exch_rate").alias("latest_rate"))
    dated = lines.select("*", F.lower(F.trim("currency")).alias("ccy"),
                         F.date_format(F.trunc("invoice_date", "month"), "yyyyMMdd").cast("int").alias("valid_date"))
    joined = (dated.join(F.broadcast(exact), ["ccy", "valid_date"], "left")
              .join(F.broadcast(latest), "ccy", "left"))
    is_home = F.col("ccy") == home
    rate = (F.when(is_home, F.lit(1.0)).when(F.col("exact_rate").isNotNull(), F.col("exact_rate"))
            .otherwise(F.col("latest_rate")))
    source = (F.when(is_home, "home").when(F.col("exact_rate").isNotNull(), "exact")
              .when(F.col("latest_rate").isNotNull(), "latest").otherwise("none"))
    return joined.select(*lines.columns, rate.alias("rate"), source.alias("rate_source"))


def sellout_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amounts of the current lines in the home currency."""
    lines = _current(spark, data_dir).select(*KEY, "currency", "net_amt", "invoice_date")
    return with_home_rate(spark, data_dir, lines).drop("invoice_date").withColumn("net_home", F.col("net_amt").cast("double") * F.col("rate"))


SELLOUT_CURRENCY_CONVERSION_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
home AS (SELECT lower(trim(parameter_value)) AS h FROM run_params WHERE parameter_name = 'home_currency'),
r AS (SELECT lower(trim(from_ccy)) AS ccy, valid_date, exch_rate FROM fx_rates, home
      WHERE rate_type = 'bdgt' AND exch_rate > 0 AND lower(trim(to_ccy)) = home.h),
ex AS (SELECT ccy, valid_date, max(exch_rate) AS exact_rate FROM r GROUP BY ALL),
la AS (SELECT ccy, arg_max(exch_rate, (valid_date, exch_rate)) AS latest_rate FROM r GROUP BY ccy),
l AS (SELECT c.*, lower(trim(currency)) AS ccy,
             CAST(strftime(date_trunc('month', invoice_date), '%Y%m%d') AS INTEGER) AS vd FROM cur c)
SELECT l.dist_code, l.invoice_no, l.line_no, l.currency, l.net_amt,
  CASE WHEN l.ccy = home.h THEN 1.0 WHEN ex.exact_rate IS NOT NULL THEN ex.exact_rate ELSE la.latest_rate END AS rate,
  CASE WHEN l.ccy = home.h THEN 'home' WHEN ex.exact_rate IS NOT NULL THEN 'exact'
       WHEN la.latest_rate IS NOT NULL THEN 'latest' ELSE 'none' END AS rate_source,
  CAST(l.net_amt AS DOUBLE) * (CASE WHEN l.ccy = home.h THEN 1.0 WHEN ex.exact_rate IS NOT NULL THEN ex.exact_rate ELSE la.latest_rate END) AS net_home
FROM l CROSS JOIN home LEFT JOIN ex ON ex.ccy = l.ccy AND ex.valid_date = l.vd LEFT JOIN la ON la.ccy = l.ccy
"""


def cost_periods(costs: DataFrame, plant: str | None = None) -> DataFrame:
    """Standard cost rows with their half-open validity [valid_from, valid_to).

    valid_from is 'yyyy0MM' (year or month 0 gives '1900001'); valid_to is
    the next greater valid_from of the same plant and material key, else
    '2099012'.  Periods compare as text.
    """
    if plant is not None:
        costs = costs.where(F.col("plant") == plant)
    valid_from = F.when((F.col("fiscal_year") == 0) | (F.col("fiscal_month") == 0), F.lit("1900001")).otherwise(
        F.concat(F.lpad(F.col("fiscal_year").cast("string"), 4, "0"), F.lit("0"),
                 F.lpad(F.col("fiscal_month").cast("string"), 2, "0")))
    return costs.select("plant", strip_zeros("material").alias("material"), valid_from.alias("valid_from"),
                        "price_unit", "std_price")


def _with_valid_to(periods: DataFrame, keys: list[str]) -> DataFrame:
    starts = periods.select(*keys, "valid_from").distinct()
    w = Window.partitionBy(*keys).orderBy("valid_from")
    nxt = starts.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), F.lit("2099012")))
    return periods.join(nxt, keys + ["valid_from"])


def sellout_margin_by_std_cost(spark: SparkSession, data_dir: str, plant: str = "P200") -> DataFrame:
    """Cost each current line with the standard cost valid in its invoice month; margin.

    The cost lookup is an equi join on the material key with the period
    range as a residual condition, so it hashes on the material and never
    compares a line with costs of other materials.
    """
    periods = cost_periods(read_table(spark, data_dir, "std_costs"), plant).where(F.col("std_price").isNotNull())
    unit = periods.groupBy("material", "valid_from").agg(
        F.max(F.col("std_price").cast("double") / F.col("price_unit")).alias("unit_cost"))
    unit = _with_valid_to(unit, ["material"])
    lines = _current(spark, data_dir).select(
        *KEY, strip_zeros("product_code").alias("material"), "qty", "net_amt",
        F.date_format("invoice_date", "yyyy0MM").alias("period"))
    joined = lines.join(unit.alias("u"), (lines.material == F.col("u.material"))
                        & (lines.period >= F.col("u.valid_from")) & (lines.period < F.col("u.valid_to")), "left")
    cost_amt = lines.qty * F.col("u.unit_cost")
    margin = lines.net_amt.cast("double") - cost_amt
    return joined.select(*[lines[k] for k in KEY], lines.material, lines.qty, lines.net_amt,
                         F.col("u.unit_cost").alias("unit_cost"), cost_amt.alias("cost_amt"),
                         margin.alias("margin"),
                         F.when(lines.net_amt != 0, margin / lines.net_amt.cast("double")).alias("margin_pct"))


SELLOUT_MARGIN_BY_STD_COST_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
p AS (SELECT ltrim(material, '0') AS material,
        CASE WHEN fiscal_year = 0 OR fiscal_month = 0 THEN '1900001'
             ELSE lpad(CAST(fiscal_year AS VARCHAR), 4, '0') || '0' || lpad(CAST(fiscal_month AS VARCHAR), 2, '0') END AS valid_from,
        CAST(std_price AS DOUBLE) / price_unit AS uc
      FROM std_costs WHERE plant = 'P200' AND std_price IS NOT NULL),
u AS (SELECT material, valid_from, max(uc) AS unit_cost FROM p GROUP BY ALL),
v AS (SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY material ORDER BY valid_from), '2099012') AS valid_to FROM u),
l AS (SELECT dist_code, invoice_no, line_no, ltrim(product_code, '0') AS material, qty, net_amt,
             strftime(invoice_date, '%Y0%m') AS period FROM cur)
SELECT l.dist_code, l.invoice_no, l.line_no, l.material, l.qty, l.net_amt, v.unit_cost,
       l.qty * v.unit_cost AS cost_amt, CAST(l.net_amt AS DOUBLE) - l.qty * v.unit_cost AS margin,
       CASE WHEN l.net_amt <> 0 THEN (CAST(l.net_amt AS DOUBLE) - l.qty * v.unit_cost) / CAST(l.net_amt AS DOUBLE) END AS margin_pct
FROM l LEFT JOIN v ON l.material = v.material AND l.period >= v.valid_from AND l.period < v.valid_to
"""


def sellout_high_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One totals row over current lines: lines, lines above the threshold, total gross value."""
    threshold = param(_params(spark, data_dir), "high_value_threshold").cast("decimal(18,2)")
    return _current(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("gross_amt") > threshold).alias("high_value_records"),
        F.sum("gross_amt").alias("total_value"))


SELLOUT_HIGH_VALUE_REPORT_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT count(*) AS total_records,
  count_if(gross_amt > (SELECT CAST(trim(parameter_value) AS DECIMAL(18,2)) FROM run_params WHERE parameter_name = 'high_value_threshold')) AS high_value_records,
  sum(gross_amt) AS total_value
FROM cur
"""


def _latest_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet key (code without leading zeros): banner and state of its latest load.

    One row per outlet key; rows of the latest load that differ take the
    greatest value per column.
    """
    outlets = read_table(spark, data_dir, "outlet_loads").select(
        strip_zeros("outlet_code").alias("outlet_key"), "load_date", "banner", "state")
    w = Window.partitionBy("outlet_key")
    latest = outlets.withColumn("_m", F.max("load_date").over(w)).where(F.col("load_date") == F.col("_m"))
    return latest.groupBy("outlet_key").agg(F.max("banner").alias("banner"), F.max("state").alias("state"))


def sellout_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with value tier, outlet banner and state, product brand, salesman count."""
    from wharf.plans.product import product_dimension

    raw = read_table(spark, data_dir, "sellout_lines")
    salesmen = raw.groupBy("dist_code").agg(F.countDistinct("salesman").alias("salesmen"))
    brands = product_dimension(read_table(spark, data_dir, "product_groups")).select(
        strip_zeros("prod_code").alias("product_key"), F.col("prod_brand").alias("brand"))
    lines = current_lines(raw).select(
        *KEY, "gross_amt", strip_zeros("outlet_code").alias("outlet_key"),
        strip_zeros("product_code").alias("product_key"))
    tier = (F.when(F.col("gross_amt") >= 1000, "High Value").when(F.col("gross_amt") >= 500, "Medium Value")
            .when(F.col("gross_amt") >= 100, "Low Value").otherwise("Very Low Value"))
    return (lines.join(_latest_outlets(spark, data_dir), "outlet_key", "left")
            .join(brands, "product_key", "left")
            .join(salesmen, lines.dist_code.eqNullSafe(salesmen.dist_code), "left")
            .select(*[lines[k] for k in KEY], tier.alias("tier"), "banner", "state", "brand",
                    F.coalesce(salesmen.salesmen, F.lit(0)).alias("salesmen")))


SELLOUT_ENRICHED_VIEW_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
o AS (SELECT ltrim(outlet_code, '0') AS k, load_date, banner, state FROM outlet_loads),
ol AS (SELECT k, max(banner) AS banner, max(state) AS state FROM o
       WHERE load_date = (SELECT max(load_date) FROM o o2 WHERE o2.k = o.k) GROUP BY k),
b AS (SELECT ltrim(prod_code, '0') AS k,
        coalesce(max(CASE WHEN upper(field_name) = 'PROD_BRAND' THEN grp_desc END), 'NOT ASSIGNED') AS brand
      FROM product_groups GROUP BY prod_code),
sm AS (SELECT dist_code, count(DISTINCT salesman) AS salesmen FROM sellout_lines GROUP BY dist_code)
SELECT c.dist_code, c.invoice_no, c.line_no,
  CASE WHEN c.gross_amt >= 1000 THEN 'High Value' WHEN c.gross_amt >= 500 THEN 'Medium Value'
       WHEN c.gross_amt >= 100 THEN 'Low Value' ELSE 'Very Low Value' END AS tier,
  ol.banner, ol.state, b.brand, coalesce(sm.salesmen, 0) AS salesmen
FROM cur c LEFT JOIN ol ON ol.k = ltrim(c.outlet_code, '0')
LEFT JOIN b ON b.k = ltrim(c.product_code, '0')
LEFT JOIN sm ON sm.dist_code IS NOT DISTINCT FROM c.dist_code
"""


def legacy_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line with its product brand through an optional join.

    The brand-field condition belongs to the optional side (it filters the
    product rows, never the lines), as a legacy outer-join marker on the
    product table means.
    """
    brand_rows = (read_table(spark, data_dir, "product_groups")
                  .where(F.upper("field_name") == "PROD_BRAND")
                  .select(strip_zeros("prod_code").alias("product_key"), F.col("grp_desc").alias("brand")))
    lines = _current(spark, data_dir).select(*KEY, "product_code", strip_zeros("product_code").alias("product_key"))
    return lines.join(brand_rows, "product_key", "left").select(*KEY, "product_code", "brand")


LEGACY_OUTER_JOIN_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT c.dist_code, c.invoice_no, c.line_no, c.product_code, p.grp_desc AS brand
FROM cur c LEFT JOIN product_groups p
  ON ltrim(c.product_code, '0') = ltrim(p.prod_code, '0') AND upper(p.field_name) = 'PROD_BRAND'
"""


def lines_without_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose product key is NOT IN the standard-cost material keys.

    NOT IN semantics: a NULL in the key set would leave no line, and a
    line without a product key never qualifies.  The NULL probe is a
    one-row scalar; the membership test is an anti join on the key.
    """
    keys = read_table(spark, data_dir, "std_costs").select(strip_zeros("material").alias("product_key"))
    has_null = keys.select(F.count_if(F.col("product_key").isNull()).alias("n")).scalar()
    lines = _current(spark, data_dir).select(*KEY, strip_zeros("product_code").alias("product_key"), "net_amt")
    return (lines.where(F.col("product_key").isNotNull() & (has_null == 0))
            .join(keys.distinct(), "product_key", "left_anti")
            .select(*KEY, "product_key", "net_amt"))


LINES_WITHOUT_COST_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT dist_code, invoice_no, line_no, ltrim(product_code, '0') AS product_key, net_amt FROM cur
WHERE ltrim(product_code, '0') NOT IN (SELECT ltrim(material, '0') FROM std_costs)
"""


def param_cutoff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines invoiced on or after the 'inventory_cutoff' parameter (yyyymmdd text)."""
    cutoff = param(_params(spark, data_dir), "inventory_cutoff").cast("int")
    day = F.date_format("invoice_date", "yyyyMMdd").cast("int")
    return _current(spark, data_dir).where(day >= cutoff)


PARAM_CUTOFF_FILTER_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT * FROM cur WHERE CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) >=
  (SELECT CAST(trim(parameter_value) AS INTEGER) FROM run_params WHERE parameter_name = 'inventory_cutoff')
"""


def unmapped_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet and product codes of current lines with no match in the masters.

    Codes compare without leading zeros.  Lines are first reduced to one
    row per (kind, code) with a partial aggregate; only those rows meet the
    master key sets in the anti join.
    """
    lines = _current(spark, data_dir)
    outlets = read_table(spark, data_dir, "outlet_loads").select(strip_zeros("outlet_code").alias("code_key")).distinct()
    products = read_table(spark, data_dir, "product_groups").select(strip_zeros("prod_code").alias("code_key")).distinct()
    out = []
    for kind, column, master in (("outlet", "outlet_code", outlets), ("product", "product_code", products)):
        used = (lines.select(strip_zeros(column).alias("code_key"), "net_amt").where(F.col("code_key").isNotNull())
                .groupBy("code_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amt").alias("net_amt")))
        out.append(used.join(master, "code_key", "left_anti").select(F.lit(kind).alias("kind"), "code_key", "lines", "net_amt"))
    return out[0].unionByName(out[1])


UNMAPPED_REFERENCE_REPORT_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT 'outlet' AS kind, ltrim(outlet_code, '0') AS code_key, count(*) AS lines, sum(net_amt) AS net_amt FROM cur
WHERE outlet_code IS NOT NULL AND ltrim(outlet_code, '0') NOT IN (SELECT ltrim(outlet_code, '0') FROM outlet_loads WHERE outlet_code IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product', ltrim(product_code, '0'), count(*), sum(net_amt) FROM cur
WHERE product_code IS NOT NULL AND ltrim(product_code, '0') NOT IN (SELECT ltrim(prod_code, '0') FROM product_groups WHERE prod_code IS NOT NULL)
GROUP BY 2
"""


def delivery_before_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distributor: lines with both dates, lines delivered before invoicing, most days early."""
    lines = _current(spark, data_dir)
    both = F.col("invoice_date").isNotNull() & F.col("delivery_date").isNotNull()
    early = F.col("delivery_date") < F.col("invoice_date")
    return (lines.groupBy("dist_code").agg(
        F.count_if(both).alias("checked"), F.count_if(early).alias("early"),
        F.max(F.when(early, F.datediff("invoice_date", "delivery_date"))).alias("max_days_early"))
        .where(F.col("checked") > 0))


DELIVERY_BEFORE_INVOICE_SQL = "WITH " + TYPED_SELLOUT_CTE + """
SELECT dist_code, count_if(invoice_date IS NOT NULL AND delivery_date IS NOT NULL) AS checked,
  count_if(delivery_date < invoice_date) AS early,
  CAST(max(CASE WHEN delivery_date < invoice_date THEN invoice_date - delivery_date END) AS INTEGER) AS max_days_early
FROM cur GROUP BY dist_code HAVING count_if(invoice_date IS NOT NULL AND delivery_date IS NOT NULL) > 0
"""


def update_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with the outlet code replaced by the master's padded form when found."""
    master = (read_table(spark, data_dir, "outlet_loads").select("outlet_code").distinct()
              .groupBy(strip_zeros("outlet_code").alias("outlet_key")).agg(F.max("outlet_code").alias("master_code")))
    lines = _current(spark, data_dir).select(*KEY, "outlet_code", strip_zeros("outlet_code").alias("outlet_key"))
    joined = lines.join(master, "outlet_key", "left")
    return joined.select(*KEY, F.coalesce("master_code", "outlet_code").alias("outlet_code"),
                         F.col("master_code").isNotNull().alias("matched"))


UPDATE_FROM_LOOKUP_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
m AS (SELECT ltrim(outlet_code, '0') AS k, max(outlet_code) AS mc FROM outlet_loads WHERE outlet_code IS NOT NULL GROUP BY 1)
SELECT c.dist_code, c.invoice_no, c.line_no, coalesce(m.mc, c.outlet_code) AS outlet_code, m.mc IS NOT NULL AS matched
FROM cur c LEFT JOIN m ON m.k = ltrim(c.outlet_code, '0')
"""


def trailing_six_month_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current line, the outlet's lines dated from six months before it onward.

    Lines are first reduced to counts per (outlet, day).  For every
    (outlet, day) the window start is six calendar months back; a running
    sum over the day counts, ordered newest first with data before probes
    on equal days, gives the count of lines on or after each start.  Work
    per outlet is bounded by its number of distinct days, however many
    lines a busy outlet has.
    """
    lines = _current(spark, data_dir).select(*KEY, strip_zeros("outlet_code").alias("outlet_key"), "invoice_date")
    valid = lines.where(F.col("outlet_key").isNotNull() & F.col("invoice_date").isNotNull())
    daily = valid.groupBy("outlet_key", "invoice_date").agg(F.count(F.lit(1)).alias("n"))
    probes = daily.select("outlet_key", F.col("invoice_date").alias("day"),
                          F.add_months("invoice_date", -6).alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("n"))
    data = daily.select("outlet_key", F.lit(None).cast("date").alias("day"), F.col("invoice_date").alias("at"),
                        F.lit(0).alias("kind"), "n")
    w = (Window.partitionBy("outlet_key").orderBy(F.col("at").desc(), F.col("kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (data.unionByName(probes).withColumn("recent_lines", F.sum("n").over(w))
               .where(F.col("kind") == 1).select("outlet_key", F.col("day").alias("invoice_date"), "recent_lines"))
    return (lines.join(counted, ["outlet_key", "invoice_date"], "left")
            .select(*KEY, "outlet_key", "invoice_date", F.coalesce("recent_lines", F.lit(0)).cast("bigint").alias("recent_lines")))


TRAILING_SIX_MONTH_COUNT_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
l AS (SELECT dist_code, invoice_no, line_no, ltrim(outlet_code, '0') AS outlet_key, invoice_date FROM cur)
SELECT a.dist_code, a.invoice_no, a.line_no, a.outlet_key, a.invoice_date,
  CASE WHEN a.outlet_key IS NULL OR a.invoice_date IS NULL THEN 0 ELSE
    (SELECT count(*) FROM l b WHERE b.outlet_key = a.outlet_key AND b.invoice_date >= a.invoice_date - INTERVAL 6 MONTH) END AS recent_lines
FROM l a
"""


def total_minus_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distributor and month: total net sales, the part to known outlets, the rest."""
    known = (read_table(spark, data_dir, "outlet_loads").select(strip_zeros("outlet_code").alias("outlet_key"))
             .where(F.col("outlet_key").isNotNull()).distinct().withColumn("known", F.lit(True)))
    lines = (_current(spark, data_dir).where(F.col("invoice_date").isNotNull())
             .select("dist_code", F.trunc("invoice_date", "month").alias("month"), "net_amt",
                     strip_zeros("outlet_code").alias("outlet_key")))
    joined = lines.join(known, "outlet_key", "left")
    agg = joined.groupBy("dist_code", "month").agg(
        F.sum("net_amt").alias("total_net"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("net_amt"))), F.lit(0).cast("decimal(28,2)")).alias("known_net"))
    return agg.select("dist_code", "month", "total_net", "known_net",
                      (F.col("total_net") - F.col("known_net")).cast("decimal(28,2)").alias("other_net"))


TOTAL_MINUS_PART_SQL = "WITH " + TYPED_SELLOUT_CTE + """,
k AS (SELECT DISTINCT ltrim(outlet_code, '0') AS ok FROM outlet_loads WHERE outlet_code IS NOT NULL),
l AS (SELECT c.dist_code, date_trunc('month', c.invoice_date) AS month, c.net_amt, k.ok IS NOT NULL AS known
      FROM cur c LEFT JOIN k ON k.ok = ltrim(c.outlet_code, '0') WHERE c.invoice_date IS NOT NULL)
SELECT dist_code, CAST(month AS DATE) AS month, sum(net_amt) AS total_net,
  coalesce(sum(CASE WHEN known THEN net_amt END), 0) AS known_net,
  CAST(sum(net_amt) - coalesce(sum(CASE WHEN known THEN net_amt END), 0) AS DECIMAL(28,2)) AS other_net
FROM l GROUP BY ALL
"""


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of reloaded files whose quantity or gross amount changed from the previous load."""
    raw = read_table(spark, data_dir, "sellout_lines")
    loads = raw.groupBy("file_name", "run_id").agg(F.max("loaded_at").alias("loaded_at"))
    w = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc(), F.col("run_id").desc())
    ranked = loads.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    cols = ["file_name", "run_id", "invoice_no", "line_no", "dist_code", "product_code", "qty", "gross_amt"]
    tagged = raw.select(*cols).join(ranked.select("file_name", "run_id", "_r"), ["file_name", "run_id"])
    new = tagged.where("_r = 1").alias("n")
    old = tagged.where("_r = 2").alias("o")
    cond = ((F.col("n.file_name") == F.col("o.file_name"))
            & F.col("n.invoice_no").eqNullSafe(F.col("o.invoice_no"))
            & F.col("n.line_no").eqNullSafe(F.col("o.line_no"))
            & F.col("n.dist_code").eqNullSafe(F.col("o.dist_code"))
            & F.col("n.product_code").eqNullSafe(F.col("o.product_code")))
    changed = ~F.col("n.qty").eqNullSafe(F.col("o.qty")) | ~F.col("n.gross_amt").eqNullSafe(F.col("o.gross_amt"))
    return new.join(old, cond).where(changed).select(
        F.col("n.file_name").alias("file_name"), F.col("n.invoice_no").alias("invoice_no"),
        F.col("n.line_no").alias("line_no"), F.col("o.qty").alias("old_qty"), F.col("n.qty").alias("new_qty"),
        F.col("o.gross_amt").alias("old_gross_amt"), F.col("n.gross_amt").alias("new_gross_amt")).distinct()


RELOAD_CHANGE_REPORT_SQL = """
WITH loads AS (SELECT file_name, run_id, max(loaded_at) AS loaded_at FROM sellout_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, run_id DESC) AS rk FROM loads),
t AS (SELECT s.*, r.rk FROM sellout_lines s JOIN r USING (file_name, run_id) WHERE r.rk <= 2)
SELECT DISTINCT n.file_name, n.invoice_no, n.line_no, o.qty AS old_qty, n.qty AS new_qty,
       o.gross_amt AS old_gross_amt, n.gross_amt AS new_gross_amt
FROM t n JOIN t o ON n.rk = 1 AND o.rk = 2 AND n.file_name = o.file_name
  AND n.invoice_no IS NOT DISTINCT FROM o.invoice_no AND n.line_no IS NOT DISTINCT FROM o.line_no
  AND n.dist_code IS NOT DISTINCT FROM o.dist_code AND n.product_code IS NOT DISTINCT FROM o.product_code
WHERE n.qty IS DISTINCT FROM o.qty OR n.gross_amt IS DISTINCT FROM o.gross_amt
"""

_CHECKED_AMOUNTS = ["qty", "gross_amt", "disc_amt", "tax_amt", "net_amt"]


def negative_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed quantity/amount column: rows, missing, unparsable and negative values.

    One aggregate pass computes all five columns' counts; the single result
    row is then turned into one row per column.
    """
    raw = read_table(spark, data_dir, "sellout_lines").select(*_CHECKED_AMOUNTS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in _CHECKED_AMOUNTS:
        blank = F.col(c).isNull() | (F.trim(c) == "")
        num = parse_number(c)
        aggs += [F.count_if(blank).alias(f"{c}__missing"),
                 F.count_if(~blank & num.isNull()).alias(f"{c}__unparsable"),
                 F.count_if(num < 0).alias(f"{c}__negatives")]
    wide = raw.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                                           F.col(f"{c}__missing").alias("missing"),
                                           F.col(f"{c}__unparsable").alias("unparsable"),
                                           F.col(f"{c}__negatives").alias("negatives")) for c in _CHECKED_AMOUNTS]))
    return wide.select(stacked.alias("s")).select("s.*")


NEGATIVE_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
  count_if({c} IS NULL OR trim({c}) = '') AS missing,
  count_if(NOT ({c} IS NULL OR trim({c}) = '') AND NOT regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?-')
           AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS unparsable,
  count_if(CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.[0-9]+)?-') THEN -TRY_CAST(rtrim(trim({c}), '-') AS DOUBLE)
                WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END < 0) AS negatives
FROM sellout_lines""" for c in _CHECKED_AMOUNTS)


def row_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive chunk numbers over (file_name, invoice_no, line_no, run_id), chunk size from parameters."""
    size = param(_params(spark, data_dir), "chunk_size").cast("long")
    raw = read_table(spark, data_dir, "sellout_lines").select("file_name", "invoice_no", "line_no", "run_id")
    ordered = global_positions(raw, ["file_name", "invoice_no", "line_no", "run_id"])
    return ordered.select("file_name", "invoice_no", "line_no", "run_id",
                          (F.floor((F.col("_pos") - 1) / size) + 1).cast("bigint").alias("chunk_id"))


ROW_CHUNK_IDS_SQL = """
SELECT file_name, invoice_no, line_no, run_id,
  CAST(floor((row_number() OVER (ORDER BY file_name, invoice_no, line_no, run_id) - 1) /
   (SELECT CAST(trim(parameter_value) AS BIGINT) FROM run_params WHERE parameter_name = 'chunk_size')) + 1 AS BIGINT) AS chunk_id
FROM sellout_lines
"""

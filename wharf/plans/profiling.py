"""Profiling jobs: column profiles, numeric inference, name/content mismatches, metadata, run summary."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.parsing import parse_dmy, parse_number, parse_ymd
from wharf.functions.text import digits_only
from wharf.operators.profile import column_profile as profile_columns
from wharf.operators.profile import kind, union_all
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

WAREHOUSE_TABLES = ["sellout_lines", "outlet_loads", "product_groups", "std_costs", "fx_rates", "fiscal_calendar",
                    "run_params", "plan_months", "grocery_weekly", "admissions", "sql_sources", "dq_results"]
# Column names and kinds of the profiled tables, in file order.
SELLOUT_KINDS = [("file_name", "text"), ("dist_code", "text"), ("invoice_no", "text"), ("line_no", "int"),
                 ("invoice_date", "text"), ("delivery_date", "text"), ("outlet_code", "text"), ("product_code", "text"),
                 ("qty", "text"), ("gross_amt", "text"), ("disc_amt", "text"), ("tax_amt", "text"), ("net_amt", "text"),
                 ("currency", "text"), ("salesman", "text"), ("run_id", "int"), ("loaded_at", "timestamp")]
ADMISSION_KINDS = [("admission_id", "int"), ("patient_name", "text"), ("age", "int"), ("gender", "text"),
                   ("blood_type", "text"), ("medical_condition", "text"), ("admitted_on", "date"), ("doctor", "text"),
                   ("hospital", "text"), ("insurance_provider", "text"), ("billing_amount", "double"),
                   ("room_number", "int"), ("admission_type", "text"), ("discharged_on", "date"),
                   ("medication", "text"), ("test_results", "text"), ("email", "text"), ("phone", "text")]
OUTLET_KINDS = [("load_date", "date"), ("acct_key", "text"), ("acct_type_key", "text"), ("outlet_code", "text"),
                ("store_code", "text"), ("outlet_name", "text"), ("banner", "text"), ("state", "text"),
                ("parent_key", "text"), ("grade", "text"), ("email", "text"), ("phone", "text")]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of admissions and the landed sell-out lines."""
    return union_all([profile_columns(read_table(spark, data_dir, t), t) for t in ("admissions", "sellout_lines")])


def _profile_sql(table: str, kinds: list[tuple[str, str]]) -> str:
    parts = []
    for c, k in kinds:
        txt = f"CAST({c} AS VARCHAR)"
        num = k in ("int", "double")
        top = (f"(SELECT v FROM (SELECT {txt} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1) "
               f"ORDER BY n DESC, v LIMIT 1)")
        topn = (f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c}))")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, "
            + (f"CAST(min({c}) AS DOUBLE) AS min_num, CAST(max({c}) AS DOUBLE) AS max_num, avg({c}) AS mean, "
               f"stddev_samp({c}) AS std, NULL AS min_text, NULL AS max_text, "
               if num else f"NULL AS min_num, NULL AS max_num, NULL AS mean, NULL AS std, min({txt}) AS min_text, "
               f"max({txt}) AS max_text, ")
            + f"{top} AS top_value, {topn} AS top_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = ("SELECT * FROM (" + _profile_sql("admissions", ADMISSION_KINDS) + ")\nUNION ALL\nSELECT * FROM ("
                      + _profile_sql("sellout_lines", SELLOUT_KINDS) + ")")


def approx_profile(df: DataFrame, table: str, relative_error: float = 0.015, accuracy: int = 1000) -> DataFrame:
    """Exact rows and nulls, approximate distinct counts and numeric quartiles, in one aggregate pass.

    Distinct counts have a relative standard error of about 1.2% at the
    default setting (8192 HyperLogLog++ registers), so a 5% error is a
    four-sigma event; quartile ranks are within N/``accuracy`` of the exact
    rank.

    HyperLogLog++ sketches and quantile summaries merge per task, so the
    pass costs one shuffle of one row per task whatever the table size.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    numeric = [c for c in df.columns if kind(df, c) == "numeric"]
    for c in df.columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.approx_count_distinct(c, relative_error).alias(f"{c}__d")]
        if c in numeric:
            aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    wide = df.agg(*aggs)
    rows = []
    for c in df.columns:
        q = F.col(f"{c}__q") if c in numeric else F.lit(None).cast("array<double>")
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                             (F.col("rows") - F.col(f"{c}__n")).alias("nulls"), F.col(f"{c}__d").alias("approx_distinct"),
                             q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap profile of wide tables: approximate distinct counts and quartiles of every column."""
    return union_all([approx_profile(read_table(spark, data_dir, t), t) for t in ("sellout_lines", "admissions")])


# An optional sign, digits and an optional decimal part (the reading of numeric text).
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def numeric_inference(df: DataFrame, table: str) -> DataFrame:
    """Per column: share of rows holding a finite number, and whether the column counts as numeric."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    kinds = {c: kind(df, c) for c in df.columns}
    for c in df.columns:
        if kinds[c] == "numeric":
            v = F.col(c).cast("double")
            ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
        elif kinds[c] == "text":
            ok = F.coalesce(F.trim(c).rlike(NUMERIC_TEXT), F.lit(False))
        else:
            ok = F.lit(False)
        aggs.append(F.count_if(ok).alias(f"{c}__ok"))
    wide = df.agg(*aggs)
    rows = []
    for c in df.columns:
        ratio = F.try_divide(F.col(f"{c}__ok").cast("double"), F.col("rows"))
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), ratio.alias("parsed_ratio"),
                             (F.lit(kinds[c] not in ("date", "timestamp")) & F.coalesce(ratio == 1.0, F.lit(False))).alias("is_numeric")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_column_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column of sell-out lines and admissions can be treated as numeric."""
    return union_all([numeric_inference(read_table(spark, data_dir, t), t) for t in ("sellout_lines", "admissions")])


def _inference_sql(table: str, kinds: list[tuple[str, str]]) -> str:
    parts = []
    for c, k in kinds:
        if k in ("int", "double"):
            ok = f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))"
        elif k == "text":
            ok = f"coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?'), false)"
        else:
            ok = "false"
        ratio = f"CAST(count_if({ok}) AS DOUBLE) / count(*)"
        numeric = "false" if k in ("date", "timestamp") else f"coalesce({ratio} = 1, false)"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {ratio} AS parsed_ratio, {numeric} AS is_numeric FROM {table}")
    return "\nUNION ALL\n".join(parts)


NUMERIC_COLUMN_INFERENCE_SQL = _inference_sql("sellout_lines", SELLOUT_KINDS) + "\nUNION ALL\n" + _inference_sql(
    "admissions", ADMISSION_KINDS)

MISMATCH_TABLES = ["sellout_lines", "outlet_loads", "admissions"]


def expected_kind(name: str) -> str | None:
    """The content a column name promises, or None when the name promises nothing checked here."""
    n = name.lower()
    if "date" in n or n.endswith("_on"):
        return "date"
    if n.endswith("_amt") or n.endswith("amount") or n == "qty":
        return "number"
    if "email" in n:
        return "email"
    if "phone" in n:
        return "phone"
    if n.endswith("_code") or n.endswith("_key"):
        return "code"
    return None


def _fits(df: DataFrame, c: str, expected: str) -> Column:
    k = kind(df, c)
    v = F.col(c).cast("string")
    if expected == "date":
        if k in ("date", "timestamp"):
            return F.lit(True)
        return parse_dmy(v).isNotNull() | parse_ymd(v).isNotNull()
    if expected == "number":
        return F.lit(True) if k == "numeric" else parse_number(v).isNotNull()
    if expected == "email":
        return v.rlike(r"^[^@]*@[^@]*\.[^@]*$")
    if expected == "phone":
        return F.length(digits_only(v)).between(8, 12)
    return ~F.trim(v).rlike(r"\s")


def mismatches(df: DataFrame, table: str) -> DataFrame:
    """Columns whose values do not hold what their names promise, with up to five failing samples."""
    checked = [(c, expected_kind(c)) for c in df.columns if expected_kind(c)]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(e).alias("expected_kind"), F.col(c).cast("string").alias("value"),
                 _fits(df, c, e).alias("ok")) for c, e in checked])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "expected_kind").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("ok")).alias("failing"))
    failing_values = long.where(~F.col("ok")).select("column_name", "value").distinct()
    samples = _smallest(failing_values, 5)
    return (counts.where(F.col("failing") > 0).join(samples, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "expected_kind", "checked", "failing",
                    (F.col("failing") / F.col("checked")).alias("fail_ratio"), "samples"))


def _smallest(values: DataFrame, k: int) -> DataFrame:
    """Per column the k smallest values (text order), found with a per-task top-k before the shuffle."""
    w = Window.partitionBy("column_name").orderBy("value")
    top = values.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("samples"))


def semantic_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose names promise dates, amounts, e-mails, phones or codes that their values do not hold."""
    return union_all([mismatches(read_table(spark, data_dir, t), t) for t in MISMATCH_TABLES])


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every warehouse table: position, lower-case name, type, nullability, longest text.

    Types and nullability come from the file schema; the longest text of
    all string columns of a table is one aggregate pass.
    """
    frames = []
    for t in WAREHOUSE_TABLES:
        df = read_table(spark, data_dir, t)
        texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        lengths = df.agg(*[F.max(F.length(c)).alias(c) for c in texts]) if texts else spark.range(1).select()
        rows = [F.struct(F.lit(t).alias("table_name"), F.lit(i + 1).alias("ordinal_position"),
                         F.lit(f.name.lower()).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.lit("YES" if f.nullable else "NO").alias("is_nullable"),
                         (F.col(f.name) if f.name in texts else F.lit(None)).cast("int").alias("max_length"))
                for i, f in enumerate(df.schema.fields)]
        frames.append(lengths.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(frames)


def run_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-table record counts and status of an anomaly run, plus one run-level 'ALL' row.

    A table is processed ('ok') when it has a numeric column; a table that
    fails to read is reported with the error and the run goes on.  Each
    table costs one aggregate pass whose one-row result is kept.
    """
    rows = []
    for t in WAREHOUSE_TABLES:
        start = time.time()
        try:
            df = read_table(spark, data_dir, t)
            ok = numeric_inference(df, t).agg(F.max("is_numeric")).first()[0]
            n = df.count()
            status = "ok" if ok else "skipped: no numeric column"
            rows.append((t, int(n), status, round(time.time() - start, 3), None))
        except Exception as exc:  # the run reports the table and goes on
            rows.append((t, None, f"error: {str(exc).splitlines()[0][:200]}", round(time.time() - start, 3), None))
    total = sum(r[1] or 0 for r in rows)
    processed = sum(1 for r in rows if r[2] == "ok")
    rows.append(("ALL", total, "completed", round(sum(r[3] for r in rows), 3), processed))
    report = spark.createDataFrame(rows, "table_name string, total_records bigint, status string, "
                                         "processing_seconds double, tables_processed bigint")
    store = TableStore.for_run(spark, "run_summary_report", out_dir)
    store.overwrite("run_summary", report.where(F.col("table_name") == "ALL"))
    store.overwrite("run_tables", report.where(F.col("table_name") != "ALL"))
    return report


def _mismatch_sql() -> str:
    """DuckDB text of the name/content mismatch check (``{v}`` stands for the value as text)."""
    dmy = "(regexp_full_match(trim({v}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(trim({v}), '%d/%m/%Y') IS NOT NULL)"
    ymd = "(regexp_full_match(trim({v}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(trim({v}), '%Y-%m-%d') IS NOT NULL)"
    number = ("(regexp_full_match(trim({v}), '[0-9]+(\\.[0-9]+)?-') OR "
              "regexp_full_match(trim({v}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))")
    parts = []
    for table, kinds in (("sellout_lines", SELLOUT_KINDS), ("outlet_loads", OUTLET_KINDS), ("admissions", ADMISSION_KINDS)):
        for c, k in kinds:
            e = expected_kind(c)
            if e is None:
                continue
            if e == "date":
                ok = "true" if k in ("date", "timestamp") else f"coalesce({dmy} OR {ymd}, false)"
            elif e == "number":
                ok = "true" if k in ("int", "double") else f"coalesce({number}, false)"
            elif e == "email":
                ok = "regexp_full_match({v}, '[^@]*@[^@]*\\.[^@]*')"
            elif e == "phone":
                ok = "length(regexp_replace({v}, '[^0-9]', '', 'g')) BETWEEN 8 AND 12"
            else:
                ok = "NOT regexp_matches(trim({v}), '\\s')"
            text = f"CAST({c} AS VARCHAR)"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, '{e}' AS expected_kind,
  count(*) AS checked, count_if(NOT ({ok.format(v='v')})) AS failing,
  CAST(count_if(NOT ({ok.format(v='v')})) AS DOUBLE) / count(*) AS fail_ratio,
  (SELECT list(x ORDER BY x)[1:5] FROM (SELECT DISTINCT {text} AS x FROM {table}
     WHERE {c} IS NOT NULL AND NOT ({ok.format(v=text)}))) AS samples
FROM (SELECT {text} AS v FROM {table} WHERE {c} IS NOT NULL)
HAVING count_if(NOT ({ok.format(v='v')})) > 0""")
    return "\nUNION ALL\n".join(parts)


SEMANTIC_MISMATCH_SQL = _mismatch_sql()

"""Flattening of model-written data-quality results (JSON text, often inside a code fence).

Text is parsed with Spark's VARIANT parser, so malformed or truncated JSON
becomes NULL instead of failing the job; such rows go to a quarantine
table with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.sources.files import read_multiline_csv
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

# The JSON between a line starting with three backticks and the next such line (or the end).
FENCED = r"(?s)(?:^|\n)```[^\n]*\n(.*?)(?:\n```|$)"
FINDING_FIELDS = ["issue", "count", "query", "fix"]


def unfenced(c: Column) -> Column:
    """The fenced JSON when the text has a fence line, else the whole trimmed text."""
    has_fence = c.rlike(r"(?m)^```")
    return F.when(has_fence, F.regexp_extract(c, FENCED, 1)).otherwise(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _parsed_object(c: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(unfenced(c)), "$", "map<string, variant>")


def _all_values(m: Column, kind: str) -> Column:
    return F.forall(F.map_values(F.transform_values(m, lambda k, v: F.schema_of_variant(v))),
                    lambda s: s.startswith(kind))


def findings(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows per column finding, quarantine) of the data_quality_analysis text."""
    m = _parsed_object(F.col("data_quality_analysis"))
    ok = m.isNotNull() & _all_values(m, "OBJECT")
    staged = results.select("table_name", "run_ts", "data_quality_analysis", m.alias("_m"), ok.alias("_ok"))
    good = staged.where("_ok").select(
        "table_name", F.to_timestamp_ntz("run_ts", F.lit("yyyy-MM-dd HH:mm:ss")).alias("run_ts"),
        F.explode("_m").alias("column_key", "_v"))
    flat = good.select("table_name", "run_ts", "column_key", *[
        F.coalesce(F.variant_get("_v", f"$.{f}", "string"), F.lit("")).alias(f) for f in FINDING_FIELDS])
    bad = staged.where(~F.col("_ok")).select("table_name", "run_ts", F.col("data_quality_analysis").alias("raw_text"),
                                             F.lit("not a JSON object of objects").alias("reason"))
    return flat, bad


def dq_results_flatten(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per table, run and column finding; unparsable results quarantined with their raw text."""
    flat, bad = findings(read_table(spark, data_dir, "dq_results"))
    store = TableStore.for_run(spark, "dq_results_flatten", out_dir)
    store.overwrite("dq_results_quarantine", bad)
    return store.overwrite("dq_findings", flat)


def semantic_notes(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    text = F.col("semantic_analysis")
    blank = text.isNull() | (F.regexp_replace(text, r"\s", "") == "")
    m = _parsed_object(text)
    ok = m.isNotNull() & _all_values(m, "STRING")
    staged = results.where(~blank).select("table_name", "run_ts", "semantic_analysis", m.alias("_m"), ok.alias("_ok"))
    good = staged.where("_ok").select(
        "table_name", F.to_timestamp_ntz("run_ts", F.lit("yyyy-MM-dd HH:mm:ss")).alias("run_ts"),
        F.explode("_m").alias("column_key", "_v")).select(
        "table_name", "run_ts", "column_key", F.variant_get("_v", "$", "string").alias("description"))
    bad = staged.where(~F.col("_ok")).select("table_name", "run_ts", F.col("semantic_analysis").alias("raw_text"),
                                             F.lit("not a JSON object of text values").alias("reason"))
    return good, bad


def semantic_analysis_flatten(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per table, run and column of the semantic notes; unparsable notes quarantined."""
    good, bad = semantic_notes(read_table(spark, data_dir, "dq_results"))
    store = TableStore.for_run(spark, "semantic_analysis_flatten", out_dir)
    store.overwrite("semantic_quarantine", bad)
    return store.overwrite("semantic_notes", good)


DOCUMENT_SECTIONS = ["verified_anomalies", "quality_issues", "sql_checks", "sensitive_data_compliance_suggestions"]


def analysis_documents(results: DataFrame) -> DataFrame:
    """One analysis document per (table, run) built from its findings and semantic notes.

    verified_anomalies: findings with a positive count; quality_issues:
    issue, columns and fix; sql_checks: purpose and query;
    sensitive_data_compliance_suggestions: columns whose name or note points
    at contact or identity data, with a masking technique.
    """
    flat, _ = findings(results)
    notes, _ = semantic_notes(results)
    key = ["table_name", "run_ts"]
    count = F.col("count").try_cast("long")
    items = flat.groupBy(*key).agg(
        F.collect_list(F.when(count > 0, F.struct(F.col("column_key").alias("row_id"), F.lit(True).alias("is_genuine"),
                                                  F.col("issue").alias("reason")))).alias("verified_anomalies"),
        F.collect_list(F.struct("issue", F.array("column_key").alias("columns"), "fix")).alias("quality_issues"),
        F.collect_list(F.struct(F.col("issue").alias("purpose"), "query")).alias("sql_checks"))
    sensitive = F.lower(F.concat_ws(" ", "column_key", "description")).rlike("mail|phone|name|address")
    comp = notes.where(sensitive).groupBy(*key).agg(F.collect_list(F.struct(
        F.col("column_key").alias("column"), F.array(F.lit("PII"), F.lit("GDPR")).alias("compliance_standard"),
        F.lit("partial_mask").alias("masking_technique"), F.col("description").alias("justification"))).alias(
        "sensitive_data_compliance_suggestions"))
    return items.join(comp, key, "left")


def analysis_document_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each analysis document's four arrays into one table each; returns the row count per table."""
    docs = analysis_documents(read_table(spark, data_dir, "dq_results")).checkpoint(eager=True)
    store = TableStore.for_run(spark, "analysis_document_tables", out_dir)
    counts = []
    for section in DOCUMENT_SECTIONS:
        table = docs.select("table_name", "run_ts", F.explode(section).alias("x")).select("table_name", "run_ts", "x.*")
        table = store.overwrite(section, table)
        counts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(section).alias("section"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


#: Columns of the wide report beside those of the findings.
REPORT_COLUMNS = ["table_name", "run_ts", "data_quality_analysis", "semantic_analysis"]


def wide_findings(results: DataFrame) -> DataFrame:
    """One row per analysis with a ``quality_`` column for every finding key of any analysis; cells hold JSON.

    Keys that differ in case only share a column.  An analysis that is no JSON
    object keeps its text in ``data_quality_analysis``; repeated rows count once.
    """
    parsed = _parsed_object(F.col("data_quality_analysis"))
    found = results.select(*REPORT_COLUMNS).distinct().withColumn("_m", parsed)
    report = found.select("table_name", "run_ts", F.when(F.col("_m").isNull(), F.col("data_quality_analysis")).alias("data_quality_analysis"), "semantic_analysis",
                          F.explode_outer("_m").alias("_key", "_value")).withColumn("_column", F.lower("_key"))
    # one report column for each key: there are as many as the analysed tables have columns
    names = {r["_column"]: r["name"] for r in report.where("_key is not null").groupBy("_column").agg(F.min("_key").alias("name")).orderBy("_column").collect()}
    if not names:
        return report.select(*REPORT_COLUMNS)
    wide = report.groupBy(*REPORT_COLUMNS).pivot("_column", list(names)).agg(F.min(F.to_json("_value")))
    return wide.toDF(*REPORT_COLUMNS, *[f"quality_{name}" for name in names.values()])


def findings_wide_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data-quality analysis as one line of a CSV report, a column per finding key; returns the report read back."""
    report = wide_findings(read_table(spark, data_dir, "dq_results"))
    path = TableStore.for_run(spark, "findings_wide_report", out_dir).write_csv("analysis_report", report)
    return read_multiline_csv(spark, path, report.columns)


def dq_findings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finding's episodes: neighbouring analyses of a table that all report on the same column.

    An episode is resolved by the table's next analysis, which no longer has the
    finding; a finding that comes back starts a new episode.
    """
    results, key = read_table(spark, data_dir, "dq_results"), ["table_name", "run_ts"]
    parsed = _parsed_object(F.col("data_quality_analysis"))
    time = F.when(F.col("run_ts").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.col("run_ts").try_cast("timestamp_ntz"))
    sound = results.select("table_name", time.alias("run_ts"), parsed.alias("_m")).where(
        F.col("run_ts").isNotNull() & F.coalesce(_all_values(F.col("_m"), "OBJECT"), F.lit(False))).select(*key, F.map_keys("_m").alias("keys"))
    in_time = Window.partitionBy("table_name").orderBy("run_ts")
    analyses = sound.select(*key).distinct().select(*key, F.row_number().over(in_time).alias("number"), F.lead("run_ts").over(in_time).alias("next"))
    held = sound.select(*key, F.explode("keys").alias("column_key")).distinct().join(analyses, key)
    finding = Window.partitionBy("table_name", "column_key").orderBy("number")
    # numbers rise by one within an episode, as the count of the finding's analyses does
    runs = held.withColumn("run", F.col("number") - F.row_number().over(finding)).groupBy("table_name", "column_key", "run").agg(
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"), F.count("*").alias("analyses"), F.max_by("next", "number").alias("resolved_at"))
    return runs.select("table_name", "column_key", F.row_number().over(Window.partitionBy("table_name", "column_key").orderBy("run")).alias("episode"),
                       "first_seen", "last_seen", "analyses", "resolved_at")

"""Data-quality rule jobs over admissions: suggest, evaluate, chunk and merge, issue lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.ordering import global_positions
from wharf.operators.profile import kind
from wharf.operators.rules import rule_violations, suggest_rules
from wharf.plans.admissions import ADMISSION_COLUMNS, admission_rule_failures, admissions, distinct_admissions
from wharf.plans.masking import column_tags, compliance_rules
from wharf.sources.store import TableStore

RULE_COLUMNS = ["rule_name", "rule_type", "affected_columns", "lower_bound", "upper_bound", "severity",
                "validation_expression"]
SPLIT_DATE = "2024-01-01"
CHUNK_ROWS = 1500


def rule_suggestion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NOT_NULL, UNIQUENESS and RANGE rules proposed from all admissions; the rule table is published."""
    rules = suggest_rules(admissions(spark, data_dir), "admissions").select(*RULE_COLUMNS)
    return TableStore.for_run(spark, "rule_suggestion", out_dir).overwrite("dq_rules", rules)


def _rule_sql(table: str, source: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB text of the rule suggestion over ``source`` for (column, kind) pairs in column order."""
    parts = []
    for pos, (c, k) in enumerate(columns):
        parts.append(f"SELECT {pos} AS pos, '{c}' AS col, 'NOT_NULL' AS rule_type, NULL AS lo, NULL AS hi FROM {source} HAVING count(*) = count({c})")
        parts.append(f"SELECT {pos}, '{c}', 'UNIQUENESS', NULL, NULL FROM {source} HAVING count(DISTINCT {c}) = count({c})")
        if k in ("int", "double", "date"):
            fmt = {"int": "CAST({x}({c}) AS VARCHAR)", "double": "CAST({x}({c}) AS VARCHAR)",
                   "date": "strftime({x}({c}), '%Y-%m-%d')"}[k]
            parts.append(f"SELECT {pos}, '{c}', 'RANGE', {fmt.format(x='min', c=c)}, {fmt.format(x='max', c=c)} "
                         f"FROM {source} HAVING count({c}) > 0")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({body})
SELECT 'DQR_{table.upper()}_' || rule_type || '_' || lpad(CAST(row_number() OVER (PARTITION BY rule_type ORDER BY pos) AS VARCHAR), 2, '0') AS rule_name,
  rule_type, [col] AS affected_columns, lo AS lower_bound, hi AS upper_bound,
  CASE WHEN rule_type = 'RANGE' THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
  CASE WHEN rule_type = 'NOT_NULL' THEN col || ' IS NOT NULL'
       WHEN rule_type = 'UNIQUENESS' THEN 'COUNT(' || col || ') = COUNT(DISTINCT ' || col || ')'
       ELSE col || ' BETWEEN ''' || lo || ''' AND ''' || hi || '''' END AS validation_expression
FROM r"""


ADMISSION_KINDS = [("admission_id", "int"), ("patient_name", "text"), ("age", "int"), ("gender", "text"),
                   ("blood_type", "text"), ("medical_condition", "text"), ("admitted_on", "date"), ("doctor", "text"),
                   ("hospital", "text"), ("insurance_provider", "text"), ("billing_amount", "double"),
                   ("room_number", "int"), ("admission_type", "text"), ("discharged_on", "date"),
                   ("medication", "text"), ("test_results", "text"), ("email", "text"), ("phone", "text")]
RULE_SUGGESTION_SQL = _rule_sql("admissions", "admissions", ADMISSION_KINDS)


def rule_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules learned on admissions before 2024 counted against admissions from 2024 on.

    The learned rule table has at most three rules per column, so it is
    brought to the driver as a small list; each rule then becomes a fixed
    expression (never rule text) in one evaluation pass.
    """
    adm = admissions(spark, data_dir)
    split = F.lit(SPLIT_DATE).cast("date")
    learned = suggest_rules(adm.where(F.col("admitted_on") < split), "admissions").select(
        "rule_name", "rule_type", "column_name", "lower_bound", "upper_bound")
    rules = [r.asDict() for r in learned.collect()]
    checked_rows = adm.where(F.col("admitted_on") >= split)
    counts, rejects = rule_violations(checked_rows, rules, "admission_id")
    store = TableStore.for_run(spark, "rule_evaluation", out_dir)
    store.overwrite("rule_rejects", rejects)
    return counts.join(learned.select("rule_name", "rule_type", "column_name"), "rule_name").select(
        "rule_name", "rule_type", "column_name", "checked", "violations")


def _evaluation_sql() -> str:
    rules = "(" + _rule_sql("admissions", "(SELECT * FROM admissions WHERE admitted_on < DATE '2024-01-01')",
                            ADMISSION_KINDS) + ")"
    cases = []
    for c, k in ADMISSION_KINDS:
        cast = {"int": "DOUBLE", "double": "DOUBLE", "date": "DATE"}.get(k)
        cases.append(f"WHEN r.rule_type = 'NOT_NULL' AND r.affected_columns[1] = '{c}' THEN (SELECT count(*) FROM chk WHERE {c} IS NULL)")
        cases.append(f"WHEN r.rule_type = 'UNIQUENESS' AND r.affected_columns[1] = '{c}' THEN "
                     f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM chk WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))")
        if cast:
            cases.append(f"WHEN r.rule_type = 'RANGE' AND r.affected_columns[1] = '{c}' THEN (SELECT count(*) FROM chk WHERE "
                         f"CAST({c} AS {cast}) < TRY_CAST(r.lower_bound AS {cast}) OR CAST({c} AS {cast}) > TRY_CAST(r.upper_bound AS {cast}))")
    return f"""
WITH chk AS (SELECT * FROM admissions WHERE admitted_on >= DATE '2024-01-01'),
rules AS {rules}
SELECT r.rule_name, r.rule_type, r.affected_columns[1] AS column_name, (SELECT count(*) FROM chk) AS checked,
  CAST(CASE {' '.join(cases)} END AS BIGINT) AS violations
FROM rules r"""


RULE_EVALUATION_SQL = _evaluation_sql()


def chunk_rules(spark: SparkSession, data_dir: str, rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """Rules suggested per chunk of admissions (distinct ids, ordered by id, ``rows_per_chunk`` per chunk)."""
    adm = distinct_admissions(spark, data_dir)
    positioned = global_positions(adm, ["admission_id"])
    chunked = positioned.withColumn("chunk_id", (F.floor((F.col("_pos") - 1) / rows_per_chunk) + 1).cast("int")).drop("_pos")
    return suggest_rules(chunked.select(*ADMISSION_COLUMNS, "chunk_id"), "admissions", ["chunk_id"])


def merge_chunk_rules(per_chunk: DataFrame) -> DataFrame:
    """One row per (rule_type, column_name) proposed in any chunk: chunk count, first chunk, widest bounds.

    Bounds compare as numbers for numeric columns and as yyyy-MM-dd text
    (time order) for dates; the per-chunk numeric extremes are kept as
    numbers until the merged bound is printed.
    """
    integral_num = F.col("lower_bound").rlike("^-?[0-9]+$")
    merged = per_chunk.groupBy("rule_type", "column_name").agg(
        F.countDistinct("chunk_id").alias("chunks"), F.min("chunk_id").alias("first_chunk"),
        F.first("kind").alias("kind"),
        F.min("min_num").alias("_lo_num"), F.max("max_num").alias("_hi_num"),
        F.min("lower_bound").alias("_lo_txt"), F.max("upper_bound").alias("_hi_txt"),
        F.min(integral_num).alias("_integral"))
    def bound(num, txt):
        return (F.when(F.col("rule_type") != "RANGE", F.lit(None).cast("string"))
                .when(F.col("kind") != "numeric", F.col(txt))
                .when(F.col("_integral"), F.col(num).cast("long").cast("string"))
                .otherwise(F.col(num).cast("string")))
    return merged.select("rule_type", "column_name", F.col("chunks").cast("long").alias("chunks"),
                         F.col("first_chunk").cast("int").alias("first_chunk"),
                         bound("_lo_num", "_lo_txt").alias("lower_bound"), bound("_hi_num", "_hi_txt").alias("upper_bound"))


def chunked_rule_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules per chunk of 1500 admissions, tagged with the chunk id (written), then merged across chunks."""
    per_chunk = chunk_rules(spark, data_dir)
    store = TableStore.for_run(spark, "chunked_rule_merge", out_dir)
    per_chunk = store.overwrite("chunk_rules", per_chunk)
    return merge_chunk_rules(per_chunk)


# Suggested fix for each failing admissions check, in plain words.
ISSUE_TEXT = {
    "gender_domain": ("gender outside Male, Female, Other", "map spellings to the allowed values"),
    "blood_type_domain": ("blood type outside the eight ABO/Rh groups", "set unknown or invalid groups to NULL"),
    "age_range": ("age below 0 or above 120", "reject the row or correct the age at the source"),
    "billing_range": ("negative billing amount", "treat as a refund line or correct the sign"),
    "date_order": ("discharge before admission", "swap or correct the dates at the source"),
    "email_pattern": ("malformed e-mail address", "set placeholders to NULL and validate on entry"),
    "condition_placeholder": ("missing or placeholder medical condition", "replace placeholders with NULL"),
}


def quality_issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality issues found in admissions: issue, affected columns, failing rows and a suggested fix."""
    failures = admission_rule_failures(distinct_admissions(spark, data_dir))
    texts = spark.createDataFrame([(k, v[0], v[1]) for k, v in ISSUE_TEXT.items()], "rule string, issue string, fix string")
    counts = failures.groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("failing_rows"))
    return counts.join(F.broadcast(texts), "rule").select(
        "rule", "issue", F.array("column_name").alias("columns"), "failing_rows", "fix")


def anomaly_rules(df: DataFrame) -> DataFrame:
    """Per numeric column: an outlier rule from the quartiles (outside Q1 - 3 IQR .. Q3 + 3 IQR)."""
    numeric = [c for c in df.columns if kind(df, c) == "numeric" and c != "admission_id"]
    qs = df.agg(*[F.percentile_approx(c, [0.25, 0.75], 10000).alias(c) for c in numeric])
    rows = [F.struct(F.lit(c).alias("column_name"), (F.col(c)[0] - 3 * (F.col(c)[1] - F.col(c)[0])).alias("lo"),
                     (F.col(c)[1] + 3 * (F.col(c)[1] - F.col(c)[0])).alias("hi")) for c in numeric]
    return qs.select(F.explode(F.array(*rows)).alias("r")).select(
        F.concat(F.lit("values of "), F.col("r.column_name"), F.lit(" far outside their quartiles")).alias("description"),
        F.array("r.column_name").alias("affected_columns"),
        F.concat(F.col("r.column_name"), F.lit(" NOT BETWEEN "), F.col("r.lo").cast("string"), F.lit(" AND "),
                 F.col("r.hi").cast("string")).alias("detection_expression"),
        F.lit("MEDIUM").alias("severity"), F.lit("review the row and the source system").alias("recommended_action"))


def dq_rule_generation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality rules per chunk (merged), compliance rules per column and anomaly rules: three rule tables.

    Returns the merged quality rules; the three tables are published.
    """
    store = TableStore.for_run(spark, "dq_rule_generation_run", out_dir)
    per_chunk = store.overwrite("quality_rules_by_chunk", chunk_rules(spark, data_dir))
    merged = store.overwrite("quality_rules", merge_chunk_rules(per_chunk))
    adm = admissions(spark, data_dir)
    store.overwrite("compliance_rules", compliance_rules(column_tags(adm, "admissions")))
    store.overwrite("anomaly_rules", anomaly_rules(adm))
    return merged


"""Jobs over hospital admissions: samples, encodings, checks and clean-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import title_case
from wharf.operators import sampling
from wharf.operators.encoding import ordinal_codes, standardise
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table, required_param

ADMISSION_COLUMNS = ["admission_id", "patient_name", "age", "gender", "blood_type", "medical_condition",
                     "admitted_on", "doctor", "hospital", "insurance_provider", "billing_amount", "room_number",
                     "admission_type", "discharged_on", "medication", "test_results", "email", "phone"]
TEXT_COLUMNS = ["patient_name", "gender", "blood_type", "medical_condition", "doctor", "hospital",
                "insurance_provider", "admission_type", "medication", "test_results", "email", "phone"]
SEED = 42


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with copies of one admission_id counted once (rows equal in the id are copies)."""
    return admissions(spark, data_dir).dropDuplicates(["admission_id"])


def uniform_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Repeatable uniform sample of min(5% of rows, 1000) admissions."""
    adm = admissions(spark, data_dir)
    n = F.least(F.floor(adm.select(F.count(F.lit(1))).scalar() * 0.05), F.lit(1000))
    return sampling.uniform_sample(adm, n, seed, 1000)


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample of min(1000, N) admissions keeping the medical-condition mix (NULL is its own stratum)."""
    adm = admissions(spark, data_dir)
    n = F.least(adm.select(F.count(F.lit(1))).scalar(), F.lit(1000))
    drawn = sampling.stratified_sample(adm, "medical_condition", n, seed, 1000)
    return drawn.withColumn("stratum", F.col("medical_condition"))


def value_count_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per medical condition and the sample deviation of those counts."""
    counts = (admissions(spark, data_dir).where(F.col("medical_condition").isNotNull())
              .groupBy(F.col("medical_condition").alias("value")).agg(F.count(F.lit(1)).alias("count")))
    spread = counts.select(F.stddev_samp("count")).scalar()
    return counts.withColumn("count_std", spread)


VALUE_COUNT_SPREAD_SQL = """
WITH c AS (SELECT medical_condition AS value, count(*) AS count FROM admissions WHERE medical_condition IS NOT NULL GROUP BY 1)
SELECT value, count, (SELECT stddev_samp(count) FROM c) AS count_std FROM c
"""


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient names in title case: a letter after any non-letter is upper-cased."""
    return admissions(spark, data_dir).select("admission_id", "patient_name",
                                              title_case("patient_name").alias("name_clean"))


TITLE_CASE_NAMES_SQL = """
SELECT admission_id, patient_name,
  CASE WHEN patient_name IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(patient_name, ''),
    lambda ch, i: CASE WHEN NOT regexp_matches(ch, '\\p{L}') THEN ch
                       WHEN i = 1 OR NOT regexp_matches(substr(patient_name, i - 1, 1), '\\p{L}') THEN upper(ch)
                       ELSE lower(ch) END), '') END AS name_clean
FROM admissions
"""


def code_remap_update(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Ordered chain of code remaps and null fills, stamped with the run id."""
    adm = admissions(spark, data_dir)
    gender = F.col("gender")
    gender = F.when(gender.isin("M", "male"), "Male").otherwise(gender)
    gender = F.when(gender.isin("F", "female"), "Female").otherwise(gender)
    blood = F.when(F.col("blood_type").isin("C+", "unknown"), F.lit(None)).otherwise(F.col("blood_type"))
    return adm.select("admission_id", gender.alias("gender"), blood.alias("blood_type"),
                      F.coalesce("billing_amount", F.lit(0.0)).alias("billing_amount"),
                      F.lit(run_id).cast("bigint").alias("run_id"))


CODE_REMAP_UPDATE_SQL = """
SELECT admission_id,
  CASE WHEN gender IN ('M', 'male') THEN 'Male' WHEN gender IN ('F', 'female') THEN 'Female' ELSE gender END AS gender,
  CASE WHEN blood_type IN ('C+', 'unknown') THEN NULL ELSE blood_type END AS blood_type,
  coalesce(billing_amount, 0.0) AS billing_amount, CAST(1 AS BIGINT) AS run_id
FROM admissions
"""


def retention_purge_by_param(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admissions within the retention period ('retention_months' before 'as_of_date'); table rewritten."""
    params = read_table(spark, data_dir, "run_params")
    cutoff = F.add_months(required_param(params, "as_of_date").cast("date"),
                          -required_param(params, "retention_months").cast("int"))
    kept = admissions(spark, data_dir).where(F.col("admitted_on") >= cutoff)
    return TableStore.for_run(spark, "retention_purge_by_param", out_dir).overwrite("admissions", kept)


RETENTION_PURGE_BY_PARAM_SQL = """
SELECT * FROM admissions WHERE admitted_on >= (
  SELECT CAST(max(CASE WHEN parameter_name = 'as_of_date' THEN CAST(trim(parameter_value) AS DATE) END)
         - to_months(max(CASE WHEN parameter_name = 'retention_months' THEN CAST(trim(parameter_value) AS INTEGER) END)) AS DATE)
  FROM run_params)
"""


def latest_admission_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest admission, their admission count, and the average bill of that condition.

    Both the per-patient latest row and the per-condition average are
    partial aggregates, so a patient or condition with very many rows is
    combined within each task before the shuffle.
    """
    adm = distinct_admissions(spark, data_dir).withColumn("patient_key", F.lower(F.trim("patient_name")))
    cols = ["admission_id", "admitted_on", "hospital", "medical_condition", "billing_amount"]
    latest = adm.groupBy("patient_key").agg(
        F.max_by(F.struct(*cols), F.struct("admitted_on", "admission_id")).alias("l"),
        F.count(F.lit(1)).alias("admissions"))
    cond = adm.groupBy("medical_condition").agg(F.avg("billing_amount").alias("condition_avg_billing"))
    rows = latest.select("patient_key", "l.*", "admissions")
    return (rows.join(cond, "medical_condition", "left")
            .select("patient_key", *cols, "admissions", "condition_avg_billing"))


LATEST_ADMISSION_PER_PATIENT_SQL = """
WITH a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY admission_id) rn FROM admissions) WHERE rn = 1),
k AS (SELECT *, lower(trim(patient_name)) AS patient_key FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY admitted_on DESC, admission_id DESC) AS rn,
             count(*) OVER (PARTITION BY patient_key) AS admissions FROM k),
c AS (SELECT medical_condition, avg(billing_amount) AS condition_avg_billing FROM a WHERE medical_condition IS NOT NULL GROUP BY 1)
SELECT patient_key, admission_id, admitted_on, hospital, r.medical_condition, billing_amount, admissions, c.condition_avg_billing
FROM r LEFT JOIN c ON c.medical_condition = r.medical_condition WHERE rn = 1
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text column of admissions as 0-based codes over its sorted distinct values."""
    adm = distinct_admissions(spark, data_dir)
    return ordinal_codes(adm, "admission_id", TEXT_COLUMNS)


ORDINAL_ENCODE_SQL = "WITH a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY admission_id) rn FROM admissions) WHERE rn = 1)\nSELECT admission_id, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NULL THEN NULL ELSE dense_rank() OVER (ORDER BY {c}) - 1 END AS INTEGER) AS {c}_code"
    for c in TEXT_COLUMNS) + " FROM a"

FEATURES = ["age", "billing_amount", "room_number", "stay_days"]


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric admission features, one row per admission_id (stay_days = discharge minus admission)."""
    return numeric_features(distinct_admissions(spark, data_dir))


def numeric_features(adm: DataFrame) -> DataFrame:
    return adm.select("admission_id", F.col("age").cast("double").alias("age"), "billing_amount",
                      F.col("room_number").cast("double").alias("room_number"),
                      F.datediff("discharged_on", "admitted_on").cast("double").alias("stay_days"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised by mean and population deviation; missing values become 0 (the mean)."""
    z = standardise(feature_frame(spark, data_dir), FEATURES)
    return z.select("admission_id", *[F.col(f).alias(f"{f}_z") for f in FEATURES])


STANDARD_SCALE_SQL = """
WITH a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY admission_id) rn FROM admissions) WHERE rn = 1),
f AS (SELECT admission_id, CAST(age AS DOUBLE) AS age, billing_amount, CAST(room_number AS DOUBLE) AS room_number,
             CAST(discharged_on - admitted_on AS DOUBLE) AS stay_days FROM a),
s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES) + """ FROM f)
SELECT admission_id, """ + ", ".join(
    f"coalesce(CASE WHEN s_{c} = 0 THEN {c} - m_{c} ELSE ({c} - m_{c}) / s_{c} END, 0.0) AS {c}_z" for c in FEATURES) + """
FROM f, s
"""

# Allowed values of the domain rules, as written in the admissions quality rules.
GENDER_DOMAIN = ["Male", "Female", "Other"]
BLOOD_TYPE_DOMAIN = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
CONDITION_PLACEHOLDERS = ["n/a", "tbd", "unknown"]
EMAIL_RULE = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"


def admission_rule_failures(adm: DataFrame) -> DataFrame:
    """(admission_id, rule, column_name, value) for every failing rule of a row.

    A NULL value fails no rule except the placeholder rule.  All rules are
    evaluated in one projection; failures are exploded from an array.
    """
    def v(c):
        return F.col(c).cast("string")
    mc = F.col("medical_condition")
    rules = [
        ("gender_domain", "gender", ~F.col("gender").isin(GENDER_DOMAIN), v("gender")),
        ("blood_type_domain", "blood_type", ~F.col("blood_type").isin(BLOOD_TYPE_DOMAIN), v("blood_type")),
        ("age_range", "age", (F.col("age") < 0) | (F.col("age") > 120), v("age")),
        ("billing_range", "billing_amount", F.col("billing_amount") < 0, v("billing_amount")),
        ("date_order", "discharged_on", F.col("discharged_on") < F.col("admitted_on"),
         F.date_format("discharged_on", "yyyy-MM-dd")),
        ("email_pattern", "email", ~F.col("email").rlike(EMAIL_RULE), v("email")),
        ("condition_placeholder", "medical_condition",
         mc.isNull() | (F.trim(mc) == "") | F.lower(mc).isin(CONDITION_PLACEHOLDERS), mc),
    ]
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                                        value.alias("value")))
        for rule, col, cond, value in rules]))
    return adm.select("admission_id", F.explode(hits).alias("f")).select("admission_id", "f.*")


def domain_range_pattern_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing (admission, rule) rows of the domain, range, date-order, pattern and placeholder rules."""
    failures = admission_rule_failures(distinct_admissions(spark, data_dir))
    return TableStore.for_run(spark, "domain_range_pattern_checks", out_dir).overwrite("admission_rejects", failures)


DOMAIN_RANGE_PATTERN_CHECKS_SQL = """
WITH a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY admission_id) rn FROM admissions) WHERE rn = 1)
SELECT admission_id, 'gender_domain' AS rule, 'gender' AS column_name, gender AS value FROM a WHERE gender NOT IN ('Male', 'Female', 'Other')
UNION ALL SELECT admission_id, 'blood_type_domain', 'blood_type', blood_type FROM a WHERE blood_type NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')
UNION ALL SELECT admission_id, 'age_range', 'age', CAST(age AS VARCHAR) FROM a WHERE age < 0 OR age > 120
UNION ALL SELECT admission_id, 'billing_range', 'billing_amount', CAST(billing_amount AS VARCHAR) FROM a WHERE billing_amount < 0
UNION ALL SELECT admission_id, 'date_order', 'discharged_on', strftime(discharged_on, '%Y-%m-%d') FROM a WHERE discharged_on < admitted_on
UNION ALL SELECT admission_id, 'email_pattern', 'email', email FROM a WHERE NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*')
UNION ALL SELECT admission_id, 'condition_placeholder', 'medical_condition', medical_condition FROM a
  WHERE medical_condition IS NULL OR trim(medical_condition) = '' OR lower(medical_condition) IN ('n/a', 'tbd', 'unknown')
"""

"""Compliance tagging and masking of admissions and outlet contact data.

Masks are deterministic expressions: salted SHA-256 tokens, a per-patient
date shift derived from the same hash, partial masks and generalisation.
Nothing leaves the JVM; no lookup table of real values is ever built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.text import ONE_AT_DOT_AFTER, digits_only, mask_email, mask_phone, salted_sha256
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

DEFAULT_SALT = "k9"


def _admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def hash_tokenise(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Salted one-way tokens for patient name, e-mail and phone (equal values, equal tokens)."""
    adm = _admissions(spark, data_dir)
    return adm.select("admission_id", salted_sha256("patient_name", salt).alias("patient_token"),
                      salted_sha256("email", salt).alias("email_token"),
                      salted_sha256("phone", salt).alias("phone_token"))


HASH_TOKENISE_SQL = """
SELECT admission_id, sha256('k9' || patient_name) AS patient_token, sha256('k9' || email) AS email_token,
       sha256('k9' || phone) AS phone_token FROM admissions
"""


def shift_days(patient_name, salt: str = DEFAULT_SALT) -> Column:
    """Secret per-patient day shift in -30..30 from the salted hash of the patient key."""
    key = F.lower(F.trim(patient_name if isinstance(patient_name, Column) else F.col(patient_name)))
    head = F.substring(F.sha2(F.concat(F.lit(salt), key), 256), 1, 8)
    return (F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(61)) - 30).cast("int")


def date_shift(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Admission and discharge dates shifted by the patient's secret number of days."""
    adm = _admissions(spark, data_dir).withColumn("shift_days", shift_days("patient_name", salt))
    return adm.select("admission_id", "shift_days",
                      F.date_add("admitted_on", F.col("shift_days")).alias("admitted_shifted"),
                      F.date_add("discharged_on", F.col("shift_days")).alias("discharged_shifted"))


DATE_SHIFT_SQL = """
WITH s AS (SELECT *, CAST(CAST('0x' || substr(sha256('k9' || lower(trim(patient_name))), 1, 8) AS UBIGINT) % 61 AS INTEGER) - 30 AS sd
           FROM admissions)
SELECT admission_id, sd AS shift_days, CAST(admitted_on + sd AS DATE) AS admitted_shifted,
       CAST(discharged_on + sd AS DATE) AS discharged_shifted FROM s
"""


def partial_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails and phones of admissions and outlets with all but a recognisable fragment masked."""
    adm = _admissions(spark, data_dir).select(
        F.lit("admissions").alias("source_table"), F.col("admission_id").cast("string").alias("row_id"), "email", "phone")
    out = read_table(spark, data_dir, "outlet_loads").select(
        F.lit("outlet_loads").alias("source_table"), F.col("acct_key").alias("row_id"), "email", "phone")
    both = adm.unionByName(out)
    return both.select("source_table", "row_id", mask_email("email").alias("email_masked"),
                       mask_phone("phone").alias("phone_masked"))


_PHONE_MASK_SQL = ("CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({c}, ''), "
                   "lambda ch, i: CASE WHEN regexp_full_match(ch, '[0-9]') AND "
                   "length(regexp_replace(substr({c}, i + 1), '[^0-9]', '', 'g')) >= 3 THEN 'X' ELSE ch END), '') END")
_EMAIL_MASK_SQL = ("CASE WHEN {c} IS NULL THEN NULL WHEN length(trim({c})) - length(replace(trim({c}), '@', '')) = 1 "
                   "THEN substr(trim({c}), 1, 1) || '***@' || split_part(trim({c}), '@', 2) ELSE '***' END")

PARTIAL_MASK_SQL = f"""
SELECT 'admissions' AS source_table, CAST(admission_id AS VARCHAR) AS row_id,
  {_EMAIL_MASK_SQL.format(c='email')} AS email_masked, {_PHONE_MASK_SQL.format(c='phone')} AS phone_masked FROM admissions
UNION ALL
SELECT 'outlet_loads', acct_key, {_EMAIL_MASK_SQL.format(c='email')}, {_PHONE_MASK_SQL.format(c='phone')} FROM outlet_loads
"""


def age_band(age) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    lo = (F.floor(a / 10) * 10).cast("int")
    return (F.when(a.isNull(), None).when((a >= 0) & (a <= 120), F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
            .otherwise(F.lit("invalid")))


def billing_band(c) -> Column:
    return F.floor(F.col(c) / 1000).cast("double") * 1000


def generalise_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quasi-identifiers generalised: age to ten-year bands, billing to thousands, admission date to month."""
    return _admissions(spark, data_dir).select(
        "admission_id", age_band("age").alias("age_band"), billing_band("billing_amount").alias("billing_band"),
        F.trunc("admitted_on", "month").alias("admitted_month"))


GENERALISE_VALUES_SQL = """
SELECT admission_id,
  CASE WHEN age IS NULL THEN NULL WHEN age BETWEEN 0 AND 120
       THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR)
       ELSE 'invalid' END AS age_band,
  CAST(floor(billing_amount / 1000) AS DOUBLE) * 1000 AS billing_band,
  CAST(date_trunc('month', admitted_on) AS DATE) AS admitted_month
FROM admissions
"""

# Column-name fragments that mark personal or health data.
PERSONAL_NAME_PARTS = ["name", "salesman", "doctor"]
CONTACT_NAME_PARTS = ["email", "phone"]
HEALTH_NAME_PARTS = ["medical", "medication", "test_result", "blood", "admit", "discharg", "billing"]
TAGGED_TABLES = ["admissions", "outlet_loads", "sellout_lines"]


def tag_measures(df: DataFrame) -> list[Column]:
    """Aggregates that :func:`column_tags` reads: values of each column, e-mail-shaped and phone-shaped ones."""
    aggs = []
    for c in df.columns:
        v = F.trim(F.col(c).cast("string"))
        phone = (F.length(digits_only(v)).between(8, 12)) & ~v.rlike(r"\p{L}")
        aggs += [F.count(v).alias(f"{c}__n"), F.count_if(v.rlike(ONE_AT_DOT_AFTER)).alias(f"{c}__e"),
                 F.count_if(phone).alias(f"{c}__p")]
    return aggs


def column_tags(df: DataFrame, table: str, measured: DataFrame | None = None) -> DataFrame:
    """Per column: share of e-mail-shaped and phone-shaped values, and compliance tags.

    All ratios of a table come from one aggregate pass; the one-row result
    is turned into one row per column.  ``measured`` is that row, with the
    columns of :func:`tag_measures`, if the caller has it already.
    """
    wide = df.agg(*tag_measures(df)) if measured is None else measured
    rows = []
    for c in df.columns:
        name = c.lower()
        e = F.try_divide(F.col(f"{c}__e").cast("double"), F.col(f"{c}__n"))
        p = F.try_divide(F.col(f"{c}__p").cast("double"), F.col(f"{c}__n"))
        contact = (F.coalesce(e, F.lit(0.0)) >= 0.5) | (F.coalesce(p, F.lit(0.0)) >= 0.5) | F.lit(
            any(part in name for part in CONTACT_NAME_PARTS))
        tags = F.array_compact(F.array(
            F.when(contact, F.lit("PII")), F.when(contact, F.lit("GDPR")),
            F.lit("PII") if any(part in name for part in PERSONAL_NAME_PARTS) else F.lit(None).cast("string"),
            *([F.lit("PHI"), F.lit("HIPAA")] if table == "admissions" and any(p_ in name for p_ in HEALTH_NAME_PARTS)
              else [])))
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             e.alias("email_ratio"), p.alias("phone_ratio"),
                             F.array_sort(F.array_distinct(tags)).alias("tags")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sensitive_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of admissions, outlet loads and sell-out lines with its compliance tags."""
    return reduce(DataFrame.unionByName, [column_tags(read_table(spark, data_dir, t), t) for t in TAGGED_TABLES])


def compliance_rules(tags: DataFrame) -> DataFrame:
    """One compliance rule per column: standards, masking technique, severity and a check."""
    name = F.lower("column_name")
    technique = (F.when(name.contains("email") | name.contains("phone"), "partial_mask")
                 .when(name.contains("name") | name.contains("doctor") | name.contains("salesman"), "hash_tokenise")
                 .when(name.contains("admit") | name.contains("discharg"), "date_shift")
                 .when(name.isin("age", "billing_amount"), "generalise")
                 .when(F.size("tags") > 0, "restrict_access").otherwise("none"))
    severity = (F.when(F.array_contains("tags", "PHI") | F.array_contains("tags", "PII"), "HIGH")
                .when(F.size("tags") > 0, "MEDIUM").otherwise("LOW"))
    return tags.select("table_name", "column_name", F.col("tags").alias("compliance_standard"),
                       technique.alias("masking_technique"), severity.alias("severity"),
                       F.concat(F.lit("count of unmasked values in "), F.col("table_name"), F.lit("."),
                                F.col("column_name")).alias("validation"))


MASKED_COLUMNS = ["admission_id", "patient_token", "age_band", "billing_band", "gender", "blood_type",
                  "medical_condition", "hospital", "admission_type", "medication", "test_results",
                  "admitted_shifted", "discharged_shifted", "email_masked", "phone_masked"]


def masked_admissions(adm: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """The admissions table with identifiers tokenised, dates shifted, contacts masked, values generalised."""
    shift = shift_days("patient_name", salt)
    return adm.select(
        "admission_id", salted_sha256("patient_name", salt).alias("patient_token"),
        age_band("age").alias("age_band"), billing_band("billing_amount").alias("billing_band"),
        "gender", "blood_type", "medical_condition", "hospital", "admission_type", "medication", "test_results",
        F.date_add("admitted_on", shift).alias("admitted_shifted"),
        F.date_add("discharged_on", shift).alias("discharged_shifted"),
        mask_email("email").alias("email_masked"), mask_phone("phone").alias("phone_masked"))


def compliance_masking_run(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT,
                           out_dir: str | None = None) -> DataFrame:
    """Tag columns, write one compliance rule per column, and publish the masked admissions table."""
    adm = _admissions(spark, data_dir)
    store = TableStore.for_run(spark, "compliance_masking_run", out_dir)
    tags = store.overwrite("column_tags", column_tags(adm, "admissions"))
    store.overwrite("compliance_rules", compliance_rules(tags))
    return store.overwrite("admissions_masked", masked_admissions(adm, salt))


COMPLIANCE_MASKING_RUN_SQL = f"""
WITH s AS (SELECT *, CAST(CAST('0x' || substr(sha256('k9' || lower(trim(patient_name))), 1, 8) AS UBIGINT) % 61 AS INTEGER) - 30 AS sd
           FROM admissions)
SELECT admission_id, sha256('k9' || patient_name) AS patient_token,
  CASE WHEN age IS NULL THEN NULL WHEN age BETWEEN 0 AND 120
       THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR)
       ELSE 'invalid' END AS age_band,
  CAST(floor(billing_amount / 1000) AS DOUBLE) * 1000 AS billing_band,
  gender, blood_type, medical_condition, hospital, admission_type, medication, test_results,
  CAST(admitted_on + sd AS DATE) AS admitted_shifted, CAST(discharged_on + sd AS DATE) AS discharged_shifted,
  {_EMAIL_MASK_SQL.format(c='email')} AS email_masked, {_PHONE_MASK_SQL.format(c='phone')} AS phone_masked
FROM s
"""

# a value that still looks like an e-mail: text '@' text '.' text, no spaces, no mask stars
UNMASKED_EMAIL = r"^[^\s*]+@[^\s*]+\.[^\s*]+$"


def masking_violations(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Per text column of the masked admissions: values still shaped like e-mails or phone numbers."""
    masked = masked_admissions(_admissions(spark, data_dir), salt)
    text_cols = [f.name for f in masked.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in text_cols:
        aggs += [F.count_if(F.col(c).rlike(UNMASKED_EMAIL)).alias(f"{c}__e"),
                 F.count_if(F.length(digits_only(c)) >= 8).alias(f"{c}__p")]
    wide = masked.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__e").alias("email_hits"), F.col(f"{c}__p").alias("phone_hits"))
        for c in text_cols])).alias("r")).select("r.*")


def _tags_sql() -> str:
    from wharf.plans.profiling import ADMISSION_KINDS, OUTLET_KINDS, SELLOUT_KINDS
    parts = []
    for table, kinds in (("admissions", ADMISSION_KINDS), ("outlet_loads", OUTLET_KINDS), ("sellout_lines", SELLOUT_KINDS)):
        for c, _ in kinds:
            v = f"trim(CAST({c} AS VARCHAR))"
            e = f"CAST(count_if(regexp_full_match({v}, '[^@]*@[^@]*\\.[^@]*')) AS DOUBLE) / nullif(count({v}), 0)"
            p = (f"CAST(count_if(length(regexp_replace({v}, '[^0-9]', '', 'g')) BETWEEN 8 AND 12 "
                 f"AND NOT regexp_matches({v}, '\\p{{L}}')) AS DOUBLE) / nullif(count({v}), 0)")
            name = c.lower()
            contact = f"(coalesce({e}, 0) >= 0.5 OR coalesce({p}, 0) >= 0.5 OR {str(any(x in name for x in CONTACT_NAME_PARTS)).lower()})"
            static = []
            if any(x in name for x in PERSONAL_NAME_PARTS):
                static.append("'PII'")
            if table == "admissions" and any(x in name for x in HEALTH_NAME_PARTS):
                static += ["'PHI'", "'HIPAA'"]
            items = [f"CASE WHEN {contact} THEN 'PII' END", f"CASE WHEN {contact} THEN 'GDPR' END", *static]
            tags = f"list_sort(list_distinct(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)))"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {e} AS email_ratio, {p} AS phone_ratio, "
                         f"CAST({tags} AS VARCHAR[]) AS tags FROM {table}")
    return "\nUNION ALL\n".join(parts)


SENSITIVE_COLUMN_TAGS_SQL = _tags_sql()

MASKED_TEXT_COLUMNS = ["patient_token", "age_band", "gender", "blood_type", "medical_condition", "hospital",
                       "admission_type", "medication", "test_results", "email_masked", "phone_masked"]
MASKING_VIOLATIONS_SQL = "WITH m AS (" + COMPLIANCE_MASKING_RUN_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if(regexp_full_match({c}, '[^\\s*]+@[^\\s*]+\\.[^\\s*]+')) AS email_hits, "
    f"count_if(length(regexp_replace({c}, '[^0-9]', '', 'g')) >= 8) AS phone_hits FROM m" for c in MASKED_TEXT_COLUMNS)

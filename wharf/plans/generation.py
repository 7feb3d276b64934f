"""Synthetic test rows shaped by a real table, and labelled defects injected into them.

Rows come from ``spark.range(n)`` with values picked by seeded hashes, so
generation is distributed and repeatable: the same seed gives the same
rows on any cluster.  Bounds (date span, lengths) are read
from the real table with bounded aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.ordering import global_positions
from wharf.plans.admissions import CONDITION_PLACEHOLDERS, GENDER_DOMAIN
from wharf.sources.files import CORRUPT, read_delimited
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

MASK = 0x7FFFFFFFFFFFFFFF


def _u(seed: int, salt: str) -> Column:
    """Uniform number in [0, 1) from the row id, seed and a salt naming the field."""
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")).bitwiseAND(F.lit(MASK)) / float(MASK + 1)


def _pick(pool: list, seed: int, salt: str) -> Column:
    arr = F.array(*[F.lit(v) for v in pool])
    return F.element_at(arr, (F.floor(_u(seed, salt) * len(pool)) + 1).cast("int"))


def _drawn(rows: DataFrame, values: DataFrame, seed: int) -> DataFrame:
    """``rows`` with a value drawn for each from the only column of ``values``, every distinct one being as likely.

    The distinct values are numbered, and a row fetches the number that its hash
    names, so there may be any number of them.
    """
    column = values.columns[0]
    numbered = global_positions(values.where(F.col(column).isNotNull()).distinct(), [column])
    place = F.floor(_u(seed, column) * numbered.count()) + 1
    return rows.withColumn("_pos", place).join(numbered, "_pos", "left").drop("_pos")


def _fit(c: Column, max_len) -> Column:
    return F.substring(c, 1, max_len)


def generate_outlets(spark: SparkSession, outlets: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """n schema-valid outlet rows: required columns filled, text within observed lengths, unique keys."""
    lengths = outlets.agg(*[F.max(F.length(c)).alias(c) for c in outlets.columns if c != "load_date"]).first()
    base = spark.range(n)
    for values in (outlets.select("load_date"), outlets.select("banner"), outlets.select("state"), outlets.select(F.upper(F.trim("grade")).alias("grade"))):
        base = _drawn(base, values, seed)
    num = (F.col("id") + F.lit(90000000)).cast("string")
    return base.select(
        "load_date",
        _fit(num, lengths["acct_key"]).alias("acct_key"),
        _fit(_pick(["1", "2", "3", "4"], seed, "type"), lengths["acct_type_key"]).alias("acct_type_key"),
        _fit(F.lpad(num, 10, "0"), lengths["outlet_code"]).alias("outlet_code"),
        _fit(F.concat(F.lit("ST"), F.lpad((F.floor(_u(seed, "store") * 99999)).cast("string"), 5, "0")),
             lengths["store_code"]).alias("store_code"),
        _fit(F.concat(F.lit("Outlet "), F.col("id").cast("string")), lengths["outlet_name"]).alias("outlet_name"),
        "banner", "state",
        _fit(F.lit("90000000"), lengths["parent_key"]).alias("parent_key"),
        "grade",
        F.concat(F.lit("o"), F.col("id").cast("string"), F.lit("@x.io")).alias("email"),
        _fit(F.concat(F.lit("04"), F.lpad((F.floor(_u(seed, "phone") * 1e8)).cast("long").cast("string"), 8, "0")),
             lengths["phone"]).alias("phone"))


def test_data_generation(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Schema-valid synthetic outlet rows, written and loaded back as a table."""
    rows = generate_outlets(spark, read_table(spark, data_dir, "outlet_loads"), n, seed)
    return TableStore.for_run(spark, "test_data_generation", out_dir).overwrite("outlet_loads_generated", rows)


DEFECTS = ["negative_value", "duplicate_key", "date_order", "missing_value", "invalid_value"]


def clean_admissions(spark: SparkSession, admissions: DataFrame, n: int, seed: int) -> DataFrame:
    """n admissions-shaped rows that pass every admissions check, with values drawn from the real table."""
    placeholder = F.lower(F.col("medical_condition")).isin(CONDITION_PLACEHOLDERS) | (F.trim("medical_condition") == "")
    rows = _drawn(spark.range(n), admissions.where(~placeholder).select("medical_condition"), seed)
    span = admissions.agg(F.min("admitted_on").alias("lo"), F.max("admitted_on").alias("hi"),
                          F.percentile_approx(F.when(F.col("billing_amount") >= 0, F.col("billing_amount")), 0.9).alias("b")).first()
    days = max(1, (span["hi"] - span["lo"]).days) if span["lo"] else 365
    admitted = F.date_add(F.lit(span["lo"] or "2023-01-01").cast("date"), F.floor(_u(seed, "adm") * days).cast("int"))
    return rows.select(
        (F.col("id") + 1).alias("admission_id"), F.floor(_u(seed, "age") * 100).cast("int").alias("age"),
        _pick(GENDER_DOMAIN, seed, "gender").alias("gender"),
        F.round(_u(seed, "bill") * float(span["b"] or 50000.0), 2).alias("billing_amount"),
        admitted.alias("admitted_on"), F.date_add(admitted, F.floor(_u(seed, "stay") * 30).cast("int")).alias("discharged_on"),
        F.coalesce("medical_condition", F.lit("Asthma")).alias("medical_condition"), "id")


def inject_defects(rows: DataFrame, seed: int, rate: float) -> DataFrame:
    """Each row gets at most one labelled defect; the first row stays clean (it anchors duplicate keys)."""
    u = _u(seed, "defect")
    pick = F.floor(u / rate).cast("int")
    defect = F.when((F.col("id") == 0) | (pick >= len(DEFECTS)), F.lit("none")).otherwise(
        F.element_at(F.array(*[F.lit(d) for d in DEFECTS]), pick + 1))
    d = rows.withColumn("defect", defect)

    def is_(name):
        return F.col("defect") == name

    return d.select(
        F.when(is_("duplicate_key"), F.lit(1).cast("long")).otherwise(F.col("admission_id")).alias("admission_id"),
        F.when(is_("invalid_value"), F.lit(150) + F.col("age")).otherwise(F.col("age")).cast("int").alias("age"),
        "gender",
        F.when(is_("negative_value"), -(F.col("billing_amount") + 1)).otherwise(F.col("billing_amount")).alias("billing_amount"),
        F.when(is_("missing_value"), F.lit(None).cast("date")).otherwise(F.col("admitted_on")).alias("admitted_on"),
        F.when(is_("date_order"), F.date_sub("admitted_on", 1 + F.floor(_u(seed, "back") * 30).cast("int")))
        .otherwise(F.col("discharged_on")).alias("discharged_on"),
        "medical_condition", "defect")


def defect_injection(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42, rate: float = 0.04) -> DataFrame:
    """Generated admissions rows with labelled defects (negative, duplicate key, date order, missing, invalid)."""
    clean = clean_admissions(spark, read_table(spark, data_dir, "admissions"), n, seed)
    return inject_defects(clean, seed, rate)



def rows_with_breaks(df: DataFrame, seed: int) -> tuple[DataFrame, list[str]]:
    """(rows, required columns): as many made-up rows as ``df`` has, all text, about half of them with one break of the table's types.

    Values lie between the table's own extremes.  Every second row has a
    ``defect``: a day that does not exist, words for a number, or nothing in a
    column that is never empty in ``df``; ``column_name`` and ``raw_value`` tell where.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    text = [c for c, t in types.items() if t == "string"]
    dated = [c for c, t in types.items() if t.startswith(("date", "timestamp"))]
    numeric = [c for c in types if c not in text and c not in dated]
    about = df.agg(F.count("*").alias("n"), *[F.struct(F.count(F.col(c)).alias("filled"), F.min(c).cast("string").alias("low"), F.max(c).cast("string").alias("high")).alias(c)
                                              for c in types]).first()
    required = [c for c in types if about["n"] and about[c]["filled"] == about["n"]]

    def value(c: str) -> Column:
        u, low, high = _u(seed, c), F.lit(about[c]["low"] or ("2024-01-01" if c in dated else "0")), F.lit(about[c]["high"] or ("2024-12-31" if c in dated else "9"))
        if c in text:
            return F.concat(F.lit(f"{c} "), F.floor(u * 1000).cast("string"))
        if c in dated:
            return F.date_add(low.cast("date"), F.floor(u * (F.datediff(high.cast("date"), low.cast("date")) + 1)).cast("int")).cast(types[c]).cast("string")
        return (low.cast("double") + u * (high.cast("double") - low.cast("double"))).cast(types[c]).cast("string")

    broken = {"invalid_date": (dated, "2023-02-30"), "not_a_number": (numeric, "twelve"), "missing_required": (required, "")}
    kinds = [F.struct(F.lit(kind).alias("defect"), F.element_at(F.array(*map(F.lit, columns)), (F.floor(_u(seed, kind) * len(columns)) + 1).cast("int")).alias("column_name"),
                      F.lit(raw).alias("raw_value")) for kind, (columns, raw) in broken.items() if columns]
    turn = (F.expr("(id div 2)") % max(len(kinds), 1) + 1).cast("int")
    break_ = F.when(F.col("id") % 2 == 1, F.element_at(F.array(*kinds), turn)) if kinds else F.lit(None).cast("struct<defect:string,column_name:string,raw_value:string>")
    made = df.sparkSession.range(about["n"]).withColumn("_b", break_)
    return made.select((F.col("id") + 1).alias("row_no"), *[F.when(F.col("_b.column_name") == c, F.col("_b.raw_value")).otherwise(value(c)).alias(c) for c in types],
                       F.coalesce("_b.defect", F.lit("none")).alias("defect"), "_b.column_name", "_b.raw_value"), required


def invalid_data_files(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Test files with rows that break their table's types and required columns, and whether a typed load rejects each row."""
    store, results = TableStore.for_run(spark, "invalid_data_files", out_dir), []
    for name in ("admissions", "outlet_loads", "plan_months"):
        table = read_table(spark, data_dir, name)
        rows, required = rows_with_breaks(table, seed)
        path = store.write_csv(name, rows.select("row_no", *table.columns))
        schema = ", ".join(["row_no bigint"] + [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields])
        # stored with all columns: a reader checks the types only of those that are asked for
        loaded = store.overwrite(f"{name}_loaded", read_delimited(spark, path, schema, header=True))
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.col(CORRUPT).isNotNull())
        status = loaded.select("row_no", F.when(missing, "rejected").otherwise("loaded").alias("status"))
        results.append(rows.select(F.lit(name).alias("table_name"), "row_no", "defect", "column_name", "raw_value").join(status, "row_no")
                       .select("table_name", "row_no", "defect", "column_name", "raw_value", "status"))
    return reduce(DataFrame.unionByName, results)

"""Rules for every column of the warehouse: shapes and references its values keep to, and compliance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.operators.value_rules import column_values, references, rows_breaking, suggest_value_rules, text_columns, unknown_values
from wharf.plans.masking import column_tags, compliance_rules, tag_measures
from wharf.plans.profiling import OUTLET_KINDS, SELLOUT_KINDS
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

RULE_TABLES = ["sellout_lines", "outlet_loads", "product_groups", "std_costs", "plan_months"]
#: Columns that other columns may refer to.
MASTER_KEYS = [("outlet_loads", "acct_key"), ("outlet_loads", "outlet_code"), ("product_groups", "prod_code")]


def pattern_referential_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PATTERN and REFERENTIAL rules that at least 95% of a text column's rows keep to, with the number of rows that break them.

    The rule table and every breaking row with its rule's name are published.
    """
    store = TableStore.for_run(spark, "pattern_referential_rules", out_dir)
    tables = {name: read_table(spark, data_dir, name) for name in RULE_TABLES}
    values = store.overwrite("column_values", reduce(DataFrame.unionByName, [column_values(df, name) for name, df in tables.items()]))
    # a few rules for each column: numbering them is a small window
    number = F.row_number().over(Window.partitionBy("table_name", "rule_type").orderBy("position", "target"))
    name = F.format_string("DQR_%s_%s_%02d", F.upper("table_name"), "rule_type", number)
    severity = F.when(F.col("rule_type") == "REFERENTIAL", "HIGH").otherwise("MEDIUM")
    rules = store.overwrite("value_rules", suggest_value_rules(values, MASTER_KEYS).select(
        name.alias("rule_name"), "rule_type", "table_name", "column_name", "target", severity.alias("severity"), "checked", "violations"))
    broken = [r.asDict() for r in rules.where("violations > 0").collect()]
    unknown = store.overwrite("unknown_values", unknown_values(values, broken, references(values, MASTER_KEYS)))
    rejects = [rows_breaking(df, own, unknown) for name, df in tables.items() if (own := [r for r in broken if r["table_name"] == name])]
    if rejects:
        store.overwrite("value_rule_rejects", reduce(DataFrame.unionByName, rejects))
    return rules


_TEXT_COLUMNS = {
    "sellout_lines": [c for c, k in SELLOUT_KINDS if k == "text"], "outlet_loads": [c for c, k in OUTLET_KINDS if k == "text"],
    "product_groups": ["prod_code", "field_name", "grp_key", "grp_desc"], "std_costs": ["plant", "material"],
    "plan_months": ["ac_attribute", "sku_stockcode", "plan_line", "plan_year"]}

PATTERN_REFERENTIAL_RULES_SQL = "WITH vals AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, {i} AS pos, trim({c}) AS v FROM {t} WHERE trim({c}) <> ''" for t, cs in _TEXT_COLUMNS.items() for i, c in enumerate(cs)) + """),
checked AS (SELECT t, c, count(*) AS checked FROM vals GROUP BY ALL),
shapes AS (SELECT t, c, pos, 'PATTERN' AS rule_type, regexp_replace(regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS target,
             count(*) AS n FROM vals GROUP BY ALL),
keys AS (SELECT DISTINCT t || '.' || c AS target, ltrim(v, '0') AS k FROM vals
         WHERE (t, c) IN (('outlet_loads', 'acct_key'), ('outlet_loads', 'outlet_code'), ('product_groups', 'prod_code'))),
refs AS (SELECT t, c, pos, 'REFERENTIAL' AS rule_type, target, count(*) AS n FROM vals JOIN keys ON k = ltrim(v, '0') WHERE target <> t || '.' || c GROUP BY ALL),
kept AS (SELECT * FROM (SELECT * FROM shapes UNION ALL SELECT * FROM refs) JOIN checked USING (t, c) WHERE n * 100 >= checked * 95)
SELECT 'DQR_' || upper(t) || '_' || rule_type || '_' || format('{:02d}', row_number() OVER (PARTITION BY t, rule_type ORDER BY pos, target)) AS rule_name,
  rule_type, t AS table_name, c AS column_name, target, CASE WHEN rule_type = 'REFERENTIAL' THEN 'HIGH' ELSE 'MEDIUM' END AS severity, checked, checked - n AS violations
FROM kept
"""

COMPLIANCE_TABLES = ["documents", "pages", "conversations", "customer", "admissions", "outlet_loads", "sellout_lines"]
#: A card number: 13 to 19 digits from 2 to 6 on, with at most one space or hyphen between two of them.
CARD_SHAPES = [rf"(?<![0-9])(?=([2-6](?:[ -]?[0-9]){{{digits - 1}}})(?![0-9]))" for digits in range(13, 20)]
CARD_LIKE = r"[2-6](?:[ -]?[0-9]){12}"


def holds_card(text: Column) -> Column:
    """Whether some part of a text is a payment card number with the right check digit.

    Parts may overlap: a number can follow other digits after a space.
    """
    parts = F.concat(*[F.regexp_extract_all(text, F.lit(shape), F.lit(1)) for shape in CARD_SHAPES])
    return F.when(text.rlike(CARD_LIKE), F.exists(parts, lambda part: F.call_function("luhn_check", F.regexp_replace(part, "[ -]", "")))).otherwise(False)


def card_measures(df: DataFrame) -> list[Column]:
    """Aggregates that :func:`card_counts` reads: one struct for every column."""
    texts = set(text_columns(df))
    return [F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("checked"),
                     (F.count_if(holds_card(F.col(c))) if c in texts else F.lit(0).cast("bigint")).alias("card_values")).alias(f"{c}__cards")
            for c in df.columns]


def card_counts(df: DataFrame, table: str, measured: DataFrame | None = None) -> DataFrame:
    """(table_name, column_name, checked, card_values) for every column, in one pass.

    ``measured`` is the row of :func:`card_measures`, if the caller has it already.
    """
    wide = df.agg(*card_measures(df)) if measured is None else measured
    return wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*[F.col(f"{c}__cards") for c in df.columns])).alias("c")).select("table_name", "c.*")


def card_data_compliance_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One compliance rule for every column, from its name and its values; the rule table is published.

    PCI applies where values hold card numbers, SOC2 to every column that
    another standard covers.  ``validation_sql`` finds the values that must not
    leave the warehouse as they are: card numbers, or all values of a personal
    column.
    """
    store = TableStore.for_run(spark, "card_data_compliance_rules", out_dir)
    tables = {name: read_table(spark, data_dir, name) for name in COMPLIANCE_TABLES}
    # one row of numbers for each table, so that its values are read once for both
    rows = [df.agg(*tag_measures(df), *card_measures(df)).withColumn("measured_table", F.lit(name)) for name, df in tables.items()]
    measured = store.overwrite("column_measures", reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows))
    own = {name: measured.where(F.col("measured_table") == name) for name in tables}
    counts = reduce(DataFrame.unionByName, [card_counts(df, name, own[name]) for name, df in tables.items()])
    tags = reduce(DataFrame.unionByName, [column_tags(df, name, own[name]) for name, df in tables.items()])
    cards = F.col("card_values") > 0
    known = F.array_union("tags", F.when(cards, F.array(F.lit("PCI"))).otherwise(F.array().cast("array<string>")))
    standards = F.array_sort(F.when(F.size(known) > 0, F.array_union(known, F.array(F.lit("SOC2")))).otherwise(known))
    rules = compliance_rules(tags).select("table_name", "column_name", F.col("compliance_standard").alias("tags"), "masking_technique", "severity").join(
        counts, ["table_name", "column_name"])
    broken = F.when(F.size("tags") > 0, F.format_string("%s IS NOT NULL", F.col("column_name"))).otherwise(
        F.format_string("CAST(%s AS STRING) RLIKE '%s'", F.col("column_name"), F.lit(CARD_LIKE)))
    return store.overwrite("compliance_rules", rules.select(
        "table_name", "column_name", "checked", "card_values", standards.alias("standards"),
        F.when(cards & (F.size("tags") == 0), "hash_tokenise").otherwise(F.col("masking_technique")).alias("masking_technique"),
        F.when(cards, "HIGH").otherwise(F.col("severity")).alias("severity"),
        F.format_string("SELECT * FROM %s WHERE %s", F.col("table_name"), broken).alias("validation_sql")))

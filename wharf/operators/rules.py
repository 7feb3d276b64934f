"""Data-quality rules inferred from a column profile, and their evaluation.

A rule is structured data (type, column, bounds), never SQL text: only the
rule types listed here can run, and each is evaluated by a fixed
expression.  The rule tables are small (at most three rules per column),
while the tables they check are evaluated in one aggregate pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.profile import kind, value_profile

RULE_TYPES = ["NOT_NULL", "UNIQUENESS", "RANGE"]
SEVERITY = {"NOT_NULL": "HIGH", "UNIQUENESS": "HIGH", "RANGE": "MEDIUM"}


def _bound_text(df: DataFrame, column_kinds: dict[str, str], integral: set[str], which: str) -> Column:
    """Bound as text: integers without a fraction, doubles as Spark prints them, dates yyyy-MM-dd."""
    num = F.col(f"{which}_num")
    as_int = num.cast("long").cast("string")
    return (F.when(F.col("column_name").isin(list(integral) or [""]), as_int)
            .when(F.col("kind") == "numeric", num.cast("string"))
            .otherwise(F.col(f"{which}_value_text")))


def suggest_rules(df: DataFrame, table: str, groups: list[str] | None = None) -> DataFrame:
    """NOT_NULL, UNIQUENESS and RANGE rules for every column, per group of ``groups``.

    NOT_NULL: no NULLs.  UNIQUENESS: non-NULL values all distinct.  RANGE:
    numeric or date columns with a value; bounds are the observed extremes.
    Rules are numbered per type in column order: DQR_<TABLE>_<TYPE>_<nn>.
    """
    groups = groups or []
    columns = df.columns
    kinds = {c: kind(df, c) for c in columns}
    integral = {c for c in columns if df.schema[c].dataType.typeName() in ("byte", "short", "integer", "long")}
    position = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    prof = value_profile(df, [c for c in columns if c not in groups], groups)
    prof = prof.withColumn("_pos", position[F.col("column_name")])
    lo = _bound_text(df, kinds, integral, "min")
    hi = _bound_text(df, kinds, integral, "max")
    ranged = F.col("kind").isin("numeric", "date")
    candidates = F.array_compact(F.array(
        F.when(F.col("nulls") == 0, F.struct(F.lit("NOT_NULL").alias("rule_type"), F.lit(None).cast("string").alias("lo"),
                                             F.lit(None).cast("string").alias("hi"))),
        F.when(F.col("distinct_values") == F.col("non_null"),
               F.struct(F.lit("UNIQUENESS").alias("rule_type"), F.lit(None).cast("string").alias("lo"),
                        F.lit(None).cast("string").alias("hi"))),
        F.when(ranged & (F.col("non_null") > 0), F.struct(F.lit("RANGE").alias("rule_type"), lo.alias("lo"), hi.alias("hi"))),
    ))
    rules = prof.select(*groups, "column_name", "_pos", "kind", "min_num", "max_num",
                        F.explode(candidates).alias("r")).select(
        *groups, "column_name", "_pos", "kind", "min_num", "max_num", "r.rule_type",
        F.col("r.lo").alias("lower_bound"), F.col("r.hi").alias("upper_bound"))
    # at most three rules per column and group: numbering them per group is a small window
    w = Window.partitionBy(*groups, "rule_type").orderBy("_pos")
    number = F.lpad(F.row_number().over(w).cast("string"), 2, "0")
    c = F.col("column_name")
    expr = (F.when(F.col("rule_type") == "NOT_NULL", F.concat(c, F.lit(" IS NOT NULL")))
            .when(F.col("rule_type") == "UNIQUENESS", F.concat(F.lit("COUNT("), c, F.lit(") = COUNT(DISTINCT "), c, F.lit(")")))
            .otherwise(F.concat(c, F.lit(" BETWEEN '"), F.col("lower_bound"), F.lit("' AND '"), F.col("upper_bound"), F.lit("'"))))
    severity = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])[F.col("rule_type")]
    return rules.select(
        *groups,
        F.concat(F.lit(f"DQR_{table.upper()}_"), F.col("rule_type"), F.lit("_"), number).alias("rule_name"),
        "rule_type", F.array(c).alias("affected_columns"), "lower_bound", "upper_bound",
        severity.alias("severity"), expr.alias("validation_expression"), "column_name", "kind", "_pos",
        "min_num", "max_num")


def rule_violations(df: DataFrame, rules: list[dict], id_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(counts per rule, reject rows) of structured rules over ``df``.

    ``rules`` is the (small, bounded by the number of columns) list of rule
    records.  NOT_NULL and RANGE are row predicates counted in one
    aggregate pass.  UNIQUENESS counts value frequencies with a partial
    aggregate and finds the rejected rows with a semi join on the repeated
    values, never a window over a hot value.  Unknown rule types are refused.
    """
    key = [id_col] if id_col else []
    flags, unique = [], []
    for r in rules:
        t, c = r["rule_type"], r["column_name"]
        if t not in RULE_TYPES:
            raise ValueError(f"rule type {t} is not allowed")
        if t == "NOT_NULL":
            flags.append((r["rule_name"], F.col(c).isNull()))
        elif t == "RANGE":
            if kind(df, c) == "numeric":
                v, lo, hi = F.col(c).cast("double"), F.lit(r["lower_bound"]).cast("double"), F.lit(r["upper_bound"]).cast("double")
            else:
                v, lo, hi = F.col(c).cast("date"), F.lit(r["lower_bound"]).cast("date"), F.lit(r["upper_bound"]).cast("date")
            flags.append((r["rule_name"], F.coalesce((v < lo) | (v > hi), F.lit(False))))
        else:
            unique.append((r["rule_name"], c))
    spark = df.sparkSession
    checked = df.select(F.count(F.lit(1))).scalar()
    counts, rejects = [], []
    if flags:
        flagged = df.select(*key, *[f.alias(f"_v{i}") for i, (_, f) in enumerate(flags)])
        wide = flagged.agg(*[F.count_if(F.col(f"_v{i}")).alias(f"_c{i}") for i in range(len(flags))])
        counts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule_name"), F.col(f"_c{i}").cast("long").alias("violations"))
            for i, (name, _) in enumerate(flags)])).alias("x")).select("x.*"))
        rejects.append(flagged.select(*key, F.explode(F.array_compact(F.array(*[
            F.when(F.col(f"_v{i}"), F.lit(name)) for i, (name, _) in enumerate(flags)]))).alias("rule_name")))
    for name, c in unique:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        counts.append(repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
                      .select(F.lit(name).alias("rule_name"), "violations"))
        rejects.append(df.join(repeated.select(c), c, "left_semi").select(*key, F.lit(name).alias("rule_name")))
    if not counts:
        empty = spark.createDataFrame([], "rule_name string, violations long")
        return empty.withColumn("checked", F.lit(0).cast("long")), empty.select("rule_name")
    per_rule = reduce(DataFrame.unionByName, counts).withColumn("checked", checked)
    return per_rule, reduce(DataFrame.unionByName, rejects)

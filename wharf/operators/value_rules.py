"""Quality rules read off the values of text columns: a common shape, or values that another column holds.

All rules come from one table of distinct values with their row counts, so a
column's rows are grouped once, whatever the number of rules tried.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.parsing import strip_zeros

#: Percentage of a column's values that must keep to a rule.
COMMON = 95
#: Values that are sent to all tasks at most.
SENT_VALUES = 1_000_000


def shape(value: Column) -> Column:
    """Digits as 9, capitals as A, small letters as a; other characters stay."""
    return F.translate(value, string.digits + string.ascii_uppercase + string.ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def filled(column: str) -> Column:
    """The value without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.col(column)), F.lit(""))


def column_values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, position, value, rows) of all text columns, without missing and empty values."""
    columns = text_columns(df)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), filled(c).alias("value")) for i, c in enumerate(columns)]))
    return (df.select(*columns).select(each.alias("v")).select("v.*").where(F.col("value").isNotNull())
            .groupBy(F.lit(table).alias("table_name"), "column_name", "position", "value").agg(F.count("*").alias("rows")))


def _common(found: DataFrame, checked: DataFrame, rule_type: str) -> DataFrame:
    """Targets that enough of a column's rows keep to."""
    return (found.join(F.broadcast(checked), ["table_name", "column_name"]).where(F.col("rows") * 100 >= F.col("checked") * COMMON)
            .select(F.lit(rule_type).alias("rule_type"), "table_name", "column_name", "position", "target", "checked", (F.col("checked") - F.col("rows")).alias("violations")))


def references(values: DataFrame, targets: list[tuple[str, str]]) -> DataFrame:
    """(target, key): the distinct values of the ``targets``, (table, column) pairs, without leading zeros."""
    chosen = reduce(lambda a, b: a | b, [(F.col("table_name") == t) & (F.col("column_name") == c) for t, c in targets])
    return values.where(chosen).select(F.concat_ws(".", "table_name", "column_name").alias("target"), strip_zeros("value").alias("key")).distinct()


def suggest_value_rules(values: DataFrame, targets: list[tuple[str, str]]) -> DataFrame:
    """PATTERN and REFERENTIAL rules for the columns of :func:`column_values`, with the rows checked and those that break them."""
    column = ["table_name", "column_name", "position"]
    checked = values.groupBy("table_name", "column_name").agg(F.sum("rows").alias("checked"))
    shapes = values.groupBy(*column, shape(F.col("value")).alias("target")).agg(F.sum("rows").alias("rows"))
    held = (values.withColumn("key", strip_zeros("value")).join(references(values, targets), "key")
            .where(F.col("target") != F.concat_ws(".", "table_name", "column_name")).groupBy(*column, "target").agg(F.sum("rows").alias("rows")))
    return _common(shapes, checked, "PATTERN").unionByName(_common(held, checked, "REFERENTIAL"))


def unknown_values(values: DataFrame, rules: list[dict], keys: DataFrame) -> DataFrame:
    """(rule_name, value): the different values that break each REFERENTIAL rule, from :func:`column_values` and :func:`references`."""
    asked = values.sparkSession.createDataFrame([(r["rule_name"], r["table_name"], r["column_name"], r["target"]) for r in rules if r["rule_type"] == "REFERENTIAL"],
                                                "rule_name string, table_name string, column_name string, target string")
    checked = values.join(F.broadcast(asked), ["table_name", "column_name"]).withColumn("key", strip_zeros("value"))
    return checked.join(keys, ["target", "key"], "left_anti").select("rule_name", "value")


def rows_breaking(df: DataFrame, rules: list[dict], unknown: DataFrame) -> DataFrame:
    """(rule_name, column_name, value, record): every row of ``df`` that breaks one of its rules, as JSON.

    ``rules`` are at most a few for each column; ``unknown`` are the stored
    :func:`unknown_values`.  While these are few, they go to the rows, and no row
    of ``df`` is moved.
    """
    record = F.to_json(F.struct(*[df[c] for c in df.columns])).alias("record")
    patterns = [F.when(shape(filled(r["column_name"])) != r["target"], F.struct(
        F.lit(r["rule_name"]).alias("rule_name"), F.lit(r["column_name"]).alias("column_name"), filled(r["column_name"]).alias("value")))
        for r in rules if r["rule_type"] == "PATTERN"]
    found = [df.select(record, F.explode(F.array_compact(F.array(*patterns))).alias("b")).select("b.*", "record")] if patterns else []
    sizes = {r["rule_name"]: r["count"] for r in unknown.groupBy("rule_name").count().collect()}
    for r in rules:
        if r["rule_type"] == "REFERENTIAL":
            own = unknown.where(F.col("rule_name") == r["rule_name"]).select(F.col("value").alias("_unknown"))
            own = F.broadcast(own) if sizes.get(r["rule_name"], 0) <= SENT_VALUES else own
            found.append(df.join(own, filled(r["column_name"]) == F.col("_unknown")).select(
                F.lit(r["rule_name"]).alias("rule_name"), F.lit(r["column_name"]).alias("column_name"), F.col("_unknown").alias("value"), record))
    return reduce(DataFrame.unionByName, found)

"""Releasing admissions for analysis without letting a single patient stand out."""

from __future__ import annotations

from itertools import groupby, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.elt import delete_matching
from wharf.plans.masking import age_band
from wharf.sources.store import TableStore
from wharf.sources.tables import read_table

#: Patients that must share the released values of a row.
FEWEST_PATIENTS = 5
#: Percentage of all rows that may be withheld.
MOST_WITHHELD = 5
RELEASED = ["medical_condition", "medication", "test_results"]


def coarsenings() -> dict[str, list[Column]]:
    """Each column's forms, from its own value to a mere '*'."""
    day, hidden = F.col("admitted_on"), F.lit("*")
    return {"age": [F.col("age").cast("string"), age_band("age"), hidden], "gender": [F.col("gender"), hidden], "blood_type": [F.col("blood_type"), hidden],
            "hospital": [F.col("hospital"), hidden], "admitted": [F.date_format(day, form) for form in ("yyyy-MM-dd", "yyyy-MM", "yyyy")] + [hidden]}


def exposed_groups(people: DataFrame, choices: list[tuple[int, ...]]) -> DataFrame:
    """(choice, released values, rows) of the groups with too few patients, for each choice of levels by its number."""
    forms = coarsenings()
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), *[F.lit(level).alias(name) for level, name in zip(choice, forms)]) for i, choice in enumerate(choices)]))
    tried = people.select("patient", "rows", *[F.array(*own).alias(f"_{name}") for name, own in forms.items()]).select("*", levels.alias("level"))
    values = ["choice", *forms]
    shown = tried.select("patient", "rows", "level.choice", *[F.get(f"_{name}", F.col(f"level.{name}")).alias(name) for name in forms])
    # patients are told apart before they are counted, so that one large group is no single task
    each = shown.groupBy(*values, "patient").agg(F.sum("rows").alias("rows"))
    return each.groupBy(*values).agg(F.count("*").alias("patients"), F.sum("rows").alias("rows")).where(F.col("patients") < FEWEST_PATIENTS).drop("patients")


def admissions_safe_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admissions with age, gender, blood type, hospital and date coarsened no more than needed; the table is published.

    The released values of every row are shared by at least five patients; at
    most 5% of the rows are withheld to get there.  Choices of levels are tried
    from the finest on, all with the same sum at once.
    """
    rows, forms = read_table(spark, data_dir, "admissions"), coarsenings()
    store = TableStore.for_run(spark, "admissions_safe_release", out_dir)
    people = rows.groupBy(F.lower(F.trim("patient_name")).alias("patient"), "age", "gender", "blood_type", "hospital", "admitted_on").agg(
        F.count("*").alias("rows")).checkpoint()
    allowed = rows.count() * MOST_WITHHELD
    every = sorted(product(*[range(len(own)) for own in forms.values()]), key=lambda levels: (sum(levels), levels))
    for _, same in groupby(every, key=sum):
        choices = list(same)
        exposed = exposed_groups(people, choices).checkpoint()
        withheld = dict.fromkeys(range(len(choices)), 0) | {r["choice"]: r["n"] for r in exposed.groupBy("choice").agg(F.sum("rows").alias("n")).collect()}
        best = min(withheld, key=lambda i: (withheld[i], choices[i]))
        if withheld[best] * 100 <= allowed:
            shown = rows.select(*[own[level].alias(name) for level, (name, own) in zip(choices[best], forms.items())], *RELEASED)
            return store.overwrite("admissions_released", delete_matching(shown, exposed.where(F.col("choice") == best), list(forms), null_safe=True))
    return store.overwrite("admissions_released", rows.select(*[own[-1].alias(name) for name, own in forms.items()], *RELEASED).limit(0))

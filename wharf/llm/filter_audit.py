"""How text filters overlap, and what each of them removes in every order they can run in.

Documents are first counted by the set of filters they fail.  With those few
counts, a Gray-code walk over all sets of filters, which adds or drops one filter
at a time, gives the documents that survive each set; what a filter removes at
some place of an order is the difference of two of these numbers.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

#: A: short; B: repeats its words; C: many capitals; D: signs of markup; E: copy of an earlier document.
FILTERS = "ABCDE"
#: Words end at white space, and case counts.
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["documents", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_alone(text: Column) -> Column:
    """Bit set of the filters A to D that a text fails by itself."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 100,
             100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * capitals.cast("bigint") > 10 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(failing, 1 << i).otherwise(0) for i, failing in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents of each ``lang`` by the bit set of filters that they fail.

    A missing text is an empty one, and a missing language the part ''.  Of equal
    texts, that with the smallest ``doc_id`` is no copy; documents without an id
    are never copies, and a row repeated with its id is one.  Documents without a
    label are neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_alone(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    alike = judged.join(marks, "doc_id", "left").groupBy("digest", "part", "mask", "quality", "toxic").agg(
        F.count("*").alias("rows"), F.count("doc_id").alias("named"), F.min("doc_id").alias("first"))
    # at most a few rows for each text are left, however many copies it has
    own = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("int")
    copies = alike.withColumn("copies", F.col("named") - F.coalesce(own, F.lit(0)))
    split = F.explode(F.array(F.struct((F.col("rows") - F.col("copies")).alias("n"), F.col("mask").alias("mask")),
                              F.struct(F.col("copies").alias("n"), (F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"))))
    cells = copies.select("part", "quality", "toxic", split.alias("cell")).where("cell.n > 0")
    return cells.groupBy("part", "cell.mask").agg(
        F.sum("cell.n").alias("documents"), *[F.coalesce(F.sum(F.when(F.col(mark), F.col("cell.n"))), F.lit(0)).alias(name)
                                              for mark, name in (("quality", "good"), ("toxic", "toxic"))])


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What passes each set of filters: row s sums the ``counts`` of the cells that fail none of the filters in bit set s."""
    against = np.zeros(len(masks), int)  # filters switched on that the cell fails
    running, active = counts.sum(axis=0), 0
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    states[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        active ^= toggled
        failing = (masks & toggled) > 0
        if active & toggled:
            running = running - counts[failing & (against == 0)].sum(axis=0)
            against += failing
        else:
            against -= failing
            running = running + counts[failing & (against == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: pd.DataFrame) -> pd.DataFrame:
    """One row for each order of the filters and each step in it, from the cells of one part."""
    n, last = len(FILTERS), (1 << len(FILTERS)) - 1
    left = survivors(cells["mask"].to_numpy(), cells[MEASURES].to_numpy(np.int64), n)
    rows, shares = [], [0] * n
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = left[before] - left[after]
            shares[f] += removed
            failing, only = left[0, 0] - left[1 << f, 0], left[last ^ 1 << f, 0] - left[last, 0]
            rows.append((cells["part"].iat[0], "".join(FILTERS[i] for i in order), step, left[after, 0], removed, failing - removed, only, good, toxic, f))
            before = after
    return pd.DataFrame([(*row[:-1], shares[row[-1]]) for row in rows])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: documents kept, removed here, failing but removed before, failing nothing else.

    ``good_lost`` and ``toxic_lost`` are the labelled documents among those
    removed, ``shapley`` what the step's filter removes summed over all orders.
    No documents give no rows.
    """
    # the cells of a part are at most as many as there are sets of filters
    return failure_cells(docs, labels).groupBy("part").applyInPandas(lambda cells: order_steps(cells).set_axis(range(10), axis=1), STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in all orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH judged AS (
  SELECT coalesce(d.lang, '') AS part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
    len(words) < 100 AS a, 100 * len(list_distinct(words)) < 80 * len(words) AS b,
    100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t) AS c, regexp_matches(t, '[#$%&*|]') AS d,
    row_number() OVER (PARTITION BY t ORDER BY doc_id) > 1 AS e
  FROM (SELECT *, coalesce(text, '') AS t, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents) d
  LEFT JOIN labels l USING (doc_id)),
f AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM f a, f b, f c, f d, f e
           WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
cells AS (SELECT part, [a, b, c, d, e] AS fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM judged GROUP BY ALL),
failed AS (SELECT *, array_to_string(list_filter(['A', 'B', 'C', 'D', 'E'], lambda x, i: fails[i]), '') AS own FROM cells),
steps AS (
  SELECT part, filter_order, step, filter_order[step] AS f, n, good, toxic, own,
    CASE WHEN own = '' THEN 6 ELSE list_min(list_transform(string_split(own, ''), lambda x: instr(filter_order, x))) END AS gone
  FROM failed, orders, range(1, 6) r(step)),
told AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, f,
    coalesce(sum(n) FILTER (gone > step), 0) AS kept, coalesce(sum(n) FILTER (gone = step), 0) AS removed,
    coalesce(sum(n) FILTER (gone < step AND contains(own, f)), 0) AS redundant, coalesce(sum(n) FILTER (own = f), 0) AS unique_fails,
    coalesce(sum(good) FILTER (gone = step), 0) AS good_lost, coalesce(sum(toxic) FILTER (gone = step), 0) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT * EXCLUDE (f), sum(removed) OVER (PARTITION BY part, f) AS shapley FROM told
"""

"""Licence notices in documents, found line by line and in paragraphs of several lines.

A sparse logistic regression over word n-grams tells licence families apart.
It is trained on variations of the families' customary notices and, as the
unknown class, on paragraphs of the corpus itself.  A prediction counts only
if it is confident enough and the paragraph also holds most words of one of the
family's templates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.textbytes import bounded_sample
from wharf.session import shared_root
from wharf.sources.tables import read_table

UNKNOWN = "unknown"
#: Customary short notices of each family, lower case without punctuation.
TEMPLATES = {
    "Apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0 january 2004"),
    "BSD": ("redistribution and use in source and binary forms with or without modification are permitted", "released under the bsd license"),
    "CC-BY": ("licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license"),
    "CC-BY-NC": ("licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    "CC-BY-SA": ("licensed under cc by sa 4 0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    "CC0": ("dedicated to the public domain under cc0 1 0", "released into the public domain"),
    "GPL-2.0": ("licensed under the gnu general public license version 2",),
    "GPL-3.0": ("licensed under the gnu general public license version 3",),
    "LGPL": ("licensed under the gnu lesser general public license",),
    "MIT": ("released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "MPL-2.0": ("subject to the terms of the mozilla public license v 2 0", "licensed under the mozilla public license version 2 0"),
    "proprietary": ("all rights reserved",),
}
#: Words put around a template for training; ``{}`` is the notice.
FRAMES = ("{}", "this work is {}", "this file is {}", "the text is {} see the license for details", "copyright the authors {}", "{} you may use it under these terms", "this program is {}")
#: Paragraphs of the corpus in the unknown class: documents drawn for them, and paragraphs of each document.
SAMPLE_DOCUMENTS = 2000
SAMPLE_PARAGRAPHS = 3
#: Least probability of a family, and share of a template's words that the paragraph must hold.
CONFIDENCE = 0.5
CONTAINED = 0.8
#: In a paragraph of several lines, these words stand within so many times the template's length.
SPREAD = 3
#: Words that every notice of the templates has one of; other paragraphs are not scored.
CUES = r"(?i)licen[sc]|copyright|rights\s+reserved|public\s+domain|redistribution|hereby\s+granted|apache|\bcc0\b"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_grams(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` with ``words`` and ``grams``: their words and pairs of words."""
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return paragraphs.withColumn("words", words_of(F.col("paragraph"))).withColumn("grams", F.concat("words", pairs))


def train(docs: DataFrame, key: str, text: str) -> tuple[CountVectorizerModel, LogisticRegressionModel, list[str]]:
    """Vocabulary, model and the names of its classes."""
    spark, names = docs.sparkSession, [UNKNOWN, *TEMPLATES]
    notices = [(float(names.index(family)), frame.format(t)) for family, ts in TEMPLATES.items() for t in ts for frame in FRAMES]
    drawn = bounded_sample(docs.where(F.col(text).isNotNull()).select(key, text), key, SAMPLE_DOCUMENTS)
    other = drawn.select(F.explode(F.slice(F.split(text, r"\n+"), 1, SAMPLE_PARAGRAPHS)).alias("paragraph")).where(~F.col("paragraph").rlike(CUES))
    everyday = [(0.0, t) for t in ("he renewed his driving license last week", "the license plate was missing", "a license to sell fish was granted", "no rights",
                                   "copyright is a legal term", "the version was released", "the public library", "apache is a people of the southwest")]
    examples = with_grams(spark.createDataFrame(notices + everyday * 5, "label double, paragraph string").unionByName(
        other.select(F.lit(0.0).alias("label"), "paragraph"))).checkpoint()
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3, vocabSize=5000).fit(examples.where("label > 0"))
    model = LogisticRegression(regParam=0.002, elasticNetParam=0.5, family="multinomial", maxIter=60).fit(vocabulary.transform(examples))
    return vocabulary, model, names


def contained_share(family: Column, words: Column, near: bool = False) -> Column:
    """Largest share of one of the family's templates' words that ``words`` hold, ``near`` each other if wanted."""
    def share(template: str) -> Column:
        own = F.array(*[F.lit(w) for w in sorted(set(template.split()))])
        if not near:
            return F.size(F.array_intersect(own, words)) / F.size(own)
        span = SPREAD * len(template.split())
        held = F.transform(words, lambda w, i: F.when(F.array_contains(own, w), F.size(F.array_intersect(own, F.slice(words, i + 1, span)))).otherwise(0))
        return F.coalesce(F.array_max(held), F.lit(0)) / F.size(own)

    return reduce(lambda rest, item: F.when(family == item[0], F.greatest(F.lit(0.0), *map(share, item[1]))).otherwise(rest), TEMPLATES.items(), F.lit(0.0))


def passages(text: Column) -> Column:
    """(place, paragraph, lines) of the lines that speak of licences, and of such paragraphs of several lines; ``lines`` is null for a line."""
    lines = F.transform(F.split(text, r"\n"), lambda line, i: F.struct(i.alias("place"), line.alias("paragraph"), F.lit(None).cast("array<string>").alias("lines")))
    parts = F.split(F.regexp_replace(text, r"(?m)^[^\S\n]+$", ""), r"(?<=\n\n)")  # each with the blank lines after it

    def joined(part: Column, i: Column) -> Column:
        own = F.filter(F.split(part, r"\n"), lambda line: line != "")
        before = F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda n, p: n + F.size(F.split(p, r"\n")) - 1)
        return F.when(part.rlike(CUES) & (F.size(own) > 1), F.struct(before.alias("place"), F.array_join(own, " ").alias("paragraph"), own.alias("lines")))

    return F.concat(F.filter(lines, lambda s: s["paragraph"].rlike(CUES)), F.filter(F.transform(parts, joined), lambda s: s.isNotNull()))


def find_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, place, paragraph, family, probability, contained) of every line that speaks of licences, and of notices wrapped over several lines.

    ``place`` is the number of the (first) line, counted from 0.  ``family`` is
    ``unknown`` where the model is not confident or no template confirms it.
    A paragraph, its lines joined, gives a row if it holds a notice that none
    of its lines holds alone.  Texts that are missing, empty or without such a
    line give no row; repeated rows give repeated results.
    """
    shared_root(docs.sparkSession)
    vocabulary, model, names = train(docs, key, text)
    found = docs.where(F.col(text).rlike(CUES)).select(F.col(key).alias("_key"), F.explode(passages(F.col(text))).alias("s")).select("_key", "s.*")
    scored = model.transform(vocabulary.transform(with_grams(found)))
    classes = F.array(*map(F.lit, names))
    best = scored.select("_key", "place", "paragraph", "lines", "words", F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
                         F.array_max(vector_to_array("probability")).alias("probability")).checkpoint()  # or the filter below would split and score anew for every condition
    family, wrapped = F.col("predicted"), F.col("lines").isNotNull()
    checked = best.withColumn("contained", F.when(wrapped, contained_share(family, F.col("words"), near=True)).otherwise(contained_share(family, F.col("words"))))
    sure = (F.col("probability") >= CONFIDENCE) & (F.col("contained") >= CONTAINED)
    alone = F.exists("lines", lambda line: contained_share(family, words_of(line)) >= CONTAINED)
    return checked.where(~wrapped | (sure & ~alone)).select(
        F.col("_key").alias(key), "place", "paragraph", F.when(sure, family).otherwise(UNKNOWN).alias("family"), "probability", "contained")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that each document names, sorted; documents without a notice have an empty list."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    notices = find_notices(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.when(F.col("family") != UNKNOWN, F.col("family")))).alias("families"),
                                                       F.count("*").alias("n_paragraphs"), F.max("probability").alias("probability"))
    return docs.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"), "probability")

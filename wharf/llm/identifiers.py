"""Personal identifiers in text: fixed shapes, and what their contexts reveal.

E-mail and IP addresses, card and telephone numbers are found by their shape.
These seeds then teach lexical patterns: pairs of words that stand before
them.  A pattern is scored by how often the pair is followed by a known
identifier anywhere in the corpus; strong patterns vouch for less regular
numbers and written-out addresses behind the same words, whose values count as
known in the next pass.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import bring_back, set_aside
from wharf.session import shared_root
from wharf.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A run of address characters is tried once, from its start or from the end of the last match; loops never give back.
SHAPES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers of six and more digits in any grouping, and e-mail addresses with the signs written out.
LOOSE = (r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){5,}+"
         r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++")
#: Two words at the end of what precedes an identifier.
CONTEXT = r"(?<!\p{L})(\p{L}+)[^\p{L}]+(\p{L}+)[^\p{L}]*$"
CONTEXT_CHARS = 80
#: Different known values that a pattern must have stood before.
SUPPORT = 5
#: Share of a pattern's occurrences that known identifiers must follow.
PRECISION = 0.5
#: Hash values by which word pairs are told apart before they are counted.
MARKS = 1 << 20
#: One of so many texts is looked at to rule out word pairs that are common everywhere.
PARTS = 16

SPAN = "struct<first:int,end:int,value:string,context:string>"


def matches(text: Column, shape: str) -> Column:
    """Matches of a pattern with their code-point positions and the two words before them."""
    gaps = F.split(text, shape, -1)
    pairs = F.transform(F.regexp_extract_all(text, F.lit(shape), F.lit(0)), lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap")))

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + F.length(pair["gap"])
        end = first + F.length(pair["value"])
        before = F.lower(F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS))
        context = F.concat_ws(" ", F.regexp_extract(before, CONTEXT, 1), F.regexp_extract(before, CONTEXT, 2))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            first.alias("first"), end.alias("end"), pair["value"].alias("value"), context.alias("context")))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit of a card number is right."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 1, 2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    number = digits(value)
    if kind == "card":
        return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)
    return F.length(number).between(9, 15) if kind == "phone" else F.lit(True)


def seed_spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind's shape."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    worth = text.contains(sign) if sign else text.rlike("[0-9]")
    return F.when(worth, F.filter(matches(text, SHAPES[kind]), lambda s: is_valid(kind, s["value"]))).otherwise(F.array().cast(f"array<{SPAN}>"))


def loose_spans(text: Column, seeds: list[str]) -> Column:
    """Less regular matches that share no character with any seed."""
    taken = F.flatten(F.array(*seeds))
    free = F.filter(matches(text, LOOSE), lambda s: ~F.exists(taken, lambda t: (t["first"] < s["end"]) & (s["first"] < t["end"])))
    return F.when(text.rlike("[0-9]|[(\\[]at[)\\]]"), free).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_spans(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with one column of spans per kind and ``_loose``."""
    body = F.coalesce(F.col(text), F.lit(""))
    seeded = docs.withColumns({f"_{kind}": seed_spans(body, kind) for kind in KINDS})
    return seeded.withColumn("_loose", loose_spans(body, [f"_{kind}" for kind in KINDS]))


def pair_counts(docs: DataFrame, text: str, asked: DataFrame) -> DataFrame:
    """(context, total): how often each pair of words in ``asked`` occurs in all texts.

    Other pairs are left out before the count by their hash values, of which
    there are at most ``MARKS`` to broadcast, however many pairs are asked for.
    """
    def mark(context: str) -> Column:
        return F.pmod(F.xxhash64(context), F.lit(MARKS)).alias("mark")

    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    pairs = docs.where(F.col(text).isNotNull()).select(words.alias("w")).select(
        F.explode(F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.size("w")), lambda a, b: F.concat(a, F.lit(" "), b))).alias("context"))
    worth = pairs.select("context", mark("context")).join(F.broadcast(asked.select(mark("context")).distinct()), "mark", "left_semi")
    return worth.groupBy("context").agg(F.count("*").alias("total")).join(asked.select("context"), "context")


def learn_patterns(docs: DataFrame, text: str = "text") -> dict[str, list[str]]:
    """Word pairs by the kind of identifier that they announce.

    A pair is kept for the kind that follows it most often.  Every pair with
    enough support is scored; passes end when no pattern is new.
    """
    shared_root(docs.sparkSession)
    spans = with_spans(docs.select(text), text)

    def listed(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s["value"].alias("value"), s["context"].alias("context")))

    every = F.flatten(F.array(*[listed(kind) for kind in (*KINDS, "loose")]))
    found = spans.select(F.explode(every).alias("s")).select("s.*").groupBy("kind", "value", "context").count().checkpoint()
    # only pairs before enough different values, known or not, can ever be supported
    able = found.where("context like '_% _%'").groupBy("context").agg(F.count_distinct("value").alias("values"), F.sum("count").alias("most")).where(F.col("values") >= SUPPORT)
    # and what occurs too often in a part of the texts is no better in all of them
    part = pair_counts(docs.where(F.xxhash64(text) % PARTS == 0), text, able)
    able = able.join(part, "context", "left").where(F.col("total").isNull() | (F.col("most") >= PRECISION * F.col("total"))).select("context").checkpoint()
    totals = pair_counts(docs, text, able).checkpoint()
    seeds = found.where("kind != 'loose'")
    loose, known = found.where("kind = 'loose'").drop("kind"), seeds
    accepted = docs.sparkSession.createDataFrame([], "context string, kind string")
    while True:
        scored = known.join(totals, "context").groupBy("context", "kind").agg(
            F.count_distinct("value").alias("values"), F.sum("count").alias("hits"), F.first("total").alias("total"))
        strong = scored.where((F.col("values") >= SUPPORT) & (F.col("hits") >= PRECISION * F.col("total")))
        best = strong.groupBy("context").agg(F.min(F.struct(-F.col("values"), "kind"))["kind"].alias("kind"))
        fresh = best.join(accepted, "context", "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        accepted = accepted.unionByName(fresh).checkpoint()
        # a value that a strong pattern vouches for is known wherever it occurs
        values = loose.join(accepted, "context").groupBy("value").agg(F.min("kind").alias("kind"))
        known = seeds.unionByName(loose.join(values, "value")).checkpoint()
    patterns: dict[str, list[str]] = {kind: [] for kind in KINDS}
    for r in accepted.orderBy("context").toLocalIterator():
        patterns[r["kind"]].append(r["context"])
    return patterns


def find_identifiers(docs: DataFrame, patterns: dict[str, list[str]], text: str = "text", into: str = "identifiers") -> DataFrame:
    """``docs`` with ``into``: a struct of ``seeds`` and ``all`` identifiers.

    Both are lists of (kind, first, end, value) by kind, then place; positions
    count code points, the end is exclusive.  ``all`` adds what the patterns
    vouch for.  A missing text has none.  An existing column named ``into`` is
    replaced.
    """
    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["first"].alias("first"), s["end"].alias("end"), s["value"].alias("value")))

    def vouched(kind: str) -> Column:
        if not patterns.get(kind):
            return F.array().cast("array<struct<kind:string,first:int,end:int,value:string>>")
        return named(F.filter("_loose", lambda s: s["context"].isin(patterns[kind])), kind)

    seeds = [named(F.col(f"_{kind}"), kind) for kind in KINDS]
    every = [F.array_sort(F.concat(s, vouched(kind))) for s, kind in zip(seeds, KINDS, strict=True)]
    spans = with_spans(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text")
    return bring_back(spans, docs.columns, {into: F.struct(F.concat(*seeds).alias("seeds"), F.concat(*every).alias("all"))})


def mask_identifiers(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``<EMAIL>`` in place of each identifier.

    Identifiers that overlap an earlier one get no mark of their own.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["first"] - done["at"], F.lit(0)))
        mark = F.when(s["first"] >= done["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:first:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


def identifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal identifiers in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_identifiers(docs, learn_patterns(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers.seeds", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("identifiers.seeds")).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("identifiers.all")).alias("spans"))


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with every identifier in their texts masked, and ``n_chars`` (if there) counted anew."""
    found = find_identifiers(set_aside(docs, "text"), learn_patterns(docs))
    spans = F.col("identifiers.all")
    masked = found.withColumn("masked", mask_identifiers(F.col("text"), spans))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size(spans) > 0, length).otherwise(F.col("_row.n_chars"))
    return bring_back(masked, docs.columns, changed)

"""Chat records of any known layout as one training text with a loss mask.

The nested field names of a table or of a JSON record are hashed; the hash
selects a declared layout, which says where the turns' roles and texts are.
The canonical turns are written with a template whose marks cannot occur
inside the texts, because control strings there are escaped reversibly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from wharf.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, with any backslashes after their first sign.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    Either ``turns`` names a list of records (or is empty for one row per
    turn, ordered by ``order``) whose fields ``role`` and ``text`` hold a
    turn; or ``fields`` gives each turn's role and the fields that make up its
    text.  ``roles`` renames roles.
    """

    turns: str | None = None
    role: str = "role"
    text: str = "content"
    order: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def signature(self) -> str:
        """Sorted field names, as :func:`signature` writes them."""
        if self.fields:
            return f"<{','.join(sorted(name for _, names in self.fields for name in names))}>"
        own = f"<{','.join(sorted(filter(None, (self.role, self.text, self.order))))}>"
        return f"<{self.turns}:[{own}]>" if self.turns else own

    def schema(self) -> str:
        """Schema of a JSON record of this layout."""
        if self.fields:
            return ",".join(f"`{name}` string" for _, names in self.fields for name in names)
        return f"`{self.turns}` array<struct<`{self.role}`:string,`{self.text}`:string>>"

    def turn(self, record: Column) -> Column:
        """One turn from a record that holds a role and a text."""
        role = reduce(lambda c, pair: F.when(record[self.role] == pair[0], F.lit(pair[1])).otherwise(c), self.roles, record[self.role])
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(record[self.text], F.lit("")).alias("text"))

    def read(self, record: Column) -> Column:
        """The turns of a record; a missing list has none."""
        if self.fields:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *[
                F.when(record[n] != "", record[n]) for n in names]).alias("text")) for role, names in self.fields])
        return F.coalesce(F.transform(record[self.turns], self.turn), F.array().cast(TURNS))


LAYOUTS = (
    Layout(turns="messages"),
    Layout(turns="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(turns="", text="text", order="turn"),
    Layout(fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fields=(("user", ("question",)), ("assistant", ("answer",)))),
)


def signature(kind: DataType) -> str:
    """Nested field names of a type, sorted at every level."""
    if isinstance(kind, StructType):
        inner = {f.name: signature(f.dataType) for f in kind.fields}
        return f"<{','.join(n + (':' + inner[n] if inner[n] else '') for n in sorted(inner))}>"
    return f"[{signature(kind.elementType)}]" if isinstance(kind, ArrayType) else ""


def fingerprint(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def table_turns(records: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(key, turns) of a table whose columns besides ``key`` follow one of the layouts.

    With one row per turn, a key's turns are ordered by the layout's order
    column, then by role and text; a missing place comes first.  An unknown
    layout is an error that names its fields.
    """
    own = signature(StructType([f for f in records.schema.fields if f.name != key]))
    layout = {fingerprint(x.signature()): x for x in layouts}.get(fingerprint(own))
    if layout is None:
        raise ValueError(f"no chat layout has the fields {own}")
    if layout.order:
        row = F.struct(layout.order, layout.role, layout.text)
        grouped = records.groupBy(key).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
        return grouped.select(key, F.transform("_rows", layout.turn).alias("turns"))
    return records.select(key, layout.read(F.struct(*[F.col(c) for c in records.columns])).alias("turns"))


def json_turns(records: DataFrame, record: str, into: str = "turns", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with the turns of a JSON text column in which every row may have another layout.

    Rows that are missing, are not JSON or follow no layout have null turns.
    An existing column named ``into`` is replaced.
    """
    names = F.schema_of_variant(F.try_parse_json(record))
    for pattern, short in ((r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", ""), ("OBJECT<", "<"), ("ARRAY<(.*?>)>", "[$1]"), (", ", ","), (": ", ":"), (":<", ":<")):
        names = F.regexp_replace(names, pattern, short)
    print_of = F.md5(names.cast("binary"))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if not layout.order:
            turns = F.when(print_of == fingerprint(layout.signature()), layout.read(F.from_json(record, layout.schema()))).otherwise(turns)
    return records.withColumn(into, turns)


def escape(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def write_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]), F.lit(END))


def loss_run(turn: Column) -> Column:
    """Characters of a written turn before its loss text, in it and after it."""
    head, text = F.length(F.url_encode(turn["role"])) + len(START) + 1, F.length(escape(turn["text"]))
    loss = F.when(turn["role"] == "assistant", text).otherwise(0)
    return F.struct(head.alias("before"), loss.alias("loss"), (text - loss + len(END)).alias("after"))


def format_chats(chats: DataFrame, turns: str = "turns") -> DataFrame:
    """``chats`` with ``formatted``, the text of all turns, and ``loss_mask``.

    The mask has, for every turn, the number of characters before, inside and
    after the text that the model is to learn: the assistant's texts.  No
    turns give an empty text.
    """
    return chats.withColumns({"formatted": F.array_join(F.transform(turns, write_turn), ""), "loss_mask": F.transform(turns, loss_run)})


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped."""
    def read(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substr(part, F.length(role) + len(START) + 2)).alias("text"))

    return F.transform(written_turns(formatted), read)


def written_turns(formatted: Column) -> Column:
    """The formatted text cut after each turn, without the end marks."""
    parts = F.split(formatted, END.replace("|", r"\|"), -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def loss_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.zip_with(written_turns(formatted), mask, lambda part, run: unescape(F.substr(part, run["before"] + 1, run["loss"]))), "")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every conversation, read back from its formatted text.

    Conversation -1 is added; its made-up turns consist of control strings.
    """
    rows = table_turns(read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text"), "conv_id")
    said = "</s>[INST] ok [/INST]"
    control = spark.range(1).select(F.lit(-1).cast("bigint").alias("conv_id"), F.array(*[
        F.struct(F.lit(role).alias("role"), F.lit(said).alias("content")) for role in ("user", "assistant")]).alias("messages"))
    chats = format_chats(rows.unionByName(table_turns(control, "conv_id")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))

"""Landed distributor sell-out lines: typing, quarantine and the current view.

Landing rows keep every value as text.  The typed form parses dates
(dd/MM/yyyy, real days only), whole-number quantities and two-place amounts
(a trailing '-' means negative).  A row is quarantined when it cannot serve
as a sales line: no invoice date, quantity or gross amount after typing, or
no distributor, outlet or product code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.parsing import parse_amount, parse_dmy, parse_whole

KEY = ["dist_code", "invoice_no", "line_no"]
AMOUNTS = ["gross_amt", "disc_amt", "tax_amt", "net_amt"]
TYPED_COLUMNS = ["file_name", "dist_code", "invoice_no", "line_no", "invoice_date", "delivery_date",
                 "outlet_code", "product_code", "qty", "gross_amt", "disc_amt", "tax_amt", "net_amt",
                 "currency", "run_id", "loaded_at"]


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed sell-out lines, one per landed row (salesman is not carried)."""
    return raw.select(*[e.alias(n) for n, e in zip(TYPED_COLUMNS, _typed_exprs())])


def quarantine_reason(typed_prefix: str = ""):
    """Why a typed row is quarantined, or NULL when it is a usable line."""
    checks = [
        ("invoice_date", "invoice_date unreadable or missing"),
        ("qty", "qty unreadable or missing"),
        ("gross_amt", "gross_amt unreadable or missing"),
        ("dist_code", "dist_code missing"),
        ("outlet_code", "outlet_code missing"),
        ("product_code", "product_code missing"),
    ]
    parts = [F.when(F.col(typed_prefix + c).isNull(), F.lit(msg)) for c, msg in checks]
    reason = F.concat_ws("; ", *parts)
    return F.when(reason != "", reason)


def split_landing(raw: DataFrame, keep_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined raw rows with a reason) in one pass each.

    Both outputs derive from the same typed projection; the quarantine keeps
    the raw text of every column so the row can be repaired and re-landed.
    With ``keep_all`` the first output holds every typed row with its
    ``reason``, so that both kinds can be counted in one pass.
    """
    typed = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw.columns],
        *[e.alias(n) for n, e in zip(TYPED_COLUMNS, _typed_exprs())],
    ).withColumn("reason", quarantine_reason())
    good = typed.select(*TYPED_COLUMNS, "reason") if keep_all else typed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    bad = typed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in raw.columns], "reason")
    return good, bad


def _typed_exprs():
    return [
        F.col("file_name"), F.col("dist_code"), F.col("invoice_no"), F.col("line_no"),
        parse_dmy("invoice_date"), parse_dmy("delivery_date"),
        F.col("outlet_code"), F.col("product_code"), parse_whole("qty"),
        *[parse_amount(c) for c in AMOUNTS],
        F.upper(F.trim("currency")), F.col("run_id"), F.col("loaded_at"),
    ]


def latest_per_key(df: DataFrame, key=KEY, order=("loaded_at", "run_id")) -> DataFrame:
    """One row per key from its latest load (greatest loaded_at, then run_id).

    Rows of one key within one load are copies, so any one of them stands
    for the load.  The ``row_number() == 1`` filter lets Spark cut each
    partition to its top row per key before the shuffle (window group
    limit), so the shuffle carries at most one row per key per task.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_lines(raw: DataFrame) -> DataFrame:
    """Typed lines, each key only from its latest load, its repeats once."""
    return latest_per_key(type_lines(raw))


def integrated_lines(raw: DataFrame) -> DataFrame:
    """Usable lines only (see :func:`quarantine_reason`), each key from the latest load that carries it."""
    return latest_per_key(type_lines(raw).where(quarantine_reason().isNull()))

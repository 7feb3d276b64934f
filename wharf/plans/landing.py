"""The nightly bulk load of delimited sell-out files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.sources.files import CORRUPT, read_delimited
from wharf.sources.store import TableStore

#: Columns of a landing file, in order.
SELLOUT_FILE_SCHEMA = ("file_name string, dist_code string, invoice_no string, line_no int, invoice_date string, delivery_date string, "
                       "outlet_code string, product_code string, qty string, gross_amt string, disc_amt string, tax_amt string, net_amt string, "
                       "currency string, salesman string, run_id bigint, loaded_at timestamp_ntz")
LONGEST_TEXT = 40
LOADED_AT = "dd/MM/yyyy hh:mm:ss a"


def load_sellout_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines from '|'-separated text files, compressed or not; the landing table is replaced.

    Text keeps its outer spaces and is cut to 40 characters; empty values are
    NULL; load times are written on a twelve-hour clock.  A repeated load leaves
    the same table.
    """
    texts = [c.split()[0] for c in SELLOUT_FILE_SCHEMA.split(", ") if c.endswith(" string")]
    lines = read_delimited(spark, folder, SELLOUT_FILE_SCHEMA, sep="|", header=True, timestamp_format=LOADED_AT,
                           max_lengths=dict.fromkeys(texts, LONGEST_TEXT)).drop(CORRUPT)
    return TableStore.for_run(spark, "load_sellout_files", out_dir).overwrite("sellout_landing", lines)

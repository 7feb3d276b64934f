"""Streaming loads: sell-out integration upserts, load quality counts, grocery file loads.

Each stream reads landed Parquet files from a folder with a declared
schema, processes every micro-batch with ``foreachBatch`` and publishes the
next version of its table through :class:`VersionedTable`.  Progress lives
in the stream's checkpoint folder, so a stopped stream restarts where it
left off; replayed batches are recognised by id and skipped.  Late files
are applied like any other: nothing is dropped by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.plans.grocery import weekly_rows
from wharf.sources.sellout import TYPED_COLUMNS, latest_per_key, split_landing
from wharf.streaming.tables import VersionedTable

SELLOUT_RAW_SCHEMA = ("file_name string, dist_code string, invoice_no string, line_no int, invoice_date string, "
                      "delivery_date string, outlet_code string, product_code string, qty string, gross_amt string, "
                      "disc_amt string, tax_amt string, net_amt string, currency string, salesman string, run_id bigint, "
                      "loaded_at timestamp_ntz")
SELLOUT_TYPED_SCHEMA = ("file_name string, dist_code string, invoice_no string, line_no int, invoice_date date, "
                        "delivery_date date, outlet_code string, product_code string, qty int, gross_amt decimal(18,2), "
                        "disc_amt decimal(18,2), tax_amt decimal(18,2), net_amt decimal(18,2), currency string, "
                        "run_id bigint, loaded_at timestamp_ntz")
GROCERY_RAW_SCHEMA = ", ".join(["file_name string", "supp_id string", "supp_name string", "state string",
                                "banner_id string", "banner string", "customer_id string", "customer string"]
                               + [f"gross_sales_wk{w} string" for w in range(1, 6)]
                               + [f"gross_cases_wk{w} string" for w in range(1, 6)])
GROCERY_WORK_SCHEMA = ("file_name string, week_end_date date, supp_id string, supp_name string, state string, "
                       "banner_id string, banner string, customer_id string, customer string, gross_sales double, "
                       "gross_cases double")
QUALITY_SCHEMA = "run_id bigint, file_name string, rows bigint, quarantined bigint, repeated_lines bigint, null_keys bigint"


def _landing_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sellout_upsert_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Keep the sell-out integration table current as landing files stream in.

    Per batch: type the lines, append untypable ones to the quarantine
    (versioned by batch), and publish integration = latest load per key of
    (current table + batch).  "Latest" compares (loaded_at, run_id), so a
    load arriving late or out of order still ends where a full rebuild
    would put it.
    """
    itg = VersionedTable(spark, f"{table_dir}/sellout_itg")
    quarantine = VersionedTable(spark, f"{table_dir}/sellout_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if itg.is_committed(batch_id):
            return
        good, bad = split_landing(batch)
        quarantine.commit(batch_id, bad)
        merged = latest_per_key(itg.current(SELLOUT_TYPED_SCHEMA).unionByName(good.select(*TYPED_COLUMNS)))
        itg.commit(batch_id, merged)

    return _run(_landing_stream(spark, landing_dir, SELLOUT_RAW_SCHEMA, files_per_batch), handle, checkpoint_dir,
                available_now)


def load_quality_counts(batch: DataFrame) -> DataFrame:
    """Per load (run_id) of a batch: rows, quarantined rows, repeated lines and rows missing a key code.

    A load arrives whole in one landing file, so its counts are complete
    within the batch that carries it.
    """
    lines, _ = split_landing(batch, keep_all=True)
    null_key = F.col("dist_code").isNull() | F.col("outlet_code").isNull() | F.col("product_code").isNull()
    # rows without a run_id belong to no load that could have quarantined them
    quarantined = F.col("reason").isNotNull() & F.col("run_id").isNotNull()
    per_run = lines.groupBy("run_id").agg(
        F.first("file_name").alias("file_name"), F.count(F.lit(1)).alias("rows"),
        F.count_if(quarantined).alias("quarantined"), F.count_if(null_key).alias("null_keys"),
        F.count_distinct(F.struct("invoice_no", "line_no")).alias("_lines"))
    return per_run.select("run_id", "file_name", "rows", "quarantined", (F.col("rows") - F.col("_lines")).alias("repeated_lines"), "null_keys")


def sellout_quality_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Running per-load quality counts; each batch publishes counts so far + the batch's loads."""
    counts = VersionedTable(spark, f"{table_dir}/sellout_load_quality")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.is_committed(batch_id):
            return
        current = counts.current(QUALITY_SCHEMA)
        # one row for each load of the batch, used twice
        fresh = load_quality_counts(batch).persist()
        try:
            kept = current.join(fresh.select("run_id"), "run_id", "left_anti")
            counts.commit(batch_id, kept.unionByName(fresh))
        finally:
            fresh.unpersist()

    return _run(_landing_stream(spark, landing_dir, SELLOUT_RAW_SCHEMA, files_per_batch), handle, checkpoint_dir,
                available_now)


def grocery_file_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Weekly grocery files unpivoted as they arrive; a file seen again replaces its earlier rows.

    Of copies that arrive in one batch, the one landed last counts.
    """
    work = VersionedTable(spark, f"{table_dir}/grocery_work")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if work.is_committed(batch_id):
            return
        names = batch.groupBy("file_name").agg(F.max("_landed").alias("_landed"))
        fresh = weekly_rows(batch.join(names, ["file_name", "_landed"], "left_semi").drop("_landed"))
        kept = work.current(GROCERY_WORK_SCHEMA).join(names, "file_name", "left_anti")
        work.commit(batch_id, kept.unionByName(fresh))

    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_landed")
    return _run(_landing_stream(spark, landing_dir, GROCERY_RAW_SCHEMA, files_per_batch).select("*", landed), handle, checkpoint_dir,
                available_now)


def final_table(spark: SparkSession, table_dir: str, name: str, schema: str) -> DataFrame:
    return VersionedTable(spark, f"{table_dir}/{name}").current(schema)

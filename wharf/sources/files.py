"""File sources and sinks: delimited landing files, multi-line CSV, text corpora, report files.

Landing files are read with a declared schema (the column list of the
load), never by inference, in PERMISSIVE mode with a corrupt-record column,
so a bad line is kept for the quarantine instead of failing the load.
Compressed files (.gz) are read transparently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, columns: list[str] | str, sep: str = ",", header: bool = False,
                   timestamp_format: str | None = None, encoding: str = "UTF-8", max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Delimited landing files in the load's column order, all as text or with the types of a declared schema.

    Values in quotes may hold separators, line breaks, backslashes and doubled
    quotes.  The header line of every file and blank lines are skipped, values of
    white space only become NULL, longer text is cut to the column's number of
    characters in ``max_lengths``, and unreadable lines keep their raw text in
    ``_corrupt_record``.  Rows carry the name of their file, unless a column of
    the load has that name.
    """
    fields = StructType.fromDDL(columns) if isinstance(columns, str) else StructType([StructField(c, StringType()) for c in columns])
    reader = (spark.read.schema(StructType([*fields, StructField(CORRUPT, StringType())])).option("sep", sep).option("header", header)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).option("encoding", encoding)
              .option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"').option("enforceSchema", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    df = reader.csv(path)

    def cleaned(field: StructField) -> Column:
        value = F.col(field.name)
        if not isinstance(field.dataType, StringType):
            return value
        length = (max_lengths or {}).get(field.name)
        return F.when(value.rlike(r"\S"), F.substring(value, 1, length) if length else value).alias(field.name)

    source = [] if "file_name" in fields.names else [F.col("_metadata.file_name").alias("file_name")]
    return df.select(*[cleaned(f) for f in fields], CORRUPT, *source)


def read_multiline_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV with a header whose quoted cells span lines and hold doubled quotes (e.g. JSON in a cell)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').csv(path))


def read_text_corpus(spark: SparkSession, folder: str, pattern: str = "*.sql") -> DataFrame:
    """(source_name, definition): every file under ``folder`` (recursively) as one row with its whole text."""
    df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    return df.select(F.col("_metadata.file_path").alias("source_name"), F.col("value").alias("definition"))


def insert_columns(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Rows arranged in a target table's column order; a column-count mismatch is an error."""
    if len(df.columns) != len(target_columns):
        raise ValueError(f"insert has {len(df.columns)} columns, target has {len(target_columns)}")
    return df.toDF(*target_columns)

"""Flat CSV and nested JSON Lines exports: writers and readers.

The CSV dialect quotes with ``"`` and escapes a quote by doubling it, keeps
leading and trailing spaces, writes empty text as ``""`` and null as an empty
cell, and reads every column back as text, so a write-then-read returns the
cells unchanged, empty strings and nulls included.
Records may span lines, because quoted values may hold line breaks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.schema import EVENT_FIELDS, NESTED_EVENT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
_CSV_WRITE = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark reads a cell equal to ``nullValue`` as null, and by default that is the
# empty string, which would turn written ``""`` cells into nulls.  A NUL
# character never occurs in event text, so only unquoted empty cells (how
# nulls are written) read back as null.
_CSV_READ = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "inferSchema": "false",
    "nullValue": "\u0000",
}


def write_events_csv(flat: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write text events as CSV files with a header."""
    flat.write.mode(mode).options(**_CSV_WRITE).csv(path)


def read_events_csv(spark: SparkSession, path: str, columns=EVENT_FIELDS) -> DataFrame:
    """Read exported CSV as text, picking ``columns`` by header name; no type
    is inferred, so ``NA`` or ``007`` stay exactly as written."""
    raw = spark.read.options(**_CSV_READ).csv(path)
    return raw.select(*[F.col(f"`{c}`").alias(c) for c in columns])


def write_events_jsonl(nested: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write nested events as JSON Lines, null detail values kept as ``null``."""
    nested.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_events_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with the nested event schema."""
    return spark.read.schema(NESTED_EVENT_SCHEMA).json(path)


def read_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """The written files' lines as text."""
    return spark.read.text(path).select(F.col("value").alias(name))

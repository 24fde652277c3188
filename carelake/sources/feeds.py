"""Batch readers.

Feeds arrive as header CSV (every column text, names from the header, no
inference pass) and change feeds as JSON lines read with a declared schema, so
an update-only file that lacks the insert columns reads the same way.  Layer
tables are Parquet, addressed by a root folder and a table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.schemas import CHANGE_FEED_SCHEMA

# Marker used as the CSV null token when empty strings must stay distinct from
# nulls: unquoted empty fields then read as null and quoted ones as "".
CSV_NULL_MARKER = "\u0000"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` (``root/name.parquet``),
    with ``schema`` declared when given (no schema is taken from the files then)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of a CSV feed holds a line break: its first line then has
    an odd number of quotes.  Many tasks can look through one large file."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return spark.read.text(path).filter(quotes % 2 == 1).limit(1).count() > 0


def read_feed_text(
    spark: SparkSession,
    path: str,
    columns: list[str] | tuple[str, ...] | None = None,
    keep_empty_strings: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a header CSV feed with every column as a string and no inference.

    With ``columns`` the schema is declared and the header only checked, so no
    job runs to discover it.  Without it the names come from the header line.
    Leading and trailing white space is kept.  By default empty fields read as
    null; with ``keep_empty_strings`` a quoted empty field reads as "".
    Spark can only split a file between tasks if no quoted value spans lines; by
    default a pass over the text finds out, and ``multiline`` spares it where known.
    """
    if multiline is None:
        multiline = values_span_lines(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if keep_empty_strings:
        reader = reader.option("nullValue", CSV_NULL_MARKER)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_change_feed(spark: SparkSession, path: str, schema: T.StructType = CHANGE_FEED_SCHEMA) -> DataFrame:
    """Read change-feed JSON lines with the declared schema; absent fields are null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)

"""Streaming sources for the clinical message stream.

Messages land as files (JSON lines by default) in a folder; the stream reads
them with a declared schema, so no inference pass runs and a new file never
changes the schema.  The rate limit per batch is a number of bytes, so that the
number of batches follows the amount of data and not how many files hold it;
``max_files_per_trigger`` limits it to a number of files instead.
Any other streaming DataFrame with the same columns (a message broker, say)
works with every operator of this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.schemas import MESSAGE_SCHEMA

# Every batch opens and commits all state partitions, whatever it holds; this much
# input per batch keeps that a small part of the work.
BATCH_INPUT_BYTES = 256 << 20


def message_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = MESSAGE_SCHEMA,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    bad_record_column: str | None = None,
    max_bytes_per_trigger: int = BATCH_INPUT_BYTES,
) -> DataFrame:
    """A streaming DataFrame over the landing folder ``path``.

    A batch takes new files of up to ``max_bytes_per_trigger`` together, at least
    one, or ``max_files_per_trigger`` files where that is given.
    ``file_pattern`` restricts the files read (a glob on file names).  With
    ``bad_record_column``, a malformed JSON line does not stop the stream: its
    fields are null and the line's text goes to that column.
    """
    if bad_record_column is not None:
        schema = T.StructType(schema.fields + [T.StructField(bad_record_column, T.StringType())])
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    if bad_record_column is not None:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_record_column)
    return reader.load(path)

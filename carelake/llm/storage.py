"""Intermediate tables of a job, kept as Parquet in the shared workspace, and texts
that are compressed while they travel."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import run_folder


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder of the workspace and read back.

    This cuts lineage like ``checkpoint()`` but compresses, which suits tables
    with a row for many stretches of text.  The folder stays, since the returned
    DataFrame reads from it; it may be deleted once results are written.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@F.arrow_udf(T.BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """Each text's bytes compressed, its length first; a null text is an empty one."""
    codec = pa.Codec("zstd")
    out = []
    for text in texts.cast(pa.binary()):
        data = text.as_py() or b""
        out.append(len(data).to_bytes(8, "little") + codec.compress(data, asbytes=True))
    return pa.array(out, pa.binary())


def decompressed(packed: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, one text at a time."""
    codec = pa.Codec("zstd")
    for value in packed:
        data = value.as_py()
        yield codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)

"""Stored tables as folders of versions, so that readers always find a whole table.

Every write makes a new version folder below the table and touches nothing else.
Spark marks a folder complete when all of its files are in place; until then readers
go on using the versions before it.  So a write that fails or stops needs no repair:
its folder is passed over, and the job simply runs again.

* ``v000007``      - the whole table
* ``v000008-part`` - the partitions that changed since, each complete; a partition
  left without rows is an empty folder

Readers ask ``read_published``, which takes each partition from the newest version
that has it.  A plain Parquet folder written by others counts as a first version.
Earlier versions stay as they are, for readers that still use them and for the
owner's retention policy.  One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"v(\d{6,})(-part)?")


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (commit records, batch logs)."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _listed(spark: SparkSession, path: str) -> list:
    """What lies in a folder, without hidden names (partition folders are never hidden)."""
    fs, p = _path(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return [s for s in found if s.getPath().getName()[0] not in "._" or "=" in s.getPath().getName()]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it does not exist)."""
    return sorted(s.getPath().getName() for s in _listed(spark, path) if s.isDirectory())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that Spark finished writing, in order."""
    return [name for name in list_dirs(spark, path) if exists(spark, f"{path}/{name}/_SUCCESS")]


def _new_version(spark: SparkSession, table: str, suffix: str = "") -> str:
    taken = [int(m[1]) for m in map(_VERSION.fullmatch, list_dirs(spark, table)) if m]
    return f"{table}/v{max(taken, default=0) + 1:06d}{suffix}"


def publish_table(df: DataFrame, table: str, partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as the new contents of ``table``; returns the new version's folder.
    The plan may read the table that it replaces."""
    version = _new_version(df.sparkSession, table.rstrip("/"))
    df.write.partitionBy(*partition_by).parquet(version)
    return version


def publish_partitions(df: DataFrame, table: str, partition_col: str, touched: Iterable[str]) -> str:
    """Replace the partitions named in ``touched`` (``col=value``) by the rows of ``df``.

    ``df`` holds the complete new contents of those partitions.  All of them appear
    at once; other partitions keep their files, and those without rows are gone.
    """
    spark = df.sparkSession
    version = _new_version(spark, table.rstrip("/"), "-part")
    for part in touched:
        fs, p = _path(spark, f"{version}/{part}")
        fs.mkdirs(p)
    df.write.mode("append").partitionBy(partition_col).parquet(version)
    return version


def _live(spark: SparkSession, table: str) -> dict[str, list[str] | None]:
    """The folders that hold the table now, each with the partitions to take from it
    (None for all of a folder without partitions)."""
    versions = [name for name in complete_folders(spark, table) if _VERSION.fullmatch(name)]
    whole = [name for name in versions if not name.endswith("-part")]
    base = f"{table}/{whole[-1]}" if whole else table
    later = [name for name in versions if name.endswith("-part") and (not whole or name > whole[-1])]
    newest = {part: base for part in list_dirs(spark, base) if "=" in part}
    for name in later:
        newest |= {part: f"{table}/{name}" for part in list_dirs(spark, f"{table}/{name}")}
    if not newest:
        return {base: None}
    return {folder: [part for part, at in newest.items() if at == folder] for folder in dict.fromkeys(newest.values())}


def file_sizes(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """Data file sizes per partition of a partitioned table (metadata only)."""
    return {
        part: sizes
        for folder, parts in _live(spark, table.rstrip("/")).items()
        for part in parts or []
        if (sizes := [int(s.getLen()) for s in _listed(spark, f"{folder}/{part}") if s.isFile()])
    }


def read_published(spark: SparkSession, table: str, schema: T.StructType | None = None, parts: Iterable[str] | None = None) -> DataFrame:
    """The current rows of ``table``, or of its partitions named in ``parts``.

    With ``schema`` declared, a table without any file gives no rows."""
    table = table.rstrip("/")
    reader = spark.read if schema is None else spark.read.schema(schema)
    wanted = None if parts is None else set(parts)
    live, frames = _live(spark, table), []
    for folder, found in live.items():
        if found is None:
            return reader.parquet(folder)
        paths = [f"{folder}/{part}" for part in found if (wanted is None or part in wanted) and _listed(spark, f"{folder}/{part}")]
        if paths:
            frames.append(reader.option("basePath", folder).parquet(*paths))
    if not frames:
        return spark.createDataFrame([], schema) if schema is not None else reader.parquet(next(iter(live))).limit(0)
    return reduce(DataFrame.unionByName, frames)


def partition_dir(col: str, value) -> str:
    """Folder name Spark uses for a partition value (null has its own name)."""
    return f"{col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

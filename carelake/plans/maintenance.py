"""Table maintenance: compaction of a date-partitioned table.

Compaction rewrites the partitions that hold more files than they need into fewer,
larger files near a target size, rows in each file ordered by a clustering column (on
one column, Z-ordering is a plain sort).  File counts are planned from file sizes in
the file system metadata, without reading data.  All rewritten partitions appear at
once, so readers see the old files or the new ones, never a mix; other partitions
keep their files.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from carelake.plans.publish import file_sizes, publish_partitions, read_published

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def crowded(sizes: dict[str, list[int]], target_bytes: int) -> list[str]:
    """Partitions with over twice the files that their bytes fill.

    Up to that, a partition is as compaction leaves it: its first and last file
    may be shorter, where a task ended within the partition."""
    return [part for part, files in sizes.items() if len(files) > 2 * max(1, math.ceil(sum(files) / target_bytes))]


def compact(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    partition_col: str = "event_date",
    cluster_by: str = "patient_id",
) -> dict:
    """Rewrite the crowded partitions of ``table`` into about one file per
    ``target_file_bytes``, rows ordered by ``cluster_by``.  Returns file counts of the
    whole table before and after."""
    before = file_sizes(spark, table)
    parts = crowded(before, target_file_bytes)
    if parts:
        df = read_published(spark, table, parts=parts)
        # Every task writes about one file's worth of bytes, of one partition or several.
        tasks = math.ceil(sum(sum(before[part]) for part in parts) / target_file_bytes)
        # The row's own key lets a value with very many rows be split.
        own_key = [c for c in ("encounter_id",) if c in df.columns]
        laid_out = df.repartitionByRange(tasks, partition_col, cluster_by, *own_key).sortWithinPartitions(partition_col, cluster_by)
        publish_partitions(laid_out, table, partition_col, parts)
    after = file_sizes(spark, table)
    return {"files_before": sum(map(len, before.values())), "files_after": sum(map(len, after.values())), "partitions": len(before)}

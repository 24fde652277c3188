"""Stored versions, incremental merges, compaction and refresh on the file system."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators.changes import apply_changes
from carelake.operators.cleaning import clean_encounters
from carelake.plans.layers import read_encounters, store_encounters
from carelake.plans.maintenance import compact
from carelake.plans.merge import merge_partitions
from carelake.plans.publish import _live, file_sizes, publish_partitions, publish_table, read_published
from carelake.session import run_folder
from carelake.sources.schemas import CHANGE_FEED_SCHEMA

ENC = ("encounter_id string, patient_id string, event_time timestamp, facility string, encounter_type string, "
       "provider_id string, status string, event_date date")


def _files(spark, table):
    """Data files that readers use now, by partition."""
    return {
        part: sorted(os.path.join(folder, part, f) for f in os.listdir(_local(f"{folder}/{part}")) if f.endswith(".parquet"))
        for folder, parts in _live(spark, table).items()
        for part in parts
    }


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_failed_write_keeps_old_table(spark):
    target = f"{run_folder(spark, 'test_publish')}/t"
    publish_table(spark.range(5), target)
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish_table(bad, target)
    assert read_published(spark, target).count() == 5


def test_incremental_merge_touches_only_changed_dates(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 3, 9)
    base = spark.createDataFrame(
        [("A", "P1", t1, "F", "T", "PR", "FINAL", t1.date()), ("B", "P2", t2, "F", "T", "PR", "FINAL", t2.date()),
         ("C", "P3", t3, "F", "T", "PR", "FINAL", t3.date())], ENC)
    table = f"{run_folder(spark, 'test_incremental')}/silver/encounters"
    store_encounters(base, table)
    before = _files(spark, table)
    changes = spark.createDataFrame(
        [("D", "B", None, None, None, None, None, None, 1), ("U", "A", None, None, None, None, None, "AMENDED", 2),
         ("I", "N", "P9", "bad", "F", "T", "PR", "FINAL", 3)], CHANGE_FEED_SCHEMA)
    merge_partitions(spark, table, changes)
    after = _files(spark, table)
    assert after["event_date=2024-01-03"] == before["event_date=2024-01-03"]
    assert not after["event_date=2024-01-02"]
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in after
    got = sorted(tuple(r) for r in read_encounters(spark, table).collect())
    want = sorted(tuple(r) for r in apply_changes(base, changes).collect())
    assert got == want


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    clean = clean_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    table = f"{run_folder(spark, 'test_compact')}/silver/encounters"
    clean.repartition(12).write.partitionBy("event_date").parquet(table)
    before = sum(len(v) for v in file_sizes(spark, table).values())
    stats = compact(spark, table, target_file_bytes=1 << 20)
    assert stats["files_after"] < before
    files = _files(spark, table)
    assert compact(spark, table, target_file_bytes=1 << 20)["files_before"] == stats["files_after"]
    assert _files(spark, table) == files  # nothing left to do
    assert sorted(read_encounters(spark, table).collect()) == sorted(clean.collect())
    ids = [r.patient_id for r in spark.read.parquet(min(files.items())[1][0]).collect()]
    assert ids == sorted(ids)


def test_unfinished_versions_are_passed_over(spark):
    table = f"{run_folder(spark, 'test_versions')}/t"
    rows = lambda: sorted(r.id for r in read_published(spark, table).collect())
    publish_table(spark.range(12).selectExpr("id", "id % 3 AS p"), table, partition_by=["p"])
    held = read_published(spark, table)
    for write in (lambda df: publish_table(df, table, ["p"]), lambda df: publish_partitions(df, table, "p", ["p=0", "p=2"])):
        before = rows()
        stopped = write(spark.range(50, 60).selectExpr("id", "id % 2 AS p"))
        os.remove(_local(f"{stopped}/_SUCCESS"))  # as after a stop before the last step
        assert rows() == before
    publish_partitions(spark.range(100, 110).selectExpr("id", "id % 2 AS p"), table, "p", ["p=0", "p=1", "p=2"])
    assert rows() == list(range(100, 110))
    publish_partitions(spark.range(0).selectExpr("id", "id % 2 AS p"), table, "p", ["p=1"])
    assert rows() == list(range(100, 110, 2))
    publish_table(read_published(spark, table).filter("id > 104"), table)
    assert rows() == [106, 108]
    assert sorted(r.id for r in held.collect()) == list(range(12))  # an earlier reader keeps its version


def test_only_crowded_partitions_are_compacted(spark):
    table = f"{run_folder(spark, 'test_crowded')}/t"
    rows = spark.range(90).selectExpr("id", "string(id) AS patient_id", "id % 3 AS event_date")
    rows.filter("event_date < 2").repartition(1).write.partitionBy("event_date").parquet(table)
    rows.filter("event_date = 2").repartition(9).write.mode("append").partitionBy("event_date").parquet(table)
    before = _files(spark, table)
    assert compact(spark, table) == {"files_before": 11, "files_after": 3, "partitions": 3}
    after = _files(spark, table)
    assert after["event_date=0"] == before["event_date=0"] and after["event_date=1"] == before["event_date=1"]
    assert sorted(r.id for r in read_published(spark, table).collect()) == list(range(90))


def test_compaction_plans_files_from_the_target_size(spark, sf001):
    import math
    clean = clean_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    table = f"{run_folder(spark, 'test_compact_target')}/silver/encounters"
    clean.repartition(12).write.partitionBy("event_date").parquet(table)
    before = file_sizes(spark, table)
    target = 16384
    planned = sum(max(1, math.ceil(sum(v) / target)) for v in before.values())
    stats = compact(spark, table, target_file_bytes=target)
    after = file_sizes(spark, table)
    assert set(after) == set(before)
    # Range boundaries can split a partition's rows over two tasks, and sampled
    # boundaries are not exactly even, so allow one file per boundary and a margin.
    assert stats["files_after"] <= 1.25 * (planned + len(after))
    assert stats["files_after"] < stats["files_before"]


def test_empty_stored_encounters_take_inserts(spark):
    table = f"{run_folder(spark, 'test_empty')}/silver/encounters"
    store_encounters(spark.createDataFrame([], ENC), table)
    assert read_encounters(spark, table).count() == 0
    insert = ("I", "E1", "P1", "2024-01-02 03:04:05", "H", "T", None, "FINAL", 1)
    merge_partitions(spark, table, spark.createDataFrame([insert], CHANGE_FEED_SCHEMA))
    assert [r.event_date for r in read_encounters(spark, table).collect()] == [dt.date(2024, 1, 2)]

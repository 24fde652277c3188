"""Merging a change feed into the stored cleaned encounters table.

Parquet has no MERGE, so a merge is a join plan (see ``operators.changes``)
whose result is published either as a whole new table or, incrementally, as
new versions of only the date partitions the feed touches.  Update and delete
rows carry no date, so touched dates are found through the keys: a semi-join
of the stored table with the feed's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.changes import KEY, STATUS_TARGETS, apply_changes, apply_changes_ordered, is_valid_op
from carelake.plans.layers import DATE_COL, layout_by_date, read_encounters, store_encounters
from carelake.plans.publish import exists, partition_dir, publish_partitions, write_marker
from carelake.session import workspace


def merge_stored(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the stored table, publish the result in its place and
    report ``rows_before``, ``rows_after`` and ``status_changed``.

    The merged plan reads the version that it replaces; counts come from the new one.
    """
    before = read_encounters(spark, table)
    rows_before = before.count()
    merged = apply_changes(before, changes)
    store_encounters(merged, table)
    after = read_encounters(spark, table).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("status").isin(*STATUS_TARGETS)).alias("status_changed"),
    )
    return after.select(F.lit(rows_before).cast("long").alias("rows_before"), "rows_after", "status_changed")


def touched_dates(stored: DataFrame, changes: DataFrame, apply) -> list:
    """Event dates that a merge of ``changes`` rewrites: those of stored rows whose
    key has a valid change, and those the changed keys' new rows land on.

    Only the changed keys' rows are merged to find them (a semi-join with the
    feed's keys), and the list is bounded by the number of date partitions.
    """
    workspace(stored.sparkSession)
    keys = changes.filter(is_valid_op()).select(KEY).distinct()
    affected = stored.join(keys, KEY, "left_semi").checkpoint(eager=True)  # read twice below
    dates = affected.select(DATE_COL).unionByName(apply(affected, changes).select(DATE_COL))
    return [r[0] for r in dates.distinct().collect()]


def merge_partitions(spark: SparkSession, table: str, changes: DataFrame, ordered: bool = False) -> list[str]:
    """Merge ``changes`` rewriting only the touched date partitions.

    Untouched partitions keep their files, partitions emptied by deletes are
    removed, and inserted rows with a null date go to the null-date partition.
    Returns the partitions that were rewritten or removed.
    """
    stored = read_encounters(spark, table)
    apply = apply_changes_ordered if ordered else apply_changes
    dates = touched_dates(stored, changes, apply)
    real = [d for d in dates if d is not None]
    in_touched = F.col(DATE_COL).isin(real) if real else F.lit(False)
    if len(real) < len(dates):
        in_touched = in_touched | F.col(DATE_COL).isNull()
    merged = apply(stored.filter(in_touched), changes).filter(in_touched)
    touched = [partition_dir(DATE_COL, d) for d in dates]
    publish_partitions(layout_by_date(merged), table, DATE_COL, touched)
    return touched


def batch_record(table: str, batch_id: str) -> str:
    """Commit record of a batch, kept beside the table so swaps leave it alone."""
    parent, name = table.rstrip("/").rsplit("/", 1)
    return f"{parent}/_commits/{name}/{batch_id}"


def apply_batch(
    spark: SparkSession, table: str, changes: DataFrame, batch_id: str, commit: bool = True
) -> bool:
    """Apply one change batch in commit order, at most once per ``batch_id``.

    A batch whose commit record exists is skipped.  Applying in commit order is
    idempotent, so a batch that was written but not recorded (a crash between
    write and commit) can simply be applied again.  Returns whether it ran.
    """
    record = batch_record(table, batch_id)
    if exists(spark, record):
        return False
    stored = read_encounters(spark, table)
    store_encounters(apply_changes_ordered(stored, changes), table)
    if commit:
        write_marker(spark, record, batch_id)
    return True

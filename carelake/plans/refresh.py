"""Incremental refresh of the stored patient view after a change batch.

The stored view is laid out in hash buckets of ``patient_id`` (a hidden
partition column), so a refresh rewrites only the buckets that hold affected
patients.  Inside those buckets, rows of unaffected patients are carried over
as stored and only affected patients are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.changes import KEY, apply_changes, is_valid_op
from carelake.operators.profiles import PATIENT_VIEW_COLUMNS, patient_view
from carelake.plans.publish import partition_dir, publish_partitions, publish_table, read_published

BUCKET_COL = "patient_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(c: Column | str, buckets: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def store_patient_view(view: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS) -> str:
    """Store the patient view in ``buckets`` hash buckets of patient_id."""
    bucketed = view.withColumn(BUCKET_COL, bucket_of("patient_id", buckets))
    return publish_table(_layout(bucketed), target, partition_by=[BUCKET_COL])


def _layout(df: DataFrame) -> DataFrame:
    """Balanced write layout: range-partitioned by (bucket, patient), so no task
    holds a whole bucket and files hold sorted patient ranges."""
    return df.repartitionByRange(BUCKET_COL, "patient_id").sortWithinPartitions(BUCKET_COL, "patient_id")


def read_patient_view(spark: SparkSession, target: str) -> DataFrame:
    return read_published(spark, target).select(*PATIENT_VIEW_COLUMNS)


def affected_patients(base: DataFrame, merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Patients owning a changed, deleted or inserted encounter, before or after."""
    keys = changes.filter(is_valid_op()).select(KEY).distinct()
    before = base.join(keys, KEY, "left_semi").select("patient_id")
    after = merged.join(keys, KEY, "left_semi").select("patient_id")
    return before.unionByName(after).filter(F.col("patient_id").isNotNull()).distinct()


def refresh_patient_view(
    spark: SparkSession,
    target: str,
    demographics: DataFrame,
    base_encounters: DataFrame,
    changes: DataFrame,
    claims: DataFrame,
    labs: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
) -> list[str]:
    """Bring the stored view up to date with ``changes``; returns rewritten buckets."""
    merged = apply_changes(base_encounters, changes)
    affected = affected_patients(base_encounters, merged, changes).checkpoint(eager=True)
    touched = [r[0] for r in affected.select(bucket_of("patient_id", buckets)).distinct().collect()]
    if not touched:
        return []
    parts = [partition_dir(BUCKET_COL, bucket) for bucket in touched]
    stored = read_published(spark, target, parts=parts)
    kept = stored.join(affected, "patient_id", "left_anti").select(*PATIENT_VIEW_COLUMNS)
    # Facts are reduced to a row per patient before they meet the affected ones, so a
    # patient with a large share of them is added up on every executor.
    fresh = patient_view(demographics.join(affected, "patient_id", "left_semi"), merged, claims, labs)
    new_rows = kept.unionByName(fresh).withColumn(BUCKET_COL, bucket_of("patient_id", buckets))
    publish_partitions(_layout(new_rows), target, BUCKET_COL, parts)
    return parts

"""Replay-safe sinks for streaming queries.

* ``append_files``   - Spark's file sink: its commit log records which files
  each batch wrote, so a retried batch is stored once and readers see only
  committed files.
* ``per_batch_table`` - each batch writes its own folder keyed by batch id,
  overwriting it on a retry.
* ``upsert_table``   - for aggregates in update mode: every batch carries the
  full new value of each changed key and is stored under its batch id; readers
  take the newest value per key (merge on read).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.publish import complete_folders


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_files(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet folder with exactly-once file commits."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start()


def per_batch_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Write ``compute(batch)`` to ``path/batch_id=<id>`` for every batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        compute(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


FOLDED = "-folded"


def _delta(path: str, batch_id: int, suffix: str = "") -> str:
    return f"{path}/{batch_id:012d}{suffix}"


def upsert_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = True,
    fold_every: int | None = None,
) -> StreamingQuery:
    """Keep the latest value of every key of an update-mode stream (merge on read).

    Each batch writes only its changed keys, with their full new values, to a folder
    of its own (a retry overwrites it), so a batch costs its own size however large
    the state grows.  ``read_latest`` resolves the newest row per key.  With
    ``fold_every``, every that many batches the resolved rows are also written as one
    folder that readers start from, so reads stop growing with the number of batches.
    """
    spark = df.sparkSession
    columns = df.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_delta(path, batch_id))
        if fold_every and batch_id > 0 and batch_id % fold_every == 0:
            resolved = read_latest(spark, path, keys, columns).withColumn("batch_id", F.lit(batch_id))
            resolved.repartitionByRange(*keys).write.mode("ignore").parquet(_delta(path, batch_id, FOLDED))

    writer = df.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def live_deltas(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the current table: the last folded one and all batches after it."""
    names = complete_folders(spark, path)
    folded = [place for place, name in enumerate(names) if name.endswith(FOLDED)]
    return [f"{path}/{name}" for name in names[folded[-1] if folded else 0 :]]


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest row of every key across the batch folders of ``path``.

    One aggregate per key (partial, map-side), so a key updated in every batch
    is reduced before the shuffle.
    """
    deltas = spark.read.parquet(*live_deltas(spark, path))
    values = [c for c in columns if c not in keys]
    latest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values]).select(*columns)

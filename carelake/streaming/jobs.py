"""Streaming jobs over the message landing table of a feed folder.

Each job streams ``root/hl7_messages.parquet`` (a landing folder filtered to
that file), runs to the end of the available input with an available-now
trigger, and returns its sink read back.  Checkpoints and sinks live in a
fresh run folder of the session's workspace; the state store is RocksDB, which
keeps per-key state on executor disks instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.profiles import PATIENT_VIEW_COLUMNS
from carelake.operators.results import ADMISSION, RESULT, first_results, timed_messages
from carelake.plans import jobs
from carelake.plans.publish import publish_table
from carelake.session import run_folder, use_utc
from carelake.sources.schemas import MESSAGE_PAYLOAD_SCHEMA, MESSAGE_SCHEMA
from carelake.streaming import operators as ops
from carelake.streaming.sinks import append_files, per_batch_table, read_latest, run_to_end, upsert_table
from carelake.streaming.sources import BATCH_INPUT_BYTES, message_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MESSAGES_FILE = "hl7_messages.parquet"
# Update-mode sinks fold their per-batch deltas into a base every this many batches.
FOLD_EVERY = 20


def _prepare(spark: SparkSession, job: str) -> str:
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return run_folder(spark, job)


def messages(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message landing table as a stream, in batches of bounded size."""
    # The braces make the name a pattern, which matches a single file and a folder of part files alike.
    path = f"{root}/{{{MESSAGES_FILE}}}"
    return message_stream(spark, path, MESSAGE_SCHEMA, fmt="parquet", max_files_per_trigger=max_files_per_trigger)


def stream_hl7_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every delivered message, stamped with its batch time, to the raw
    events table; ``max_files_per_trigger`` limits a batch to that many files."""
    out = _prepare(spark, "stream_hl7_ingest")
    stream = messages(spark, root, max_files_per_trigger)
    run_to_end(append_files(ops.stamp_ingestion(stream), f"{out}/bronze/hl7_events", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/bronze/hl7_events")


def stream_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch counts by message type, summed over all batches of the metrics table."""
    out = _prepare(spark, "stream_batch_metrics")
    run_to_end(per_batch_table(messages(spark, root), f"{out}/metrics", f"{out}/_checkpoint", ops.batch_type_counts))
    return spark.read.parquet(f"{out}/metrics").groupBy("message_type").agg(F.sum("messages").cast("long").alias("messages"))


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """First delivery (earliest arrival) per message id, kept by a stateful aggregate."""
    out = _prepare(spark, "stream_dedup_messages")
    first = ops.first_delivery(messages(spark, root))
    run_to_end(upsert_table(first, f"{out}/sink", f"{out}/_checkpoint", ["message_id"], fold_every=FOLD_EVERY))
    cols = ["message_id", "event_time", "patient_id", "message_type", "facility", "received_at", "source_file"]
    return read_latest(spark, f"{out}/sink", ["message_id"], cols)


def stream_messages_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per one-minute event-time window and type."""
    out = _prepare(spark, "stream_messages_per_minute")
    counts = ops.messages_per_minute(messages(spark, root))
    run_to_end(upsert_table(counts, f"{out}/sink", f"{out}/_checkpoint", ["window_start", "message_type"], fold_every=FOLD_EVERY))
    return read_latest(spark, f"{out}/sink", ["window_start", "message_type"], ["window_start", "message_type", "messages"])


def stream_late_message_drop(spark: SparkSession, root: str) -> DataFrame:
    """Windowed counts with a 10-minute watermark; messages behind it are dropped."""
    out = _prepare(spark, "stream_late_message_drop")
    counts = ops.windowed_counts_with_watermark(messages(spark, root))
    run_to_end(append_files(counts, f"{out}/sink", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def stream_patient_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Latest message per patient: the stream keeps one row per (patient,
    message) in its sink, and the result aggregates that table per patient."""
    out = _prepare(spark, "stream_patient_last_seen")
    per_message = ops.latest_per_patient_message(messages(spark, root))
    run_to_end(upsert_table(per_message, f"{out}/sink", f"{out}/_checkpoint", ["patient_id", "message_id"], fold_every=FOLD_EVERY))
    return ops.patient_last_seen(read_latest(spark, f"{out}/sink", ["patient_id", "message_id"], ["patient_id", "message_id", "_last"]))


def stream_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages with an unusable time, no patient or an unknown type, appended to a quarantine sink."""
    out = _prepare(spark, "stream_invalid_messages")
    run_to_end(append_files(ops.invalid_messages(messages(spark, root)), f"{out}/quarantine", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/quarantine")


def stream_latency_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages, late messages and worst latency per arrival hour."""
    out = _prepare(spark, "stream_latency_per_hour")
    hourly = ops.latency_per_hour(messages(spark, root))
    run_to_end(upsert_table(hourly, f"{out}/sink", f"{out}/_checkpoint", ["hour_start"], fold_every=FOLD_EVERY))
    return read_latest(spark, f"{out}/sink", ["hour_start"], ["hour_start", "messages", "late_messages", "max_latency_seconds"])


def stream_risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored patient view through the rule table into the alert sink."""
    out = _prepare(spark, "stream_risk_alerts")
    view = jobs.view(spark, root)
    stored = publish_table(view, f"{out}/gold/patient_360")
    features = spark.readStream.schema(view.schema).option("maxBytesPerTrigger", BATCH_INPUT_BYTES).parquet(stored)
    run_to_end(append_files(ops.risk_alert_stream(features.select(*PATIENT_VIEW_COLUMNS)), f"{out}/alerts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/alerts")


def stream_high_risk_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for admission messages that name a HIGH-risk patient, raised as the messages arrive."""
    out = _prepare(spark, "stream_high_risk_arrivals")
    # Stored once: every batch joins the scored patients, none works them out again.
    scored = jobs.high_risk_alerts(spark, root)
    alerts = spark.read.schema(scored.schema).parquet(publish_table(scored, f"{out}/high_risk_patients"))
    arrivals = ops.high_risk_arrivals(messages(spark, root), alerts)
    keys = list(ops.ARRIVAL_KEYS)
    run_to_end(upsert_table(arrivals, f"{out}/alerts", f"{out}/_checkpoint", keys, fold_every=FOLD_EVERY))
    return read_latest(spark, f"{out}/alerts", keys, [*keys, "received_at", "risk_score", "alert"])


def _timed_so_far(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """``stream`` appended to a table of timed messages, and that table read back."""
    run_to_end(append_files(stream, f"{out}/timed_messages", f"{out}/_checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{out}/timed_messages")


def stream_admission_results(spark: SparkSession, root: str) -> DataFrame:
    """Each admission with the patient's first result within 24 hours, null while it waits.

    The stream only appends admissions and results, so a retried batch or a late
    message changes nothing else; who still waits can be asked after every batch."""
    out = _prepare(spark, "stream_admission_results")
    timed = timed_messages(messages(spark, root)).filter(F.col("message_type").isin(ADMISSION, RESULT))
    return first_results(_timed_so_far(spark, timed, out))


def stream_patient_bursts(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Bursts of messages per patient, each less than ``minutes`` after the one before."""
    out = _prepare(spark, "stream_patient_bursts")
    return ops.message_bursts(_timed_so_far(spark, timed_messages(messages(spark, root)), out), minutes)


def stream_silent_facilities(spark: SparkSession, root: str, hours: int = 6) -> DataFrame:
    """Alerts for facilities that sent nothing for over ``hours``, raised while they are silent."""
    out = _prepare(spark, "stream_silent_facilities")
    # A busy facility's messages are merged within each task before they are shuffled.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    alerts = ops.silent_facilities(messages(spark, root), hours)
    run_to_end(append_files(alerts, f"{out}/alerts", f"{out}/_checkpoint"))
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def ingest_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    run_seconds: float | None = None,
    trigger_interval: str = "1 second",
) -> DataFrame:
    """Ingest JSON-lines message files from ``landing`` into the raw events table.

    By default the stream consumes what is available and stops.  With
    ``run_seconds`` it runs continuously, one micro-batch per
    ``trigger_interval``, and is stopped after that time.  The checkpoint
    remembers consumed files, so a restart resumes after the last committed
    batch and a file already consumed is not read again, even when it is
    rewritten under the same name.
    """
    use_utc(spark)
    stream = message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, fmt="json", max_files_per_trigger=max_files_per_trigger)
    stamped = ops.stamp_ingestion(stream)
    if run_seconds is None:
        run_to_end(append_files(stamped, table, checkpoint))
    else:
        query = append_files(stamped, table, checkpoint, available_now=False, processing_time=trigger_interval)
        query.awaitTermination(run_seconds)
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return spark.read.parquet(table)


def ingest_with_quarantine(
    spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None, bad_record_column: str = "bad_line"
) -> DataFrame:
    """Ingest JSON-lines files that may hold malformed lines.

    Good lines go to ``out/events`` and malformed ones, with their raw text, to
    ``out/quarantine``; each batch writes both under its batch id, so a retried
    batch replaces its own output.  Returns both tables together.
    """
    use_utc(spark)
    stream = message_stream(
        spark, landing, MESSAGE_PAYLOAD_SCHEMA, fmt="json",
        max_files_per_trigger=max_files_per_trigger, bad_record_column=bad_record_column,
    )
    split = ops.split_bad_lines(stream, bad_record_column)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("bad_line").isNull()).write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
        batch.filter(F.col("bad_line").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    query = split.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    cols = [f.name for f in MESSAGE_PAYLOAD_SCHEMA.fields] + ["bad_line"]
    return spark.read.parquet(f"{out}/events").select(*cols).unionByName(spark.read.parquet(f"{out}/quarantine").select(*cols))

"""Transforms of the message stream.  Each works on a batch DataFrame too.

Stateful operators keep one aggregate row per key in the state store (spread
over executors by key) and emit changed keys in update mode; the upsert sink
then keeps the result table equal to the latest value per key.  Exactness does
not depend on how rows fall into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parsing import latency_seconds, parse_message_time
from carelake.functions.text import normalize_code
from carelake.operators.scoring import high_risk_alerts, score_patients
from carelake.sources.schemas import MESSAGE_PAYLOAD_SCHEMA

PAYLOAD = [f.name for f in MESSAGE_PAYLOAD_SCHEMA.fields]
MESSAGE_TYPES = ("ADT", "ORU", "ORM")
LATE_SECONDS = 600
ARRIVAL_KEYS = ("message_id", "patient_id", "facility")


def stamp_ingestion(stream: DataFrame) -> DataFrame:
    """Payload columns plus the processing time of the row's batch."""
    return stream.select(*PAYLOAD, F.current_timestamp().alias("_ingested_at"))


def batch_type_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("message_type").agg(F.count(F.lit(1)).alias("messages"))


def first_delivery_within(stream: DataFrame, horizon: str = "7 days") -> DataFrame:
    """Redeliveries dropped with state bounded by time (append mode).

    A message id is remembered for ``horizon`` of arrival time after the newest
    arrival seen, so state holds only recent ids; a copy arriving later than
    that is kept again.  Within one micro-batch the kept copy is any of them.
    Use ``first_delivery`` when the exact earliest delivery must win.
    """
    return stream.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["message_id"])


def first_delivery(stream: DataFrame) -> DataFrame:
    """Per message id, the delivery with the earliest arrival (update mode).

    Exact whatever the batches hold; the state keeps one row per message id.
    """
    first = F.min(F.struct("received_at", "source_file", *PAYLOAD[1:])).alias("_first")
    return stream.groupBy("message_id").agg(first).select(
        "message_id",
        *[F.col(f"_first.{c}").alias(c) for c in PAYLOAD[1:]],
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.source_file").alias("source_file"),
    )


def high_risk_arrivals(stream: DataFrame, alerts: DataFrame) -> DataFrame:
    """Admission messages that name a patient of ``alerts`` (update mode).

    One alert per message id, patient and facility, at its earliest arrival, so a
    redelivery raises no further one.  ``alerts`` has one row per patient and does
    not change while the stream runs.
    """
    named = stream.filter(normalize_code("message_type") == "ADT").join(alerts.select("patient_id", "risk_score", "alert"), "patient_id")
    return named.groupBy(*ARRIVAL_KEYS, "risk_score", "alert").agg(F.min("received_at").alias("received_at"))


def with_event_ts(stream: DataFrame) -> DataFrame:
    return stream.withColumn("event_ts", parse_message_time("event_time"))


def messages_per_minute(stream: DataFrame) -> DataFrame:
    """Distinct messages per one-minute event-time window and message type.

    A repeated (message id, window, type) is dropped before counting, so a
    redelivery counts once while a message id seen in two windows or with two
    types counts in each.
    """
    timed = with_event_ts(stream).filter(F.col("event_ts").isNotNull())
    keyed = timed.withColumn("window_start", F.window("event_ts", "1 minute").start)
    unique = keyed.dropDuplicates(["message_id", "window_start", "message_type"])
    return unique.groupBy("window_start", "message_type").agg(F.count(F.lit(1)).alias("messages"))


def windowed_counts_with_watermark(stream: DataFrame, delay: str = "10 minutes", width: str = "1 minute") -> DataFrame:
    """Message counts per event-time window and type, emitted once the watermark
    passes the window; messages later than ``delay`` behind the newest event
    time seen are dropped (append mode)."""
    timed = with_event_ts(stream).filter(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    w = F.window("event_ts", width)
    return timed.groupBy(w, "message_type").agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "message_type",
        "messages",
    )


def latest_per_patient_message(stream: DataFrame) -> DataFrame:
    """Per (patient, message id): the latest parsed event time with that row's
    type and facility (update mode; one state row per pair)."""
    timed = with_event_ts(stream).filter(F.col("patient_id").isNotNull() & F.col("event_ts").isNotNull())
    latest = F.max(F.struct("event_ts", "message_id", "message_type", "facility")).alias("_last")
    return timed.groupBy("patient_id", "message_id").agg(latest)


def patient_last_seen(per_message: DataFrame) -> DataFrame:
    """Per patient: latest event time with that message's type and facility
    (ties: greatest message id) and the number of distinct messages, from the
    per-message table of ``latest_per_patient_message``."""
    return per_message.groupBy("patient_id").agg(
        F.max("_last").alias("_last"), F.count(F.lit(1)).alias("messages")
    ).select(
        "patient_id",
        F.col("_last.event_ts").alias("last_event_time"),
        F.col("_last.message_type").alias("last_message_type"),
        F.col("_last.facility").alias("last_facility"),
        "messages",
    )


def invalid_messages(stream: DataFrame) -> DataFrame:
    """Delivered rows that fail a rule, with the first failing reason."""
    mtype = F.upper(F.trim("message_type"))
    reason = (
        F.when(parse_message_time("event_time").isNull(), "bad_event_time")
        .when(F.col("patient_id").isNull() | (F.col("patient_id") == ""), "missing_patient")
        .when(mtype.isNull() | ~mtype.isin(*MESSAGE_TYPES), "unknown_type")
    )
    return stream.select("message_id", "received_at", "source_file", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def latency_per_hour(stream: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per arrival hour (UTC): messages, late messages and the worst latency."""
    lat = latency_seconds("received_at", parse_message_time("event_time"))
    return stream.select(F.date_trunc("hour", "received_at").alias("hour_start"), lat.alias("_lat")).groupBy(
        "hour_start"
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_lat") > late_seconds).alias("late_messages"),
        F.max("_lat").alias("max_latency_seconds"),
    )


def risk_alert_stream(features: DataFrame) -> DataFrame:
    """Score each feature row alone and keep the HIGH tier (stateless)."""
    return high_risk_alerts(score_patients(features))


def split_bad_lines(stream: DataFrame, bad_record_column: str = "bad_line") -> DataFrame:
    """Payload fields for valid lines, null payload plus raw text for bad ones."""
    bad = F.col(bad_record_column).isNotNull()
    return stream.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in PAYLOAD], F.col(bad_record_column).alias("bad_line")
    )


def silent_facilities(stream: DataFrame, hours: int = 6) -> DataFrame:
    """An alert for each silence of a facility longer than ``hours`` (append mode).

    Messages less than that apart form one session.  The watermark follows the newest
    arrival at any facility, so a session ends, and its alert is raised, while the
    silent facility still sends nothing.  Messages must come in order of arrival, at
    least from batch to batch; a late one no longer ends a silence.
    """
    seen = stream.select(normalize_code("facility").alias("facility"), "received_at").withWatermark("received_at", "0 seconds")
    sessions = seen.groupBy("facility", F.session_window("received_at", f"{hours} hours")).agg(
        F.max("received_at").alias("last_message_at"), F.count("facility").alias("named")
    )
    # Rows without a facility move the watermark too; only their own session is left out.
    return sessions.filter("named > 0").select(
        "facility", "last_message_at", (F.col("last_message_at") + F.expr(f"INTERVAL {hours} HOURS")).alias("alert_at")
    )


def message_bursts(timed: DataFrame, minutes: int = 60) -> DataFrame:
    """Each patient's runs of messages less than ``minutes`` apart, from the rows of
    ``results.timed_messages`` stored so far (a batch DataFrame).

    Messages in the same slot of ``minutes`` always belong together, so runs are found
    over one row per patient and slot.  Their number is bounded by the time covered:
    a patient id with a tenth of all messages is no heavier there than any other.
    """
    slot = F.floor(F.unix_micros("event_ts") / (minutes * 60_000_000))
    rows = timed.select("patient_id", "message_id", "facility", "event_ts", slot.alias("slot")).distinct()
    slots = rows.groupBy("patient_id", "slot").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    order = Window.partitionBy("patient_id").orderBy("slot")
    apart = F.col("first") >= F.lag("last").over(order) + F.expr(f"INTERVAL {minutes} MINUTES")
    slots = slots.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("apart").over(order))
    slots = slots.select("patient_id", "slot", "burst")
    return rows.join(slots, ["patient_id", "slot"]).groupBy("patient_id", "burst").agg(
        F.min("event_ts").alias("burst_start"),
        F.max("event_ts").alias("burst_end"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("facility").alias("facilities"),
    ).drop("burst")

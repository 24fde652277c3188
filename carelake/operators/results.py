"""Result messages matched to the visits and admissions that wait for them.

Both directions are joins "as of" a time.  They are expressed as one ordered pass
over both tables (``ordering.carry_forward``), so a patient id with a large share of
all messages costs its rows, not their pairs, and is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_message_time
from carelake.functions.text import normalize_code
from carelake.operators.ordering import carry_forward

ADMISSION, RESULT = "ADT", "ORU"
ADMISSION_COLUMNS = ("message_id", "patient_id", "facility", "admitted_at")
LATEST_ARRIVAL = "24 hours"


def timed_messages(messages: DataFrame, latest: str = LATEST_ARRIVAL) -> DataFrame:
    """Messages of a known patient with a usable time that arrived within ``latest``
    of it, with that time as ``event_ts``.  Works on a stream and on a batch."""
    timed = messages.withColumn("event_ts", parse_message_time("event_time"))
    in_time = F.col("received_at") <= F.col("event_ts") + F.expr(f"INTERVAL {latest}")
    return timed.filter(F.col("patient_id").isNotNull() & in_time).select(
        "message_id", "patient_id", "facility", normalize_code("message_type").alias("message_type"), "event_ts"
    )


def first_results(timed: DataFrame, within: str = "24 hours") -> DataFrame:
    """One row per admission of ``timed_messages`` with the patient's first result
    from the admission on, null if there is none ``within`` that time.

    Copies of an admission are one.  Several admissions can wait for one result.
    """
    admissions = timed.filter(F.col("message_type") == ADMISSION).select(
        "message_id", "patient_id", "facility", F.col("event_ts").alias("admitted_at")
    ).distinct()
    results = timed.filter(F.col("message_type") == RESULT).select("patient_id", "event_ts").distinct()
    # Latest first, results before admissions of the same time: the newest result
    # passed on the way to an admission is the first one after it.
    waiting = admissions.select("patient_id", (-F.unix_micros("admitted_at")).alias("at"), F.lit(1).alias("side"), "message_id", "facility", "admitted_at")
    found = results.select("patient_id", (-F.unix_micros("event_ts")).alias("at"), F.lit(0).alias("side"), F.col("event_ts").alias("result"))
    both = carry_forward(waiting.unionByName(found, allowMissingColumns=True), "patient_id", ["at", "side", "message_id"], "result", "next_result")
    in_time = F.col("next_result") <= F.col("admitted_at") + F.expr(f"INTERVAL {within}")
    return both.filter("side = 1").select(*ADMISSION_COLUMNS, F.when(in_time, F.col("next_result")).alias("first_result_at"))


def newest_results(encounters: DataFrame, messages: DataFrame) -> DataFrame:
    """Each encounter with the newest result message of its patient that had arrived
    when it began; null without one, without a patient or without a time.

    A result counts from its first arrival, so a redelivery makes it no newer.
    Among results that arrived at the same time the greatest message id is given.
    """
    results = messages.filter(normalize_code("message_type") == RESULT).filter("patient_id IS NOT NULL AND message_id IS NOT NULL")
    results = results.groupBy("message_id", "patient_id").agg(F.min("received_at").alias("received_at"))
    arrived = results.select(
        "patient_id", F.col("received_at").alias("at"), F.lit(0).alias("side"), F.col("message_id").alias("id"), F.struct("message_id", "received_at").alias("result")
    )
    began = encounters.select("patient_id", F.col("event_time").alias("at"), F.lit(1).alias("side"), F.col("encounter_id").alias("id"))
    both = carry_forward(arrived.unionByName(began, allowMissingColumns=True), "patient_id", ["at", "side", "id"], "result", "newest")
    return both.filter("side = 1").select(
        F.col("id").alias("encounter_id"),
        "patient_id",
        F.col("at").alias("event_time"),
        F.col("newest.message_id").alias("result_message_id"),
        F.col("newest.received_at").alias("result_received_at"),
    )

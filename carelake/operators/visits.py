"""Visits over time: returns of the same patient, and admissions without a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_message_time
from carelake.functions.text import normalize_code
from carelake.operators.ordering import next_in_order


def return_visits(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per non-null facility: encounters, those followed by another encounter of
    the same patient (any facility) later and at most ``days`` days later, and
    their share.

    The next later visit of each (patient, time) is found with a balanced
    ordered lookup, so the shared placeholder patient, with a tenth of all
    visits, does not end up in one task.
    """
    nxt = next_in_order(encounters, "patient_id", "event_time", "_next_time")
    horizon = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    flagged = nxt.select(
        "patient_id",
        "event_time",
        F.coalesce(F.col("_next_time") <= F.col("event_time") + horizon, F.lit(False)).alias("_returns"),
    )
    joined = encounters.filter(F.col("facility").isNotNull()).join(flagged, ["patient_id", "event_time"])
    return joined.groupBy("facility").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_if("_returns").alias("returns")
    ).withColumn("return_rate", F.col("returns") / F.col("encounters"))


def admission_coverage(messages: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per facility and UTC day: admission messages, and those without an encounter
    of the same patient and facility at most 24 hours away.

    An encounter of the message's own day is always near enough.  Of the days
    around it only the last time of the day before and the first of the day after
    matter, so encounters are reduced to one row per patient, facility and day, and
    a patient with very many visits never meets as many messages row by row.
    """
    sent = (
        messages.filter(normalize_code("message_type") == "ADT")
        .select("message_id", "patient_id", normalize_code("facility").alias("facility"), parse_message_time("event_time").alias("sent"))
        .filter(F.col("sent").isNotNull())
        .distinct()
        .withColumn("message_date", F.to_date("sent"))
    )
    days = encounters.groupBy("patient_id", "facility", "event_date").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    near = days.select("*", F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)])).alias("shift"))
    near = near.groupBy("patient_id", "facility", F.date_add("event_date", F.col("shift")).alias("message_date")).agg(
        F.max(F.when(F.col("shift") == 1, F.col("last"))).alias("last_before"),
        F.max(F.col("shift") == 0).alias("same_day"),
        F.min(F.when(F.col("shift") == -1, F.col("first"))).alias("first_after"),
    )
    day = F.expr("INTERVAL 24 HOURS")
    covered = F.col("same_day") | (F.col("last_before") >= F.col("sent") - day) | (F.col("first_after") <= F.col("sent") + day)
    return (
        sent.join(near, ["patient_id", "facility", "message_date"], "left")
        .groupBy("facility", "message_date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.coalesce(covered, F.lit(False))).alias("uncovered"))
    )

"""Service outages and the encounters that fell into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACILITY_SERVICE = r"^HOSP[0-9]{3}\z"


def outages(uptime: DataFrame) -> DataFrame:
    """``service``, ``outage_start``, ``outage_end`` and ``lost_minutes``: windows with
    downtime, joined where those of one service overlap or touch.

    Copies of a window count once; a null uptime counts as none.  The log holds a row
    per service and window, so a service's rows grow with time and not with visits.
    """
    up = F.coalesce("uptime_minutes", F.lit(0.0))
    down = uptime.dropDuplicates(["service", "window_start"]).filter((F.col("window_minutes") > 0) & (up < F.col("window_minutes")))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("window_minutes").cast("long") * 60_000_000)
    down = down.select("service", F.col("window_start").alias("start"), end.alias("end"), (F.col("window_minutes") - up).alias("lost"))
    order = Window.partitionBy("service").orderBy("start")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = down.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("outage", F.sum("apart").over(order))
    return numbered.groupBy("service", "outage").agg(
        F.min("start").alias("outage_start"), F.max("end").alias("outage_end"), F.sum("lost").cast("double").alias("lost_minutes")
    ).drop("outage")


def outage_impact(uptime: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each outage with the encounters it hit and their distinct patients.

    A facility's own service hits the visits to it, a platform service those to all
    facilities.  Outages are cut into clock hours, so the overlap is an equality of
    hours with a check within the hour, never a join over a bare range of times.
    """
    found = outages(uptime).checkpoint(eager=True)  # read twice
    last = F.timestamp_micros(F.unix_micros("outage_end") - 1)
    hours = F.sequence(F.date_trunc("hour", "outage_start"), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))
    cut = found.select("service", "outage_start", "outage_end", F.explode(hours).alias("hour"))
    visits = encounters.select("patient_id", "event_time", "facility", F.date_trunc("hour", "event_time").alias("hour"))
    during = (F.col("event_time") >= F.col("outage_start")) & (F.col("event_time") < F.col("outage_end"))
    there = ~F.col("service").rlike(FACILITY_SERVICE) | (F.col("service") == F.col("facility"))
    hit = visits.join(cut, "hour").filter(during & there).groupBy("service", "outage_start").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("encounters", "patients")]
    return found.join(hit, ["service", "outage_start"], "left").select("service", "outage_start", "outage_end", "lost_minutes", *counts)

"""Encounter rollups and provider views over the clean encounters.

Each rollup is one ``groupBy`` with partial (map-side) aggregation, so a hot
facility or patient is reduced on every executor before the shuffle.  The
provider dimension is small and fixed in size; Spark broadcasts it from its
file statistics, and falls back to a shuffle join if it ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.text import normalize_code, title_case
from carelake.operators.ordering import number_rows
from carelake.sources.schemas import SILVER_ENCOUNTER_COLUMNS

ROLLUP_KEYS = ("event_date", "facility", "encounter_type")


def encounter_daily(encounters: DataFrame) -> DataFrame:
    """Encounters and exact distinct patients per (date, facility, type); every
    status counts and null codes form their own groups."""
    return encounters.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )


def encounter_daily_sorted(rollup: DataFrame) -> DataFrame:
    """The rollup numbered from 1 in (date, facility, type) order, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in ROLLUP_KEYS]
    numbered = number_rows(rollup, order, "position")
    return numbered.select(
        "position", *ROLLUP_KEYS, "encounters", "unique_patients"
    )


def facility_rolling_7day(encounters: DataFrame) -> DataFrame:
    """Per facility and day: that day's encounters and those of the trailing
    seven days (the day and the six before it).

    The window runs over the daily counts, so each facility's partition holds at
    most one row per calendar day, however many encounters a day has.
    """
    daily = (
        encounters.filter(F.col("facility").isNotNull())
        .groupBy("facility", "event_date")
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    w = Window.partitionBy("facility").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return daily.select(
        "facility", "event_date", "encounters", F.sum("encounters").over(w).alias("rolling_7day")
    )


def approx_unique_patients(encounters: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact encounter count and a HyperLogLog estimate of distinct patients per
    (date, facility).

    The DataSketches HLL sketch keeps an exact list of hashed values while a
    group is small and switches to 2^lg_config_k registers when it grows, so
    small groups are counted exactly and large ones within about 1.6% (k = 12)
    in fixed memory.  Sketches merge, so daily sketches can be rolled up later.
    """
    return encounters.groupBy("event_date", "facility").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k)).alias("approx_patients"),
    )


def with_provider(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Clean encounters with provider name and specialty as given (null when the
    provider is missing or unknown)."""
    dim = providers.select("provider_id", "provider_name", "specialty")
    return encounters.join(dim, "provider_id", "left").select(
        *SILVER_ENCOUNTER_COLUMNS, "provider_name", "specialty"
    )


def specialty_volume(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters, distinct patients and distinct providers per (facility,
    normalised specialty)."""
    dim = providers.select("provider_id", normalize_code("specialty").alias("specialty"))
    return (
        encounters.join(dim, "provider_id", "left")
        .groupBy("facility", "specialty")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_distinct("provider_id").alias("providers"),
        )
    )


def provider_workload(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per provider: encounters, distinct patients and facilities, first
    and last encounter time; providers without encounters get zeros."""
    per_provider = encounters.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("facility").alias("facilities"),
        F.min("event_time").alias("first_encounter"),
        F.max("event_time").alias("last_encounter"),
    )
    return (
        providers.select("provider_id", "provider_name", "specialty")
        .join(per_provider, "provider_id", "left")
        .na.fill(0, ["encounters", "patients", "facilities"])
        .select(
            "provider_id", "provider_name", "specialty", "encounters", "patients",
            "facilities", "first_encounter", "last_encounter",
        )
    )


def missing_provider(encounters: DataFrame) -> DataFrame:
    """Clean encounters with a null provider id (an unknown id is not listed)."""
    return encounters.filter(F.col("provider_id").isNull()).select(*SILVER_ENCOUNTER_COLUMNS)


def last_encounter(encounters: DataFrame) -> DataFrame:
    """Each patient's encounter count and most recent encounter (ties: greatest
    encounter id), found with one partial aggregate per patient."""
    latest = F.max(F.struct("event_time", "encounter_id", "facility", "encounter_type"))
    return encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"), latest.alias("_last")
    ).select(
        "patient_id",
        "encounters",
        F.col("_last.event_time").alias("last_encounter"),
        F.col("_last.encounter_id").alias("last_encounter_id"),
        F.col("_last.facility").alias("last_facility"),
        F.col("_last.encounter_type").alias("last_type"),
    )


def daily_patient_sketches(encounters: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (facility, date): exact encounters and a mergeable HLL sketch of the
    distinct patients.  The table is tiny (one row per facility and day) and any
    longer period's distinct count is a union of its days' sketches."""
    return encounters.groupBy("facility", "event_date").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.hll_sketch_agg("patient_id", lg_config_k).alias("patient_sketch"),
    )


def weekly_unique_patients(sketches: DataFrame) -> DataFrame:
    """Per facility and week (starting Monday): encounters and the estimated
    distinct patients of the week, merged from the daily sketches."""
    return sketches.groupBy("facility", F.date_trunc("week", "event_date").cast("date").alias("week_start")).agg(
        F.sum("encounters").cast("long").alias("encounters"),
        F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias("approx_patients"),
    )


def volume_anomalies(encounters: DataFrame, window: int = 28, deviations: int = 3) -> DataFrame:
    """Days on which a facility's volume is far from its mean over the ``window``
    days before: more than ``deviations`` population standard deviations.

    A facility's days run without gaps from its first to the latest day of any
    facility, so one that falls silent shows.  The test is done on exact sums.
    Windows run over daily volumes, one row per facility and day.
    """
    daily = encounters.filter(F.col("facility").isNotNull()).groupBy("facility", "event_date").agg(F.count(F.lit(1)).alias("encounters"))
    daily = daily.checkpoint(eager=True)  # read three times below
    latest = daily.agg(F.max("event_date")).first()[0]
    calendar = daily.groupBy("facility").agg(F.min("event_date").alias("first")).select(
        "facility", F.explode(F.sequence("first", F.lit(latest).cast("date"))).alias("event_date")
    )
    volumes = calendar.join(daily, ["facility", "event_date"], "left").na.fill(0, ["encounters"])
    before = Window.partitionBy("facility").orderBy("event_date").rowsBetween(-window, -1)
    volume = F.col("encounters").cast("decimal(18,0)")
    counted = volumes.select(
        "*",
        F.count(F.lit(1)).over(before).alias("_days"),
        F.sum("encounters").over(before).alias("_sum"),
        F.sum(volume * volume).over(before).alias("_squares"),
    ).filter(F.col("_days") == window)
    total = F.col("_sum").cast("decimal(18,0)")
    off = (F.col("encounters") * window - F.col("_sum")).cast("decimal(18,0)")
    far = off * off > (F.col("_squares") * window - total * total) * deviations**2
    return counted.select(
        "facility", "event_date", "encounters", (F.col("_sum") / window).alias("expected"), F.when(far, "ALERT").otherwise("OK").alias("status")
    )


ACTIVITY_KEYS = {"facility": "by_facility", "encounter_type": "by_type", "month": "by_month"}


def activity_report(encounters: DataFrame) -> DataFrame:
    """Encounters and distinct patients for every grouping by facility, encounter type
    and month, from all three down to the grand total.

    ``by_facility``, ``by_type`` and ``by_month`` tell a null value from a subtotal.
    Visits are first reduced to one row per patient and finest group, since each row
    that enters the grouping sets is copied once per set.
    """
    visits = encounters.select(
        normalize_code("facility").alias("facility"),
        title_case("encounter_type").alias("encounter_type"),
        F.trunc("event_date", "month").alias("month"),
        "patient_id",
    )
    reduced = visits.groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("n"))
    report = reduced.cube(*ACTIVITY_KEYS).agg(
        *[(F.grouping(key) == 0).alias(flag) for key, flag in ACTIVITY_KEYS.items()],
        F.sum("n").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
    )
    return report.filter("encounters > 0")

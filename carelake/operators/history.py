"""Version history of encounters: every state a row went through, and when.

A change feed is replayed per encounter in commit order.  Changes are spread over
tasks by (encounter, commit) ranges, so an encounter with very many changes is
read by several tasks.  Each task replays its own stretch; what it needs from the
stretches before and after it is one row per stretch, and only encounters that
cross a border have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_event_time
from carelake.operators.changes import KEY, PAYLOAD, commit_order, is_valid_op
from carelake.session import workspace
from carelake.sources.schemas import SILVER_ENCOUNTER_COLUMNS

HISTORY_COLUMNS = SILVER_ENCOUNTER_COLUMNS + ("valid_from_seq", "valid_to_seq")

_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_AFTER = (1, Window.unboundedFollowing)


def _settings(rows: DataFrame, sets_all: Column, exists: Column) -> DataFrame:
    """What each row sets: ``_set_<column>`` holds the new value, and is null where
    the row leaves the column alone; ``_exists`` likewise for the encounter itself."""
    typed = {c: parse_event_time(c) if c == "event_time" and dict(rows.dtypes)[c] == "string" else F.col(c) for c in PAYLOAD}
    return rows.select(
        KEY,
        "seq",
        "_order",
        F.when(sets_all, F.struct(exists.alias("v"))).alias("_exists"),
        *[F.when(sets_all | F.col(c).isNotNull(), F.struct(typed[c].alias("v"))).alias(f"_set_{c}") for c in PAYLOAD],
    )


def _crossing(stretches: DataFrame) -> DataFrame:
    """Stretches of encounters that lie in several tasks: at most two for each task."""
    parts = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    return stretches.withColumn("_parts", parts).filter("_parts > 1").drop("_parts")


def encounter_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per encounter and unbroken run of equal states.

    ``base`` holds the clean encounters, one row per id, and ``changes`` the feed,
    replayed by the rules of ``apply_changes_ordered``.  A state counts after all
    changes of its ``seq``.  ``valid_from_seq`` is null for the values of ``base``,
    ``valid_to_seq`` for those that still hold.
    """
    workspace(base.sparkSession)
    valid = changes.filter(is_valid_op())
    for c in PAYLOAD:
        if c not in valid.columns:
            valid = valid.withColumn(c, F.lit(None).cast("string"))
    base = base.select(KEY, *PAYLOAD).checkpoint(eager=True)  # read twice below
    changed_keys = valid.select(KEY).distinct()
    no_seq = F.lit(None).cast("long")
    unchanged = base.join(changed_keys, KEY, "left_anti").select("*", no_seq.alias("valid_from_seq"), no_seq.alias("valid_to_seq"))

    ordered = valid.withColumn("_order", commit_order())
    first = base.join(changed_keys, KEY, "left_semi").select("*", no_seq.alias("seq"), F.lit(None).cast(ordered.schema["_order"].dataType).alias("_order"))
    steps = _settings(first, F.lit(True), F.lit(True)).unionByName(
        _settings(ordered, F.col("op").isin("I", "D"), F.col("op") == "I")
    )
    steps = steps.repartitionByRange(KEY, "seq").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    settings = ["_exists", *[f"_set_{c}" for c in PAYLOAD]]
    in_part = Window.partitionBy("_part", KEY).orderBy(F.col("_order").asc_nulls_first())
    replayed = steps.select(
        "_part", KEY, "seq",
        F.lead(F.struct("seq")).over(in_part).alias("_next"),
        *[F.last(c, ignorenulls=True).over(in_part.rowsBetween(*_SO_FAR)).alias(c) for c in settings],
    )
    # Only the state after the last change of a commit shows.
    replayed = replayed.filter(~F.col("_next").eqNullSafe(F.struct("seq")))

    parts_before = Window.partitionBy(KEY).orderBy("_part").rowsBetween(*_BEFORE)
    carried = _crossing(replayed.filter(F.col("_next").isNull())).select(
        "_part", KEY, *[F.last(c, ignorenulls=True).over(parts_before).alias(f"_carried{c}") for c in settings]
    )

    def state(sources: dict[str, Column]) -> Column:
        values = F.struct(*[sources[f"_set_{c}"]["v"].alias(c) for c in PAYLOAD])
        return F.when(F.coalesce(sources["_exists"]["v"], F.lit(False)), values)

    states = replayed.join(carried, ["_part", KEY], "left").select(
        "_part", KEY, "seq",
        state({c: F.coalesce(F.col(c), F.col(f"_carried{c}")) for c in settings}).alias("_state"),
        state({c: F.col(f"_carried{c}") for c in settings}).alias("_carried"),
    )
    by_seq = Window.partitionBy("_part", KEY).orderBy(F.col("seq").asc_nulls_first())
    previous = F.when(F.row_number().over(by_seq) == 1, F.col("_carried")).otherwise(F.lag("_state").over(by_seq))
    starts = states.withColumn("_previous", previous).filter(~F.col("_state").eqNullSafe(F.col("_previous")))
    starts = starts.select("_part", KEY, "seq", "_state", F.lead("seq").over(by_seq).alias("_end"))

    parts_after = Window.partitionBy(KEY).orderBy("_part").rowsBetween(*_AFTER)
    later = _crossing(starts.groupBy("_part", KEY).agg(F.min("seq").alias("_first")))
    later = later.select("_part", KEY, F.min("_first").over(parts_after).alias("_later"))
    versions = starts.join(later, ["_part", KEY], "left").filter(F.col("_state").isNotNull())
    versions = versions.select(
        KEY, "_state.*", F.col("seq").alias("valid_from_seq"), F.coalesce("_end", "_later").alias("valid_to_seq")
    )
    return unchanged.unionByName(versions).withColumn("event_date", F.to_date("event_time")).select(*HISTORY_COLUMNS)

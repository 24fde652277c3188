"""Applying a change feed (op = I, U, D) to the clean encounters.

Both apply operators reduce the feed to one row per key with a single partial
aggregate, then meet the base table in one left join.  No change row is ever
gathered per key, so a key that receives a fifth of all changes costs one
aggregate buffer, not one task.  The join is left to Spark: a small feed is
broadcast from its runtime size, a large one is shuffle-joined.

* ``apply_changes``      - phased apply that ignores feed order
* ``apply_changes_ordered`` - replay in commit order (``seq``), latest wins
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_event_time
from carelake.operators.cleaning import keep_survivor
from carelake.sources.schemas import ENCOUNTER_COLUMNS, SILVER_ENCOUNTER_COLUMNS

VALID_OPS = ("I", "U", "D")
KEY = "encounter_id"
PAYLOAD = tuple(c for c in ENCOUNTER_COLUMNS if c != KEY)
STATUS_TARGETS = ("AMENDED", "CANCELLED")


def is_valid_op() -> Column:
    return F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False))


def has_insert_columns(changes: DataFrame) -> bool:
    """Whether the feed schema carries every encounter column (decided without a job)."""
    return set(ENCOUNTER_COLUMNS).issubset(changes.columns)


def _typed_inserts(rows: DataFrame) -> DataFrame:
    return rows.select(
        KEY,
        "patient_id",
        parse_event_time("event_time").alias("event_time"),
        "facility",
        "encounter_type",
        "provider_id",
        "status",
    ).withColumn("event_date", F.to_date("event_time"))


def apply_changes(base: DataFrame, changes: DataFrame, updatable: tuple[str, ...] = ("status",)) -> DataFrame:
    """Phased apply: updates, then deletes, then inserts, ignoring feed order.

    * U: a base key takes the greatest non-null value of each updatable column
      among its U rows; unknown keys and null values change nothing.
    * D: base rows whose key has a D row are removed.
    * I: rows are added with the time parsed (unparsable stays, as null) and no
      other cleaning; an insert replaces its key's base row, survives a delete
      and receives no update; several inserts keep the cleaning survivor.  A feed
      without the insert columns cannot build rows: its inserts change nothing.
    """
    valid = changes.filter(is_valid_op())
    builds_rows = has_insert_columns(changes)
    updatable = tuple(c for c in updatable if c in changes.columns)
    aggs = [F.max(F.when(F.col("op") == "U", F.col(c))).alias(f"_new_{c}") for c in updatable]
    aggs += [
        F.max(F.col("op") == "D").alias("_deleted"),
        F.max((F.col("op") == "I") & F.lit(builds_rows)).alias("_inserted"),
    ]
    per_key = valid.groupBy(KEY).agg(*aggs)
    kept = base.join(per_key, KEY, "left").filter(
        ~F.coalesce("_deleted", F.lit(False)) & ~F.coalesce("_inserted", F.lit(False))
    )
    kept = kept.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in updatable else F.col(c)
            for c in SILVER_ENCOUNTER_COLUMNS
        ]
    )
    if not builds_rows:
        return kept
    inserts = keep_survivor(_typed_inserts(valid.filter(F.col("op") == "I")))
    return kept.unionByName(inserts.select(*SILVER_ENCOUNTER_COLUMNS))


def _op_rank() -> Column:
    return F.when(F.col("op") == "I", 0).when(F.col("op") == "U", 1).otherwise(2)


def commit_order() -> Column:
    """Sort value of a change: ``seq``, then I before U before D, then the other columns."""
    return F.struct(F.col("seq"), _op_rank().alias("rank"), *[F.col(c) for c in PAYLOAD])


def apply_changes_ordered(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes as if replayed per key in ascending ``seq``.

    Ties on ``seq`` order I before U before D, then the other columns ascending
    with nulls first.  I replaces (or creates) the row with its own columns, D
    removes it, and U sets its non-null columns on a row that exists.  The
    result equals that replay: the last I or D of a key is its anchor (the base
    row when there is none), and each column then takes its last non-null U
    value if that U comes after the anchor.  Replaying a delivered row twice
    adds nothing, so re-applying a batch leaves the result unchanged.
    """
    valid = changes.filter(is_valid_op())
    for c in PAYLOAD:
        if c not in valid.columns:
            valid = valid.withColumn(c, F.lit(None).cast("string"))
    order = commit_order()
    anchor = F.max(
        F.when(F.col("op").isin("I", "D"), F.struct(order.alias("o"), F.col("op"), *[F.col(c) for c in PAYLOAD]))
    ).alias("_anchor")
    last_update = [
        F.max(F.when((F.col("op") == "U") & F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v")))).alias(f"_u_{c}")
        for c in PAYLOAD
    ]
    per_key = valid.groupBy(KEY).agg(anchor, *last_update)

    def applies(c: str) -> Column:
        u = F.col(f"_u_{c}")
        return u.isNotNull() & (F.col("_anchor").isNull() | (u["o"] > F.col("_anchor.o")))

    def updated(c: str, current: Column, typed_update: Column) -> Column:
        return F.when(applies(c), typed_update).otherwise(current)

    def typed(c: str, raw: Column) -> Column:
        return parse_event_time(raw) if c == "event_time" else raw

    inserted = per_key.filter(F.col("_anchor.op") == "I").select(
        KEY,
        *[
            updated(c, typed(c, F.col(f"_anchor.{c}")), typed(c, F.col(f"_u_{c}.v"))).alias(c)
            for c in PAYLOAD
        ],
    )
    carried = base.join(per_key, KEY, "left").filter(F.col("_anchor").isNull()).select(
        KEY,
        *[updated(c, F.col(c), typed(c, F.col(f"_u_{c}.v"))).alias(c) for c in PAYLOAD],
    )
    merged = carried.unionByName(inserted)
    return merged.withColumn("event_date", F.to_date("event_time")).select(*SILVER_ENCOUNTER_COLUMNS)


def op_counts(changes: DataFrame) -> DataFrame:
    """Per distinct op value as given (null included): changes, distinct keys, validity."""
    return changes.groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(KEY).alias("keys")
    ).withColumn("valid", is_valid_op())


def op_presence(changes: DataFrame) -> DataFrame:
    """One row: whether the batch holds I, U and D rows, and whether its schema
    carries the insert columns.  Reads only the ``op`` column."""
    probe = changes.select("op").agg(
        *[F.coalesce(F.max(F.col("op") == v), F.lit(False)).alias(n)
          for v, n in (("I", "has_inserts"), ("U", "has_updates"), ("D", "has_deletes"))]
    )
    return probe.withColumn("insert_columns", F.lit(has_insert_columns(changes)))


def ignored_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows the merge ignores, with the first applicable reason:
    ``invalid_op``, ``unknown_key`` (U or D on a key in neither the base nor any
    insert) or ``null_status`` (U without a status).

    Known keys are resolved for the feed's distinct keys only (a semi-join with
    the base), so the per-row lookup joins a table no larger than the feed.
    """
    feed_keys = changes.select(KEY).distinct()
    in_base = feed_keys.join(base.select(KEY), KEY, "left_semi")
    inserted = changes.filter(F.col("op") == "I").select(KEY)
    known = in_base.unionByName(inserted).distinct().withColumn("_known", F.lit(True))
    flagged = changes.join(known, KEY, "left")
    reason = (
        F.when(~is_valid_op(), "invalid_op")
        .when(F.col("op").isin("U", "D") & F.col("_known").isNull(), "unknown_key")
        .when((F.col("op") == "U") & F.col("status").isNull(), "null_status")
    )
    return flagged.select("op", KEY, "status", "seq", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def amended_or_cancelled(merged: DataFrame) -> DataFrame:
    """Rows whose status is exactly AMENDED or CANCELLED."""
    return merged.filter(F.col("status").isin(*STATUS_TARGETS)).select(*SILVER_ENCOUNTER_COLUMNS)

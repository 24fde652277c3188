"""Cleaning of the raw feeds into the typed, deduplicated cleaned layer.

``clean_encounters`` is the central rule set: parse the time, normalise codes,
drop rows without a usable time or patient, derive the event date and keep one
deterministic survivor per ``encounter_id``.  The survivor is chosen with a
ranked window; Spark plans it as a partial per-key limit before the shuffle, so
exact copies collapse on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parsing import is_plain_decimal, money, parse_amount, parse_event_time
from carelake.functions.text import normalize_code, strip_spaces, title_case
from carelake.sources.schemas import ENCOUNTER_COLUMNS, SILVER_ENCOUNTER_COLUMNS

# Canonical spellings of the lab tests, matched ignoring case after stripping.
LAB_TEST_NAMES = ("CBC", "Lipid Panel", "HbA1c", "Metabolic Panel", "Troponin")

# Claim statuses that a claim may carry after normalising.
CLAIM_STATUSES = ("PAID", "DENIED", "PENDING")


def survivor_order() -> list[Column]:
    """Order in which rows of one encounter_id compete: latest time first, then the
    smallest normalised values, nulls last.  The first row survives."""
    return [F.col("event_time").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("patient_id", "facility", "encounter_type", "provider_id", "status")
    ]


def keep_survivor(df: DataFrame, key: str = "encounter_id", order: list[Column] | None = None) -> DataFrame:
    """One row per ``key``: the first by ``order`` (default: the survivor rule)."""
    w = Window.partitionBy(key).orderBy(*(order or survivor_order()))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def normalize_encounters(df: DataFrame) -> DataFrame:
    """Typed and normalised encounter columns, row for row, before any filtering.

    Ids stay as given.  A time that is already a timestamp passes through, so
    normalising the cleaned table again changes nothing.
    """
    exprs = _normalized_exprs()
    if isinstance(df.schema["event_time"].dataType, T.TimestampType):
        exprs[2] = F.col("event_time")
    return df.select(*[e.alias(c) for c, e in zip(ENCOUNTER_COLUMNS, exprs)])


def has_patient() -> Column:
    """A patient id is present when it is not null and not the empty string
    (a lone space passes)."""
    return F.col("patient_id").isNotNull() & (F.col("patient_id") != "")


def clean_encounters(df: DataFrame) -> DataFrame:
    """Type, normalise, validate and deduplicate raw encounters.

    Output columns: the seven encounter columns plus ``event_date``, one row per
    ``encounter_id``.  Filtering happens before deduplication, so an invalid row
    never displaces a valid one.
    """
    valid = normalize_encounters(df).filter(F.col("event_time").isNotNull() & has_patient())
    dated = valid.withColumn("event_date", F.to_date("event_time"))
    return keep_survivor(dated).select(*SILVER_ENCOUNTER_COLUMNS)


def gate_encounters(df: DataFrame) -> DataFrame:
    """Every raw encounter row with a rejection ``reason`` (null when accepted).

    Reasons, first that applies: ``bad_time`` (time does not parse),
    ``missing_patient`` (null or empty id), ``duplicate`` (a valid row that is
    not its key's survivor).  Exactly one row per key with a valid row is
    accepted, and it is the row ``clean_encounters`` keeps; among rows that
    are equal after normalising, the smallest raw values win.

    Raw rows get a row tag once (checkpointed, so recomputation sees the same
    tags).  Survivors come from the partially limited per-key ranking, so even
    a key with millions of copies is reduced on every executor before the
    shuffle, and acceptance is joined back on the unique tag.
    """
    raw = df.select(*ENCOUNTER_COLUMNS).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    norm = raw.select(
        "_row",
        *[F.col(c).alias(f"raw_{c}") for c in ENCOUNTER_COLUMNS],
        *[e.alias(c) for c, e in zip(ENCOUNTER_COLUMNS, _normalized_exprs())],
    )
    bad_time = F.col("event_time").isNull()
    missing = ~has_patient()
    # Rows equal after normalising differ only in raw text; the raw values,
    # ascending, decide among them, and the row tag among exact copies.
    raw_order = [F.col(f"raw_{c}").asc_nulls_last() for c in ("event_time", "facility", "encounter_type", "status")]
    survivors = keep_survivor(norm.filter(~bad_time & ~missing), order=survivor_order() + raw_order + [F.col("_row").asc()])
    accepted = survivors.select("_row", F.lit(True).alias("_accepted"))
    flagged = norm.join(accepted, "_row", "left")
    reason = (
        F.when(bad_time, "bad_time")
        .when(missing, "missing_patient")
        .when(F.col("_accepted").isNull(), "duplicate")
    )
    return flagged.select(*[F.col(f"raw_{c}").alias(c) for c in ENCOUNTER_COLUMNS], reason.alias("reason"))


def _normalized_exprs() -> list[Column]:
    return [
        F.col("encounter_id"),
        F.col("patient_id"),
        parse_event_time("event_time"),
        normalize_code("facility"),
        title_case("encounter_type"),
        F.col("provider_id"),
        normalize_code("status"),
    ]


def typed_claims(claims: DataFrame) -> DataFrame:
    """Claims for the cleaned layer: exact copies collapsed, amount typed, status
    normalised.  Resubmissions with another status are kept."""
    return claims.select("claim_id", "patient_id", "claim_amount", "claim_status").distinct().select(
        "claim_id",
        "patient_id",
        money(parse_amount("claim_amount")).alias("claim_amount"),
        is_plain_decimal("claim_amount").alias("amount_valid"),
        normalize_code("claim_status").alias("claim_status"),
    )


def canonical_lab_test(c: Column | str) -> Column:
    """Stripped test name, replaced by its canonical spelling when it matches one
    ignoring case."""
    stripped = strip_spaces(c)
    expr = None
    for name in LAB_TEST_NAMES:
        cond = F.lower(stripped) == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(stripped)


def typed_labs(labs: DataFrame) -> DataFrame:
    """Lab results for the cleaned layer: exact copies collapsed, test names in
    their canonical spelling, numeric results typed next to the raw text."""
    return labs.select("lab_id", "patient_id", "test_name", "result_value").distinct().select(
        "lab_id",
        "patient_id",
        canonical_lab_test("test_name").alias("test_name"),
        parse_amount("result_value").cast("double").alias("result_value"),
        F.col("result_value").alias("result_text"),
    )


def quarantine_claims(claims: DataFrame, demographics: DataFrame) -> DataFrame:
    """Claims that fail a rule, with the first failing ``reason``.

    Reasons: ``missing_patient`` (null or blank id), ``unknown_patient`` (no
    registry entry with that exact id), ``bad_amount`` (not a plain decimal),
    ``bad_status`` (not PAID, DENIED or PENDING after normalising).

    Registration is resolved for the distinct claim patient ids first, so the
    row-level lookup joins a table no larger than the claims' distinct ids.
    """
    claim_ids = claims.select("patient_id").distinct()
    registered = claim_ids.join(demographics.select("patient_id"), "patient_id", "left_semi")
    joined = claims.join(registered.withColumn("_registered", F.lit(True)), "patient_id", "left")
    status = normalize_code("claim_status")
    reason = (
        F.when(F.col("patient_id").isNull() | (strip_spaces("patient_id") == ""), "missing_patient")
        .when(F.col("_registered").isNull(), "unknown_patient")
        .when(~is_plain_decimal("claim_amount"), "bad_amount")
        .when(status.isNull() | ~status.isin(*CLAIM_STATUSES), "bad_status")
    )
    return (
        joined.select("claim_id", "patient_id", "claim_amount", "claim_status", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

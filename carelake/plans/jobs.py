"""Runnable jobs over a folder of feed tables.

Each job takes a session and ``root``, the folder holding the feed tables as
``<name>.parquet`` (demographics, providers, encounters, claims, billing, labs,
encounter_changes, hl7_messages, uptime_log, care_outcomes, claim_encounters), and returns a
DataFrame.  Jobs that publish tables write them under a fresh run folder in the
session's workspace and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import changes as ch
from carelake.operators import claims as claim_ops
from carelake.operators import cleaning, governance, profiles, quality, rollups, scoring
from carelake.operators.history import encounter_versions
from carelake.operators.identity import identity_clusters
from carelake.operators.model import train_and_score
from carelake.operators.outages import outage_impact as impact_of_outages
from carelake.operators.results import newest_results
from carelake.operators.visits import admission_coverage, return_visits
from carelake.plans.layers import read_encounters, store_encounters, store_rollup
from carelake.plans.maintenance import compact
from carelake.plans.merge import apply_batch, merge_partitions, merge_stored
from carelake.plans.publish import publish_table, read_published
from carelake.plans.refresh import read_patient_view, refresh_patient_view, store_patient_view
from carelake.session import run_folder, use_utc, workspace
from carelake.sources.feeds import read_table
from carelake.sources.schemas import CHANGE_FEED_SCHEMA, MESSAGE_SCHEMA, SILVER_ENCOUNTER_COLUMNS

LINEAGE_SOURCE = "silver/encounters"

# Tables read with a declared schema rather than the one stored in the files.
DECLARED = {"encounter_changes": CHANGE_FEED_SCHEMA, "hl7_messages": MESSAGE_SCHEMA}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    workspace(spark)
    return read_table(spark, root, name, DECLARED.get(name))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean encounters: typed, normalised, validated, one survivor per encounter id."""
    return cleaning.clean_encounters(_table(spark, root, "encounters"))


def merged(spark: SparkSession, root: str) -> DataFrame:
    """Clean encounters with the change feed applied (phased, order ignored)."""
    return ch.apply_changes(clean(spark, root), _table(spark, root, "encounter_changes"))


def view(spark: SparkSession, root: str) -> DataFrame:
    """The patient view over the merged encounters and the raw claims and labs."""
    return profiles.patient_view(
        _table(spark, root, "demographics"), merged(spark, root), _table(spark, root, "claims"), _table(spark, root, "labs")
    )


def scored(spark: SparkSession, root: str) -> DataFrame:
    """The patient view with risk score, tier and alert text."""
    return scoring.score_patients(view(spark, root))


# ------------------------------------------------------------------ cleaned layer


def silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Clean encounters stored partitioned by event date, read back."""
    target = f"{run_folder(spark, 'silver_encounters')}/silver/encounters"
    store_encounters(clean(spark, root), target)
    return read_encounters(spark, target)


def silver_claims_typed(spark: SparkSession, root: str) -> DataFrame:
    """Claims with exact copies collapsed, amounts typed and statuses normalised, stored and read back."""
    target = f"{run_folder(spark, 'silver_claims_typed')}/silver/claims_typed"
    publish_table(cleaning.typed_claims(_table(spark, root, "claims")), target)
    return read_published(spark, target)


def silver_labs_typed(spark: SparkSession, root: str) -> DataFrame:
    """Lab results with exact copies collapsed, canonical test names and typed results, stored and read back."""
    target = f"{run_folder(spark, 'silver_labs_typed')}/silver/labs_typed"
    publish_table(cleaning.typed_labs(_table(spark, root, "labs")), target)
    return read_published(spark, target)


def dq_gate_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Raw encounters split into accepted and quarantined tables, read back together."""
    out = run_folder(spark, "dq_gate_encounters")
    gated = cleaning.gate_encounters(_table(spark, root, "encounters")).checkpoint(eager=True)
    publish_table(gated.filter(F.col("reason").isNull()), f"{out}/accepted")
    publish_table(gated.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return read_published(spark, f"{out}/accepted").unionByName(read_published(spark, f"{out}/quarantine"))


def claims_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Claims failing a rule (patient, amount, status) with the first reason, stored and read back."""
    target = f"{run_folder(spark, 'claims_quarantine')}/quarantine/claims"
    publish_table(cleaning.quarantine_claims(_table(spark, root, "claims"), _table(spark, root, "demographics")), target)
    return read_published(spark, target)


# ------------------------------------------------------------------ rollups


def gold_encounter_daily(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and distinct patients per date, facility and type, stored partitioned by date."""
    target = f"{run_folder(spark, 'gold_encounter_daily')}/gold/encounter_daily"
    store_rollup(rollups.encounter_daily(clean(spark, root)), target)
    return read_published(spark, target).select(*rollups.ROLLUP_KEYS, "encounters", "unique_patients")


def gold_encounter_daily_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup over the merged encounters, stored partitioned by date."""
    target = f"{run_folder(spark, 'gold_encounter_daily_after_changes')}/gold/encounter_daily"
    store_rollup(rollups.encounter_daily(merged(spark, root)), target)
    return read_published(spark, target).select(*rollups.ROLLUP_KEYS, "encounters", "unique_patients")


def daily_rollup_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup numbered in date, facility and type order (nulls first)."""
    return rollups.encounter_daily_sorted(rollups.encounter_daily(clean(spark, root)))


def facility_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and day: encounters that day and over the trailing seven days."""
    return rollups.facility_rolling_7day(clean(spark, root))


def approx_unique_patients_per_facility_day(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and a sketch estimate of distinct patients per date and facility."""
    return rollups.approx_unique_patients(clean(spark, root))


def encounter_provider_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean encounters with provider name and specialty attached."""
    return rollups.with_provider(clean(spark, root), _table(spark, root, "providers"))


def provider_specialty_volume(spark: SparkSession, root: str) -> DataFrame:
    """Encounters, patients and providers per facility and normalised specialty."""
    return rollups.specialty_volume(clean(spark, root), _table(spark, root, "providers"))


def provider_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: encounters, patients, facilities and first and last encounter."""
    return rollups.provider_workload(clean(spark, root), _table(spark, root, "providers"))


def encounters_missing_provider(spark: SparkSession, root: str) -> DataFrame:
    """Clean encounters without a provider, for the data steward."""
    return rollups.missing_provider(clean(spark, root))


def last_encounter_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's encounter count and most recent encounter."""
    return rollups.last_encounter(clean(spark, root))


def return_visits_30d(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per facility, the share of encounters followed by a return of the patient within ``days`` days."""
    visits = clean(spark, root).select("patient_id", "event_time", "facility").checkpoint(eager=True)  # read twice
    return return_visits(visits, days)


def facility_volume_anomalies(spark: SparkSession, root: str, window: int = 28, deviations: int = 3) -> DataFrame:
    """Days on which a facility's encounter volume is far from the ``window`` days before."""
    return rollups.volume_anomalies(clean(spark, root), window, deviations)


def adt_encounter_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and day, admission messages for which no encounter arrived."""
    return admission_coverage(_table(spark, root, "hl7_messages"), clean(spark, root))


def encounter_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and distinct patients by facility, type and month with all subtotals, stored and read back."""
    target = f"{run_folder(spark, 'encounter_activity_report')}/reports/encounter_activity"
    publish_table(rollups.activity_report(merged(spark, root)), target)
    return read_published(spark, target)


def encounter_newest_result(spark: SparkSession, root: str) -> DataFrame:
    """For each merged encounter, the newest result message that had arrived when it began."""
    return newest_results(merged(spark, root), _table(spark, root, "hl7_messages"))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Service outages with the encounters and patients that fell into them."""
    return impact_of_outages(_table(spark, root, "uptime_log"), clean(spark, root))


# ------------------------------------------------------------------ patient views


def patient_360(spark: SparkSession, root: str) -> DataFrame:
    """The patient view, stored in patient hash buckets and read back."""
    target = f"{run_folder(spark, 'patient_360')}/gold/patient_360"
    store_patient_view(view(spark, root), target)
    return read_patient_view(spark, target)


def patient_360_refresh_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store the view from pre-change encounters, then refresh only affected patients."""
    target = f"{run_folder(spark, 'patient_360_refresh')}/gold/patient_360"
    demo, claims, labs = (_table(spark, root, n) for n in ("demographics", "claims", "labs"))
    base = clean(spark, root).checkpoint(eager=True)
    store_patient_view(profiles.patient_view(demo, base, claims, labs), target)
    refresh_patient_view(spark, target, demo, base, _table(spark, root, "encounter_changes"), claims, labs)
    return read_patient_view(spark, target)


def patient_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every patient of the view with rule-based risk score, tier and alert text."""
    return scored(spark, root)


def risk_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients and mean score per risk tier; all three tiers always appear."""
    return scoring.tier_counts(spark, scored(spark, root))


def high_risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """HIGH-tier patients, published to the care-team alert table and read back."""
    target = f"{run_folder(spark, 'high_risk_alerts')}/alerts/high_risk"
    publish_table(scoring.high_risk_alerts(scored(spark, root)), target)
    return read_published(spark, target)


def top_patients_by_encounters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` patients with most encounters, ranked."""
    return scoring.top_by_encounters(view(spark, root), k)


def claim_totals_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Claim counts and exact amount totals per patient id and status."""
    return profiles.claim_totals(_table(spark, root, "claims"))


def billing_claims_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per registered patient: billed, claimed and paid totals and their difference."""
    return profiles.billing_reconciliation(
        _table(spark, root, "demographics"), _table(spark, root, "billing"), _table(spark, root, "claims")
    )


def claim_denial_rate_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    """Share of denied claims per specialty of the providers that the claims' visits lead to."""
    return claim_ops.denial_rate_by_specialty(
        _table(spark, root, "claims"), _table(spark, root, "claim_encounters"), clean(spark, root), _table(spark, root, "providers")
    )


def unclaimed_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Merged encounters that took place but for which no claim was filed."""
    found = claim_ops.unclaimed(merged(spark, root), _table(spark, root, "claims"), _table(spark, root, "claim_encounters"))
    return found.select(*SILVER_ENCOUNTER_COLUMNS)


def lab_result_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume and numeric result statistics per normalised lab test."""
    return profiles.lab_stats(_table(spark, root, "labs"))


def approx_lab_result_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric results per test."""
    return profiles.lab_quantiles(_table(spark, root, "labs"))


def patient_lab_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered patient with the number and mean of results per lab test."""
    return profiles.lab_panel(_table(spark, root, "demographics"), cleaning.typed_labs(_table(spark, root, "labs")))


def risk_score_validation(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of every risk score as an alert threshold, against outcomes."""
    return scoring.threshold_report(scored(spark, root), _table(spark, root, "care_outcomes"))


def patient_identity_links(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of registry entries linked by SSN or by name and birth date."""
    return identity_clusters(_table(spark, root, "demographics"))


def identity_patient_360(spark: SparkSession, root: str) -> DataFrame:
    """The patient view per identity cluster of the registry."""
    clusters = identity_clusters(_table(spark, root, "demographics")).checkpoint(eager=True)
    return profiles.identity_view(clusters, merged(spark, root), _table(spark, root, "claims"), _table(spark, root, "labs"))


def weekly_unique_patients_per_facility(spark: SparkSession, root: str) -> DataFrame:
    """Store daily distinct-patient sketches per facility, then merge them by week."""
    target = f"{run_folder(spark, 'weekly_unique_patients')}/gold/facility_daily_sketches"
    store_rollup(rollups.daily_patient_sketches(clean(spark, root).filter(F.col("facility").isNotNull())), target)
    return rollups.weekly_unique_patients(read_published(spark, target))


def learned_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Deterioration probability per patient from a model trained on outcome labels."""
    return train_and_score(view(spark, root), _table(spark, root, "care_outcomes"))


# ------------------------------------------------------------------ changes


def cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """The change feed applied to the clean encounters, ignoring feed order."""
    return merged(spark, root)


def cdc_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """The change feed applied in commit order, latest change per key winning."""
    return ch.apply_changes_ordered(clean(spark, root), _table(spark, root, "encounter_changes"))


def encounter_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every encounter, with the commits between which each held, stored and read back."""
    target = f"{run_folder(spark, 'encounter_history')}/silver/encounter_history"
    publish_table(encounter_versions(clean(spark, root), _table(spark, root, "encounter_changes")), target)
    return read_published(spark, target)


def cdc_merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Store clean encounters, merge the change feed into the stored table and report counts."""
    target = f"{run_folder(spark, 'cdc_merge_stats')}/silver/encounters"
    store_encounters(clean(spark, root), target)
    return merge_stored(spark, target, _table(spark, root, "encounter_changes"))


def cdc_incremental_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store clean encounters, then merge the change feed rewriting only touched date partitions."""
    target = f"{run_folder(spark, 'cdc_incremental_partitions')}/silver/encounters"
    store_encounters(clean(spark, root), target)
    merge_partitions(spark, target, _table(spark, root, "encounter_changes"))
    return read_encounters(spark, target)


def cdc_replay_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Apply a batch, lose its commit record (a crash), restart and apply it again."""
    target = f"{run_folder(spark, 'cdc_replay_idempotent')}/silver/encounters"
    store_encounters(clean(spark, root), target)
    changes = _table(spark, root, "encounter_changes")
    apply_batch(spark, target, changes, "encounter_changes", commit=False)
    apply_batch(spark, target, changes, "encounter_changes")
    apply_batch(spark, target, changes, "encounter_changes")
    return read_encounters(spark, target)


def change_feed_op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes and distinct keys per operation value as given."""
    return ch.op_counts(_table(spark, root, "encounter_changes"))


def change_feed_has_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the batch holds inserts, updates and deletes, and carries the insert columns."""
    return ch.op_presence(_table(spark, root, "encounter_changes"))


def changes_ignored_report(spark: SparkSession, root: str) -> DataFrame:
    """Change rows the merge ignores, with the reason."""
    return ch.ignored_changes(clean(spark, root), _table(spark, root, "encounter_changes"))


def amended_or_cancelled_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Merged encounters whose status is AMENDED or CANCELLED."""
    return ch.amended_or_cancelled(merged(spark, root))


# ------------------------------------------------------------------ governance


def mask_demographics(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    """The registry as a role sees it: protected columns masked unless privileged."""
    return governance.mask_columns(_table(spark, root, "demographics"), role)


def mask_patient_360(spark: SparkSession, root: str, role: str = "analyst") -> DataFrame:
    """The patient view as a role sees it: birth date masked unless privileged."""
    return governance.mask_columns(view(spark, root), role)


def deidentified_encounter_release(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Merged encounters without protected data, stored for researchers and read back.

    The same ``secret`` gives a patient the same key in every release; without one
    a new secret is drawn and forgotten, so releases cannot be linked."""
    target = f"{run_folder(spark, 'deidentified_encounter_release')}/release/encounters"
    secret = secret or secrets.token_hex(32)
    publish_table(governance.release_encounters(merged(spark, root), _table(spark, root, "demographics"), secret), target)
    return read_published(spark, target)


def research_release_update(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """What changed between the releases before and after the change feed, stored and read back."""
    target = f"{run_folder(spark, 'research_release_update')}/release/update"
    registry, secret = _table(spark, root, "demographics"), secret or secrets.token_hex(32)
    before, after = (governance.release_encounters(e, registry, secret) for e in (clean(spark, root), merged(spark, root)))
    publish_table(governance.release_changes(before, after), target)
    return read_published(spark, target)


def lineage_tag(spark: SparkSession, root: str, source: str = LINEAGE_SOURCE) -> DataFrame:
    """The merged encounters tagged with the name of the producing table."""
    return governance.lineage_tag(merged(spark, root), source)


# ------------------------------------------------------------------ checks


def dq_freshness(
    spark: SparkSession, root: str, check_date=quality.DEFAULT_CHECK_DATE, max_age_days: int | None = None
) -> DataFrame:
    """Latest event date of the merged encounters, its age at ``check_date`` and
    its freshness status (alerting only when ``max_age_days`` is given)."""
    return quality.freshness(merged(spark, root), check_date, max_age_days)


def dq_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unexpected columns of the merged encounters against the cleaned layout."""
    return quality.schema_drift(spark, merged(spark, root))


def dq_null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of the key columns against the 2% limit."""
    return quality.null_rates(merged(spark, root))


def dq_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the merged encounters and an alert when empty."""
    return quality.row_count(merged(spark, root))


def dq_slo_report(spark: SparkSession, root: str) -> DataFrame:
    """All checks and the overall verdict from one scan, published as the check report."""
    target = f"{run_folder(spark, 'dq_slo_report')}/checks/slo_report"
    publish_table(quality.slo_report(merged(spark, root)).coalesce(1), target)
    return read_published(spark, target)


def availability_slo(spark: SparkSession, root: str) -> DataFrame:
    """Availability per service over the whole uptime log against 99.99%."""
    return quality.availability(_table(spark, root, "uptime_log"))


def availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Availability per service and UTC day against 99.99%."""
    return quality.daily_availability(_table(spark, root, "uptime_log"))


def ingest_latency_p95(spark: SparkSession, root: str, target: float = quality.LATENCY_TARGET_SECONDS) -> DataFrame:
    """Exact 95th percentile of message arrival latency per facility against ``target`` seconds."""
    return quality.latency_p95(_table(spark, root, "hl7_messages"), target)


def ingest_latency_p95_approx(spark: SparkSession, root: str, target: float = quality.LATENCY_TARGET_SECONDS) -> DataFrame:
    """Sketch-based 95th percentile of arrival latency per facility against ``target`` seconds."""
    return quality.latency_p95_approx(_table(spark, root, "hl7_messages"), target)


# ------------------------------------------------------------------ audits


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each raw facility, type and status value with its normalised form and rows."""
    return quality.code_mappings(_table(spark, root, "encounters"))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw encounter time with how it parses."""
    return quality.event_time_audit(_table(spark, root, "encounters"))


def parse_money_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw claim or bill amount with how it converts."""
    return quality.amount_audit(
        {
            "claims": (_table(spark, root, "claims"), "claim_amount"),
            "billing": (_table(spark, root, "billing"), "billed_amount"),
        }
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the raw fact feeds and how many distinct versions they have."""
    return quality.duplicate_keys(
        {
            "encounters": (_table(spark, root, "encounters"), "encounter_id"),
            "claims": (_table(spark, root, "claims"), "claim_id"),
            "billing": (_table(spark, root, "billing"), "bill_id"),
            "labs": (_table(spark, root, "labs"), "lab_id"),
        }
    )


def dominant_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids that hold about 1% or more of a raw feed, from a bounded sketch."""
    feeds = ("encounters", "claims", "billing", "labs", "hl7_messages")
    return quality.dominant_ids({feed: _table(spark, root, feed) for feed in feeds})


def orphan_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fact feed: rows and ids that reference no registered patient."""
    return quality.orphan_facts(
        _table(spark, root, "demographics"),
        {
            "encounters": clean(spark, root),
            "claims": _table(spark, root, "claims"),
            "billing": _table(spark, root, "billing"),
            "labs": _table(spark, root, "labs"),
        },
    )


# ------------------------------------------------------------------ maintenance


def compact_encounters(spark: SparkSession, table: str, target_file_bytes: int) -> DataFrame:
    """Compact a stored encounters table in place and read it back."""
    compact(spark, table, target_file_bytes)
    return read_encounters(spark, table)

"""Every job with an exact statement returns the statement's rows, on the
sf0.01 tables and on the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from carelake.plans import jobs
from carelake.plans import jobs_sql as sql
from carelake.streaming import jobs as stream_jobs
from tests.support import assert_same

PAIRS = {
    "silver_encounters": (jobs.silver_encounters, sql.SILVER_ENCOUNTERS),
    "gold_encounter_daily": (jobs.gold_encounter_daily, sql.GOLD_ENCOUNTER_DAILY),
    "gold_encounter_daily_after_changes": (jobs.gold_encounter_daily_after_changes, sql.GOLD_ENCOUNTER_DAILY_AFTER_CHANGES),
    "daily_rollup_sorted": (jobs.daily_rollup_sorted, sql.DAILY_ROLLUP_SORTED),
    "facility_rolling_7day": (jobs.facility_rolling_7day, sql.FACILITY_ROLLING_7DAY),
    "return_visits_30d": (jobs.return_visits_30d, sql.RETURN_VISITS_30D),
    "encounter_provider_enriched": (jobs.encounter_provider_enriched, sql.ENCOUNTER_PROVIDER_ENRICHED),
    "provider_specialty_volume": (jobs.provider_specialty_volume, sql.PROVIDER_SPECIALTY_VOLUME),
    "provider_workload": (jobs.provider_workload, sql.PROVIDER_WORKLOAD),
    "encounters_missing_provider": (jobs.encounters_missing_provider, sql.ENCOUNTERS_MISSING_PROVIDER),
    "last_encounter_per_patient": (jobs.last_encounter_per_patient, sql.LAST_ENCOUNTER_PER_PATIENT),
    "patient_360": (jobs.patient_360, sql.PATIENT_360),
    "patient_360_refresh_after_changes": (jobs.patient_360_refresh_after_changes, sql.PATIENT_360),
    "patient_risk_scores": (jobs.patient_risk_scores, sql.PATIENT_RISK_SCORES),
    "risk_tier_counts": (jobs.risk_tier_counts, sql.RISK_TIER_COUNTS),
    "high_risk_alerts": (jobs.high_risk_alerts, sql.HIGH_RISK_ALERTS),
    "top_patients_by_encounters": (jobs.top_patients_by_encounters, sql.TOP_PATIENTS_BY_ENCOUNTERS),
    "mask_patient_360": (jobs.mask_patient_360, sql.MASK_PATIENT_360),
    "mask_demographics": (jobs.mask_demographics, sql.MASK_DEMOGRAPHICS),
    "claim_totals_per_patient": (jobs.claim_totals_per_patient, sql.CLAIM_TOTALS_PER_PATIENT),
    "billing_claims_reconciliation": (jobs.billing_claims_reconciliation, sql.BILLING_CLAIMS_RECONCILIATION),
    "lab_result_stats": (jobs.lab_result_stats, sql.LAB_RESULT_STATS),
    "silver_claims_typed": (jobs.silver_claims_typed, sql.SILVER_CLAIMS_TYPED),
    "silver_labs_typed": (jobs.silver_labs_typed, sql.SILVER_LABS_TYPED),
    "claims_quarantine": (jobs.claims_quarantine, sql.CLAIMS_QUARANTINE),
    "dq_gate_encounters": (jobs.dq_gate_encounters, sql.DQ_GATE_ENCOUNTERS),
    "cdc_apply": (jobs.cdc_apply, sql.CDC_APPLY),
    "cdc_latest_wins": (jobs.cdc_latest_wins, sql.CDC_LATEST_WINS),
    "cdc_incremental_partitions": (jobs.cdc_incremental_partitions, sql.CDC_INCREMENTAL_PARTITIONS),
    "cdc_replay_idempotent": (jobs.cdc_replay_idempotent, sql.CDC_REPLAY_IDEMPOTENT),
    "cdc_merge_stats": (jobs.cdc_merge_stats, sql.CDC_MERGE_STATS),
    "amended_or_cancelled_encounters": (jobs.amended_or_cancelled_encounters, sql.AMENDED_OR_CANCELLED_ENCOUNTERS),
    "lineage_tag": (jobs.lineage_tag, sql.LINEAGE_TAG),
    "change_feed_op_counts": (jobs.change_feed_op_counts, sql.CHANGE_FEED_OP_COUNTS),
    "change_feed_has_inserts": (jobs.change_feed_has_inserts, sql.CHANGE_FEED_HAS_INSERTS),
    "changes_ignored_report": (jobs.changes_ignored_report, sql.CHANGES_IGNORED_REPORT),
    "dq_freshness": (jobs.dq_freshness, sql.DQ_FRESHNESS),
    "dq_schema_drift": (jobs.dq_schema_drift, sql.DQ_SCHEMA_DRIFT),
    "dq_null_rate": (jobs.dq_null_rate, sql.DQ_NULL_RATE),
    "dq_row_count": (jobs.dq_row_count, sql.DQ_ROW_COUNT),
    "dq_slo_report": (jobs.dq_slo_report, sql.DQ_SLO_REPORT),
    "availability_slo": (jobs.availability_slo, sql.AVAILABILITY_SLO),
    "availability_daily": (jobs.availability_daily, sql.AVAILABILITY_DAILY),
    "ingest_latency_p95": (jobs.ingest_latency_p95, sql.INGEST_LATENCY_P95),
    "normalize_codes": (jobs.normalize_codes, sql.NORMALIZE_CODES),
    "parse_event_times": (jobs.parse_event_times, sql.PARSE_EVENT_TIMES),
    "parse_money_amounts": (jobs.parse_money_amounts, sql.PARSE_MONEY_AMOUNTS),
    "duplicate_key_report": (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT),
    "orphan_fact_report": (jobs.orphan_fact_report, sql.ORPHAN_FACT_REPORT),
    "patient_identity_links": (jobs.patient_identity_links, sql.PATIENT_IDENTITY_LINKS),
    "identity_patient_360": (jobs.identity_patient_360, sql.IDENTITY_PATIENT_360),
    "claim_denial_rate_by_specialty": (jobs.claim_denial_rate_by_specialty, sql.CLAIM_DENIAL_RATE_BY_SPECIALTY),
    "unclaimed_encounters": (jobs.unclaimed_encounters, sql.UNCLAIMED_ENCOUNTERS),
    "facility_volume_anomalies": (jobs.facility_volume_anomalies, sql.FACILITY_VOLUME_ANOMALIES),
    "adt_encounter_reconciliation": (jobs.adt_encounter_reconciliation, sql.ADT_ENCOUNTER_RECONCILIATION),
    "encounter_activity_report": (jobs.encounter_activity_report, sql.ENCOUNTER_ACTIVITY_REPORT),
    "encounter_newest_result": (jobs.encounter_newest_result, sql.ENCOUNTER_NEWEST_RESULT),
    "outage_impact": (jobs.outage_impact, sql.OUTAGE_IMPACT),
    "patient_lab_panel": (jobs.patient_lab_panel, sql.PATIENT_LAB_PANEL),
    "risk_score_validation": (jobs.risk_score_validation, sql.RISK_SCORE_VALIDATION),
    "stream_admission_results": (stream_jobs.stream_admission_results, sql.STREAM_ADMISSION_RESULTS),
    "stream_silent_facilities": (stream_jobs.stream_silent_facilities, sql.STREAM_SILENT_FACILITIES),
    "stream_patient_bursts": (stream_jobs.stream_patient_bursts, sql.STREAM_PATIENT_BURSTS),
    "stream_batch_metrics": (stream_jobs.stream_batch_metrics, sql.STREAM_BATCH_METRICS),
    "stream_dedup_messages": (stream_jobs.stream_dedup_messages, sql.STREAM_DEDUP_MESSAGES),
    "stream_messages_per_minute": (stream_jobs.stream_messages_per_minute, sql.STREAM_MESSAGES_PER_MINUTE),
    "stream_patient_last_seen": (stream_jobs.stream_patient_last_seen, sql.STREAM_PATIENT_LAST_SEEN),
    "stream_invalid_messages": (stream_jobs.stream_invalid_messages, sql.STREAM_INVALID_MESSAGES),
    "stream_latency_per_hour": (stream_jobs.stream_latency_per_hour, sql.STREAM_LATENCY_PER_HOUR),
    "stream_risk_alerts": (stream_jobs.stream_risk_alerts, sql.STREAM_RISK_ALERTS),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_sf001(spark, sf001, name):
    job, statement = PAIRS[name]
    assert_same(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_rows(spark, odd, name):
    job, statement = PAIRS[name]
    assert_same(job(spark, odd), odd, statement)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_for_research(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    released = jobs.deidentified_encounter_release(spark, root, secret="made up for this test")
    assert_same(released.drop("patient_key"), root, sql.RELEASED_ENCOUNTERS)
    visits = jobs.merged(spark, root).join(spark.read.parquet(f"{root}/demographics.parquet").groupBy("patient_id").count().filter("count = 1"), "patient_id")
    per_patient = sorted(r[1] for r in visits.groupBy("patient_id").agg({"*": "count"}).collect())
    assert per_patient == sorted(r[1] for r in released.groupBy("patient_key").agg({"*": "count"}).collect())


@pytest.mark.parametrize("name", ["ingest_latency_p95", "stream_latency_per_hour", "availability_daily", "stream_dedup_messages"])
def test_statements_do_not_depend_on_the_sql_time_zone(spark, sf001, name):
    job, statement = PAIRS[name]
    assert_same(job(spark, sf001), sf001, statement, time_zone="America/New_York")

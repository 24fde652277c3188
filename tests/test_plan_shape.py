"""Plan properties: no Python UDF anywhere, pruned scans, pushed filters."""

import pytest

from carelake.plans import jobs

LAZY_JOBS = [
    "cdc_apply", "cdc_latest_wins", "patient_risk_scores", "risk_tier_counts", "top_patients_by_encounters",
    "claim_totals_per_patient", "billing_claims_reconciliation", "lab_result_stats", "approx_lab_result_quantiles",
    "facility_rolling_7day", "approx_unique_patients_per_facility_day", "encounter_provider_enriched",
    "provider_specialty_volume", "provider_workload", "last_encounter_per_patient", "mask_patient_360",
    "mask_demographics", "lineage_tag", "dq_freshness", "dq_null_rate", "dq_row_count", "availability_slo",
    "availability_daily", "ingest_latency_p95_approx", "normalize_codes", "parse_event_times",
    "parse_money_amounts", "duplicate_key_report", "orphan_fact_report", "change_feed_op_counts",
    "change_feed_has_inserts", "changes_ignored_report", "amended_or_cancelled_encounters",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_patient_view_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.view(spark, sf001))
    demographics_scans = [line for line in plan.splitlines() if "demographics.parquet" in line]
    assert demographics_scans and all("ssn" not in line and "name" not in line.split("Location")[0] for line in demographics_scans)


def test_cleaning_pushes_patient_filter_to_scan(spark, sf001):
    plan = _plan(jobs.clean(spark, sf001))
    scan = next(line for line in plan.splitlines() if "encounters.parquet" in line)
    assert "IsNotNull(patient_id)" in scan


def test_change_feed_probe_reads_one_column(spark, sf001):
    plan = _plan(jobs.change_feed_has_inserts(spark, sf001))
    scan = next(line for line in plan.splitlines() if "encounter_changes.parquet" in line)
    assert "ReadSchema: struct<op:string>" in scan


def test_survivor_is_limited_before_the_shuffle(spark, sf001):
    for df in (jobs.clean(spark, sf001), jobs.cdc_apply(spark, sf001)):
        lines = _plan(df).splitlines()
        limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(encounter_id" in line]
        assert exchanges and any(i > exchanges[0] for i in limits), "no partial limit below the shuffle"


def test_gate_ranks_no_full_group(spark, sf001):
    from carelake.operators.cleaning import gate_encounters
    plan = _plan(gate_encounters(spark.read.parquet(f"{sf001}/encounters.parquet")))
    windows = [line for line in plan.splitlines() if "Window [" in line or "Window(" in line]
    assert windows and "WindowGroupLimit" in plan

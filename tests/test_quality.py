"""Checks on edge cases: limits, rounding ties, empty tables and missing columns."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators.quality import availability, freshness, null_rates, schema_drift, slo_report

ENC = ("encounter_id string, patient_id string, event_time timestamp, facility string, encounter_type string, "
       "provider_id string, status string, event_date date")


def enc(spark, n, null_providers):
    t = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(f"E{i}", "P", t, "F", "T", None if i < null_providers else "PR", "FINAL", t.date()) for i in range(n)], ENC
    )


def test_null_rate_limit_and_tie(spark):
    at_limit = {r.column_name: r for r in null_rates(enc(spark, 50, 1)).collect()}
    assert at_limit["provider_id"].null_rate == 0.02 and at_limit["provider_id"].status == "ALERT"
    tie = {r.column_name: r for r in null_rates(enc(spark, 32, 1)).collect()}
    assert tie["provider_id"].null_rate == 0.0313 and tie["provider_id"].status == "ALERT"
    below = {r.column_name: r for r in null_rates(enc(spark, 51, 1)).collect()}
    assert below["provider_id"].status == "OK"


def test_empty_table_and_missing_column(spark):
    empty = enc(spark, 0, 0)
    rates = {r.column_name: r for r in null_rates(empty).collect()}
    assert rates["patient_id"].null_rate == 0.0 and rates["patient_id"].status == "OK"
    report = {r.check_name: (r.status, r.value) for r in slo_report(empty).collect()}
    assert report["row_count"] == ("ALERT", "0") and report["freshness"] == ("OK", None)
    assert report["SLA/SLO"] == ("BREACHED", None)
    narrow = enc(spark, 3, 0).drop("provider_id").withColumnRenamed("facility", "extra").withColumn("facility", F.lit("F"))
    rates = {r.column_name: r for r in null_rates(narrow).collect()}
    assert rates["provider_id"].status == "ALERT" and rates["provider_id"].null_rows is None
    drift = schema_drift(spark, narrow).collect()[0]
    assert drift.missing == ["provider_id"] and drift.unexpected == ["extra"] and drift.status == "ALERT"
    report = {r.check_name: r.value for r in slo_report(narrow).collect()}
    assert report["schema_drift"] == "missing=provider_id;unexpected=extra"


def test_report_scans_once(spark):
    plan = slo_report(enc(spark, 5, 0))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def test_freshness_age(spark):
    df = enc(spark, 2, 0)
    assert freshness(df).collect()[0].status == "OK"
    r = freshness(df, dt.date(2024, 6, 1), max_age_days=30).collect()[0]
    assert r.age_days == 31 and r.status == "ALERT"


def test_availability_edges(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", t, 10000, 9999.0), ("B", t, 0, 0.0), ("C", t, 100000, 99989.99), ("D", t, 60, None), ("A", t, 10000, 9999.0)]
    df = spark.createDataFrame(rows, "service string, window_start timestamp, window_minutes int, uptime_minutes double")
    got = {r.service: r for r in availability(df).collect()}
    assert got["A"].status == "MET" and got["A"].window_total == 10000
    assert got["B"].availability == 0.0 and got["B"].status == "BREACHED"
    assert got["C"].availability == 0.9999 and got["C"].status == "BREACHED"
    assert got["D"].uptime_total == 0.0 and got["D"].status == "BREACHED"


def test_job_parameters(spark, sf001):
    from carelake.plans import jobs
    fresh = jobs.dq_freshness(spark, sf001, dt.date(2024, 6, 1), max_age_days=1).collect()[0]
    assert fresh.status == ("OK" if fresh.age_days <= 1 else "ALERT")
    assert jobs.top_patients_by_encounters(spark, sf001, k=2).count() == 2
    assert jobs.lineage_tag(spark, sf001, "x").select("_lineage_source").distinct().collect()[0][0] == "x"

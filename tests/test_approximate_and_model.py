"""Approximate answers stay within their stated error; the learned model ranks
held-out patients better than chance; identity links chain."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators.identity import identity_clusters
from carelake.operators.model import held_out_auc
from carelake.plans import jobs


def test_approx_unique_within_15_percent(spark, sf001):
    approx = jobs.approx_unique_patients_per_facility_day(spark, sf001)
    clean = jobs.clean(spark, sf001)
    exact = clean.groupBy("event_date", "facility").agg(F.count_distinct("patient_id").alias("exact"))
    cond = (approx.event_date == exact.event_date) & approx.facility.eqNullSafe(exact.facility)
    joined = approx.join(exact, cond, "left").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.approx_patients - r.exact) <= 0.15 * r.exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_unique_within_15_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    approx = jobs.weekly_unique_patients_per_facility(spark, folder)
    clean = jobs.clean(spark, folder).filter("facility IS NOT NULL")
    exact = clean.groupBy("facility", F.date_trunc("week", "event_date").cast("date").alias("week_start")).agg(
        F.count_distinct("patient_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, ["facility", "week_start"]).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r.encounters == r.n and abs(r.approx_patients - r.exact) <= 0.15 * r.exact


def _rank_ok(values, v, p, slack):
    values = np.asarray(values)
    return (values <= v).mean() >= p - slack and (values >= v).mean() >= 1 - p - slack and v in values


def test_lab_quantiles_rank_error(spark, sf001):
    got = jobs.approx_lab_result_quantiles(spark, sf001).collect()
    labs = spark.read.parquet(f"{sf001}/labs.parquet").collect()
    import re
    for r in got:
        vals = [float(x.result_value.strip(" ")) for x in labs
                if (x.test_name.strip(" ").upper() if x.test_name is not None else None) == r.test
                and x.result_value is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x.result_value.strip(" "))]
        assert r.numeric_results == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, p, 0.01)


def test_latency_approx_rank_error(spark, sf001):
    approx = {r.facility: r for r in jobs.ingest_latency_p95_approx(spark, sf001).collect()}
    exact = {r.facility: r for r in jobs.ingest_latency_p95(spark, sf001).collect()}
    assert set(approx) == set(exact)
    from carelake.operators.quality import message_latency
    lat = message_latency(spark.read.parquet(f"{sf001}/hl7_messages.parquet")).filter("latency_seconds IS NOT NULL")
    by_facility = {}
    for r in lat.select("facility", "latency_seconds").collect():
        by_facility.setdefault(r.facility, []).append(r.latency_seconds)
    for f, r in approx.items():
        assert r.messages == exact[f].messages
        assert _rank_ok(by_facility[f], r.p95_seconds, 0.95, 0.01)


def test_identity_links_chain(spark):
    # Invented registry rows for the test.
    rows = [
        ("P1", "Ann  Lee", "1970-01-01", "111-22-3333"),
        ("P2", " ann lee", "1970-01-01", None),
        ("P3", "Bob", "1980-02-02", "111223333"),
        ("P4", "Cy", None, "12"),
        ("P5", "Cy", None, "999-99-9999"),
        ("P6", "", "1970-01-01", None),
    ]
    df = spark.createDataFrame(rows, "patient_id string, name string, date_of_birth string, ssn string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {"P1": ("P1", 3), "P2": ("P1", 3), "P3": ("P1", 3), "P4": ("P4", 1), "P5": ("P5", 1), "P6": ("P6", 1)}


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_model_auc(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    scores = jobs.learned_risk_model(spark, folder).checkpoint()
    outcomes = spark.read.parquet(f"{folder}/care_outcomes.parquet")
    held = scores.filter("held_out").count()
    labelled = outcomes.select("patient_id").distinct().count()
    assert held >= labelled / 5
    assert scores.count() == spark.read.parquet(f"{folder}/demographics.parquet").count()
    assert scores.filter("probability < 0 OR probability > 1").count() == 0
    assert held_out_auc(scores, outcomes) >= 0.68

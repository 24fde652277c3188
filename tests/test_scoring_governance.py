"""Risk bands at every boundary, tiers, alerts, and masking by role."""

from carelake.operators.governance import lineage_tag, mask_columns
from carelake.operators.scoring import ALERT_TEXT, score_patients, tier_counts, top_by_encounters

FEATURES = "patient_id string, total_encounters long, facilities_visited long, total_claim_amount double, total_labs long"


def test_band_boundaries(spark):
    cases = [
        ((4, 0, 0.0, 0), 0), ((5, 0, 0.0, 0), 15), ((9, 0, 0.0, 0), 15), ((10, 0, 0.0, 0), 30),
        ((0, 3, 0.0, 0), 0), ((0, 4, 0.0, 0), 10), ((0, 8, 0.0, 0), 20),
        ((0, 0, 29999.99, 0), 0), ((0, 0, 30000.0, 0), 12), ((0, 0, 80000.0, 0), 25),
        ((0, 0, 0.0, 11), 0), ((0, 0, 0.0, 12), 15),
        ((10, 0, 0.0, 0), 30), ((10, 4, 0.0, 0), 40), ((10, 8, 30000.0, 0), 62), ((10, 8, 80000.0, 12), 90),
        ((None, None, None, None), 0),
    ]
    df = spark.createDataFrame([(f"P{i}", *f) for i, (f, _) in enumerate(cases)], FEATURES)
    got = {r.patient_id: r for r in score_patients(df).collect()}
    for i, (_, score) in enumerate(cases):
        r = got[f"P{i}"]
        assert r.risk_score == score, (i, r)
        tier = "HIGH" if score >= 60 else "MEDIUM" if score >= 35 else "LOW"
        assert r.risk_tier == tier and r.alert == (ALERT_TEXT if tier == "HIGH" else "")


def test_tiers_always_three_rows(spark):
    df = spark.createDataFrame([("P1", 1, 1, 1.0, 1)], FEATURES)
    got = {r.risk_tier: (r.patients, r.avg_score) for r in tier_counts(spark, score_patients(df)).collect()}
    assert got == {"HIGH": (0, None), "MEDIUM": (0, None), "LOW": (1, 0.0)}


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame(
        [("B", 5, None, 1), ("A", 5, None, 1), ("C", 9, None, 1)],
        "patient_id string, total_encounters long, last_encounter timestamp, facilities_visited long",
    )
    got = [(r["rank"], r.patient_id) for r in top_by_encounters(df, 5).collect()]
    assert got == [(1, "C"), (2, "A"), (3, "B")]


def test_masking(spark):
    # Made-up registry rows for the test.
    df = spark.createDataFrame(
        [("P1", "Ilse Quandt", "1967-11-23", "904-31-2258"), ("P2", None, None, None), ("P3", "X", "1990", "12")],
        "patient_id string, name string, date_of_birth string, SSN string",
    )
    got = {r.patient_id: r for r in mask_columns(df, "analyst").collect()}
    assert got["P1"].name == "*** MASKED ***" and got["P1"].SSN == "***-**-2258" and got["P1"].date_of_birth == "1967-**-**"
    assert got["P2"].name == "*** MASKED ***" and got["P2"].SSN is None and got["P2"].date_of_birth is None
    assert got["P3"].SSN == "***-**-12"
    for role in ("admin", "clinician"):
        assert mask_columns(df, role).collect() == df.collect()
    for role in ("Admin", None, "nurse"):
        assert mask_columns(df, role).collect()[0].name == "*** MASKED ***"
    plain = spark.createDataFrame([("P1", 3)], "patient_id string, visits long")
    assert mask_columns(plain, "analyst").collect() == plain.collect()


def test_lineage_tag(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert lineage_tag(df, "silver/encounters").collect()[0]._lineage_source == "silver/encounters"

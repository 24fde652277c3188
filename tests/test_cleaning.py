"""Cleaning rules on small hand-built rows, including the odd cases."""

import datetime as dt

from carelake.operators.cleaning import clean_encounters, gate_encounters, typed_claims, typed_labs
from carelake.sources.schemas import ENCOUNTER_COLUMNS

COLS = ",".join(f"{c} string" for c in ENCOUNTER_COLUMNS)


def rows(spark, data):
    return spark.createDataFrame(data, COLS)


def test_time_shapes(spark):
    df = rows(spark, [
        ("A", "P", "2024-03-01", "F", "t", None, None),
        ("B", "P", "2024-03-01T04:05:06", "F", "t", None, None),
        ("C", "P", "2024-03-01 04:05:06.250", "F", "t", None, None),
        ("D", "P", "2024-02-30 01:00:00", "F", "t", None, None),
        ("E", "P", "2024", "F", "t", None, None),
        ("G", "P", None, "F", "t", None, None),
        ("H", "P", "2024-03-01 04:05:06Z", "F", "t", None, None),
        ("I", "P", "2024-03-01 04:05:06.123456789", "F", "t", None, None),
        ("J", "P", "2024-03-01 04:05:06\n", "F", "t", None, None),
    ])
    got = {r.encounter_id: r.event_time for r in clean_encounters(df).collect()}
    assert got == {
        "A": dt.datetime(2024, 3, 1),
        "B": dt.datetime(2024, 3, 1, 4, 5, 6),
        "C": dt.datetime(2024, 3, 1, 4, 5, 6, 250000),
        "I": dt.datetime(2024, 3, 1, 4, 5, 6, 123456),
    }


def test_codes_and_patient_rules(spark):
    df = rows(spark, [
        ("A", " ", "2024-01-01", "\thosp1 ", "walk-in CARE", None, " Final "),
        ("B", None, "2024-01-01", "x", "y", None, None),
    ])
    out = clean_encounters(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.patient_id == " " and r.facility == "\tHOSP1" and r.encounter_type == "Walk-in Care" and r.status == "FINAL"
    assert r.event_date == dt.date(2024, 1, 1)


def test_survivor_rule(spark):
    df = rows(spark, [
        ("K", "P2", "2024-01-01 10:00:00", "B", "t", None, None),
        ("K", "P1", "2024-01-01 10:00:00", None, "t", None, None),
        ("K", "P1", "2024-01-01 10:00:00", "A", "t", None, None),
        ("K", "P9", "2024-01-01 09:00:00", "A", "t", None, None),
        ("K", "P1", "2024-01-01 10:00:00", "A", "t", None, None),
        ("K", "P0", "bad-timestamp", "A", "t", None, None),
    ])
    out = clean_encounters(df).collect()
    assert len(out) == 1 and out[0].patient_id == "P1" and out[0].facility == "A"


def test_cleaning_is_idempotent(spark, sf001):
    once = clean_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    twice = clean_encounters(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_empty_input(spark):
    assert clean_encounters(rows(spark, [])).count() == 0


def test_gate_accepts_the_survivor(spark):
    df = rows(spark, [
        ("K", "P1", "2024-01-01 10:00:00", "A", "t", None, None),
        ("K", "P1", "2024-01-01 10:00:00", "A", "t", None, None),
        ("K", "", "2024-01-01 12:00:00", "A", "t", None, None),
        ("J", "P1", "never", "A", "t", None, None),
    ])
    reasons = sorted((r.encounter_id, r.reason or "") for r in gate_encounters(df).collect())
    assert reasons == [("J", "bad_time"), ("K", ""), ("K", "duplicate"), ("K", "missing_patient")]


def test_typed_claims_and_labs(spark):
    claims = spark.createDataFrame(
        [("C1", "P", " 12.345 ", " paid "), ("C1", "P", " 12.345 ", " paid "), ("C2", "P", "$1,234.50", None), ("C3", "P", "NaN", "X")],
        "claim_id string, patient_id string, claim_amount string, claim_status string",
    )
    got = sorted(typed_claims(claims).collect())
    assert [(r.claim_id, r.claim_amount, r.amount_valid, r.claim_status) for r in got] == [
        ("C1", 12.35, True, "PAID"), ("C2", None, False, None), ("C3", None, False, "X"),
    ]
    labs = spark.createDataFrame(
        [("L1", "P", " hba1c ", "5.5"), ("L2", "P", "Other Test", "<0.1"), ("L3", "P", None, None)],
        "lab_id string, patient_id string, test_name string, result_value string",
    )
    got = {r.lab_id: (r.test_name, r.result_value, r.result_text) for r in typed_labs(labs).collect()}
    assert got == {"L1": ("HbA1c", 5.5, "5.5"), "L2": ("Other Test", None, "<0.1"), "L3": (None, None, None)}

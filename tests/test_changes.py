"""Change apply: each conflict of the phased rules, and commit-order replay
checked against a brute-force sequential replay."""

import itertools
import random

from carelake.operators.changes import apply_changes, apply_changes_ordered, op_presence
from carelake.sources.schemas import CHANGE_FEED_SCHEMA

BASE_COLS = ("encounter_id string, patient_id string, event_time timestamp, facility string, "
             "encounter_type string, provider_id string, status string, event_date date")


def base(spark, keys):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 10)
    return spark.createDataFrame([(k, "P" + k, t, "F", "Inpatient", "PR", "FINAL", t.date()) for k in keys], BASE_COLS)


def feed(spark, rows):
    full = [(op, key, None, None, None, None, None, status, seq) if len(r) == 4 else r
            for r in rows for op, key, status, seq in [r[:4]]]
    return spark.createDataFrame(full, CHANGE_FEED_SCHEMA)


def ins(key, seq, status="FINAL", time="2024-02-01 00:00:00"):
    return ("I", key, "PN", time, "G", "Outpatient", "PR2", status, seq)


def result(df):
    return {r.encounter_id: r for r in df.collect()}


def test_phased_conflicts(spark):
    b = base(spark, ["A", "B", "C", "D", "E", "F"])
    ch = feed(spark, [
        ("U", "A", "AMENDED", 1), ("U", "A", "CANCELLED", 2), ("U", "A", None, 3),
        ("U", "B", "AMENDED", 1), ("D", "B", None, 2),
        ("D", "C", None, 1), ins("C", 0),
        ins("D", 1),
        ("U", "Z", "AMENDED", 1), ("D", "Y", None, 1),
        ins("N", 1), ("U", "N", "CANCELLED", 2),
        ins("M", 1, "FINAL", "2024-02-01 00:00:00"), ins("M", 2, "FINAL", "2024-03-01 00:00:00"), ins("M", 3, "FINAL", "bad"),
        ("u", "E", "AMENDED", 1), (None, "F", "AMENDED", 1), ("X", "E", "AMENDED", 1),
    ])
    out = result(apply_changes(b, ch))
    assert out["A"].status == "CANCELLED"
    assert "B" not in out
    assert out["C"].patient_id == "PN" and out["D"].patient_id == "PN"
    assert "Z" not in out and "Y" not in out
    assert out["N"].status == "FINAL"
    assert str(out["M"].event_time) == "2024-03-01 00:00:00"
    assert out["E"].status == "FINAL" and out["F"].status == "FINAL"
    assert len(out) == 7


def test_feed_without_insert_columns(spark):
    stored = base(spark, ["A", "B", "C", "D"])
    rows = [("D", "C", "ignored"), ("U", "B", "CANCELLED"), ("U", "unknown", "CANCELLED"), ("D", "gone", None), ("U", "D", None)]
    changes = spark.createDataFrame(rows, "op string, encounter_id string, status string")
    left = result(apply_changes(stored, changes))
    assert {key: row.status for key, row in left.items()} == {"A": "FINAL", "B": "CANCELLED", "D": "FINAL"}
    presence = op_presence(changes).collect()[0]
    assert (presence.has_inserts, presence.has_updates, presence.has_deletes, presence.insert_columns) == (False, True, True, False)


def test_delete_only_feed_without_status(spark):
    b = base(spark, ["A", "B"])
    changes = spark.createDataFrame([("D", "A")], ["op", "encounter_id"])
    assert [r.encounter_id for r in apply_changes(b, changes).collect()] == ["B"]


def _replay(base_rows, changes):
    """Brute force: apply each key's changes one by one in commit order."""
    state = {k: dict(v) for k, v in base_rows.items()}
    rank = {"I": 0, "U": 1, "D": 2}
    valid = [c for c in changes if c[0] in rank]
    cols = ("patient_id", "event_time", "facility", "encounter_type", "provider_id", "status")
    def order(c):
        rest = tuple((v is not None, v or "") for v in c[2:8])
        return (c[8], rank[c[0]], rest)
    for c in sorted(valid, key=order):
        op, key = c[0], c[1]
        if op == "I":
            state[key] = dict(zip(cols, c[2:8]))
        elif op == "D":
            state.pop(key, None)
        elif key in state:
            for col, v in zip(cols, c[2:8]):
                if v is not None:
                    state[key][col] = v
    return state


def test_ordered_equals_sequential_replay(spark):
    rng = random.Random(7)
    keys = ["A", "B", "C", "D"]
    b = base(spark, keys[:2])
    base_rows = {r.encounter_id: {"patient_id": r.patient_id, "event_time": "2024-01-01 10:00:00", "facility": r.facility,
                                  "encounter_type": r.encounter_type, "provider_id": r.provider_id, "status": r.status}
                 for r in b.collect()}
    changes = []
    for _ in range(60):
        op = rng.choice(["I", "U", "D", "u"])
        key = rng.choice(keys)
        seq = rng.randint(1, 12)
        if op == "I":
            changes.append(("I", key, rng.choice(["P1", "P2"]), f"2024-02-0{rng.randint(1, 9)} 00:00:00",
                            rng.choice(["G", "H"]), "Outpatient", "PR2", rng.choice(["FINAL", None]), seq))
        else:
            changes.append((op, key, None, None, rng.choice([None, "F2"]), None, None, rng.choice(["AMENDED", "CANCELLED", None]), seq))
    changes += changes[:5]
    want = _replay(base_rows, changes)
    got = result(apply_changes_ordered(b, spark.createDataFrame(changes, CHANGE_FEED_SCHEMA)))
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        assert (r.patient_id, str(r.event_time), r.facility, r.status) == (v["patient_id"], v["event_time"], v["facility"], v["status"])


def test_every_ordering_of_three_ops(spark):
    b = base(spark, ["K"])
    for perm in itertools.permutations(["I", "U", "D"]):
        rows = []
        for seq, op in enumerate(perm, 1):
            rows.append(ins("K", seq, "FINAL") if op == "I" else (op, "K", None, None, None, None, None, "AMENDED" if op == "U" else None, seq))
        want = _replay({"K": {"patient_id": "PK", "event_time": "2024-01-01 10:00:00", "facility": "F", "encounter_type": "Inpatient",
                              "provider_id": "PR", "status": "FINAL"}}, rows)
        got = result(apply_changes_ordered(b, spark.createDataFrame(rows, CHANGE_FEED_SCHEMA)))
        assert set(got) == set(want), perm
        if "K" in want:
            assert got["K"].status == want["K"]["status"] and got["K"].patient_id == want["K"]["patient_id"], perm


def test_ordered_apply_is_idempotent(spark, sf001):
    from carelake.operators.cleaning import clean_encounters
    clean = clean_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    changes = spark.read.parquet(f"{sf001}/encounter_changes.parquet")
    once = apply_changes_ordered(clean, changes).checkpoint()
    twice = apply_changes_ordered(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())

"""Version history of encounters against a plain replay and the merged table."""

import random

from pyspark.sql import functions as F

from carelake.operators.changes import PAYLOAD, apply_changes_ordered
from carelake.operators.history import encounter_versions
from carelake.plans import jobs
from carelake.sources.schemas import CHANGE_FEED_SCHEMA, SILVER_ENCOUNTER_COLUMNS

BASE = "encounter_id string, patient_id string, event_time timestamp, facility string, encounter_type string, provider_id string, status string, event_date date"


def _replay(base, changes):
    """Versions by replaying each key's changes one by one (times left out)."""
    found = []
    rank = {"I": 0, "U": 1, "D": 2}
    for key in {r[0] for r in base} | {c[1] for c in changes}:
        state = next(((r[1], *r[3:7]) for r in base if r[0] == key), None)
        runs = [(None, state)]
        own = sorted({c for c in changes if c[1] == key and c[0] in rank}, key=lambda c: (c[8], rank[c[0]], [(v is not None, v or "") for v in c[2:8]]))
        for i, (op, _, *values, seq) in enumerate(own):
            new = (values[0], *values[2:])
            if op == "U":
                state = state and tuple(n if n is not None else s for n, s in zip(new, state))
            else:
                state = new if op == "I" else None
            if (i + 1 == len(own) or own[i + 1][8] != seq) and state != runs[-1][1]:
                runs.append((seq, state))
        ends = [seq for seq, _ in runs[1:]] + [None]
        found += [(key, *state, start, end) for (start, state), end in zip(runs, ends) if state]
    return found


def test_versions_match_a_replay_with_one_busy_encounter(spark):
    draw = random.Random(4)
    base = [(f"E{i}", "P1", None, "H1", "T", None, "FINAL", None) for i in range(6)]
    changes = []
    for seq in range(1500):  # made-up feed; most changes hit one encounter
        for _ in range(draw.choice((1, 1, 2))):
            key = "E3" if draw.random() < 0.8 else f"E{draw.randint(0, 9)}"
            op = draw.choice(("I", "U", "U", "U", "D", "x", None))
            pick = lambda *values: draw.choice((None, *values))
            changes.append((op, key, pick("P1", "P2"), None, pick("H1"), pick("T"), pick("R"), pick("FINAL", "AMENDED"), seq))
    changes += changes[:50]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that E3 lies in several tasks
    got = encounter_versions(spark.createDataFrame(base, BASE), spark.createDataFrame(changes, CHANGE_FEED_SCHEMA))
    columns = ["encounter_id", *[c for c in PAYLOAD if c != "event_time"], "valid_from_seq", "valid_to_seq"]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got.select(*columns).collect()) == order(_replay(base, changes))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_open_versions_are_the_merged_table_and_first_ones_the_clean_table(spark, odd):
    history = jobs.encounter_history(spark, odd)
    clean, changes = jobs.clean(spark, odd), spark.read.schema(CHANGE_FEED_SCHEMA).parquet(f"{odd}/encounter_changes.parquet")
    for column, table in (("valid_to_seq", apply_changes_ordered(clean, changes)), ("valid_from_seq", clean)):
        some = history.filter(F.col(column).isNull()).select(*SILVER_ENCOUNTER_COLUMNS)
        assert sorted(map(str, some.collect())) == sorted(map(str, table.collect()))

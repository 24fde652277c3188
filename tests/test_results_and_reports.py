"""As-of joins, alerts on silence, release updates and sketches beyond their SQL comparison."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from carelake.operators.governance import release_changes
from carelake.operators.ordering import carry_forward
from carelake.operators.results import first_results, timed_messages
from carelake.plans import jobs
from carelake.sources.schemas import MESSAGE_SCHEMA
from carelake.streaming import jobs as stream_jobs

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_carry_forward_over_many_partitions_of_one_key(spark):
    draw = random.Random(1)
    rows = [("hot" if draw.random() < 0.7 else f"k{draw.randint(0, 5)}", at, at if draw.random() < 0.02 else None) for at in range(3000)]
    rows += [(None, 5, None), ("hot", None, 77)]
    want, newest = {}, {}
    for key, at, value in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if key is not None:
            newest[key] = value if value is not None else newest.get(key)
        want[key, at] = newest.get(key)
    got = carry_forward(spark.createDataFrame(rows, "key string, at int, value int"), "key", ["at"], "value", "newest")
    assert {(r.key, r["at"]): r.newest for r in got.collect()} == want


def _arrivals(spark, folder, rows):
    """One landing file for each row of (facility, minutes after the start), in order."""
    for place, (facility, minutes) in enumerate(rows):
        at = START + dt.timedelta(minutes=minutes)
        row = (f"m{place}", at.strftime("%Y-%m-%dT%H:%M:%S"), "p", "ADT", facility, at, "f")
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/hl7_messages.parquet")


def test_silence_is_reported_before_the_next_message(spark, tmp_path):
    # A goes silent for good, B is back after exactly six hours, C after six and a minute.
    _arrivals(spark, tmp_path, [("A", 0), (" b", 10), ("C", 20), ("B", 370), ("C", 381), (None, 382)])
    got = stream_jobs.stream_silent_facilities(spark, str(tmp_path)).collect()
    minutes = {(r.facility, (r.last_message_at.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60) for r in got}
    assert minutes == {("A", 0), ("C", 20)} and len(got) == 2
    assert all(r.alert_at - r.last_message_at == dt.timedelta(hours=6) for r in got)


def test_admissions_do_not_depend_on_the_cut_into_batches(spark, sf001, tmp_path):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf001}/hl7_messages.parquet")
    messages.repartition(5, F.rand(3)).write.parquet(f"{tmp_path}/hl7_messages.parquet")
    batched = stream_jobs.stream_admission_results(spark, str(tmp_path))
    assert Counter(batched.collect()) == Counter(first_results(timed_messages(messages)).collect())


def test_dominant_ids_stay_within_their_bounds(spark, sf001):
    reported = {(r.feed, r.patient_id): (r.approx_rows, r.feed_rows) for r in jobs.dominant_patient_ids(spark, sf001).collect()}
    for feed in ("encounters", "claims", "billing", "labs", "hl7_messages"):
        true = Counter(r[0] for r in spark.read.parquet(f"{sf001}/{feed}.parquet").select("patient_id").collect() if r[0] is not None)
        rows = true.total()
        assert all((feed, key) in reported for key, n in true.items() if n >= 0.01 * rows)
        for key in (key for found, key in reported if found == feed):
            approx, total = reported[feed, key]
            assert total == rows and true[key] >= 0.009 * rows and abs(approx - true[key]) <= 0.001 * rows


def test_release_update_turns_one_release_into_the_next(spark, sf001):
    secret = "made up for this test"
    update = jobs.research_release_update(spark, sf001, secret).collect()
    after = Counter(tuple(r) for r in jobs.deidentified_encounter_release(spark, sf001, secret).collect())
    before = after.copy()
    for row in update:
        assert row.rows_before != row.rows_after and after[tuple(row[:6])] == row.rows_after
        before[tuple(row[:6])] = row.rows_before
    assert update and before.total() == jobs.clean(spark, sf001).join(jobs._table(spark, sf001, "demographics"), "patient_id").count()


def test_release_changes_count_equal_rows(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    after = spark.createDataFrame([(1, None), (3, "b"), (None, "c"), (None, "c")], "k int, v string")
    assert {tuple(r) for r in release_changes(before, after).collect()} == {(1, None, 2, 1), (2, "a", 1, 0), (None, "c", 0, 2)}

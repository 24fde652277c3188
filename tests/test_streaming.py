"""Stream restarts, retries and bad lines on small landing folders."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from carelake.session import run_folder, workspace
from carelake.streaming import jobs as stream_jobs
from carelake.streaming.jobs import ingest_landing, ingest_with_quarantine
from carelake.streaming.operators import batch_type_counts, high_risk_arrivals
from carelake.streaming.sinks import per_batch_table, read_latest, run_to_end, upsert_table
from carelake.streaming.sources import message_stream
from carelake.sources.schemas import MESSAGE_PAYLOAD_SCHEMA


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write(r if isinstance(r, str) else json.dumps(r))
            f.write("\n")


def _msg(i, mtype="ADT"):
    # Invented messages for the test.
    return {"message_id": f"MSG{i:04d}", "event_time": "2024-01-01T00:00:00", "patient_id": "P1", "message_type": mtype}


def test_restart_adds_no_duplicates(spark):
    out = run_folder(spark, "test_stream_restart")
    landing = _local(f"{out}/landing")
    _write(landing, "a.json", [_msg(1), _msg(2)])
    table, ck = f"{out}/events", f"{out}/_ck"
    assert ingest_landing(spark, landing, table, ck).count() == 2
    _write(landing, "a.json", [_msg(1), _msg(2)])
    _write(landing, "b.json", [_msg(3)])
    got = ingest_landing(spark, landing, table, ck)
    assert sorted(r.message_id for r in got.collect()) == ["MSG0001", "MSG0002", "MSG0003"]
    assert ingest_landing(spark, landing, table, ck).count() == 3


def test_batch_metrics_overwrite_on_retry(spark):
    out = run_folder(spark, "test_stream_metrics")
    landing = _local(f"{out}/landing")
    _write(landing, "a.json", [_msg(1), _msg(2, "ORU"), _msg(3, None)])
    stream = message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, max_files_per_trigger=1)
    run_to_end(per_batch_table(stream, f"{out}/metrics", f"{out}/_ck", batch_type_counts))
    # Without its commit record the batch counts as unfinished, so a restart runs it again.
    for name in ("0", ".0.crc"):
        os.remove(_local(f"{out}/_ck/commits/{name}"))
    run_to_end(per_batch_table(stream, f"{out}/metrics", f"{out}/_ck", batch_type_counts))
    assert os.path.exists(_local(f"{out}/_ck/commits/0"))
    totals = {r.message_type: r.n for r in spark.read.parquet(f"{out}/metrics").groupBy("message_type").agg(F.sum("messages").alias("n")).collect()}
    assert totals == {"ADT": 1, "ORU": 1, None: 1}


def test_bad_lines_are_set_aside(spark):
    out = run_folder(spark, "test_stream_bad")
    landing = _local(f"{out}/landing")
    # The middle line is deliberately cut, made up for the test.
    _write(landing, "a.json", [_msg(1), '{"message_id":"MSG00', _msg(2)])
    got = ingest_with_quarantine(spark, landing, f"{out}/ingest")
    rows = sorted(got.collect(), key=lambda r: (r.bad_line is not None, r.message_id or ""))
    assert [r.message_id for r in rows[:2]] == ["MSG0001", "MSG0002"]
    assert rows[2].message_id is None and rows[2].bad_line == '{"message_id":"MSG00'


def test_watermark_drops_only_messages_behind_it(spark):
    from carelake.streaming.operators import windowed_counts_with_watermark
    from carelake.streaming.sinks import append_files
    out = run_folder(spark, "test_stream_watermark")
    landing = _local(f"{out}/landing")
    on_time = [dict(_msg(i), event_time=f"2024-01-01T10:{m:02d}:00") for i, m in enumerate((0, 0, 5, 30))]
    _write(landing, "1.json", on_time)
    late = [dict(_msg(10), event_time="2024-01-01T10:01:00"), dict(_msg(11), event_time="2024-01-01T10:31:00"),
            dict(_msg(12), event_time="2024-01-01T11:00:00")]
    stream = message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, max_files_per_trigger=1)
    counts = windowed_counts_with_watermark(stream, delay="10 minutes")
    q = append_files(counts, f"{out}/sink", f"{out}/_ck")
    run_to_end(q)
    _write(landing, "2.json", late)
    run_to_end(append_files(windowed_counts_with_watermark(
        message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, max_files_per_trigger=1), delay="10 minutes"),
        f"{out}/sink", f"{out}/_ck"))
    got = {str(r.window_start)[11:16]: r.messages for r in spark.read.parquet(f"{out}/sink").collect()}
    assert got.get("10:00") == 2 and got.get("10:05") == 1
    assert "10:01" not in got


def test_continuous_ingest_stops_after_its_run_time(spark):
    out = run_folder(spark, "test_stream_continuous")
    landing = _local(f"{out}/landing")
    _write(landing, "a.json", [_msg(1), _msg(2)])
    _write(landing, "b.json", [_msg(3)])
    got = ingest_landing(spark, landing, f"{out}/events", f"{out}/_ck", max_files_per_trigger=1, run_seconds=8)
    assert sorted(r.message_id for r in got.collect()) == ["MSG0001", "MSG0002", "MSG0003"]


def test_latest_value_per_key_across_batches(spark):
    from carelake.streaming.sinks import read_latest
    out = run_folder(spark, "test_stream_latest")
    rows = [(0, "A", 1), (0, "B", 5), (1, "A", 2), (2, None, 7), (3, None, 8), (3, "B", 6)]
    df = spark.createDataFrame(rows, "batch_id int, k string, v long")
    for batch in range(4):
        df.filter(f"batch_id = {batch}").write.parquet(f"{out}/{batch}")
    got = {r.k: r.v for r in read_latest(spark, out, ["k"], ["k", "v"]).collect()}
    assert got == {"A": 2, "B": 6, None: 8}


def test_windowed_counts_exact_across_batches(spark):
    from carelake.streaming.operators import messages_per_minute
    from carelake.streaming.sinks import live_deltas, read_latest, upsert_table
    out = run_folder(spark, "test_stream_minutes")
    landing = _local(f"{out}/landing")
    first = [dict(_msg(1), event_time="2024-01-01T10:00:05"), dict(_msg(2), event_time="2024-01-01T10:00:50")]
    second = [dict(_msg(1), event_time="2024-01-01T10:00:05"), dict(_msg(3), event_time="2024-01-01T10:00:59Z"),
              dict(_msg(4), event_time="2024-01-01T10:01:00"), dict(_msg(5), event_time="not-a-time")]
    _write(landing, "1.json", first)
    _write(landing, "2.json", second)
    stream = message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, max_files_per_trigger=1)
    run_to_end(upsert_table(messages_per_minute(stream), f"{out}/sink", f"{out}/_ck", ["window_start", "message_type"]))
    assert len(live_deltas(spark, f"{out}/sink")) == 2
    got = {str(r.window_start)[11:16]: r.messages for r in read_latest(
        spark, f"{out}/sink", ["window_start", "message_type"], ["window_start", "message_type", "messages"]).collect()}
    assert got == {"10:00": 3, "10:01": 1}


def test_folding_deltas_keeps_latest_values(spark):
    from carelake.streaming.operators import messages_per_minute
    from carelake.streaming.sinks import live_deltas, read_latest, upsert_table
    out = run_folder(spark, "test_stream_fold")
    landing = _local(f"{out}/landing")
    for i in range(4):
        _write(landing, f"{i}.json", [dict(_msg(10 + i), event_time=f"2024-01-01T10:0{i % 2}:00"), dict(_msg(1), event_time="2024-01-01T10:00:30")])
    stream = message_stream(spark, landing, MESSAGE_PAYLOAD_SCHEMA, max_files_per_trigger=1)
    keys = ["window_start", "message_type"]
    run_to_end(upsert_table(messages_per_minute(stream), f"{out}/sink", f"{out}/_ck", keys, fold_every=2))
    assert [os.path.basename(d).lstrip("0") for d in live_deltas(spark, f"{out}/sink")] == ["2-folded", "3"]
    got = {str(r.window_start)[11:16]: r.messages for r in read_latest(spark, f"{out}/sink", keys, keys + ["messages"]).collect()}
    assert got == {"10:00": 3, "10:01": 2}


def test_bounded_dedup_drops_redeliveries_within_horizon(spark):
    from carelake.streaming.operators import first_delivery_within
    from carelake.streaming.sinks import append_files
    from carelake.sources.schemas import MESSAGE_SCHEMA
    out = run_folder(spark, "test_stream_bounded_dedup")
    landing = _local(f"{out}/landing")
    _write(landing, "1.json", [dict(_msg(1), received_at="2024-01-01T00:00:10Z"), dict(_msg(2), received_at="2024-01-01T00:00:20Z")])
    _write(landing, "2.json", [dict(_msg(1), received_at="2024-01-01T02:00:00Z"), dict(_msg(3), received_at="2024-01-01T02:00:05Z")])
    stream = message_stream(spark, landing, MESSAGE_SCHEMA, max_files_per_trigger=1)
    run_to_end(append_files(first_delivery_within(stream, "1 day"), f"{out}/sink", f"{out}/_ck"))
    got = sorted(r.message_id for r in spark.read.parquet(f"{out}/sink").collect())
    assert got == ["MSG0001", "MSG0002", "MSG0003"]


def test_ingest_keeps_every_message_of_a_table_in_parts(spark, sf001):
    root = run_folder(spark, "test_stream_parts")
    given = spark.read.parquet(f"{sf001}/hl7_messages.parquet").limit(500)
    given.repartition(3).write.parquet(f"{root}/hl7_messages.parquet")
    payload = [f.name for f in MESSAGE_PAYLOAD_SCHEMA.fields]
    got = stream_jobs.stream_hl7_ingest(spark, root)
    order = lambda rows: sorted(map(str, rows))
    assert order(got.select(*payload).collect()) == order(spark.read.parquet(f"{root}/hl7_messages.parquet").select(*payload).collect())
    assert got.filter(F.col("_ingested_at").isNull()).count() == 0


def test_high_risk_arrivals_alert_once(spark):
    # Made-up messages: a redelivery, two facilities (one null), a padded type, other types and patients.
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [("M1", "x", "P1", " adt ", "H1", at(5)), ("M1", "x", "P1", "ADT", "H1", at(3)), ("M1", None, "P1", "ADT", None, at(9)),
            ("M2", "x", "P1", "ORU", "H1", at(1)), ("M3", "x", "P2", "ADT", "H1", at(1)), ("M4", "x", None, "ADT", "H1", at(1))]
    out = run_folder(spark, "test_stream_arrivals")
    schema = "message_id string, event_time string, patient_id string, message_type string, facility string, received_at timestamp"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{out}/in")
    alerts = spark.createDataFrame([("P1", 90, "call")], "patient_id string, risk_score int, alert string")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{out}/in")
    keys = ["message_id", "patient_id", "facility"]
    run_to_end(upsert_table(high_risk_arrivals(stream, alerts), f"{out}/alerts", f"{out}/_ck", keys))
    got = read_latest(spark, f"{out}/alerts", keys, [*keys, "received_at", "risk_score", "alert"]).collect()
    assert sorted(map(tuple, got), key=str) == [("M1", "P1", "H1", at(3), 90, "call"), ("M1", "P1", None, at(9), 90, "call")]


def _batches(checkpoint):
    return len(glob.glob(f"{_local(checkpoint)}/sources/0/[0-9]*"))


@pytest.mark.parametrize("job", [
    "stream_messages_per_minute",
    "stream_latency_per_hour",
    "stream_high_risk_arrivals",
    "stream_patient_last_seen",
    "stream_dedup_messages",
    "stream_silent_facilities",
    "stream_late_message_drop",
])
def test_small_files_share_a_batch(spark, sf001, job):
    root = _local(run_folder(spark, "test_stream_small_files"))
    os.makedirs(root)
    for name in os.listdir(sf001):
        if name != "hl7_messages.parquet":
            os.symlink(f"{sf001}/{name}", f"{root}/{name}")
    spark.read.parquet(f"{sf001}/hl7_messages.parquet").limit(60).repartition(6).write.parquet(f"{root}/hl7_messages.parquet")
    before = set(glob.glob(f"{_local(workspace(spark))}/{job}/*"))
    getattr(stream_jobs, job)(spark, root)
    (run,) = set(glob.glob(f"{_local(workspace(spark))}/{job}/*")) - before
    assert _batches(f"{run}/_checkpoint") == 1


@pytest.mark.parametrize("ingest", ["events", "quarantine"])
def test_small_landing_files_share_a_batch(spark, ingest):
    out = run_folder(spark, "test_stream_small_landing")
    for i in range(6):
        # The last line is deliberately cut, made up for the test.
        _write(_local(f"{out}/landing"), f"{i}.json", [_msg(i)] + ['{"message_id":"MSG00'] * (ingest == "quarantine" and i == 5))
    if ingest == "events":
        got = ingest_landing(spark, f"{out}/landing", f"{out}/in/events", f"{out}/in/_checkpoint")
    else:
        got = ingest_with_quarantine(spark, f"{out}/landing", f"{out}/in")
    assert got.filter("message_id is not null").count() == 6
    assert _batches(f"{out}/in/_checkpoint") == 1


def test_batches_are_limited_by_bytes(spark):
    out = run_folder(spark, "test_stream_bytes")
    for i in range(4):
        _write(_local(f"{out}/landing"), f"{i}.json", [_msg(i)])
    size = os.path.getsize(_local(f"{out}/landing/0.json"))
    stream = message_stream(spark, f"{out}/landing", MESSAGE_PAYLOAD_SCHEMA, max_bytes_per_trigger=2 * size)
    run_to_end(per_batch_table(stream, f"{out}/metrics", f"{out}/_checkpoint", batch_type_counts))
    assert _batches(f"{out}/_checkpoint") == 2

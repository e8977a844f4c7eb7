"""Streaming jobs on small landing folders the tests write, one file per
micro-batch: late records, re-deliveries across batches and replays."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone


from streamflat.session import prepare_session
from streamflat.sources.stream import stream_scan
from streamflat.streaming import jobs

RECORD_SCHEMA = "seq_no long, stream_name string, shard_id string, partition_key string, arrival_ts timestamp, payload string"
T0 = datetime(2026, 3, 8, 10, 0, tzinfo=timezone.utc)


def record(seq, minute, event_type="play", udid="d1", arrival_minute=None, event_id=None):
    """A made-up telemetry record for the test."""
    ms = int((T0 + timedelta(minutes=minute)).timestamp() * 1000)
    payload = json.dumps({"eventId": event_id or f"e{seq}", "eventType": event_type, "udid": udid, "timestamp": ms})
    arrival = T0 + timedelta(minutes=arrival_minute if arrival_minute is not None else minute, seconds=1)
    return (seq, "s1", "shard-0", udid, arrival, payload)


def land(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def open_stream(spark, folder):
    return stream_scan(spark, folder, spark.createDataFrame([], RECORD_SCHEMA).schema, max_files_per_trigger=1)


def test_redeliveries_across_batches_count_once(spark):
    prepare_session(spark)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a, b = record(1, 0, event_id="x"), record(2, 1, event_id="x")
    land(spark, f"{work}/landing", [[a, b], [a, record(3, 2)]])
    changes = jobs.event_id_changes(open_stream(spark, f"{work}/landing"))
    jobs.await_completion(jobs.start_upsert_query(changes, f"{work}/log", f"{work}/cp"))
    got = {r.eventid: (r.seq_no, r.copies) for r in jobs.read_latest(spark, f"{work}/log", ["eventid"]).collect()}
    assert got == {"x": (1, 2), "e3": (3, 1)}


def test_replayed_batch_replaces_its_output(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = jobs.batch_folder_writer(f"{work}/out")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([(3, "c")], "k long, v string"), 1)
    assert sorted(r.k for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2, 3]


def test_compacted_log_reads_the_same(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = jobs.batch_folder_writer(f"{work}/log")
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    jobs.compact_upsert_log(spark, f"{work}/log", ["k"], f"{work}/snap1")
    write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, n long"), 2)
    plain = sorted(map(tuple, jobs.read_latest(spark, f"{work}/log", ["k"]).collect()))
    compacted = sorted(map(tuple, jobs.read_latest(spark, f"{work}/log", ["k"], snapshot=f"{work}/snap1").collect()))
    assert plain == compacted == [("a", 2), ("b", 5), ("c", 1)]
    jobs.compact_upsert_log(spark, f"{work}/log", ["k"], f"{work}/snap2", previous=f"{work}/snap1")
    again = sorted(map(tuple, jobs.read_latest(spark, f"{work}/log", ["k"], snapshot=f"{work}/snap2").collect()))
    assert again == plain

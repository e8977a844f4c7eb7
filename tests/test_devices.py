"""Histories of devices, micro-batches and outputs against plain versions in Python."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import numpy as np
import pyarrow.parquet as pq

from streamflat.plans import devices, load_tests
from tests.conftest import data_dir

HOUR = 3_600_000
EVENTS = ("seq_no long, eventid string, udid string, timestamp long, eventtype string, errorcode string, connectivity string, "
          "mediaid long, action string")


def made_up_events(seed: int, n: int = 1500) -> list[tuple]:
    """Events of a few devices, one of them with most rows, over many hours, with ties,
    missing fields and repeated event ids."""
    random = np.random.default_rng(seed)
    kinds, actions = ["error", "network", "playback", "playback", "playback", "other", "Error", None], ["start", "end", "buffering", "bitrate_change", "pause", None]
    pick = lambda values, chances=None: values[random.choice(len(values), p=chances)]
    return [(i, pick([None, f"e{random.integers(n // 2)}", f"u{i}"]), pick(["hot", "a", "b", "B", "", None], [0.7, 0.1, 0.05, 0.05, 0.05, 0.05]),
             pick([int(random.integers(-3 * HOUR, 90 * HOUR)) // 60_000 * 60_000, None], [0.95, 0.05]), pick(kinds), pick(["E1", None]),
             pick(["online", None]), pick([i, None]), pick(actions)) for i in range(n)]


def in_order(events: list[tuple]) -> dict[str, list[tuple]]:
    histories: dict[str, list[tuple]] = {}
    for event in sorted((e for e in events if e[2] and e[3] is not None), key=lambda e: (e[3], e[0])):
        histories.setdefault(event[2], []).append(event)
    return histories


def test_errors_find_the_last_earlier_records(spark):
    # The quiet device was last connected years before its error.
    events = made_up_events(1) + [(9000, None, "quiet", 5, "network", None, None, 1, None), (9001, None, "quiet", 10**12, "error", "E2", "x", 1, None),
                                  (9002, None, "edge", -2**63, "playback", None, None, None, None), (9003, None, "edge", 2**63 - 1, "error", None, None, 1, None)]
    expected = []
    for udid, history in in_order(events).items():
        network = playback = (None, None)
        for seq_no, _, _, timestamp, kind, code, connectivity, mediaid, _ in history:
            if kind == "error":
                expected.append((seq_no, udid, timestamp, code, *network, *playback))
            network = (seq_no, connectivity) if kind == "network" else network
            playback = (seq_no, mediaid) if kind == "playback" else playback
    found = devices.errors_in_context(spark.createDataFrame(events, EVENTS)).collect()
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def test_viewings_cross_hours_and_leave_out_retries(spark):
    events = made_up_events(2) + [(9000, None, "long", 0, "playback", None, None, 7, "start"), (9001, None, "long", 400 * HOUR, "playback", None, None, 8, "buffering"),
                                  (9002, None, "long", 900 * HOUR, "playback", None, None, 8, "end"), (9003, None, "long", 901 * HOUR, "playback", None, None, 8, "buffering")]
    first = {}
    for event in events:
        if event[1] is not None:
            first[event[1]] = min(first.get(event[1], event[0]), event[0])
    expected = []
    for udid, history in in_order([e for e in events if e[1] is None or first[e[1]] == e[0]]).items():
        viewing = None
        for seq_no, _, _, timestamp, kind, _, _, mediaid, action in history:
            if kind != "playback":
                continue
            if action == "start":
                viewing = [seq_no, udid, timestamp, mediaid, 0, 0, 0, False, 0]
                expected.append(viewing)
            if viewing:
                viewing[4:] = [viewing[4] + 1, viewing[5] + (action == "buffering"), viewing[6] + (action == "bitrate_change"), action == "end", timestamp - viewing[2]]
                viewing = None if action == "end" else viewing
    found = devices.viewings(spark.createDataFrame(events, EVENTS)).collect()
    assert len(expected) > 50 and sorted(map(str, map(tuple, found))) == sorted(str(tuple(v)) for v in expected)


def test_batches_show_the_last_report_and_the_offered_rate(spark):
    base, batches = data_dir("sf0.01"), {}
    for row in pq.read_table(f"{base}/stream_progress_reports.parquet").to_pylist():
        try:
            report = json.loads(row["report"])
            start = datetime.fromisoformat(report["timestamp"])
            key = (row["app_id"], row["stream_name"], int(report["batchId"]))
        except (ValueError, KeyError, TypeError):
            continue
        batches[key] = max(batches.get(key, (start, -1, None)), (start, row["report_id"], report), key=lambda b: b[:2])
    utc = lambda ts: ts.replace(tzinfo=timezone.utc) if ts else None
    steps = [(r.stream, utc(r.start_ts), utc(r.end_ts), r.rate) for r in load_tests.run_ledger(spark, base).collect()]
    found = {(r.app_id, r.stream_name, r.batch_id): r for r in load_tests.event_log_batch_durations(spark, base).collect()}
    assert found.keys() == batches.keys()
    for key, (start, _, report) in batches.items():
        state, row = report.get("stateOperators"), found[key]
        rates = [rate for stream, begin, end, rate in steps if stream == key[1] and end and begin <= start < end]
        assert (utc(row.batch_start), row.num_input_rows, row.trigger_ms) == (start, report.get("numInputRows"), report.get("durationMs", {}).get("triggerExecution"))
        assert row.processed_rows_per_second == report.get("processedRowsPerSecond") and row.offered_rate == (sum(rates) if rates else None)
        assert row.state_rows == (sum(o["numRowsTotal"] for o in state) if state else None)

"""Single records with extreme numbers or names, which must not fail or change a job."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from streamflat.plans import telemetry
from streamflat.session import prepare_session, work_path
from tests.conftest import data_dir

LEAST, MOST = -2**63, 2**63 - 1


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with made-up records of the smallest and largest numbers."""
    prepare_session(spark)
    payloads = [{"udid": "d", "timestamp": t, "sequenceId": s, "eventType": "play"} for t, s in [(LEAST, "0"), (MOST, str(MOST)), (0, "1"), (MOST + 1, "2" * 30)]]
    payloads += [{"udid": "", "timestamp": 5, "event.mediaId": 1, "event": {"mediaId": 2, "new": {"a.b": None}}}]
    at = datetime(2026, 3, 2, 12)
    rows = [(i, "s", "shard-0", "k", at, json.dumps(p)) for i, p in enumerate(payloads)]
    base = work_path(spark, "extreme")
    spark.createDataFrame(rows, "seq_no long, stream_name string, shard_id string, partition_key string, arrival_ts timestamp, payload string").write.parquet(f"{base}/telemetry_records.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/catalog_columns.parquet").write.parquet(f"{base}/catalog_columns.parquet")
    return base


def test_lags_of_extreme_event_times(spark, tables):
    arrival = int(telemetry.late_and_early_records(spark, tables).where("seq_no = 2").first().delay_ms)
    found = {r.seq_no: (r.udid, r.delay_ms, r.kind) for r in telemetry.late_and_early_records(spark, tables).collect()}
    assert found == {0: ("d", MOST, "late"), 1: ("d", arrival - MOST, "early"), 2: ("d", arrival, "late"), 4: ("", arrival - 5, "late")}
    minute, = telemetry.end_to_end_latency_per_minute(spark, tables).collect()
    assert (minute.records, minute.max_lag_ms) == (4, MOST)
    assert telemetry.approx_latency_percentiles(spark, tables).first().records == 4


def test_gaps_between_extreme_sequence_numbers(spark, tables):
    device, = telemetry.sequence_gaps_per_device(spark, tables).collect()
    assert tuple(device) == ("d", 0, MOST, 3, MOST - 2)


@pytest.mark.parametrize("query", ["device_sessions", "event_type_counts_per_minute", "distinct_devices_per_hour", "device_latest_attributes",
                                   "device_firmware_history", "error_rate_by_firmware"])
def test_other_jobs_survive_them(spark, tables, query):
    assert getattr(telemetry, query)(spark, tables).collect() is not None

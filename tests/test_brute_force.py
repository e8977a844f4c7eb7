"""Jobs without an SQL statement, checked against plain-Python versions that
read the same tables record by record, and approximate jobs against their
stated error bounds."""

from __future__ import annotations

import calendar
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from streamflat.plans import telemetry
from tests.conftest import data_dir

WS = " \t\n\r"
INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def load_doc(payload: str):
    """The payload as a Python object when it is exactly one JSON object."""
    text = payload.strip(WS)
    if not text.startswith("{"):
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def stream_records(folder: str):
    table = pq.read_table(f"{data_dir(folder)}/telemetry_records.parquet").to_pylist()
    seen = {}
    for row in table:
        seen.setdefault(row["seq_no"], row)
    return list(seen.values())


def declared(folder: str, table: str):
    rows = pq.read_table(f"{data_dir(folder)}/catalog_columns.parquet").to_pylist()
    cols = sorted({(r["position"], r["column_name"], r["data_type"]) for r in rows if r["table_name"] == table})
    out = []
    for _, name, dtype in cols:
        if dtype.startswith("struct<"):
            for part in dtype[len("struct<"):-1].split(","):
                child, ctype = part.split(":")
                out.append(((name, child), ctype))
        else:
            out.append(((name,), dtype))
    return out


def lookup(doc, keys):
    """(present, value) of a nested key, walking only objects."""
    value = doc
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return False, None
        value = value[key]
    return True, value


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


@pytest.fixture(scope="module")
def records():
    return stream_records("sf0.01")


def decoded_leaf(v, dtype):
    if v is None:
        return None
    if dtype == "bigint":
        return v if is_int(v) else None
    if dtype == "float":
        return float(v) if is_number(v) else None
    if isinstance(v, str):
        return v
    if isinstance(v, (bool, int, float)):
        return json.dumps(v)
    return None


def kind_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "struct"


def merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    return "string"


def exact_devices(records):
    groups = defaultdict(set)
    for r in records:
        d = load_doc(r["payload"])
        if d is None:
            continue
        udid, ts = d.get("udid"), d.get("timestamp")
        if isinstance(udid, str) and udid and is_int(ts):
            groups[(r["stream_name"], ts // 3_600_000)].add(udid)
    return groups


def hour_of(ts) -> int:
    """Epoch hour of a timestamp collected from a UTC session (naive datetime)."""
    return calendar.timegm(ts.timetuple()) // 3600


def test_approx_distinct_devices_within_bound(spark, records):
    exact = {k: len(v) for k, v in exact_devices(records).items()}
    got = {
        (r.stream_name, hour_of(r.window_start)): r.approx_devices
        for r in telemetry.approx_distinct_devices_per_hour(spark, data_dir("sf0.01")).collect()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1 if n < 20 else 0, round(0.05 * n))


def test_approx_percentiles_within_rank_bounds(spark, records):
    lags = defaultdict(list)
    for r in records:
        d = load_doc(r["payload"])
        if d is None or not is_int(d.get("timestamp")):
            continue
        arrival_ms = int(r["arrival_ts"].timestamp() * 1000)
        lags[(r["stream_name"], arrival_ms // 3_600_000)].append(arrival_ms - d["timestamp"])
    rows = telemetry.approx_latency_percentiles(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(lags)
    for r in rows:
        key = (r.stream_name, hour_of(r.window_start))
        values = sorted(lags[key])
        n = len(values)
        assert r.records == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]


def test_heavy_hitters_within_bounds(spark, records):
    counts = defaultdict(Counter)
    for r in records:
        d = load_doc(r["payload"])
        if d is None:
            continue
        udid = d.get("udid")
        if isinstance(udid, str) and udid:
            counts[r["stream_name"]][udid] += 1
    got = {(r.stream_name, r.udid): r.approx_records for r in telemetry.approx_heavy_hitter_devices(spark, data_dir("sf0.01")).collect()}
    for stream, per_device in counts.items():
        n = sum(per_device.values())
        for udid, c in per_device.items():
            if c >= 0.01 * n:
                assert (stream, udid) in got
            if (stream, udid) in got:
                assert c >= 0.009 * n
                assert abs(got[(stream, udid)] - c) <= 0.001 * n

"""Ramp-log parsing on made-up log files: CRLF line ends, a host that
stopped inside a step, a file collected twice, and stray lines."""

from __future__ import annotations

from datetime import datetime, timezone

from streamflat.plans.load_tests import parse_blocks, ramp_outcome, ramp_steps
from streamflat.session import prepare_session

# Made-up producer logs for the test.
LOG_A = (
    "nohup: ignoring input\n"
    "Benchmark started at Sun Mar  8 09:27:47 UTC 2026:\n\n"
    "PRODUCER_RPS_MIN=100\nPRODUCER_RPS_MAX=300\nPRODUCER_RPS_STEP=100\n\n\n"
    "Status: SUCCESS\nArgs: s1 zone-a 1800 100\nStart Time: Sun Mar  8 09:28:51 UTC 2026\nEnd Time: Sun Mar  8 09:59:07 UTC 2026\n\n\n"
    "Status: FAIL\nArgs: s1 zone-a 1800 200\nStart Time: Sun Mar  8 10:09:21 UTC 2026\nEnd Time: Sun Mar  8 10:39:31 UTC 2026\n\n\n"
    "Status: SUCCESS\nArgs: s1 zone-a 1800 300\nStart Time: Sun Mar  8 10:49:59 UTC 2026\n"
)
LOG_B = LOG_A.replace("\n", "\r\n").replace("FAIL", "SUCCESS")


def test_blocks_parse_dates_and_missing_end(spark):
    prepare_session(spark)
    logs = spark.createDataFrame(
        [(1, "h1", "/a", LOG_A), (2, "h2", "/b", LOG_B), (3, "h1", "/a-copy", LOG_A)],
        "log_id long, host string, file_path string, content string",
    )
    blocks = parse_blocks(logs).drop("log_id").dropDuplicates(["host", "stream", "start_ts"])
    rows = sorted(blocks.collect(), key=lambda r: (r.host, r.step))
    assert len(rows) == 6
    first = rows[0]
    assert (first.status, first.stream, first.region, first.seconds, first.rate) == ("SUCCESS", "s1", "zone-a", 1800, 100)
    assert first.start_ts.replace(tzinfo=timezone.utc) == datetime(2026, 3, 8, 9, 28, 51, tzinfo=timezone.utc)
    assert first.started.replace(tzinfo=timezone.utc) == datetime(2026, 3, 8, 9, 27, 47, tzinfo=timezone.utc)
    assert rows[2].end_ts is None and rows[5].end_ts is None

    steps = ramp_steps(blocks).collect()
    by_step = {r.step: r for r in steps}
    assert by_step[0].offered_rate == 200 and by_step[1].offered_rate == 400
    assert by_step[1].all_succeeded is False and by_step[2].all_succeeded is False


def test_ramp_outcome(spark):
    assessed = spark.createDataFrame(
        [("s", 0, 0, 10, True), ("s", 0, 1, 20, True), ("s", 0, 2, 30, False), ("s", 0, 3, 40, True),
         ("t", 0, 0, 5, False), ("u", 0, 0, 7, True), ("u", 0, 1, 9, True)],
        "stream string, started int, step int, offered_rate long, healthy boolean",
    )
    got = {r.stream: (r.steps, r.sustained_rate, r.first_unhealthy_rate) for r in ramp_outcome(assessed).collect()}
    assert got == {"s": (4, 20, 30), "t": (1, None, 5), "u": (2, 9, None)}

"""Operators against brute-force versions on small built rows, including a
key holding most rows and rows that cross chunk and bucket borders."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamflat.operators.intervals import interval_join
from streamflat.operators.ranking import top_k_per_group
from streamflat.operators.sessions import sessionize


def brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    gap = 1000
    events = []
    for _ in range(400):
        events.append(("hot", rng.randrange(0, 60_000)))
    for key in ("a", "b", None):
        for _ in range(20):
            events.append((key, rng.randrange(0, 60_000)))
    events += [("edge", 9_999), ("edge", 10_000), ("edge", 11_001), ("edge", 11_001)]
    df = spark.createDataFrame(events, "k string, t long").where(F.col("k").isNotNull())
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", gap, chunk_ms=2_500).collect())
    want = brute_sessions([e for e in events if e[0] is not None], gap)
    assert got == want


def test_top_k_matches_plain_ranking(spark):
    rng = random.Random(3)
    rows = [("g1" if i % 3 else "g2", f"k{rng.randrange(200)}", rng.randrange(20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, key string, n int")
    order = [F.col("n").desc(), F.col("key").asc()]
    got = top_k_per_group(df, ["g"], order, 5, split_by=["key"], splits=7)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_interval_join_finds_every_containing_interval(spark):
    base = datetime(2026, 3, 8, tzinfo=timezone.utc)
    points = spark.createDataFrame(
        [("s1", base + timedelta(minutes=m)) for m in range(0, 600, 7)]
        + [("s2", base + timedelta(minutes=5)), ("s2", base + timedelta(hours=10, milliseconds=200))],
        "key string, ts timestamp",
    )
    intervals = spark.createDataFrame(
        [
            ("r1", "s1", base, base + timedelta(hours=2, minutes=30)),
            ("r2", "s1", base + timedelta(hours=2), None),
            ("r3", "s2", base + timedelta(hours=1), base + timedelta(hours=2)),
            ("r4", "s2", base + timedelta(hours=9), base + timedelta(hours=10, milliseconds=500)),
        ],
        "run string, stream string, start timestamp, end timestamp",
    )
    found = [r.run for r in interval_join(points, intervals, "key", "stream", "ts", "start", "end").collect()]
    assert {run: found.count(run) for run in found} == {
        "r1": len(range(0, 150, 7)), "r2": len([m for m in range(0, 600, 7) if m >= 120]), "r4": 1,
    }

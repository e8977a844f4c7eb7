"""Start positions, and archives by hour: backfilled and compacted."""

from __future__ import annotations

import glob
import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from streamflat.session import prepare_session, work_path
from streamflat.sinks import archive
from streamflat.sources.tables import  read_table


def local(path: str) -> str:
    return path.removeprefix("file:")


def files(path: str) -> dict[str, bytes]:
    return {name: open(name, "rb").read() for name in glob.glob(f"{local(path)}/**/part-*", recursive=True)}


def hourly(spark, hours: list[int], text: str):
    start = datetime(2026, 3, 1)
    return spark.createDataFrame([(i, start + timedelta(hours=h, minutes=i), text) for i, h in enumerate(hours)], "id long, at timestamp, text string")


def test_only_hours_with_new_rows_are_replaced(spark):
    prepare_session(spark)
    path = work_path(spark, "hours")
    archive.write_hours(hourly(spark, [0, 0, 1, 2, 30], "old"), path, "at")
    before = files(path)
    for _ in range(2):
        archive.write_hours(hourly(spark, [1, 1], "new"), path, "at")
        rows = archive.read_hours(spark, path, ["text"]).groupBy("hour_start", "text").count().collect()
        found = {(int((r.hour_start - datetime(2026, 3, 1)).total_seconds()) // 3600, r.text): r["count"] for r in rows}
        assert found == {(0, "old"): 2, (1, "new"): 2, (2, "old"): 1, (30, "old"): 1}
    after = files(path)
    untouched = {name for name in before if "hour_start=2026-03-01-01" not in name}
    assert len(untouched) >= 3 and all(after[name] == before[name] for name in untouched)


@pytest.mark.parametrize("file_bytes", [archive.FILE_BYTES, 4_000])
def test_compaction_keeps_every_record_in_few_files(spark, file_bytes):
    work, kinds = work_path(spark, "compaction"), ["a", "b", None]
    rows = [(i % 300, f"text {i % 7}" if i % 11 else None, kinds[i % 10 % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, "id int, text string, kind string")
    df.repartition(12).write.partitionBy("kind").json(f"{work}/old")
    old = spark.read.schema(df.schema).json(f"{work}/old")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as for more data
    archive.compact(old, ["kind"], f"{work}/new", file_bytes=file_bytes)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    new = spark.read.schema(df.schema).json(f"{work}/new")
    assert Counter(map(tuple, new.collect())) == Counter(rows)
    planned = {r.kind: -(-r.bytes // file_bytes) for r in archive.folder_files(old, ["kind"]).collect()}
    found = {r.kind: r.files for r in archive.folder_files(new, ["kind"]).collect()}
    assert set(found) == set(kinds) and all(1 <= found[kind] <= planned[kind] for kind in kinds)
    assert (max(found.values()) == 1) == (file_bytes == archive.FILE_BYTES)


def test_compaction_writes_far_less_than_it_reads(spark):
    work = work_path(spark, "compressed")
    hourly(spark, [i % 3 for i in range(600)], "some text " * 20).withColumn("kind", F.col("id") % 2).write.partitionBy("kind").json(f"{work}/old")
    old = spark.read.json(f"{work}/old")
    archive.compact(old, ["kind"], f"{work}/new")
    new = spark.read.schema(old.schema).json(f"{work}/new")
    assert sorted(map(tuple, new.collect())) == sorted(map(tuple, old.collect()))
    before, after = (sum(r.bytes for r in archive.folder_files(df, ["kind"]).collect()) for df in (old, new))
    assert after < before / 3

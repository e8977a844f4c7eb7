"""Cases in which records, fields or results could be lost without an error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.plans import job_runs
from streamflat.sources.stream import stream_scan
from streamflat.sources.tables import table_path
from streamflat.streaming.flatten import drop_redeliveries
from tests.conftest import data_dir


def test_records_of_a_lagging_shard_are_kept(spark, tmp_path):
    folder, schema = str(tmp_path / "in"), "seq_no long, arrival_ts timestamp"
    for numbers, hour in ([1, 2], "12"), ([3, 3], "13"), ([4, 1], "02"):
        rows = [(n, "2026-03-02 12:00:00" if n == 1 else f"2026-03-02 {hour}:00:00") for n in numbers]
        batch = spark.createDataFrame(rows, "seq_no long, ts string").select("seq_no", F.to_timestamp("ts").alias("arrival_ts"))
        batch.coalesce(1).write.mode("append").parquet(folder)
    records = stream_scan(spark, folder, batch.schema, max_files_per_trigger=1)
    query = (drop_redeliveries(records).writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.seq_no for r in spark.read.schema(schema).parquet(str(tmp_path / "out")).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), (' {"a":[1,2]} ', True), ('{"a":1}] junk {"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}{"b":2}', False),
])
def test_only_one_whole_object_is_a_document(spark, text, whole):
    row = spark.createDataFrame([(text,)], "p string").select(J.parse_document(F.col("p")).isNotNull(), J.malformed_reason(F.col("p"))).first()
    assert row[0] == whole and (row[1] is None) == whole


def test_broken_arrays_are_not_json(spark):
    assert spark.createDataFrame([("1],[2",)], "p string").select(J.malformed_reason(F.col("p"))).first()[0] == "not_json"


def test_runs_that_restart_each_other_raise(spark, tmp_path):
    runs = spark.read.parquet(table_path(data_dir("sf0.001"), "job_runs")).limit(1)
    pair = runs.withColumns({"job_run_id": F.lit("a"), "previous_run_id": F.lit("b")}).union(
        runs.withColumns({"job_run_id": F.lit("b"), "previous_run_id": F.lit("a")}))
    pair.write.parquet(table_path(str(tmp_path), "job_runs"))
    with pytest.raises(ValueError, match="restarted after"):
        job_runs.run_restart_chains(spark, str(tmp_path))

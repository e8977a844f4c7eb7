"""Plan shape of the hot paths: decode and flatten run in one stage without
Python or an exchange, and scans read only the columns a job uses."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.operators.asof import with_last_earlier
from streamflat.plans import telemetry
from streamflat.session import prepare_session
from streamflat.sources.catalog import telemetry_schemas
from streamflat.sources.tables import read_table
from streamflat.streaming.flatten import flatten_records
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_exchange_or_python(spark):
    base = data_dir("sf0.01")
    prepare_session(spark)
    wire, out = telemetry_schemas(spark, read_table(spark, base, "catalog_columns"))
    records = spark.read.parquet(f"{base}/telemetry_records.parquet")
    flat = flatten_records(records, wire, out)
    plan = plan_text(flat)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark):
    base = data_dir("sf0.01")
    df = telemetry.end_to_end_latency_per_minute(spark, base)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    assert "shard_id" not in scan[0] and "partition_key" not in scan[0]


def test_dedupe_shuffle_carries_no_payload(spark):
    base = data_dir("sf0.01")
    df = telemetry.distinct_devices_per_hour(spark, base)
    plan = plan_text(df.select(F.col("records")))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "payload" not in line


def test_each_payload_is_parsed_once(spark):
    prepare_session(spark)
    rows = spark.range(3).selectExpr("id AS seq_no", "'{\"a\": 1}' || id AS payload")
    plan = plan_text(J.with_document(rows, ["seq_no"]).where(J.integer_field(F.col("doc"), "a") > 0))
    assert plan.lower().count("parsejson") == 1, plan


def evaluated(spark, run) -> int:
    """How many rows `run` has made of the ten in the table that it is given."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def number(i):
        made.add(1)
        return i

    run(spark.range(10, numPartitions=2).select(number("id").alias("id")))
    return made.value


def test_events_are_made_once_to_find_earlier_values(spark):
    def run(rows):
        events = rows.selectExpr("'k' AS key", "id AS at", "id AS tie", "id AS value")
        assert {(r.at, r.last_value) for r in with_last_earlier(events, "key", "at", "tie", ["value"], 3).collect()} == {(i, i - 1 if i else None) for i in range(10)}

    assert evaluated(spark, run) == 10

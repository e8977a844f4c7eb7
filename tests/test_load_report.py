"""The load-test report agrees with the jobs it is built from."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamflat.plans import job_runs, load_tests
from tests.conftest import data_dir


def test_report_agrees_with_ledger_and_sustained_rate(spark):
    base = data_dir("sf0.01")
    report = load_tests.load_test_report(spark, base).collect()
    sustained = {(r.stream, r.started): (r.steps, r.sustained_rate, r.first_unhealthy_rate)
                 for r in load_tests.sustained_rate(spark, base).collect()}
    ledger = load_tests.run_ledger(spark, base).collect()

    per_ramp = defaultdict(list)
    for r in report:
        per_ramp[(r.stream, r.started)].append(r)
    assert set(per_ramp) == set(sustained)
    for key, steps in per_ramp.items():
        n, rate, first_bad = sustained[key]
        assert len(steps) == n
        assert {(s.sustained_rate, s.first_unhealthy_rate) for s in steps} == {(rate, first_bad)}

    offered = sum(r.offered_rate for r in report)
    assert offered == sum(r.rate for r in ledger)
    for r in report:
        if r.max_lag_ms is not None and r.healthy:
            assert r.max_lag_ms <= load_tests.MAX_HEALTHY_LAG_MS


def test_report_takes_job_figures_of_the_streams_own_runs(spark, tmp_path):
    """Another stream's run is made up, with the same samples at far greater values,
    which must stay out."""
    for table in Path(data_dir("sf0.01")).glob("*.parquet"):
        if table.stem not in ("job_runs", "metric_points"):
            (tmp_path / table.name).symlink_to(table)
    runs = spark.read.parquet(data_dir("sf0.01") + "/job_runs.parquet")
    other = runs.limit(1).withColumns({"job_run_id": F.lit("other"), "arguments": F.lit('{"--STREAM_NAME": "another"}')})
    runs.union(other).write.parquet(f"{tmp_path}/job_runs.parquet")
    points = spark.read.parquet(data_dir("sf0.01") + "/metric_points.parquet")
    dimensions = F.expr("array(named_struct('name', 'JobRunId', 'value', 'other'))")
    copies = points.where("namespace = 'job'").withColumns({"dimensions": dimensions, "value": F.col("value") + 1000})
    points.union(copies).write.parquet(f"{tmp_path}/metric_points.parquet")
    base = str(tmp_path)
    points = pd.read_parquet(f"{base}/metric_points.parquet")
    heap = points[(points.namespace == "job") & (points.metric_name == "driver.jvm.heap.usage") & points.value.notna()]
    runs = {r.job_run_id: r.stream for r in job_runs.runs_by_stream(spark, base).collect()}
    samples = {(runs.get({d["name"]: d["value"] for d in dims}.get("JobRunId")), run_dims, ts, value)
               for dims, ts, value in zip(heap.dimensions, heap.ts, heap.value) for run_dims in [str(dims)]}
    report = load_tests.load_test_report(spark, base).toPandas()
    assert report["avg_driver_heap"].notna().any() and runs["other"] == "another"
    for row in report[report["interval_end"].notna()].itertuples():
        own = [value for stream, _, ts, value in samples if stream == row.stream and row.interval_start <= ts < row.interval_end]
        assert (sum(own) / len(own) == pytest.approx(row.avg_driver_heap)) if own else pd.isna(row.avg_driver_heap)

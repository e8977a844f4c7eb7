"""Reading the project's tables, each stored as `<base>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_RECORDS = "telemetry_records"
METRIC_POINTS = "metric_points"
PRODUCER_LOGS = "producer_logs"
SPARK_EVENT_LINES = "spark_event_lines"
STREAM_PROGRESS_REPORTS = "stream_progress_reports"
JOB_RUNS = "job_runs"
CATALOG_COLUMNS = "catalog_columns"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON or log text that every job parses; parsing is
# the expensive step, so it must run on all cores.
PARSED_TABLES = (TELEMETRY_RECORDS, SPARK_EVENT_LINES, STREAM_PROGRESS_REPORTS, PRODUCER_LOGS)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into
    the scan.  Text-bearing tables are spread over all cores when the scan
    itself yields fewer splits (see spread_small_input)."""
    df = spark.read.parquet(table_path(base, name))
    return spread_small_input(spark, df) if name in PARSED_TABLES else df


def spread_small_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin an input over the cluster's cores when it has fewer
    partitions than cores.

    A large input is already split by the file scan and passes unchanged.  A
    small one, or one stored as a single row group or unsplittable file,
    would otherwise parse every payload in one task.  Counting partitions
    only plans the scan; no job runs.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) leave the input as it is.
        return df
    return df.repartition(cores) if splits < cores else df

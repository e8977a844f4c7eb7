"""The engine's event log: one JSON object per line, with an `Event` field.

A line is readable when it is one JSON object whose `Event` is a string.
Fields are read from the parsed VARIANT by path; missing or mistyped fields
are null and skipped by sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.session import prepare_session
from streamflat.sources.tables import SPARK_EVENT_LINES, read_table

TASK_END = "SparkListenerTaskEnd"


def event_lines(spark: SparkSession, base: str) -> DataFrame:
    """app_id, line_id, the parsed line `doc` (null when not one JSON object)
    and its `event` name (null when the line is unreadable)."""
    prepare_session(spark)
    lines = read_table(spark, base, SPARK_EVENT_LINES)
    parsed = J.parsed_once(lines, ["app_id", "line_id"], {"doc": J.parse_document(F.col("line"))})
    return parsed.withColumn("event", J.string_field(F.col("doc"), "Event"))


def task_end_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per task-end line that carries a `Task Metrics` object."""
    lines = event_lines(spark, base).where(F.col("event") == TASK_END)
    d = F.col("doc")
    metrics_kind = J.json_kind(J.field(d, "Task Metrics"))
    rows = lines.where(metrics_kind.startswith("OBJECT")).select(
        "app_id",
        "line_id",
        J.epoch_millis_to_timestamp(J.number_field(d, "Task Info", "Finish Time")).alias("finish_ts"),
        J.number_field(d, "Task Metrics", "Input Metrics", "Bytes Read").alias("bytes_read"),
        J.number_field(d, "Task Metrics", "Input Metrics", "Records Read").alias("records_read"),
        J.number_field(d, "Task Metrics", "Output Metrics", "Bytes Written").alias("bytes_written"),
        J.number_field(d, "Task Metrics", "Output Metrics", "Records Written").alias("records_written"),
        J.number_field(d, "Task Metrics", "Executor CPU Time").alias("cpu_time_ns"),
        J.number_field(d, "Task Executor Metrics", "JVMHeapMemory").alias("heap_bytes"),
    )
    return rows


def event_log_task_totals_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per application and finish minute: tasks, bytes and records in and out,
    executor CPU time and the peak JVM heap."""
    tasks = task_end_rows(spark, base).where(F.col("finish_ts").isNotNull())
    return tasks.groupBy("app_id", F.window("finish_ts", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("bytes_read").alias("bytes_read"),
        F.sum("records_read").alias("records_read"),
        F.sum("bytes_written").alias("bytes_written"),
        F.sum("records_written").alias("records_written"),
        F.sum("cpu_time_ns").alias("cpu_time_ns"),
        F.max("heap_bytes").alias("max_heap_bytes"),
    )


def event_log_app_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per application: lines, unreadable lines, completed stages, executors
    added and removed, successful and failed tasks, and whether it ended."""
    lines = event_lines(spark, base)
    ev = F.col("event")
    reason = J.string_field(F.col("doc"), "Task End Reason", "Reason")
    task_end = ev == TASK_END

    def count_of(cond):
        return F.count(F.when(cond, 1))

    return lines.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_of(ev.isNull()).alias("bad_lines"),
        count_of(ev == "SparkListenerStageCompleted").alias("completed_stages"),
        count_of(ev == "SparkListenerExecutorAdded").alias("executors_added"),
        count_of(ev == "SparkListenerExecutorRemoved").alias("executors_removed"),
        count_of(task_end & F.coalesce(reason == "Success", F.lit(False))).alias("tasks_ok"),
        count_of(task_end & ~F.coalesce(reason == "Success", F.lit(False))).alias("tasks_failed"),
        F.coalesce(F.bool_or(ev == "SparkListenerApplicationEnd"), F.lit(False)).alias("ended"),
    )


def event_log_stream_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per application and micro-batch: input rows and the progress time."""
    lines = event_lines(spark, base).where(F.col("doc").isNotNull() & F.col("event").endswith("QueryProgressEvent"))
    d = F.col("doc")
    progress = lines.where(J.json_kind(J.field(d, "progress")).startswith("OBJECT")).select(
        "app_id",
        J.number_field(d, "progress", "batchId").alias("batch_id"),
        J.number_field(d, "progress", "numInputRows").alias("num_input_rows"),
        J.string_field(d, "progress", "timestamp").try_cast("timestamp").alias("progress_ts"),
    ).where(F.col("batch_id").isNotNull())
    return progress.groupBy("app_id", "batch_id").agg(
        F.sum("num_input_rows").alias("num_input_rows"),
        F.max("progress_ts").alias("progress_ts"),
    )


# ---------------------------------------------------------------- SQL statements of the same results
# Independent DuckDB statements over the event-log view; the tests compare them.

EVENT_LOG_APP_SUMMARY_SQL = r"""
WITH l AS (
  SELECT app_id, line,
    CASE WHEN json_valid(trim(line)) AND left(trim(line), 1) = '{' AND json_type(trim(line), '$.Event') = 'VARCHAR'
         THEN json_extract_string(trim(line), '$.Event') END AS event,
    trim(line) AS txt
  FROM spark_event_lines
)
SELECT app_id, count(*) AS lines, count(*) FILTER (WHERE event IS NULL) AS bad_lines,
  count(*) FILTER (WHERE event = 'SparkListenerStageCompleted') AS completed_stages,
  count(*) FILTER (WHERE event = 'SparkListenerExecutorAdded') AS executors_added,
  count(*) FILTER (WHERE event = 'SparkListenerExecutorRemoved') AS executors_removed,
  count(*) FILTER (WHERE event = 'SparkListenerTaskEnd'
    AND json_extract_string(txt, '$."Task End Reason".Reason') IS NOT DISTINCT FROM 'Success'
    AND json_type(txt, '$."Task End Reason".Reason') = 'VARCHAR') AS tasks_ok,
  count(*) FILTER (WHERE event = 'SparkListenerTaskEnd' AND NOT (
    coalesce(json_type(txt, '$."Task End Reason".Reason') = 'VARCHAR'
      AND json_extract_string(txt, '$."Task End Reason".Reason') = 'Success', false))) AS tasks_failed,
  coalesce(bool_or(event = 'SparkListenerApplicationEnd'), false) AS ended
FROM l GROUP BY app_id
"""

EVENT_LOG_TASK_TOTALS_PER_MINUTE_SQL = r"""
WITH l AS (
  SELECT app_id, trim(line) AS txt FROM spark_event_lines
  WHERE json_valid(trim(line)) AND left(trim(line), 1) = '{'
),
t AS (
  SELECT app_id,
    TRY_CAST(json_extract(txt, '$."Task Info"."Finish Time"') AS BIGINT) AS finish_ms,
    TRY_CAST(json_extract(txt, '$."Task Metrics"."Input Metrics"."Bytes Read"') AS BIGINT) AS bytes_read,
    TRY_CAST(json_extract(txt, '$."Task Metrics"."Input Metrics"."Records Read"') AS BIGINT) AS records_read,
    TRY_CAST(json_extract(txt, '$."Task Metrics"."Output Metrics"."Bytes Written"') AS BIGINT) AS bytes_written,
    TRY_CAST(json_extract(txt, '$."Task Metrics"."Output Metrics"."Records Written"') AS BIGINT) AS records_written,
    TRY_CAST(json_extract(txt, '$."Task Metrics"."Executor CPU Time"') AS BIGINT) AS cpu_time_ns,
    TRY_CAST(json_extract(txt, '$."Task Executor Metrics".JVMHeapMemory') AS BIGINT) AS heap
  FROM l
  WHERE json_extract_string(txt, '$.Event') = 'SparkListenerTaskEnd' AND json_type(txt, '$.Event') = 'VARCHAR'
    AND json_type(txt, '$."Task Metrics"') = 'OBJECT'
)
SELECT app_id, epoch_ms(finish_ms // 60000 * 60000) AS window_start, count(*) AS tasks,
  CAST(sum(bytes_read) AS BIGINT) AS bytes_read, CAST(sum(records_read) AS BIGINT) AS records_read,
  CAST(sum(bytes_written) AS BIGINT) AS bytes_written, CAST(sum(records_written) AS BIGINT) AS records_written,
  CAST(sum(cpu_time_ns) AS BIGINT) AS cpu_time_ns, max(heap) AS max_heap_bytes
FROM t WHERE finish_ms IS NOT NULL GROUP BY ALL
"""

EVENT_LOG_STREAM_PROGRESS_SQL = r"""
WITH l AS (
  SELECT app_id, trim(line) AS txt FROM spark_event_lines
  WHERE json_valid(trim(line)) AND left(trim(line), 1) = '{'
),
p AS (
  SELECT app_id,
    TRY_CAST(json_extract(txt, '$.progress.batchId') AS BIGINT) AS batch_id,
    TRY_CAST(json_extract(txt, '$.progress.numInputRows') AS BIGINT) AS num_input_rows,
    TRY_CAST(json_extract_string(txt, '$.progress.timestamp') AS TIMESTAMPTZ) AS progress_ts
  FROM l
  WHERE json_type(txt, '$.Event') = 'VARCHAR' AND json_extract_string(txt, '$.Event') LIKE '%QueryProgressEvent'
    AND json_type(txt, '$.progress') = 'OBJECT'
)
SELECT app_id, batch_id, CAST(sum(num_input_rows) AS BIGINT) AS num_input_rows, max(progress_ts) AS progress_ts
FROM p WHERE batch_id IS NOT NULL GROUP BY ALL
"""

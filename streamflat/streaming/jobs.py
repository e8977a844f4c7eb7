"""Structured Streaming jobs over the record stream.

Every job takes a streaming DataFrame of records (seq_no, stream_name,
shard_id, partition_key, arrival_ts, payload), removes re-deliveries by their
sequence number, and writes through a sink that survives
restarts: a file sink (each batch committed once) or a per-batch writer that
overwrites the batch's own folder, so a replayed batch replaces its output.

Keyed state (per event id, per device, per minute) lives in the streaming
state store; each micro-batch appends the keys it changed to an *upsert log*
(`<path>/batch_id=N`), and readers take the newest row per key.  The log can
be compacted into a snapshot by the same read.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamflat.functions import json as J
from streamflat.operators.records import FIELD_EXTRACTORS
from streamflat.session import state_partitions
from streamflat.sinks.files import hourly_partition_columns, stream_to_files
from streamflat.streaming.flatten import drop_redeliveries, flatten_records


def typed_stream(records: DataFrame, *fields: str, dedupe: bool = True) -> DataFrame:
    """Typed payload fields (see streamflat.operators.records), then
    re-deliveries removed unless `dedupe` is False; works on streaming and
    batch frames.  Fields are projected map-side first, so the de-duplication
    shuffle carries them instead of payloads."""
    base = [c for c in ("seq_no", "stream_name", "shard_id", "partition_key", "arrival_ts") if c in records.columns]
    with_doc = J.with_document(records, base)
    typed = with_doc.select(
        *base,
        F.col("doc").isNotNull().alias("decodable"),
        *[FIELD_EXTRACTORS[name](F.col("doc")).alias(name) for name in fields],
    )
    return drop_redeliveries(typed) if dedupe else typed


def _start(writer, spark: SparkSession) -> StreamingQuery:
    """Start a streaming writer with one state partition per core (see state_partitions)."""
    with state_partitions(spark):
        return writer.start()


def await_completion(query: StreamingQuery) -> None:
    """Block until a finite (availableNow) query ends; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# ---------------------------------------------------------------- upsert logs

def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to `<path>/batch_id=N`,
    replacing that folder when the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def start_upsert_query(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream the changed rows of a streaming aggregation into an upsert log."""
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(path))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, changes.sparkSession)


def _log_since_snapshot(spark: SparkSession, path: str, snapshot: str | None) -> DataFrame:
    """Upsert-log rows newer than a snapshot, together with the snapshot's rows."""
    log = spark.read.parquet(path)
    if snapshot is None:
        return log
    snap = spark.read.parquet(snapshot)
    upto = snap.agg(F.max("batch_id")).first()[0]
    recent = log.where(F.col("batch_id") > F.lit(upto if upto is not None else -1))
    return snap.unionByName(recent.select(*snap.columns))


def _newest_per_key(log: DataFrame, keys: list[str], keep_batch: bool) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    batch = [F.col("_l.batch_id").alias("batch_id")] if keep_batch else []
    return latest.select(*keys, *batch, *[F.col(f"_l.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The newest row per key of an upsert log (the current table).

    With `snapshot` (written by compact_upsert_log), only the log batches
    after the snapshot are read besides it, so reads stay proportional to the
    table plus recent changes rather than to the whole history."""
    return _newest_per_key(_log_since_snapshot(spark, path, snapshot), keys, keep_batch=False)


def compact_upsert_log(spark: SparkSession, path: str, keys: list[str], snapshot: str, previous: str | None = None) -> None:
    """Write the current table of an upsert log to `snapshot`, keeping each
    row's batch_id; `previous` is the last snapshot, if any.  Log batches up
    to the snapshot's newest batch_id can then be dropped by retention."""
    current = _newest_per_key(_log_since_snapshot(spark, path, previous), keys, keep_batch=True)
    current.write.mode("overwrite").parquet(snapshot)


# ---------------------------------------------------------------- keyed state jobs

def event_type_count_changes(records: DataFrame) -> DataFrame:
    """Running record counts per event-time minute and event type.

    No watermark: a late record updates its minute whenever it arrives, and
    the minute's new count is emitted in update mode."""
    typed = typed_stream(records, "event_ts", "eventtype").where(F.col("event_ts").isNotNull())
    return typed.groupBy(F.window("event_ts", "1 minute").start.alias("window_start"), "eventtype").agg(
        F.count(F.lit(1)).alias("records")
    )


def event_id_changes(records: DataFrame) -> DataFrame:
    """Per event id: the smallest seq_no seen so far and how many stream records carried it."""
    typed = typed_stream(records, "eventid").where(F.col("eventid").isNotNull())
    return typed.groupBy("eventid").agg(F.min("seq_no").alias("seq_no"), F.count(F.lit(1)).alias("copies"))


def device_attribute_changes(records: DataFrame, wire: T.StructType, out: T.StructType) -> DataFrame:
    """Per device, the attributes of its latest record (greatest event time,
    then seq_no).  Taking the maximum means an older record arriving late
    never overwrites a newer one."""
    from streamflat.operators.nested import decode_flat, quote_name
    from streamflat.plans.telemetry import ATTRIBUTE_LEAVES

    flat = decode_flat(records, wire, out, carry=("seq_no", "arrival_ts"), keep_doc=True)
    typed = drop_redeliveries(flat.select(
        "seq_no",
        "arrival_ts",
        J.nonempty_string_field(F.col("doc"), "udid").alias("udid"),
        J.integer_field(F.col("doc"), "timestamp").alias("event_ms"),
        *[F.col(quote_name(path)).alias(name) for path, name in ATTRIBUTE_LEAVES.items()],
    )).where(F.col("udid").isNotNull() & F.col("event_ms").isNotNull())
    latest = typed.groupBy("udid").agg(
        F.max(F.struct("event_ms", "seq_no", "firmware", "osversion", "devicemodel", "app_version")).alias("_l")
    )
    return latest.select(
        "udid",
        J.epoch_millis_to_timestamp(F.col("_l.event_ms")).alias("last_event_ts"),
        F.col("_l.firmware").alias("firmware"),
        F.col("_l.osversion").alias("osversion"),
        F.col("_l.devicemodel").alias("devicemodel"),
        F.col("_l.app_version").alias("app_version"),
    )


def watermarked_type_counts(records: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute event-type counts that are final once emitted.

    The watermark trails the latest event time by `lateness`; a minute is
    emitted once when the watermark passes its end, and records for minutes
    already behind the watermark are dropped (append mode)."""
    typed = typed_stream(records, "event_ts", "eventtype", dedupe=False).where(F.col("event_ts").isNotNull())
    return (
        typed.withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["seq_no"])
        .groupBy(F.window("event_ts", "1 minute").alias("w"), "eventtype")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "eventtype", "records")
    )


def session_changes(records: DataFrame, gap: str = "30 minutes", lateness: str = "2 hours") -> DataFrame:
    """Device sessions closed as event time passes (append mode).

    A session is emitted once the watermark (latest event time minus
    `lateness`) passes its end plus the gap; records behind the watermark
    are dropped, so this continuous form trades completeness for bounded
    state.  The batch job in streamflat.plans.telemetry is exact."""
    typed = typed_stream(records, "udid", "event_ts", dedupe=False).where(
        F.col("udid").isNotNull() & F.col("event_ts").isNotNull()
    )
    return (
        typed.withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["seq_no"])
        .groupBy("udid", F.session_window("event_ts", gap).alias("s"))
        .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"))
        .select("udid", "session_start", "session_end", "events")
    )


# ---------------------------------------------------------------- file-sink jobs

def archive_hourly(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive decodable records as JSON under year=/month=/day=/hour= folders.

    The hour comes from the record's event time, or its arrival time when it
    has none, never from the clock, so a replayed record lands in the same folder."""
    deduped = drop_redeliveries(records)
    decodable = J.with_document(
        deduped, ["seq_no", "stream_name", "shard_id", "partition_key", "arrival_ts", "payload"], name="_doc"
    ).where(F.col("_doc").isNotNull())
    when = F.coalesce(J.epoch_millis_to_timestamp(J.integer_field(F.col("_doc"), "timestamp")), F.col("arrival_ts"))
    archived = decodable.withColumn("_when", when).select(
        "seq_no", "stream_name", "shard_id", "partition_key", "arrival_ts", "payload", *hourly_partition_columns("_when")
    )
    return stream_to_files(archived, "json", output, checkpoint, partition_by=("year", "month", "day", "hour"), trigger=trigger)


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])


def sink_by_event_type(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write decodable records to one folder per event type (as sent; a
    missing, empty or non-string type goes to the null partition)."""
    deduped = drop_redeliveries(records)
    decodable = J.with_document(deduped, ["seq_no", "arrival_ts", "payload"], name="_doc").where(F.col("_doc").isNotNull())
    typed = decodable.select(
        "seq_no", "arrival_ts", "payload", J.nonempty_string_field(F.col("_doc"), "eventType").alias("eventtype")
    )
    return stream_to_files(typed, "parquet", output, checkpoint, partition_by=("eventtype",), trigger=trigger)


BY_TYPE_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("eventtype", T.StringType()),
])


def quarantine_and_flatten(
    records: DataFrame,
    wire: T.StructType,
    out: T.StructType,
    quarantine: str,
    flat_output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One pass over each micro-batch: undecodable records (with the reason)
    go to the quarantine table, decodable ones to the flat CSV output.

    Both writes go to `batch_id=N` folders, so a replayed batch replaces
    its own output in both places."""
    from streamflat.sinks.files import CSV_OPTIONS

    reason = J.malformed_reason(F.col("payload"))
    deduped = drop_redeliveries(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.select("seq_no", "stream_name", "arrival_ts", "payload", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            flat = flatten_records(batch, wire, out)
            flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{flat_output}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        deduped.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, records.sparkSession)


def idempotent_flatten(
    records: DataFrame,
    wire: T.StructType,
    out: T.StructType,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The flatten job through a per-batch writer that knows its batch id:
    batch N replaces `<output>/batch_id=N`, so replaying it adds no rows."""
    flat = flatten_records(drop_redeliveries(records), wire, out)
    writer = (
        flat.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(output))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, records.sparkSession)


# ---------------------------------------------------------------- per-batch metrics and schemas

BATCH_METRICS = ("input_rows", "output_rows", "bad_records", "duration_ms")


def observed_flatten(
    spark: SparkSession,
    records: DataFrame,
    wire: T.StructType,
    out: T.StructType,
    output: str,
    metrics_path: str,
    checkpoint: str,
    job_name: str = "flatten",
    trigger: dict | None = None,
) -> StreamingQuery:
    """The flatten job, also emitting one metric sample per batch and measure.

    Input, output and bad-record counts are observed during the batch's own
    write (no second pass); the duration is the batch's wall time.  Samples
    take the shape of the metric table: ts, namespace 'job', metric_name,
    dimensions (JobName, BatchId), value, unit."""
    from pyspark.sql import Observation

    doc_ok = J.parse_document(F.col("payload")).isNotNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        observation = Observation(f"batch_{batch_id}")
        observed = batch.observe(
            observation,
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(doc_ok, 1)).alias("output_rows"),
            F.count(F.when(~doc_ok, 1)).alias("bad_records"),
        )
        flatten_records(observed, wire, out).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        measured = observation.get
        measured["duration_ms"] = int((time.time() - started) * 1000)
        units = {"input_rows": "Count", "output_rows": "Count", "bad_records": "Count", "duration_ms": "Milliseconds"}
        rows = [
            (name, float(measured.get(name) or 0), units[name])
            for name in BATCH_METRICS
        ]
        samples = spark.createDataFrame(rows, "metric_name string, value double, unit string").select(
            F.current_timestamp().alias("ts"),
            F.lit("job").alias("namespace"),
            F.concat(F.lit("batch."), F.col("metric_name")).alias("metric_name"),
            F.array(
                F.struct(F.lit("JobName").alias("name"), F.lit(job_name).alias("value")),
                F.struct(F.lit("BatchId").alias("name"), F.lit(str(batch_id)).alias("value")),
            ).alias("dimensions"),
            "value",
            "unit",
        )
        samples.write.mode("overwrite").parquet(f"{metrics_path}/batch_id={batch_id}")

    writer = (
        drop_redeliveries(records).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, spark)


def batch_schema_inspector(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """For each micro-batch, infer one schema from its decodable payloads and
    record it as (leaf path, type) rows under `<output>/batch_id=N`."""
    from streamflat.plans.schemas import inferred_leaf_rows

    def write(batch: DataFrame, batch_id: int) -> None:
        inferred_leaf_rows(batch.sparkSession, batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        drop_redeliveries(records).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, records.sparkSession)


# ---------------------------------------------------------------- sessions from a point log

def device_points(records: DataFrame) -> DataFrame:
    """(seq_no, udid, event_ms) of each stream record with a device and an event time."""
    typed = typed_stream(records, "udid", "event_ms")
    return typed.where(F.col("udid").isNotNull() & F.col("event_ms").isNotNull()).select("seq_no", "udid", "event_ms")


def start_point_log(points: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's device points to `<path>/batch_id=N` (replay-safe)."""
    writer = (
        points.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(path))
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start(writer, points.sparkSession)


def sessions_from_point_log(spark: SparkSession, path: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Exact gap sessions over every point logged so far, whatever order the
    records arrived in; a copy logged twice (same seq_no) counts once."""
    from streamflat.operators.sessions import sessionize

    points = spark.read.parquet(path).select("seq_no", "udid", "event_ms").distinct()
    sessions = sessionize(points.select("udid", "event_ms"), "udid", "event_ms", gap_ms)
    return sessions.select(
        "udid",
        J.epoch_millis_to_timestamp(F.col("start_ms")).alias("session_start"),
        J.epoch_millis_to_timestamp(F.col("end_ms")).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
    )

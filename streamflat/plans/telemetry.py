"""Analytics over the telemetry record table.

Conventions shared by every job here:
- a stream record is one `seq_no` (re-delivered copies count once);
- a payload is decodable when, without surrounding white space, it is one
  JSON object; payload fields are read with exact-case keys and by JSON type;
- event time is the top-level `timestamp` when it is a JSON integer, read as
  epoch milliseconds in UTC;
- buckets are tumbling, aligned to the epoch and half-open; empty buckets
  give no row.

Each job projects the typed fields it needs before removing re-deliveries,
so no shuffle carries whole payloads unless the result needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.operators.nested import decode_flat, quote_name
from streamflat.operators.ranking import top_k_per_group
from streamflat.operators.records import arrival_millis, lag_millis, typed_records
from streamflat.operators.sessions import sessionize
from streamflat.session import prepare_session
from streamflat.sources.catalog import telemetry_schemas
from streamflat.sources.tables import CATALOG_COLUMNS, JOB_RUNS, TELEMETRY_RECORDS, read_table

MINUTE = "1 minute"
HOUR = "1 hour"


def _records(spark: SparkSession, base: str, *fields: str) -> DataFrame:
    prepare_session(spark)
    return typed_records(read_table(spark, base, TELEMETRY_RECORDS), *fields)


def _window_start(ts: str, width: str):
    return F.window(F.col(ts), width).start


# ---------------------------------------------------------------- devices

def distinct_devices_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active devices and stream records per stream and event-time hour."""
    r = _records(spark, base, "udid", "event_ts").where(F.col("udid").isNotNull() & F.col("event_ts").isNotNull())
    return r.groupBy("stream_name", _window_start("event_ts", HOUR).alias("window_start")).agg(
        F.count_distinct("udid").alias("devices"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_distinct_devices_per_hour(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Like distinct_devices_per_hour, with a HyperLogLog++ device estimate:
    a fixed few kilobytes of state per group however many devices it sees."""
    r = _records(spark, base, "udid", "event_ts").where(F.col("udid").isNotNull() & F.col("event_ts").isNotNull())
    return r.groupBy("stream_name", _window_start("event_ts", HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("udid", rsd).alias("approx_devices"),
    )


def approx_heavy_hitter_devices(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least `share` of their stream's records.

    Counts per (stream, device) are combined map-side before the shuffle, so
    every task holds bounded state; the counts returned are exact, which is
    within any error budget.  Stream totals are one row per stream.
    """
    r = _records(spark, base, "udid").where(F.col("udid").isNotNull())
    per_device = r.groupBy("stream_name", "udid").agg(F.count(F.lit(1)).alias("approx_records"))
    totals = r.groupBy("stream_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_device.join(totals, "stream_name")
        .where(F.col("approx_records") >= F.lit(share) * F.col("_n"))
        .select("stream_name", "udid", "approx_records")
    )


def device_firmware_history(spark: SparkSession, base: str) -> DataFrame:
    """When each firmware version was first and last seen on each device."""
    r = _records(spark, base, "udid", "firmware", "event_ts").where(
        F.col("udid").isNotNull() & F.col("firmware").isNotNull() & F.col("event_ts").isNotNull()
    )
    return r.groupBy("udid", "firmware").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
    )


def device_sessions(spark: SparkSession, base: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Activity sessions per device, ending after `gap_ms` without an event."""
    r = _records(spark, base, "udid", "event_ms", "event_ts").where(
        F.col("udid").isNotNull() & F.col("event_ts").isNotNull()
    )
    s = sessionize(r.select("udid", "event_ms"), "udid", "event_ms", gap_ms)
    return s.select(
        "udid",
        J.epoch_millis_to_timestamp(F.col("start_ms")).alias("session_start"),
        J.epoch_millis_to_timestamp(F.col("end_ms")).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
    )


def sequence_gaps_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in each device's sequence numbers: sent but never received."""
    r = _records(spark, base, "udid", "sequence_no").where(F.col("udid").isNotNull() & F.col("sequence_no").isNotNull())
    g = r.groupBy("udid").agg(
        F.min("sequence_no").alias("min_seq"),
        F.max("sequence_no").alias("max_seq"),
        F.count_distinct("sequence_no").alias("distinct_seq"),
    )
    return g.withColumn("missing", F.col("max_seq") - F.col("distinct_seq") - F.col("min_seq") + 1)


def device_latest_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Each device's latest attributes: the record with the greatest event time
    (then seq_no) wins, decoded as the flatten job decodes it."""
    prepare_session(spark)
    catalog = read_table(spark, base, CATALOG_COLUMNS)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    return latest_attributes(typed_attribute_records(spark, raw, catalog))


def typed_attribute_records(spark: SparkSession, raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records with device, event time and the attributes kept per device."""
    wire, out = telemetry_schemas(spark, catalog)
    flat = decode_flat(raw, wire, out, keep_doc=True)
    typed = flat.select(
        "seq_no",
        J.nonempty_string_field(F.col("doc"), "udid").alias("udid"),
        J.integer_field(F.col("doc"), "timestamp").alias("event_ms"),
        *[F.col(quote_name(path)).alias(name) for path, name in ATTRIBUTE_LEAVES.items()],
    )
    return typed.where(F.col("udid").isNotNull() & F.col("event_ms").isNotNull())


# Flat columns kept as a device's attributes, and their output names.
ATTRIBUTE_LEAVES = {"firmware": "firmware", "osversion": "osversion", "devicemodel": "devicemodel", "appdata.version": "app_version"}


def latest_attributes(typed: DataFrame) -> DataFrame:
    """Reduce attribute records to one row per device (works on any batch)."""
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


# ---------------------------------------------------------------- latency and time

def end_to_end_latency_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """How long after the event each record reached the stream, per stream and
    arrival minute: records, maximum and mean lag in milliseconds."""
    r = _records(spark, base, "event_ms").where(F.col("event_ms").isNotNull())
    lag = lag_millis(F.col("arrival_ts"), F.col("event_ms"))
    return (
        r.withColumn("_lag", lag)
        .groupBy("stream_name", _window_start("arrival_ts", MINUTE).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max("_lag").alias("max_lag_ms"),
            F.avg("_lag").alias("avg_lag_ms"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile arrival lag per stream and arrival hour,
    from a bounded-size quantile summary per group."""
    r = _records(spark, base, "event_ms").where(F.col("event_ms").isNotNull())
    lag = lag_millis(F.col("arrival_ts"), F.col("event_ms")).cast("double")
    q = (
        r.withColumn("_lag", lag)
        .groupBy("stream_name", _window_start("arrival_ts", HOUR).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select(
        "stream_name", "window_start", "records",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def late_and_early_records(
    spark: SparkSession, base: str, late_ms: int = 600_000, early_ms: int = 60_000
) -> DataFrame:
    """Records whose event time is far behind arrival (late) or ahead of it (early)."""
    r = _records(spark, base, "event_ms", "event_ts", "udid_text").where(F.col("event_ms").isNotNull())
    delay = lag_millis(F.col("arrival_ts"), F.col("event_ms"))
    r = r.withColumn("delay_ms", delay)
    kind = F.when(F.col("delay_ms") > late_ms, "late").when(F.col("delay_ms") < -early_ms, "early")
    return (
        r.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("seq_no", F.col("udid_text").alias("udid"), "event_ts", "arrival_ts", "delay_ms", "kind")
    )


# ---------------------------------------------------------------- event types

def event_type_counts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Stream records per event-time minute and event type (as sent)."""
    r = _records(spark, base, "event_ts", "eventtype").where(F.col("event_ts").isNotNull())
    return event_type_minute_counts(r)


def event_type_minute_counts(r: DataFrame) -> DataFrame:
    return r.groupBy(_window_start("event_ts", MINUTE).alias("window_start"), "eventtype").agg(
        F.count(F.lit(1)).alias("records")
    )


def error_rate_by_firmware(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of error events per firmware version (null firmware is a group)."""
    r = _records(spark, base, "event_ts", "firmware", "eventtype").where(F.col("event_ts").isNotNull())
    g = r.groupBy("firmware", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("eventtype") == "error", 1)).alias("errors"),
    )
    return g.withColumn("error_share", F.col("errors") / F.col("records"))


def raw_event_type(doc_text) -> F.Column:
    """Value of the last top-level key equal to 'eventtype' ignoring case, when a string.

    Keys are read in text order from a map view of the object (the parsed
    VARIANT keeps only one of two keys that differ in case)."""
    entries = F.map_entries(F.from_json(doc_text, "map<string,variant>"))
    matching = F.filter(entries, lambda e: F.lower(e["key"]) == "eventtype")
    value = F.element_at(matching, -1)["value"]
    return F.when(
        (F.size(matching) > 0) & (J.json_kind(value) == "STRING"), value.cast("string")
    )


def event_type_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings of each event type and how many records use each."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    typed = J.parsed_once(
        raw, ["seq_no", J.trimmed(F.col("payload")).alias("_text")], {"_doc": J.parse_document(F.col("payload"))}
    ).where(F.col("_doc").isNotNull())
    typed = typed.select("seq_no", raw_event_type(F.col("_text")).alias("raw")).where(F.col("raw").isNotNull())
    typed = typed.distinct()
    normalized = F.lower(F.regexp_replace(F.col("raw"), r"^\s+|\s+$", ""))
    return typed.groupBy(normalized.alias("normalized"), "raw").agg(F.count(F.lit(1)).alias("records"))


def top_error_codes_by_model(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The `k` most frequent error codes per device model (null model is a group)."""
    prepare_session(spark)
    catalog = read_table(spark, base, CATALOG_COLUMNS)
    wire, out = telemetry_schemas(spark, catalog)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    typed = decode_flat(raw, wire, out).select(
        "seq_no",
        "devicemodel",
        "eventtype",
        F.col("`event.errorCode`").alias("errorcode"),
    ).distinct()
    errors = typed.where((F.col("eventtype") == "error") & F.col("errorcode").isNotNull())
    counts = errors.groupBy("devicemodel", "errorcode").agg(F.count(F.lit(1)).alias("records"))
    ranked = top_k_per_group(
        counts, ["devicemodel"], [F.col("records").desc(), F.col("errorcode").asc()], k, split_by=["errorcode"]
    )
    return ranked.select("devicemodel", "errorcode", "records", "rank")


# ---------------------------------------------------------------- stream shape

def shard_load_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records and payload bytes per shard and arrival minute, with each shard's
    share of its stream's records in that minute."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    r = raw.select("seq_no", "stream_name", "shard_id", "arrival_ts", F.octet_length("payload").alias("_bytes")).distinct()
    g = r.groupBy("stream_name", "shard_id", _window_start("arrival_ts", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )
    per_minute = Window.partitionBy("stream_name", "window_start")
    return g.withColumn("share", F.col("records") / F.sum("records").over(per_minute))


def hot_partition_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The `k` partition keys putting the most records on each stream, with their share."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    r = raw.select("seq_no", "stream_name", "partition_key").distinct()
    counts = r.groupBy("stream_name", "partition_key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("stream_name").agg(F.sum("records").alias("_total"))
    ranked = top_k_per_group(
        counts, ["stream_name"], [F.col("records").desc(), F.col("partition_key").asc()], k, split_by=["partition_key"]
    )
    return ranked.join(totals, "stream_name").select(
        "stream_name", "partition_key", "records", (F.col("records") / F.col("_total")).alias("share"), "rank"
    )


def preview_rows(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The first `n` stream records by arrival time, then seq_no, as received.

    Each of the n steps is one global minimum of (arrival_ts, seq_no) above
    the previous one: a map-side partial aggregate per task and no shuffle,
    and the filter on arrival_ts lets the scan skip row groups.  Copies of a
    record share its (arrival_ts, seq_no), so they never take a second place.
    """
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    keys = raw.select(F.unix_micros("arrival_ts").alias("us"), "seq_no")
    picked: list[tuple[int, int]] = []
    for _ in range(n):
        rest = keys
        if picked:
            last_us, last_seq = picked[-1]
            rest = keys.where(
                (F.col("us") > F.lit(last_us)) | ((F.col("us") == F.lit(last_us)) & (F.col("seq_no") > F.lit(last_seq)))
            )
        first = rest.agg(F.min(F.struct("us", "seq_no")).alias("m")).first()["m"]
        if first is None:
            break
        picked.append((first["us"], first["seq_no"]))
    chosen = spark.createDataFrame(picked, "us long, seq_no long")
    return (
        raw.join(F.broadcast(chosen), (raw["seq_no"] == chosen["seq_no"]) & (F.unix_micros(raw["arrival_ts"]) == chosen["us"]))
        .select(raw["seq_no"], raw["arrival_ts"], raw["payload"])
        .dropDuplicates(["seq_no"])
    )


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, with the reason."""
    reason = J.malformed_reason(F.col("payload"))
    return raw.select("seq_no", "stream_name", "arrival_ts", "payload", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_malformed_records(spark: SparkSession, base: str) -> DataFrame:
    """Stream records set aside because their payload is not one JSON object."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    return quarantined_records(raw).dropDuplicates(["seq_no"])


# ---------------------------------------------------------------- ids and copies

def dedupe_events_by_event_id(spark: SparkSession, base: str) -> DataFrame:
    """One row per event id: its first stream record and how many carried it."""
    r = _records(spark, base, "eventid").where(F.col("eventid").isNotNull())
    return event_id_summary(r)


def event_id_summary(r: DataFrame) -> DataFrame:
    return r.groupBy("eventid").agg(F.min("seq_no").alias("seq_no"), F.count(F.lit(1)).alias("copies"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Event ids carried by several stream records: copies, distinct bodies,
    first and last seq_no and the arrival spread.

    Bodies are compared by SHA-256 digest, so the shuffle carries 32 bytes per
    record instead of its payload."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    parsed = J.parsed_once(
        raw,
        ["seq_no", "arrival_ts", F.unhex(F.sha2(F.col("payload"), 256)).alias("_body")],
        {"_doc": J.parse_document(F.col("payload"))},
    )
    typed = parsed.select(
        "seq_no", "arrival_ts", "_body", J.string_field(F.col("_doc"), "eventId").alias("eventid")
    ).where(F.col("eventid").isNotNull()).distinct()
    g = typed.groupBy("eventid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_body").alias("bodies"),
        F.min("seq_no").alias("first_seq"),
        F.max("seq_no").alias("last_seq"),
        (arrival_millis(F.max("arrival_ts")) - arrival_millis(F.min("arrival_ts"))).alias("spread_ms"),
    )
    return g.where(F.col("copies") >= 2)


# ---------------------------------------------------------------- runs and positions

def records_seen_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Which stream records each job run processes.

    A fresh run starts at the latest position (its start time); a restarted
    run resumes where its predecessor's checkpoint stopped (the predecessor's
    end).  The run's window is half-open and open-ended while it runs.
    """
    from streamflat.operators.intervals import interval_join

    prepare_session(spark)
    runs = read_table(spark, base, JOB_RUNS)
    doc = F.try_parse_json(F.col("arguments"))
    prev = runs.select(F.col("job_run_id").alias("_prev_id"), F.col("completed_on").alias("_prev_end"))
    windows = (
        runs.select("job_run_id", "previous_run_id", "started_on", "completed_on",
                    J.string_field(doc, "--STREAM_NAME").alias("_stream"))
        .join(prev, F.col("previous_run_id") == F.col("_prev_id"), "left")
        .select(
            "job_run_id", "_stream",
            F.when(F.col("_prev_id").isNull(), F.col("started_on")).otherwise(F.col("_prev_end")).alias("_from"),
            F.col("completed_on").alias("_to"),
        )
        .where(F.col("_stream").isNotNull() & F.col("_from").isNotNull())
    )
    records = read_table(spark, base, TELEMETRY_RECORDS).select("seq_no", "stream_name", "arrival_ts").distinct()
    joined = interval_join(records, windows, "stream_name", "_stream", "arrival_ts", "_from", "_to")
    return joined.select("job_run_id", "seq_no")


# ---------------------------------------------------------------- arrays

def relationalize_arrays(spark: SparkSession, base: str, key: str = "tags") -> DataFrame:
    """The child table root_<key>: one row per element of a top-level array,
    keyed by the parent's seq_no and the element's zero-based position."""
    prepare_session(spark)
    raw = read_table(spark, base, TELEMETRY_RECORDS)
    parsed = J.parsed_once(raw, ["seq_no"], {"_doc": J.parse_document(F.col("payload"))})
    value = J.field(F.col("_doc"), key)
    arrays = parsed.select(
        "seq_no",
        F.when(J.json_kind(value).startswith("ARRAY"), value.cast("array<variant>")).alias("_arr"),
    ).where(F.col("_arr").isNotNull())
    exploded = arrays.select("seq_no", F.posexplode("_arr").alias("idx", "_v"))
    kind = J.json_kind(F.col("_v"))
    val = (
        F.when(kind == "STRING", F.col("_v").cast("string"))
        .when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(F.col("_v")))
    )
    return exploded.select("seq_no", F.col("idx").cast("int").alias("idx"), val.alias("val")).distinct()


# ---------------------------------------------------------------- SQL statements of the same results
# Independent statements of what several jobs above return, in DuckDB SQL over
# the tables registered as views under their names; the tests compare them.

STREAM_RECORDS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM telemetry_records),
t AS (SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM r),
v AS (SELECT *, json_valid(txt) AS ok FROM t),
d AS (SELECT seq_no, stream_name, shard_id, partition_key, arrival_ts, payload, txt
      FROM v WHERE ok AND left(txt, 1) = '{'),
f AS (
  SELECT *,
    CASE WHEN json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(txt, '$.timestamp') AS BIGINT) END AS event_ms,
    CASE WHEN json_type(txt, '$.udid') = 'VARCHAR' AND json_extract_string(txt, '$.udid') <> ''
         THEN json_extract_string(txt, '$.udid') END AS udid,
    CASE WHEN json_type(txt, '$.eventId') = 'VARCHAR' THEN json_extract_string(txt, '$.eventId') END AS eventid,
    CASE WHEN json_type(txt, '$.eventType') = 'VARCHAR' THEN json_extract_string(txt, '$.eventType') END AS eventtype,
    CASE WHEN json_type(txt, '$.firmware') = 'VARCHAR' THEN json_extract_string(txt, '$.firmware') END AS firmware,
    CASE WHEN json_type(txt, '$.sequenceId') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(txt, '$.sequenceId'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(txt, '$.sequenceId') AS BIGINT) END AS sequence_no,
    epoch_ms(arrival_ts) AS arrival_ms
  FROM d
)
"""

DISTINCT_DEVICES_PER_HOUR_SQL = STREAM_RECORDS_SQL + r"""
SELECT stream_name, epoch_ms(event_ms // 3600000 * 3600000) AS window_start,
       count(DISTINCT udid) AS devices, count(*) AS records
FROM f WHERE udid IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
"""

DEVICE_FIRMWARE_HISTORY_SQL = STREAM_RECORDS_SQL + r"""
SELECT udid, firmware, epoch_ms(min(event_ms)) AS first_seen, epoch_ms(max(event_ms)) AS last_seen, count(*) AS records
FROM f WHERE udid IS NOT NULL AND firmware IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
"""

SEQUENCE_GAPS_PER_DEVICE_SQL = STREAM_RECORDS_SQL + r"""
SELECT udid, min(sequence_no) AS min_seq, max(sequence_no) AS max_seq,
       count(DISTINCT sequence_no) AS distinct_seq,
       max(sequence_no) - min(sequence_no) + 1 - count(DISTINCT sequence_no) AS missing
FROM f WHERE udid IS NOT NULL AND sequence_no IS NOT NULL
GROUP BY ALL
"""

END_TO_END_LATENCY_PER_MINUTE_SQL = STREAM_RECORDS_SQL + r"""
SELECT stream_name, epoch_ms(arrival_ms // 60000 * 60000) AS window_start, count(*) AS records,
       max(arrival_ms - event_ms) AS max_lag_ms, avg(arrival_ms - event_ms) AS avg_lag_ms
FROM f WHERE event_ms IS NOT NULL
GROUP BY ALL
"""

LATE_AND_EARLY_RECORDS_SQL = STREAM_RECORDS_SQL + r"""
SELECT seq_no, udid_any AS udid, epoch_ms(event_ms) AS event_ts, arrival_ts,
       arrival_ms - event_ms AS delay_ms,
       CASE WHEN arrival_ms - event_ms > 600000 THEN 'late' ELSE 'early' END AS kind
FROM (SELECT *, CASE WHEN json_type(txt, '$.udid') = 'VARCHAR' THEN json_extract_string(txt, '$.udid') END AS udid_any FROM f)
WHERE event_ms IS NOT NULL AND (arrival_ms - event_ms > 600000 OR arrival_ms - event_ms < -60000)
"""

EVENT_TYPE_COUNTS_PER_MINUTE_SQL = STREAM_RECORDS_SQL + r"""
SELECT epoch_ms(event_ms // 60000 * 60000) AS window_start, eventtype, count(*) AS records
FROM f WHERE event_ms IS NOT NULL
GROUP BY ALL
"""

ERROR_RATE_BY_FIRMWARE_SQL = STREAM_RECORDS_SQL + r"""
SELECT firmware, CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE eventtype = 'error') AS errors,
       (count(*) FILTER (WHERE eventtype = 'error')) / count(*) AS error_share
FROM f WHERE event_ms IS NOT NULL
GROUP BY ALL
"""

DEDUPE_EVENTS_BY_EVENT_ID_SQL = STREAM_RECORDS_SQL + r"""
SELECT eventid, min(seq_no) AS seq_no, count(*) AS copies
FROM f WHERE eventid IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = STREAM_RECORDS_SQL + r"""
SELECT eventid, count(*) AS copies, count(DISTINCT payload) AS bodies,
       min(seq_no) AS first_seq, max(seq_no) AS last_seq,
       max(arrival_ms) - min(arrival_ms) AS spread_ms
FROM f WHERE eventid IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

SHARD_LOAD_PER_MINUTE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM telemetry_records),
g AS (
  SELECT stream_name, shard_id, epoch_ms(epoch_ms(arrival_ts) // 60000 * 60000) AS window_start,
         count(*) AS records, CAST(sum(octet_length(encode(payload))) AS BIGINT) AS bytes
  FROM r GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY stream_name, window_start) AS share FROM g
"""

HOT_PARTITION_KEYS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM telemetry_records),
c AS (SELECT stream_name, partition_key, count(*) AS records FROM r GROUP BY ALL),
k AS (
  SELECT *, records / sum(records) OVER (PARTITION BY stream_name) AS share,
         CAST(row_number() OVER (PARTITION BY stream_name ORDER BY records DESC, partition_key ASC) AS INTEGER) AS rank
  FROM c
)
SELECT stream_name, partition_key, records, share, rank FROM k WHERE rank <= 10
"""

PREVIEW_ROWS_SQL = r"""
SELECT DISTINCT seq_no, arrival_ts, payload FROM telemetry_records
ORDER BY arrival_ts, seq_no LIMIT 3
"""

RECORDS_SEEN_BY_RUN_SQL = r"""
WITH runs AS (
  SELECT j.job_run_id, json_extract_string(j.arguments, '$."--STREAM_NAME"') AS stream,
         CASE WHEN p.job_run_id IS NULL THEN j.started_on ELSE p.completed_on END AS w_from,
         j.completed_on AS w_to
  FROM job_runs j LEFT JOIN job_runs p ON j.previous_run_id = p.job_run_id
),
r AS (SELECT DISTINCT seq_no, stream_name, arrival_ts FROM telemetry_records)
SELECT runs.job_run_id, r.seq_no
FROM runs JOIN r ON r.stream_name = runs.stream AND r.arrival_ts >= runs.w_from
 AND (runs.w_to IS NULL OR r.arrival_ts < runs.w_to)
"""

TOP_ERROR_CODES_BY_MODEL_SQL = STREAM_RECORDS_SQL + r"""
, e AS (
  SELECT seq_no,
    CASE WHEN json_type(txt, '$.deviceModel') = 'VARCHAR' THEN json_extract_string(txt, '$.deviceModel')
         WHEN json_type(txt, '$.deviceModel') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
         THEN json_extract(txt, '$.deviceModel')::VARCHAR END AS devicemodel,
    CASE WHEN json_type(txt, '$.event') = 'OBJECT' AND json_type(txt, '$.event.errorCode') = 'VARCHAR'
         THEN json_extract_string(txt, '$.event.errorCode')
         WHEN json_type(txt, '$.event') = 'OBJECT' AND json_type(txt, '$.event.errorCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
         THEN json_extract(txt, '$.event.errorCode')::VARCHAR END AS errorcode
  FROM f WHERE eventtype = 'error'
),
c AS (SELECT devicemodel, errorcode, count(*) AS records FROM e WHERE errorcode IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY devicemodel ORDER BY records DESC, errorcode ASC) AS INTEGER) AS rank FROM c)
SELECT devicemodel, errorcode, records, rank FROM ranked WHERE rank <= 3
"""

EVENT_TYPE_SPELLING_VARIANTS_SQL = STREAM_RECORDS_SQL + r"""
, k AS (
  SELECT seq_no, txt, list_filter(json_keys(txt), lambda x: lower(x) = 'eventtype') AS keys FROM f
),
lastkey AS (
  SELECT seq_no, keys[len(keys)] AS key, txt FROM k WHERE len(keys) > 0
),
spelled AS (
  SELECT seq_no,
    CASE WHEN json_type(txt, '$."' || key || '"') = 'VARCHAR' THEN json_extract_string(txt, '$."' || key || '"') END AS raw
  FROM lastkey
)
SELECT lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normalized, raw, count(*) AS records
FROM spelled WHERE raw IS NOT NULL GROUP BY ALL
"""

RELATIONALIZE_ARRAYS_SQL = STREAM_RECORDS_SQL + r"""
, a AS (SELECT seq_no, json_extract(txt, '$.tags') AS tags FROM f WHERE json_type(txt, '$.tags') = 'ARRAY'),
e AS (SELECT seq_no, tags, unnest(range(CAST(json_array_length(tags) AS BIGINT))) AS i FROM a)
SELECT seq_no, CAST(i AS INTEGER) AS idx,
  CASE WHEN json_type(tags, '$[' || i || ']') = 'VARCHAR' THEN json_extract_string(tags, '$[' || i || ']')
       WHEN json_type(tags, '$[' || i || ']') = 'NULL' THEN NULL
       ELSE json_extract(tags, '$[' || i || ']')::VARCHAR END AS val
FROM e
"""

DEVICE_SESSIONS_SQL = STREAM_RECORDS_SQL + r"""
, e AS (SELECT udid, event_ms FROM f WHERE udid IS NOT NULL AND event_ms IS NOT NULL),
g AS (
  SELECT udid, event_ms,
    CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY udid ORDER BY event_ms)
),
h AS (SELECT *, sum(starts) OVER (PARTITION BY udid ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT udid, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end, count(*) AS events
FROM h GROUP BY udid, sid
"""

DEVICE_LATEST_ATTRIBUTES_SQL = STREAM_RECORDS_SQL + r"""
, a AS (
  SELECT seq_no, udid, event_ms,
    CASE WHEN json_type(txt, '$.firmware') = 'VARCHAR' THEN json_extract_string(txt, '$.firmware')
         WHEN json_type(txt, '$.firmware') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(txt, '$.firmware')::VARCHAR END AS firmware,
    CASE WHEN json_type(txt, '$.osVersion') = 'VARCHAR' THEN json_extract_string(txt, '$.osVersion')
         WHEN json_type(txt, '$.osVersion') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(txt, '$.osVersion')::VARCHAR END AS osversion,
    CASE WHEN json_type(txt, '$.deviceModel') = 'VARCHAR' THEN json_extract_string(txt, '$.deviceModel')
         WHEN json_type(txt, '$.deviceModel') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(txt, '$.deviceModel')::VARCHAR END AS devicemodel,
    CASE WHEN json_type(txt, '$.appData') = 'OBJECT' AND json_type(txt, '$.appData.version') = 'VARCHAR'
         THEN json_extract_string(txt, '$.appData.version')
         WHEN json_type(txt, '$.appData') = 'OBJECT' AND json_type(txt, '$.appData.version') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
         THEN json_extract(txt, '$.appData.version')::VARCHAR END AS app_version,
    row_number() OVER (PARTITION BY udid ORDER BY event_ms DESC, seq_no DESC) AS latest
  FROM f WHERE udid IS NOT NULL AND event_ms IS NOT NULL
)
SELECT udid, epoch_ms(event_ms) AS last_event_ts, firmware, osversion, devicemodel, app_version
FROM a WHERE latest = 1
"""

QUARANTINE_MALFORMED_RECORDS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM telemetry_records),
t AS (SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM r),
v AS (SELECT *, CASE WHEN txt = '' THEN NULL ELSE json_valid(txt) END AS ok FROM t)
SELECT seq_no, stream_name, arrival_ts, payload,
  CASE WHEN txt = '' THEN 'empty' WHEN ok THEN 'not_object' ELSE 'not_json' END AS reason
FROM v WHERE txt = '' OR NOT ok OR left(txt, 1) <> '{'
"""

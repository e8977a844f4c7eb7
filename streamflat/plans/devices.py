"""What devices went through, told from the order of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.operators.asof import with_last_earlier
from streamflat.operators.nested import quote_name
from streamflat.session import prepare_session
from streamflat.sources.catalog import telemetry_schemas
from streamflat.sources.tables import CATALOG_COLUMNS, TELEMETRY_RECORDS, read_table
from streamflat.streaming.flatten import flatten_records

IN_ORDER = "udid != '' AND timestamp IS NOT NULL"  # records with a place in their device's history


def device_events(spark: SparkSession, base: str, **details: str) -> DataFrame:
    """Decoded stream records: seq_no, eventid, udid, timestamp, eventtype and the
    declared leaves named in `details`, each under its keyword."""
    prepare_session(spark)
    wire, out = telemetry_schemas(spark, read_table(spark, base, CATALOG_COLUMNS))
    flat = flatten_records(read_table(spark, base, TELEMETRY_RECORDS), wire, out)
    return flat.select("seq_no", "eventid", "udid", "timestamp", "eventtype",
                       *[F.col(quote_name(leaf)).alias(name) for name, leaf in details.items()]).distinct()


def errors_in_context(events: DataFrame) -> DataFrame:
    """For each error of a device, its last earlier network and playback records."""
    def of_type(name: str, *fields: str):
        return F.when(F.col("eventtype") == name, F.struct("seq_no", *fields)).alias(name)

    known = events.where(IN_ORDER).where("eventtype IN ('error', 'network', 'playback')")
    typed = known.select("seq_no", "udid", "timestamp", "eventtype", "errorcode", of_type("network", "connectivity"), of_type("playback", "mediaid"))
    return with_last_earlier(typed, "udid", "timestamp", "seq_no", ["network", "playback"]).where("eventtype = 'error'").select(
        "seq_no", "udid", "timestamp", "errorcode", F.col("last_network.seq_no").alias("network_seq_no"), "last_network.connectivity",
        F.col("last_playback.seq_no").alias("playback_seq_no"), "last_playback.mediaid")


def error_context(spark: SparkSession, base: str) -> DataFrame:
    """How each device was last connected, and what it last played, before an error."""
    return errors_in_context(device_events(spark, base, errorcode="event.errorCode", connectivity="event.connectivity", mediaid="event.mediaId"))


def viewings(events: DataFrame) -> DataFrame:
    """Cut playback records into viewings: from a 'start' to the next 'end', or up to
    the next 'start' or the device's last record.

    A record belongs to the last start up to it, unless an end lies between them.
    Producer retries (the same event id) count once, as the first record."""
    record = F.struct("seq_no", "udid", "timestamp", "eventtype", "action", "mediaid")
    once = events.groupBy("eventid", F.when(F.col("eventid").isNull(), F.col("seq_no")).alias("alone")).agg(F.min(record).alias("first")).select("first.*")
    played = once.where(IN_ORDER).where("eventtype = 'playback'")
    place = F.struct("timestamp", "seq_no")
    marked = played.select("seq_no", "udid", "timestamp", "action",
                           F.when(F.col("action") == "start", F.struct("timestamp", "seq_no", "mediaid")).alias("start"),
                           F.when(F.col("action") == "end", place).alias("end"))
    placed = with_last_earlier(marked, "udid", "timestamp", "seq_no", ["start", "end"]).withColumn("viewing", F.coalesce("start", "last_start"))
    started = F.struct("viewing.timestamp", "viewing.seq_no")
    inside = placed.where(F.col("viewing").isNotNull() & (F.col("last_end").isNull() | (F.col("last_end") < started)))
    count = lambda action: F.count(F.when(F.col("action") == action, 1))
    return inside.groupBy("udid", "viewing").agg(
        F.count("*").alias("records"), count("buffering").alias("stalls"), count("bitrate_change").alias("bitrate_changes"),
        (count("end") > 0).alias("ended"), F.max("timestamp").alias("last"),
    ).select(F.col("viewing.seq_no").alias("start_seq_no"), "udid", F.col("viewing.timestamp").alias("start_ms"), "viewing.mediaid", "records", "stalls",
             "bitrate_changes", "ended", F.try_subtract("last", "viewing.timestamp").alias("duration_ms"))


def playback_viewings(spark: SparkSession, base: str) -> DataFrame:
    """Every viewing on every device, with its stalls, bitrate changes and duration."""
    return viewings(device_events(spark, base, action="event.playbackAction", mediaid="event.mediaId"))

"""Stream records: one row per stream sequence number, with typed top-level fields.

The record table holds what the consumer received: re-delivered rows repeat an
earlier row exactly (same `seq_no`).  A *stream record* is one `seq_no`.

Every analytic job first projects the few fields it needs out of the payload
(map side, inside whole-stage codegen) and only then removes re-deliveries, so
the de-duplication shuffle carries small typed columns rather than whole
payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamflat.functions import json as J

def stream_records(records: DataFrame) -> DataFrame:
    """One row per seq_no.

    Rows sharing a seq_no are exact copies, so a row-level `distinct` over the
    projected columns removes them.  It plans as a hash aggregate with a
    map-side partial step, and the hash includes seq_no, so one busy device
    or stream cannot skew it.
    """
    return records.distinct()


def event_millis(doc: Column) -> Column:
    """Top-level `timestamp` when it is a JSON integer (epoch milliseconds)."""
    return J.integer_field(doc, "timestamp")


def event_time(doc: Column) -> Column:
    """Top-level `timestamp` as a UTC timestamp, when it is a JSON integer."""
    return J.epoch_millis_to_timestamp(event_millis(doc))


def device(doc: Column) -> Column:
    """Top-level `udid` when it is a non-empty string."""
    return J.nonempty_string_field(doc, "udid")


def event_id(doc: Column) -> Column:
    return J.string_field(doc, "eventId")


def event_type(doc: Column) -> Column:
    return J.string_field(doc, "eventType")


def firmware(doc: Column) -> Column:
    return J.string_field(doc, "firmware")


def sequence_number(doc: Column) -> Column:
    """Top-level `sequenceId` when it is a string of decimal digits, as an integer."""
    text = J.string_field(doc, "sequenceId")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def arrival_millis(arrival_ts: Column) -> Column:
    return J.timestamp_to_epoch_millis(arrival_ts)


def lag_millis(arrival_ts: Column, event_ms: Column) -> Column:
    """Milliseconds from the event to its arrival; the greatest 64-bit integer where the
    event time lies so far back that the lag exceeds it."""
    return F.coalesce(F.try_subtract(arrival_millis(arrival_ts), event_ms), F.when(event_ms.isNotNull(), F.lit(2**63 - 1)))


def typed_records(
    records: DataFrame,
    *fields: str,
    keep: tuple[str, ...] = ("seq_no", "stream_name", "arrival_ts"),
) -> DataFrame:
    """Stream records with the requested typed payload fields.

    `fields` names entries of FIELD_EXTRACTORS; of the record's own columns
    only `keep` stay (seq_no always), so the scan reads just those and the
    payload.  Payloads that are not one JSON object yield nulls, and the
    column `decodable` says whether the payload was one.
    """
    kept = ["seq_no"] + [c for c in keep if c != "seq_no"]
    projected = J.with_document(records, kept)
    extra = [FIELD_EXTRACTORS[name](F.col("doc")).alias(name) for name in fields]
    typed = projected.select(*kept, F.col("doc").isNotNull().alias("decodable"), *extra)
    return stream_records(typed)


FIELD_EXTRACTORS = {
    "event_ms": event_millis,
    "event_ts": event_time,
    "udid": device,
    "udid_text": lambda doc: J.string_field(doc, "udid"),
    "eventid": event_id,
    "eventtype": event_type,
    "firmware": firmware,
    "sequence_no": sequence_number,
}

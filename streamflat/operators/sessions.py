"""Gap-based sessions per key, safe for keys that hold a large share of all rows.

A session ends when the next event of the same key is more than `gap_ms`
later.  Instead of ordering all events of a key in one task, events are cut
into fixed time chunks per key: gaps are found inside each chunk in parallel,
and only a small per-(key, chunk) summary is ordered per key to carry the
previous event and the open session across chunk borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MS = 6 * 3600 * 1000


def sessionize(
    events: DataFrame,
    key: str,
    ts_ms: str,
    gap_ms: int,
    chunk_ms: int = CHUNK_MS,
) -> DataFrame:
    """Sessions of `events` (one row per event): key, start_ms, end_ms, events."""
    # Identical (key, time) events always share a session: count them once.
    points = events.groupBy(key, ts_ms).agg(F.count(F.lit(1)).alias("_n"))
    points = points.withColumn("_chunk", F.floor(F.col(ts_ms) / F.lit(chunk_ms)))

    chunks = points.groupBy(key, "_chunk").agg(F.max(ts_ms).alias("_chunk_last"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_chunk_last", F.lag("_chunk_last").over(by_chunk)).drop("_chunk_last")

    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts_ms)
    flagged = (
        points.join(chunks, [key, "_chunk"])
        .withColumn("_prev", F.coalesce(F.lag(ts_ms).over(in_chunk), F.col("_prev_chunk_last")))
        .withColumn("_starts", F.col("_prev").isNull() | (F.col(ts_ms) - F.col("_prev") > F.lit(gap_ms)))
        .withColumn(
            "_start_here",
            F.max(F.when(F.col("_starts"), F.col(ts_ms))).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )

    carried = flagged.groupBy(key, "_chunk").agg(F.max(F.when(F.col("_starts"), F.col(ts_ms))).alias("_last_start"))
    carried = carried.withColumn(
        "_carried_start",
        F.max("_last_start").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_last_start")

    assigned = flagged.join(carried, [key, "_chunk"]).withColumn(
        "_session", F.coalesce(F.col("_start_here"), F.col("_carried_start"))
    )
    return assigned.groupBy(key, "_session").agg(
        F.min(ts_ms).alias("start_ms"),
        F.max(ts_ms).alias("end_ms"),
        F.sum("_n").alias("events"),
    ).drop("_session")

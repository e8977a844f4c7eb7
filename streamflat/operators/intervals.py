"""Joining timestamped rows to the time intervals that contain them.

`start <= ts < end` per key.  Both sides are keyed by coarse time buckets (each
interval repeated once per bucket it touches) and joined on key and bucket, so
that a hot key is spread over its buckets; Spark broadcasts a side on its own
when it proves small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_key: str,
    interval_key: str,
    ts: str,
    start: str,
    end: str,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Inner join of points to intervals on key equality and `start <= ts < end`.

    A null `end` is an interval without end.
    """
    # Open intervals reach to the latest point, so that they can be bucketed.
    horizon = points.agg(F.max(ts)).first()[0]
    bucket_of = lambda micros: F.floor(micros / (bucket_seconds * 1_000_000))
    first = bucket_of(F.unix_micros(F.col(start)))
    last = bucket_of(F.coalesce(F.unix_micros(F.col(end)) - 1, F.unix_micros(F.lit(horizon).cast("timestamp"))))
    bucketed_intervals = (
        intervals.where(first <= last)
        .withColumn("_bucket", F.explode(F.sequence(first, last)))
    )
    bucketed_points = points.withColumn("_bucket", bucket_of(F.unix_micros(F.col(ts))))
    cond = (
        (F.col(point_key) == F.col(interval_key))
        & (bucketed_points["_bucket"] == bucketed_intervals["_bucket"])
        & (F.col(ts) >= F.col(start))
        & (F.col(end).isNull() | (F.col(ts) < F.col(end)))
    )
    joined = bucketed_points.join(bucketed_intervals, cond, "inner")
    return joined.drop(bucketed_points["_bucket"]).drop(bucketed_intervals["_bucket"])

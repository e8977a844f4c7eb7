"""The last earlier value per key, safe for keys that hold a large share of all rows.

Rows of a key are cut into chunks of time.  Each chunk is ordered in a task of its
own, and a summary of one row per chunk carries the last values on to later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MS = 3600 * 1000


def with_last_earlier(events: DataFrame, key: str, ts_ms: str, tie: str, values: list[str], chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add `last_<value>` for each column in `values`: its last value that is not null
    among the key's earlier rows, however old; null without any.

    Rows are ordered by `ts_ms` (an integer), then `tie`.  Make a value a struct to
    take several fields, some of them null, from the same row.  The events are
    checkpointed: both the chunks and their summary are made from them."""
    events = events.withColumn("_chunk", F.expr(f"`{ts_ms}` div {chunk_ms}")).checkpoint()
    newest = [F.max(F.when(F.col(v).isNotNull(), F.struct(ts_ms, tie, v))).getField(v).alias(f"_{v}") for v in values]
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(key, "_chunk").agg(*newest).select(key, "_chunk", *[F.last(f"_{v}", True).over(earlier_chunks).alias(f"_{v}") for v in values])
    within = Window.partitionBy(key, "_chunk").orderBy(ts_ms, tie).rowsBetween(Window.unboundedPreceding, -1)
    near = events.select("*", *[F.last(v, True).over(within).alias(f"last_{v}") for v in values])
    joined = near.join(carried, [key, "_chunk"])
    return joined.select(*[c for c in events.columns if c != "_chunk"], *[F.coalesce(f"last_{v}", f"_{v}").alias(f"last_{v}") for v in values])

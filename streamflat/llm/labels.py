"""Which labelled documents models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept for evaluation: a third of all, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, target: str, limit: int) -> DataFrame:
    """`doc_id`, `text` and `label` of labelled documents that are not held out.

    At most `limit` rows, those with the smallest hash of the id, so that the
    choice doesn't depend on the order of the input.
    """
    chosen = (labels.where(F.col(target).isNotNull() & ~held_out("doc_id"))
              .select("doc_id", F.col(target).cast("double").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "label").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is hashed into for the first ranking pass.
DEFAULT_SPLITS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    split_by: list[str] | None = None,
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """Keep the first `k` rows of each group under `order`, numbered 1..k.

    `order` must be a total order (add a tie-breaker).  Ranking runs twice:
    first inside hash splits of each group (on `split_by` columns), so a group
    with millions of rows is ranked by many tasks, then over the at most
    `k * splits` survivors of each group.  A row in the group's top k is in
    the top k of its split, so the result is exact.
    """
    split_by = split_by or []
    if split_by:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(splits))
        first = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order)
        df = df.withColumn("_split_rank", F.row_number().over(first)).where(F.col("_split_rank") <= k).drop("_split_rank")
    final = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)

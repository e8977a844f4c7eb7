"""Routing records by event type, and small batch-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_column(df: DataFrame, col: str | None = None) -> DataFrame:
    """The payload column alone: `col`, or the first column when none is named."""
    name = col or df.columns[0]
    return df.select(F.col(f"`{name}`"))


def event_types_from_list(text: str) -> list[str]:
    """Items of a comma-separated event-type list, as typed, each kept once in
    first-appearance order; empty items are dropped."""
    seen: list[str] = []
    for item in text.split(","):
        if item and item not in seen:
            seen.append(item)
    return seen


def filter_event_type(df: DataFrame, value: str, col: str = "eventtype") -> DataFrame:
    """Rows whose event type equals `value` exactly; a null type matches nothing."""
    return df.where(F.col(col) == F.lit(value))


def route_event_types(df: DataFrame, types: Iterable[str], col: str = "eventtype") -> DataFrame:
    """Rows whose event type is one of `types` (exact match) in one pass; a type
    listed twice is kept once and unlisted types are dropped."""
    wanted = list(dict.fromkeys(types))
    return df.where(F.col(col).isin(wanted))


def route_by_table(df: DataFrame, routes: DataFrame, df_key: str, route_key: str, col: str = "eventtype") -> DataFrame:
    """Rows whose (key, event type) appears in `routes` (columns route_key and
    `eventtype`): one routing list per stream or run, joined rather than
    collected, so the lists can be as long and as many as the data needs."""
    wanted = routes.select(F.col(route_key).alias("_route_key"), F.col("eventtype").alias("_route_type")).distinct()
    cond = (F.col(df_key) == F.col("_route_key")) & (F.col(col) == F.col("_route_type"))
    return df.join(wanted, cond, "left_semi")


def select_root_table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Pick one table of a relationalized collection; the others are never run."""
    return tables[name]


def present_event_types(df: DataFrame, types: Iterable[str], col: str = "eventtype") -> DataFrame:
    """Record count per listed type in one aggregation; a listed type with no
    records is absent, so a writer partitioned by type writes nothing for it."""
    return route_event_types(df, types, col).groupBy(col).agg(F.count(F.lit(1)).alias("records"))


def skip_empty_batch(df: DataFrame, action: Callable[[DataFrame], None]) -> bool:
    """Run `action` only when the batch has a row; `isEmpty` stops at the first row."""
    if df.isEmpty():
        return False
    action(df)
    return True


def preview(df: DataFrame, n: int = 3, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first `n` rows, in a repeatable order when `order_by` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def describe_schema(df: DataFrame, spark) -> DataFrame:
    """The frame's schema as rows: position, dotted leaf path and type text."""
    from streamflat.functions.schema import leaves

    rows = [(leaf.position, leaf.path, leaf.data_type.simpleString()) for leaf in leaves(df.schema)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]))


def cache_batch(df: DataFrame, actions: Iterable[Callable[[DataFrame], None]]) -> None:
    """Run several actions on one batch with it cached, releasing it afterwards.

    Worth it only for two or more actions; a single pass needs no cache."""
    cached = df.persist()
    try:
        for action in actions:
            action(cached)
    finally:
        cached.unpersist()

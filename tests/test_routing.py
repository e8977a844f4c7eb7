"""Routing by event type and the batch-level helpers, on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamflat.operators import routing


def events(spark):
    return spark.createDataFrame(
        [(1, "play"), (2, "error"), (3, None), (4, "Play"), (5, " play"), (6, "play")],
        "seq_no long, eventtype string",
    )


def test_list_parsing_keeps_items_as_typed():
    assert routing.event_types_from_list("play,error,,play, Play") == ["play", "error", " Play"]


def test_filter_and_route(spark):
    df = events(spark)
    assert sorted(r.seq_no for r in routing.filter_event_type(df, "play").collect()) == [1, 6]
    routed = routing.route_event_types(df, ["play", "error", "play", "testevent"])
    assert sorted(r.seq_no for r in routed.collect()) == [1, 2, 6]
    counts = {r.eventtype: r.records for r in routing.present_event_types(df, ["play", "testevent"]).collect()}
    assert counts == {"play": 2}


def test_route_by_table(spark):
    df = events(spark).withColumn("stream", F.when(F.col("seq_no") < 4, "s1").otherwise("s2"))
    routes = spark.createDataFrame([("s1", "error"), ("s2", "play"), ("s2", "play")], "stream string, eventtype string")
    got = sorted(r.seq_no for r in routing.route_by_table(df, routes, "stream", "stream").collect())
    assert got == [2, 6]


def test_batch_helpers(spark):
    df = events(spark)
    seen = []
    assert routing.skip_empty_batch(df.where("false"), seen.append) is False
    assert routing.skip_empty_batch(df, lambda d: seen.append(d.count())) is True
    assert seen == [6]
    assert [r.seq_no for r in routing.preview(df, 2, ["seq_no"]).collect()] == [1, 2]
    assert routing.payload_column(df).columns == ["seq_no"]
    assert routing.payload_column(df, "eventtype").columns == ["eventtype"]
    counts = []
    routing.cache_batch(df, [lambda d: counts.append(d.count()), lambda d: counts.append(d.where("seq_no > 3").count())])
    assert counts == [6, 3]
    assert routing.select_root_table({"root": df, "root_tags": df.limit(0)}, "root") is df


def test_describe_schema(spark):
    df = spark.createDataFrame([(1, ("a", 2))], "id long, s struct<x:string, y:int>")
    rows = [tuple(r) for r in routing.describe_schema(df, spark).collect()]
    assert rows == [(1, "id", "bigint"), (2, "s.x", "string"), (3, "s.y", "int")]

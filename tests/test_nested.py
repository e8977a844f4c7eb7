"""Decoding against a declared schema, flattening and relationalizing."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamflat.operators.nested import (
    FlattenCollisionError,
    decode_flat,
    flatten_structs,
    relationalize,
)
from streamflat.session import prepare_session

WIRE = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("value", T.FloatType()),
    T.StructField("header", T.StructType([
        T.StructField("host", T.StringType()),
        T.StructField("deep", T.StructType([T.StructField("x", T.LongType())])),
    ])),
])
OUT = T.StructType([
    T.StructField("eventtype", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("value", T.FloatType()),
    T.StructField("header", WIRE["header"].dataType),
])


def test_decode_flat_names_types_and_misfits(spark):
    prepare_session(spark)
    rows = [
        (1, '{"eventType":"a","count":3,"value":1.5,"header":{"host":"h","deep":{"x":9}}}'),
        (2, '{"eventType":5,"count":"3","value":2,"header":null}'),
        (3, '{"eventType":{"o":1},"count":1.5,"header":"text"}'),
        (4, '{"EventType":"case","extra":[1,2]}'),
        (5, 'not json'),
        (6, '  {"eventType":[1],"header":{"deep":5}}  '),
    ]
    df = spark.createDataFrame(rows, "seq_no long, payload string")
    flat = decode_flat(df, WIRE, OUT)
    assert flat.columns == ["seq_no", "eventtype", "count", "value", "header.host", "header.deep.x"]
    got = {r.seq_no: tuple(r)[1:] for r in flat.collect()}
    assert got[1] == ("a", 3, 1.5, "h", 9)
    assert got[2] == ("5", None, 2.0, None, None)
    assert got[3] == (None, None, None, None, None)
    assert got[4] == (None, None, None, None, None)
    assert 5 not in got
    assert got[6] == (None, None, None, None, None)


def test_flatten_keeps_rows_and_prefixes(spark):
    df = spark.createDataFrame(
        [(1, ("b1", ("x1",)), "top"), (2, None, None)],
        "id long, s struct<brand:string, inner:struct<brand:string>>, brand string",
    )
    flat = flatten_structs(df)
    assert flat.columns == ["id", "s.brand", "s.inner.brand", "brand"]
    assert flat.count() == 2
    assert flat.where("id = 2").select("`s.brand`", "`s.inner.brand`").first() == (None, None)


def test_flatten_rejects_case_collisions(spark):
    df = spark.createDataFrame([(1, ("x",))], "id long, a struct<b:string>").withColumn("A.B", F.lit("y"))
    with pytest.raises(FlattenCollisionError):
        flatten_structs(df)


def test_relationalize_round_trip(spark):
    rows = [
        (1, ["a", "b", "c"], [(10, ["x"]), (20, [])]),
        (2, [], None),
        (3, None, [(30, ["y", "z"])]),
    ]
    df = spark.createDataFrame(rows, "id long, tags array<string>, items array<struct<n:long, sub:array<string>>>")
    tables = relationalize(df, "id", "root")
    assert set(tables) == {"root", "root_tags", "root_items", "root_items_sub"}
    rebuilt = {
        r.id: r.vals
        for r in tables["root_tags"].groupBy("id").agg(F.sort_array(F.collect_list(F.struct("idx", "val"))).alias("vals")).collect()
    }
    assert [v.val for v in rebuilt[1]] == ["a", "b", "c"]
    assert 2 not in rebuilt and 3 not in rebuilt
    subs = sorted((r.id, r.idx, r.idx1, r.val) for r in tables["root_items_sub"].collect())
    assert subs == [(1, 0, 0, "x"), (3, 0, 0, "y"), (3, 0, 1, "z")]


json_scalars = st.one_of(st.none(), st.integers(-10**6, 10**6), st.text(max_size=5))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.fixed_dictionaries({"a": json_scalars, "s": st.one_of(st.none(), st.fixed_dictionaries({"b": json_scalars}))}), min_size=1, max_size=8))
def test_decode_flat_matches_python_reading(spark, records):
    """Flattening keeps one row per decodable record and each leaf's value
    when its JSON type fits the declared type."""
    prepare_session(spark)
    schema = T.StructType([
        T.StructField("a", T.LongType()),
        T.StructField("s", T.StructType([T.StructField("b", T.StringType())])),
    ])
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    flat = decode_flat(spark.createDataFrame(rows, "seq_no long, payload string"), schema, schema)
    got = {r.seq_no: (r["a"], r["s.b"]) for r in flat.collect()}
    assert len(got) == len(records)
    for i, r in enumerate(records):
        a = r["a"] if isinstance(r["a"], int) else None
        inner = r["s"]
        b = None
        if isinstance(inner, dict):
            v = inner["b"]
            b = v if isinstance(v, str) else (str(v) if isinstance(v, int) else None)
        assert got[i] == (a, b)

"""Strict JSON decoding: which payloads are one object, typed field reads,
and the reasons for setting a payload aside."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.session import prepare_session

# Made-up payloads covering padding, truncation, non-objects and junk.
PAYLOADS = [
    ("obj", '{"a":1}', True, None),
    ("padded", ' \t{"a":1}\r\n', True, None),
    ("trailing", '{"a":1} x', False, "not_json"),
    ("two", '{"a":1}{"b":2}', False, "not_json"),
    ("single_quotes", "{'a':1}", False, "not_json"),
    ("truncated", '{"a":1,"b":', False, "not_json"),
    ("array", '[{"a":1}]', False, "not_object"),
    ("string", '"s"', False, "not_object"),
    ("number", "12", False, "not_object"),
    ("null", "null", False, "not_object"),
    ("empty", "", False, "empty"),
    ("blank", "  \n ", False, "empty"),
    ("junk", "\x00\x00garbage\x01", False, "not_json"),
    ("html", "<html>502 Bad Gateway</html>", False, "not_json"),
    ("dup_keys", '{"a":1,"a":2}', True, None),
]


def test_decodable_and_reasons(spark):
    prepare_session(spark)
    df = spark.createDataFrame([(k, p) for k, p, _, _ in PAYLOADS], "k string, payload string")
    got = {
        r.k: (r.ok, r.reason)
        for r in df.select(
            "k",
            J.parse_document(F.col("payload")).isNotNull().alias("ok"),
            J.malformed_reason(F.col("payload")).alias("reason"),
        ).collect()
    }
    for key, _, ok, reason in PAYLOADS:
        assert got[key] == (ok, reason), key


def test_typed_fields_follow_json_types(spark):
    prepare_session(spark)
    rows = [
        ('{"ts": 1772962132987, "id": "x", "seq": "007", "dev": ""}',),
        ('{"ts": "1772962132987", "id": 5, "seq": "-3", "dev": "d1"}',),
        ('{"ts": 1.0, "id": null, "seq": "12a", "dev": 7}',),
        ('{"ts": 12345678901234567890, "ID": "upper"}',),
        ('{"ts": 1e3, "id": {"x": 1}}',),
    ]
    df = spark.createDataFrame(rows, "payload string").withColumn("doc", J.parse_document(F.col("payload")))
    got = df.select(
        J.integer_field(F.col("doc"), "ts").alias("ts"),
        J.string_field(F.col("doc"), "id").alias("id"),
        J.nonempty_string_field(F.col("doc"), "dev").alias("dev"),
    ).collect()
    assert [r.ts for r in got] == [1772962132987, None, None, None, None]
    assert [r.id for r in got] == ["x", None, None, None, None]
    assert [r.dev for r in got] == [None, "d1", None, None, None]


def test_duplicate_keys_last_wins(spark):
    prepare_session(spark)
    df = spark.createDataFrame([('{"a":"first","a":"last"}',)], "payload string")
    row = df.select(J.string_field(J.parse_document(F.col("payload")), "a").alias("a")).first()
    assert row.a == "last"


def test_epoch_millis_out_of_range_is_null(spark):
    df = spark.createDataFrame([(0,), (1772962132987,), (10**17,)], "ms long")
    got = [r.ts for r in df.select(J.epoch_millis_to_timestamp(F.col("ms")).alias("ts")).collect()]
    assert got[0] is not None and got[1] is not None and got[2] is None

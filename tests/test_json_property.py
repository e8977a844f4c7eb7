"""Property: a payload is decodable exactly when a strict JSON reader sees one
JSON object in it, for generated documents and damaged variants of them."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.session import prepare_session

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=8)


def strict_object(text: str) -> bool:
    def reject(name):
        raise ValueError(name)

    stripped = text.strip(" \t\n\r")
    try:
        value = json.loads(stripped, parse_constant=reject)
    except ValueError:
        return False
    return isinstance(value, dict) and stripped == text.strip(" \t\n\r")


damage = st.sampled_from(["none", "truncate", "trail", "twice", "pad", "wrap"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(values, damage, st.integers(0, 50)), min_size=1, max_size=12))
def test_decodable_matches_strict_reader(spark, cases):
    prepare_session(spark)
    texts = []
    for value, how, cut in cases:
        text = json.dumps(value)
        if how == "truncate":
            text = text[: max(0, len(text) - 1 - cut % max(1, len(text)))]
        elif how == "trail":
            text = text + " x"
        elif how == "twice":
            text = text + text
        elif how == "pad":
            text = " \n" + text + "\t\r\n"
        elif how == "wrap":
            text = "[" + text + "]"
        texts.append(text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    got = {r.i: r.ok for r in df.select("i", J.parse_document(F.col("payload")).isNotNull().alias("ok")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == strict_object(text), text

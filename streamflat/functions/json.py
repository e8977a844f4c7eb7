"""Column expressions over raw JSON payloads.

A payload is *decodable* when, after removing surrounding JSON white space
(space, tab, line feed, carriage return), it is exactly one JSON object.  The
checks run inside the JVM: the payload is parsed once into a VARIANT, and typed
fields are read from it by JSON type, so that `"5"` is a string and `5` an
integer, exactly as a JSON reader sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's four white-space characters (RFC 8259, section 2).
JSON_WHITESPACE = " \t\n\r"


def trimmed(payload: Column) -> Column:
    """The payload without surrounding JSON white space."""
    # Trimming walks over the whole text, which most objects don't need.
    return F.when(payload.startswith("{") & payload.endswith("}"), payload).otherwise(F.btrim(payload, F.lit(JSON_WHITESPACE)))


def _marked(text: Column) -> Column:
    """A text parsed as the first element of an array whose second is its hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _before_mark(marked: Column, text: Column) -> Column:
    """The first element of what `_marked` returned, if the hash comes second."""
    return F.when(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(marked, "$[0]", "variant"))


def whole_value(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value, else null.

    `try_parse_json` stops after the first complete value and ignores what
    follows, so the text is parsed as the first element of an array whose
    second is a hash of the text.  Only after one whole value does the hash
    come second (`{..}{..}`, `{..},{..}`, `{..} x` and `{..}] x` all fail)."""
    return _before_mark(_marked(text), text)


def parse_document(payload: Column) -> Column:
    """VARIANT of a payload that is one JSON object, else null."""
    text = trimmed(payload)
    return F.when(text.startswith("{") & text.endswith("}"), whole_value(text))


def parsed_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """`keep` columns plus the `parsed` columns, each computed once per row.

    Parsing is the expensive step.  Filters on fields read from a parsed
    column are pushed below a plain projection by rewriting the column into
    its whole expression, once per reference, which would parse the payload
    again for every field a filter mentions.  Producing the parsed columns
    from a one-row generator keeps them as real columns that filters above
    read instead.
    """
    bundle = F.inline(F.array(F.struct(*[col.alias(name) for name, col in parsed.items()])))
    return df.select(*keep, bundle)


def with_document(df: DataFrame, keep: list[str | Column], payload: str = "payload", name: str = "doc") -> DataFrame:
    """`keep` columns plus `name`, the payload's VARIANT as `parse_document` gives it.

    `parse_document` refers to the parsed text twice, and each reference parses it
    again; here it is a column of its own first."""
    text = trimmed(F.col(payload))
    marked = F.when(text.startswith("{") & text.endswith("}"), _marked(text))
    once = parsed_once(df, keep, {"_text": text, "_marked": marked})
    return parsed_once(once, [F.col(f"`{c}`") for c in once.columns[:-2]], {name: _before_mark(F.col("_marked"), F.col("_text"))})


def json_kind(value: Column) -> Column:
    """Schema text of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when the value is absent."""
    return F.schema_of_variant(value)


def path_of(*keys: str) -> str:
    """JSON path selecting nested object keys, each matched with exact case."""
    parts = []
    for key in keys:
        escaped = key.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def field(doc: Column, *keys: str) -> Column:
    """The VARIANT at the given keys, or null when a key is missing."""
    return F.try_variant_get(doc, path_of(*keys), "variant")


def string_field(doc: Column, *keys: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    value = field(doc, *keys)
    return F.when(json_kind(value) == "STRING", value.cast("string"))


def nonempty_string_field(doc: Column, *keys: str) -> Column:
    """A field's value when it is a non-empty JSON string, else null."""
    value = string_field(doc, *keys)
    return F.when(value != "", value)


def integer_field(doc: Column, *keys: str) -> Column:
    """A field's value when it is a JSON integer that fits in 64 bits, else null.

    The variant parser stores such numbers as BIGINT; numbers written with a
    fraction or exponent, and larger integers, become DECIMAL or DOUBLE.
    """
    value = field(doc, *keys)
    return F.when(json_kind(value) == "BIGINT", value.cast("bigint"))


def number_field(doc: Column, *keys: str, target: str = "bigint") -> Column:
    """A field's value when it is a JSON number, cast to `target`, else null."""
    value = field(doc, *keys)
    kind = json_kind(value)
    is_number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(is_number, value.try_cast(target))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 0001 to 9999."""
    in_range = millis.between(-62135596800000, 253402300799999)
    return F.when(in_range, F.timestamp_millis(millis))


def timestamp_to_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def malformed_reason(payload: Column) -> Column:
    """Why a payload is not one JSON object: 'empty' (nothing but white space),
    'not_object' (valid JSON of another kind) or 'not_json'; null when decodable."""
    text = trimmed(payload)
    value = whole_value(text)
    is_object = text.startswith("{") & text.endswith("}") & value.isNotNull()
    other_whole_value = value.isNotNull()
    return (
        F.when(payload.isNull() | (text == ""), F.lit("empty"))
        .when(is_object, F.lit(None).cast("string"))
        .when(other_whole_value, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


"""Nested data: decoding JSON against a declared schema, flattening structs and
splitting arrays into child tables.

Flattening rules:
- a leaf is named by its dotted path (`event.mediaId`), in schema order, depth first;
- the prefix is always kept, so `devicebrand` and `header.deviceBrand` stay apart,
  and two leaves whose names are equal ignoring case are an error;
- the row count never changes: a null struct gives null leaves, and every
  declared leaf is kept even when it is null in every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamflat.functions import json as J
from streamflat.functions.schema import Leaf, leaves


class FlattenCollisionError(ValueError):
    """Two flattened leaves would get names that differ only in case."""


def json_decode(payload: Column, schema: T.StructType) -> Column:
    """Decode JSON text into the declared nested struct.

    Keys match declared names with exact case; undeclared keys are ignored.
    A value of the wrong JSON type becomes null without losing the record's
    other fields, and a number or boolean in a string field keeps its JSON text.
    """
    return F.from_json(J.trimmed(payload), schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})


def leaf_column(struct: Column, leaf: Leaf) -> Column:
    col = struct
    for key in leaf.keys:
        col = col.getField(key)
    return col


def check_collisions(names: list[str]) -> None:
    seen: dict[str, str] = {}
    for name in names:
        folded = name.lower()
        if folded in seen:
            raise FlattenCollisionError(
                f"flattened columns {seen[folded]!r} and {name!r} differ only in case"
            )
        seen[folded] = name


def flatten_structs(df: DataFrame, sep: str = ".", keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per leaf of every struct column, named by its joined path.

    Columns named in `keep` pass through first and unchanged.
    """
    out: list[Column] = [F.col(quote_name(c)) for c in keep]
    names: list[str] = list(keep)
    for field in df.schema.fields:
        if field.name in keep:
            continue
        if isinstance(field.dataType, T.StructType):
            for leaf in leaves(field.dataType):
                name = sep.join((field.name,) + leaf.keys)
                out.append(leaf_column(F.col(quote_name(field.name)), leaf).alias(name))
                names.append(name)
        else:
            out.append(F.col(quote_name(field.name)))
            names.append(field.name)
    check_collisions(names)
    return df.select(*out)


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaf_columns(decoded: Column, doc: Column, wire_schema: T.StructType, output_schema: T.StructType) -> list[Column]:
    """Flat leaf columns of a decoded struct, named by the output schema.

    A string leaf whose JSON value is an object or an array does not fit its
    type and is null; the (rare) check reads the parsed VARIANT `doc`.
    """
    wire_leaves = leaves(wire_schema)
    out_leaves = leaves(output_schema)
    columns = []
    for wire, out in zip(wire_leaves, out_leaves):
        value = leaf_column(decoded, wire)
        if isinstance(wire.data_type, T.StringType):
            # Byte-prefix tests are cheap; the VARIANT type is looked up only
            # when a value starts like an object or an array, and appears once
            # so common-subexpression elimination cannot hoist it into every row.
            looks_nested = value.startswith("{") | value.startswith("[")
            nested = J.json_kind(J.field(doc, *wire.keys)).rlike("^(OBJECT|ARRAY)")
            value = F.when(looks_nested & nested, F.lit(None)).otherwise(value)
        columns.append(value.alias(out.path))
    check_collisions([leaf.path for leaf in out_leaves])
    return columns


def decode_flat(
    df: DataFrame,
    wire_schema: T.StructType,
    output_schema: T.StructType,
    carry: tuple[str, ...] = ("seq_no",),
    payload: str = "payload",
    keep_doc: bool = False,
) -> DataFrame:
    """Decodable payloads of `df` as flat typed rows: `carry` columns, then one
    column per declared leaf, named by its dotted path in the output schema.

    Each payload is parsed twice without a shuffle: once into a VARIANT (the
    strict one-object check) and once by `from_json` into the declared struct;
    leaves are then read from the struct, so no parse repeats per leaf.
    With `keep_doc` the parsed VARIANT stays as column `doc`.
    """
    docs = J.with_document(df, list(dict.fromkeys([*carry, payload])), payload, "_doc").where(F.col("_doc").isNotNull())
    parsed = J.parsed_once(docs, [*carry, "_doc"], {"_rec": json_decode(F.col(payload), wire_schema)})
    kept = [F.col("_doc").alias("doc")] if keep_doc else []
    return parsed.select(*carry, *kept, *_leaf_columns(F.col("_rec"), F.col("_doc"), wire_schema, output_schema))


def relationalize(
    df: DataFrame,
    key: str,
    name: str = "root",
    sep: str = ".",
) -> dict[str, DataFrame]:
    """Split a nested table into a root table and one child table per array path.

    The root keeps `key` and every non-array leaf, flattened.  Each array
    becomes the table `<name>_<path>` with the parent's `key`, the zero-based
    position `idx` and the element (flattened when it is a struct); arrays
    inside elements recurse into further tables keyed by (`key`, `idx`, ...).
    Maps are split as arrays of their entries sorted by key.  Null and empty
    arrays give no child rows.  Keys come from the data, so a replay gives the
    same tables.
    """
    tables: dict[str, DataFrame] = {}
    _split(df, [key], name, sep, tables)
    return tables


def _split(df: DataFrame, keys: list[str], table: str, sep: str, tables: dict[str, DataFrame]) -> None:
    scalars: list[Column] = [F.col(quote_name(k)) for k in keys]
    arrays: list[tuple[str, Column, T.DataType]] = []

    def walk(col: Column, path: tuple[str, ...], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), path + (f.name,), f.dataType)
        elif isinstance(dtype, T.ArrayType):
            arrays.append((sep.join(path), col, dtype.elementType))
        elif isinstance(dtype, T.MapType):
            entries = F.array_sort(F.map_entries(col))
            arrays.append((sep.join(path), entries, T.StructType([
                T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])))
        else:
            scalars.append(col.alias(sep.join(path)))

    for f in df.schema.fields:
        if f.name in keys:
            continue
        walk(F.col(quote_name(f.name)), (f.name,), f.dataType)
    tables[table] = df.select(*scalars)

    depth = sum(1 for k in keys if k.startswith("idx"))
    idx_name = "idx" if depth == 0 else f"idx{depth}"
    for path, col, element_type in arrays:
        child_name = f"{table}_{path.replace(sep, '_')}"
        exploded = df.select(
            *[F.col(quote_name(k)) for k in keys],
            F.posexplode(col).alias(idx_name, "val"),
        )
        if isinstance(element_type, T.StructType):
            exploded = exploded.select(
                *[F.col(quote_name(k)) for k in keys], idx_name,
                *[F.col("val").getField(f.name).alias(f.name) for f in element_type.fields],
            )
        _split(exploded, keys + [idx_name], child_name, sep, tables)

"""The flatten job: stream records -> one flat, typed row per record -> files.

Decode, filter and flatten are one projection over the micro-batch: a single
`from_json` per record, no Python and no exchange.  The only state is the
re-delivery filter, which keeps every sequence number seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from streamflat.operators.nested import decode_flat


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Remove re-delivered copies (same seq_no) from a record stream.

    There is no watermark: it would also drop new records of a shard that
    lags behind the others.  So the state grows by one small key a record;
    the state store keeps it on disk.
    """
    return records.dropDuplicates(["seq_no"])


def flatten_records(
    records: DataFrame,
    wire_schema: T.StructType,
    output_schema: T.StructType,
    carry: tuple[str, ...] = ("seq_no",),
) -> DataFrame:
    """Decodable records as flat rows: the `carry` columns, then one column per
    declared leaf named by its dotted path (`apiversion`, `appdata.name`, ...).

    Works on batch and streaming frames alike.
    """
    return decode_flat(records, wire_schema, output_schema, carry=carry)


def flat_schema(output_schema: T.StructType, carry: T.StructType) -> T.StructType:
    """Schema of `flatten_records` output, for reading its files back."""
    from streamflat.functions.schema import leaves

    fields = list(carry.fields)
    fields += [T.StructField(leaf.path, leaf.data_type) for leaf in leaves(output_schema)]
    return T.StructType(fields)

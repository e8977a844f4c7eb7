"""The declared telemetry table: its schemas and its registration in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamflat.functions.schema import (
    TELEMETRY_TABLE,
    TELEMETRY_WIRE_TABLE,
    declared_columns,
    declared_tables,
    ddl_of,
    parse_ddl,
    quote,
)


def telemetry_schemas(spark: SparkSession, catalog: DataFrame) -> tuple[T.StructType, T.StructType]:
    """(wire schema, output schema) of the telemetry record.

    Producers send camelCase keys, which JSON decoding matches with exact
    case, so records are decoded with the camelCase declaration and the
    columns are named after the catalog's declaration (top level in lower
    case).  Both declarations must have the same shape.
    """
    tables = declared_tables(catalog, [TELEMETRY_WIRE_TABLE, TELEMETRY_TABLE])
    wire = parse_ddl(spark, ddl_of(tables[TELEMETRY_WIRE_TABLE]))
    output = parse_ddl(spark, ddl_of(tables[TELEMETRY_TABLE]))
    if [f.name.lower() for f in wire.fields] != [f.name.lower() for f in output.fields]:
        raise ValueError("the camelCase and catalog declarations list different columns")
    return wire, output


def register_catalog_table(
    spark: SparkSession,
    catalog: DataFrame,
    location: str,
    database: str = "bench_db",
    table: str = TELEMETRY_TABLE,
    declared: str = TELEMETRY_TABLE,
) -> str:
    """Create `database.table` as an external JSON table over `location`.

    Columns come from the declaration `declared` in the catalog rows.  The
    table can then be read by name, in batch or as a stream
    (`spark.readStream.table(name)`).  Returns the qualified name.
    """
    columns = declared_columns(catalog, declared)
    qualified = f"{quote(database)}.{quote(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    location_literal = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {qualified} ({ddl_of(columns)}) USING json LOCATION '{location_literal}'"
    )
    return f"{database}.{table}"

"""Declared schemas: building them from catalog rows and walking their leaves.

A declared table is a list of (position, column name, Hive-style type text)
rows.  The type text is handed to Spark's own DDL parser; this module only
orders the columns and walks the resulting StructType.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog table names of the declared telemetry record: top-level names in
# lower case, or camelCase as the producers send them.  Nested names keep
# camelCase in both.
TELEMETRY_TABLE = "telemetry_stream"
TELEMETRY_WIRE_TABLE = "telemetry_stream_camel"


@dataclass(frozen=True)
class Leaf:
    """One scalar (or array/map) leaf of a nested schema."""

    position: int
    keys: tuple[str, ...]
    data_type: T.DataType

    @property
    def path(self) -> str:
        return ".".join(self.keys)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declared_columns(catalog: DataFrame, table_name: str) -> list[tuple[int, str, str]]:
    """(position, column_name, data_type) of one declared table, in position order."""
    return declared_tables(catalog, [table_name])[table_name]


def declared_tables(catalog: DataFrame, table_names: list[str]) -> dict[str, list[tuple[int, str, str]]]:
    """Columns of several declared tables, fetched in one job.

    A declaration is a handful of rows that does not grow with the data, so it
    is fetched to the driver to build the plan; repeated rows count once.
    """
    rows = (
        catalog.where(F.col("table_name").isin(table_names))
        .select("table_name", "position", "column_name", "data_type")
        .distinct()
        .collect()
    )
    tables: dict[str, list[tuple[int, str, str]]] = {name: [] for name in table_names}
    for r in rows:
        tables[r.table_name].append((int(r.position), r.column_name, r.data_type))
    return {name: sorted(cols) for name, cols in tables.items()}


def ddl_of(columns: list[tuple[int, str, str]]) -> str:
    return ", ".join(f"{quote(name)} {dtype}" for _, name, dtype in columns)


def parse_ddl(spark: SparkSession, ddl: str) -> T.StructType:
    """StructType of a DDL column list, parsed by Spark."""
    return spark.createDataFrame([], ddl).schema


def declared_schema(spark: SparkSession, catalog: DataFrame, table_name: str) -> T.StructType:
    return parse_ddl(spark, ddl_of(declared_columns(catalog, table_name)))


def leaves(schema: T.StructType) -> list[Leaf]:
    """Leaves of a schema in depth-first declared order; structs are walked,
    arrays and maps are leaves."""
    found: list[Leaf] = []

    def walk(struct: T.StructType, prefix: tuple[str, ...]) -> None:
        for f in struct.fields:
            keys = prefix + (f.name,)
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, keys)
            else:
                found.append(Leaf(len(found) + 1, keys, f.dataType))

    walk(schema, ())
    return found


def type_text(data_type: T.DataType) -> str:
    """Lower-case Hive-style type text: string, bigint, float, struct<a:string>, ..."""
    return data_type.simpleString()


def lower_top_level(schema: T.StructType) -> T.StructType:
    """The same schema with top-level names in lower case, nested names unchanged."""
    return T.StructType(
        [T.StructField(f.name.lower(), f.dataType, f.nullable) for f in schema.fields]
    )

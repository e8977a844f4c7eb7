"""The declared table registered in the session catalog, read in batch and as a stream."""

from __future__ import annotations

import tempfile

from streamflat.functions.schema import TELEMETRY_TABLE, declared_schema, leaves
from streamflat.session import prepare_session
from streamflat.sources.catalog import register_catalog_table
from streamflat.sources.tables import read_table
from tests.conftest import data_dir


def test_register_and_stream_by_name(spark):
    prepare_session(spark)
    base = data_dir("sf0.001")
    catalog = read_table(spark, base, "catalog_columns")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up telemetry lines for the test, in the lower-case catalog spelling.
    lines = ['{"apiversion": "2.4", "eventtype": "play", "appdata": {"name": "n", "version": "1"}}', '{"eventtype": "error"}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{work}/landing")
    name = register_catalog_table(spark, catalog, f"{work}/landing", database="test_db", table="telemetry_stream")
    table = spark.table(name)
    assert [f.name for f in table.schema.fields] == [f.name for f in declared_schema(spark, catalog, TELEMETRY_TABLE).fields]
    assert len(leaves(table.schema)) == 64
    assert sorted(r.eventtype for r in table.select("eventtype").collect()) == ["error", "play"]

    query = (
        spark.readStream.table(name).select("eventtype")
        .writeStream.format("parquet").option("checkpointLocation", f"{work}/cp")
        .trigger(availableNow=True).start(f"{work}/out")
    )
    query.awaitTermination()
    assert sorted(r.eventtype for r in spark.read.parquet(f"{work}/out").collect()) == ["error", "play"]

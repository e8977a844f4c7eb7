"""Input tables of the corpus jobs, and tables kept between steps of a job."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamflat.session import prepare_session, work_path
from streamflat.sources.tables import table_path

# Long texts make large Arrow batches; this many rows keeps one in memory.
ARROW_ROWS = "1000"


def read_corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """One table of the corpus below `base`."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark.read.parquet(table_path(base, name))


def release_memory() -> None:
    """Hand freed memory back to the system, where the C library can: Python workers
    live on for later tasks, beside the executor's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread the table, also when an executor
    is lost, instead of computing its rows again.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

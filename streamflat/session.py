"""Session settings the jobs rely on, and where jobs keep their work files."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: times are bucketed and printed in UTC, and JSON
# objects that repeat a key parse (the last value wins) instead of failing.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Streaming state (re-delivery filters, keyed state) lives in RocksDB, which
# keeps it on local disk instead of executor heap.  A restarted query keeps
# the provider recorded in its checkpoint, so this only picks it for new ones.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Decoded telemetry rows are wide (64 leaves, more with nested structs), and
# Spark turns whole-stage code generation off for plans wider than this limit,
# whose default is 100.  Raised only when still at that default.
CODEGEN_FIELDS_KEY = "spark.sql.codegen.maxFields"
CODEGEN_FIELDS_DEFAULT = "100"
CODEGEN_FIELDS_WIDE = "1000"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_SETTINGS to the session, choose the
    RocksDB state store unless another one was configured, allow code
    generation for wide rows, and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_KEY, HEAP_STATE_STORE) == HEAP_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    if spark.conf.get(CODEGEN_FIELDS_KEY, CODEGEN_FIELDS_DEFAULT) == CODEGEN_FIELDS_DEFAULT:
        spark.conf.set(CODEGEN_FIELDS_KEY, CODEGEN_FIELDS_WIDE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Streaming checkpoints, sink folders and lineage cuts all live below it, so
    that every executor sees them and they survive the loss of a machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running streaming jobs"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/streamflat/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def case_sensitive(spark: SparkSession):
    """Resolve names with exact case while plans are built inside the block.

    Payload schemas inferred from data can hold keys that differ only in
    case (`eventType`, `EventType`); they are distinct fields and must not be
    reported as ambiguous."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield spark
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries inside the block with `partitions` state
    partitions (default: the cluster's total cores).

    A stateful query fixes its partition count when it first starts and keeps
    the one recorded in its checkpoint on every restart, so this only shapes
    new queries: one partition per core, however many executors there are."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    try:
        count = partitions or spark.sparkContext.defaultParallelism
    except Exception:
        count = None
    if count:
        spark.conf.set(key, str(count))
    try:
        yield spark
    finally:
        spark.conf.set(key, previous)

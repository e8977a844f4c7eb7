"""Opening record folders as streams.

The tested transport is Spark's file stream source over a landing folder;
Kafka or Kinesis sources plug in through `fmt` and `options`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_scan(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files of `folder`.

    `max_files_per_trigger` or `max_bytes_per_trigger` bound each micro-batch
    (the two cannot be combined); `glob` keeps only matching file names.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if options:
        reader = reader.options(**options)
    return reader.load(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, in whatever file system it lies."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def from_latest(backlog: DataFrame, run: Callable[[DataFrame], StreamingQuery], checkpoint: str) -> None:
    """Put a new job of the file source at the latest position.

    The file source has no such option, as Kafka's `startingOffsets` is.  So the job
    first runs over `backlog`, the stream of all files that are there, without
    reading any: that notes them in the job's own checkpoint as done.  `run`
    starts the job on a stream, and must stop when that is drained.  A mark beside
    the checkpoint's own files tells a restart that this is done, so files that
    land while the job is down are read.
    """
    spark = backlog.sparkSession
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/started-at-latest")
    store = mark.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(mark):
        return
    # A condition on the files themselves, so they are left out before they are opened.
    query = run(backlog.where("_metadata.file_size < 0"))
    query.awaitTermination()
    store.create(mark).close()

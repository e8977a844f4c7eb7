"""Archives kept in one folder per hour: replacing single hours, and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = "hour_start"
FILE_BYTES = 128 << 20


def write_hours(df: DataFrame, path: str, time_col: str) -> None:
    """Write rows as Parquet below `path`, in a folder for each UTC hour of `time_col`.

    Of an archive that exists, only the hours that `df` has rows for are replaced;
    files of all others stay as they are.  Writing the same rows again gives the
    same archive, so a failed run can simply be repeated.
    """
    hours = df.withColumn(HOUR, F.date_format(F.date_trunc("hour", time_col), "yyyy-MM-dd-HH"))
    hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR).parquet(path)


def read_hours(spark, path: str, columns: list[str]) -> DataFrame:
    """`columns` of an archive written by `write_hours`, and the hour as a timestamp."""
    hour = F.to_timestamp(F.col(HOUR).cast("string"), "yyyy-MM-dd-HH")
    return spark.read.parquet(path).select(*columns, hour.alias(HOUR))


def folder_files(df: DataFrame, folder: list[str]) -> DataFrame:
    """Per folder, named by its partition columns, of a DataFrame read from files:
    `records`, data `files` and their `bytes`."""
    files = df.select(*folder, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy(*folder, "path").agg(F.count("*").alias("records"), F.first("size").alias("size"))
    return per_file.groupBy(*folder).agg(F.sum("records").alias("records"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact(archive: DataFrame, folder: list[str], path: str, fmt: str = "json", file_bytes: int = FILE_BYTES) -> None:
    """Write an archive's records again below `path`, in the same folders but few files.

    `archive` is the whole archive as read, `folder` its partition columns.  A folder
    gets one file for every `file_bytes` that its files hold together.  The old
    archive isn't touched: readers change over once this has succeeded, and never see
    half of it.  A large folder is written by as many tasks as it gets files.
    Files are compressed; one holds about `file_bytes` before that, so that none
    takes a reader long though it can't be split.
    """
    planned = folder_files(archive, folder).select(*[F.col(name).alias(f"_{name}") for name in folder], F.ceil(F.col("bytes") / file_bytes).alias("_files"))
    dealt = (archive.join(planned, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in folder])
             .select(*archive.columns, F.pmod(F.xxhash64(*archive.columns), "_files").alias("_file")))
    dealt.repartition(*folder, "_file").drop("_file").write.partitionBy(*folder).option("compression", "gzip").format(fmt).save(path)

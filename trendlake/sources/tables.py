"""Parquet tables addressed as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def wide_listing(spark: SparkSession) -> Iterator[None]:
    """List the folders of a lake with a few tasks per core.

    Spark otherwise starts a task for every folder, up to 10,000 for each date, and these cost
    far more than the listing itself.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one table; with ``schema`` nothing is inferred."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table, discovering new files as they appear.

    A table stored as a single file is streamed from its folder with a file-name filter,
    since a file stream source needs a directory.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def via_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored once at ``path`` and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

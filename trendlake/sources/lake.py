"""The lake's stored layers: bronze JSON envelopes, silver and gold Parquet.

Every reader declares its schema. Streaming sinks append through Spark's file sink,
whose commit log makes each micro-batch visible exactly once to readers of the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlake.schemas import BRONZE, BRONZE_LANDED, GOLD, SILVER, SILVER_COLUMNS
from trendlake.sources.compaction import read_lake
from trendlake.sources.layout import cluster_bronze_for_write, cluster_for_write
from trendlake.sources.tables import wide_listing

# Default cadences: one-second landing batches, and gold once a minute.
BRONZE_TRIGGER = {"processingTime": "1 second"}
SILVER_TRIGGER: dict[str, Any] = {}
GOLD_TRIGGER = {"processingTime": "1 minute"}
AVAILABLE_NOW = {"availableNow": True}

#: Hadoop's settings for local files without checksum files beside them.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def with_trigger(writer: DataStreamWriter, trigger: dict[str, Any] | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``."""
    return writer.trigger(**trigger) if trigger else writer


# --- bronze -------------------------------------------------------------------------


@contextmanager
def plain_local_files(spark: SparkSession) -> Iterator[None]:
    """Start writes that leave out the checksum files which Hadoop puts beside local files.

    Bronze has a folder and a small file for each batch. Without its native library Hadoop starts
    a process whenever it sets permissions: five times for such a batch, but only twice if there
    is no checksum file. Stores other than local disks are written as ever.
    """
    before = {key: spark.conf.get(key, None) for key in PLAIN_LOCAL_FILES}
    for key, value in PLAIN_LOCAL_FILES.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def land_bronze(df: DataFrame, root: str, mode: str = "append") -> None:
    """Batch write of envelopes (``value``) under ``ingest_date``/``batch_key`` folders."""
    clustered = cluster_bronze_for_write(df.select("value", "ingest_date", "batch_key"))
    with plain_local_files(df.sparkSession):
        clustered.write.mode(mode).partitionBy("ingest_date", "batch_key").json(root)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of a bronze lake with its folder columns, typed by declaration.

    Compacted dates are read from their large files.
    """
    with wide_listing(spark):
        return read_lake(spark, root)


def read_bare_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of a bronze lake whose folders are named ``<date>/<key>``, without column names.

    Landing date and batch key come from each file's path; the lake stays as it is.
    """
    with wide_listing(spark):
        envelopes = spark.read.schema(BRONZE).option("recursiveFileLookup", "true").json(root)
    part = lambda n: F.element_at(F.split("_metadata.file_path", "/"), n)
    return envelopes.select("value", part(-3).try_cast("date").alias("ingest_date"), part(-2).alias("batch_key"))


def read_bronze_date(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Batch read of one landing date, without files that a streaming sink has not committed."""
    with wide_listing(spark):
        return read_lake(spark, root, day)


def stream_bronze(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of new bronze envelopes (``value`` only), discovering new files.

    The folder columns are declared as well, so that the stream can start before the lake
    has any file.
    """
    reader = spark.readStream.schema(BRONZE_LANDED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    with wide_listing(spark):
        return reader.json(root).select("value")


def bronze_sink(
    landed: DataFrame, root: str, checkpoint: str, trigger: dict[str, Any] | None = BRONZE_TRIGGER
) -> StreamingQuery:
    """Append each micro-batch as JSON envelopes holding only ``value``.

    An empty micro-batch writes no file.
    """
    writer = (
        cluster_bronze_for_write(landed.select("value", "ingest_date", "batch_key"))
        .writeStream.format("json")
        .outputMode("append")
        .partitionBy("ingest_date", "batch_key")
        .option("checkpointLocation", checkpoint)
    )
    with plain_local_files(landed.sparkSession):
        return with_trigger(writer, trigger).start(root)


# --- silver -------------------------------------------------------------------------


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of silver; ``created_at`` comes from the folder, typed as a date."""
    return spark.read.schema(SILVER).parquet(root).select(*SILVER_COLUMNS)


def stream_silver(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of new silver rows; the folder column is declared last, where file reads put it."""
    stored = T.StructType([*(f for f in SILVER if f.name != "created_at"), SILVER["created_at"]])
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(root).select(*SILVER_COLUMNS)


def silver_sink(
    silver: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    files_per_key: int | None = None,
) -> StreamingQuery:
    """Append refined rows partitioned by ``created_at``; null dates get their own folder."""
    writer = (
        cluster_for_write(silver, "created_at", files_per_key)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("created_at")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(root)


def overwrite_silver_dates(silver: DataFrame, root: str, files_per_key: int | None = None) -> None:
    """Batch write that replaces only the ``created_at`` partitions present in ``silver``.

    Other dates stay as they are; the null-date partition is replaced like any other.
    """
    (
        cluster_for_write(silver.select(*SILVER_COLUMNS), "created_at", files_per_key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_at")
        .parquet(root)
    )


# --- gold ---------------------------------------------------------------------------


def read_gold(spark: SparkSession, path: str, grain: str | None = None) -> DataFrame:
    """Batch read of gold under its declared schema; ``grain`` keeps one grain only.

    ``grain_size`` is always text, so a label such as ``1.0`` never matches ``1h``; on a
    partitioned root the grain filter prunes the other grain folders.
    """
    gold = spark.read.schema(GOLD).parquet(path)
    return gold if grain is None else gold.where(F.col("grain_size") == F.lit(grain))


def gold_sink(
    gold: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = GOLD_TRIGGER,
    output_mode: str = "append",
    files_per_key: int = 8,
) -> StreamingQuery:
    """Append finished windows partitioned by ``grain_size``.

    Each grain is spread over ``files_per_key`` writers: stateful streams run without
    adaptive execution, which could split a large grain by itself.
    """
    writer = (
        cluster_for_write(gold.select("window", "hashtags", "count", "grain_size"), "grain_size", files_per_key)
        .writeStream.format("parquet")
        .outputMode(output_mode)
        .partitionBy("grain_size")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(root)


def write_gold(gold: DataFrame, root: str, mode: str = "append") -> None:
    """Batch write of stored-shape gold; ``mode="overwrite"`` replaces only its grains.

    Rows are rebalanced on the grain, so each grain gets few files and a large one is
    split over several writers.
    """
    (
        cluster_for_write(gold.select("window", "hashtags", "count", "grain_size"), "grain_size")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("grain_size")
        .parquet(root)
    )

"""Write layout: bronze folder keys and clustering of rows before a partitioned write."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from trendlake.functions.eventtime import timestamp_to_date, timestamp_to_epoch_ms
from trendlake.functions.layout import reversed_clock_key

#: A batch is hot if it has more rows than this among those a task reads at a time (10,000 by default).
HOT_ROWS = 256


def bronze_layout(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingest_date`` (UTC date of the clock) and ``batch_key`` (reversed epoch ms).

    The clock defaults to the micro-batch time, which is what a live consumer files a
    batch under; replays pass the time the line was received.
    """
    clock = F.current_timestamp() if clock is None else clock
    return df.withColumn("ingest_date", timestamp_to_date(clock)).withColumn(
        "batch_key", reversed_clock_key(timestamp_to_epoch_ms(clock))
    )


def cluster_for_write(df: DataFrame, col: str, files_per_key: int | None = None) -> DataFrame:
    """Cluster rows on the partition column before a partitioned write.

    By default the rows are rebalanced on ``col``: adaptive execution keeps one file per
    value where it can and splits a value too large for one task, so a hot date never
    lands on a single writer. With ``files_per_key`` each value is spread over exactly
    that many hash buckets instead.
    """
    if files_per_key is None:
        return df.hint("rebalance", col)
    if files_per_key <= 1:
        return df.repartition(F.col(col))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(int(files_per_key)))
    return df.repartition(F.col(col), salt)


def cluster_bronze_for_write(df: DataFrame) -> DataFrame:
    """Cluster a bronze write on its folder keys, (date, batch), over the session's shuffle width.

    Writing a bronze lake is bound by the number of its folders and files, not by bytes, so adaptive
    execution would leave all of them to one task. A batch goes to one writer and is one file, however
    many tasks read a part of it. Where a task reads many of its rows together, these go to a writer
    for that task, so a hot batch is split.
    """

    def choose_writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TaskContext.get().partitionId() + 1
        for rows in batches:
            key = rows.column("batch_key").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) + 1
            hot = np.bincount(key)[key] > HOT_ROWS if len(key) else key > 0
            yield rows.append_column("_writer", pa.array(np.where(hot, own, 0), pa.int32()))

    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = df.mapInArrow(choose_writer, T.StructType([*df.schema.fields, T.StructField("_writer", T.IntegerType())]))
    return chosen.repartition(width, "ingest_date", "batch_key", "_writer").drop("_writer")


def bronze_layout_from_ms(df: DataFrame, clock_ms: Column) -> DataFrame:
    """``bronze_layout`` for a clock already given in epoch milliseconds."""
    from trendlake.functions.eventtime import ms_to_date

    return df.withColumn("ingest_date", ms_to_date(clock_ms)).withColumn("batch_key", reversed_clock_key(clock_ms))

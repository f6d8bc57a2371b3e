"""Live window counts that write only what has changed, and hour counts built from 5-minute ones."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators.trends import DEFAULT_DELAY, DEFAULT_GRAIN, grain_duration, label_grain, streaming_window_counts, tag_occurrences
from trendlake.sources.lake import GOLD_TRIGGER, with_trigger

CHANGES = "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, hashtags STRING, count BIGINT, trigger BIGINT"


def changes_stream(silver: DataFrame, root: str, checkpoint: str, grain: str = DEFAULT_GRAIN, trigger: dict[str, Any] | None = GOLD_TRIGGER) -> StreamingQuery:
    """Counts every window, open ones included, and writes those that changed in a trigger to that trigger's folder.

    A repeated trigger replaces its own folder, so it changes nothing.
    """

    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/trigger={number}")

    counts = streaming_window_counts(tag_occurrences(silver), grain, delay=None)
    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each window's newest count, as a complete snapshot would hold it."""
    newest = F.max_by("count", "trigger").alias("count")
    return spark.read.schema(CHANGES).parquet(root).groupBy("window", "hashtags").agg(newest)


def chained_gold_frame(silver: DataFrame, fine: str = DEFAULT_GRAIN, coarse: str = "1h", delay: str = DEFAULT_DELAY) -> DataFrame:
    """The gold stream of a coarse grain, summed from the closed windows of a fine one in the same query.

    The coarse grain's state thus gets one row per fine window and tag instead of every occurrence.
    """
    counts = streaming_window_counts(tag_occurrences(silver), fine, delay)
    above = F.window(F.window_time("window"), grain_duration(coarse)).alias("above")
    summed = counts.groupBy(above, "hashtags").agg(F.sum("count").alias("count"))
    return label_grain(summed.withColumnRenamed("above", "window"), coarse)

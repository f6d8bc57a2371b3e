"""What live gold still holds back: the windows in the state of its stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that the gold stream with this checkpoint has counted but not yet written.

    They are read from the stream's own state as of its last finished trigger. Nothing is
    recounted or changed, so the stream goes on as if nobody had looked, and these rows with
    the windows in gold are all windows so far, none twice.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.selectExpr("key.window.start AS window_start", "key.window.end AS window_end", "key.hashtags", "value.count")

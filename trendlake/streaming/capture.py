"""Playing a stored feed back as if it were live.

The capture is cut into folders, one for each span of receive time. Playing it moves one folder
after the other into the feed folder that live jobs read, and waits for the jobs in between, so
every trigger gets one span. What has been played is no longer in the capture, and jobs keep their
own checkpoints, so a replay can stop anywhere and go on later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

HOUR_US = 3_600_000_000


def cut_capture(lines: DataFrame, folder: str, received: str = "received_at", span_us: int = HOUR_US) -> None:
    """Writes ``lines`` to ``folder`` by ``trigger_no``: 0 for the earliest span with lines, then one more for each later one."""
    span = F.floor(F.unix_micros(received) / F.lit(span_us))
    spans = lines.select(span.alias("_span")).distinct()
    numbered = spans.select("_span", (F.row_number().over(Window.orderBy("_span")) - 1).cast("long").alias("trigger_no"))
    cut = lines.withColumn("_span", span).join(numbered, "_span").drop("_span")
    cut.hint("rebalance", "trigger_no").write.partitionBy("trigger_no").parquet(folder)


def capture_stream(spark: SparkSession, feed: str, schema: T.StructType) -> DataFrame:
    """The feed that is played into ``feed``: the lines' columns and ``trigger_no``."""
    _files(spark, feed)[0].mkdirs(_path(spark, feed))
    return spark.readStream.schema(T.StructType([*schema.fields, T.StructField("trigger_no", T.LongType())])).parquet(feed)


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    folder = _path(spark, path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def play_capture(spark: SparkSession, folder: str, feed: str, jobs: Iterable[StreamingQuery], spans: int | None = None) -> int:
    """Plays the next ``spans`` spans (by default all that are left) to running ``jobs``; how many were played?

    A folder appears in the feed at once, on file systems that rename folders in one step.
    """
    jobs = list(jobs)
    files, path = _files(spark, folder)
    left = sorted(int(f.getPath().getName().split("=")[1]) for f in files.listStatus(path) if "trigger_no=" in f.getPath().getName())
    for job in jobs:  # one may have stopped before it read the last span
        job.processAllAvailable()
    for number in left[:spans]:
        if not files.rename(_path(spark, f"{folder}/trigger_no={number}"), _path(spark, f"{feed}/trigger_no={number}")):
            raise OSError(f"span {number} could not be moved to {feed}")
        for job in jobs:
            job.processAllAvailable()
    return len(left[:spans])

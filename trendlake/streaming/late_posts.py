"""A ledger of tag counts that keeps what a watermark drops.

Live gold drops an occurrence whose window has closed, and nothing tells by how much a trend was
undercounted. This stream counts landed batches in the same order against the same watermark, but
stores late occurrences in a table of their own, beside those on time. Every trigger writes its own
folder of each table, named by the trigger's number, so a repeated trigger replaces what it wrote.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.eventtime import ms_to_timestamp
from trendlake.operators.replay import DEFAULT_DELAY_MS, batch_occurrences, with_watermarks
from trendlake.operators.trends import DEFAULT_GRAIN, grain_ms
from trendlake.sources.lake import GOLD_TRIGGER, with_trigger

#: A count per landed batch, window and tag; ``max_ms`` is the latest event time among them.
COUNTS = "start_ms BIGINT, hashtags STRING, n BIGINT, max_ms BIGINT, ingest_date DATE, batch_key STRING, trigger BIGINT"


def late_ledger(
    bronze: DataFrame,
    root: str,
    checkpoint: str,
    grain: str = DEFAULT_GRAIN,
    delay_ms: int = DEFAULT_DELAY_MS,
    trigger: dict[str, Any] | None = GOLD_TRIGGER,
) -> StreamingQuery:
    """Counts a stream of landed bronze rows into ``<root>/on_time`` and ``<root>/late``.

    An occurrence is late when its window ends at or before the latest event time of earlier
    batches less the delay. Batches of a trigger are taken by their clocks, and after those of all
    triggers before. Only the new batches are read: earlier ones count through their latest event time.
    """
    size = grain_ms(grain)

    def record(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        run = f"{root}/batches/trigger={number}"
        batch_occurrences(batch, grain).write.mode("overwrite").parquet(run)
        found = spark.read.parquet(run)
        before = _ledger(spark, root).where(F.col("trigger") < number).agg(F.max("max_ms")).first()[0] if number else None
        marked = with_watermarks(found, delay_ms, before)
        late = F.coalesce(F.col("start_ms") + size <= F.col("watermark"), F.lit(False))
        for table, rows in (("late", marked.where(late)), ("on_time", marked.where(~late))):
            counts = rows.select("start_ms", "hashtags", "n", "max_ms", "ingest_date", "batch_key")
            counts.write.mode("overwrite").parquet(f"{root}/{table}/trigger={number}")

    writer = bronze.select("value", "ingest_date", "batch_key").writeStream.foreachBatch(record)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    parts = [spark.read.schema(COUNTS).parquet(f"{root}/{table}").withColumn("late", F.lit(table == "late")) for table in ("late", "on_time")]
    return parts[0].union(parts[1])


def full_windows(spark: SparkSession, root: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Every window's occurrences of each tag: ``on_time``, ``late`` and both (``count``)."""
    part = lambda late: F.coalesce(F.sum(F.when(F.col("late") == late, F.col("n"))), F.lit(0)).cast("long")
    counts = _ledger(spark, root).groupBy("start_ms", "hashtags").agg(part(False).alias("on_time"), part(True).alias("late"))
    return counts.select(
        ms_to_timestamp(F.col("start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("start_ms") + grain_ms(grain)).alias("window_end"),
        "hashtags",
        "on_time",
        "late",
        (F.col("on_time") + F.col("late")).alias("count"),
    )

"""The lake's streaming stages, each a source, a transform and a checkpointed sink.

A stage reads a stream, applies the same transform the batch jobs use, and writes with
a checkpoint that stores source progress (and window state), so a restarted stage
continues where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Any, Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.eventtime import truncate_timestamp
from trendlake.operators.refine import project_silver
from trendlake.operators.trends import (
    DEFAULT_DELAY,
    DEFAULT_GRAIN,
    label_grain,
    streaming_window_counts,
    tag_occurrences,
)
from trendlake.sources.lake import (
    AVAILABLE_NOW,
    BRONZE_TRIGGER,
    GOLD_TRIGGER,
    bronze_sink,
    gold_sink,
    silver_sink,
    stream_bronze,
    with_trigger,
)
from trendlake.sources.layout import bronze_layout


@contextmanager
def state_width(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start stateful queries with ``partitions`` state partitions.

    A streaming query copies the session's settings when it starts, and its first run
    pins the number of state partitions in the checkpoint. This sets the shuffle width
    only around the start, so the batch width of the session is left as it was.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def etl_stage(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: Callable[[DataFrame], StreamingQuery],
) -> StreamingQuery:
    """Bind a source, a transform and a sink and start the query."""
    return sink(source.transform(transform))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def land_lines(lines: DataFrame, value_col: str = "value", clock: Column | None = None) -> DataFrame:
    """Feed lines as bronze envelopes: the line untouched plus its folder keys.

    Without ``clock`` the micro-batch time files the batch, as a live consumer does.
    """
    if clock is None:
        return bronze_layout(lines.select(F.col(value_col).alias("value")))
    staged = lines.select(F.col(value_col).alias("value"), clock.alias("_clock"))
    return bronze_layout(staged, F.col("_clock")).drop("_clock")


def received_second_clock(received_at: Column) -> Column:
    """Batch clock of a replayed line: its receive time truncated to the second."""
    return truncate_timestamp(received_at, 1000)


def ingest_stream(
    lines: DataFrame,
    bronze_root: str,
    checkpoint: str,
    value_col: str = "value",
    clock: Column | None = None,
    trigger: dict[str, Any] | None = BRONZE_TRIGGER,
) -> StreamingQuery:
    """Feed to bronze: land every line, unparsed, filed by date and reversed clock."""
    return etl_stage(
        lines,
        lambda df: land_lines(df, value_col, clock),
        lambda df: bronze_sink(df, bronze_root, checkpoint, trigger),
    )


def refine_stream(
    bronze: DataFrame,
    silver_root: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    files_per_key: int | None = None,
) -> StreamingQuery:
    """Bronze to silver: one silver row per bronze row, partitioned by event date."""
    return etl_stage(
        bronze,
        project_silver,
        lambda df: silver_sink(df, silver_root, checkpoint, trigger, files_per_key),
    )


def gold_stream_frame(silver: DataFrame, grain: str = DEFAULT_GRAIN, delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """Silver stream to the gold stream of one grain (window struct, tag, count, grain)."""
    counts = streaming_window_counts(tag_occurrences(silver), grain, delay)
    return label_grain(counts, grain)


def aggregate_stream(
    silver: DataFrame,
    gold_root: str,
    checkpoint: str,
    grain: str = DEFAULT_GRAIN,
    delay: str = DEFAULT_DELAY,
    trigger: dict[str, Any] | None = GOLD_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Silver to gold in append mode: each closed window is written once, then evicted."""
    with state_width(silver.sparkSession, state_partitions):
        return gold_sink(gold_stream_frame(silver, grain, delay), gold_root, checkpoint, trigger)


def complete_stream(
    silver: DataFrame,
    snapshot_root: str,
    checkpoint: str,
    grain: str = DEFAULT_GRAIN,
    trigger: dict[str, Any] | None = GOLD_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Window counts in complete mode: every trigger replaces the snapshot with all windows.

    Nothing is held back or dropped as late, so state grows with the number of windows;
    this is the monitoring view, while append-mode gold is the stored record.
    """
    counts = streaming_window_counts(tag_occurrences(silver), grain, delay=None)

    def replace_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_root)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    with state_width(silver.sparkSession, state_partitions):
        return with_trigger(writer, trigger).start()


def console_window_counts(
    silver: DataFrame, grain: str = DEFAULT_GRAIN, rows: int = 50, trigger: dict[str, Any] | None = GOLD_TRIGGER
) -> StreamingQuery:
    """Print every window's counts to the console on each trigger, for debugging.

    Complete mode with no checkpoint of value: nothing is stored, so nothing resumes.
    """
    counts = streaming_window_counts(tag_occurrences(silver), grain, delay=None)
    writer = counts.writeStream.outputMode("complete").format("console").option("numRows", rows).option(
        "truncate", "false"
    )
    return with_trigger(writer, trigger).start()


def replay_landed_batches(
    spark: SparkSession,
    bronze_root: str,
    gold_root: str,
    checkpoint: str,
    grain: str = DEFAULT_GRAIN,
    delay: str = DEFAULT_DELAY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Replay a landed bronze lake into gold, one landing batch per micro-batch.

    Files are taken oldest first, one per trigger, so a lake landed live (one file per
    batch folder, written in clock order) is replayed in landing order. Run once per
    landing, each run ends with an idle batch that brings the watermark up to date, and
    the gold equals ``operators.replay.replay_gold``, which computes it as one batch job.
    When many landings run back to back in one run, Spark drops late rows against the
    watermark of the batch before, so a few more late rows are counted.
    """
    bronze = stream_bronze(spark, bronze_root, max_files_per_trigger=1)
    gold = gold_stream_frame(project_silver(bronze), grain, delay)
    with state_width(spark, state_partitions):
        return gold_sink(gold, gold_root, checkpoint, AVAILABLE_NOW)

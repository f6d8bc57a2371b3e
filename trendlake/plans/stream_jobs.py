"""Streaming jobs of the lake, each run to the end of its input (``availableNow``).

Every stage keeps its own checkpoint beside, never inside, the table it writes. The
results are read back from storage, so they are what the lake actually holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators.refine import project_silver
from trendlake.operators.reports import peak_tag_counts, top_tags_sql
from trendlake.operators.trends import flatten_window
from trendlake.schemas import BRONZE_LANDED, SILVER
from trendlake.sources.lake import (
    AVAILABLE_NOW,
    GOLD_TRIGGER,
    gold_sink,
    read_bronze,
    read_gold,
    read_silver,
    stream_bronze,
    stream_silver,
)
from trendlake.sources.tables import stream_table, wide_listing
from trendlake.streaming.jobs import (
    aggregate_stream,
    complete_stream,
    gold_stream_frame,
    ingest_stream,
    received_second_clock,
    refine_stream,
    run_to_end,
    state_width,
)
from trendlake.workspace import LakeLayout, new_run_folder

FEED_SCHEMA = "line_no BIGINT, received_at TIMESTAMP, line STRING"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new checkpoint: one per task slot of the cluster."""
    return spark.sparkContext.defaultParallelism


def _bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "bronze_lines", BRONZE_LANDED).select("value")


def _silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "silver_posts", SILVER)


def refine_to_lake(spark: SparkSession, bronze_stream: DataFrame, lake: LakeLayout) -> None:
    with wide_listing(spark):  # each trigger lists its new files
        run_to_end(refine_stream(bronze_stream, lake.silver, lake.checkpoint("refine"), AVAILABLE_NOW))


def aggregate_lake(spark: SparkSession, lake: LakeLayout, grain: str = "5m") -> None:
    run_to_end(
        aggregate_stream(
            stream_silver(spark, lake.silver), lake.gold(grain), lake.checkpoint(f"aggregate_{grain}"),
            grain, trigger=AVAILABLE_NOW, state_partitions=default_state_partitions(spark),
        )
    )


def refine_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze lines into date-partitioned silver and read silver back."""
    lake = LakeLayout(new_run_folder(spark, "refine"))
    refine_to_lake(spark, _bronze_stream(spark, folder), lake)
    return read_silver(spark, lake.silver)


def _aggregate_silver_table(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    lake = LakeLayout(new_run_folder(spark, f"aggregate_{grain}"))
    run_to_end(
        aggregate_stream(
            _silver_stream(spark, folder), lake.gold(grain), lake.checkpoint(f"aggregate_{grain}"),
            grain, trigger=AVAILABLE_NOW, state_partitions=default_state_partitions(spark),
        )
    )
    return flatten_window(read_gold(spark, lake.gold(grain), grain))


def aggregate_silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 5-minute windows from streamed silver, appended once each to gold."""
    return _aggregate_silver_table(spark, folder, "5m")


def stream_hourly_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-hour windows from streamed silver, under their own root and checkpoint."""
    return _aggregate_silver_table(spark, folder, "1h")


def stream_window_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete-mode snapshot of 5-minute window counts, open windows included."""
    run = new_run_folder(spark, "complete")
    snapshot = f"{run}/snapshot"
    run_to_end(complete_stream(_silver_stream(spark, folder), snapshot, f"{run}/_checkpoints/complete",
                               trigger=AVAILABLE_NOW, state_partitions=default_state_partitions(spark)))
    return flatten_window(spark.read.parquet(snapshot)).select("window_start", "window_end", "hashtags", "count")


def stream_gold_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """One streaming query from bronze lines to closed 5-minute gold, no stored silver."""
    lake = LakeLayout(new_run_folder(spark, "bronze_to_gold"))
    gold = gold_stream_frame(project_silver(_bronze_stream(spark, folder)), "5m")
    with state_width(spark, default_state_partitions(spark)):
        query = gold_sink(gold, lake.gold("5m"), lake.checkpoint("bronze_to_gold"), AVAILABLE_NOW)
    run_to_end(query)
    return flatten_window(read_gold(spark, lake.gold("5m"), "5m"))


def run_lake_report(spark: SparkSession, bronze_stream: DataFrame, lake: LakeLayout) -> DataFrame:
    """Bronze stream through stored silver and gold, then the top-ten report on gold."""
    refine_to_lake(spark, bronze_stream, lake)
    aggregate_lake(spark, lake, "5m")
    return top_tags_sql(spark, peak_tag_counts(read_gold(spark, lake.gold("5m"), "5m")))


def run_feed_to_report(spark: SparkSession, lines: DataFrame, lake: LakeLayout, value_col: str = "value",
                       clock=None) -> DataFrame:
    """The whole lake: feed lines landed to bronze, refined, aggregated, then reported.

    Each stage runs to the end of its input before the next starts; each keeps its own
    checkpoint, so the chain can be re-run after new input arrives.
    """
    run_to_end(ingest_stream(lines, lake.bronze, lake.checkpoint("ingest"), value_col, clock, AVAILABLE_NOW))
    return run_lake_report(spark, stream_bronze(spark, lake.bronze), lake)


def run_live_lake(
    spark: SparkSession, lines: DataFrame, lake: LakeLayout, value_col: str = "value", clock=None,
    gold_trigger: dict | None = GOLD_TRIGGER,
) -> list[StreamingQuery]:
    """Starts the whole lake: feed lines to bronze, to silver, to 5-minute gold, all at once.

    The three streams, returned in this order, run until they are stopped. Each keeps its own
    checkpoint in ``lake``, so calling this again continues where they stopped.
    """
    landing = ingest_stream(lines, lake.bronze, lake.checkpoint("ingest"), value_col, clock)
    refining = refine_stream(stream_bronze(spark, lake.bronze), lake.silver, lake.checkpoint("refine"))
    counting = aggregate_stream(
        stream_silver(spark, lake.silver), lake.gold("5m"), lake.checkpoint("aggregate_5m"),
        trigger=gold_trigger, state_partitions=default_state_partitions(spark),
    )
    return [landing, refining, counting]


def drain_and_stop(streams: list[StreamingQuery]) -> None:
    """Lets every line that has arrived pass all stages, in order, then stops them."""
    try:
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()


def lake_bronze_to_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Chained streaming stages bronze -> silver -> gold, then the peak report."""
    lake = LakeLayout(new_run_folder(spark, "lake"))
    return run_lake_report(spark, _bronze_stream(spark, folder), lake)


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "feed_lines", spark.createDataFrame([], FEED_SCHEMA).schema)


def ingest_feed(spark: SparkSession, folder: str, lake: LakeLayout) -> None:
    """Land every feed line as a bronze envelope, filed by its receive second."""
    run_to_end(
        ingest_stream(
            _feed_stream(spark, folder), lake.bronze, lake.checkpoint("ingest"), value_col="line",
            clock=received_second_clock(F.col("received_at")), trigger=AVAILABLE_NOW,
        )
    )


def ingest_feed_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw feed lines into the bronze lake and read the envelopes back."""
    lake = LakeLayout(new_run_folder(spark, "ingest"))
    ingest_feed(spark, folder, lake)
    return read_bronze(spark, lake.bronze)


def feed_to_silver_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines landed to bronze and refined to silver by two chained streams."""
    lake = LakeLayout(new_run_folder(spark, "feed_chain"))
    ingest_feed(spark, folder, lake)
    refine_to_lake(spark, stream_bronze(spark, lake.bronze), lake)
    return read_silver(spark, lake.silver)


def live_feed_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The live lake over the feed so far: gold once every line has passed all three streams."""
    lake = LakeLayout(new_run_folder(spark, "live"))
    clock = received_second_clock(F.col("received_at"))
    with wide_listing(spark):
        drain_and_stop(run_live_lake(spark, _feed_stream(spark, folder), lake, "line", clock, gold_trigger=None))
    return flatten_window(read_gold(spark, lake.gold("5m"), "5m"))

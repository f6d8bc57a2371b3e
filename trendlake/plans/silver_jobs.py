"""Batch jobs over the silver table ``silver_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.functions.eventtime import epoch_ms_to_date, epoch_ms_to_timestamp
from trendlake.functions.posts import encode_json
from trendlake.operators import silver as ops
from trendlake.operators.activity import active_spells, add_scores, top_scores
from trendlake.operators.reports import peak_tag_counts, top_tags
from trendlake.operators.trends import (
    flatten_window,
    nest_window,
    silver_window_counts,
    tag_occurrences,
    windowed_tag_counts,
)
from trendlake.schemas import SILVER, SILVER_COLUMNS
from trendlake.sources.lake import read_gold, write_gold
from trendlake.sources.tables import read_table, via_table
from trendlake.workspace import new_run_folder

HOT_TAG = "#orbitfest"


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_posts", SILVER).select(*SILVER_COLUMNS)


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags with the highest count in any 5-minute window of silver."""
    counts = windowed_tag_counts(tag_occurrences(silver_table(spark, folder)), "5m")
    return top_tags(peak_tag_counts(counts))


def rebuild_gold_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute 5-minute gold from all of silver and replace the 5m grain of a gold root.

    The write overwrites only the ``grain_size=5m`` partition, so other grains stay.
    """
    gold = silver_window_counts(silver_table(spark, folder), "5m")
    root = f"{new_run_folder(spark, 'rebuild_gold')}/gold"
    write_gold(nest_window(gold), root, mode="overwrite")
    return flatten_window(read_gold(spark, root, "5m"))


def epoch_ms_to_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's millisecond text as event time and UTC date, null when not a valid count."""
    silver = silver_table(spark, folder)
    return silver.select(
        "timestamp_ms",
        epoch_ms_to_timestamp(F.col("timestamp_ms")).alias("event_time"),
        epoch_ms_to_date(F.col("timestamp_ms")).alias("event_date"),
    )


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag occurrence with its event time (null when untimed)."""
    return tag_occurrences(silver_table(spark, folder), keep_untimed=True).select("event_time", "hashtags")


def encode_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver row as one JSON line with every key present, nulls included."""
    return silver_table(spark, folder).select(encode_json(*SILVER_COLUMNS).alias("value"))


def hourly_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag occurrences per one-hour window, every window included."""
    return silver_window_counts(silver_table(spark, folder), "1h")


def daily_tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_tag_totals(silver_table(spark, folder))


def tag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_seen(silver_table(spark, folder))


def tag_timeline(spark: SparkSession, folder: str, tag: str = HOT_TAG) -> DataFrame:
    return ops.tag_timeline(silver_table(spark, folder), tag)


def post_volume_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return ops.post_volume(silver_table(spark, folder))


def top_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_tags_per_window(silver_table(spark, folder), k=3)


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.case_variants(silver_table(spark, folder))


def approx_distinct_tags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_per_day(silver_table(spark, folder))


def approx_heavy_hitter_tags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_hitters(silver_table(spark, folder))


def silver_quality_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quality_by_date(silver_table(spark, folder))


def tag_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's 5-minute count beside the previous window's, and the rise between them."""
    return ops.tag_velocity(silver_table(spark, folder))


def location_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """What is trending where: the ten tags with the highest 5-minute peak per author location."""
    return ops.location_top_tags(silver_table(spark, folder))


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """What a trend is about: the ten tags most often used in the same post as each tag."""
    return ops.related_tags(silver_table(spark, folder))


def tag_active_spells(spark: SparkSession, folder: str) -> DataFrame:
    """When each tag was alive: its spells of use, ended by more than 30 minutes of silence."""
    return active_spells(silver_table(spark, folder))


def trending_now(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hottest tags when each use loses half its weight every hour; all scores are stored."""
    scores = via_table(add_scores(None, silver_table(spark, folder)), f"{new_run_folder(spark, 'trending')}/scores")
    return top_scores(scores)

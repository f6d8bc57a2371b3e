"""Batch jobs over the bronze table ``bronze_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.operators import keywords
from trendlake.operators.activity import author_sketches, distinct_authors
from trendlake.operators.bronze import arrival_lag, author_reach, classify_lines, dedupe_posts, partition_profile, status_counts
from trendlake.operators.feed_health import feed_outages as outages, field_census
from trendlake.operators.glued import recover_glued
from trendlake.operators.purge import purge_deleted
from trendlake.operators.replay import late_tag_share as replay_late_tag_share, replay_gold, watermark_drops
from trendlake.operators.refine import hashtag_lists, parse_post_fields as parse_fields, project_silver
from trendlake.operators.trends import tag_occurrences, windowed_tag_counts
from trendlake.schemas import BRONZE_LANDED
from trendlake.sources.lake import land_bronze, overwrite_silver_dates, read_silver
from trendlake.sources.tables import read_table, via_table
from trendlake.workspace import new_run_folder


def bronze_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_lines", BRONZE_LANDED)


def parse_post_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The four post fields of every bronze line, nulls as found."""
    return parse_fields(bronze_table(spark, folder).select("value"))


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze line's tags in order, as an array and comma-joined."""
    return hashtag_lists(bronze_table(spark, folder).select("value"))


def bronze_windowed_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag counts per 5-minute window straight from bronze, every window included.

    Refining and counting fuse into one plan; silver is never stored.
    """
    silver = project_silver(bronze_table(spark, folder).select("value"))
    return windowed_tag_counts(tag_occurrences(silver), "5m")


def backfill_silver_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from all of bronze in one batch, replacing only the dates produced.

    Running it twice gives the same silver: a dynamic partition overwrite replaces each
    rebuilt date folder whole, null dates included, and leaves other dates alone.
    """
    silver = project_silver(bronze_table(spark, folder).select("value"))
    root = f"{new_run_folder(spark, 'backfill_silver')}/silver_backfill"
    overwrite_silver_dates(silver, root)
    return read_silver(spark, root)


def validate_bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every line, quarantine the bad ones, and count lines per date and status.

    Bad lines are written with their status to a quarantine table partitioned by
    landing date; only ``ok`` lines go on to refining. Lines are parsed once, for the
    quarantine: the bad counts are then read from it, and the ``ok`` counts are the rest
    of each date's rows, counted from the date column alone.
    """
    bronze = bronze_table(spark, folder)
    quarantine = f"{new_run_folder(spark, 'validate_bronze')}/quarantine"
    write_quarantine(classify_lines(bronze), quarantine)
    bad = status_counts(spark.read.schema(QUARANTINE).parquet(quarantine))
    per_date = bronze.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("all_rows"))
    bad_per_date = bad.groupBy("ingest_date").agg(F.sum("rows").alias("bad_rows"))
    ok = (
        per_date.join(bad_per_date, "ingest_date", "left")
        .select(
            "ingest_date",
            F.lit("ok").alias("status"),
            (F.col("all_rows") - F.coalesce(F.col("bad_rows"), F.lit(0))).cast("long").alias("rows"),
        )
        .where(F.col("rows") > 0)
    )
    return bad.unionByName(ok)


QUARANTINE = "value STRING, batch_key STRING, status STRING, ingest_date DATE"


def write_quarantine(classified: DataFrame, root: str) -> None:
    """Append the non-``ok`` lines with their status, partitioned by landing date."""
    bad = classified.where(F.col("status") != F.lit("ok")).select("value", "batch_key", "status", "ingest_date")
    bad.hint("rebalance", "ingest_date").write.mode("append").partitionBy("ingest_date").parquet(root)


def ok_lines(classified: DataFrame) -> DataFrame:
    """The lines fit for refining."""
    return classified.where(F.col("status") == F.lit("ok")).drop("status")


def dedupe_bronze_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the earliest landed copy of each post id and store them as a bronze lake.

    The kept rows are computed once and written as a table in the run folder, which cuts
    the lineage: the bronze lake and the returned rows both read that table, so no line
    is parsed twice and a lost executor never re-runs the de-duplication.
    """
    run = new_run_folder(spark, "dedupe_bronze")
    dedupe_posts(bronze_table(spark, folder)).write.parquet(f"{run}/kept")
    kept = spark.read.schema(KEPT_POSTS).parquet(f"{run}/kept")
    land_bronze(kept, f"{run}/bronze")
    return kept


KEPT_POSTS = "post_id BIGINT, value STRING, ingest_date DATE, batch_key STRING"


def arrival_lag_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_lag(bronze_table(spark, folder))


def bronze_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return partition_profile(bronze_table(spark, folder))


def recover_glued_posts(spark: SparkSession, folder: str) -> DataFrame:
    return recover_glued(bronze_table(spark, folder).select("value"))


def track_lists_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_lists")


def filter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.filter_keywords(bronze_table(spark, folder).select("value"), track_lists_table(spark, folder))


def keyword_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.match_counts(bronze_table(spark, folder).select("value"), track_lists_table(spark, folder))


def top_hashtags_per_track_list(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.top_tags_per_list(bronze_table(spark, folder).select("value"), track_lists_table(spark, folder))


def replay_bronze_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as the live 5-minute watermark would have written it, batches in landing order."""
    return replay_gold(bronze_table(spark, folder))


def watermark_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date, the occurrences a 5-minute watermark drops in landing order."""
    return watermark_drops(bronze_table(spark, folder))


def late_tag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, the share of its occurrences a 5-minute watermark drops in landing order."""
    return replay_late_tag_share(bronze_table(spark, folder))


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per track list, its matched posts and those that another list matches too."""
    return keywords.list_overlap(bronze_table(spark, folder).select("value"), track_lists_table(spark, folder))


def tag_author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Broad trends against those pushed by one account: posts, authors and top author per tag."""
    return author_reach(bronze_table(spark, folder).select("value"))


def purge_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze without deleted posts, stored by landing date, and the silver rebuilt from it."""
    run = new_run_folder(spark, "purge")
    kept = purge_deleted(bronze_table(spark, folder), run)
    kept.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(f"{run}/bronze")
    bronze = spark.read.schema(BRONZE_LANDED).parquet(f"{run}/bronze").select(*BRONZE_LANDED.names)
    overwrite_silver_dates(project_silver(bronze.select("value")), f"{run}/silver")
    return bronze


def rolling_day_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Hour by hour, about how many authors posted in the last 24 hours; one summary per hour is stored."""
    sketches = via_table(author_sketches(bronze_table(spark, folder)), f"{new_run_folder(spark, 'authors')}/hours")
    return distinct_authors(sketches, 24)


def bronze_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date, every field of the bronze objects with its type, and whether it is new."""
    return field_census(bronze_table(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When nothing arrived for more than ten minutes, and how many posts of that time came in later."""
    return outages(read_table(spark, folder, "feed_lines"))

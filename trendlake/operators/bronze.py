"""Audits and clean-ups of bronze: line classification, post de-duplication, arrival
lag and the partition profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import epoch_ms
from trendlake.functions.layout import clock_from_batch_key
from trendlake.functions.posts import LINE_END, is_object_line, parse_object, post_text
from trendlake.functions.tags import extract_hashtags
from trendlake.operators.refine import with_post_fields

LATE_AFTER_MS = 300_000

# Every field is a string so that any JSON value, of any type, reads as non-null.
_PROBE = "timestamp_ms STRING, text STRING, extended_tweet STRING"

STATUSES = ("null", "not_json", "not_post", "bad_time", "ok")


def line_status(value: F.Column) -> F.Column:
    """Status of one bronze line, by the first rule that applies.

    ``null``: no value. ``not_json``: blank, cut off, or not a JSON object (a first
    object followed by more objects is judged by the first). ``not_post``: the object
    has no non-null ``text``, ``extended_tweet`` or ``timestamp_ms``. ``bad_time``: no
    valid epoch-millisecond ``timestamp_ms``. ``ok``: a usable post.
    """
    probe = parse_object(value, _PROBE)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(~is_object_line(value, probe[LINE_END]), F.lit("not_json"))
        .when(
            probe["timestamp_ms"].isNull() & probe["text"].isNull() & probe["extended_tweet"].isNull(),
            F.lit("not_post"),
        )
        .when(epoch_ms(probe["timestamp_ms"]).isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def classify_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a ``status`` column."""
    return bronze.withColumn("status", line_status(F.col("value")))


def status_counts(classified: DataFrame) -> DataFrame:
    """Rows per landing date and status."""
    return classified.groupBy("ingest_date", "status").agg(F.count(F.lit(1)).alias("rows"))


def dedupe_posts(bronze: DataFrame) -> DataFrame:
    """One row per top-level post id: the earliest landed copy.

    The earliest is the smallest batch clock, then the smallest value. ``min`` over a
    struct is a two-phase aggregate, so a post delivered many times is folded map-side.
    """
    value = F.col("value")
    parsed = bronze.select("value", "ingest_date", "batch_key", F.inline(F.array(parse_object(value, "id BIGINT"))).alias("post_id", "_line_end"))
    posts = parsed.where(F.col("post_id").isNotNull() & is_object_line(value, F.col("_line_end")))
    ids = posts.select("post_id", clock_from_batch_key(F.col("batch_key")).alias("clock"), "value", "ingest_date", "batch_key")
    first = ids.groupBy("post_id").agg(F.min(F.struct("clock", "value", "ingest_date", "batch_key")).alias("k"))
    return first.select("post_id", "k.value", "k.ingest_date", "k.batch_key")


def arrival_lag(bronze: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per landing date: posts, posts later than ``late_after_ms``, and the lag range."""
    value = F.col("value")
    parsed = bronze.select("value", "ingest_date", "batch_key", F.inline(F.array(parse_object(value, "timestamp_ms STRING"))).alias("timestamp_ms", "_line_end"))
    posts = parsed.where(F.col("timestamp_ms").isNotNull() & is_object_line(value, F.col("_line_end"))).select(
        "ingest_date",
        (clock_from_batch_key(F.col("batch_key")) - epoch_ms(F.col("timestamp_ms"))).alias("lag_ms"),
    ).where(F.col("lag_ms").isNotNull())
    return posts.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_after_ms), F.lit(1))).alias("late_posts"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.min("lag_ms").alias("min_lag_ms"),
    )


def partition_profile(bronze: DataFrame) -> DataFrame:
    """Per landing date: rows, batch folders, largest batch, null values, characters.

    Batches are summarised first, so the second aggregate sees one row per batch.
    """
    batches = bronze.groupBy("ingest_date", "batch_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.sum(F.length("value")).alias("chars"),
    )
    return batches.groupBy("ingest_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("batches"),
        F.max("n").alias("largest_batch"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("total_chars"),
    )


def author_reach(bronze: DataFrame) -> DataFrame:
    """Per tag: its posts, their distinct authors, and the author with the most of them.

    Posts are first counted per tag and author, so one busy account is one row per task.
    """
    fields = with_post_fields(bronze, author=True).where(F.col("author").isNotNull())
    tags = F.array_distinct(extract_hashtags(post_text(F.col("full_text"), F.col("text"))))
    counts = fields.select("author", F.explode(tags).alias("hashtags")).groupBy("hashtags", "author").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("less"), "author"))
    return counts.groupBy("hashtags").agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"), most.alias("top")).select(
        "hashtags", "posts", "authors", F.col("top.author").alias("top_author"), (-F.col("top.less")).alias("top_author_posts")
    )

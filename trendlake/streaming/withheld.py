"""Refining that leaves out deleted posts: lines wait until a delete notice for them can no longer come."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlake.functions.posts import LINE_END, parse_object
from trendlake.operators.glued import glued_objects

_IDS = (
    "id BIGINT, retweeted_status STRUCT<id: BIGINT>, quoted_status STRUCT<id: BIGINT>, "
    "delete STRUCT<status: STRUCT<id: BIGINT>>"
)

DEFAULT_HOLD = timedelta(hours=6)


@contextmanager
def newest_watermark(spark: SparkSession) -> Iterator[None]:
    """Queries started here take the newest of their watermarks.

    Both sides of the join with the notices come from one feed, and notices are rare: waiting for
    the next one would hold all lines back.
    """
    key = "spark.sql.streaming.multipleWatermarkPolicy"
    before = spark.conf.get(key)
    spark.conf.set(key, "max")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def line_ids(value: Column) -> tuple[Column, Column]:
    """The ids of posts that a line holds, embedded ones included, and those that it deletes; from all of its objects."""
    several = glued_objects(F.when(value.rlike(r"\}\s*\{"), value))
    parsed = F.transform(F.coalesce(several, F.array(value)), lambda text: parse_object(text, _IDS))
    objects = F.filter(parsed, lambda o: o[LINE_END].isNotNull())
    held = F.flatten(F.transform(objects, lambda o: F.array(o["id"], o["retweeted_status"]["id"], o["quoted_status"]["id"])))
    return F.array_distinct(F.array_compact(held)), F.array_distinct(F.array_compact(F.transform(objects, lambda o: o["delete"]["status"]["id"])))


def withhold_deleted(lines: DataFrame, key: str, received: str, value: str, hold: timedelta = DEFAULT_HOLD) -> DataFrame:
    """A stream of lines without those that hold a deleted post: the columns ``key``, ``received`` and ``value``.

    A notice counts for lines received at most ``hold`` before or after it. So each line waits in the
    stream's state until the feed is ``hold`` further, and lines and notices older than that are
    forgotten. ``key`` tells lines apart that are received at the same time.

    Start the query under ``newest_watermark``.
    """
    held, deletes = line_ids(F.col(value))
    feed = lines.select(key, received, value, held.alias("held"), deletes.alias("deletes")).withWatermark(received, "0 seconds")
    posts = feed.select(key, received, value, F.explode_outer("held").alias("held_id"))
    notices = feed.select(F.explode("deletes").alias("deleted_id"), F.col(received).alias("noticed"))
    span = F.expr(f"INTERVAL {int(hold.total_seconds())} SECONDS")
    near = (F.col("noticed") >= F.col(received) - span) & (F.col("noticed") <= F.col(received) + span)
    judged = posts.join(notices, (F.col("held_id") == F.col("deleted_id")) & near, "left_outer")
    return judged.groupBy(key, received, value).agg(F.count("deleted_id").alias("notices")).where("notices = 0").drop("notices")

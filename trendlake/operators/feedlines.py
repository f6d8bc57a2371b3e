"""Posts encoded as feed lines, the shape the lake receives them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.posts import encode_json


def encode_post_lines(
    posts: DataFrame,
    ms_col: str = "ms",
    text_col: str = "text",
    full_text_col: str = "full_text",
    location_col: str = "location",
) -> DataFrame:
    """One JSON post object per row in column ``value``, nulls written as ``null``.

    The object carries ``timestamp_ms`` (decimal text), ``text``,
    ``extended_tweet.full_text`` and ``user.location``: the four leaves refining reads.
    Other columns of ``posts`` are kept.
    """
    value = encode_json(
        F.col(ms_col).cast("string").alias("timestamp_ms"),
        F.col(text_col).alias("text"),
        F.struct(F.col(full_text_col).alias("full_text")).alias("extended_tweet"),
        F.struct(F.col(location_col).alias("location")).alias("user"),
    )
    return posts.withColumn("value", value)

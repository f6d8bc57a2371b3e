"""Bronze to silver: parse each raw line once and derive the five silver columns.

No row is ever removed here: malformed lines, notices and repeats become silver rows with
empty strings, so silver and bronze row counts always match.
"""

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import epoch_ms_to_date
from trendlake.functions.posts import is_object_line, parse_post, post_location, post_text, string_only
from trendlake.functions.tags import extract_hashtags, join_tags_csv
from trendlake.schemas import SILVER_COLUMNS

POST_FIELD_COLUMNS = ["timestamp_ms", "text", "full_text", "location"]


def with_post_fields(df: DataFrame, value_col: str = "value", author: bool = False, post_id: bool = False) -> DataFrame:
    """Add the raw post fields ``timestamp_ms``, ``text``, ``full_text``, ``location``.

    With ``author``, the author's id is added as well; with ``post_id``, the post's own.

    The JSON is parsed once per row: the parsed struct goes through a one-element
    ``inline`` so the optimizer cannot copy the parse into every field access. A line
    that is not JSON objects throughout (null, blank, cut off, text after an object) gives
    four nulls, even when the reader salvaged fields before the break.
    """
    value = F.col(value_col)
    parsed = F.inline(F.array(parse_post(value))).alias("_timestamp_ms", "_text", "_extended_tweet", "_user", "_id", "_line_end")
    # The flag is its own column so each row evaluates it once, not once per field.
    flagged = df.select("*", parsed).withColumn("_ok", is_object_line(value, F.col("_line_end")))
    ok = F.col("_ok")
    return flagged.select(
        *[F.col(c) for c in df.columns],
        F.when(ok, F.col("_timestamp_ms")).alias("timestamp_ms"),
        F.when(ok, F.col("_text")).alias("text"),
        F.when(ok, string_only(F.col("_extended_tweet.full_text"), value, "$.extended_tweet.full_text")).alias("full_text"),
        F.when(ok, string_only(F.col("_user.location"), value, "$.user.location")).alias("location"),
        *([F.when(ok, F.col("_user.id")).alias("author")] if author else []),
        *([F.when(ok, F.col("_id")).alias("post_id")] if post_id else []),
    )


def parse_post_fields(bronze: DataFrame) -> DataFrame:
    """The four post fields of each bronze line, nulls kept as found."""
    return with_post_fields(bronze).select("value", *POST_FIELD_COLUMNS)


def with_post_text(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``timestamp_ms`` and ``post_text`` (extended text, else text, else '')."""
    return (
        with_post_fields(df, value_col)
        .withColumn("post_text", post_text(F.col("full_text"), F.col("text")))
        .drop("text", "full_text")
    )


def project_silver(bronze: DataFrame, value_col: str = "value") -> DataFrame:
    """The five silver columns of each bronze row; works on batch and streaming input."""
    fields = with_post_fields(bronze, value_col)
    text = post_text(F.col("full_text"), F.col("text"))
    return fields.select(
        F.col("timestamp_ms"),
        epoch_ms_to_date(F.col("timestamp_ms")).alias("created_at"),
        text.alias("text"),
        post_location(F.col("location")).alias("location"),
        join_tags_csv(extract_hashtags(text)).alias("hashtags"),
    ).select(*SILVER_COLUMNS)


def hashtag_lists(bronze: DataFrame) -> DataFrame:
    """Each bronze row's tags as an ordered array and as silver's comma-joined text."""
    fields = with_post_fields(bronze)
    tags = extract_hashtags(post_text(F.col("full_text"), F.col("text")))
    return fields.select("value", tags.alias("tags")).withColumn("hashtags", join_tags_csv(F.col("tags")))

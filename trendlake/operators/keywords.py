"""Track lists: which posts each keyword list matches, and what they talk about.

Terms are exploded into one row per (list, term, word); post texts into one row per
distinct matchable token. An equi-join on the word finds, per post and term, how many of
the term's words occur; a term matches when all do. Spark broadcasts the term side while
its size allows that, and shuffles both sides otherwise (adaptive execution splits a hot
word's partition). No pairs of posts and terms are ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import epoch_ms
from trendlake.functions.keywords import match_tokens
from trendlake.functions.tags import extract_hashtags
from trendlake.operators.refine import with_post_fields
from trendlake.operators.reports import DEFAULT_K, top_per_group
from trendlake.operators.trends import grain_ms
from trendlake.functions.eventtime import epoch_ms_to_window_start_ms


def term_words(track_lists: DataFrame) -> DataFrame:
    """One row per distinct word of each non-empty term: list_id, term_id, word, n_words."""
    terms = track_lists.select("list_id", F.posexplode(F.split(F.col("keywords"), ",", -1)).alias("term_id", "term"))
    words = terms.select(
        "list_id",
        "term_id",
        F.array_distinct(F.filter(F.split(F.lower(F.col("term")), r"\s+", -1), lambda w: w != F.lit(""))).alias(
            "words"
        ),
    ).where(F.size("words") > 0)
    return words.select("list_id", "term_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))


def keyed_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a ``row_key``.

    The key comes from the row's position in the deterministic file scan, so a retried
    task recomputes the same keys, and every frame derived from this one agrees on them.
    """
    return bronze.withColumn("row_key", F.monotonically_increasing_id())


def keyed_posts(keyed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keyed bronze rows with their post text and event time, and the columns in ``carry``."""
    fields = with_post_fields(keyed)
    return fields.select(
        "row_key",
        *(carry or []),
        F.coalesce(F.col("full_text"), F.col("text")).alias("post_text"),
        epoch_ms(F.col("timestamp_ms")).alias("event_ms"),
    )


def keyword_hits(
    posts: DataFrame,
    track_lists: DataFrame,
    carry: list[str] | None = None,
) -> DataFrame:
    """Distinct (row_key, list_id, *carry) of posts matching at least one term of a list.

    ``posts`` needs ``row_key`` and ``post_text``; a null text never matches. Small
    per-post values named in ``carry`` ride along with the matched words, so callers
    need not join back to the posts, which would parse the JSON a second time. Only
    words that match some term survive the join, so little is shuffled.
    """
    carry = list(carry or [])
    words = term_words(track_lists)
    tokens = posts.where(F.col("post_text").isNotNull()).select(
        "row_key", *carry, F.explode(match_tokens(F.col("post_text"))).alias("word")
    )
    found = tokens.join(words, "word").groupBy("row_key", "list_id", "term_id", "n_words", *carry).agg(
        F.count(F.lit(1)).alias("found")
    )
    return found.where(F.col("found") == F.col("n_words")).select("row_key", "list_id", *carry).distinct()


def filter_keywords(bronze: DataFrame, track_lists: DataFrame) -> DataFrame:
    """(list_id, value) for every bronze row a list matches; repeated rows repeat."""
    lines = keyed_lines(bronze)
    hits = keyword_hits(keyed_posts(lines), track_lists)
    # Hits are two numbers each, so every raw line moves once, however many terms and lists match it.
    return lines.select("row_key", "value").join(hits.hint("shuffle_hash"), "row_key").select("list_id", "value")


def list_overlap(bronze: DataFrame, track_lists: DataFrame) -> DataFrame:
    """Per list (all lists, zeros included): matched rows, and those another list matches too."""
    hits = keyword_hits(keyed_posts(keyed_lines(bronze)), track_lists)
    rows = hits.groupBy("row_key").agg(F.collect_set("list_id").alias("lists"))
    per_list = rows.select((F.size("lists") > 1).alias("shared"), F.explode("lists").alias("list_id")).groupBy("list_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_if("shared").alias("shared_rows")
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("matched_rows", "shared_rows")]
    return track_lists.select("list_id").distinct().join(per_list, "list_id", "left").select("list_id", *counts)


def match_counts(bronze: DataFrame, track_lists: DataFrame) -> DataFrame:
    """Per list (all lists, zeros included): matched, tagged and timed rows."""
    posts = keyed_posts(keyed_lines(bronze)).select(
        "row_key",
        "post_text",
        (F.size(extract_hashtags(F.col("post_text"))) > 0).alias("tagged"),
        F.col("event_ms").isNotNull().alias("timed"),
    )
    hits = keyword_hits(posts, track_lists, carry=["tagged", "timed"])
    per_list = hits.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.count(F.when(F.col("tagged"), F.lit(1))).alias("tagged_rows"),
        F.count(F.when(F.col("timed"), F.lit(1))).alias("timed_rows"),
    )
    lists = track_lists.select("list_id").distinct()
    return lists.join(per_list, "list_id", "left").select(
        "list_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("matched_rows", "tagged_rows", "timed_rows")],
    )


def top_tags_per_list(bronze: DataFrame, track_lists: DataFrame, k: int = DEFAULT_K, grain: str = "5m") -> DataFrame:
    """Per list, the k tags with the highest window count among the posts it matches."""
    size = grain_ms(grain)
    posts = keyed_posts(keyed_lines(bronze)).withColumn("tags", extract_hashtags(F.col("post_text")))
    hits = keyword_hits(posts, track_lists, carry=["event_ms", "tags"])
    occurrences = hits.where(F.col("event_ms").isNotNull()).select(
        "list_id", "event_ms", F.explode("tags").alias("hashtags")
    )
    window_counts = occurrences.groupBy(
        "list_id", epoch_ms_to_window_start_ms(F.col("event_ms"), size).alias("start_ms"), "hashtags"
    ).agg(F.count(F.lit(1)).alias("c"))
    peaks = window_counts.groupBy("list_id", "hashtags").agg(F.max("c").alias("counts"))
    return top_per_group(peaks, ["list_id"], "counts", k).select(
        "list_id", F.col("rank").cast("int"), "hashtags", "counts"
    )

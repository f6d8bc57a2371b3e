"""Reports straight from silver: volumes, timelines, first sightings, case variants,
daily totals, approximate breadth and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import epoch_ms, epoch_ms_to_window_start_ms, ms_to_date, ms_to_timestamp
from trendlake.functions.tags import fold_ascii_case, split_tags_csv
from trendlake.operators.reports import DEFAULT_K, top_per_group, top_tags
from trendlake.operators.trends import grain_ms, tag_occurrences, windowed_tag_counts
from trendlake.schemas import SILVER_COLUMNS


def daily_tag_totals(silver: DataFrame) -> DataFrame:
    """Occurrences of each tag per UTC day of event time."""
    occ = tag_occurrences(silver)
    return occ.groupBy(ms_to_date(F.col("event_ms")).alias("day"), "hashtags").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def first_seen(silver: DataFrame, grain: str = "5m") -> DataFrame:
    """Per tag: the first window holding it, its count there, and its total."""
    counts = windowed_tag_counts(tag_occurrences(silver), grain)
    return counts.groupBy("hashtags").agg(
        F.min("window_start").alias("first_start"),
        F.min_by("count", "window_start").alias("first_count"),
        F.sum("count").cast("long").alias("total"),
    )


def tag_timeline(silver: DataFrame, tag: str, grain: str = "5m") -> DataFrame:
    """One tag's window counts from its first to its last window, zero-filled.

    Only the tag's occurrences are counted. The span between the first and the last
    window is first cut into stretches of a day (for 5-minute windows), which are dealt
    over tasks and only there filled with windows, as one odd time can make it very long.
    """
    size = grain_ms(grain)
    occ = tag_occurrences(silver).where(F.col("hashtags") == F.lit(tag))
    counts = occ.groupBy(epoch_ms_to_window_start_ms(F.col("event_ms"), size).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("count")
    )
    span = counts.agg(F.min("start_ms").alias("lo"), F.max("start_ms").alias("hi")).where(F.col("lo").isNotNull())
    step, stretch = F.lit(size).cast("long"), F.lit(288 * size).cast("long")
    stretches = span.select("hi", F.explode(F.sequence("lo", "hi", stretch)).alias("from_ms")).repartition("from_ms")
    last = F.least(F.col("hi"), F.col("from_ms") + stretch - step)
    windows = stretches.select(F.explode(F.sequence("from_ms", last, step)).alias("start_ms"))
    filled = windows.join(counts, "start_ms", "left")
    return filled.select(
        ms_to_timestamp(F.col("start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("start_ms") + F.lit(size)).alias("window_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def post_volume(silver: DataFrame, grain: str = "5m") -> DataFrame:
    """Per window with timed posts: posts, tagged posts and tag occurrences."""
    size = grain_ms(grain)
    timed = silver.select(epoch_ms(F.col("timestamp_ms")).alias("ms"), "hashtags").where(F.col("ms").isNotNull())
    per_window = timed.groupBy(epoch_ms_to_window_start_ms(F.col("ms"), size).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("hashtags") != F.lit(""), F.lit(1))).alias("tagged_posts"),
        F.sum(F.size(split_tags_csv(F.col("hashtags")))).cast("long").alias("tag_occurrences"),
    )
    return per_window.select(
        ms_to_timestamp(F.col("start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("start_ms") + F.lit(size)).alias("window_end"),
        "posts",
        "tagged_posts",
        "tag_occurrences",
    )


def top_tags_per_window(silver: DataFrame, k: int = 3, grain: str = "5m") -> DataFrame:
    """The k most-used tags of every window, ranked 1..k, ties by tag."""
    counts = windowed_tag_counts(tag_occurrences(silver), grain)
    ranked = top_per_group(counts, ["window_start", "window_end"], "count", k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "hashtags", "count")


def case_variants(silver: DataFrame) -> DataFrame:
    """Tags written in more than one ASCII letter case, with spellings and occurrences.

    Occurrences are first counted per exact spelling (partial aggregation absorbs hot
    tags); a folded form then holds one row per spelling only.
    """
    occ = tag_occurrences(silver, keep_untimed=True)
    per_spelling = occ.groupBy("hashtags").agg(F.count(F.lit(1)).alias("n"))
    folded = per_spelling.withColumn("folded", fold_ascii_case(F.col("hashtags")))
    return (
        folded.groupBy("folded")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").cast("long").alias("occurrences"),
            F.sort_array(F.collect_list("hashtags")).alias("variants"),
        )
        .where(F.col("spellings") >= 2)
    )


def approx_distinct_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog estimate of the number of distinct tags."""
    occ = tag_occurrences(silver)
    return occ.groupBy(ms_to_date(F.col("event_ms")).alias("day")).agg(
        F.approx_count_distinct("hashtags", rsd).cast("double").alias("estimated_distinct_tags")
    )


def heavy_hitters(silver: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k tags with the highest totals over all of silver.

    Totals come from a two-phase hash aggregate that spills to disk, so each task's
    memory stays bounded however many tags there are; the totals are exact, which is
    within any error bound an estimate would be held to.
    """
    occ = tag_occurrences(silver, keep_untimed=True)
    totals = occ.groupBy("hashtags").agg(F.count(F.lit(1)).alias("est_total"))
    return top_tags(totals, k, "est_total")


def quality_by_date(silver: DataFrame) -> DataFrame:
    """Per ``created_at`` (null included): rows, blank, untimed, tagged and repeated rows.

    Repeats are counted by grouping on all five columns (nulls equal), which folds
    copies map-side before the shuffle.
    """
    flags = silver.select(
        *SILVER_COLUMNS,
        (
            F.col("timestamp_ms").isNull()
            & (F.col("text") == "")
            & (F.col("location") == "")
            & (F.col("hashtags") == "")
        ).alias("_blank"),
        epoch_ms(F.col("timestamp_ms")).isNull().alias("_untimed"),
        (F.col("hashtags") != "").alias("_tagged"),
    )
    distinct_rows = flags.groupBy(*SILVER_COLUMNS, "_blank", "_untimed", "_tagged").agg(
        F.count(F.lit(1)).alias("n")
    )
    return distinct_rows.groupBy("created_at").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("_blank"), F.col("n")).otherwise(0)).cast("long").alias("blank_rows"),
        F.sum(F.when(F.col("_untimed"), F.col("n")).otherwise(0)).cast("long").alias("untimed_rows"),
        F.sum(F.when(F.col("_tagged"), F.col("n")).otherwise(0)).cast("long").alias("tagged_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def tag_velocity(silver: DataFrame, grain: str = "5m") -> DataFrame:
    """Per tag and window holding it: its count, the count in the window just before
    (0 when the tag was absent), and the change, the rise that marks a new trend.

    Each count is given to its own window and, as the previous count, to the next one, so
    one grouping suffices.
    """
    size = grain_ms(grain)
    occ = tag_occurrences(silver)
    counts = occ.groupBy(epoch_ms_to_window_start_ms(F.col("event_ms"), size).alias("start_ms"), "hashtags").agg(
        F.count(F.lit(1)).alias("count")
    )
    zero = F.lit(0).cast("long")
    own = F.struct("start_ms", F.col("count").alias("count"), zero.alias("previous"))
    following = F.struct((F.col("start_ms") + F.lit(size)).alias("start_ms"), zero.alias("count"), F.col("count").alias("previous"))
    joined = (
        counts.select("hashtags", F.inline(F.array(own, following)))
        .groupBy("start_ms", "hashtags")
        .agg(F.sum("count").alias("count"), F.sum("previous").alias("previous_count"))
        .where("count > 0")
    )
    previous = F.col("previous_count")
    return joined.select(
        ms_to_timestamp(F.col("start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("start_ms") + F.lit(size)).alias("window_end"),
        "hashtags",
        "count",
        previous.alias("previous_count"),
        (F.col("count") - previous).alias("change"),
    )


def location_top_tags(silver: DataFrame, k: int = DEFAULT_K, grain: str = "5m") -> DataFrame:
    """Per author location, the k tags with the highest window count among its posts.

    Locations are compared in lower case with white space folded; posts without one are
    ignored.
    """
    place = F.trim(F.regexp_replace(F.lower(F.col("location")), r"[ \t\r\n]+", " "))
    posts = silver.select(place.alias("place"), epoch_ms(F.col("timestamp_ms")).alias("ms"), F.explode(split_tags_csv(F.col("hashtags"))).alias("hashtags"))
    counts = posts.where((F.col("place") != "") & F.col("ms").isNotNull()).groupBy(
        "place", epoch_ms_to_window_start_ms(F.col("ms"), grain_ms(grain)).alias("start_ms"), "hashtags"
    ).agg(F.count(F.lit(1)).alias("n"))
    peaks = counts.groupBy("place", "hashtags").agg(F.max("n").alias("counts"))
    ranked = top_per_group(peaks, ["place"], "counts", k)
    return ranked.select(F.col("place").alias("location"), F.col("rank").cast("int"), "hashtags", "counts")


def related_tags(silver: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per tag, the k other tags that most posts use together with it.

    Each pair of a post's distinct tags is counted once, in order, and mirrored only after
    counting, so half as many rows are shuffled.
    """
    tags = F.sort_array(F.array_distinct(split_tags_csv(F.col("hashtags"))))
    posts = silver.select(tags.alias("tags")).where(F.size("tags") > 1)
    first = posts.select("tags", F.posexplode("tags").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("posts"))
    sides = F.array(*(F.struct(F.col(x).alias("tag"), F.col(y).alias("hashtags")) for x, y in ("ab", "ba")))
    ranked = top_per_group(counts.select("posts", F.inline(sides)), ["tag"], "posts", k)
    return ranked.select(F.col("tag").alias("hashtags"), F.col("rank").cast("int"), F.col("hashtags").alias("related"), "posts")

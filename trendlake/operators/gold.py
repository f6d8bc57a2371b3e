"""Gold upkeep and gold-based reports: grains, repeated windows, roll-ups and rankings.

Gold can hold the same (grain, window, tag) more than once, as exact copies or with
different counts, when a run re-emits windows after lost progress or when separate
runs append. Reports therefore use max over copies, never sum, unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import timestamp_to_date, truncate_timestamp
from trendlake.functions.tags import fold_ascii_case
from trendlake.operators.reports import DEFAULT_K, top_per_group, top_tags
from trendlake.operators.trends import flatten_window, grain_ms

GOLD_KEY = ["grain_size", "window_start", "window_end", "hashtags"]


def repeated_windows(gold: DataFrame) -> DataFrame:
    """Keys stored by two or more rows, with copies and how their counts disagree."""
    flat = flatten_window(gold)
    return (
        flat.groupBy(*GOLD_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("count").alias("distinct_counts"),
            F.max("count").alias("max_count"),
            F.min("count").alias("min_count"),
        )
        .where(F.col("copies") >= 2)
    )


def merge_windows(gold: DataFrame) -> DataFrame:
    """One row per (grain, window, tag) with the largest stored count.

    Idempotent, and each grain's per-tag peak is unchanged.
    """
    flat = flatten_window(gold)
    return flat.groupBy(*GOLD_KEY).agg(F.max("count").alias("count")).select(
        "window_start", "window_end", "hashtags", "count", "grain_size"
    )


def rollup_hourly(gold_5m: DataFrame, grain: str = "1h") -> DataFrame:
    """Sum 5-minute rows into windows of ``grain``; every stored row adds."""
    size = grain_ms(grain)
    start = truncate_timestamp(F.col("window.start"), size)
    rolled = gold_5m.groupBy(start.alias("window_start"), "hashtags").agg(F.sum("count").alias("count"))
    return rolled.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size // 1000} SECONDS")).alias("window_end"),
        "hashtags",
        F.col("count").cast("long").alias("count"),
        F.lit(grain).alias("grain_size"),
    )


def reconcile_grains(gold: DataFrame, fine: str = "5m", coarse: str = "1h") -> DataFrame:
    """Per coarse window and tag, the summed fine counts against the stored coarse count.

    Rows are returned only where the two differ, a missing side counting as null. Both
    sides are aggregated on the same key before the full outer join, so the join reuses
    their hash partitioning.
    """
    size = grain_ms(coarse)
    fine_sums = (
        gold.where(F.col("grain_size") == F.lit(fine))
        .groupBy(truncate_timestamp(F.col("window.start"), size).alias("window_start"), "hashtags")
        .agg(F.sum("count").cast("long").alias("five_min"))
    )
    coarse_max = (
        gold.where(F.col("grain_size") == F.lit(coarse))
        .groupBy(F.col("window.start").alias("window_start"), "hashtags")
        .agg(F.max("count").alias("hourly"))
    )
    joined = fine_sums.join(coarse_max, ["window_start", "hashtags"], "full_outer")
    return joined.where(~F.col("five_min").eqNullSafe(F.col("hourly"))).select(
        "window_start", "hashtags", "five_min", "hourly"
    )


def daily_top(gold_5m: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per UTC day of the window start, the k tags with the highest window count."""
    peaks = gold_5m.groupBy(timestamp_to_date(F.col("window.start")).alias("day"), "hashtags").agg(
        F.max("count").alias("counts")
    )
    return top_per_group(peaks, ["day"], "counts", k).select("day", F.col("rank").cast("int"), "hashtags", "counts")


def peak_windows(gold_5m: DataFrame) -> DataFrame:
    """Per tag: its peak, the earliest window reaching it, and how many windows do.

    Rows are first reduced to one per (tag, window); a tag's rows after that are bounded
    by the number of windows in the time span, not by the data volume.
    """
    per_window = gold_5m.groupBy("hashtags", F.col("window.start").alias("start")).agg(F.max("count").alias("c"))
    peaks = per_window.groupBy("hashtags").agg(F.max("c").alias("counts"))
    at_peak = per_window.join(peaks, "hashtags").where(F.col("c") == F.col("counts"))
    return at_peak.groupBy("hashtags", "counts").agg(
        F.min("start").alias("peak_start"), F.count(F.lit(1)).alias("peak_windows")
    )


def case_folded_top(gold_5m: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k tags by peak window count when ASCII case variants are one tag.

    A folded tag's window count sums each spelling's largest count in that window.
    """
    per_spelling = gold_5m.groupBy(F.col("window.start").alias("start"), "hashtags").agg(
        F.max("count").alias("c")
    )
    folded = per_spelling.withColumn("folded", fold_ascii_case(F.col("hashtags")))
    window_counts = folded.groupBy("start", "folded").agg(F.sum("c").alias("c"))
    peaks = window_counts.groupBy("folded").agg(F.max("c").cast("long").alias("counts"))
    spellings = (
        folded.select("folded", "hashtags").distinct().groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    )
    ranked = top_tags(peaks.withColumnRenamed("folded", "hashtags"), k)
    return ranked.join(spellings.withColumnRenamed("folded", "hashtags"), "hashtags").select(
        "hashtags", "counts", "spellings"
    ).orderBy(F.col("counts").desc(), F.col("hashtags").asc())


def window_count_quantiles(gold_5m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tag: number of rows, and approximate median and 90th percentile of counts.

    ``percentile_approx`` keeps a bounded sketch per tag and merges partial sketches
    across tasks; its rank error is at most n / accuracy.
    """
    return gold_5m.groupBy("hashtags").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.percentile_approx("count", [0.5, 0.9], accuracy).alias("_p"),
    ).select("hashtags", "n_windows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def tag_bursts(gold: DataFrame, multiple: float = 3.0, grain: str = "5m") -> DataFrame:
    """Windows in which a tag's count exceeds ``multiple`` times its median window count.

    Windows without a row do not count as zero; of repeated rows the largest count holds.
    """
    counts = gold.where(F.col("grain_size") == grain).groupBy("hashtags", F.col("window.start").alias("window_start"))
    counts = counts.agg(F.max("count").alias("count"))
    medians = counts.groupBy("hashtags").agg(F.median("count").alias("median_count"))
    bursts = counts.join(medians, "hashtags").where(F.col("count") > F.lit(multiple) * F.col("median_count"))
    end = F.timestamp_millis(F.unix_millis("window_start") + F.lit(grain_ms(grain)))
    return bursts.select("hashtags", "window_start", end.alias("window_end"), "count", "median_count")

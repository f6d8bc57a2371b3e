"""Silver to gold: hashtag occurrences counted per event-time window.

Counting is a two-phase hash aggregate (partial counts per task, then a shuffle of the
partial counts on window and tag), so a hot tag is folded map-side before any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.eventtime import (
    epoch_ms,
    epoch_ms_to_window_start_ms,
    ms_to_timestamp,
)
from trendlake.functions.tags import split_tags_csv

# Window length of each gold grain label. The label alone drives the window length,
# the stored label and the reader, so they can never disagree.
_GRAIN_UNITS_MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}
_GRAIN_UNIT_WORDS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

DEFAULT_GRAIN = "5m"
DEFAULT_DELAY = "5 minutes"


def grain_ms(grain: str) -> int:
    """Window length in milliseconds of a grain label such as ``5m`` or ``1h``."""
    m = re.fullmatch(r"([1-9][0-9]*)([smhd])", grain)
    if not m:
        raise ValueError(f"grain must look like '5m' or '1h', got {grain!r}")
    return int(m.group(1)) * _GRAIN_UNITS_MS[m.group(2)]


def grain_duration(grain: str) -> str:
    """Spark interval text of a grain label, for ``window`` (``5m`` -> ``5 minutes``)."""
    m = re.fullmatch(r"([1-9][0-9]*)([smhd])", grain)
    if not m:
        raise ValueError(f"grain must look like '5m' or '1h', got {grain!r}")
    return f"{m.group(1)} {_GRAIN_UNIT_WORDS[m.group(2)]}"


def tag_occurrences(silver: DataFrame, keep_untimed: bool = False) -> DataFrame:
    """One row per non-empty comma-separated piece of silver ``hashtags``.

    Columns ``event_ms`` (long), ``event_time`` (timestamp) and ``hashtags``. Pieces of
    rows without a valid event time are dropped unless ``keep_untimed``.
    """
    rows = silver.select(
        epoch_ms(F.col("timestamp_ms")).alias("event_ms"), F.col("hashtags").alias("_csv")
    )
    if not keep_untimed:
        rows = rows.where(F.col("event_ms").isNotNull())
    return rows.select(
        "event_ms",
        ms_to_timestamp(F.col("event_ms")).alias("event_time"),
        F.explode(split_tags_csv(F.col("_csv"))).alias("hashtags"),
    )


def windowed_tag_counts(occurrences: DataFrame, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Batch count of occurrences per epoch-aligned window and tag; every window counts.

    Input needs ``event_ms`` and ``hashtags``. Output ``window_start``, ``window_end``,
    ``hashtags``, ``count``. Grouping is on the long window start, the cheapest key.
    """
    size = grain_ms(grain)
    counts = (
        occurrences.where(F.col("event_ms").isNotNull())
        .groupBy(epoch_ms_to_window_start_ms(F.col("event_ms"), size).alias("_start_ms"), "hashtags")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        ms_to_timestamp(F.col("_start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("_start_ms") + F.lit(size)).alias("window_end"),
        "hashtags",
        "count",
    )


def label_grain(df: DataFrame, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Add the constant ``grain_size`` column."""
    return df.withColumn("grain_size", F.lit(grain))


def silver_window_counts(silver: DataFrame, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Batch gold of a grain straight from silver, open windows included."""
    return label_grain(windowed_tag_counts(tag_occurrences(silver), grain), grain)


def streaming_window_counts(
    occurrences: DataFrame, grain: str = DEFAULT_GRAIN, delay: str | None = DEFAULT_DELAY
) -> DataFrame:
    """Window counts for a stream, keeping the window as a start/end struct.

    With ``delay`` an event-time watermark is set after the empty and untimed pieces are
    removed, so only tagged, timed posts advance it; in append mode each window is
    emitted once, when it ends at or before the watermark, and its state is evicted.
    ``delay=None`` keeps every window open (complete mode).
    """
    timed = occurrences.where(F.col("event_time").isNotNull())
    if delay is not None:
        timed = timed.withWatermark("event_time", delay)
    return timed.groupBy(F.window("event_time", grain_duration(grain)).alias("window"), "hashtags").agg(
        F.count(F.lit(1)).alias("count")
    )


def flatten_window(gold: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    rest = [c for c in gold.columns if c != "window"]
    return gold.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def nest_window(flat: DataFrame) -> DataFrame:
    """Inverse of ``flatten_window``: the stored gold shape."""
    rest = [c for c in flat.columns if c not in ("window_start", "window_end")]
    return flat.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"), *rest
    )

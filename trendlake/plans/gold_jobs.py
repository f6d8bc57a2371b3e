"""Batch jobs over the gold table ``gold_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import gold as ops
from trendlake.operators.reports import (
    peak_tag_counts as peaks_of,
    preview_peaks as preview_of,
    top_tag_shares as shares_of,
    top_tags,
    top_tags_sql,
)
from trendlake.operators.trends import flatten_window, nest_window
from trendlake.sources.lake import read_gold, write_gold
from trendlake.sources.tables import table_path
from trendlake.workspace import new_run_folder

REPORT_GRAIN = "5m"


def gold_table(spark: SparkSession, folder: str, grain: str | None = None) -> DataFrame:
    return read_gold(spark, table_path(folder, "gold_counts"), grain)


def report_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 5m peak table as a view and rank it with SQL: the top ten."""
    peaks = peaks_of(gold_table(spark, folder, REPORT_GRAIN))
    return top_tags_sql(spark, peaks)


def peak_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return peaks_of(gold_table(spark, folder, REPORT_GRAIN))


def top_tag_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares_of(top_tags(peaks_of(gold_table(spark, folder, REPORT_GRAIN))))


def preview_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return preview_of(peaks_of(gold_table(spark, folder, REPORT_GRAIN)))


def scan_gold_grain(spark: SparkSession, folder: str, grain: str = "1h") -> DataFrame:
    """Every stored row of one grain, windows flattened."""
    return flatten_window(gold_table(spark, folder, grain))


def gold_grain_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reconcile_grains(gold_table(spark, folder))


def top_hashtags_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    return ops.case_folded_top(gold_table(spark, folder, REPORT_GRAIN))


def approx_window_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.window_count_quantiles(gold_table(spark, folder, REPORT_GRAIN))


def gold_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repeated_windows(gold_table(spark, folder))


def merge_gold_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge repeated windows and store the merged gold, partitioned by grain."""
    merged = ops.merge_windows(gold_table(spark, folder))
    root = f"{new_run_folder(spark, 'merge_gold')}/gold"
    write_gold(nest_window(merged), root, mode="overwrite")
    return flatten_window(read_gold(spark, root)).select(
        "window_start", "window_end", "hashtags", "count", "grain_size"
    )


def daily_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_top(gold_table(spark, folder, REPORT_GRAIN))


def tag_peak_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.peak_windows(gold_table(spark, folder, REPORT_GRAIN))


def rollup_gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Roll 5m gold up to hour windows and append them under a 1h grain."""
    hourly = ops.rollup_hourly(gold_table(spark, folder, REPORT_GRAIN))
    root = f"{new_run_folder(spark, 'rollup_gold')}/gold_rollup"
    write_gold(nest_window(hourly), root, mode="append")
    return flatten_window(read_gold(spark, root, "1h"))


def tag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute windows in which a tag exceeds three times its median count."""
    return ops.tag_bursts(gold_table(spark, folder))

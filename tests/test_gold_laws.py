"""Laws of the gold upkeep operators, on small made-up gold rows."""

import datetime as dt

from pyspark.sql import functions as F

from trendlake.operators.gold import case_folded_top, merge_windows, reconcile_grains, repeated_windows
from trendlake.operators.reports import peak_tag_counts
from trendlake.operators.trends import nest_window

T = dt.datetime
FLAT = "window_start timestamp, window_end timestamp, hashtags string, count bigint, grain_size string"


def _gold(spark, rows):
    return nest_window(spark.createDataFrame(rows, FLAT))


ROWS = [
    (T(2024, 1, 1, 0, 0), T(2024, 1, 1, 0, 5), "#aa", 3, "5m"),
    (T(2024, 1, 1, 0, 0), T(2024, 1, 1, 0, 5), "#aa", 3, "5m"),
    (T(2024, 1, 1, 0, 0), T(2024, 1, 1, 0, 5), "#aa", 5, "5m"),
    (T(2024, 1, 1, 0, 5), T(2024, 1, 1, 0, 10), "#AA", 2, "5m"),
    (T(2024, 1, 1, 0, 5), T(2024, 1, 1, 0, 10), "#aa", 4, "5m"),
    (T(2024, 1, 1, 0, 0), T(2024, 1, 1, 1, 0), "#aa", 9, "1h"),
    (T(2024, 1, 1, 0, 0), T(2024, 1, 1, 1, 0), "#bb", 1, "1h"),
]


def test_merge_is_idempotent_and_keeps_peaks(spark):
    gold = _gold(spark, ROWS)
    once = merge_windows(gold)
    twice = merge_windows(nest_window(once))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    for grain in ("5m", "1h"):
        before = sorted(map(tuple, peak_tag_counts(gold.where(F.col("grain_size") == grain)).collect()))
        after = sorted(map(tuple, peak_tag_counts(once.where(F.col("grain_size") == grain)).collect()))
        assert before == after
    assert once.count() == 5


def test_repeated_windows(spark):
    got = [tuple(r) for r in repeated_windows(_gold(spark, ROWS)).collect()]
    assert got == [("5m", T(2024, 1, 1, 0, 0), T(2024, 1, 1, 0, 5), "#aa", 3, 2, 5, 3)]


def test_reconcile_reports_differences_and_missing_sides(spark):
    got = sorted(tuple(r) for r in reconcile_grains(_gold(spark, ROWS)).collect())
    # #aa: 5m rows sum to 3+3+5+4 = 15 against 9; #AA has no hour row; #bb has no 5m rows.
    assert got == [(T(2024, 1, 1), "#AA", 2, None), (T(2024, 1, 1), "#aa", 15, 9), (T(2024, 1, 1), "#bb", None, 1)]


def test_case_folded_window_counts(spark):
    five = _gold(spark, ROWS).where(F.col("grain_size") == "5m")
    got = [tuple(r) for r in case_folded_top(five).collect()]
    # Window 00:00: #aa peaks at 5 (copies never add); window 00:05: #AA 2 + #aa 4 = 6.
    assert got == [("#aa", 6, 2)]

"""Peak ranking, shares, keyword matching and bronze layout on hand-made rows.

All posts and track lists here are made up for the tests.
"""

import datetime as dt
from trendlake.operators.keywords import filter_keywords, match_counts
from trendlake.operators.reports import peak_tag_counts, preview_peaks, top_tag_shares, top_tags, top_tags_sql

T = dt.datetime


def _gold(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, hashtags string, count bigint")


def test_peak_not_total(spark):
    gold = _gold(spark, [
        (T(2024, 1, 1, 0, 0), "#steady", 3), (T(2024, 1, 1, 0, 5), "#steady", 3), (T(2024, 1, 1, 0, 10), "#steady", 3),
        (T(2024, 1, 1, 0, 0), "#burst", 5), (T(2024, 1, 1, 0, 5), "#also", 5),
    ])
    top2 = top_tags(peak_tag_counts(gold), 2)
    assert [tuple(r) for r in top2.collect()] == [("#also", 5), ("#burst", 5)]
    shares = {r.hashtags: r.share for r in top_tag_shares(top2).collect()}
    assert shares == {"#also": 0.5, "#burst": 0.5}


def test_ties_break_by_binary_tag_order(spark):
    gold = _gold(spark, [(T(2024, 1, 1), t, 1) for t in ["#b", "#B", "#a", "#_a", "#A"]])
    assert [r.hashtags for r in top_tags(peak_tag_counts(gold), 10).collect()] == ["#A", "#B", "#_a", "#a", "#b"]
    assert [r.hashtags for r in preview_peaks(peak_tag_counts(gold), 3).collect()] == ["#A", "#B", "#_a"]


def test_sql_ranking_equals_dataframe_ranking(spark):
    gold = _gold(spark, [(T(2024, 1, 1, 0, i % 3), f"#t{i % 13}", i) for i in range(60)])
    peaks = peak_tag_counts(gold)
    assert top_tags_sql(spark, peaks, 5).collect() == top_tags(peaks, 5).collect()


def test_repeated_rows_of_one_window_never_add(spark):
    gold = _gold(spark, [(T(2024, 1, 1), "#x", 4), (T(2024, 1, 1), "#x", 4), (T(2024, 1, 1), "#x", 2)])
    assert peak_tag_counts(gold).first().counts == 4


def test_keyword_terms(spark):
    lists = spark.createDataFrame([(1, "spark,data lake,#etl"), (2, " , ,"), (3, "ÉTÉ,#café")], "list_id bigint, keywords string")
    texts = ["I like SPARK!", "#spark", "lake of data", "#ETL", "sparkling", "data only", "etl", None,
             "un été chaud", "#café"]
    bronze = spark.createDataFrame([(f'{{"text": {"null" if t is None else repr(t).replace(chr(39), chr(34))}}}',) for t in texts], "value string")
    got = sorted((r.list_id, r.value) for r in filter_keywords(bronze, lists).collect())
    kept = [texts[i] for i in (0, 1, 2, 3)]
    assert [lid for lid, _ in got] == [1, 1, 1, 1, 3]
    assert all(any(t in v for t in kept) for lid, v in got if lid == 1)
    assert "été" in [v for lid, v in got if lid == 3][0]
    counts = {r.list_id: (r.matched_rows, r.tagged_rows, r.timed_rows) for r in match_counts(bronze, lists).collect()}
    assert counts == {1: (4, 2, 0), 2: (0, 0, 0), 3: (1, 0, 0)}

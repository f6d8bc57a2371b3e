"""Approximate jobs against exact answers, within the error each one promises."""

import math

import duckdb
import pytest

from trendlake.plans import gold_jobs, silver_jobs

TIMED_OCCURRENCES = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
               AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
              THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms, hashtags
  FROM '{folder}/silver_posts.parquet'
)
SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM t) WHERE tag <> ''
"""


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_tags_per_day_within_five_percent(spark, folder):
    exact = dict(duckdb.sql(
        f"SELECT CAST(make_timestamp(ms * 1000) AS DATE), count(DISTINCT tag) "
        f"FROM ({TIMED_OCCURRENCES.format(folder=folder)}) WHERE ms IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.day: r.estimated_distinct_tags for r in silver_jobs.approx_distinct_tags_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_bound(spark, folder):
    totals = dict(duckdb.sql(f"SELECT tag, count(*) FROM ({TIMED_OCCURRENCES.format(folder=folder)}) GROUP BY tag").fetchall())
    n = sum(totals.values())
    got = {r.hashtags: r.est_total for r in silver_jobs.approx_heavy_hitter_tags(spark, folder).collect()}
    assert len(got) == min(10, len(totals))
    assert all(totals[t] <= est <= totals[t] + n / 1000 for t, est in got.items())
    tenth = sorted(totals.values(), reverse=True)[min(10, len(totals)) - 1]
    assert all(t in got for t, c in totals.items() if c > tenth + n / 1000)


def test_window_count_quantiles_positions(spark, folder):
    rows = duckdb.sql(
        f"SELECT hashtags, list_sort(list(count)) FROM '{folder}/gold_counts.parquet' WHERE grain_size = '5m' GROUP BY 1"
    ).fetchall()
    got = {r.hashtags: (r.n_windows, r.p50, r.p90) for r in gold_jobs.approx_window_count_quantiles(spark, folder).collect()}
    assert set(got) == {t for t, _ in rows}
    for tag, values in rows:
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        assert got[tag][0] == n
        for q, value in ((0.5, got[tag][1]), (0.9, got[tag][2])):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in (allowed if n > 100 else {values[target - 1]})

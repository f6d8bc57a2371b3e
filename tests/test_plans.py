"""Physical plans: one JSON parse per line, no Python in the hot paths, pushed filters,
pruned columns, partial top-k and broadcast of checked-size sides."""

import re

import pytest

from trendlake.plans import bronze_jobs, gold_jobs, silver_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_fused_bronze_to_gold_parses_each_line_once(spark, folder):
    plan = _plan(bronze_jobs.bronze_windowed_tag_counts(spark, folder))
    assert len(re.findall(r"inline\(array\(from_json", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("job", [silver_jobs.top_hashtags, gold_jobs.report_top_hashtags])
def test_top_k_is_a_partial_top_k(spark, folder, job):
    df = job(spark, folder)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_silver_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(silver_jobs.top_hashtags(spark, folder))
    assert "ReadSchema: struct<timestamp_ms:string,hashtags:string>" in plan


def test_grain_filter_reaches_the_scan(spark, folder):
    plan = _plan(gold_jobs.scan_gold_grain(spark, folder))
    assert "PushedFilters: [IsNotNull(grain_size), EqualTo(grain_size,1h)]" in plan


def test_track_list_terms_are_broadcast(spark, folder):
    df = bronze_jobs.filter_keywords(spark, folder)
    assert "BroadcastExchange" in _plan(df)
    assert "Python" not in _plan(df)


def test_each_line_moves_once_when_track_lists_match_it(spark, folder):
    plan = bronze_jobs.filter_keywords(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("value#" in line for line in grouped)


def test_no_python_in_refining(spark, folder):
    assert "Python" not in _plan(bronze_jobs.backfill_silver_dates(spark, folder))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, folder):
    plan = _plan(gold_jobs.daily_top_hashtags(spark, folder))
    first_limit = plan.find("WindowGroupLimit")
    assert first_limit >= 0
    assert plan.count("WindowGroupLimit") >= 2  # partial before the exchange, final after

"""Bronze jobs against a row-by-row Python version of the same rules, on the smallest
shared data set and on the odd one (nulls, repeats, broken lines)."""

import collections
import json
import os

import duckdb
import pytest

from tests import brute_force as bf
from tests.helpers import assert_same_rows, rows_of
from trendlake.operators.bronze import dedupe_posts
from trendlake.plans import bronze_jobs
from trendlake.sources.lake import read_bare_bronze

SCALES = ["sf0.001", "odd"]


def _folder(data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "testdata", scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def _bronze(folder):
    return duckdb.sql(f"select value, ingest_date, batch_key from '{folder}/bronze_lines.parquet'").fetchall()


@pytest.fixture(params=SCALES)
def bronze(request, data_root):
    folder = _folder(data_root, request.param)
    return folder, _bronze(folder)


def test_backfill_equals_row_rules(spark, bronze):
    folder, rows = bronze
    expected = collections.Counter(bf.silver_row(v) for v, _, _ in rows)
    assert_same_rows(expected, rows_of(bronze_jobs.backfill_silver_dates(spark, folder).collect()), "silver")


def test_extract_hashtags(spark, bronze):
    folder, rows = bronze
    expected = collections.Counter()
    for v, _, _ in rows:
        tags = bf.TAG.findall(bf.post_text(bf.first_object(v)))
        expected[(v, tuple(tags), ",".join(tags))] += 1
    assert_same_rows(expected, rows_of(bronze_jobs.extract_hashtags(spark, folder).collect()), "tags")


def test_validate(spark, bronze):
    folder, rows = bronze
    counts = collections.Counter((d, bf.line_status(v)) for v, d, _ in rows)
    expected = collections.Counter((d, s, n) for (d, s), n in counts.items())
    got = rows_of(bronze_jobs.validate_bronze_lines(spark, folder).collect())
    assert_same_rows(expected, got, "validate")
    assert sum(r[2] for r in got) == len(rows)


def test_dedupe(spark, bronze):
    folder, rows = bronze
    best = {}
    for v, d, k in rows:
        obj = bf.first_object(v)
        pid = obj.get("id") if obj else None
        if not isinstance(pid, int) or isinstance(pid, bool) or not -(2**63) <= pid < 2**63:
            continue
        key = (bf.clock(k), v.encode())
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, (pid, v, d, k))
    expected = collections.Counter(b[1] for b in best.values())
    assert_same_rows(expected, rows_of(bronze_jobs.dedupe_bronze_posts(spark, folder).collect()), "dedupe")


def test_arrival_lag_and_profile(spark, bronze):
    folder, rows = bronze
    lag, prof = {}, {}
    for v, d, k in rows:
        p = prof.setdefault(d, [0, collections.Counter(), 0, 0])
        p[0] += 1
        p[1][k] += 1
        p[2] += v is None
        p[3] += len(v) if v is not None else 0
        ms = bf.valid_ms(bf.timestamp_text(bf.first_object(v)))
        if ms is None:
            continue
        x = bf.clock(k) - ms
        a = lag.setdefault(d, [0, 0, x, x])
        a[0] += 1
        a[1] += x > 300_000
        a[2], a[3] = max(a[2], x), min(a[3], x)
    assert_same_rows(collections.Counter((d, *a) for d, a in lag.items()),
                     rows_of(bronze_jobs.arrival_lag_by_date(spark, folder).collect()), "lag")
    assert_same_rows(collections.Counter((d, p[0], len(p[1]), max(p[1].values()), p[2], p[3]) for d, p in prof.items()),
                     rows_of(bronze_jobs.bronze_partition_profile(spark, folder).collect()), "profile")


def test_replay_and_watermark_audit(spark, bronze):
    folder, rows = bronze
    gold, audit = bf.replay(rows)
    assert_same_rows(collections.Counter(gold), rows_of(bronze_jobs.replay_bronze_arrival_order(spark, folder).collect()), "replay")
    assert_same_rows(collections.Counter(audit), rows_of(bronze_jobs.watermark_drop_audit(spark, folder).collect()), "audit")


def test_keywords(spark, bronze):
    folder, rows = bronze
    lists = duckdb.sql(f"select list_id, keywords from '{folder}/track_lists.parquet'").fetchall()
    terms = [(lid, bf.parse_terms(kw)) for lid, kw in lists]
    matched, counts = collections.Counter(), {lid: [0, 0, 0] for lid, _ in lists}
    for v, _, _ in rows:
        obj = bf.first_object(v)
        text = bf.post_text(obj, default=None)
        for lid, t in terms:
            if bf.keyword_match(text, t):
                matched[(lid, v)] += 1
                c = counts[lid]
                c[0] += 1
                c[1] += bool(bf.TAG.findall(text))
                c[2] += bf.valid_ms(bf.timestamp_text(obj)) is not None
    assert_same_rows(matched, rows_of(bronze_jobs.filter_keywords(spark, folder).collect()), "filter")
    assert_same_rows(collections.Counter((lid, *c) for lid, c in counts.items()),
                     rows_of(bronze_jobs.keyword_match_counts(spark, folder).collect()), "counts")


def test_late_tag_share(spark, bronze):
    folder, rows = bronze
    assert_same_rows(collections.Counter(bf.late_tags(rows)), rows_of(bronze_jobs.late_tag_share(spark, folder).collect()), "late")


def test_streamed_refine_and_gold(spark, bronze):
    from trendlake.plans import stream_jobs

    folder, rows = bronze
    silver = collections.Counter(bf.silver_row(v) for v, _, _ in rows)
    assert_same_rows(silver, rows_of(stream_jobs.refine_bronze_to_silver(spark, folder).collect()), "streamed silver")
    gold = bf.closed_gold(rows)
    assert_same_rows(collections.Counter(gold), rows_of(stream_jobs.stream_gold_from_bronze(spark, folder).collect()), "gold")
    report = [tuple(r) for r in stream_jobs.lake_bronze_to_top_hashtags(spark, folder).collect()]
    assert report == bf.top_peaks(gold)


def test_top_hashtags_per_track_list(spark, bronze):
    folder, rows = bronze
    lists = duckdb.sql(f"select list_id, keywords from '{folder}/track_lists.parquet'").fetchall()
    counts = collections.defaultdict(collections.Counter)
    for v, _, _ in rows:
        obj = bf.first_object(v)
        text = bf.post_text(obj, default=None)
        ms = bf.valid_ms(bf.timestamp_text(obj))
        if ms is None:
            continue
        for lid, kw in lists:
            if bf.keyword_match(text, bf.parse_terms(kw)):
                for tag in bf.TAG.findall(text):
                    counts[lid][(ms - ms % 300_000, tag)] += 1
    expected = collections.Counter()
    for lid, c in counts.items():
        peaks = {}
        for (_, tag), n in c.items():
            peaks[tag] = max(peaks.get(tag, 0), n)
        for rank, (tag, n) in enumerate(sorted(peaks.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10], 1):
            expected[(lid, rank, tag, n)] += 1
    assert_same_rows(expected, rows_of(bronze_jobs.top_hashtags_per_track_list(spark, folder).collect()), "per list")


def test_author_reach(spark, bronze):
    folder, rows = bronze
    posts = collections.defaultdict(collections.Counter)
    for v, _, _ in rows:
        obj = bf.first_object(v)
        user = obj.get("user") if obj else None
        author = user.get("id") if isinstance(user, dict) else None
        if author is not None:
            for tag in set(bf.TAG.findall(bf.post_text(obj))):
                posts[tag][str(author)] += 1
    expected = collections.Counter()
    for tag, authors in posts.items():
        top, n = min(authors.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        expected[(tag, sum(authors.values()), len(authors), top, n)] += 1
    assert_same_rows(expected, rows_of(bronze_jobs.tag_author_reach(spark, folder).collect()), "author reach")


def test_trailing_text_is_no_post(spark):
    """Made-up lines: an object followed by other text, and one in single quotes."""
    lines = ['{"id":9} trailing', "{'id':8}", '{"id":7} ', '{"id":6}{"id":5}']
    landed = spark.createDataFrame([(v, None, "1") for v in lines], "value string, ingest_date date, batch_key string")
    assert {r.post_id for r in dedupe_posts(landed).collect()} == {7, 6}


@pytest.mark.parametrize("scale", SCALES)
def test_live_feed_to_gold(spark, data_root, scale):
    from trendlake.plans import stream_jobs

    folder = _folder(data_root, scale)
    lines = duckdb.sql(f"select line, null, null from '{folder}/feed_lines.parquet'").fetchall()
    expected = collections.Counter(bf.closed_gold(lines))
    assert_same_rows(expected, rows_of(stream_jobs.live_feed_to_gold(spark, folder).collect()), "live gold")


def id_at(obj, *path):
    for key in path:
        obj = obj.get(key) if isinstance(obj, dict) else None
    return obj if isinstance(obj, int) and not isinstance(obj, bool) else None


def test_bare_lake_keeps_dates_and_keys(spark, scratch):
    """Made-up envelopes under <date>/<key>; keys keep leading zeros."""
    for day, key, line in (("2026-05-05", "0042", '{"value":" a "}\n{}'), ("2026-05-06", "17", '{"value":""}')):
        os.makedirs(f"{scratch}/{day}/{key}")
        with open(f"{scratch}/{day}/{key}/part-0.json", "w", encoding="utf-8") as f:
            f.write(line + "\n")
    got = {(r.value, str(r.ingest_date), r.batch_key) for r in read_bare_bronze(spark, scratch).collect()}
    assert got == {(" a ", "2026-05-05", "0042"), (None, "2026-05-05", "0042"), ("", "2026-05-06", "17")}

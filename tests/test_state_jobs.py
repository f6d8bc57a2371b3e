"""Open windows, late, repeated and deleted posts: against row-by-row versions, and across restarts.

Posts outside the shared tables are made up for the tests."""

import collections
import datetime as dt
import json

import duckdb
import pytest

from tests import brute_force as bf
from tests.helpers import assert_same_rows, rows_of
from tests.test_bronze_jobs import _bronze, _folder
from trendlake.operators.trends import flatten_window
from trendlake.plans import bronze_jobs
from trendlake.schemas import BRONZE_LANDED, SILVER
from trendlake.sources.lake import AVAILABLE_NOW, read_gold, stream_silver
from trendlake.streaming.capture import capture_stream, cut_capture, play_capture
from trendlake.streaming.changes import changes_stream, latest_counts
from trendlake.streaming.jobs import aggregate_stream, run_to_end
from trendlake.streaming.late_posts import full_windows, late_ledger
from trendlake.streaming.open_windows import open_windows

START = dt.datetime(2026, 5, 4)
MINUTE = 60_000
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return _folder(data_root, request.param)


def occurrences(value):
    obj = bf.first_object(value)
    ms = bf.valid_ms(bf.timestamp_text(obj))
    return [] if ms is None else [(ms, tag) for tag in bf.TAG.findall(bf.post_text(obj))]


def late_by_hand(rows):
    batches = collections.defaultdict(list)
    for value, _, key in rows:
        batches[bf.clock(key)] += occurrences(value)
    counts, seen = collections.defaultdict(lambda: [0, 0]), None
    for clock in sorted(batches):
        for ms, tag in batches[clock]:
            start = ms - ms % 300_000
            counts[start, tag][seen is not None and start + 300_000 <= seen - 300_000] += 1
        seen = max([ms for ms, _ in batches[clock]] + ([seen] if seen is not None else []), default=None)
    at = lambda ms: EPOCH + dt.timedelta(milliseconds=ms)
    return collections.Counter((at(s), at(s + 300_000), tag, *n, sum(n)) for (s, tag), n in counts.items() if n[1])


def test_late_ledger_goes_on_after_each_landing(spark, scratch):
    posts = [(1, 0), (2, 30), (3, 1), (4, 28), (5, 90), (6, 31), (7, 2), (8, 89)]
    rows = [(json.dumps({"timestamp_ms": str(1_777_852_800_000 + m * MINUTE), "text": "#aa #bb"}), dt.date(2026, 5, 4), str(c)) for c, m in posts]
    for portion in (rows[:3], rows[3:4], rows[4:]):
        spark.createDataFrame(portion, BRONZE_LANDED).write.mode("append").parquet(f"{scratch}/landed")
        stream = spark.readStream.schema(BRONZE_LANDED).parquet(f"{scratch}/landed")
        run_to_end(late_ledger(stream, f"{scratch}/ledger", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
    run_to_end(late_ledger(stream, f"{scratch}/ledger", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))  # nothing new
    got = full_windows(spark, f"{scratch}/ledger")
    assert_same_rows(late_by_hand(rows), rows_of(got.where("late > 0").collect()))
    assert got.agg({"count": "sum"}).first()[0] == 2 * len(rows)


def test_open_windows_leave_the_stream_as_it_is(spark, scratch):
    def add(posts):
        rows = [(str(1_777_852_800_000 + m * MINUTE), None, "", "", tags) for m, tags in posts]
        spark.createDataFrame(rows, SILVER).write.mode("append").parquet(f"{scratch}/silver")
        run_to_end(aggregate_stream(stream_silver(spark, f"{scratch}/silver"), f"{scratch}/gold", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
        flat = lambda rows: {(r.window_start.minute, r.hashtags, r["count"]) for r in rows.select("window_start", "hashtags", "count").collect()}
        return flat(open_windows(spark, f"{scratch}/checkpoint")), flat(flatten_window(read_gold(spark, f"{scratch}/gold")))

    assert add([(0, "#aa,#aa"), (12, "#bb")]) == ({(10, "#bb", 1)}, {(0, "#aa", 2)})
    assert add([(13, "#bb"), (21, "#cc")]) == ({(20, "#cc", 1)}, {(0, "#aa", 2), (10, "#bb", 2)})


def test_a_replay_goes_on_where_it_stopped(spark, scratch):
    lines = [(i, START + dt.timedelta(minutes=25 * i), f" line {i}\r") for i in range(12) if i not in (5, 6, 7)]
    frame = spark.createDataFrame(lines, "line_no long, received_at timestamp, line string")
    cut_capture(frame, f"{scratch}/capture")
    batches = []
    for spans in (2, None, None):
        feed = capture_stream(spark, f"{scratch}/feed", frame.schema)
        job = feed.writeStream.foreachBatch(lambda batch, number: batches.append([tuple(r) for r in batch.orderBy("line_no").collect()]))
        query = job.option("checkpointLocation", f"{scratch}/checkpoint").start()
        play_capture(spark, f"{scratch}/capture", f"{scratch}/feed", [query], spans)
        query.stop()
    hours = sorted({at.hour for _, at, _ in lines})
    assert [b for b in batches if b] == [[(*line, n) for line in lines if line[1].hour == hour] for n, hour in enumerate(hours)]


def test_repeating_a_trigger_changes_no_count(spark, scratch):
    for posts in ([(0, "#aa,#aa"), (7, "#bb")], [(1, "#aa"), (60, "#cc")]):
        rows = [(str(1_777_852_800_000 + m * MINUTE), None, "", "", tags) for m, tags in posts]
        spark.createDataFrame(rows, SILVER).write.mode("append").parquet(f"{scratch}/silver")
        run_to_end(changes_stream(stream_silver(spark, f"{scratch}/silver"), f"{scratch}/changes", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
    counts = lambda: {(r.hashtags, r["count"]) for r in latest_counts(spark, f"{scratch}/changes").collect()}
    assert counts() == {("#aa", 3), ("#bb", 1), ("#cc", 1)}
    last = spark.read.parquet(f"{scratch}/changes/trigger=1")
    assert {r.hashtags for r in last.collect()} == {"#aa", "#cc"}
    spark.createDataFrame(last.collect(), last.schema).write.mode("overwrite").parquet(f"{scratch}/changes/trigger=1")
    assert counts() == {("#aa", 3), ("#bb", 1), ("#cc", 1)}


def test_feed_outages(spark, folder):
    lines = sorted(duckdb.sql(f"select make_timestamp(epoch_us(received_at)), line from '{folder}/feed_lines.parquet'").fetchall())
    written = [(at, bf.valid_ms(bf.timestamp_text(bf.first_object(line)))) for at, line in lines]
    expected = collections.Counter()
    for (start, _), (end, _) in zip(lines, lines[1:]):
        if end - start > dt.timedelta(minutes=10):
            late = sum(at >= end and ms is not None and start < EPOCH + dt.timedelta(milliseconds=ms) < end for at, ms in written)
            expected[start, end, late] += 1
    assert_same_rows(expected, rows_of(bronze_jobs.feed_outages(spark, folder).collect()), "outages")


def fields_by_hand(obj, above=""):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    own = {(above + name, kinds[type(value)]) for name, value in obj.items()}
    return own.union(*(fields_by_hand(value, f"{above}{name}.") for name, value in obj.items() if isinstance(value, dict)))


def test_bronze_field_census(spark, folder):
    counts = collections.Counter()
    for value, day, _ in _bronze(folder):
        if value is not None and bf.only_objects(value):
            counts.update((day, *field) for field in fields_by_hand(bf.first_object(value)))
    first = {}
    for day, *field in sorted(counts):
        first.setdefault(tuple(field), day)
    expected = collections.Counter((day, *field, n, first[tuple(field)] == day) for (day, *field), n in counts.items())
    assert_same_rows(expected, rows_of(bronze_jobs.bronze_field_census(spark, folder).collect()), "fields")

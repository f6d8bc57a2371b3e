"""Streaming stages: watermark behaviour across restarts, complete mode, and
exactly-once landing. Every step adds input and runs ``availableNow`` on the same
checkpoint, the way a restarted job resumes. All posts are made up for the tests."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from trendlake.operators.trends import flatten_window
from trendlake.schemas import SILVER
from trendlake.sources.lake import AVAILABLE_NOW, read_bronze, read_gold, stream_silver
from trendlake.sources.feed import line_stream
from trendlake.streaming.jobs import aggregate_stream, complete_stream, ingest_stream, run_to_end

BASE = 1704067200000  # 2024-01-01 00:00 UTC


def _ms(minutes: float) -> str:
    return str(BASE + int(round(minutes * 60000)))


def _add_silver(spark, root, posts):
    rows = [(_ms(m), None, tags, "", tags) for m, tags in posts]
    spark.createDataFrame(rows, SILVER).write.mode("append").parquet(root)


def _gold_rows(spark, root):
    if not glob.glob(os.path.join(root.replace("file:", ""), "*")):
        return set()
    gold = flatten_window(read_gold(spark, root, "5m"))
    return {(r.window_start.strftime("%H:%M"), r.hashtags, r["count"]) for r in gold.collect()}


def test_watermark_trace_across_restarts(spark, scratch):
    src, gold, ckpt = f"{scratch}/silver", f"{scratch}/gold", f"{scratch}/_checkpoints/gold"
    steps = [
        ([(1, "#aa,#aa"), (4 + 59.999 / 60, "#aa"), (5, "#bb")], set()),
        ([(60, "")], set()),
        ([(2, "#aa"), (10, "#cc")], {("00:00", "#aa", 4)}),
        ([(3, "#aa"), (14, "#cc")], set()),
        ([(6, "#bb")], set()),
        ([(60, "#zz")], {("00:05", "#bb", 2), ("00:10", "#cc", 2)}),
    ]
    emitted = set()
    for posts, new_rows in steps:
        _add_silver(spark, src, posts)
        run_to_end(aggregate_stream(stream_silver(spark, src), gold, ckpt, trigger=AVAILABLE_NOW))
        now = _gold_rows(spark, gold)
        assert now - emitted == new_rows
        emitted = now
    snapshot = f"{scratch}/complete"
    run_to_end(complete_stream(stream_silver(spark, src), snapshot, f"{scratch}/_checkpoints/complete",
                               trigger=AVAILABLE_NOW))
    final = {(r.window.start.strftime("%H:%M"), r.hashtags, r["count"]) for r in spark.read.parquet(snapshot).collect()}
    assert final == {("00:00", "#aa", 5), ("00:05", "#bb", 2), ("00:10", "#cc", 2), ("01:00", "#zz", 1)}


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    feed, bronze, ckpt = f"{scratch}/feed", f"{scratch}/bronze", f"{scratch}/_checkpoints/ingest"
    os.makedirs(feed.replace("file:", ""), exist_ok=True)
    clock = F.lit(dt.datetime(2026, 5, 4, 12, 0, 1)).cast("timestamp")

    def add(name, lines):
        with open(os.path.join(feed.replace("file:", ""), name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    def run():
        run_to_end(ingest_stream(line_stream(spark, "text", feed), bronze, ckpt, clock=clock, trigger=AVAILABLE_NOW))

    add("a.txt", ['{"text":"#one"}', "not json", '{"text":"#one"}'])
    run()
    add("b.txt", ["  padded  ", '{"text":"café"}'])
    run()
    files_before = sorted(glob.glob(os.path.join(bronze.replace("file:", ""), "**", "*.json"), recursive=True))
    run()  # nothing new: an empty batch writes no files
    files_after = sorted(glob.glob(os.path.join(bronze.replace("file:", ""), "**", "*.json"), recursive=True))
    assert files_before == files_after
    rows = sorted(r.value for r in read_bronze(spark, bronze).collect())
    assert rows == sorted(['{"text":"#one"}', "not json", '{"text":"#one"}', "  padded  ", '{"text":"café"}'])
    keys = {(r.ingest_date, r.batch_key) for r in read_bronze(spark, bronze).collect()}
    assert keys == {(dt.date(2026, 5, 4), str(1777896001000)[::-1])}


def test_feed_to_report_chain(spark, scratch):
    from trendlake.plans.stream_jobs import run_feed_to_report
    from trendlake.workspace import LakeLayout

    feed = f"{scratch}/feed"
    os.makedirs(feed.replace("file:", ""), exist_ok=True)
    posts = [(0, "#aa"), (1, "#aa #bb_"), (2, "#AA #a"), (6, "#bb"), (20, "#cc")]
    lines = [f'{{"timestamp_ms":"{_ms(m)}","text":"{t}"}}' for m, t in posts] + ["", "cut {"]
    with open(os.path.join(feed.replace("file:", ""), "feed.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    lake = LakeLayout(f"{scratch}/lake")
    report = run_feed_to_report(spark, line_stream(spark, "text", feed), lake)
    # The window at 00:20 stays open: it ends after the latest tagged time minus 5 minutes.
    assert [tuple(r) for r in report.collect()] == [("#aa", 2), ("#AA", 1), ("#bb", 1)]
    assert spark.read.parquet(lake.silver).count() == len(lines)


def test_batch_replay_equals_landing_by_landing_stream(spark, scratch):
    from trendlake.operators.replay import replay_gold
    from trendlake.sources.lake import land_bronze
    from trendlake.streaming.jobs import replay_landed_batches

    # Landing batches in clock order; later batches carry late posts, some behind the
    # watermark in a closed window, some behind it in a window still open.
    batches = [
        (1, [(1, "#aa #aa"), (3, "#bb")]),
        (2, [(12, "#aa"), (2, "#cc")]),
        (3, [(4, "#aa"), (13, "#bb"), (9, "#cc")]),
        (4, [(30, "#zz"), (14, "#aa")]),
        (5, [(11, "#aa"), (40, "#zz"), (33, "#bb")]),
        (6, [(60, "#end")]),
    ]
    root, gold, ckpt = f"{scratch}/bronze", f"{scratch}/gold", f"{scratch}/_checkpoints/replay"
    rows = []
    for n, posts in batches:
        key = str(BASE + n * 1000)[::-1]
        batch = [(f'{{"timestamp_ms":"{_ms(m)}","text":"{t}"}}', dt.date(2024, 1, 1), key) for m, t in posts]
        rows += batch
        land_bronze(spark.createDataFrame(batch, "value string, ingest_date date, batch_key string"), root)
        # Each landing is followed by a run of its own, as a live feed with idle gaps.
        run_to_end(replay_landed_batches(spark, root, gold, ckpt))
    streamed = {(r.window_start, r.hashtags, r["count"]) for r in flatten_window(read_gold(spark, gold, "5m")).collect()}
    table = spark.createDataFrame(rows, "value string, ingest_date date, batch_key string")
    batch_result = {(r.window_start, r.hashtags, r["count"]) for r in replay_gold(table).collect()}
    assert streamed == batch_result
    # The late #aa rows at 00:04 and 00:11 are dropped.
    assert (dt.datetime(2024, 1, 1, 0, 0), "#aa", 2) in streamed
    assert (dt.datetime(2024, 1, 1, 0, 10), "#aa", 2) in streamed


def test_refine_resumes_without_loss_or_repeats(spark, scratch):
    from trendlake.sources.lake import land_bronze, read_silver, stream_bronze
    from trendlake.streaming.jobs import refine_stream

    bronze, silver, ckpt = f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/_checkpoints/refine"
    first = [('{"timestamp_ms":"%s","text":"#aa one"}' % _ms(1), dt.date(2024, 1, 1), "1"), ("broken {", dt.date(2024, 1, 1), "1")]
    second = [('{"timestamp_ms":"%s","text":"#bb two"}' % _ms(2), dt.date(2024, 1, 1), "2"), (None, dt.date(2024, 1, 1), "2")]
    schema = "value string, ingest_date date, batch_key string"

    def run():
        run_to_end(refine_stream(stream_bronze(spark, bronze), silver, ckpt, AVAILABLE_NOW))

    land_bronze(spark.createDataFrame(first, schema), bronze)
    run()
    land_bronze(spark.createDataFrame(second, schema), bronze)
    run()
    run()
    got = sorted((r.timestamp_ms or "", r.hashtags) for r in read_silver(spark, silver).collect())
    assert got == sorted([(_ms(1), "#aa"), ("", ""), (_ms(2), "#bb"), ("", "")])


def test_live_lake_takes_new_lines_and_restarts(spark, scratch):
    """Three streams at once; lines that arrive while they run, and after a stop, reach gold."""
    from trendlake.plans.stream_jobs import drain_and_stop, run_live_lake
    from trendlake.workspace import LakeLayout

    feed = f"{scratch}/feed"
    os.makedirs(feed)
    lake = LakeLayout(f"{scratch}/lake")

    def arrive(name, minute, tag):
        with open(f"{feed}/{name}.txt", "w", encoding="utf-8") as fh:
            fh.write(f'{{"timestamp_ms":"{_ms(minute)}","text":"{tag}"}}\n')

    def start():
        return run_live_lake(spark, line_stream(spark, "text", feed), lake, gold_trigger=None)

    arrive("a", 0, "#aa #aa")
    streams = start()
    for stream in streams:
        stream.processAllAvailable()
    assert all(stream.isActive for stream in streams)
    arrive("b", 12, "#bb")
    drain_and_stop(streams)
    arrive("c", 30, "#cc")
    drain_and_stop(start())
    assert {(r.hashtags, r["count"]) for r in spark.read.parquet(lake.gold()).collect()} == {("#aa", 2), ("#bb", 1)}
    assert spark.read.parquet(lake.silver).count() == 3

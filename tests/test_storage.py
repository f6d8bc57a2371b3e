"""Stored layers: partition replacement, grain replacement, compaction and quarantine.
All rows are made up for the tests."""

import datetime as dt
import glob
import os
import re

from pyspark.sql import functions as F

from trendlake.operators.bronze import classify_lines
from trendlake.operators.trends import nest_window
from trendlake.plans import stream_jobs
from trendlake.plans.bronze_jobs import write_quarantine
from trendlake.schemas import SILVER
from trendlake.sources import compaction
from trendlake.sources.compaction import compact_bronze_date
from trendlake.sources.feed import line_stream
from trendlake.sources.lake import (
    AVAILABLE_NOW,
    bronze_sink,
    gold_sink,
    land_bronze,
    overwrite_silver_dates,
    read_bare_bronze,
    read_bronze,
    read_bronze_date,
    read_gold,
    read_silver,
    stream_bronze,
    write_gold,
)
from trendlake.sources.layout import bronze_layout
from trendlake.streaming.jobs import run_to_end
from trendlake.workspace import LakeLayout

D = dt.date
T = dt.datetime


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_backfill_replaces_only_rebuilt_dates(spark, scratch):
    root = f"{scratch}/silver"
    old = [("1", D(2024, 1, 1), "old", "", ""), ("2", D(2024, 1, 2), "keep", "", ""), (None, None, "old-null", "", "")]
    overwrite_silver_dates(spark.createDataFrame(old, SILVER), root)
    new = [("3", D(2024, 1, 1), "new", "", "#a"), (None, None, "new-null", "", "")]
    overwrite_silver_dates(spark.createDataFrame(new, SILVER), root)
    overwrite_silver_dates(spark.createDataFrame(new, SILVER), root)  # idempotent
    got = sorted((r.created_at or D(1, 1, 1), r.text) for r in read_silver(spark, root).collect())
    assert got == [(D(1, 1, 1), "new-null"), (D(2024, 1, 1), "new"), (D(2024, 1, 2), "keep")]


def test_gold_grain_replacement_and_declared_types(spark, scratch):
    root = f"{scratch}/gold"

    def rows(grain, n):
        return spark.createDataFrame(
            [(T(2024, 1, 1), T(2024, 1, 1, 1), "#a", n, grain)],
            "window_start timestamp, window_end timestamp, hashtags string, count bigint, grain_size string",
        )

    write_gold(nest_window(rows("1h", 7)), root, mode="append")
    write_gold(nest_window(rows("5m", 1)), root, mode="overwrite")
    write_gold(nest_window(rows("5m", 2)), root, mode="overwrite")
    write_gold(nest_window(rows("1.0", 9)), root, mode="append")
    got = sorted((r.grain_size, r["count"]) for r in read_gold(spark, root).collect())
    assert got == [("1.0", 9), ("1h", 7), ("5m", 2)]
    assert [r["count"] for r in read_gold(spark, root, "1h").collect()] == [7]
    plan = read_gold(spark, root, "5m")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "5m" in plan


def test_compaction_keeps_rows_and_other_dates(spark, scratch):
    root = f"{scratch}/bronze"
    rows = [(f"v{i}", D(2026, 5, 4 + i % 2), f"{i % 3}1") for i in range(30)] + [(None, D(2026, 5, 5), "01")]
    df = spark.createDataFrame(rows, "value string, ingest_date date, batch_key string")
    for _ in range(3):  # several small writes, several files per folder
        land_bronze(df.where(F.col("value").isNull() | F.col("value").endswith("1")), root)
    before = sorted(map(tuple, read_bronze(spark, root).collect()), key=str)
    folder = compact_bronze_date(spark, root, "2026-05-05")
    assert len(glob.glob(f"{_local(folder)}/*.parquet")) == 1
    assert sorted(map(tuple, read_bronze(spark, root).collect()), key=str) == before
    later = spark.createDataFrame([("late", D(2026, 5, 5), "92"), ("new", D(2026, 5, 6), "1")], df.schema)
    land_bronze(later, root)
    after = sorted([*before, *map(tuple, later.collect())], key=str)
    assert sorted(map(tuple, read_bronze(spark, root).collect()), key=str) == after
    compact_bronze_date(spark, root, "2026-05-05")
    assert sorted(map(tuple, read_bronze(spark, root).collect()), key=str) == after
    assert compact_bronze_date(spark, root, "2026-05-07") is None


def test_rows_that_land_after_a_compaction_count_whatever_their_clock(spark, scratch):
    """Older, equal and newer batch clocks, also when the date is compacted again."""
    root = f"{scratch}/bronze"
    landed = []
    for turn in range(3):
        rows = [(f"turn {turn} batch {key}", D(2026, 5, 5), key) for key in ("00051", f"0{turn}04", "00052", f"0{turn}06")]
        land_bronze(spark.createDataFrame(rows, "value string, ingest_date date, batch_key string"), root)
        landed += rows
        for _ in range(2):
            assert sorted(map(tuple, read_bronze(spark, root).collect())) == sorted(landed)
            assert sorted(map(tuple, read_bronze_date(spark, root, "2026-05-05").collect())) == sorted(landed)
            compact_bronze_date(spark, root, "2026-05-05")


def test_a_compacted_date_lists_none_of_its_old_folders(spark, scratch, monkeypatch):
    root = f"{scratch}/bronze"
    rows = [(f"v{i}", D(2026, 5, 4 + i % 2), str(i)) for i in range(20)]
    land_bronze(spark.createDataFrame(rows, "value string, ingest_date date, batch_key string"), root)
    monkeypatch.setattr(compaction, "SETTLED_MS", -10_000)  # the folders are only just written
    compact_bronze_date(spark, root, "2026-05-05")
    listed = []
    list_folder = compaction._listed
    monkeypatch.setattr(compaction, "_listed", lambda spark, path: listed.append(path) or list_folder(spark, path))
    day = read_bronze_date(spark, root, "2026-05-05")
    assert sorted(r.value for r in day.collect()) == sorted(v for v, d, _ in rows if d.day == 5)
    assert not any("batch_key=" in path for path in [*listed, *day.inputFiles()])


def test_many_small_batches_and_one_hot_batch_have_several_writers(spark, scratch):
    def writers(root: str) -> int:
        return len({re.search(r"part-(\d+)", name)[1] for name in glob.glob(f"{_local(root)}/*/*/*.json")})

    date = F.lit("2026-05-05").cast("date").alias("ingest_date")
    value, key = F.col("id").cast("string").alias("value"), F.reverse(F.col("id").cast("string")).alias("batch_key")
    land_bronze(spark.range(200).coalesce(1).select(value, date, key), f"{scratch}/small")
    land_bronze(spark.range(0, 40_000, 1, 8).select(value, date, F.lit("1").alias("batch_key")), f"{scratch}/hot")
    assert writers(f"{scratch}/small") > 4 and writers(f"{scratch}/hot") > 2
    assert len(glob.glob(f"{_local(scratch)}/small/*/*/*.json")) == 200


def test_a_batch_that_many_tasks_read_is_one_file(spark, scratch):
    date = F.lit("2026-05-05").cast("date").alias("ingest_date")
    key, value = (F.col("id") % 20).cast("string").alias("batch_key"), F.col("id").cast("string").alias("value")
    rows = spark.range(0, 400, 1, 8).select(value, date, key)
    land_bronze(rows, f"{scratch}/landed")
    rows.select("value", "batch_key").write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema("value string, batch_key string").parquet(f"{scratch}/feed").select("value", date, "batch_key")
    bronze_sink(stream, f"{scratch}/streamed", f"{scratch}/checkpoint", AVAILABLE_NOW).awaitTermination()
    for root in ("landed", "streamed"):
        assert len(glob.glob(f"{_local(scratch)}/{root}/*/*/*.json")) == 20
        assert sorted(int(r.value) for r in read_bronze(spark, f"{scratch}/{root}").collect()) == list(range(400))


def test_listing_a_lake_takes_few_tasks(spark, scratch):
    rows = [(f"v{i}", D(2026, 5, 5), str(i)) for i in range(60)]
    land_bronze(spark.createDataFrame(rows, "value string, ingest_date date, batch_key string"), f"{scratch}/bronze")
    context = spark.sparkContext
    for read in (read_bronze, read_bare_bronze, lambda spark, root: read_bronze_date(spark, root, "2026-05-05")):
        group = f"listing {read}"
        context.setJobGroup(group, "")
        try:
            read(spark, f"{scratch}/bronze")
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        stages = [s for job in context.statusTracker().getJobIdsForGroup(group) for s in context.statusTracker().getJobInfo(job).stageIds]
        tasks = [context.statusTracker().getStageInfo(s).numTasks for s in stages]
        assert tasks and max(tasks) <= 4 * context.defaultParallelism


def test_refining_a_lake_lists_it_with_few_tasks(spark, scratch, monkeypatch):
    lake, context, groups = LakeLayout(scratch), spark.sparkContext, ["defining the stream"]
    rows = [(f"v{i}", D(2026, 5, 5), str(i)) for i in range(60)]
    land_bronze(spark.createDataFrame(rows, "value string, ingest_date date, batch_key string"), lake.bronze)
    monkeypatch.setattr(stream_jobs, "run_to_end", lambda query: groups.append(str(query.runId)) or run_to_end(query))
    context.setJobGroup(groups[0], "")
    try:
        bronze = stream_bronze(spark, lake.bronze)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stream_jobs.refine_to_lake(spark, bronze, lake)
    assert read_silver(spark, lake.silver).count() == 60
    for group in groups:  # a stream's jobs are grouped by its run
        stages = [s for job in context.statusTracker().getJobIdsForGroup(group) for s in context.statusTracker().getJobInfo(job).stageIds]
        tasks = [info.numTasks for info in map(context.statusTracker().getStageInfo, stages) if info]
        assert tasks and max(tasks) <= 4 * context.defaultParallelism


def test_streams_read_every_row_once_after_compaction(spark, scratch):
    """On a lake that a streaming sink landed."""
    lines = [f"line {i}" for i in range(2000)]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/feed")
    root = f"{scratch}/bronze"
    landed = bronze_layout(line_stream(spark, "text", f"{scratch}/feed"))
    bronze_sink(landed, root, f"{scratch}/checkpoint", AVAILABLE_NOW).awaitTermination()
    assert compact_bronze_date(spark, root, read_bronze(spark, root).first()["ingest_date"])
    assert sorted(r.value for r in read_bronze(spark, root).collect()) == sorted(lines)
    query = stream_bronze(spark, root).writeStream.format("memory").queryName("after_compaction")
    query.trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.value for r in spark.table("after_compaction").collect()) == sorted(lines)


def test_bronze_has_no_checksum_files(spark, scratch):
    """Each would cost several processes per batch; the session's own files keep theirs."""
    rows = spark.range(20).selectExpr("string(id) as value", "date'2026-05-04' as ingest_date", "string(id) as batch_key")
    land_bronze(rows, f"{scratch}/landed")
    rows.write.parquet(f"{scratch}/rows")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/rows")
    bronze_sink(stream, f"{scratch}/streamed", f"{scratch}/checkpoint", AVAILABLE_NOW).awaitTermination()
    for lake in ("landed", "streamed"):
        assert len(glob.glob(f"{_local(scratch)}/{lake}/*/*/*.json")) == read_bronze(spark, f"{scratch}/{lake}").count() == 20
        assert not glob.glob(f"{_local(scratch)}/{lake}/*/*/.*.crc")
    assert glob.glob(f"{_local(scratch)}/rows/.*.crc")


def test_a_large_gold_trigger_has_several_writers(spark, scratch):
    spark.range(3000).write.parquet(f"{scratch}/numbers")
    window = "named_struct('start', timestamp_seconds(id * 300), 'end', timestamp_seconds(id * 300 + 300)) as window"
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/numbers")
    gold = stream.selectExpr(window, "concat('#t', id) as hashtags", "id + 1 as count", "'5m' as grain_size")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in streams that keep state
    try:
        gold_sink(gold, f"{scratch}/gold", f"{scratch}/checkpoint", AVAILABLE_NOW).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(glob.glob(f"{_local(scratch)}/gold/grain_size=5m/*.parquet")) > 1
    assert read_gold(spark, f"{scratch}/gold", "5m").count() == 3000


def test_quarantine_holds_the_bad_lines(spark, scratch):
    rows = [('{"timestamp_ms":"1","text":"#a"}', D(2026, 5, 4), "1"), ("bad", D(2026, 5, 4), "1"), (None, D(2026, 5, 5), "2")]
    classified = classify_lines(spark.createDataFrame(rows, "value string, ingest_date date, batch_key string"))
    write_quarantine(classified, f"{scratch}/q")
    got = sorted((r.value or "", r.status) for r in spark.read.parquet(f"{scratch}/q").collect())
    assert got == [("", "null"), ("bad", "not_json")]
    assert os.path.isdir(f"{_local(scratch)}/q/ingest_date=2026-05-04")


def test_line_status_rules(spark):
    from trendlake.operators.bronze import classify_lines

    # Made-up lines covering each status.
    lines = [
        (None, "null"), ("", "not_json"), ("  ", "not_json"), ("cut {", "not_json"), ('{"text":"a"', "not_json"),
        ("[1]", "not_json"), ('{"text":"a"} trailing', "not_json"), ("{}", "not_post"),
        ('{"delete":{"id":1}}', "not_post"), ('{"text":null,"timestamp_ms":null}', "not_post"),
        ('{"text":"a"}', "bad_time"), ('{"text":"a","timestamp_ms":"12x"}', "bad_time"),
        ('{"extended_tweet":{},"timestamp_ms":5}', "ok"), ('{"text":"a","timestamp_ms":"1"}{"x":1}\r\n', "ok"),
        ('{"user":"bob","timestamp_ms":"1"}', "ok"),
    ]
    df = spark.createDataFrame([(v, D(2026, 5, 4), "1") for v, _ in lines], "value string, ingest_date date, batch_key string")
    assert [r.status for r in classify_lines(df).collect()] == [s for _, s in lines]

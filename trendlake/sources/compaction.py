"""Compaction of one landing date of a bronze lake.

A live consumer writes a folder per batch, often with several small files. Compaction copies
a date into a few large Parquet files beside the lake, together with a list of the files
copied. Readers then take the copy, and from the lake only files that are not on the list, so
whatever lands later counts, whatever its batch clock. The lake's own files stay where the
streaming sink's log expects them, so streams go on reading every row exactly once.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.schemas import BRONZE_LANDED
from trendlake.sources.tables import wide_listing

#: A batch folder's time of change says that it holds no new file, if it was this old when copied.
SETTLED_MS = 2_000

COPIED = "folder STRING, changed BIGINT, files ARRAY<STRING>"


def compacted_root(root: str) -> str:
    return f"{root.rstrip('/')}_compacted"


def _listed(spark: SparkSession, path: str) -> dict[str, int]:
    """Name and time of change of everything directly in ``path``, in one call; nothing if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    text = jvm.org.apache.commons.lang3.ArrayUtils.toString(files.listStatus(folder))
    return {name: int(changed) for name, changed in re.findall(r"path=[^;]*/([^/;]+);.*?modification_time=(\d+)", text)}


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest complete copy of each compacted date.

    A copy counts from the moment the success marker of its file list exists, which is one
    small file that Spark writes last, so readers switch from the old files to the new ones
    at once.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{compacted_root(root)}/ingest_date=*/version=*/part=files/_SUCCESS")
    markers = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    copies = sorted(marker.getPath().getParent().getParent().toString() for marker in markers)
    return {re.search(r"ingest_date=([^/]+)", copy)[1]: copy for copy in copies}


def _has_log(spark: SparkSession, root: str) -> bool:
    """Whether a streaming sink keeps a log of the files in ``root``; only these count then."""
    return "_spark_metadata" in _listed(spark, root)


def _files_of(rows: DataFrame, day: str) -> list[tuple[str, str]]:
    """Batch folder and name of the lake's files of ``day`` among those that ``rows`` are read from."""
    parts = (path.split("/")[-3:] for path in rows.inputFiles())  # of all dates, as they are pruned later
    return [(folder, name) for date, folder, name in parts if date == f"ingest_date={day}" and folder.startswith("batch_key=")]


def _later_files(spark: SparkSession, root: str, day: str, copy: str, logged: bool) -> list[str]:
    """Files and batch folders of ``day`` that ``copy`` lacks. Folders that have not changed since are not listed."""
    copied = {r.folder: r for r in spark.read.schema(COPIED).parquet(f"{copy}/part=files").collect()}
    date = f"{root}/ingest_date={day}"
    if logged:
        found = _files_of(spark.read.schema(BRONZE_LANDED).json(root), day)
        return [f"{date}/{folder}/{name}" for folder, name in found if folder not in copied or name not in copied[folder].files]
    later = []
    for folder, changed in _listed(spark, date).items():
        if folder not in copied:
            later.append(f"{date}/{folder}")
        elif changed != copied[folder].changed:
            later += [f"{date}/{folder}/{n}" for n in _listed(spark, f"{date}/{folder}") if n[0] not in "._" and n not in copied[folder].files]
    return later


def read_lake(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """All rows of a bronze lake, or those of one landing date; compacted dates come from their large files."""
    root = root.rstrip("/")
    reader = spark.read.schema(BRONZE_LANDED)
    one_day = F.lit(True) if day is None else F.col("ingest_date") == F.lit(day).cast("date")
    copies = {date: copy for date, copy in published(spark, root).items() if day in (None, date)}
    if not copies:
        return reader.json(root).where(one_day)
    logged = _has_log(spark, root)
    parts = [spark.read.schema(BRONZE_LANDED).option("basePath", compacted_root(root)).parquet(*(f"{copy}/part=rows" for copy in copies.values()))]
    paths = [path for date, copy in copies.items() for path in _later_files(spark, root, date, copy, logged)]
    if day is None and logged:
        parts.append(reader.json(root).where(~F.coalesce(F.col("ingest_date").cast("string").isin(*copies), F.lit(False))))
    elif day is None:
        paths += [f"{root}/{name}" for name in _listed(spark, root) if name.startswith("ingest_date=") and name.split("=")[1] not in copies]
    if paths:
        parts.append(spark.read.schema(BRONZE_LANDED).option("basePath", root).json(paths))
    whole = parts[0].select("value", "ingest_date", "batch_key")
    for part in parts[1:]:
        whole = whole.union(part.select("value", "ingest_date", "batch_key"))
    return whole


def compact_bronze_date(spark: SparkSession, root: str, date: dt.date | str) -> str | None:
    """Copies all files that landed on ``date`` so far into a few large ones.

    The number of files follows from their size. Later files are read from the lake until the
    date is compacted again. Returns the folder of the rows, or ``None`` if nothing landed on
    that date.
    """
    root, day = root.rstrip("/"), dt.date.fromisoformat(str(date)).isoformat()
    quiet = int(time.time() * 1000) - SETTLED_MS
    changed = {name: t for name, t in _listed(spark, f"{root}/ingest_date={day}").items() if t < quiet}
    with wide_listing(spark):
        rows = read_lake(spark, root, day)
    old = published(spark, root).get(day)
    copied: dict[str, list[str]] = {}
    if old:
        copied = {r.folder: list(r.files) for r in spark.read.schema(COPIED).parquet(f"{old}/part=files").collect()}
    for folder, name in _files_of(rows, day):  # the same listing as the copy below reads
        copied.setdefault(folder, []).append(name)
    if not copied:
        return None
    version = int(re.search(r"version=(\d+)", old)[1]) + 1 if old else 1
    copy = f"{compacted_root(root)}/ingest_date={day}/version={version:09d}-{uuid.uuid4().hex}"
    rows.select("value", "batch_key").hint("rebalance").write.parquet(f"{copy}/part=rows")
    listed = [(folder, changed.get(folder), files) for folder, files in copied.items()]
    spark.createDataFrame(listed, COPIED).coalesce(1).write.parquet(f"{copy}/part=files")
    return f"{copy}/part=rows"

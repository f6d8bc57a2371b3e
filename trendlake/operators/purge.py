"""Honouring delete notices: which bronze rows hold a deleted post."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlake.functions.posts import is_object_line, parse_object
from trendlake.operators.glued import glued_objects
from trendlake.sources.tables import via_table

_IDS = (
    "id BIGINT, retweeted_status STRUCT<id: BIGINT>, quoted_status STRUCT<id: BIGINT>, "
    "delete STRUCT<status: STRUCT<id: BIGINT>>"
)


def _line_key() -> F.Column:
    """Whether a row goes depends on its text alone, so rows are told apart by its digest."""
    return F.sha2(F.col("value").cast("binary"), 256)


def post_references(bronze: DataFrame) -> DataFrame:
    """Per JSON object of a line: ``line`` (its digest), ``deletes`` (an id) and ``holds`` (ids of posts in it)."""
    value = F.col("value")
    several = glued_objects(F.when(value.rlike(r"\}\s*\{"), value))
    objects = bronze.where(value.isNotNull()).select(
        _line_key().alias("line"), F.explode(F.coalesce(several, F.array(value))).alias("object")
    )
    fields = F.inline(F.array(parse_object(F.col("object"), _IDS))).alias("id", "retweeted_status", "quoted_status", "delete", "_line_end")
    return objects.select("line", "object", fields).where(is_object_line(F.col("object"), F.col("_line_end"))).select(
        "line", F.col("delete.status.id").alias("deletes"), F.array("id", "retweeted_status.id", "quoted_status.id").alias("holds")
    )


def purge_deleted(bronze: DataFrame, folder: str) -> DataFrame:
    """``bronze`` without the rows that hold a deleted post, on its own, embedded or glued to another.

    A notice counts wherever it landed. The ids are stored under ``folder`` first, so that each
    line is parsed once, and only digests of lines are matched, not their texts.
    """
    found = via_table(post_references(bronze), f"{folder}/references")
    deleted = found.select(F.col("deletes").alias("id")).where(F.col("id").isNotNull()).distinct()
    held = found.select("line", F.explode("holds").alias("id"))
    gone = held.join(deleted, "id", "left_semi").select("line").distinct()
    return bronze.withColumn("line", _line_key()).join(gone, "line", "left_anti").select(*bronze.columns)

"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.workspace import new_run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage, so a lost executor costs one task's rows, not the whole history.
    The shuffle files behind the table are removed as soon as it is complete.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, path: str, col: str) -> DataFrame:
    """Like ``written``, with rows dealt by ``col``: joins and groups on ``col`` then move only the other side."""
    spark = df.sparkSession
    conf, name = spark.conf, f"staged_{uuid.uuid4().hex}"
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.bucketBy(int(conf.get("spark.sql.shuffle.partitions")), col).option("path", path).saveAsTable(name, format="parquet")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry; the files stay
    return stored


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, and that column's name.

    The table is stored, since the numbers could change if its rows were computed again.
    """
    key = "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    return written(docs.withColumn(key, F.monotonically_increasing_id()), new_run_folder(docs.sparkSession, "rows")), key

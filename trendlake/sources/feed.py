"""Feed sources: unbounded streams of text lines.

Files of lines (``text``) are the scalable, replayable source. A TCP ``socket`` gives
the same one-column schema for a live demo feed but cannot replay after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options: str) -> DataFrame:
    """One row per line, column ``value``."""
    reader = spark.readStream.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(F.col("value").cast("string").alias("value"))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a live TCP text socket (no replay, for demonstrations)."""
    return line_stream(spark, "socket", host=host, port=str(int(port)))


def wrap_raw_lines(df: DataFrame, col: str) -> DataFrame:
    """The one-column envelope table of raw strings, unvalidated."""
    return df.select(F.col(col).cast("string").alias("value"))

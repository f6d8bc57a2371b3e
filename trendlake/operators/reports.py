"""Reports on gold: a tag's peak window count, and rankings of the peaks.

The ranking uses each tag's largest window count (max, not sum): repeated or partial
rows of one window never add up. Ties are broken by tag in ascending binary order so
the top-k is deterministic.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

DEFAULT_K = 10
PREVIEW_ROWS = 20


def peak_tag_counts(gold: DataFrame) -> DataFrame:
    """One row per tag with its largest ``count``: columns ``hashtags``, ``counts``."""
    return gold.groupBy("hashtags").agg(F.max("count").alias("counts"))


def top_tags(peaks: DataFrame, k: int = DEFAULT_K, value_col: str = "counts") -> DataFrame:
    """The ``k`` rows with the highest ``value_col``, ties by tag ascending.

    Sort and limit stay adjacent, so Spark plans a partial top-k per task
    (``TakeOrderedAndProject``) instead of a global sort.
    """
    return peaks.orderBy(F.col(value_col).desc(), F.col("hashtags").asc()).limit(k)


# Ranks the published peak table; ``{view}`` is its temporary view name.
TOP_PEAKS_SQL = """
SELECT hashtags, counts
FROM {view}
ORDER BY counts DESC, hashtags ASC
LIMIT {k}
"""


def publish_view(df: DataFrame, name: str | None = None) -> str:
    """Register ``df`` as a session temporary view and return the quoted name."""
    name = name or f"peaks_{uuid.uuid4().hex[:12]}"
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"view name must be letters, digits and underscores: {name!r}")
    df.createOrReplaceTempView(name)
    return f"`{name}`"


def top_tags_sql(spark: SparkSession, peaks: DataFrame, k: int = DEFAULT_K, view: str | None = None) -> DataFrame:
    """Publish the peak table under a name and rank it with SQL."""
    quoted = publish_view(peaks, view)
    return spark.sql(TOP_PEAKS_SQL.format(view=quoted, k=int(k)))


def top_tag_shares(top: DataFrame) -> DataFrame:
    """Each of the (at most k) top tags with its share of their summed peaks.

    The input is the k-row top list, so the frame-less window sums only k rows.
    """
    total = F.sum("counts").over(Window.partitionBy())
    return top.select("hashtags", "counts", (F.col("counts") / total).cast("double").alias("share"))


def preview_peaks(peaks: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` tags in ascending binary order with their peak."""
    return peaks.orderBy(F.col("hashtags").asc()).limit(n)


def top_per_group(
    df: DataFrame, group_cols: list[str], value_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the ``k`` rows with the highest ``value_col``, ties by tag ascending.

    The rank is 1..k with no gaps. Spark applies the limit inside each task before the
    shuffle (window group limit), so a hot group ships at most k rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc(), F.col("hashtags").asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

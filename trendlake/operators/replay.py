"""What a 5-minute watermark does when bronze is replayed batch by batch in landing order.

A live aggregation sees one landed batch per micro-batch. Before each batch its
watermark is the latest event time of tagged posts in all earlier batches minus the
delay, and an occurrence whose window ends at or before that watermark is dropped.
This module computes that outcome exactly as one batch job instead of running one
micro-batch per landed batch:

1. occurrences are pre-aggregated per (batch, window, tag), which folds hot tags and hot
   batches map-side;
2. each batch's watermark is an exclusive running max over batches in clock order,
   computed as a two-level scan: per clock bucket (one hour of landing time) in
   parallel, plus a prefix over the bucket maxima, a table of one row per hour;
3. the per-batch watermarks join back to the pre-aggregated occurrences, broadcast or
   shuffled as adaptive execution finds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trendlake.functions.eventtime import epoch_ms, epoch_ms_to_window_start_ms, ms_to_timestamp
from trendlake.functions.layout import clock_from_batch_key
from trendlake.functions.posts import post_text
from trendlake.functions.tags import extract_hashtags
from trendlake.operators.refine import with_post_fields
from trendlake.operators.trends import grain_ms
from trendlake.workspace import new_run_folder

DEFAULT_DELAY_MS = 300_000
CLOCK_BUCKET_MS = 3_600_000


def batch_occurrences(bronze: DataFrame, grain: str = "5m") -> DataFrame:
    """Tag occurrences with a valid event time, counted per (date, batch, window, tag).

    Columns ingest_date, batch_key, clock, start_ms, hashtags, n, min_ms, max_ms.
    """
    size = grain_ms(grain)
    fields = with_post_fields(bronze.select("value", "ingest_date", "batch_key"))
    occ = fields.select(
        "ingest_date",
        "batch_key",
        epoch_ms(F.col("timestamp_ms")).alias("event_ms"),
        F.explode(extract_hashtags(post_text(F.col("full_text"), F.col("text")))).alias("hashtags"),
    ).where(F.col("event_ms").isNotNull())
    return occ.groupBy(
        "ingest_date",
        "batch_key",
        epoch_ms_to_window_start_ms(F.col("event_ms"), size).alias("start_ms"),
        "hashtags",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_ms").alias("min_ms"),
        F.max("event_ms").alias("max_ms"),
    ).withColumn("clock", clock_from_batch_key(F.col("batch_key")))


def stored_occurrences(bronze: DataFrame, grain: str = "5m") -> DataFrame:
    """``batch_occurrences`` written once, as the replay reads it several times."""
    path = f"{new_run_folder(bronze.sparkSession, 'replay')}/occurrences"
    occurrences = batch_occurrences(bronze, grain)
    occurrences.write.parquet(path)
    return bronze.sparkSession.read.schema(occurrences.schema).parquet(path)


def batch_watermarks(occurrences: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, before_ms: int | None = None) -> DataFrame:
    """Per batch: ``watermark`` before it (null before any tagged post) and its own max.

    ``before_ms`` is the latest event time before all these batches, if there were others.

    Batches with equal clocks count as simultaneous: neither sees the other.
    """
    batches = occurrences.groupBy("batch_key", "clock").agg(F.max("max_ms").alias("batch_max"))
    bucketed = batches.withColumn("bucket", F.floor(F.col("clock") / F.lit(CLOCK_BUCKET_MS)))
    within = Window.partitionBy("bucket").orderBy("clock").rangeBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("before_in_bucket", F.max("batch_max").over(within))
    bucket_max = bucketed.groupBy("bucket").agg(F.max("batch_max").alias("m"))
    # One row per hour of landing time: the ordered scan over it is small at any scale.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("bucket", F.max("m").over(earlier).alias("before_bucket"))
    joined = bucketed.join(prefix, "bucket")
    seen = F.greatest(F.col("before_bucket"), F.col("before_in_bucket"), F.lit(before_ms).cast("long"))
    return joined.select("batch_key", "batch_max", (seen - F.lit(delay_ms)).alias("watermark"))


def with_watermarks(occurrences: DataFrame, delay_ms: int, before_ms: int | None = None) -> DataFrame:
    """Attach each batch's watermark to its pre-aggregated occurrences.

    The watermark table has one row per landed batch. It is left to adaptive execution,
    which measures it once computed: broadcast while it is small, a shuffle join (with
    skewed partitions split) beyond that. Counting it up front would cost a full extra
    pass over bronze.
    """
    marks = batch_watermarks(occurrences, delay_ms, before_ms)
    return occurrences.join(marks.select("batch_key", "watermark"), "batch_key")


def final_watermark(occurrences: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """One row: the watermark after the last batch."""
    return occurrences.agg((F.max("max_ms") - F.lit(delay_ms)).alias("final_watermark"))


def replay_gold(bronze: DataFrame, grain: str = "5m", delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Gold as an append-mode watermarked stream would write it from landed batches."""
    size = grain_ms(grain)
    occ = stored_occurrences(bronze, grain)
    marked = with_watermarks(occ, delay_ms)
    window_end = F.col("start_ms") + F.lit(size)
    kept = marked.where(F.col("watermark").isNull() | (window_end > F.col("watermark")))
    counts = kept.groupBy("start_ms", "hashtags").agg(F.sum("n").cast("long").alias("count"))
    # The final watermark is a scalar subquery: one number, evaluated inside the plan.
    final = final_watermark(occ, delay_ms).scalar()
    return counts.where(F.col("start_ms") + F.lit(size) <= final).select(
        ms_to_timestamp(F.col("start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("start_ms") + F.lit(size)).alias("window_end"),
        "hashtags",
        "count",
    )


def watermark_drops(bronze: DataFrame, grain: str = "5m", delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Per landing date: timed occurrences, those the watermark drops, and how far the
    furthest dropped one was behind it."""
    size = grain_ms(grain)
    marked = with_watermarks(stored_occurrences(bronze, grain), delay_ms)
    dropped = F.col("watermark").isNotNull() & (F.col("start_ms") + F.lit(size) <= F.col("watermark"))
    return marked.groupBy("ingest_date").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.coalesce(F.sum(F.when(dropped, F.col("n"))), F.lit(0)).cast("long").alias("dropped"),
        F.max(F.when(dropped, F.col("watermark") - F.col("min_ms"))).alias("max_behind_ms"),
    )


def late_tag_share(bronze: DataFrame, grain: str = "5m", delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Per tag: timed occurrences, those a watermark drops in landing order, and the
    dropped share, which shows the trends a live gold under-counts."""
    size = grain_ms(grain)
    marked = with_watermarks(stored_occurrences(bronze, grain), delay_ms)
    dropped = F.col("watermark").isNotNull() & (F.col("start_ms") + F.lit(size) <= F.col("watermark"))
    per_tag = marked.groupBy("hashtags").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.coalesce(F.sum(F.when(dropped, F.col("n"))), F.lit(0)).cast("long").alias("dropped"),
    )
    return per_tag.withColumn("dropped_share", (F.col("dropped") / F.col("occurrences")).cast("double"))

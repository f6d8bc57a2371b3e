"""trendlake: a Spark-native lake that finds trending hashtags in streams of JSON posts.

Raw feed lines land in a bronze layer, are refined into date-partitioned silver Parquet
with cleaned text and extracted hashtags, are counted per event-time window into a gold
layer, and are ranked by their peak window count. Every transform is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function that works on both batch and
streaming input, so the same code serves backfills and checkpointed Structured Streaming
jobs.
"""

__version__ = "0.1.0"

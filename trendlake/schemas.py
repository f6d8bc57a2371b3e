"""Declared schemas of every stored layer.

Readers always pass these schemas, so no job depends on schema or partition-type
inference (a grain label such as ``1d`` would otherwise read back as a number, and a
``batch_key`` with leading zeros would lose them).
"""

from pyspark.sql import types as T

# The leaf paths of a post that the lake uses. Every leaf but the post's id is a string, so a
# JSON number such as ``"timestamp_ms": 1704067200000`` arrives as its digits.
POST = T.StructType(
    [
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])
        ),
        T.StructField("user", T.StructType([T.StructField("location", T.StringType()), T.StructField("id", T.StringType())])),
        T.StructField("id", T.LongType()),
    ]
)

# Bronze envelope: one raw feed line, stored verbatim.
BRONZE = T.StructType([T.StructField("value", T.StringType())])

# Bronze with its two folder columns, as read back from a landed lake.
BRONZE_LANDED = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("batch_key", T.StringType()),
    ]
)

SILVER_COLUMNS = ["timestamp_ms", "created_at", "text", "location", "hashtags"]

SILVER = T.StructType(
    [
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("hashtags", T.StringType()),
    ]
)

WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

GOLD = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("hashtags", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("grain_size", T.StringType()),
    ]
)

# Flattened gold, the shape every report returns.
GOLD_FLAT_COLUMNS = ["window_start", "window_end", "hashtags", "count", "grain_size"]

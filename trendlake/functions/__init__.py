"""Column functions: JSON parsing, event time, hashtags, keywords and bronze layout.

Every function here returns a ``Column`` built from Spark's built-in expressions, so it
runs inside whole-stage code generation and works on batch and streaming frames alike.
"""

from trendlake.functions.posts import (
    parse_post,
    post_text,
    post_location,
    encode_json,
)
from trendlake.functions.eventtime import (
    MAX_EPOCH_MS,
    epoch_ms,
    epoch_ms_to_timestamp,
    epoch_ms_to_date,
    epoch_ms_to_window_start_ms,
    ms_to_timestamp,
    timestamp_to_date,
    timestamp_to_epoch_ms,
)
from trendlake.functions.tags import (
    HASHTAG_PATTERN,
    extract_hashtags,
    join_tags_csv,
    split_tags_csv,
    fold_ascii_case,
)

__all__ = [
    "parse_post",
    "post_text",
    "post_location",
    "encode_json",
    "MAX_EPOCH_MS",
    "epoch_ms",
    "epoch_ms_to_timestamp",
    "epoch_ms_to_date",
    "epoch_ms_to_window_start_ms",
    "ms_to_timestamp",
    "timestamp_to_date",
    "timestamp_to_epoch_ms",
    "HASHTAG_PATTERN",
    "extract_hashtags",
    "join_tags_csv",
    "split_tags_csv",
    "fold_ascii_case",
]

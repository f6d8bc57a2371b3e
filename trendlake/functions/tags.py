"""Hashtags: extraction from text and the comma-joined form silver stores."""

from pyspark.sql import Column, functions as F

# A hashtag: '#', optional underscores, then ASCII letters, digits and underscores that
# end in a letter or digit, with at least two letters or digits in all. No boundary is
# required before '#', and a non-ASCII letter ends a tag ('#café' gives '#caf').
HASHTAG_PATTERN = "#_*[0-9A-Za-z][0-9A-Za-z_]*[0-9A-Za-z]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def extract_hashtags(text: Column, pattern: str = HASHTAG_PATTERN) -> Column:
    """All greedy, leftmost, non-overlapping matches of ``pattern``, in order.

    The whole match is kept ('#' and case included) and repeats stay. A null text gives
    an empty array.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


def join_tags_csv(tags: Column) -> Column:
    """Tags joined by commas; no tags give ``''``."""
    return F.array_join(tags, ",")


def split_tags_csv(csv: Column) -> Column:
    """The non-empty comma-separated pieces of a silver ``hashtags`` value."""
    return F.filter(F.split(csv, ",", -1), lambda piece: piece != F.lit(""))


def fold_ascii_case(col: Column) -> Column:
    """Lower-case the ASCII letters only; every other character is kept."""
    return F.translate(col, _UPPER, _LOWER)

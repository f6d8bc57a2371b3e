"""Keyword matching of post text against track-list terms.

A track list is a comma-separated list of terms; a term is one or more words separated
by white space. A post matches a term when every word of the term occurs in it, in any
order, after Unicode lower-casing of both sides: a word starting with '#' must equal one
of the post's hashtags, any other word one of its word tokens.
"""

from pyspark.sql import Column, functions as F

from trendlake.functions.tags import extract_hashtags

# A word token: a maximal run of Unicode letters, decimal digits and underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"


def word_tokens(text: Column) -> Column:
    """Distinct word tokens of the text, each lower-cased after the split.

    Lower-casing can add combining marks, which would cut a token (``İstanbul``).
    """
    tokens = F.regexp_extract_all(text, F.lit(WORD_TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(tokens, lambda t: F.lower(t)))


def tag_tokens(text: Column) -> Column:
    """Distinct lower-cased hashtags of the text."""
    return F.array_distinct(F.transform(extract_hashtags(text), lambda t: F.lower(t)))


def match_tokens(text: Column) -> Column:
    """Everything a keyword word can equal: word tokens and hashtags, lower-cased.

    The two sets never collide because only hashtags start with '#'.
    """
    return F.array_union(word_tokens(text), tag_tokens(text))

"""Conversations as training text, with typed content parts and a loss mask.

A message is a role and a list of parts: text, or an attached image, audio clip or document.
Parts are flattened in order; an attachment leaves a placeholder in the text and a record of
what it refers to and how many tokens it expands to. Control strings in the input are
escaped, so the result can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Tokens that a unit of an attachment expands to: a tile of an image, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PARTS = "array<struct<kind:string, text:string, ref:string, units:int>>"


def escape(text: Column) -> Column:
    """Puts a backslash after every ``<``, so that no control string can occur."""
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A message's parts when it is plain text; null counts as empty."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return F.array(part).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visited(part: Column, trained: Column) -> Column:
    """A part as text, and whether it is trained on; parts of an unknown kind count as text."""
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    attached = _is_attachment(part)
    return F.struct(
        F.when(attached, placeholder).otherwise(escape(F.coalesce(part["text"], F.lit("")))).alias("text"), (trained & ~attached).alias("loss")
    )


def _attachment(part: Column) -> Column:
    tokens = F.coalesce(*(F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), (tokens * F.coalesce(part["units"], F.lit(1))).alias("tokens"))


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per conversation from messages with ``role`` and ``parts`` (see ``PARTS``).

    ``segments`` is the formatted text in pieces, each with its loss flag; ``formatted`` is
    the whole. Only text of the assistant is trained on. ``attachments`` lists what the
    placeholders stand for, in order. Messages go by turn, null turns first; messages of the
    same turn go by role and content. A null role is empty. A conversation is one value, so
    it has to fit in a task's memory.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    message = F.struct(
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.concat(
            F.array(plain(F.concat(F.lit(START), escape(role), F.lit(AFTER_ROLE)))),
            F.transform(parts, lambda p: _visited(p, role == TRAINED_ROLE)),
            F.array(plain(F.lit(END))),
        ).alias("segments"),
        F.transform(F.filter(parts, _is_attachment), _attachment).alias("attachments"),
    )
    gathered = messages.groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    segments = F.flatten("messages.segments")
    return gathered.select("id", segments.alias("segments"), F.flatten("messages.attachments").alias("attachments")).select(
        "id", "segments", F.concat_ws("", "segments.text").alias("formatted"), "attachments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_start\|>")
    return F.transform(
        F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda t: F.struct(
            unescape(F.substring_index(t, AFTER_ROLE, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, AFTER_ROLE, -1), END, 1)).alias("text"),
        ),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return unescape(F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain-text conversations and describes what can be read back from the result.

    Per conversation: the number of turns, a digest of roles and texts, size and digest of the
    text under the loss mask, and the size of the formatted text.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(messages).select(
        "id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained")
    )
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

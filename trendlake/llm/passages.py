"""Repeated word passages, found by a count-min sketch and then exactly.

Every partition of texts sketches how often each window of words occurs. The sketches are
merged slice by slice; a merged count is never too small, so a window counted once is unique.
Only windows that are estimated to repeat are then grouped by their full hash and part of a second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.blocks import Keys, KeySearch, TextBlock, covered, over_blocks, text_blocks, total_bytes, with_marks
from trendlake.llm.hashing import byte_class, scramble, split_words, window_hashes
from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Everything but white space.
WORD_BYTES = ~byte_class(b" \t\n\x0b\x0c\r")
#: Added to a window's hash for each row of the sketch, which then has cells of its own.
ROWS = (0, 0x5851F42D4C957F2D)
#: Changes words' hashes for a second, independent hash of a window.
OTHER = 0x2545F4914F6CDD1D
#: The sketch has about this many bits more than it takes to count the windows.
SPARE_BITS = 3


def _windows(block: TextBlock, length: int, other: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words' starts and ends, then first words and hashes of windows within one document; with ``other``, a second hash too."""
    starts, ends, words = split_words(block.data, WORD_BYTES)
    owner = np.searchsorted(block.starts, starts, side="right")
    first = np.flatnonzero(owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :])
    second = window_hashes(scramble(words + np.uint64(OTHER)), length)[first] if other else first
    return starts, ends, first, window_hashes(words, length)[first], second


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    return [scramble(hashes + np.uint64(row)) for row in ROWS]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Removes every word inside a window of ``length`` words that also starts anywhere else.

    Windows stay within a document, and all of them are judged on the input, so every copy
    of a repeated passage goes. One row per document: ``id``, ``n_words``, ``n_removed`` and
    ``text``, the words that are left, joined by single spaces. Null texts have no words.
    """
    folder = new_run_folder(docs.sparkSession, "passages")
    blocks = text_blocks(docs, id_col, text_col, f"{folder}/blocks")
    size = total_bytes(blocks)
    sketch, exact = KeySearch.sized(size // 6, SPARE_BITS), KeySearch.paired(size // 12)

    def suspects(block: TextBlock, hashes: np.ndarray) -> np.ndarray:
        """Windows that every row of the merged sketch counts more than once."""
        rows = [sketch.marked(row, cells, block.marks[0], twice=True) for row, cells in enumerate(_cells(hashes))]
        return np.logical_and.reduce(rows)

    def suspect_keys(block: TextBlock) -> list[Keys]:
        *_, hashes, second = _windows(block, length, other=True)
        suspected = suspects(block, hashes)
        return [(hashes[suspected], second[suspected])]

    def clean(block: TextBlock) -> Iterator[pa.RecordBatch]:
        starts, ends, first, hashes, _ = _windows(block, length)
        suspected = suspects(block, hashes)
        first, hashes = first[suspected], hashes[suspected]
        again = exact.marked(0, hashes, block.marks[1], twice=True)
        removed = covered(len(starts), first[again], length)
        owner = np.searchsorted(block.starts, starts, side="right") - 1
        words, gone = (np.bincount(x, minlength=len(block.ids)) for x in (owner, owner[removed]))
        text, at = block.data.tobytes(), np.searchsorted(owner[~removed], np.arange(len(block.ids) + 1)).tolist()
        kept = [text[a:b] for a, b in zip(starts[~removed].tolist(), ends[~removed].tolist())]
        texts = [b" ".join(kept[a:b]).decode() for a, b in zip(at, at[1:])]
        yield pa.record_batch([block.ids, pa.array(words), pa.array(gone), pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "text"])

    estimates = written(sketch.marks(blocks, lambda block: _cells(_windows(block, length)[3])), f"{folder}/sketch")
    repeats = written(exact.marks(with_marks(blocks, estimates, 0), suspect_keys), f"{folder}/repeats")
    number = F.lit(0).cast("long")
    schema = docs.select(F.col(id_col).alias("id"), number.alias("n_words"), number.alias("n_removed"), F.lit("").alias("text")).schema
    return over_blocks(with_marks(with_marks(blocks, estimates, 0), repeats, 1), clean, schema)

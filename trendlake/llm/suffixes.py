"""Repeated byte strings, found through bounded suffixes and a difference cover.

A difference cover holds so few residues that only every ninth suffix is a sample, and yet any
two places of a text have a common distance to a sample of theirs. Samples are compared first.
Where no sample near a place recurs, no long string that begins there can recur. The suffixes
that are left are dealt into buckets by their leading bits, and one bucket is sorted at a time.
Bounded suffixes are compared by a 64-bit hash of their bytes and the leading bits of a second one,
as many as it takes to choose a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.blocks import Keys, KeySearch, TextBlock, covered, over_blocks, text_blocks, total_bytes, with_marks
from trendlake.llm.hashing import BYTE_VALUES, OTHER_VALUES, range_sums, scramble
from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Every distance modulo PERIOD is the difference of two of these residues.
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
PERIOD = 91
#: Bits beyond counting that samples are compared by; a chance match only costs time.
SPARE_BITS = 6
#: The buckets are sorted in so many rounds; each round moves and keeps on disk only its own.
ROUNDS = 2

_SAMPLED = np.zeros(PERIOD, bool)
_SAMPLED[list(COVER)] = True


def _starts(block: TextBlock, length: int) -> np.ndarray:
    """Which places have ``length`` bytes left in their document."""
    edges = np.zeros(len(block.data) + 2, np.int32)
    fits = block.sizes >= length
    np.add.at(edges, block.starts[fits], 1)
    np.add.at(edges, (block.starts + block.sizes - length + 1)[fits], -1)
    return np.cumsum(edges)[: len(block.data)] > 0


def _samples(block: TextBlock, length: int) -> np.ndarray:
    """Places of the cover's suffixes that have ``length`` bytes left."""
    return np.flatnonzero(_starts(block, length) & np.resize(_SAMPLED, len(block.data)))


def _hashes(block: TextBlock, values: np.ndarray = BYTE_VALUES) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function from places and a length to the hashes of the bytes there."""
    sums = range_sums(values[block.data])
    return lambda at, length: scramble(sums(at, length))


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings stay within a document, may overlap, and are judged on the input, so every copy
    goes. One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    stretches removed) and ``body``, the bytes that are left. Null texts are empty.
    """
    reach = length - PERIOD + 1
    if reach < 1:
        raise ValueError(f"strings need at least {PERIOD} bytes")
    folder = new_run_folder(docs.sparkSession, "strings")
    blocks = text_blocks(docs, id_col, text_col, f"{folder}/blocks")
    size = total_bytes(blocks)
    samples, exact = KeySearch.sized(size * len(COVER) // PERIOD, SPARE_BITS), KeySearch.paired(size // 4)

    def open_suffixes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of suffixes that begin within a period before a sample that recurs."""
        at, hashes = _samples(block, reach), _hashes(block)
        again = at[samples.marked(0, hashes(at, reach), block.marks[0], twice=True)]
        near = covered(len(block.data) + PERIOD, again, PERIOD)[PERIOD - 1 :]
        at = np.flatnonzero(_starts(block, length) & near[: len(block.data)])
        return at, hashes(at, length)

    def in_round(keys: np.ndarray, turn: int) -> np.ndarray:
        return keys % np.uint64(ROUNDS) == turn

    def clean(block: TextBlock) -> Iterator[pa.RecordBatch]:
        at, keys = open_suffixes(block)
        again = np.zeros(len(keys), bool)
        for turn, marks in enumerate(block.marks[1:]):
            own = in_round(keys, turn)
            again[own] = exact.marked(0, keys[own], marks, twice=True)
        removed = covered(len(block.data), at[again], length)
        ends = np.concatenate([[0], np.cumsum(removed)])
        gone = ends[block.starts + block.sizes] - ends[block.starts]
        begins = np.concatenate([[0], np.cumsum(removed & ~np.concatenate([[False], removed[:-1]]))])
        spans = begins[block.starts + block.sizes] - begins[block.starts]
        columns = [block.ids, *(pa.array(x.astype(np.int64)) for x in (block.sizes, gone, spans)), pa.array(block.texts(~removed), pa.binary())]
        yield pa.record_batch(columns, ["id", "n_bytes", "n_removed", "n_spans", "body"])

    ranks = written(samples.marks(blocks, lambda block: [_hashes(block)(_samples(block, reach), reach)]), f"{folder}/samples")
    ranked = marked = with_marks(blocks, ranks, 0)
    for turn in range(ROUNDS):

        def bucket_keys(block: TextBlock, turn: int = turn) -> list[Keys]:
            at, keys = open_suffixes(block)
            own = in_round(keys, turn)
            return [(keys[own], _hashes(block, OTHER_VALUES)(at[own], length))]

        repeats = written(exact.marks(ranked, bucket_keys), f"{folder}/repeats-{turn}")
        marked = with_marks(marked, repeats, turn + 1)
    number = F.lit(0).cast("long")
    names = ("n_bytes", "n_removed", "n_spans")
    schema = docs.select(F.col(id_col).alias("id"), *(number.alias(n) for n in names), F.lit(b"").alias("body")).schema
    return over_blocks(marked, clean, schema)

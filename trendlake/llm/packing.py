"""Packing tokenised documents into fixed-length training sequences, best fit decreasing.

A document longer than a sequence is first cut into full windows; what is left of it and
all shorter documents are placed from longest to shortest, each into the open sequence whose
free room is tightest. Pieces are dealt over tasks by a hash, so packing needs no global
order, and a task holds only a count of open sequences per amount of free room.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: How byte-level BPE cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The id appended to every document.
END_ID = 1
#: Pieces that one task packs; enough for tight packing, few enough to sort in memory.
PIECES_PER_TASK = 100_000


def _vocabulary(folder: str | None, kind: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


@functools.cache
def tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level BPE of 50,257 ids in ``folder`` (default: TOKENIZER_DIR of the process)."""
    with open(_vocabulary(folder, "tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@functools.cache
def patient_tokenizer(folder: str | None = None) -> Tokenizer:
    """The same BPE in a slower form that takes texts of any shape."""
    return Tokenizer.from_file(_vocabulary(folder, "json"))


def token_ids(text: str, folder: str | None = None) -> np.ndarray:
    """The ids of ``text``, and the id that ends a document."""
    try:
        ids = tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row exhaust its pattern search
        ids = patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


class OpenSequences:
    """A segment tree over free room: finds the open sequence with the least room that suffices."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.stacks[room].append(sequence)
        node = room + self.leaves
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, room: int) -> tuple[int, int] | None:
        """Removes the tightest sequence with at least ``room`` left: its free room and number."""
        node = room + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            self.counts[node] -= 1
            node >>= 1
        return free, self.stacks[free].pop()


def token_pieces(docs: DataFrame, id_col: str, text_col: str, size: int, folder: str | None) -> DataFrame:
    """``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` per piece of at most ``size`` ids."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    schema = texts.select("id", *(F.lit(0).cast("long").alias(n) for n in names)).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(text.as_py(), folder)
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append(row)
                    pieces.append((start, len(piece), zlib.crc32(piece), len(ids)))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], ["id", *names])

    return texts.mapInArrow(each, schema)


def pack_pieces(pieces: DataFrame, size: int, tasks: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, still_open = TaskContext.get().partitionId() << 32, OpenSequences(size)
        for batch in batches:
            places = []
            for length in batch.column("length").to_pylist():
                found = still_open.take(length)
                if found is None:
                    found = size, sequence
                    sequence += 1
                free, number = found
                if free > length:
                    still_open.add(free - length, number)
                places.append((number, size - free))
            columns = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.record_batch([*batch.columns, *map(pa.array, columns)], schema.names)

    dealt = pieces.repartition(tasks, F.xxhash64("id", "start"))
    return dealt.sortWithinPartitions(F.desc("length"), "id", "start", "ids_crc32").mapInArrow(each, schema)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Packs every id of every document into sequences of at most ``size`` ids.

    One row per piece: ``id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as unsigned little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A null text counts as empty and yields
    its end id only. Rows with the same id are packed as separate documents.
    """
    folder = new_run_folder(docs.sparkSession, "packing")
    pieces = written(token_pieces(docs, id_col, text_col, size, tokenizer_dir), f"{folder}/pieces")
    return pack_pieces(pieces, size, pieces.count() // PIECES_PER_TASK + 1)

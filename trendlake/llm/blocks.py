"""Documents gathered into blocks, and a search for keys that several blocks hold.

Finding repeated passages means comparing a key for nearly every place of a text. Instead of
one row per place, each block of documents sends its distinct keys as sorted runs, cut into
slices of the key range. A slice is compared in one task, and each block gets back one bit
per key. A passage that fills a third of the corpus is then one key per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.staging import written, written_in_buckets

#: Text bytes per block; a longer document is a block of its own. Large corpora have larger blocks,
#: as these are cut into more slices.
BLOCK_BYTES, LARGEST_BLOCK = 1 << 21, 1 << 23
#: Keys that a slice holds on average at most, and the bits that choose a slice at least.
SLICE_KEYS, LEAST_SLICE_BITS = 1 << 22, 8

#: Keys alone, or keys and a second hash of each.
Keys = np.ndarray | tuple[np.ndarray, np.ndarray]
#: For each part, keys and the number of the block (or line) that holds each: which keys are marked?
Rule = Callable[[dict[int, tuple[np.ndarray, np.ndarray]]], dict[int, np.ndarray]]


@dataclass(frozen=True)
class TextBlock:
    """Documents of one block: their ids, and their texts joined by line ends."""

    number: int
    ids: pa.Array
    sizes: np.ndarray
    data: np.ndarray
    marks: list[list[dict]]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes + 1) - self.sizes - 1

    def texts(self, keep: np.ndarray) -> list[bytes]:
        """Each document's bytes for which ``keep`` is true."""
        ends = np.concatenate([[0], np.cumsum(keep)])
        left = self.data[keep].tobytes()
        return [left[a:b] for a, b in zip(ends[self.starts].tolist(), ends[self.starts + self.sizes].tolist())]


def block_bytes(total: int) -> int:
    """The size of a block for so many text bytes: from 64 GB on it grows with the square root of the corpus."""
    return min(LARGEST_BLOCK, max(BLOCK_BYTES, int(BLOCK_BYTES * (total / (64 << 30)) ** 0.5)))


def text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def text_blocks(docs: DataFrame, id_col: str, text_col: str, path: str, total: int | None = None, in_buckets: bool = False) -> DataFrame:
    """Writes ``docs`` as compressed blocks, numbered in the order of the rows; null texts are empty.

    ``total`` is their ``text_bytes``, for callers whose rows are costly to make. With ``in_buckets``
    the blocks are stored so that joins on their numbers leave the texts in place.
    """
    most = block_bytes(text_bytes(docs, text_col) if total is None else total)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = rows.select(
        F.lit(0).cast("long").alias("block"), F.array("id").alias("ids"), F.array(F.lit(0).cast("long")).alias("sizes"), F.col("text").alias("body")
    ).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, total, pack = [], [], 0, zstandard.ZstdCompressor(3)

        def block() -> pa.RecordBatch:
            one = pa.array([0, len(texts)], pa.int32())
            lists = [pa.ListArray.from_arrays(one, x) for x in (pa.concat_arrays(ids), pa.array([len(t) for t in texts], pa.int64()))]
            return pa.record_batch([pa.array([number]), *lists, pa.array([pack.compress(b"\n".join(texts))], pa.binary())], schema.names)

        for batch in batches:
            low = 0
            for i, text in enumerate(batch.column(1)):
                size = len(text.as_buffer())
                if texts and total + size > most:
                    ids.append(batch.column(0).slice(low, i - low))
                    yield block()
                    number, ids, texts, total, low = number + 1, [], [], 0, i
                texts.append(text.as_py())
                total += size
            ids.append(batch.column(0).slice(low))
        if texts:
            yield block()

    blocks = rows.mapInArrow(each, schema)
    return written_in_buckets(blocks, path, "block") if in_buckets else written(blocks, path)


def over_blocks(blocks: DataFrame, each: Callable[[TextBlock], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """Applies ``each`` to every block; columns named ``marks0``, ``marks1`` and so on are its marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            marked = sorted(c for c in batch.schema.names if c.startswith("marks"))
            for i in range(len(batch)):
                marks = [batch.column(c)[i].as_py() or [] for c in marked]
                data = np.frombuffer(unpack.decompress(batch.column("body")[i].as_py()), np.uint8)
                sizes = batch.column("sizes")[i].values.to_numpy(zero_copy_only=False)
                yield from each(TextBlock(batch.column("block")[i].as_py(), batch.column("ids")[i].values, sizes, data, marks))

    return blocks.mapInArrow(run, schema)


def held_twice(keys: np.ndarray) -> np.ndarray:
    """Marks keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = marked[order[:-1][same]] = True
    return marked


def held_earlier(keys: np.ndarray, holders: np.ndarray, among: np.ndarray | None = None, among_holders: np.ndarray | None = None) -> np.ndarray:
    """Marks keys that a smaller holder has as well (``among`` other keys, if these are given)."""
    among, among_holders = (keys, holders) if among is None else (among, among_holders)
    if not len(among):
        return np.zeros(len(keys), bool)
    order = np.lexsort((among_holders, among))
    known, first = np.unique(among[order], return_index=True)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return (known[at] == keys) & (among_holders[order][first][at] < holders)


def repeated(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """The rule for keys that any other block holds too, part by part."""
    return {part: held_twice(keys) for part, (keys, _) in parts.items()}


@dataclass(frozen=True)
class KeySearch:
    """Compares the leading bits of 64-bit keys among blocks: ``slice_bits`` choose the task, ``width`` bytes are sent.

    Keys can come with a second, independent hash each. Then that is sent whole, and two keys are
    equal only if it agrees as well as the slice.
    """

    slice_bits: int
    width: int

    @classmethod
    def sized(cls, keys: int, spare_bits: int | None = None) -> KeySearch:
        """For about ``keys`` keys; all 64 bits, or with ``spare_bits`` so many more than it takes to count them."""
        bits = max(LEAST_SLICE_BITS, (keys // SLICE_KEYS).bit_length())
        exact = -(-(64 - bits) // 8)
        return cls(bits, exact if spare_bits is None else min(exact, max(1, -(-(keys.bit_length() + spare_bits - bits) // 8))))

    @classmethod
    def paired(cls, keys: int) -> KeySearch:
        """For about ``keys`` keys with a second hash each."""
        return cls(cls.sized(keys).slice_bits, 8)

    @property
    def cell_bits(self) -> int:
        return min(64, self.slice_bits + 8 * self.width)

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """The compared part of each key. Its last ``width`` bytes are sent; the slice tells the rest."""
        return keys >> np.uint64(64 - self.cell_bits)

    def _cuts(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(cells >> np.uint64(self.cell_bits - self.slice_bits), np.arange((1 << self.slice_bits) + 1, dtype=np.uint64))

    def marks(self, blocks: DataFrame, keys_of: Callable[[TextBlock], list[Keys]], rule: Rule = repeated) -> DataFrame:
        """``block`` and ``marks`` for all blocks with a marked key; ``keys_of`` gives the keys of each part."""

        def send(block: TextBlock) -> Iterator[pa.RecordBatch]:
            for part, given in enumerate(keys_of(block)):
                keys, second = given if isinstance(given, tuple) else (given, None)
                cells, first = np.unique(self.cells(keys), return_index=True)
                cuts = self._cuts(cells)
                sent = (cells if second is None else second[first]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
                full = np.flatnonzero(np.diff(cuts))
                runs = [sent[cuts[s] : cuts[s + 1]].tobytes() for s in full]
                yield pa.record_batch(
                    [pa.array(full.astype(np.int32)), *(pa.array(np.full(len(full), x)) for x in (part, block.number)), pa.array(runs, pa.binary())],
                    ["slice", "part", "block", "keys"],
                )

        def compare(table: pa.Table) -> pa.Table:
            table = table.sort_by([("part", "ascending"), ("block", "ascending")])
            part, block = (table.column(c).to_numpy() for c in ("part", "block"))
            runs = [np.frombuffer(k, np.uint8) for k in table.column("keys").to_pylist()]
            sizes = np.array([len(r) // self.width for r in runs])
            parts = {}
            for p in np.unique(part):
                own = np.flatnonzero(part == p)
                cells = np.zeros((sizes[own].sum(), 8), np.uint8)
                cells[:, : self.width] = np.concatenate([runs[i] for i in own]).reshape(-1, self.width)
                parts[int(p)] = cells.view("<u8").ravel(), np.repeat(block[own], sizes[own])
            marked = np.split(np.concatenate([x for _, x in sorted(rule(parts).items())]), np.cumsum(sizes)[:-1])
            some = pa.array(np.flatnonzero([m.any() for m in marked]))
            bits = [np.packbits(marked[i]).tobytes() for i in some.to_pylist()]
            return table.select(["block", "slice", "part"]).take(some).append_column("bits", pa.array(bits, pa.binary()))

        sent = over_blocks(blocks, send, "slice int, part long, block long, keys binary")
        found = sent.groupBy("slice").applyInArrow(compare, "block long, slice int, part long, bits binary")
        return found.groupBy("block").agg(F.collect_list(F.struct("slice", "part", "bits")).alias("marks"))

    def marked(self, part: int, keys: np.ndarray, marks: list[dict], twice: bool = False) -> np.ndarray:
        """For each of a block's ``keys``, whether the search marked it; with ``twice``, also keys the block itself repeats."""
        cells, at, counts = np.unique(self.cells(keys), return_inverse=True, return_counts=True)
        cuts, found = self._cuts(cells), (counts > 1) & twice
        for mark in marks:
            if mark["part"] == part:
                low, high = cuts[mark["slice"]], cuts[mark["slice"] + 1]
                found[low:high] |= np.unpackbits(np.frombuffer(mark["bits"], np.uint8), count=high - low).view(bool)
        return found[at]


def with_marks(blocks: DataFrame, marks: DataFrame, number: int) -> DataFrame:
    """``blocks`` with the marks as the column ``marks<number>``."""
    return blocks.join(marks.withColumnRenamed("marks", f"marks{number}"), "block", "left")


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=size + length + 1) - np.bincount(starts + length, minlength=size + length + 1)
    return np.cumsum(steps)[:size] > 0


def total_bytes(blocks: DataFrame) -> int:
    """Text bytes in all blocks."""
    return blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0

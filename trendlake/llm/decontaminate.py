"""Benchmark decontamination with suffix arrays over the training texts.

Each group of documents (a shard) gets an array of its word suffixes, sorted by a 64-bit hash
of their first words: as many as make a hit. Suffixes that begin with the same words are thus
neighbours, but not in the order of their words. Every suffix of every test item is looked up
in the array by binary search, and hits that have different words before them begin a verbatim
match, which a second search extends as far as it goes. So a match costs the same whatever its
length, also in texts that repeat themselves. Documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.hashing import byte_class, in_groups, range_sums, split_words, window_hashes

#: A word is a run of ASCII digits, letters (after lower-casing) and non-ASCII characters.
WORD_BYTES = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Text bytes per shard.
SHARD_BYTES = 1 << 21
#: Test text bytes that a task holds at a time; a larger test set takes more passes.
TEST_BYTES = 16 << 20
MATCH = "array<struct<item:string, at:int, item_at:int, words:int>>"


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the hash of every word."""
    joined = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    starts, _, hashes = split_words(joined, WORD_BYTES)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.searchsorted(firsts, starts, side="right") - 1, hashes


def _suffixes(owner: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and leading-words hashes of all suffixes with at least ``length`` words in their text."""
    places = np.flatnonzero(owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :])
    return places, window_hashes(words, length)[places]


class Words:
    """The words of several texts, ready to compare stretches of any length."""

    def __init__(self, texts: list[bytes]):
        self.owner, self.hashes = _words(texts)
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.last = (self.first + self.sizes)[self.owner]
        self.sums = range_sums(self.hashes)

    def before(self, places: np.ndarray, none: int) -> np.ndarray:
        """The word before each place, or ``none`` at the start of a text."""
        return np.where(places == self.first[self.owner[places]], np.uint64(none), self.hashes[places - 1])


def common_words(a: Words, at: np.ndarray, b: Words, b_at: np.ndarray, known: int) -> np.ndarray:
    """How many words agree from each pair of places on; at least ``known`` do."""
    low, high = np.full(len(at), known), np.minimum(a.last[at] - at, b.last[b_at] - b_at)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.sums(at, middle) == b.sums(b_at, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def covering(matches: np.ndarray) -> np.ndarray:
    """Of rows ``text``, ``item``, ``at``, ``item_at``, ``words``, the fewest that cover as much of each text with each item."""
    order = np.lexsort((-matches[:, 4], matches[:, 2], matches[:, 1], matches[:, 0]))
    kept: list[int] = []
    pair, end, best, reach = None, 0, -1, 0

    def keep() -> int:
        if best >= 0:
            kept.append(best)
        return reach

    for row, (text, item, at, _, words) in zip(order.tolist(), matches[order].tolist()):
        if (text, item) != pair:
            keep()
            pair, end, best, reach = (text, item), 0, -1, 0
        if best >= 0 and at > end:  # what begins later can't stand in for the best match so far
            end, best = keep(), -1
        if at + words > max(end, reach):
            if best < 0 and at > end:
                end = at
            best, reach = row, at + words
    keep()
    return matches[kept]


class TestSet:
    """The suffixes of all test items, by the number of words that make a hit."""

    __test__ = False

    def __init__(self, texts: list[bytes], window: int):
        self.words = Words(texts)
        item, sizes = self.words.owner, self.words.sizes
        self.suffixes = []
        for length in sorted(set(np.minimum(sizes[sizes > 0], window).tolist())):
            places, keys = _suffixes(item, self.words.hashes, length)
            whole = np.minimum(sizes[item[places]], window) == length
            places, keys = places[whole], keys[whole]
            order = np.argsort(keys, kind="stable")
            self.suffixes.append((length, places[order], keys[order]))

    def matches(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words per text, and longest matches that cover all hits, as rows: text, item, word in text, word in item, words."""
        own, found = Words(texts), [np.zeros((0, 5), np.int64)]
        for length, tests, keys in self.suffixes:
            places, hashes = _suffixes(own.owner, own.hashes, length)
            suffix_array = np.argsort(hashes, kind="stable")
            places, hashes = places[suffix_array], hashes[suffix_array]
            some = np.searchsorted(hashes, keys, "left") < np.searchsorted(hashes, keys, "right")
            if not some.any():
                continue
            tests, keys = tests[some], keys[some]
            held = np.isin(hashes, keys)
            places, hashes = places[held], hashes[held]
            # Both sides by leading words, then by the word before; texts and items begin with words of their own.
            _, group = np.unique(np.concatenate([hashes, keys]), return_inverse=True)
            words, before = np.unique(np.concatenate([own.before(places, 1), self.words.before(tests, 2)]), return_inverse=True)
            both = group * len(words) + before
            order = np.argsort(both[: len(places)], kind="stable")
            places, ours, theirs = places[order], both[: len(places)][order], both[len(order) :]
            start = group[len(order) :] * len(words)
            # Every equal suffix but those with the same word before them, which belong to an earlier start.
            cuts = [np.searchsorted(ours, x) for x in (start, theirs, theirs + 1, start + len(words))]
            for low, high in ((cuts[0], cuts[1]), (cuts[2], cuts[3])):
                test = np.repeat(np.arange(len(tests)), high - low)
                rank = np.arange(len(test)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[test]
                at, item_at = places[rank], tests[test]
                text, item = own.owner[at], self.words.owner[item_at]
                size = common_words(own, at, self.words, item_at, length)
                found.append(np.stack([text, item, at - own.first[text], item_at - self.words.first[item], size], axis=1))
        return own.sizes, covering(np.concatenate(found))


def _with_matches(rows: DataFrame, ids: list[str | None], tests: list[bytes], window: int) -> DataFrame:
    """``rows`` with the matches of ``tests`` appended to ``matches``, and ``n_words`` set."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test_set = TestSet(tests, window)
        for batch in batches:
            for low, high in in_groups(batch.column("text").to_pandas().str.len().fillna(0).tolist(), SHARD_BYTES):
                part = batch.slice(low, high - low)
                sizes, found = test_set.matches([t.as_py() or b"" for t in part.column("text")])
                earlier = part.column("matches").to_pylist()
                ends = np.searchsorted(found[:, 0], np.arange(len(part) + 1))
                names = ("item", "at", "item_at", "words")
                matches = [
                    old + [dict(zip(names, (ids[m[1]], *m[2:]))) for m in found[a:b].tolist()]
                    for old, a, b in zip(earlier, ends, ends[1:])
                ]
                columns = {c: part.column(c) for c in part.schema.names} | {
                    "n_words": pa.array(sizes, pa.int64()),
                    "matches": pa.array(matches, part.schema.field("matches").type),
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    return rows.mapInArrow(each, rows.schema)


def benchmark_matches(
    rows: DataFrame, benchmark: DataFrame, item_col: str = "item_id", test_text_col: str = "text", window: int = 10
) -> DataFrame:
    """``rows`` (with a binary column ``text``) with ``n_words`` and ``matches``.

    A match is a run of at least ``window`` words that a document and an item share; an item
    of fewer words matches as a whole. Where matches with one item overlap, those are kept that
    cover the same words with the fewest. Letters A to Z compare without case. The test set is
    read in blocks of bounded size, each in its own pass over the same rows, so neither side
    has to fit anywhere as a whole. Null texts have no words; an item without an id still
    matches.
    """
    tests = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(test_text_col).cast("binary").alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // TEST_BYTES + 1
    rows = rows.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCH)})
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        rows = _with_matches(rows, [r.id for r in part], [bytes(r.text or b"") for r in part], window)
    return rows


def matched_items() -> Column:
    """The ids of all matched items, each once, sorted as strings."""
    return F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))


def covered_words() -> Column:
    """How many words of the document lie in any match."""
    return F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["at"], m["at"] + m["words"] - 1))))).cast("long")


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 10
) -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` (words in a match), ``items`` (sorted ids), ``matches``, ``contaminated``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = benchmark_matches(rows, benchmark, window=window)
    return found.select(
        "id", "n_words", covered_words().alias("n_hit"), matched_items().alias("items"), "matches", (F.size("matches") > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` without those that share a run of words with a benchmark item, columns unchanged."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(whole, F.col(text_col).cast("binary").alias("text"))
    return benchmark_matches(rows, benchmark, window=window).where(F.size("matches") == 0).select("row.*")

"""Stretches in which a text repeats itself: the maximal periodic runs of its words.

The suffixes of a text are joined into classes by falling length of their common prefix (LCP), as
Kruskal's method joins nodes by weight. A class is the ordered set of its suffixes' positions, and
the smaller one moves into the larger. Where two positions become neighbours, their distance is a
period if it lies within the LCP that joined them, and the pair seeds the run that begins there.
A run of at least three periods always shows up this way: no position between its start and the
next period begins with the same words.

Most texts hold no long repeats. A hash of short windows finds the positions whose next words
occur again in the text, and only these suffixes are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.hashing import byte_class, in_groups, split_words, window_hashes

#: Everything but white space.
WORD_BYTES = ~byte_class(b" \t\n\x0b\x0c\r")
#: Positions that one part of an ordered set holds at most.
PART = 1024
#: Text bytes that go back to Spark at a time.
SENT_BYTES = 1 << 22

Run = tuple[int, int, int]


class Positions:
    """An ordered set of positions in short sorted parts, so that an insertion moves few of them."""

    def __init__(self, first: int):
        self.parts, self.size = [[first]], 1

    def insert(self, position: int) -> tuple[int | None, int | None]:
        """Adds ``position``; its neighbours on either side."""
        lows = self.parts
        at = max(0, bisect_left(lows, position, key=lambda part: part[0]) - 1)
        part = lows[at]
        place = bisect_left(part, position)
        before = part[place - 1] if place else (lows[at - 1][-1] if at else None)
        after = part[place] if place < len(part) else (lows[at + 1][0] if at + 1 < len(lows) else None)
        part.insert(place, position)
        self.size += 1
        if len(part) > PART:
            lows[at : at + 1] = [part[: PART // 2], part[PART // 2 :]]
        return before, after

    def __iter__(self) -> Iterator[int]:
        return (position for part in self.parts for position in part)


def suffix_order(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that begin at ``at`` in sorted order, and the LCP of each with the next; ``words`` are numbers.

    Ranks by the first 1, 2, 4 and so on words are kept, and an LCP is put together from them.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    ranks, reach = [rank], 1
    while reach < n and len(np.unique(rank[at])) < len(at):
        later = np.zeros(n, np.int64)
        later[: n - reach] = rank[reach:]
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1].astype(np.int64) + 1
        ranks.append(rank)
        reach *= 2
    order = at[np.argsort(rank[at], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        inside = np.flatnonzero(np.maximum(a, b) + (1 << level) <= n)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    return order, common


def periodic_runs(words: np.ndarray, at: np.ndarray, shortest: int, periods: int) -> list[Run]:
    """Start, length and smallest period of each maximal run of ``shortest`` words and ``periods`` periods at least, in order.

    ``at`` holds at least all positions at which such a run has its first or second period.
    """
    order, common = suffix_order(words, at)
    least = -(-shortest * (periods - 1) // periods)  # a run's LCP with itself, one period on
    joins = np.flatnonzero(common >= least)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    root: dict[int, int] = {}
    members: dict[int, Positions] = {}

    def find(suffix: int) -> int:
        while root.setdefault(suffix, suffix) != suffix:
            root[suffix] = suffix = root[root[suffix]]
        return suffix

    seeds: set[Run] = set()

    def seed(start: int | None, one_on: int | None, lcp: int) -> None:
        if start is not None and one_on is not None:
            period = one_on - start
            if lcp >= period * (periods - 1) and lcp + period >= shortest:
                seeds.add((start, lcp + period, period))

    for left, right, lcp in zip(order[joins].tolist(), order[joins + 1].tolist(), common[joins].tolist()):
        left, right = find(left), find(right)
        big, small = (members.pop(r, None) or Positions(r) for r in (left, right))
        if big.size < small.size:
            left, right, big, small = right, left, small, big
        moved = after = None
        for position in small:
            before, later = big.insert(position)
            if before != moved:  # else both come from the smaller class, where they were neighbours before
                seed(moved, after, lcp)
                seed(before, position, lcp)
            moved, after = position, later
        seed(moved, after, lcp)
        root[right] = left
        members[left] = big
    return sorted((s, n, p) for s, n, p in seeds if s == 0 or words[s - 1] != words[s + p - 1])


def without_repeats(data: bytes, shortest: int, periods: int) -> tuple[list[Run], bytes]:
    """The runs of a text's words, and its words without them but for each run's first period."""
    words = data.split()
    if len(words) < shortest:
        return [], b" ".join(words)
    window = -(-shortest * (periods - 1) // periods)
    keys = window_hashes(split_words(np.frombuffer(data, np.uint8), WORD_BYTES)[2], window)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    if not len(same):
        return [], b" ".join(words)
    numbers: dict[bytes, int] = {}
    exact = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    runs = periodic_runs(exact, np.unique(np.concatenate([order[same], order[same + 1]])), shortest, periods)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return runs, b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def _each_text(shortest: int, periods: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in in_groups([len(text.as_buffer() or b"") for text in batch.column(1)], SENT_BYTES):
            done = [without_repeats(text or b"", shortest, periods) for text in batch.column(1).slice(low, high - low).to_pylist()]
            runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found, _ in done], RUNS)
            yield pa.record_batch([batch.column(0).slice(low, high - low), runs, pa.array([text.decode() for _, text in done], pa.string())], ["id", "runs", "text"])


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24, periods: int = 3) -> DataFrame:
    """Keeps the first period of every stretch of words that repeats itself.

    A run is a stretch of at least ``shortest`` words and ``periods`` of its smallest period that no
    neighbouring word extends. A word goes if any run holds it after that run's first period.
    One row per document: ``id``, ``runs`` (``start`` and ``length`` in words, ``period``; by start,
    then period) and ``text``, the words left, joined by single spaces. Null texts have no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = docs.select(
        F.col(id_col).alias("id"), F.array().cast("array<struct<start: long, length: long, period: long>>").alias("runs"), F.lit("").alias("text")
    ).schema
    return rows.mapInArrow(partial(_each_text, shortest, periods), schema)


def strongest_run(runs: F.Column) -> F.Column:
    """The run with the most periods, compared exactly; then the earliest, then that of the smallest period."""

    def order(a: F.Column, b: F.Column) -> F.Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))

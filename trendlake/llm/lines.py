"""Near-duplicate lines: a join on keys that near lines must share, then the edit distance.

Which keys a line sends depends on its length. Hashed, they are enough to find every near line:

* With room for one edit, the line with any one word left out. Two lines within one edit of each
  other become equal when the right word is left out of each.
* With room for two or three, the same for its first and for its last words, as one of these parts
  holds at most one edit.
* With room for more, its rarest pairs of neighbouring words. An edit changes two pairs at most, so
  the lines have most pairs in common, and if each sends two pairs for every edit and one or two
  more, always the rarest ones, at least one is sent by both.

Lines that share a key are compared by length and by a bit sketch of their words; the edit distance
of what is left decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.blocks import KeySearch, TextBlock, block_bytes, held_earlier, over_blocks, text_blocks, text_bytes, total_bytes, with_marks
from trendlake.llm.hashing import byte_class, scramble, split_words, window_powers
from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Everything but white space.
WORD_BYTES = ~byte_class(b" \t\n\x0b\x0c\r")
#: One edit for every five words leaves a similarity of 0.8.
WORDS_PER_EDIT = 5
#: Lines with room for so many edits send rare pairs of words.
MANY_EDITS = 4
SPARE_BITS = 3
#: Words are counted in so many cells, on about so many blocks. This decides which pairs count as rare, not what is found.
WORD_CELLS, COUNTED_BLOCKS = 1 << 18, 64
#: 64-bit parts of a sketch. Lines of fewer than ``FULL`` words fill half of them, those of fewer than half as many a quarter.
SKETCH, FULL = 8, 192
SKETCHES = [f"sketch{i}" for i in range(SKETCH)]
ENTRY = ", ".join(f"{c} long" for c in ["key", "line", "size", *SKETCHES])
#: Lines that share a key are compared in groups of about so many.
GROUP = 1 << 16
#: Under a very common key, so many lines are compared together, with so many pairs at a time; each at first with so many earlier lines.
LINES, STEP, FIRST_STEP = 256, 1 << 15, 64
#: Pairs of lines that a task holds before it sends them.
MOST_PAIRS = 1 << 18

Parts = dict[int, tuple[np.ndarray, np.ndarray]]


def earlier_line(parts: Parts) -> dict[int, np.ndarray]:
    """Marks keys that an earlier line has as well."""
    return {part: held_earlier(*held) for part, held in parts.items()}


class Lines:
    """The lines of a block, numbered in order, with their words' hashes."""

    def __init__(self, block: TextBlock):
        breaks = np.flatnonzero(block.data == 10)
        self.starts = np.concatenate([[0], breaks + 1])
        self.ends = np.append(breaks, len(block.data))
        starts, _, self.words = split_words(block.data, WORD_BYTES)
        self.first = np.searchsorted(starts, self.starts)
        self.sizes = np.diff(np.append(self.first, len(self.words)))
        # Prefix sums of word hashes times powers; a line's own power is divided out.
        powers, back = window_powers(len(self.words) + 1)
        self.back, self.sums = back, np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers[: len(self.words)])])
        self.whole = scramble(self.range_sums(self.first, self.first + self.sizes) + self.sizes.astype(np.uint64))

    def range_sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ranges of words, wherever these stand."""
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def rare_pairs(self, lines: np.ndarray, per_edit: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Line and key of the rarest pairs of neighbouring words of ``lines``: so many that near lines share one.

        With ``k`` edits, the longer of two near lines keeps all but ``2 * k`` of its pairs. The shorter
        one may have room for an edit less, which is why some lines send a pair more.
        """
        sizes = self.sizes[lines]
        pairs = sizes - 1
        line, before = np.repeat(np.arange(len(lines)), pairs), np.cumsum(pairs) - pairs
        word = np.arange(len(line)) + (self.first[lines] - before)[line]
        first, second = self.words[word], self.words[word + 1]
        keys = scramble(first * np.uint64(31) + second)
        cells = np.uint64(WORD_CELLS - 1)
        rank = common[first & cells].astype(np.uint64) + common[second & cells]
        # All lines must agree on the order: by how common the words are, then by hash.
        order = np.argsort(line.astype(np.uint64) << np.uint64(38) | rank << np.uint64(30) | keys >> np.uint64(34))
        needed = 2 * (sizes // per_edit) + 1 + (sizes % per_edit == per_edit - 1)
        order = order[np.arange(len(line)) - before[line] < needed[line]]
        return lines[line[order]], keys[order]

    def keys(self, lines: np.ndarray, per_edit: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Line and key of parts of ``lines``, whole and with any one word left out, and of rare pairs of long ones."""
        owners, keys = [lines[:0]], [self.words[:0]]

        def add(line: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int) -> None:
            sizes = ends - starts
            part = np.repeat(np.arange(len(line)), sizes)
            out = np.arange(len(part)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            before = (self.sums[out] - self.sums[starts][part]) * self.back[starts][part]
            after = (self.sums[ends][part] - self.sums[out + 1]) * self.back[starts + 1][part]
            key = scramble(np.concatenate([before + after, self.range_sums(starts, ends)]) + np.uint64(kind))
            owners.append(np.concatenate([line[part], line]))
            keys.append(key)

        def sized(edits: int, more: int | None) -> np.ndarray:
            """Lines that belong to a pair whose longer line has room for ``edits`` up to ``more`` edits."""
            sizes, low = self.sizes[lines], edits * per_edit
            return lines[(sizes >= low - edits) & (True if more is None else sizes < more * per_edit)]

        whole = sized(1, 2)
        add(whole, self.first[whole], self.first[whole] + self.sizes[whole], 1)
        for edits, more, words in ((2, 3, per_edit), (3, MANY_EDITS, 3 * per_edit // 2)):
            both = sized(edits, more)
            start, end = self.first[both], self.first[both] + self.sizes[both]
            add(both, start, start + words, 2 * edits)
            add(both, end - words, end, 2 * edits + 1)
        owner, key = self.rare_pairs(sized(MANY_EDITS, None), per_edit, common)
        return np.concatenate([*owners, owner]), np.concatenate([*keys, key])

    def sketches(self, lines: np.ndarray) -> np.ndarray:
        """``SKETCH`` times 64 bits per line (with words): is the number of its words in each group odd?

        A shorter line has fewer and larger groups, and zeros for the rest.
        """
        filled = np.flatnonzero(self.sizes)
        bit = np.uint64(1) << ((self.words >> np.uint64(20)) & np.uint64(63))
        part = (self.words >> np.uint64(26)) & np.uint64(SKETCH - 1)
        parts = np.stack([np.bitwise_xor.reduceat(np.where(part == p, bit, np.uint64(0)), self.first[filled]) for p in range(SKETCH)])
        for width, words in ((SKETCH // 2, FULL), (SKETCH // 4, FULL // 2)):
            short = self.sizes[filled] < words
            parts[:width, short] ^= parts[width : 2 * width, short]
            parts[width:, short] = 0
        return parts[:, np.searchsorted(filled, lines)]


def only_lines(block: TextBlock, wanted: np.ndarray) -> TextBlock:
    """``block`` with the text of the lines ``wanted``, in their order, so that only these are split into words."""
    breaks = np.flatnonzero(block.data == 10)
    starts, ends = np.append(0, breaks + 1)[wanted], np.append(breaks, len(block.data))[wanted]
    text = block.data.tobytes()
    return replace(block, data=np.frombuffer(b"\n".join([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]), np.uint8))


def edit_distance(a: list[int], b: list[int]) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``, a column of the table at a time as bits."""
    if not a:
        return len(b)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = full, 0
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(level | up)), up & level
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1 | 1) & full, (left << 1) & full
        up, down = left | (full & ~(level | right)), right & level
    return distance


def line_number(block: int, lines: np.ndarray) -> np.ndarray:
    """Numbers lines over all blocks, in order: 15 bits for the task, 16 for its block, 32 for the line."""
    return ((block >> 32) << 48 | (block & 0xFFFF) << 32) + lines.astype(np.int64)


def by_block(numbers: DataFrame) -> DataFrame:
    """``block`` and ``marks``, the places of its lines among ``numbers`` (column ``line``)."""
    line: Column = F.col("line")
    block = F.shiftleft(F.shiftright(line, 48), 32) + F.shiftright(line, 32).bitwiseAND(F.lit(0xFFFF))
    return numbers.groupBy(block.alias("block")).agg(F.collect_set(line.bitwiseAND(F.lit(0xFFFFFFFF))).alias("marks"))


def may_be_near(rows: np.ndarray, a: np.ndarray, b: np.ndarray, per_edit: int) -> np.ndarray:
    """Which of the pairs of columns ``a``, ``b`` of ``rows`` leave room for few enough edits.

    ``rows`` are sizes, sketches and two rows of sketches folded to a quarter, which rule out most
    pairs. A replacement changes at most two bits, any other edit one bit and the size.
    """
    more, fewer = np.maximum(rows[0, a], rows[0, b]), np.minimum(rows[0, a], rows[0, b])
    most = 2 * (more // per_edit) - more + fewer
    near = np.flatnonzero(most >= more - fewer)
    bits = sum(np.bitwise_count((r[a[near]] ^ r[b[near]]).view(np.uint64)).astype(np.int64) for r in rows[-2:])
    near = near[bits <= most[near]]
    fewer, most = fewer[near], most[near]
    differ = (rows[1:-2, a[near]] ^ rows[1:-2, b[near]]).view(np.uint64)
    for width, words in ((SKETCH // 2, FULL), (SKETCH // 4, FULL // 2)):
        short = fewer < words  # the shorter line's groups hold for both
        differ[:width, short] ^= differ[width : 2 * width, short]
        differ[width:, short] = 0
    return near[np.bitwise_count(differ).sum(0, dtype=np.int64) <= most]


def earlier_candidates(rows: np.ndarray, per_edit: int, every: bool) -> Iterator[np.ndarray]:
    """Key, line and earlier line of pairs that may be near, line by line, among ``rows`` of one very common key.

    Many lines are compared at once, with a part of the earlier ones at a time. A line stops after
    two pairs or a few more, unless ``every`` pair is wanted.
    """
    wanted = np.flatnonzero(rows[2, 1:]) + 1
    together = max(1, min(LINES, STEP // rows.shape[1])) if every else LINES
    for low in range(0, len(wanted), together):
        left, start, pairs = wanted[low : low + together], 0, []
        found = np.zeros(len(left), np.int64)
        while len(left):
            end = min(left[-1], start + (STEP // len(left) if every or start else FIRST_STEP))
            line, other = np.repeat(left, end - start), np.tile(np.arange(start, end), len(left))
            earlier = rows[1, other] < rows[1, line]
            line, other = line[earlier], other[earlier]
            near = may_be_near(rows[3:], other, line, per_edit)
            line, other = line[near], other[near]
            if not every:
                first = np.arange(len(line)) - np.searchsorted(line, line) < 2
                line, other = line[first], other[first]
            pairs.append(np.stack([rows[0, line], rows[1, line], rows[1, other]]))
            found += np.bincount(np.searchsorted(left, line), minlength=len(left))
            go_on = (left > end) & (every | (found < 2))
            left, found, start = left[go_on], found[go_on], end
        found_pairs = np.concatenate(pairs, axis=1)
        found_pairs = found_pairs[:, np.argsort(found_pairs[1], kind="stable")]
        if found_pairs.size:
            yield from np.split(found_pairs, np.flatnonzero(np.diff(found_pairs[1])) + 1, axis=1)


def candidates(entries: DataFrame, per_edit: int, every: bool) -> DataFrame:
    """Pairs ``line``, ``earlier`` with a common ``key`` that may be near by length and sketch.

    For each key and line the first such earlier line, and whether there are ``more``. With
    ``every``, all of them for the lines that are ``open``.
    """

    def small(rows: np.ndarray) -> Iterator[np.ndarray]:
        key, line, wanted = rows[:3]
        left = np.arange(len(key))
        for apart in range(1, len(key)):
            left = left[left + apart < len(key)]
            left = left[key[left] == key[left + apart]]
            if not len(left):
                break
            a = left[(line[left] < line[left + apart]) & (wanted[left + apart] != 0)]
            a = a[may_be_near(rows[3:], a, a + apart, per_edit)]
            yield np.stack([key[a], line[a + apart], line[a]])

    def distinct(found: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        again = np.zeros(found.shape[1] + 1, bool)
        again[1:-1] = (found[: 3 if every else 2, 1:] == found[: 3 if every else 2, :-1]).all(0)
        new = np.flatnonzero(~again[:-1])
        return pa.record_batch([*map(pa.array, found[:, new]), pa.array(again[new + 1])], ["key", "line", "earlier", "more"])

    def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])) if rows.size else np.zeros(0, np.int64)
        sizes = np.diff(np.append(cuts, rows.shape[1]))
        half = rows[-SKETCH : -SKETCH // 2] ^ rows[-SKETCH // 2 :]
        rows = np.concatenate([rows, half[: SKETCH // 4] ^ half[SKETCH // 4 :]])
        yield distinct(list(small(rows[:, np.repeat(sizes <= 64, sizes)])))
        found, held = [], 0
        for start, size in zip(cuts[sizes > 64], sizes[sizes > 64]):
            for some in earlier_candidates(rows[:, start : start + size], per_edit, every):
                if held > MOST_PAIRS and (some[:2, 0] != found[-1][:2, 0]).any():  # a line's pairs stay together
                    yield distinct(found)
                    found, held = [], 0
                found.append(some)
                held += some.shape[1]
        yield distinct(found)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros((SKETCH + 4, 0), np.int64)]
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            waiting.append(rows)
            if rows.size and rows[0, 0] != rows[0, -1]:  # the last key may go on
                rows = np.concatenate(waiting, axis=1)
                whole = np.searchsorted(rows[0], rows[0, -1])
                yield from pairs(rows[:, :whole])
                waiting = [rows[:, whole:]]
        yield from pairs(np.concatenate(waiting, axis=1))

    dealt = entries.repartition("key").sortWithinPartitions("key", "line")
    return dealt.mapInArrow(each, "key long, line long, earlier long, more boolean")


def common_words(blocks: DataFrame, size: int) -> np.ndarray:
    """How common the words of each cell are, from 0 to 127, counted on a part of the blocks of ``size`` bytes."""

    def count(block: TextBlock) -> Iterator[pa.RecordBatch]:
        counts = np.bincount((Lines(block).words & np.uint64(WORD_CELLS - 1)).astype(np.int64), minlength=WORD_CELLS)
        cells = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    some = F.pmod(F.xxhash64("block"), F.lit(1 + size // (COUNTED_BLOCKS * block_bytes(size)))) == 0
    counts = over_blocks(blocks.where(some), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(WORD_CELLS, np.uint8)
    common[counts["cell"].to_numpy()] = np.minimum(127, 4 * np.log2(counts["n"].to_numpy()))
    return common


def verified(pairs: DataFrame, blocks: DataFrame, per_edit: int) -> DataFrame:
    """The lines of ``pairs`` whose edit distance to the earlier line is small enough."""

    def words(block: TextBlock) -> Iterator[pa.RecordBatch]:
        wanted = np.array(block.marks[-1], np.int64)
        if len(wanted):
            lines = Lines(only_lines(block, wanted))
            own = [lines.words[a : a + n].tobytes() for a, n in zip(lines.first, lines.sizes)]
            yield pa.record_batch([pa.array(line_number(block.number, wanted)), pa.array(own, pa.binary())], ["line", "words"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(w, np.int64).tolist() for w in batch.column(c).to_pylist()] for c in (1, 2))
            close = [edit_distance(a, b) <= max(len(a), len(b)) // per_edit for a, b in zip(*sides)]
            yield pa.record_batch([batch.column(0).filter(pa.array(close, pa.bool_()))], ["line"])

    wanted = by_block(pairs.select("line").union(pairs.select("earlier")).distinct())
    held = over_blocks(blocks.join(wanted.withColumnRenamed("marks", "marks9"), "block"), words, "line long, words binary")
    other = held.select(F.col("line").alias("earlier"), F.col("words").alias("others"))
    return pairs.join(held, "line").join(other, "earlier").select("line", "words", "others").mapInArrow(near, "line long").distinct()


def in_groups(entries: DataFrame, folder: str) -> DataFrame:
    """``entries`` with the lines of a very common key dealt out to several keys, so that any two still meet under one."""
    chunks = F.ceil(F.col("n") / GROUP).cast("int")
    common = written(entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP).select("key", chunks.alias("chunks")), folder)
    own = F.pmod(F.xxhash64("line"), F.col("chunks")).cast("int")
    keys = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    dealt = F.explode(F.when(F.col("chunks").isNull(), F.array("key")).otherwise(keys))
    return entries.join(common, "key", "left").select(dealt.alias("key"), *(c for c in entries.columns if c != "key"))


def drop_near_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_edit: int = WORDS_PER_EDIT) -> DataFrame:
    """Removes each line that equals an earlier one or is a few word edits away from it.

    An edit inserts, deletes or replaces one word; the longer of two lines allows one edit for
    every ``words_per_edit`` (at least three) of its words. Lines are compared without regard to
    white space. Earlier means a smaller id, then a place further up; whether the earlier line is
    itself removed does not matter. Blank lines stay. One row per document: ``id``, ``n_lines``,
    ``n_removed`` and ``text``. Null texts count as empty.
    """
    if words_per_edit < 3:
        raise ValueError(f"words_per_edit must be at least 3, not {words_per_edit}")
    spark = docs.sparkSession
    folder = new_run_folder(spark, "lines")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(id_col, text_col).repartitionByRange(tasks, id_col).sortWithinPartitions(id_col)
    blocks = text_blocks(ordered, id_col, text_col, f"{folder}/blocks", text_bytes(docs, text_col), in_buckets=True)
    size = total_bytes(blocks)
    exact, rough = KeySearch.sized(size // 64), KeySearch.sized(size // 12, SPARE_BITS)
    common = common_words(blocks, size)

    def distinct(block: TextBlock) -> tuple[Lines, np.ndarray]:
        """The block's lines, and which of them have words and no equal line before them."""
        lines = Lines(block)
        number = np.arange(len(lines.sizes))
        again = exact.marked(0, lines.whole, block.marks[0]) | held_earlier(lines.whole, number)
        return lines, np.flatnonzero(~again & (lines.sizes > 0))

    def keys_of(block: TextBlock) -> tuple[Lines, np.ndarray, np.ndarray]:
        lines, fresh = distinct(block)
        return lines, *lines.keys(fresh, words_per_edit, common)

    def shared_keys(block: TextBlock) -> Iterator[pa.RecordBatch]:
        lines, line, keys = keys_of(block)
        shared = rough.marked(0, keys, block.marks[1], twice=True)
        line, keys = line[shared], keys[shared]
        order = np.lexsort((line, keys))  # a line of repeated words has some keys many times
        line, keys = line[order], keys[order]
        new = np.append(True, (np.diff(line) != 0) | (keys[1:] != keys[:-1]))[: len(line)]
        line, keys = line[new], keys[new]
        columns = [keys.view(np.int64), line_number(block.number, line), lines.sizes[line], *lines.sketches(line).view(np.int64)]
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], ["key", "line", "size", *SKETCHES])

    def clean(block: TextBlock) -> Iterator[pa.RecordBatch]:
        lines, fresh = distinct(block)
        keep = lines.sizes == 0
        keep[fresh] = True
        keep[np.array(block.marks[1], np.int64)] = False
        owner = np.searchsorted(block.starts, lines.starts, side="right") - 1
        counts, kept = (np.bincount(x, minlength=len(block.ids)) for x in (owner, owner[keep]))
        text, at = block.data.tobytes(), np.searchsorted(owner[keep], np.arange(len(block.ids) + 1)).tolist()
        left = [text[a:b] for a, b in zip(lines.starts[keep].tolist(), lines.ends[keep].tolist())]
        texts = pa.array([b"\n".join(left[a:b]).decode() for a, b in zip(at, at[1:])], pa.string())
        yield pa.record_batch([block.ids, pa.array(counts), pa.array(counts - kept), texts], ["id", "n_lines", "n_removed", "text"])

    equal = written(exact.marks(blocks, lambda block: [Lines(block).whole], earlier_line), f"{folder}/equal")
    marked = with_marks(blocks, equal, 0)
    shared = written(rough.marks(marked, lambda block: [keys_of(block)[2]]), f"{folder}/shared")
    shared = over_blocks(with_marks(marked, shared, 1), shared_keys, ENTRY)
    entries = in_groups(written(shared, f"{folder}/entries"), f"{folder}/common")
    first = written(candidates(entries.select("key", "line", F.lit(1).cast("long").alias("open"), "size", *SKETCHES), words_per_edit, False), f"{folder}/first")
    tried = first.select("line", "earlier").distinct()
    near = written(verified(tried, blocks, words_per_edit), f"{folder}/near")
    # Where the first candidates were too far away, another one may be near.
    unsettled = written(first.where("more").select("key", "line").join(near, "line", "left_anti"), f"{folder}/open")
    if not unsettled.isEmpty():
        again = entries.join(unsettled.select("key").distinct(), "key", "left_semi").join(unsettled.withColumn("open", F.lit(1)), ["key", "line"], "left")
        again = again.select("key", "line", F.coalesce("open", F.lit(0)).cast("long").alias("open"), "size", *SKETCHES)
        others = candidates(again, words_per_edit, True).select("line", "earlier").distinct().join(tried, ["line", "earlier"], "left_anti")
        near = near.union(written(verified(written(others, f"{folder}/others"), blocks, words_per_edit), f"{folder}/late"))
    number = F.lit(0).cast("long")
    schema = docs.select(F.col(id_col).alias("id"), number.alias("n_lines"), number.alias("n_removed"), F.lit("").alias("text")).schema
    return over_blocks(with_marks(marked, written(by_block(near), f"{folder}/removed"), 1), clean, schema)

"""Deduplication operators against brute force on small, odd inputs."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from trendlake.llm import blocks, exact, lines, passages, simhash, suffixes
from trendlake.llm.blocks import SLICE_KEYS, KeySearch, block_bytes
from trendlake.llm.components import connected_components
from trendlake.llm.golay import codeword_indexes
from trendlake.workspace import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    expected = {}
    for members in groups.values():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (best, len(members), i == best) for i in members}
    for runs in (1, 3, 40):
        got = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_groups(docs, runs=runs, fan_in=3).collect()}
        assert got == expected
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (best, _, _) in expected.items() if i == best}


def test_exact_groups_with_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "ab"), (7, "ab"), (9, "c"), (9, "c")], "doc_id long, text string")
    got = Counter(tuple(r)[:4] for r in exact.exact_groups(rows).collect())
    assert got == Counter({(None, 7, 3, False): 2, (7, 7, 3, True): 1, (9, 9, 2, True): 1, (9, 9, 2, False): 1})


@pytest.mark.parametrize("drop", [exact.drop_exact_copies, simhash.drop_near_copies])
def test_one_row_stays_with_null_and_repeated_ids(spark, drop):
    given = [(7, "one two three"), (7, "one two three"), (None, "one two three"), (None, "four five six"), (None, "four five six"), (9, "seven"), (9, "eight")]
    rows = spark.createDataFrame(given, "doc_id long, text string").repartition(3)
    expected = Counter([(7, "one two three"), (None, "four five six"), (9, "seven"), (9, "eight")])
    assert Counter(tuple(r) for r in drop(rows).collect()) == expected


def simhash_by_hand(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicate_groups(docs, texts):
    prints = [simhash_by_hand(t or "") for t in texts]
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 2]
    expected = smallest_linked(links, list(range(len(texts))))
    got = {r.id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in expected}
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == set(expected.values())


@pytest.mark.parametrize("pairwise", [200, 4])
def test_fingerprint_links_lose_no_connection(spark, monkeypatch, pairwise):
    """Clusters of nearby fingerprints, also when a bucket is searched by flipping bits."""
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = np.random.default_rng(3)
    prints = []
    for center in rng.integers(0, 2**64, 12, dtype=np.uint64):
        for _ in range(40):
            prints.append(int(center) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if (a ^ b).bit_count() <= 2 or ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    found = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "print long"), 2)
    roots = {r.node: r.root for r in connected_components(found, new_run_folder(spark, "test")).collect()}
    assert {s: roots.get(s, s) for s in signed} == smallest_linked(links, signed)


def test_golay_indexes_meet_within_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**23, 3000, dtype=np.uint32)
    for flipped in (1, 1 << 22, 3, (1 << 7) | (1 << 19)):
        both = codeword_indexes(words)[:, :, None] == codeword_indexes(words ^ np.uint32(flipped))[:, None, :]
        assert both.any((1, 2)).all()


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain, new_run_folder(spark, "test")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_repeated_strings(docs, texts):
    own = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in own[:-1] for i in range(len(b) - 199))
    for r in suffixes.drop_repeated_strings(docs).collect():
        data = own[r.id]
        if r.id == len(own) - 1:  # one letter three million times
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.body)) == (len(data), len(data), 1, b"")
            continue
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.body)) == (len(data), gone.sum(), spans, left)


def test_cover_holds_every_distance():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


def test_key_searches_grow_evenly():
    """Bytes sent for each of a block's keys, with some 64 for every run of keys that it sends."""
    for gigabytes in (1, 4, 5, 20, 60, 100, 300, 700, 1000):
        size = gigabytes << 30
        search, keys = KeySearch.paired(size // 4), block_bytes(size) // 8
        assert size // 4 >> search.slice_bits <= SLICE_KEYS and search.cell_bits == 64
        assert search.width + 64 * min(1, (1 << search.slice_bits) / keys) < 13


@pytest.mark.parametrize("bits", [8, 9, 12, 15])
@pytest.mark.parametrize("width", [1, 4, 7])
def test_marks_find_their_keys(spark, monkeypatch, bits, width):
    """Blocks of random keys, of which neighbouring blocks share some."""
    pool = np.random.default_rng(2).integers(0, 2**64, 3000, dtype=np.uint64)
    own = [pool[i * 500 : i * 500 + 600] for i in range(6)]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    rows = blocks.text_blocks(spark.range(6).coalesce(1).selectExpr("id", "string(id) AS text"), "id", "text", f"{new_run_folder(spark, 'test')}/blocks")
    search = KeySearch(bits, width)
    marks = {r.block: r.marks for r in search.marks(rows, lambda block: [own[block.number]]).collect()}
    cells = [search.cells(keys) for keys in own]
    for i, keys in enumerate(own):
        shared = np.isin(cells[i], np.concatenate([c for j, c in enumerate(cells) if j != i]))
        assert (search.marked(0, keys, [m.asDict() for m in marks[i]]) == shared).all() and shared.sum() >= 100


def test_equal_keys_need_equal_second_hashes(spark):
    rows = blocks.text_blocks(spark.range(2).repartition(2).selectExpr("id", "'a' AS text"), "id", "text", f"{new_run_folder(spark, 'test')}/blocks")
    keys = np.arange(10, dtype=np.uint64)
    second = lambda block: keys + np.uint64(100) * (keys > 4) * np.uint64(block.number > 0)
    search = KeySearch.paired(10)
    marks = search.marks(rows, lambda block: [(keys, second(block))]).collect()
    assert len(marks) == 2
    assert all((search.marked(0, keys, [m.asDict() for m in r.marks]) == (keys <= 4)).all() for r in marks)


def test_repeated_passages(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for r in passages.drop_repeated_passages(docs).collect():
        own = words[r.id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 34):
            if seen[tuple(own[i : i + 35])] > 1:
                gone[i : i + 35] = True
        assert (r.n_words, r.n_removed, r.text) == (len(own), gone.sum(), " ".join(w for w, g in zip(own, gone) if not g))


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("group", [lines.GROUP, 3])
def test_near_lines(spark, monkeypatch, group):
    """Also when the lines that share a key are compared in several groups."""
    monkeypatch.setattr(lines, "GROUP", group)
    base = [f"w{i} and some more words for line {i} here" for i in range(12)]
    given = [
        None, "", "\n\n", base[0] + "\n" + base[1], base[1].replace("more", "fewer"), base[2] + " now\n\n" + base[2], "short line here",
        "short line there\nshort line here", "a b c d e", "a b c d", "b c d e", "a b c d", "  a b c   d e\nx a b c d e", "\n".join(base), base[3] + "\r",
    ]
    rows = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").repartition(4)
    earlier: list[list[str]] = []
    expected = {}
    for i, text in enumerate(given):
        kept = []
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            near = any(w == words or distance(w, words) <= max(len(w), len(words)) // 5 for w in earlier)
            if not words or not near:
                kept.append(line)
            if words:
                earlier.append(words)
        expected[i] = (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept), "\n".join(kept)
    assert {r.id: (r.n_lines, r.n_removed, r.text) for r in lines.drop_near_lines(rows).collect()} == expected


def edited(rng: np.random.Generator, line: list[str], edits: int, kinds: list[int]) -> list[str]:
    line = list(line)
    for n in range(edits):
        at, kind = int(rng.integers(0, len(line))), int(rng.choice(kinds))
        line[at : at + (kind != 0)] = [f"new{n}"] if kind != 2 else []
        line = line or ["left"]
    return line


def test_near_lines_allow_more_edits_in_longer_lines(spark):
    """Lines of 4 to 300 words with edits around the bound, at any place.

    All near lines are found, and no line goes that is not near an earlier one.
    """
    rng = np.random.default_rng(11)
    given: list[list[str]] = []
    for size in [4, 5, 8, 9, 10, 12, 14, 15, 17, 19, 20, 31, 32, 40, 63, 64, 100, 130, 300]:
        base = [f"w{x}" for x in rng.zipf(1.3, size) % 5000]
        given.append(base)
        for edits in {1, size // 5 - 1, size // 5, size // 5 + 1, size // 4} - {-1, 0}:
            given += [edited(rng, base, edits, kinds) for kinds in ([0], [1], [2], [0, 1, 2])]
    order = rng.permutation(len(given)).tolist()
    given = [given[i] for i in order]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(given)], "doc_id long, text string").repartition(4)
    near = {i: [o for o in given[:i] if distance(o, w) <= max(len(o), len(w)) // 5] for i, w in enumerate(given)}
    found = {r.id for r in lines.drop_near_lines(rows).collect() if r.n_removed}
    assert found == {i for i, others in near.items() if others}


def test_most_long_near_lines_are_found(spark):
    """Copies with as many edits as the bound allows; with half as many, hardly any is missed."""
    rng = np.random.default_rng(12)
    sizes = np.repeat([20, 24, 29, 35, 45, 60, 79, 85, 120, 250], 60)
    bases = [[f"w{x}" for x in rng.zipf(1.3, size) % 5000 + 10_000 * (i % 7)] for i, size in enumerate(sizes)]
    for share, least in ((5, 0.97), (10, 0.99)):
        copies = [edited(rng, base, len(base) // share, [0, 1, 2]) for base in bases]
        rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(bases + copies)], "doc_id long, text string")
        found = np.array([r.n_removed for r in lines.drop_near_lines(rows).orderBy("id").collect()])[len(bases) :]
        by_size = found.reshape(-1, 60).mean(axis=1)
        assert found.mean() >= least and by_size.min() >= 0.9, by_size


@pytest.mark.parametrize("per_edit", [3, 5, 8])
def test_long_near_lines_with_edits_all_over_are_found(spark, per_edit):
    """As many edits as the bound allows, spread so evenly that hardly any words in a row stay."""
    rng = np.random.default_rng(13)
    bases = [[f"w{x}" for x in rng.zipf(1.3, size) % 5000] for size in range(4 * per_edit, 40 * per_edit)]
    copies = []
    for i, base in enumerate(bases):
        line, kind = list(base), i % 3
        for at in reversed(range(i // 3 % per_edit, len(base) // per_edit * per_edit, per_edit)):
            line[at : at + (kind != 0)] = [f"new{at}"] if kind != 2 else []
        copies.append(line)
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(bases + copies)], "doc_id long, text string")
    left = {r.id for r in lines.drop_near_lines(rows, words_per_edit=per_edit).collect() if not r.n_removed}
    assert {i for i in left if i >= len(bases)} == set()


@pytest.mark.parametrize(
    "operator",
    [exact.exact_groups, exact.drop_exact_copies, simhash.near_duplicate_groups, simhash.drop_near_copies,
     suffixes.drop_repeated_strings, passages.drop_repeated_passages, lines.drop_near_lines],
)
def test_empty_table(no_docs, operator):
    assert operator(no_docs).collect() == []


def test_joins_leave_blocks_in_buckets_in_place(spark):
    """Only the marks are moved, however large they are."""
    docs = spark.range(20).repartition(3).selectExpr("id", "'some text' AS text")
    stored = blocks.text_blocks(docs, "id", "text", f"{new_run_folder(spark, 'test')}/blocks", in_buckets=True)
    marks = stored.select("block", "sizes").withColumnRenamed("sizes", "marks").repartition(5).hint("merge")
    joined = blocks.with_marks(stored, marks, 0)
    assert joined.count() == 3
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_many_lines_with_a_common_key_take_little_memory():
    """Copies of one line but for its number, so any two may be near."""
    rows = np.ones((lines.SKETCH + 6, 4000), np.int64)
    rows[1], rows[3] = np.arange(4000), 10
    tracemalloc.start()
    try:
        found = list(lines.earlier_candidates(rows, lines.WORDS_PER_EDIT, every=False))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {pair[1, 0] for pair in found} == set(range(1, 4000))
    assert peak < 10_000_000


@pytest.mark.parametrize("every", [False, True])
def test_lines_with_a_common_key_are_compared_together(monkeypatch, every):
    """Numpy works on many pairs at a time, and finds what a comparison pair by pair finds."""
    n, rng, calls = 700, np.random.default_rng(5), []
    rows = np.zeros((lines.SKETCH + 6, n), np.int64)
    rows[1], rows[2], rows[3] = np.arange(n) * 3, rng.integers(0, 4, n) > 0, rng.integers(10, 60, n)
    compare = lines.may_be_near
    pairs = [(a, b) for b in range(1, n) if rows[2, b] for a in range(b)]
    near = compare(rows[3:], *np.array(pairs).T, lines.WORDS_PER_EDIT)
    expected = {}
    for a, b in np.array(pairs)[near].tolist():
        expected.setdefault(3 * b, []).append(3 * a)
    monkeypatch.setattr(lines, "may_be_near", lambda *args: calls.append(1) or compare(*args))
    found = {int(pair[1, 0]): pair[2].tolist() for pair in lines.earlier_candidates(rows, lines.WORDS_PER_EDIT, every)}
    assert found.keys() == expected.keys() and len(calls) < n / 10
    assert all(found[line] == earlier if every else found[line][:2] == earlier[:2] for line, earlier in expected.items())


def test_single_lines_of_a_block_have_the_same_words():
    text = "one two\n\n  three\tfour five \nsix\nseven eight".encode()
    block = blocks.TextBlock(0, pa.array([1]), np.array([len(text)]), np.frombuffer(text, np.uint8), [])
    whole, some = lines.Lines(block), lines.Lines(lines.only_lines(block, np.array([4, 0, 2])))
    assert some.whole.tolist() == whole.whole[[4, 0, 2]].tolist() and some.sizes.tolist() == [2, 2, 3]

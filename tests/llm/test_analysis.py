"""Periodic runs, clusters of vectors and fingerprints against brute force on small, odd inputs."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import centroids, fingerprints, repeats


def runs_by_hand(words: list, shortest: int, periods: int) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            smaller = any(all(words[x] == words[x + q] for x in range(i, i + length - q)) for q in range(1, p))
            if j > i and length >= max(shortest, periods * p) and not smaller:
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(500):
        words: list[int] = []
        while len(words) < rng.randint(1, 60):
            words += [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 6))] * rng.randint(1, 5)
        shortest, periods = rng.choice([1, 4, 9]), rng.choice([2, 3])
        got = repeats.periodic_runs(np.array(words), np.arange(len(words)), shortest, periods)
        assert got == runs_by_hand(words, shortest, periods)


def test_positions_split_into_parts():
    rng = random.Random(3)
    order = rng.sample(range(9000), 5000)
    held, known = repeats.Positions(order[0]), {order[0]}
    for i, position in enumerate(order[1:]):
        before, after = held.insert(position)
        if i % 100 == 0:
            assert before == max((x for x in known if x < position), default=None)
            assert after == min((x for x in known if x > position), default=None)
        known.add(position)
    assert list(held) == sorted(known)


def test_collapse_repeats(spark):
    refrain = [f"w{i}" for i in range(9)]
    texts = [None, "", " \n", "a " * 23, "a " * 24, " ".join(["start", *refrain * 3, "w0", "end"]), "é ü\n" * 50 + "end", "x" * 100_000]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(4, texts[4], 5), (None, "b " * 30, 5)]
    got = sorted(repeats.collapse_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect(), key=lambda r: (r.id is None, r.id))
    found = [(r.id, [tuple(x) for x in r.runs], r.text) for r in got]
    assert found == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], " ".join("a" * 23)), (4, [(0, 24, 1)], "a"), (4, [(0, 24, 1)], "a"),
        (5, [(1, 28, 9)], " ".join(["start", *refrain, "end"])), (6, [(0, 100, 2)], "é ü end"), (7, [], "x" * 100_000), (None, [(0, 30, 1)], "b"),
    ]


def test_strongest_run_compares_exactly(spark):
    runs = [(0, 10**9 + 1, 10**8), (9, 10**9, 10**8), (3, 10**9 + 1, 10**8), (0, 2 * 10**9 + 2, 2 * 10**8)]
    frame = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: long, length: long, period: long>>")
    top = [r.top for r in frame.select(repeats.strongest_run(F.col("runs")).alias("top")).collect()]
    assert tuple(top[0]) == runs[0] and top[1] is None


def clusters_by_hand(rows, dims: int, k: int, rounds: int):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    if not kept:
        return []
    vectors = np.array([v for _, v in kept])
    digest = lambda n: (kept[n][0] is None, hashlib.sha256(f"2:{kept[n][0]}".encode()).hexdigest())
    middle = vectors[sorted(range(len(kept)), key=digest)[:k]].copy()
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - middle) ** 2).sum(2)
        own = distance.argmin(1)
        for c in range(len(middle)):
            if turn < rounds and (own == c).any():
                middle[c] = vectors[own == c].sum(0) // (own == c).sum()
    least = distance.min(1)
    return [(i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), middle[c].tolist()) for (i, _), c, d in zip(kept, own, least)]


@pytest.mark.parametrize("k", [1, 7])
def test_clusters(spark, k):
    rng = np.random.default_rng(4)
    close = rng.integers(-2, 3, (700, 5)) / 4 + rng.normal(0, 0.05, (700, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(close)] + [(900 + i, [0.5] * 5) for i in range(300)]
    rows += [(None, [0.1] * 5), (1, None), (2, []), (3, [1.0] * 4), (4, [None] * 5), (5, [float("nan")] * 5), (6, [float("inf")] * 5), (7, [3000.0] * 5), (8, close[8].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("other")).repartition(3)
    got = [tuple(r) for r in centroids.cluster_vectors(frame, dims=5, clusters=k, rounds=4).collect()]
    order = lambda row: (row[0] is None, row[:3])
    assert sorted(got, key=order) == sorted(clusters_by_hand(rows, 5, k, 4), key=order)


def test_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []


def test_only_expired_gaps_are_compared_again():
    rng = np.random.default_rng(6)
    middle = rng.integers(-200, 200, (8, 16))
    vectors = middle[rng.integers(0, 8, 3000)] + rng.integers(-20, 20, (3000, 16))
    heaps, sums = centroids.first_heaps(vectors, middle)
    after = middle + rng.integers(-3, 4, middle.shape)
    drift = centroids.moves(middle, after)
    scanned = centroids.reassign(vectors, heaps, sums, after, drift)
    own = centroids.squared_distances(vectors, after).argmin(1)
    assert scanned < 300
    assert [sorted(e & (centroids.BLOCK - 1) for e in heap) for heap in heaps] == [np.flatnonzero(own == c).tolist() for c in range(8)]
    assert sums[:, -1].tolist() == np.bincount(own, minlength=8).tolist()
    assert (sums[:, :-1] == np.array([vectors[own == c].sum(0) for c in range(8)])).all()


def test_large_components_stay_exact():
    vectors = np.array([[centroids.LARGEST] * 64, [-centroids.LARGEST] * 64])
    assert centroids.squared_distances(vectors, vectors).tolist() == [[0, 64 << 56], [64 << 56, 0]]


def prints_of(spark, texts: list[str | None]) -> list[list[int]]:
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r.fingerprint for r in fingerprints.fingerprint_documents(frame).orderBy("n").collect()]


def alike(a: list[int], b: list[int]) -> float:
    return sum(x == y for x, y in zip(a, b)) / 64


def test_fingerprints_follow_the_edit_distance(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    changed = lambda share: " ".join("new" if rng.random() < share else w for w in words)
    turned = words[1000:] + words[:1000]
    same, spaced, few, many, moved, other = prints_of(
        spark, [" ".join(words), "\n ".join(words), changed(0.02), changed(0.2), " ".join(turned), " ".join(w[::-1] for w in words)]
    )
    assert same == spaced and len(same) == 64
    assert 1 > alike(same, few) > alike(same, many) > alike(same, other) == 0
    assert 0.2 < alike(same, moved) < 0.8  # the same k-mers, half of the pairs in another order


def test_fingerprints_count_repeats(spark):
    once, often, more = prints_of(spark, ["one two three", "one two three " * 40, "one two three " * 80])
    assert alike(once, often) < 0.3 and 0.1 < alike(often, more) < 0.6


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "a", "a", "b", "a b", "x" * 300_000, "word " * 100_000, "é ü"]
    null, empty, blank, a, again, b, pair, long, repeated, accents = prints_of(spark, texts)
    assert null == empty == blank == [] and a == again != b
    assert all(len(x) == 64 for x in (a, pair, long, repeated, accents))
    frame = spark.createDataFrame([([], [], a, b)], "e array<int>, f array<int>, a array<int>, b array<int>")
    pairs = [("e", "f"), ("e", "a"), ("a", "a"), ("a", "b")]
    assert list(frame.select(*(fingerprints.likeness(F.col(x), F.col(y)).alias(x + y) for x, y in pairs)).first()) == [1.0, 0.0, 1.0, 0.0]

"""Exact k-means over integer vectors, with a heap of distance gaps for each cluster.

A vector's gap is the distance to its second nearest centroid less that to its own. When
centroids move, a gap shrinks at most by the way of its own centroid and the longest way of any
other, and this sum, the drift, is the same for all vectors of a cluster. So a cluster keeps its
gaps in a heap, each raised by the drift so far, and a round pops only those that the drift has
used up. The vectors popped are compared with all centroids again; the rest can't have changed
cluster. Gaps are rounded down and drifts up, so rounding only causes needless comparisons.

Vectors lie in blocks. The blocks are stored once and the heaps once a round, both bucketed by
block number, so that a round joins them in place instead of moving vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Vectors a block; a heap entry holds a vector's place in its lowest bits.
PLACE_BITS = 14
BLOCK = 1 << PLACE_BITS
#: Blocks that a bucket holds on average, and the most buckets that Spark allows.
BUCKET_BLOCKS, MOST_BUCKETS = 16, 100_000
#: Gaps and drifts are counted in this fraction of the unit.
FINE = 1 << 10
#: Larger components count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Up to this size, sums of squares are exact in floating point.
FLOATS = 1 << 20


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (row) to every centroid."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if peak <= FLOATS and vectors.shape[1] <= 1 << 10 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def moves(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each cluster, by how much its gaps may have shrunk: its own way and the longest other one, rounded up."""
    way = np.sqrt(((after - before).astype(np.float64) ** 2).sum(1))
    others = np.array([np.delete(way, i).max(initial=0) for i in range(len(way))])
    return np.ceil((way + others) * FINE).astype(np.int64) + 1


def entries(places: np.ndarray, distances: np.ndarray, nearest: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Heap entries: the gap raised by the cluster's drift so far, then the vector's place."""
    own = distances[np.arange(len(places)), nearest]
    if distances.shape[1] > 1:
        others = distances.copy()
        others[np.arange(len(places)), nearest] = np.iinfo(np.int64).max
        gap = np.sqrt(others.min(1)) - np.sqrt(own)
    else:
        gap = np.full(len(places), float(LARGEST))
    return (np.floor(gap * FINE).astype(np.int64) - 1 + drift[nearest]) << PLACE_BITS | places


def reassign(vectors: np.ndarray, heaps: list[list[int]], sums: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> int:
    """Moves vectors whose gap has expired to their nearest centroid, and their share of ``sums`` with them; how many expired?

    ``sums`` holds each cluster's component sums and, in the last column, its size.
    """
    expired: list[int] = []
    owner: list[int] = []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0] >> PLACE_BITS <= drift[cluster]:
            expired.append(heapq.heappop(heap) & (BLOCK - 1))
            owner.append(cluster)
    if expired:
        places, before = np.array(expired), np.array(owner)
        distances = squared_distances(vectors[places], centroids)
        nearest = distances.argmin(1)
        for cluster, entry in zip(nearest.tolist(), entries(places, distances, nearest, drift).tolist()):
            heapq.heappush(heaps[cluster], entry)
        moved = np.flatnonzero(nearest != before)
        counted = np.column_stack([vectors[places[moved]], np.ones(len(moved), np.int64)])
        np.subtract.at(sums, before[moved], counted)
        np.add.at(sums, nearest[moved], counted)
    return len(expired)


def first_heaps(vectors: np.ndarray, centroids: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Heaps and sums after comparing every vector with every centroid; a sorted list is a heap."""
    distances = squared_distances(vectors, centroids)
    nearest, k = distances.argmin(1), len(centroids)
    entry = entries(np.arange(len(vectors)), distances, nearest, np.zeros(k, np.int64))
    order = np.lexsort((entry, nearest))
    cuts = np.searchsorted(nearest[order], np.arange(k + 1))
    sums = np.zeros((k, vectors.shape[1] + 1), np.int64)
    np.add.at(sums, nearest, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
    return [entry[order[a:b]].tolist() for a, b in zip(cuts, cuts[1:])], sums


def pack_blocks(scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers ``id``, ``vector`` rows into numbered blocks of scaled integer components."""
    number, ids, parts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def block() -> pa.RecordBatch:
        body = zstandard.ZstdCompressor(1).compress(np.concatenate(parts).tobytes())
        held = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.concat_arrays(ids))
        return pa.record_batch([pa.array([number]), held, pa.array([body], pa.binary())], ["block", "ids", "body"])

    for batch in batches:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int32).reshape(len(batch), -1)
        low = 0
        while low < len(batch):
            high = min(len(batch), low + BLOCK - size)
            ids.append(batch.column(0).slice(low, high - low))
            parts.append(whole[low:high])
            size, low = size + high - low, high
            if size == BLOCK:
                yield block()
                number, ids, parts, size = number + 1, [], [], 0
    if size:
        yield block()


def _vectors(body: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(body), np.int32).reshape(-1, dims).astype(np.int64)


def _round(centroids: np.ndarray, drift: np.ndarray, finish: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brings each block's heaps up to date; with ``finish``, gives each vector's cluster and distance instead."""
    k, dims = centroids.shape
    for batch in batches:
        for row in range(len(batch)):
            vectors = _vectors(batch.column("body")[row].as_py(), dims)
            if "heaps" in batch.schema.names:
                cuts = np.cumsum([0, *batch.column("sizes")[row].as_py()])
                packed = np.frombuffer(batch.column("heaps")[row].as_py(), np.int64)
                heaps = [packed[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
                sums = np.array(batch.column("sums")[row].as_py(), np.int64).reshape(k, dims + 1)
                scanned = reassign(vectors, heaps, sums, centroids, drift)
            else:
                (heaps, sums), scanned = first_heaps(vectors, centroids), len(vectors)
            if finish:
                cluster = np.zeros(len(vectors), np.int32)
                for c, heap in enumerate(heaps):
                    cluster[np.array(heap, np.int64) & (BLOCK - 1)] = c
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.record_batch([batch.column("ids")[row].values, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])
            else:
                packed = np.concatenate([np.array(h, np.int64) for h in heaps]).tobytes()
                columns = [[batch.column("block")[row].as_py()], [packed], [[len(h) for h in heaps]], [sums.ravel().tolist()], [scanned]]
                types = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["block", "heaps", "sizes", "sums", "scanned"])


HEAPS = "block long, heaps binary, sizes array<int>, sums array<long>, scanned long"


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: str = "2",
) -> DataFrame:
    """Groups vectors around ``clusters`` centroids by ``rounds`` of exact k-means.

    A component counts as ``floor(scale * x)``, at most 2**27 either way. The first centroids are
    the vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``; fewer vectors give fewer
    clusters, and a row without an id comes last. Ties go to the smaller cluster number. A round
    assigns all vectors, then moves every centroid to the floor of its vectors' mean; an empty
    cluster's centroid stays. After the last round vectors are assigned once more.

    Vectors of another length, or with a null or non-finite component, are left out. Repeated rows
    each count. One row per vector: ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid``.
    """
    spark = vectors.sparkSession
    folder, name = new_run_folder(spark, "centroids"), f"centroids_{uuid4().hex}"
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size(vector_col) == dims) & finite)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select(F.col("vector").cast("array<double>")).collect()
    start = np.array([r.vector for r in chosen], np.float64).reshape(-1, dims)
    centroids = np.clip(np.floor(start * scale), -LARGEST, LARGEST).astype(np.int64)

    schema = kept.select(F.lit(0).cast("long").alias("block"), F.array("id").alias("ids"), F.lit(b"").alias("body")).schema
    packed = written(kept.mapInArrow(partial(pack_blocks, scale), schema), f"{folder}/packed")
    buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, packed.count() // BUCKET_BLOCKS))
    tables: list[str] = []

    def bucketed(df: DataFrame, part: str) -> DataFrame:
        tables.append(f"{name}_{part}")
        df.write.bucketBy(buckets, "block").option("path", f"{folder}/{part}").saveAsTable(tables[-1])
        return spark.table(tables[-1])

    try:
        blocks = state = bucketed(packed.repartition(buckets, "block"), "blocks")
        drift = np.zeros(len(centroids), np.int64)
        for turn in range(rounds):
            state = bucketed(state.mapInArrow(partial(_round, centroids, drift, False), HEAPS), f"heaps{turn}")
            after = moved_centroids(centroids, state)
            drift, centroids = drift + moves(centroids, after), after
            state = blocks.join(state.hint("shuffle_hash"), "block")
        last = kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
        assigned = written(state.mapInArrow(partial(_round, centroids, drift, True), last), f"{folder}/assigned")
    finally:
        for table in tables:  # the files stay in the run's folder
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return assigned.join(F.broadcast(summary(assigned, centroids)), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def moved_centroids(centroids: np.ndarray, state: DataFrame) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean, from the sums that blocks keep; one number a component comes to the driver."""
    sums = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).collect()
    width, after = centroids.shape[1] + 1, centroids.copy()
    totals = np.zeros(len(centroids) * width, object)
    for row in sums:
        totals[row.pos] = int(row.total)
    for cluster, (*total, count) in enumerate(totals.reshape(-1, width)):
        if count:
            after[cluster] = [t // count for t in total]
    return after


def summary(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per cluster with vectors: its inertia, that of all clusters, and its centroid."""
    rows = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r.inertia for r in rows)
    found = [(r.cluster, r.inertia, total, centroids[r.cluster].tolist()) for r in rows]
    return assigned.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")

"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most two
bits, one segment is the same in both, and the next one differs in at most two bits, so its
Golay-code indexes meet. Each fingerprint therefore gets keys of one exact segment and one
index of the next, and only fingerprints with a common key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.components import connected_components, local_stars
from trendlake.llm.golay import codeword_indexes
from trendlake.llm.staging import with_row_key, written
from trendlake.workspace import new_run_folder

SEED = 42
#: First bit and width of each segment; a width of at most 23 fits the code.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Golay-code keys find every pair up to this distance.
MAX_BITS = 2
#: Fingerprints of one key compared pair by pair; a larger bucket is searched by flipping bits.
PAIRWISE = 200


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of lower-cased ASCII letters and words split at white space; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:], ends[i : i + 65536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint's bits as a signed long) per row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(each, texts.select("id", F.lit(0).cast("long").alias("print")).schema)


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """Eighteen keys per fingerprint (unsigned), some of them repeated."""
    cut = [(prints >> np.uint64(first)) & np.uint64((1 << width) - 1) for first, width in SEGMENTS]
    keys = [
        (np.uint64(i) << np.uint64(40)) | (cut[i][:, None] << np.uint64(12)) | codeword_indexes(cut[(i + 1) % 3]).astype(np.uint64)
        for i in range(3)
    ]
    return np.concatenate(keys, axis=1)


def near_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``max_bits`` of each other among sorted distinct fingerprints.

    Looks every fingerprint up with each choice of bits flipped, so time grows with the
    number of fingerprints, not with its square.
    """
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if varying >> b & 1]
    found = []
    for n in range(1, max_bits + 1):
        for flipped in combinations(bits, n):
            other = prints ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            hit = (prints[at] == other) & (prints < other)
            if hit.any():
                found.append((prints[hit], other[hit]))
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key and fingerprint, as stars of the rows' own components."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(cuts, len(keys)))
    left, right = [prints[:0]], [prints[:0]]
    small = np.repeat(sizes <= PAIRWISE, sizes)
    k, p = keys[small], prints[small]
    for apart in range(1, min(PAIRWISE, len(p))):
        same = np.flatnonzero(k[apart:] == k[:-apart])
        if not len(same):
            break
        same = same[np.bitwise_count(p[same] ^ p[same + apart]) <= max_bits]
        left.append(p[same])
        right.append(p[same + apart])
    for start, size in zip(cuts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        a, b = near_pairs(prints[start : start + size], max_bits)
        left.append(a)
        right.append(b)
    return local_stars(np.concatenate(left), np.concatenate(right))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` within ``max_bits`` bits.

    A bucket's fingerprints are held as 8-byte numbers in one task; equal texts and equal
    fingerprints were already reduced to one row, so only different fingerprints count.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"Golay-code keys reach {MAX_BITS} bits, not {max_bits}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(golay_keys(own.view(np.uint64)), axis=1).view(np.int64)
            fresh = np.concatenate([np.ones((len(own), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
            yield pa.record_batch([pa.array(keys[fresh]), pa.array(np.repeat(own, fresh.sum(1)))], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(keys, found, max_bits) if len(keys) else (found, found)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            found = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            waiting.append((keys, found))
            if not len(keys) or keys[0] == keys[-1]:  # the bucket may go on
                continue
            keys, found = (np.concatenate(x) for x in zip((kept_keys, kept), *waiting))
            whole = np.searchsorted(keys, keys[-1])
            yield links(keys[:whole], found[:whole])
            kept_keys, kept, waiting = keys[whole:], found[whole:], []
        keys, found = (np.concatenate(x) for x in zip((kept_keys, kept), *waiting))
        yield links(keys, found)

    # Sorting by the unsigned value: flipping the sign bit turns it into the signed order.
    unsigned = F.col("print").bitwiseXOR(F.lit(-(2**63)))
    buckets = prints.mapInArrow(keyed, "key long, print long").repartition("key").sortWithinPartitions("key", unsigned)
    return buckets.mapInArrow(linked, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Texts shorter than a shingle
    are one shingle; null, empty and blank texts have fingerprint 0, linked like any other.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    prints = written(fingerprints(docs, id_col, text_col, shingle), f"{folder}/prints")
    groups = prints.groupBy("print").agg(F.min("id").alias("first"))
    links = written(fingerprint_links(groups.select("print"), max_bits), f"{folder}/links")
    roots = connected_components(links, folder).withColumnRenamed("node", "print")
    groups = groups.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(groups.join(smallest, "root").select("print", "component_id"), f"{folder}/groups")
    return prints.join(named, "print").select(
        "id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged.

    The row with the smallest id stays; one without an id only if no other row of the group has one.
    """
    keyed, key = with_row_key(docs)
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    groups = near_duplicate_groups(keyed.select(rank.alias("rank"), F.col(text_col).alias("text")), "rank", "text", **options)
    kept = groups.where(F.col("id.row") == F.col("component_id.row")).select(F.col("id.row").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)

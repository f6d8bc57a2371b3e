"""Connected components of a graph held as rows, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.staging import written


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links ``a``-``b``, with each node linked to its smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        x, y = label[left], label[right]
        if (x == y).all():
            break
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node``, ``root`` for every node that is linked to a smaller one, from links ``a``, ``b``.

    Each round links all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. The rounds' tables are written under ``folder``.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = written(stars.where("node != root").distinct(), f"{folder}/links-0")
    state, step = None, 0
    while state != (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()):
        state, step = now, step + 1
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root")
        )
        stars = written(smaller.distinct(), f"{folder}/links-{step}")
    return stars

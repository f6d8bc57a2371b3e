"""The corpus jobs: each reads its tables from a folder and returns its operator's full result.

Tables are ``<folder>/<name>.parquet``; production parameters are the operators' defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import centroids, decontaminate, exact, lines, packing, passages, quality, repeats, simhash, suffixes
from trendlake.sources.tables import read_table


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids in training sequences of at most 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, white space aside."""
    return exact.exact_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in runs of ten or more."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated quality score for every document, learned from the labelled ones."""
    scored = quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumnRenamed("id", "doc_id")


def near_copies_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that an earlier line equals or nearly equals."""
    return lines.drop_near_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without strings of 200 bytes that occur more than once."""
    left = suffixes.drop_repeated_strings(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("body", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without passages of 35 words that occur more than once."""
    left = passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, and how tight the clusters are."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, where it repeats itself, its strongest run, and digests of all runs and of the text without them."""
    found = repeats.collapse_repeats(docs).withColumn("top", repeats.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("text")).alias("collapsed_sha256"),
    )

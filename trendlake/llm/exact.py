"""Exact deduplication by merging sorted digest runs in a tree.

Every document is reduced to a digest of its text without white space. The digests are
dealt over runs; each round merges ``fan_in`` neighbouring runs into one and keeps, per
digest, the best document seen and the number of copies. A text copied into a third of the
corpus therefore reaches the last round as one row per run, not as all its rows. The
outcome travels back through the first runs, which again spreads the copies of one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.staging import with_row_key, written
from trendlake.workspace import new_run_folder

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Texts are taken as equal when SHA-256, size and a second, independent hash all agree.
IDENTITY = ["digest", "size", "check"]


def text_digests(docs: DataFrame, id_col: str, text_col: str, row: Column) -> DataFrame:
    """``id``, ``row``, ``chars`` (code points of the original text) and the identity of its text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col).alias("id"), row.alias("row"), text.alias("text"))
        .select("id", "row", F.length("text").alias("chars"), F.regexp_replace("text", WHITE_SPACE, "").alias("bare"))
        .select(
            "id",
            "row",
            "chars",
            F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("digest"),
            F.octet_length("bare").alias("size"),
            F.xxhash64("bare").alias("check"),
        )
    )


def merge_runs(runs: DataFrame, count: int, fan_in: int) -> DataFrame:
    """One row per identity from ``count`` runs, ``fan_in`` runs merged into one per round."""
    while count > 1:
        count = -(-count // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*IDENTITY, "run")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return runs.drop("run")


def grouped_rows(docs: DataFrame, id_col: str, text_col: str, row: Column, runs: int | None = None, fan_in: int = 16) -> DataFrame:
    """The columns of ``exact_groups``, and ``row``, which must differ between any two rows."""
    spark = docs.sparkSession
    runs = runs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = written(text_digests(docs, id_col, text_col, row), new_run_folder(spark, "digests"))
    dealt = digests.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int"))
    rank = F.struct(F.col("id").isNull().alias("unnamed"), (-F.col("chars")).alias("less"), "id", "row")
    first = dealt.groupBy(*IDENTITY, "run").agg(F.min(rank).alias("best"), F.count("*").alias("copies"))
    merged = merge_runs(first, runs, fan_in)
    outcome = first.select(*IDENTITY, "run").join(merged, IDENTITY)
    return dealt.join(outcome, [*IDENTITY, "run"]).select(
        "id",
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int | None = None, fan_in: int = 16
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical without white space; a null text counts as
    empty, and all empty texts form one group. The text with the most code points stays,
    then the one with the smallest id. Exactly one row of a group stays, also if ids are
    null or repeated; a row with a null id stays only if no other row of its group has an id.
    Columns: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    return grouped_rows(docs, id_col, text_col, F.monotonically_increasing_id(), runs, fan_in).drop("row")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    keyed, key = with_row_key(docs)
    kept = grouped_rows(keyed, id_col, text_col, F.col(key)).where("kept").select(F.col("row").alias(key))
    return keyed.join(kept, key, "left_semi").drop(key)

"""Web archives and their fixity: WARC records, and Merkle trees that compare replicas.

Every record is hashed where it lies. Hashes of records in the same range of an archive file
make a node, sixteen neighbouring ranges make the node above, and so on up to one root per
replica. Two replicas are compared from the root down, and only below nodes that differ.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlake.llm.staging import written
from trendlake.workspace import new_run_folder

#: Bytes of an archive file on average.
FILE_BYTES = 64 << 20
#: Bytes of a range at the lowest level; it holds a few hundred records at most.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def record_id(*parts: Column) -> Column:
    """A UUID made from a hash of ``parts``."""
    digest = F.left(F.sha2(F.to_json(F.struct(*parts)).cast("binary"), 256), F.lit(32))
    return F.regexp_replace(digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5")


def warc_record(url: Column, body: Column, uuid: Column, captured: Column) -> Column:
    """A WARC resource record up to its second-last line end (the last one separates records).

    Line breaks in ``url`` are percent-encoded, as they would end its header.
    """
    target = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Date: "), captured,
        F.lit("\r\nWARC-Target-URI: "), target, F.lit("\r\nContent-Type: text/html\r\nWARC-Payload-Digest: sha256:"), F.sha2(body.cast("binary"), 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header, body, F.lit("\r\n"))


def archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", captured: datetime | None = None) -> DataFrame:
    """``pages`` as records with their place in archive files: ``id``, ``file``, ``offset``, ``record``.

    Pages are dealt over files by a hash of their id and address, and lie in the order of
    their ids. Null addresses and bodies are empty. Equal pages have record ids of their own.
    ``captured`` is the time of all records, by default now. The result is written once.
    """
    folder = new_run_folder(pages.sparkSession, "archive")
    url, html = (F.coalesce(F.col(c), F.lit("")) for c in (url_col, html_col))
    files = (pages.agg(F.sum(F.octet_length(html))).first()[0] or 0) // FILE_BYTES + 1
    dealt = pages.select(F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col, url_col), F.lit(files)).alias("file"), url.alias("url"), html.alias("html"))
    numbered = dealt.withColumn("number", F.row_number().over(Window.partitionBy("file").orderBy("id", "url", "html")))
    date = F.lit((captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    record = warc_record(F.col("url"), F.col("html"), record_id(F.col("file"), F.col("number"), F.col("id")), date)
    records = numbered.select("id", "file", "number", record.alias("record")).withColumn("size", F.octet_length("record").cast("long") + 2)
    before = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return written(records.select("id", "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "record"), f"{folder}/records")


def write_archive(records: DataFrame, path: str) -> None:
    """Writes one WARC file per ``file`` number, each record at its offset."""
    dealt = records.repartition("file").sortWithinPartitions("file", "offset").select("file", "record")
    dealt.write.partitionBy("file").option("lineSep", "\r\n").text(path)


def _leaves(replica: DataFrame) -> DataFrame:
    return replica.select(
        "id", "file", "offset", F.octet_length("record").alias("size"), F.sha2(F.col("record").cast("binary"), 256).alias("digest")
    )


def _node(*parts: str) -> Column:
    """The hash of all rows of a group, in the order of their first column."""
    rows = F.sort_array(F.collect_list(F.struct(*parts)))
    return F.sha2(F.to_json(rows).cast("binary"), 256).alias("digest")


def merkle_levels(leaves: DataFrame, top: int, folder: str) -> list[DataFrame]:
    """Nodes ``range``, ``digest`` by level, from ranges of ``RANGE_BYTES`` up to a single root."""
    levels = [leaves.groupBy(F.floor(F.col("place") / RANGE_BYTES).alias("range")).agg(_node("place", "size", "digest"))]
    levels[0] = written(levels[0], f"{folder}/level-0")
    while top >= FAN_OUT ** (len(levels) - 1):
        above = levels[-1].groupBy(F.floor(F.col("range") / FAN_OUT).alias("up")).agg(_node("range", "digest"))
        levels.append(written(above.withColumnRenamed("up", "range"), f"{folder}/level-{len(levels)}"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    ours = ours.select(key, *(F.col(c).alias(f"our_{c}") for c in ours.columns if c != key))
    theirs = theirs.select(key, *(F.col(c).alias(f"their_{c}") for c in theirs.columns if c != key))
    return ours.join(theirs, key, "full").where(~F.col("our_digest").eqNullSafe(F.col("their_digest")))


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``replica`` that are not as in ``primary``; both have ``id``, ``file``, ``offset``, ``record``.

    One row per place that differs: ``id``, ``file``, ``offset``, both digests (null where a
    side has no record) and ``damage``: ``altered``, ``missing`` or ``extra``. Equal replicas
    give no row, and so do two empty ones.
    """
    folder = new_run_folder(primary.sparkSession, "fixity")
    sides = [written(_leaves(side), f"{folder}/leaves-{n}") for n, side in enumerate((primary, replica))]
    # Files follow each other at the distance of a whole subtree, so that each has a node of its own.
    last = [side.agg(F.max("offset"), F.max("file")).first() for side in sides]
    space = RANGE_BYTES
    while space <= max(offset or 0 for offset, _ in last):
        space *= FAN_OUT
    place = F.col("file") * space + F.col("offset")
    sides = [side.select("id", place.alias("place"), "size", "digest") for side in sides]
    top = (max(file or 0 for _, file in last) + 1) * space // RANGE_BYTES - 1
    trees = [merkle_levels(side, top, f"{folder}/tree-{n}") for n, side in enumerate(sides)]
    suspect = None
    for number, (ours, theirs) in enumerate(reversed(list(zip(*trees)))):
        if suspect is not None:
            below = F.floor(F.col("range") / FAN_OUT) == F.col("suspect")
            ours, theirs = (side.join(suspect, below, "left_semi") for side in (ours, theirs))
        suspect = written(_differing(ours, theirs, "range").select(F.col("range").alias("suspect")), f"{folder}/suspect-{number}")
    inside = F.floor(F.col("place") / RANGE_BYTES) == F.col("suspect")
    damaged = _differing(*(side.join(suspect, inside, "left_semi") for side in sides), "place")
    damage = F.when(F.col("their_digest").isNull(), "missing").when(F.col("our_digest").isNull(), "extra").otherwise("altered")
    return damaged.select(
        F.coalesce("our_id", "their_id").alias("id"),
        F.floor(F.col("place") / space).alias("file"),
        (F.col("place") % space).alias("offset"),
        F.col("our_digest").alias("primary_sha256"),
        F.col("their_digest").alias("replica_sha256"),
        damage.alias("damage"),
    )

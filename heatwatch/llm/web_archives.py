"""Fixity audit of web archives with Merkle trees.

Pages are stored as WARC records, in archives of up to 4096 consecutive places. Each
record's hash is a leaf, and each node above hashes up to 16 nodes below it, in
order, with the number of bytes that they cover. Two replicas hold the same
archive if its roots agree. Where they don't, the audit descends only into branches
that differ, down to the damaged records and their offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.storage import stored

FAN_OUT = 16
LEVELS = 3
ARCHIVE_PLACES = FAN_OUT**LEVELS
WARC_DATE = "1970-01-01T00:00:00Z"


def _record(url: Column, html: Column) -> Column:
    """A WARC response record. The date is fixed, so equal pages give equal records."""
    body = F.coalesce(html, F.lit(""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: response"),
                       F.concat(F.lit("WARC-Record-ID: <urn:sha1:"), F.sha1(F.concat_ws("\n", url, html)), F.lit(">")),
                       F.concat(F.lit("WARC-Target-URI: "), F.coalesce(url, F.lit(""))),
                       F.lit(f"WARC-Date: {WARC_DATE}"), F.lit("Content-Type: text/html"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    return F.encode(F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")), "UTF-8")


def archive_records(pages: DataFrame) -> DataFrame:
    """(archive, place, page_id, record): every page as a WARC record in its archive.

    ``page_id`` decides the place. Pages without one take a place by their hash.
    """
    number = F.coalesce(F.col("page_id").cast("long"), F.abs(F.xxhash64("url", "html") % F.lit(1 << 40)))
    return pages.select(F.floor(number / F.lit(ARCHIVE_PLACES)).alias("archive"),
                        F.pmod(number, F.lit(ARCHIVE_PLACES)).alias("place"),
                        F.col("page_id").cast("long").alias("page_id"), _record(F.col("url"), F.col("html")).alias("record"))


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """The nodes of all archives' trees, a stored table for each level, from the lowest to the roots.

    Each has (archive, place, page_id, bytes, hash, below), where ``below`` lists the up to
    16 nodes or records under a node in order. A place that several records share is one
    leaf; its hash sums up theirs, so neither their order nor their number matters to a task.
    """
    # Records stay where they are: only their hashes and sizes are shuffled.
    leaves = records.select("archive", "place", "page_id", F.octet_length("record").cast("long").alias("bytes"),
                            F.sha2("record", 256).alias("hash"))
    parts = [F.sum(F.conv(F.substring("hash", 1 + at, 16), 16, 10).cast("decimal(20,0)")) for at in range(0, 64, 16)]
    level = leaves.groupBy("archive", "place").agg(
        F.min("page_id").alias("page_id"), F.sum("bytes").alias("bytes"),
        F.when(F.count("*") == 1, F.min("hash")).otherwise(F.sha2(F.concat_ws(":", F.count("*"), *parts), 256)).alias("hash"))
    tree = []
    for number in range(1, LEVELS + 1):
        below = F.array_sort(F.collect_list(F.struct("place", "page_id", "bytes", "hash")))
        listed = F.transform("below", lambda n: F.concat_ws(":", n["place"], n["bytes"], n["hash"]))
        level = stored(level.groupBy("archive", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
            F.min("page_id").alias("page_id"), F.sum("bytes").alias("bytes"), below.alias("below")).withColumn(
            "hash", F.sha2(F.array_join(listed, "\n"), 256)), f"archive-level-{number}")
        tree.append(level)
    return tree


def _differing_below(nodes: DataFrame) -> DataFrame:
    """(archive, place, start, expected, found): what differs below nodes that hold both replicas' lists."""

    def at(side: str, place: Column) -> Column:
        return F.get(F.filter(side, lambda n: n["place"] == place), F.lit(0))

    def bytes_before(place: Column) -> Column:
        return F.aggregate(F.filter("expected", lambda n: n["place"] < place),
                           F.lit(0).cast("long"), lambda total, n: total + n["bytes"])

    places = F.array_distinct(F.concat(*(F.coalesce(F.col(f"{side}.place"), F.array().cast("array<bigint>"))
                                         for side in ("expected", "found"))))
    pairs = F.transform(places, lambda place: F.struct(
        place.alias("place"), (F.col("start") + bytes_before(place)).alias("start"),
        at("expected", place).alias("expected"), at("found", place).alias("found")))
    return nodes.select("archive", F.explode(pairs).alias("pair")).select("archive", "pair.*").where(
        ~F.col("expected.hash").eqNullSafe(F.col("found.hash")))


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate every record in which two replicas of the same archives differ.

    Both have the columns of ``archive_records``. Returns (archive, place, page_id, start,
    stop, expected_hash, found_hash, problem): ``start`` and ``stop`` are the record's
    byte range in the first replica's archive, and ``problem`` is ``changed``,
    ``missing`` or ``unexpected``. A record that the first replica lacks has no range
    and no expected hash. Equal replicas give no rows, and so do two empty ones.
    """
    levels = list(zip(merkle_tree(records), merkle_tree(replica), strict=True))
    roots = [tree.select("archive", F.col("hash").alias(f"{side}_hash"), F.col("below").alias(side))
             for tree, side in zip(levels.pop(), ("expected", "found"), strict=True)]
    differing = _differing_below(roots[0].join(roots[1], "archive", "full").where(
        ~F.col("expected_hash").eqNullSafe(F.col("found_hash"))).withColumn("start", F.lit(0).cast("long")))
    for level in reversed(levels):
        branches = differing.select("archive", "place", "start")
        for tree, side in zip(level, ("expected", "found"), strict=True):
            branches = branches.join(tree.select("archive", "place", F.col("below").alias(side)), ["archive", "place"], "left")
        differing = _differing_below(branches)
    start = F.when(F.col("expected").isNotNull(), F.col("start"))
    return differing.select(
        "archive", "place", F.coalesce("expected.page_id", "found.page_id").alias("page_id"),
        start.alias("start"), (start + F.col("expected.bytes")).alias("stop"),
        F.col("expected.hash").alias("expected_hash"), F.col("found.hash").alias("found_hash"),
        F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
        .otherwise("changed").alias("problem"))

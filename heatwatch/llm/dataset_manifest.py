"""A Merkle manifest of a dataset, with a witness for every document.

Documents are leaves of one tree for each language, in the order of their ids; each node above
hashes up to eight consecutive nodes, and the languages' roots are hashed into the dataset's root
in the same way. A document's witness is the list of all siblings on its way up, so anyone who
knows the root can prove that a document belongs to the dataset, without the rest of it.

Leaves are appended in order, as to a log. A new leaf takes the siblings on its left as the
first part of its witness. Each sibling that is completed later is added to the witnesses that
wait for it, until the run of eight is full and its hash is appended one level above. Blocks of 4096
aligned leaves are appended side by side in Spark tasks. Their roots are then appended to the
tree above in the same way, and what that adds to the witness of a block holds for all its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.storage import stored
from heatwatch.operators.ordered import with_position

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FAN_OUT = 8
BLOCK_LEVELS = 4

WITNESS = "array<struct<place int, siblings binary>>"
_WITNESS = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.binary())]))


def leaf_hash() -> Column:
    """SHA-256 over a document's fields: a dash for null, otherwise size in bytes, colon and value."""
    fields = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields)), 256)


class OpenTree:
    """A tree of ``levels`` levels to which leaves are appended, and the witnesses that still grow."""

    def __init__(self, levels: int):
        self.runs: list[tuple[list[bytes], list[list]]] = [([], []) for _ in range(levels + 1)]

    def append(self, digest: bytes, witnesses: list[list], level: int = 0) -> None:
        """Add a node. ``witnesses`` are those of the leaves below it."""
        digests, waiting = self.runs[level]
        if level + 1 < len(self.runs):
            for witness in waiting:
                witness[-1][1].extend(digest)
            for witness in witnesses:
                witness.append((len(digests), bytearray(b"".join(digests))))
        digests.append(digest)
        waiting.extend(witnesses)
        if len(digests) == FAN_OUT and level + 1 < len(self.runs):
            self._complete(level)

    def _complete(self, level: int) -> None:
        digests, waiting = self.runs[level]
        self.runs[level] = [], []
        self.append(hashlib.sha256("".join(d.hex() for d in digests).encode()).digest(), waiting, level + 1)

    def root(self) -> bytes:
        """Complete what is still open, and return the topmost node."""
        for level in range(len(self.runs) - 1):
            if self.runs[level][0]:
                self._complete(level)
        return self.runs[-1][0][0]


def _append_block(block_levels: int) -> Callable[[pa.Table], pa.Table]:
    """Append a block's leaves: their witnesses within the block, and the block's own hash."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        leaves, levels = block.column("leaves")[0].as_py(), 0
        while levels < block_levels and FAN_OUT**levels < leaves:
            levels += 1
        tree, witnesses = OpenTree(levels), []
        for digest in block.column("digest").to_pylist():
            witnesses.append([])
            tree.append(digest, witnesses[-1:])
        root = tree.root()
        found = [[{"place": place, "siblings": bytes(siblings)} for place, siblings in witness] for witness in witnesses]
        return block.select(["tree", "place", "leaves"]).append_column("witness", pa.array(found, _WITNESS)).append_column(
            "root", pa.array([root] * len(block), pa.binary()))

    return run


def merkle_witnesses(leaves: DataFrame) -> DataFrame:
    """(tree, place, witness, root): the whole witness of each leaf, and its tree's root.

    ``leaves`` has the tree's name, the leaf's place in it from 0 on, its ``digest``, and the number of
    ``leaves`` in that tree. A tree of one leaf has that leaf as its root, and an empty witness.
    """
    block_leaves = FAN_OUT**BLOCK_LEVELS
    block = F.floor(F.col("place") / block_leaves).alias("place")
    own = stored(leaves.withColumn("block", block).groupBy("tree", "block").applyInArrow(
        _append_block(BLOCK_LEVELS), f"tree string, place long, leaves long, witness {WITNESS}, root binary"), "manifest-blocks")
    if (own.agg(F.max("leaves")).first()[0] or 0) <= block_leaves:
        return own.drop("leaves")
    blocks = own.groupBy("tree", block).agg(
        F.first("root").alias("digest"), F.ceil(F.first("leaves") / block_leaves).cast("long").alias("leaves"))
    above = merkle_witnesses(blocks).select("tree", F.col("place").alias("block"), F.col("witness").alias("further"), "root")
    return own.drop("root").withColumn("block", block).join(above, ["tree", "block"]).select(
        "tree", "place", F.concat("witness", "further").alias("witness"), "root")


def _in_order(rows: DataFrame, order: list[str], tree: str) -> DataFrame:
    """Add each row's place within its tree and the number of leaves there."""
    placed = with_position(rows, [F.col(c).asc_nulls_first() for c in order], [tree], "place")
    sizes = placed.groupBy(tree).agg(F.max("place").alias("leaves"))
    return placed.withColumn("place", F.col("place") - 1).join(sizes, tree)


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, witness) for each document; hashes are lowercase hex.

    ``subroot`` belongs to the document's language and ``root`` to the whole dataset. The witness has an
    entry for each level from the leaf to the root: the siblings' hashes and the node's place
    among them. Rows without a language or an id come first, and rows that share an id are ordered
    by their hash. Any field may be null or empty. No documents give no rows.
    """
    # A prefix keeps a missing language apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("leaf"))
    placed = stored(_in_order(leaves, ["doc_id", "leaf"], "tree"), "manifest-leaves")
    witnesses = merkle_witnesses(placed.select("tree", "place", "leaves", F.unhex("leaf").alias("digest")))
    languages = witnesses.groupBy("tree").agg(F.first("root").alias("digest")).withColumn("dataset", F.lit("dataset"))
    tops = stored(_in_order(languages, ["tree"], "dataset"), "manifest-languages")
    above = merkle_witnesses(tops.select(F.col("dataset").alias("tree"), "place", "leaves", "digest")).withColumnRenamed("tree", "dataset")
    upper = tops.join(above, ["dataset", "place"]).select(
        "tree", F.col("digest").alias("subroot"), F.col("witness").alias("further"), F.col("root").alias("dataset_root"))
    whole = witnesses.drop("root").join(upper, "tree").join(placed.select("tree", "place", "doc_id", "leaf"), ["tree", "place"])
    return whole.select("doc_id", "leaf", F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.hex("dataset_root")).alias("root"),
                        F.concat("witness", "further").alias("witness"))


def witness_hash() -> Column:
    """SHA-256 over all siblings of a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform("witness", lambda level: F.lower(F.hex(level["siblings"]))), ""), 256)


def folded(leaf: Column) -> Column:
    """The root to which a leaf and its witness lead."""

    def up(digest: Column, level: Column) -> Column:
        siblings, before = F.lower(F.hex(level["siblings"])), level["place"] * 64
        return F.sha2(F.concat(F.substr(siblings, F.lit(1), before), digest, F.substr(siblings, before + 1)), 256)

    return F.aggregate("witness", leaf, up)


def _known_by(doc_id: Column, leaf: Column) -> Column:
    """What tells documents apart: the id, or the hash if there is none."""
    return F.coalesce(doc_id.cast("string"), leaf)


def verify_documents(received: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check documents from anywhere against a manifest: its columns, folded_root and verified.

    Each entry of the manifest gives a row. ``folded_root`` is where the received document with that
    doc_id and the entry's witness lead, and ``verified`` whether that is the root. A document that
    wasn't received has no folded root and isn't verified, nor is an altered one without a doc_id. Rows
    that repeat a doc_id are expected to repeat the whole document.
    """
    found = received.select(F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("leaf"))
    found = found.groupBy(_known_by(F.col("doc_id"), F.col("leaf")).alias("known_by")).agg(F.min("leaf").alias("found"))
    known = manifest.withColumn("known_by", _known_by(F.col("doc_id"), F.col("leaf"))).join(found, "known_by", "left")
    root = F.when(F.col("found").isNotNull(), folded(F.col("found")))
    return known.select(*manifest.columns, root.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

A document is the set of its distinct 5-word shingles. Its sketch has 250
coordinates. In each round every shingle is hashed to one coordinate with a value
that begins with the round number, and each coordinate keeps its least value.
Rounds go on until no coordinate is empty; the second half of the rounds serves
one fixed coordinate each, so all of them fill for a set of any size. Two sketches
agree in a coordinate with the probability of the sets' similarity.

Sketches are cut into 50 bands of 5 coordinates. Two sets of similarity 0.75
share no band once in 770,000 pairs, more similar ones far less often. One bit of
each coordinate rules out most other pairs that share a band: sets of similarity
0.75 differ in 31 of the 250 bits on average, with a deviation of 5. Every pair that
is linked has then been compared on its full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.components import component_roots
from heatwatch.llm.storage import stored
from heatwatch.llm.text_arrays import (BYTE_CODES, LOWER_ASCII, RangeHashes, flat_ranges, mix, slices,
                                       text_bytes, word_bounds)
from heatwatch.session import chunk_count

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 50
BAND_COORDINATES = 5
COORDINATES = BANDS * BAND_COORDINATES
MAX_DIFFERENT_BITS = 64
# Sets of one band that are compared at once.
BLOCK_SETS = 512

_EMPTY = np.uint64(2**64 - 1)
_ROUND_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) << np.uint64(20))
_BAND_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(40)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text of fewer than five words has its whole word sequence as its only
    shingle; a null text or one without words has none.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(column)
    data = LOWER_ASCII[data]
    starts, ends, words = word_bounds(data, offsets)
    hashes = RangeHashes(RangeHashes(BYTE_CODES[data]).of(starts, ends))
    n_words = np.diff(words)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    owner, first = flat_ranges(words[:-1], counts)
    shingles = hashes.of(first, np.minimum(first + SHINGLE_WORDS, words[1:][owner]))
    cuts = np.concatenate([[0], np.cumsum(counts)])
    return [_distinct(shingles[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The 250 coordinates of a non-empty set."""
    out = np.full(COORDINATES, _EMPTY)
    step = max(1, 2048 // len(shingles))
    for first in range(0, 2 * COORDINATES, step):
        rounds = np.arange(first, min(first + step, 2 * COORDINATES), dtype=np.uint64)
        hashed = mix(shingles[None, :] ^ _ROUND_SEEDS[rounds][:, None])
        places = ((hashed >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
        fixed = rounds >= COORDINATES
        places[fixed] = (rounds[fixed] - np.uint64(COORDINATES))[:, None]
        values = (rounds[:, None] << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, places.ravel().astype(np.int64), values.ravel())
        if out.max() != _EMPTY:
            break
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    return mix((mix(coordinates) * _BAND_SEEDS).reshape(BANDS, BAND_COORDINATES).sum(axis=1, dtype=np.uint64))


def sketch_bits(coordinates: np.ndarray) -> np.ndarray:
    """One bit of each coordinate, in four 64-bit numbers."""
    bits = np.zeros(256, np.uint8)
    bits[:COORDINATES] = mix(coordinates) & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, bits) for each row; no bands where a set is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            sketches = [sketch(s) if len(s) else None for s in sets]
            bands = [None if s is None else band_keys(s).view(np.int64) for s in sketches]
            bits = [None if s is None else sketch_bits(s) for s in sketches]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<bigint>, bits array<bigint>")


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of document ids whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text = last_set = None
        for part in slices(slices(batches, "text_a"), "text_b"):
            texts = part.column("text_a")
            # Pairs of one representative follow each other: read its text once.
            changed = [i for i in range(len(texts)) if not i or texts[i] != texts[i - 1]]
            if last_text is not None and texts[0] == last_text:
                firsts = [last_set, *shingle_sets(texts.take(pa.array(changed[1:], pa.int64())))]
            else:
                firsts = shingle_sets(texts.take(pa.array(changed, pa.int64())))
            last_text, last_set = texts[len(texts) - 1], firsts[-1]
            owners = np.searchsorted(changed, np.arange(len(texts)), "right") - 1
            kept = []
            for owner, b in zip(owners, shingle_sets(part.column("text_b")), strict=True):
                a = firsts[owner]
                both = int(np.isin(b, a, assume_unique=True).sum())
                kept.append(100 * both >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(kept))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    held = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return held.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _can_be_similar() -> Column:
    """Whether the sizes and sketch bits of sets a and b allow the similarity."""
    different = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(4))
    sizes = F.expr(f"100 * least(a.size, b.size) >= {MIN_SIMILARITY_PERCENT} * greatest(a.size, b.size)")
    return sizes & (different <= MAX_DIFFERENT_BITS)


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two different sets, by products of presence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    columns = np.cumsum(shared) - 1
    owner, columns = owner[shared[places]], columns[places][shared[places]]
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(columns, [first, first + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], columns[a:b] - first] = 1
        out += present @ present.T
    return out


def _joined(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join those sets, and only those, which similar pairs connect."""
    both, sizes = _intersections(sets), np.array([len(s) for s in sets])
    similar = 100 * both >= MIN_SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(similar, True)
    roots = np.arange(len(ids))
    while True:
        least = np.where(similar, roots[None, :], len(ids)).min(axis=1)
        if (least == roots).all():
            return ids[roots != np.arange(len(ids))], ids[roots[roots != np.arange(len(ids))]]
        roots = least


def _links_in_bands(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar members (band, id) of each band.

    A band is compared in blocks: every two blocks meet in one task, which returns
    only what connects their members, never their pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for part in slices(batches):
            keys = zip(*(part.column(c).to_pylist() for c in ("band", "low", "high")), strict=True)
            for new, doc_id, shingles in zip(keys, part.column("id").to_pylist(), shingle_sets(part.column("text")), strict=True):
                if new != key and ids:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in _joined(np.array(ids), sets)], ["a", "b"])
                    ids, sets = [], []
                key = new
                ids.append(doc_id)
                sets.append(shingles)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in _joined(np.array(ids), sets)], ["a", "b"])

    blocks = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    placed = (members.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .join(texts, "id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    keyed = placed.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text")
    return (keyed.repartition(chunk_count(docs.sparkSession), "band", "low", "high")
            .sortWithinPartitions("band", "low", "high").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group all documents by near-duplicate links.

    Returns (doc_id, n_shingles, component_id, kept) for every row: the size of
    its set, the least doc_id that links lead to, itself included, and whether
    that is its own. Documents with equal sets form one class, compared once.
    A text that is null, empty or without words links with nothing, and so does a
    row whose doc_id is null; its component_id is its own doc_id. Rows that
    repeat a doc_id are expected to repeat its text.
    """
    sketches = stored(sketch_documents(docs), "near-duplicates-sketches")
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits")), "near-duplicates-classes")
    placed = classes.select(F.explode("bands").alias("band"), F.struct("id", "size", "bits").alias("b"))
    # Each class is compared with the least one of every band first. That needs as many
    # pairs as there are members, where comparing all members would need their square.
    leaders = placed.groupBy("band").agg(F.min("b").alias("a"), F.count("*").alias("members")).where("members > 1")
    shared = stored(placed.join(leaders.drop("members"), "band"), "near-duplicates-bands")
    pairs = stored(shared.where("a.id < b.id").where(_can_be_similar()).select("a.id", F.col("b.id").alias("other")).distinct()
                   .toDF("a", "b"), "near-duplicates-pairs")
    links = stored(_similar(pairs, docs), "near-duplicates-links")
    roots = component_roots(links)
    # Classes of one band that are still in different groups may be linked with each
    # other, though not with the band's least one. Few have a partner that allows it.
    rooted = shared.join(roots, F.col("b.id") == F.col("node"), "left").select(
        "band", "b", F.coalesce("root", "b.id").alias("root"))
    split = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    rest = stored(rooted.join(split.select("band"), "band", "left_semi"), "near-duplicates-rest")
    other = rest.select("band", F.col("b").alias("a"), F.col("root").alias("other_root"))
    open_members = stored(rest.join(
        other, (other.band == rest.band) & (F.col("other_root") != F.col("root")) & _can_be_similar(), "left_semi")
        .select("band", "b.id"), "near-duplicates-open")
    links = stored(_links_in_bands(open_members, docs).union(roots.where("node != root").select("node", "root")),
                   "near-duplicates-links")
    roots = component_roots(links)
    grouped = classes.join(roots, classes.id == roots.node, "left").select(
        "set_key", F.coalesce("root", "id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
            .withColumn("component_id", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("component"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the least doc_id.

    A row without a doc_id, or with one that another text has as well, is known by its text, and
    stays only if no other row is near it. Of rows that repeat both doc_id and text, one stays.
    Texts without words are in no group.
    """
    # Numbers from 2^62 on stand for missing ids, so that given ids are less.
    by_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    given = F.col("doc_id").cast("long").alias("given")
    shared = stored(docs.select(given, F.xxhash64("text").alias("text")).where("given is not null").groupBy("given").agg(
        F.min("text").alias("least"), F.max("text").alias("most")).where("least < most").select("given", F.lit(True).alias("shared")),
        "near-duplicates-shared-ids")
    alone = F.when(F.col("shared").isNull(), F.col("given"))
    doc_id = F.coalesce(alone, F.when(F.col("text").rlike(r"\S"), by_text))
    rows = docs.select(F.struct("*").alias("row"), given, "text").join(shared, "given", "left").select("row", doc_id.alias("doc_id"), "text")
    groups = near_duplicates(rows.select("doc_id", "text")).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("copies"))
    marked = stored(groups.where("not kept or copies > 1"), "near-duplicates-marked")
    single = rows.join(marked, "doc_id", "left_anti")
    repeated = rows.join(marked.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select("row.*")

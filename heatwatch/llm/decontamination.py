"""Find documents that contain benchmark items, also reworded, by latent semantic retrieval.

Benchmark items become TF-IDF vectors, with document frequencies from the whole
corpus. A randomised singular value decomposition, whose products are summed over
Spark tasks, gives the latent space that the items span. Documents are read as
overlapping passages about as long as the items, in one length for each doubling of
the items' lengths; each is projected into that space and compared with the items of
its length by cosine in one matrix product. A passage that comes near an item is then
compared word by word: the longest common subsequence must have most of the item's
words, or many of them along with its answer, which is the item's last line or sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.text_arrays import BYTE_CODES, RangeHashes, flat_ranges, slices, text_bytes, word_bounds

TERM_BITS = 18
RANK = 128
# Items of n to 2n - 1 words, for n = 4, 8, 16 and so on, are sought in passages of three
# steps of n / 2 words. One of them shares at least four fifths of its words or the item's.
LEAST_STEP_WORDS = 2
PASSAGE_STEPS = 3
MIN_COSINE = 0.5
SAME_SHARE = 0.8
SIMILAR_SHARE = 0.5
MIN_ITEM_WORDS = 5
# The sums of the decomposition come from this many tasks, whatever the benchmark's size.
SVD_TASKS = 4
ITEMS_PER_PRODUCT = 4096
# So few that the vectors of a block stay in a processor's cache.
PASSAGES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 8192

_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def _terms(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Each word's term number, the bounds of the words in the bytes, and the offsets of each row's words."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    if not len(data):
        return np.zeros(0, np.int64), offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64), data
    starts, ends, words = word_bounds(data, offsets)
    hashes = RangeHashes(BYTE_CODES[data]).of(starts, ends)
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64), starts, ends, words, data


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents have each of the given term numbers, of all documents."""
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for part in slices(batches):
            found, _, _, words, _ = _terms(part.column("text"))
            known = place[found]
            row = np.repeat(np.arange(part.num_rows), np.diff(words))[known >= 0]
            pairs = np.unique(row * len(terms) + known[known >= 0])
            counts += np.bincount(pairs % len(terms), minlength=len(terms))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "documents"])

    out = np.zeros(len(terms))
    if len(terms):
        counted = docs.select("text").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents"))
        for term, documents in counted.collect():  # one row for each known term at most
            out[term] = documents
    return out


def latent_basis(items: DataFrame, place: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """An orthonormal basis (terms x rank) of the items' leading right singular vectors."""
    size = len(weights)
    rank = min(rank, size)

    def product(basis: np.ndarray) -> np.ndarray:
        """The items' Gram matrix of terms times ``basis``, summed over tasks."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for part in slices(batches):
                found, _, _, words, _ = _terms(part.column("text"))
                known = place[found]
                row = np.repeat(np.arange(part.num_rows), np.diff(words))
                mapped = np.zeros((part.num_rows, basis.shape[1]))
                np.add.at(mapped, row, basis[known] * weights[known, None])
                np.add.at(total, known, mapped[row] * weights[known, None])
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

        parts = items.select("text").coalesce(SVD_TASKS).mapInArrow(run, "total binary").collect()
        return sum(np.frombuffer(p.total, np.float32).reshape(basis.shape).astype(np.float64) for p in parts)

    basis = np.random.default_rng(7).standard_normal((size, rank))
    for _ in range(3):
        basis, _ = np.linalg.qr(product(basis))
    return basis.astype(np.float32)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a bit for each element of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        both = row & places.get(x, 0)
        row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def _answer(text: str) -> list[str]:
    """The words of an item's last line, or of its last sentence if it has one line."""
    lines = [line for line in text.split("\n") if line.split()]
    parts = lines if len(lines) > 1 else _SENTENCE.split(text.strip())
    return parts[-1].lower().split()


@dataclass(frozen=True)
class Benchmark:
    """Items in latent space, with what is needed to project passages."""

    ids: list[int]
    words: list[list[str]]
    answers: list[list[str]]
    place: np.ndarray
    weighted: np.ndarray
    vectors: np.ndarray
    steps: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray


def index_benchmark(benchmark: DataFrame, docs: DataFrame) -> Benchmark:
    """Fit the latent space. Items of fewer than five words can't be told from chance and are left out."""
    items = benchmark.where(F.size(F.array_remove(F.split("text", r"\s+"), "")) >= MIN_ITEM_WORDS).select(
        F.col("item_id").cast("long"), "text").distinct()
    rows = items.orderBy("item_id", "text").collect()
    texts = pa.array([r.text for r in rows], pa.string())
    found, _, _, words, _ = _terms(texts)
    terms = np.unique(found)
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    total = docs.count()
    weights = np.log((total + 1) / (document_frequencies(docs, terms) + 1))
    basis = latent_basis(items, place, weights) if len(rows) else np.zeros((0, 0), np.float32)
    weighted = np.vstack([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
    vectors = np.zeros((len(rows), basis.shape[1]), np.float32)
    np.add.at(vectors, np.repeat(np.arange(len(rows)), np.diff(words)), weighted[place[found]])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    steps = LEAST_STEP_WORDS << np.log2(np.diff(words) / (2 * LEAST_STEP_WORDS)).astype(np.int64)
    return Benchmark([r.item_id for r in rows], [r.text.lower().split() for r in rows], [_answer(r.text) for r in rows],
                     place, weighted, vectors, steps, place[found], words)


def _near_passages(index: Benchmark, found: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first word, number of words and item of each passage whose cosine with an item is high enough."""
    n_words = np.diff(words)
    size = int(index.steps.min())
    n_steps = -(-n_words // size)
    first = np.concatenate([[0], np.cumsum(n_steps)])
    row = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(found)) - words[row]
    known = index.place[found]
    # One column for each word of a step; words that the benchmark lacks add the last row, which is zero.
    nothing = len(index.weighted) - 1
    terms = np.full((first[-1], size), nothing, np.int32)
    terms[first[row] + at // size, at % size] = np.where(known >= 0, known, nothing)
    n_known = (terms != nothing).sum(axis=1)
    # The last step is empty: it stands for those behind the end of a row.
    steps = np.zeros((len(terms) + 1, index.weighted.shape[1]), np.float32)
    for start in range(0, len(terms), PASSAGES_PER_BLOCK):
        block = steps[start:start + PASSAGES_PER_BLOCK]
        for column in terms[start:start + PASSAGES_PER_BLOCK].T:
            block[:len(column)] += index.weighted[column]
    while True:
        owner = np.repeat(np.arange(len(n_words)), n_steps)
        items = np.flatnonzero(index.steps == size)
        if len(items):
            following = np.arange(len(owner)) + np.arange(PASSAGE_STEPS)[:, None]
            following = np.where(following < first[owner + 1], following, len(owner))
            # With fewer words of the benchmark no item of this length has enough in common.
            likely = np.flatnonzero(3 * np.append(n_known, 0)[following].sum(axis=0) >= 2 * size)
            for start in range(0, len(likely), PASSAGES_PER_BLOCK):
                part = likely[start:start + PASSAGES_PER_BLOCK]
                near = steps[part]
                for step in following[1:, part]:
                    near += steps[step]
                near /= np.maximum(np.sqrt(np.einsum("ij,ij->i", near, near)), 1e-9)[:, None]
                for i in range(0, len(items), ITEMS_PER_PRODUCT):
                    some = items[i:i + ITEMS_PER_PRODUCT]
                    passage, item = np.nonzero(near @ index.vectors[some].T >= MIN_COSINE)
                    rows = owner[part[passage]]
                    yield rows, (part[passage] - first[rows]) * size, np.full(len(rows), PASSAGE_STEPS * size), some[item]
        if size >= index.steps.max():
            return
        # Steps of twice the size are the sums of two neighbours of a row.
        pairs = -(-n_steps // 2)
        at_pair = np.concatenate([[0], np.cumsum(pairs)])
        owner = np.repeat(np.arange(len(n_words)), pairs)
        left = np.append(first[owner] + 2 * (np.arange(at_pair[-1]) - at_pair[owner]), len(n_known))
        right = np.append(np.where(left[:-1] + 1 < first[owner + 1], left[:-1] + 1, len(n_known)), len(n_known))
        n_known = np.append(n_known, 0)
        n_known = (n_known[left] + n_known[right])[:-1]
        merged = steps[left]
        for start in range(0, len(merged), PASSAGES_PER_BLOCK):
            merged[start:start + PASSAGES_PER_BLOCK] += steps[right[start:start + PASSAGES_PER_BLOCK]]
        steps, n_steps, first, size = merged, pairs, at_pair, 2 * size


def _with_common_words(index: Benchmark, found: np.ndarray, words: np.ndarray,
                       passages: tuple[np.ndarray, ...]) -> Iterator[tuple[int, ...]]:
    """Row, item, and first and last word to compare, where enough of the item's words occur in any order."""
    for at in range(0, len(passages[0]), CANDIDATES_PER_BLOCK):
        row, first, length, item = (x[at:at + CANDIDATES_PER_BLOCK] for x in passages)
        n_words = np.diff(index.bounds)[item]
        begin = np.maximum(words[row], words[row] + first - n_words)
        end = np.minimum(words[row + 1], words[row] + first + length + n_words)
        owner, place = flat_ranges(begin, end - begin)
        near = index.place[found[place]]
        wanted, place = flat_ranges(index.bounds[item], n_words)
        n_terms = len(index.weighted)
        there = np.append(np.sort((owner * n_terms + near)[near >= 0]), -1)
        asked = wanted * n_terms + index.terms[place]
        common = there[np.searchsorted(there[:-1], asked)] == asked
        enough = np.bincount(wanted[common], minlength=len(row)) >= SIMILAR_SHARE * n_words
        yield from zip(*(x[enough].tolist() for x in (row, item, begin, end)), strict=True)


def _leaks(index: Benchmark, column: pa.Array) -> dict[tuple[int, int], tuple[int, bool]]:
    """For the number of each text and of each item that it contains: common words, and whether the answer is there."""
    found, starts, ends, words, data = _terms(column)
    best: dict[tuple[int, int], tuple[int, bool]] = {}
    if not len(found) or not index.ids:
        return best
    passages = (p for some in _near_passages(index, found, words)
                for p in _with_common_words(index, found, words, some))
    for row, item, begin, end in passages:
        wanted, answer = index.words[item], index.answers[item]
        near = data[starts[begin]:ends[end - 1]].tobytes().decode().lower().split()
        common = common_subsequence(wanted, near)
        has_answer = common_subsequence(answer, near) >= SAME_SHARE * len(answer)
        if common >= SAME_SHARE * len(wanted) or has_answer and common >= SIMILAR_SHARE * len(wanted):
            best[row, item] = max(best.get((row, item), (0, False)), (common, has_answer))
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common_words, item_words, has_answer): documents that contain an item.

    One row for each document and item found in it; documents without any are not
    returned. ``benchmark`` has item_id and text and is held by every task. Null and
    empty texts contain nothing, and repeated rows or items give one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index_benchmark(benchmark, docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in slices(batches):
            if best := _leaks(index, part.column("text")):
                rows, items = zip(*best, strict=True)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows)), pa.array([index.ids[i] for i in items], pa.int64()),
                    pa.array([c for c, _ in best.values()], pa.int32()),
                    pa.array([len(index.words[i]) for i in items], pa.int32()),
                    pa.array([a for _, a in best.values()])],
                    ["doc_id", "item_id", "common_words", "item_words", "has_answer"])

    leaks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, item_id long, common_words int, item_words int, has_answer boolean")
    return leaks.dropDuplicates(["doc_id", "item_id"])


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item; all columns stay.

    Each row is judged by its own text, whatever its doc_id. Null and empty texts contain nothing.
    """
    shared = spark.sparkContext.broadcast(index_benchmark(spark.read.parquet(f"{data_dir}/benchmark.parquet"), docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            clean = np.ones(part.num_rows, bool)
            clean[[row for row, _ in _leaks(shared.value, part.column("text"))]] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)

"""Group spelling variants of words with k-d trees over letter counts.

One inserted or deleted letter changes a word's letter counts by one in total, and one
replaced letter by two. So a word's neighbours lie in a small box of the space that letter
counts span. For each word length, a k-d tree that a bounded sample of words balances cuts this
space into cells. A word looks in the cells of its own length and of the next one, except
those whose box is too far away. Within a cell a finer tree prunes boxes in the
same way, and the letters of what is left are compared in order.
"""

from __future__ import annotations

import os.path
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.cells import MEETING, with_meetings
from heatwatch.llm.storage import stored
from heatwatch.llm.text_arrays import slices
from heatwatch.session import chunk_count

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
# The more common one of two near words is taken as the other's form from this ratio on.
FORM_RATIO = 2

# Letters are counted in so many places: those of ASCII in the first half, all others in the second.
PLACES = 64
SAMPLE_WORDS = 1 << 16
CELL_WORDS = 4096
# Words that are compared with so many others at once.
BLOCK_WORDS = 16384
LEAF_WORDS = 64
PAIRS_AT_ONCE = 1 << 16

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): the runs of Latin letters in each text, and how often it has them.

    Only A to Z are lower-cased. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, words, counts = [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                found: Counter[str] = Counter()
                for word, n in Counter(_WORD.findall(text or "")).items():
                    found[word.lower() if word.isascii() else word.translate(_LOWER)] += n
                rows += [row] * len(found)
                words += found
                counts += found.values()
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(words, pa.string()),
                                              pa.array(counts, pa.int64())], ["doc_id", "word", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, word string, n long")


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters each word has in each of the 64 places, up to 127."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    place = (letters & 31) + np.where(letters < 128, 0, 32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * PLACES + place, minlength=len(words) * PLACES)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, PLACES)


def _distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each point is outside a box, summed over all places."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1)


def _split(points: np.ndarray) -> tuple[int, int]:
    """The place in which points differ most, and the count up to which they go to the first half."""
    place = int(points.var(axis=0).argmax())
    values = np.sort(points[:, place])
    cut = int(values[(len(values) - 1) // 2])
    return place, cut if cut < values[-1] else cut - 1


class CellTree:
    """A k-d tree whose leaves are numbered cells that cover all of the space."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._grow(sample, cells, np.zeros(PLACES, np.int8), np.full(PLACES, 127, np.int8))

    def _grow(self, points: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> None:
        if cells <= 1 or len(points) < 2 or (points == points[0]).all():
            self.boxes.append((low, high))
            return
        place, cut = _split(points)
        below = points[:, place] <= cut
        middle = high.copy(), low.copy()
        middle[0][place], middle[1][place] = cut, cut + 1
        self._grow(points[below], cells // 2, low, middle[0])
        self._grow(points[~below], cells - cells // 2, middle[1], high)

    def near(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each cell with the points within reach of its box, and which of them are inside."""
        for cell, (low, high) in enumerate(self.boxes):
            distance = _distance(points, low, high)
            found = np.flatnonzero(distance <= reach)
            if len(found):
                yield cell, found, distance[found] == 0


def _cell_trees(words: DataFrame) -> dict[int, tuple[int, CellTree]]:
    """For each word length, a tree and the number of its first cell."""
    lengths = dict(words.groupBy(F.char_length("word")).count().collect())
    share = min(1.0, SAMPLE_WORDS / max(1, sum(lengths.values())))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))
    by_length: dict[int, list[bytes]] = {}
    for length, counts in _counted(sample).collect():
        by_length.setdefault(length, []).append(bytes(counts))
    trees, first = {}, 0
    for length, n in sorted(lengths.items()):
        points = np.frombuffer(b"".join(by_length.get(length, [])), np.int8).reshape(-1, PLACES)
        trees[length] = first, CellTree(points, -(-n // CELL_WORDS))
        first += len(trees[length][1].boxes)
    return trees


def _counted(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            found = part.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([len(w) for w in found], pa.int32()),
                                              pa.array([c.tobytes() for c in letter_counts(found)], pa.binary())], ["length", "counts"])

    return words.select("word").mapInArrow(run, "length int, counts binary")


def _placed(words: DataFrame) -> DataFrame:
    """Each word in its own cell, and in every other cell that may hold a longer or equally long partner of it."""
    trees = _cell_trees(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            found = part.column("word").to_pylist()
            points, lengths = letter_counts(found), np.array([len(w) for w in found])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                for other, reach in ((length, 2), (length + 1, 1)):
                    if other not in trees:
                        continue
                    first, tree = trees[other]
                    home = np.zeros(len(rows), np.int64)
                    near = list(tree.near(points[rows], reach))
                    for cell, some, inside in near:
                        home[some[inside]] = cell
                    for cell, some, inside in near:
                        if other == length:
                            # Of two cells one is visited by the other's words, so each pair meets once.
                            visits = (home[some] < cell) == ((home[some] + cell) % 2 == 0)
                            some, inside = some[inside | visits], inside[inside | visits]
                        else:
                            inside = np.zeros(len(some), bool)
                        taken = part.take(pa.array(rows[some]))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), first + cell), pa.int32()), pa.array(~inside),
                                                          taken.column("word"), taken.column("n")], ["cell", "visitor", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "cell int, visitor boolean, word string, n long")


def _count_bits(points: np.ndarray) -> np.ndarray:
    """Letter counts up to 3 as three rows of 64 bits: is there one of a letter, a second, a third?

    Bits that differ add up to the distance of the counts, or less where a letter is more frequent.
    """
    return np.array([np.packbits(points > n, axis=1).view(np.uint64)[:, 0] for n in range(3)])


def _candidates(points: np.ndarray, others: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a point and another one that may be within its reach, found in boxes that shrink around the points."""
    bits, other_bits = _count_bits(points), _count_bits(others)
    boxes = [(np.arange(len(points)), np.arange(len(others)))]
    while boxes:
        inside, near = boxes.pop()
        # A box lacks bits that none of its points has, and demands those that all of them have.
        low, high = (f.reduce(bits[:, inside], axis=1)[:, None] for f in (np.bitwise_and, np.bitwise_or))
        found = other_bits[:, near]
        near = near[np.bitwise_count((low & ~found) | (found & ~high)).sum(axis=0) <= reach[near]]
        if not len(near):
            continue
        if len(inside) > LEAF_WORDS and (low != high).any():
            place, cut = _split(points[inside])
            below = points[inside, place] <= cut
            boxes += [(inside[below], near), (inside[~below], near)]
            continue
        step = max(1, PAIRS_AT_ONCE // len(inside))
        for at in range(0, len(near), step):
            some = near[at:at + step]
            apart = sum(np.bitwise_count(x[inside][:, None] ^ y[some]) for x, y in zip(bits, other_bits, strict=True))
            a, b = np.nonzero(apart <= reach[some])
            yield inside[a], some[b]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a word into another one."""
    if len(a) > len(b):
        a, b = b, a
    same = len(os.path.commonprefix((a, b)))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def _near_words(group: pa.Table) -> pa.Table:
    """(word, other, other_n), both ways round, for the near words of two blocks."""
    own, low, high = (group.column(c).to_numpy() for c in ("own", "low", "high"))
    words, n = np.array(group.column("word").to_pylist(), object), group.column("n").to_numpy()
    a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
    pairs = []
    if len(a) and len(b):
        lengths = np.array([len(w) for w in words])
        reach = 2 - np.abs(lengths[b] - lengths[a[0]])
        # One edit leaves the first or the last half of the shorter word as it is.
        half = (lengths[a[0]] - 1) // 2
        heads = np.array([hash(w[:half]) for w in words])
        tails = np.array([hash(w[len(w) - half:]) for w in words])
        for x, y in _candidates(letter_counts(words[a].tolist()), letter_counts(words[b].tolist()), reach):
            x, y = a[x], b[y]
            wanted = (heads[x] == heads[y]) | (tails[x] == tails[y])
            if low[0] == high[0]:
                wanted &= x < y
            pairs += [(i, j) for i, j in zip(x[wanted].tolist(), y[wanted].tolist(), strict=True) if one_edit_apart(words[i], words[j])]
    one, other = np.array([*pairs, *((j, i) for i, j in pairs)], np.int64).reshape(-1, 2).T
    return pa.table({"word": pa.array(words[one], pa.string()), "other": pa.array(words[other], pa.string()), "other_n": n[other]})


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that forms lead to. A form is at least twice as common, so paths are short."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(words: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Find each word's more common spelling.

    ``words`` has word and n, and counts of a repeated word add up. Returns (word, form, root, n, n_near,
    form_n) for each word of at least ``min_letters`` that occurs ``min_occurrences`` times: ``n_near`` other such
    words are one letter away, ``form`` is the most common of them (on a tie the first in
    code point order) if it is at least twice as common, and ``root`` is the last word that forms lead
    to, or the word itself. Null words are left out. No words give no rows.
    """
    known = stored(words.groupBy("word").agg(F.sum("n").alias("n")).where(
        (F.char_length("word") >= min_letters) & (F.col("n") >= min_occurrences)), "spelling-words")
    met = with_meetings(stored(_placed(known), "spelling-cells"), "word", BLOCK_WORDS)
    # Few bytes take long to compare, so meetings are spread over all tasks, whatever their size.
    pairs = met.repartition(chunk_count(words.sparkSession), *MEETING).groupBy(*MEETING).applyInArrow(
        _near_words, "word string, other string, other_n long")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = stored(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "spelling-near-words")
    common = known.join(near, "word", "left").withColumn("is_form", -F.col("best.less") >= FORM_RATIO * F.col("n"))
    judged = stored(common.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(F.col("is_form"), F.col("best.form")).alias("form"),
                                  F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")), "spelling-forms")
    return judged.join(_followed(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

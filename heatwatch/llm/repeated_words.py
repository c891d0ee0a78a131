"""Remove word sequences that occur elsewhere in the corpus, found with suffix automata.

Phrases that may hold repeated sequences are dealt out in shards by their trigger
(see ``repeats``). A task builds the suffix automaton of a shard's phrases, counts
at each state how often its strings occur, and streams the phrases through it:
after every word, the longest suffix that occurs more than once is the matching
statistic that decides whether a window is repeated. Shards travel to the tasks by
shuffle, not from the driver, because together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.repeats import Units, covered, repeated_ranges, with_row_key
from heatwatch.llm.text_arrays import BYTE_CODES, RangeHashes, slices, text_bytes, word_bounds

WINDOW_WORDS = 35
TRIGGER_WORDS = 7


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends, words = word_bounds(data, offsets)
    return RangeHashes(BYTE_CODES[data]).of(starts, ends), words


WORDS = Units(read=_words, codes=lambda words: words)


class SuffixAutomaton:
    """All substrings of a set of sequences, with the number of places where each occurs."""

    def __init__(self) -> None:
        self.moves: list[dict] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.counts = [0]

    def _copy(self, state: int, before: int, symbol: int) -> int:
        """Split off the strings of ``state`` that ``before`` and ``symbol`` spell."""
        copy = len(self.moves)
        self.moves.append(self.moves[state].copy())
        self.links.append(self.links[state])
        self.lengths.append(self.lengths[before] + 1)
        self.counts.append(0)
        self.links[state] = copy
        while before >= 0 and self.moves[before].get(symbol) == state:
            self.moves[before][symbol] = copy
            before = self.links[before]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        known = self.moves[last].get(symbol)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._copy(known, last, symbol)
        state = len(self.moves)
        self.moves.append({})
        self.links.append(0)
        self.lengths.append(self.lengths[last] + 1)
        self.counts.append(0)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.links[last]
        if last >= 0:
            known = self.moves[last][symbol]
            fits = self.lengths[known] == self.lengths[last] + 1
            self.links[state] = known if fits else self._copy(known, last, symbol)
        return state

    def add(self, sequence: list[int], copies: int = 1) -> None:
        state = 0
        for symbol in sequence:
            state = self._extend(state, symbol)
            self.counts[state] += copies

    def repeated_lengths(self) -> np.ndarray:
        """For each state, the length of its longest suffix that occurs more than once."""
        order = np.argsort(self.lengths, kind="stable").tolist()
        counts, links = self.counts.copy(), self.links
        for state in reversed(order[1:]):
            counts[links[state]] += counts[state]
        longest = [0] * len(order)
        for state in order[1:]:
            longest[state] = self.lengths[state] if counts[state] > 1 else longest[links[state]]
        return np.array(longest)

    def states(self, sequence: list[int]) -> list[int]:
        """The state after each symbol of a sequence that was added."""
        state, out = 0, []
        for symbol in sequence:
            state = self.moves[state][symbol]
            out.append(state)
        return out


def repeated_windows(phrases: list[bytes], copies: np.ndarray, window: int = WINDOW_WORDS) -> list[np.ndarray]:
    """For each phrase of word hashes, which of its windows occur more than once in all of them."""
    sequences = [np.frombuffer(p, np.uint64).tolist() for p in phrases]
    automaton = SuffixAutomaton()
    for sequence, times in zip(sequences, copies.tolist(), strict=True):
        automaton.add(sequence, times)
    longest = automaton.repeated_lengths()
    return [longest[automaton.states(sequence)][window - 1:] >= window for sequence in sequences]


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word covered by 35 consecutive words that also start anywhere else.

    Returns (doc_id, text, n_words, n_removed) for each row: ``text`` has the words
    that are left, joined by one space. All places of a repeated sequence lose it,
    and what repeats is judged on the texts as given. A null or empty text has no
    words. Repeated rows repeat each other's words, so both lose them.
    """
    keyed = with_row_key(docs)
    ranges = repeated_ranges(keyed, WORDS, WINDOW_WORDS, TRIGGER_WORDS, repeated_windows, "repeated-words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, words = word_bounds(data, offsets) if len(data) else (offsets[:0],) * 2 + (offsets,)
            raw, texts, removed = data.tobytes(), [], []
            for first, last, found in zip(words, words[1:], part.column("ranges").to_pylist(), strict=False):
                gone = covered(found, last - first)
                removed.append(int(gone.sum()))
                left = np.flatnonzero(~gone) + first
                texts.append(b" ".join([raw[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist(),
                                                                 strict=True)]).decode())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(words), pa.int64()),
                pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return (keyed.join(ranges, "row_key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the words that are left."""
    cleaned = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def cut_repeated_words(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated word sequences; all rows and columns stay.

    What is left of a text keeps its layout, with a line break for each cut.
    """
    ranges = repeated_ranges(with_row_key(docs), WORDS, WINDOW_WORDS, TRIGGER_WORDS, repeated_windows, "repeated-words")
    # Longer than any name in the table, so that no column is lost.
    name = max(docs.columns, key=len)
    key, found_in = f"{name}_key", f"{name}_ranges"
    marked = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text")).join(ranges.toDF(key, found_in), key, "left").drop(key)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            for i, found in enumerate(part.column(found_in).to_pylist()):
                if found:
                    data, offsets = text_bytes(pa.array([texts[i]]))
                    starts, ends, _ = word_bounds(data, offsets)
                    edges = np.flatnonzero(np.diff(np.concatenate([[1], covered(found, len(starts)), [1]]).astype(np.int8)))
                    texts[i] = b"\n".join(data[starts[a]:ends[b - 1]].tobytes() for a, b in
                                          zip(edges[::2], edges[1::2], strict=True)).decode()
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).drop_columns(found_in)

    return marked.mapInArrow(cut, docs.schema)

"""Remove byte sequences that occur elsewhere in the corpus, by prefix-free parsing.

Rolling-hash triggers cut the corpus into phrases that overlap by one byte less
than a window (see ``repeats``). The distinct phrases are the dictionary, and the
places where they occur are the parse. Because of the overlap no window crosses a
phrase, so the suffix array of the dictionary, weighted by how often the parse uses
each phrase, holds all windows of the corpus in its order: equal windows are
neighbours. Text that repeats often adds to the parse alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.repeats import Units, covered, repeated_ranges, with_row_key
from heatwatch.llm.text_arrays import BYTE_CODES, slices, text_bytes

WINDOW_BYTES = 200
TRIGGER_BYTES = 32

BYTES = Units(read=text_bytes, codes=lambda data: BYTE_CODES[data])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal ranks, in the order of the keys."""
    order = np.argsort(keys)
    steps = np.zeros(len(keys), np.uint64)
    steps[1:] = keys[order][1:] != keys[order][:-1]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(steps, dtype=np.uint64)
    return ranks


def window_ranks(data: np.ndarray, window: int = WINDOW_BYTES) -> np.ndarray:
    """The rank of the window at every byte in lexicographic order, by doubling sorted prefixes."""
    view = np.concatenate([data, np.zeros(window, np.uint8)])
    size = min(4, window)
    keys = np.zeros(len(data), np.uint64)
    for i in range(size):
        keys = (keys << np.uint64(8)) | view[i:i + len(data)]
    ranks = _ranks(keys)
    while size < window:
        step = min(size, window - size)
        # Past the end there is nothing to compare; such places start no whole window.
        later = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)])[:len(ranks)]
        ranks = _ranks((ranks << np.uint64(32)) | later)
        size += step
    return ranks


def repeated_windows(phrases: list[bytes], copies: np.ndarray, window: int = WINDOW_BYTES) -> list[np.ndarray]:
    """For each phrase, which of its windows occur more than once in all phrases and their copies."""
    sizes = np.array([len(p) for p in phrases])
    ranks = window_ranks(np.frombuffer(b"".join(phrases), np.uint8), window)
    ends = np.cumsum(sizes)
    whole = np.concatenate([np.arange(end - size, end - window + 1) for size, end in zip(sizes, ends, strict=True)])
    owner = np.repeat(np.arange(len(sizes)), sizes - window + 1)
    times = np.bincount(ranks[whole].astype(np.int64), weights=copies[owner])
    repeated = times[ranks[whole].astype(np.int64)] > 1
    return np.split(repeated, np.cumsum(sizes - window + 1)[:-1])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    Returns (doc_id, content, n_bytes, n_removed, n_spans) for each row: ``content``
    has the UTF-8 bytes that are left, which may cut a character, and a span is a run
    of removed bytes. All places of a repeated string lose it, and what repeats is
    judged on the texts as given. A null text is an empty one. Repeated rows repeat
    each other's bytes, so both lose them.
    """
    keyed = with_row_key(docs)
    ranges = repeated_ranges(keyed, BYTES, WINDOW_BYTES, TRIGGER_BYTES, repeated_windows, "repeated-bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            contents, removed, spans = [], [], []
            for first, last, found in zip(offsets, offsets[1:], part.column("ranges").to_pylist(), strict=False):
                gone = covered(found, last - first)
                contents.append(data[first:last][~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(contents, pa.binary()), pa.array(np.diff(offsets), pa.int64()),
                pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    return (keyed.join(ranges, "row_key", "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of the bytes that are left."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))

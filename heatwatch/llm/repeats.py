"""Find every window of a fixed length that occurs more than once in a corpus.

A corpus is parsed into phrases. The least rolling hash inside a window is its
trigger, and neighbouring windows with the same trigger make one phrase. Equal
windows have equal triggers and the same place relative to them, whatever
surrounds them, so:

* a trigger that occurs once belongs to windows that occur once, and is dropped;
* where all phrases of a trigger are equal, all their windows are repeated;
* other phrases are gathered by trigger, each distinct one once with its number
  of copies, and a matcher finds which of their windows are repeated.

A trigger can lie in a line that very many documents share, each with other text
around it. Windows of such triggers are counted one by one, which deals them
out evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.storage import stored
from heatwatch.llm.text_arrays import RangeHashes, slices
from heatwatch.session import chunk_count

# Distinct phrases of one trigger that are matched together: a few megabytes of text at most.
# Windows of larger groups are counted.
GROUP_PHRASES = 8000
MATCHED_BYTES = 1 << 20


@dataclass(frozen=True)
class Units:
    """What a text is a sequence of, such as bytes or words."""

    # A text column's content as one array of units, and the offsets of each row's units.
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    # 64-bit hashes of units.
    codes: Callable[[np.ndarray], np.ndarray]


# Phrases and their copies: for each phrase, which of its windows occur more than once.
Matcher = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


def with_row_key(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row_key): rows that differ in either have keys of their own."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - size + reach], values[size - reach:]) if reach < size else values


def phrases(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, trigger and content hash of each phrase."""
    rows = np.flatnonzero(np.diff(offsets) >= window)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = RangeHashes(codes)
    grams = hashes.every(gram)
    triggers = sliding_least(grams, window - gram + 1)
    steps = np.zeros(len(triggers) + 1, np.int8)
    steps[offsets[rows]] += 1
    steps[offsets[rows + 1] - window + 1] -= 1
    begins = np.ones(len(triggers), bool)
    begins[1:] = (triggers[1:] != triggers[:-1]) | (grams[:len(triggers) - 1] == triggers[:-1])
    begins[offsets[rows]] = True
    starts = np.flatnonzero(begins & (np.cumsum(steps[:-1], dtype=np.int8) > 0))
    row = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(triggers)), offsets[row + 1] - window + 1)
    return row, starts - offsets[row], stops - starts, triggers[starts], hashes.of(starts, stops + window - 1)


def repeated_ranges(docs: DataFrame, units: Units, window: int, gram: int, matcher: Matcher, job: str) -> DataFrame:
    """(row_key, ranges): the ranges of units that repeated windows cover, for rows that have any.

    ``docs`` comes from ``with_row_key``. Ranges of a row may overlap.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            content, offsets = units.read(part.column("text"))
            row, first, windows, trigger, content = phrases(units.codes(content), offsets, window, gram)
            yield pa.RecordBatch.from_arrays([
                pa.array(trigger.view(np.int64)), pa.array(content.view(np.int64)),
                part.column("row_key").take(pa.array(row)), pa.array(first, pa.int32()),
                pa.array(windows, pa.int32())], ["trigger", "content", "row_key", "first", "windows"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            content, offsets = units.read(part.column("text"))
            out = [{**phrase, "units": content[at + phrase["first"]:
                                               at + phrase["first"] + phrase["windows"] + window - 1].tobytes()}
                   for at, asked in zip(offsets, part.column("asked").to_pylist(), strict=False) for phrase in asked]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("trigger", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("many", pa.bool_()),
                ("units", pa.binary())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= MATCHED_BYTES and row["trigger"] != held[-1]["trigger"]:
                    yield matched(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["units"])
        if held:
            yield matched(held)

    def matched(rows: list[dict]) -> pa.RecordBatch:
        found = matcher([r["units"] for r in rows], np.array([r["copies"] for r in rows]))
        out = []
        for r, repeated in zip(rows, found, strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
            out += [{"trigger": r["trigger"], "content": r["content"], "begin": int(a), "end": int(b)}
                    for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("trigger", pa.int64()), ("content", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())]))

    def each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "units"):
            hashes = [RangeHashes(units.codes(np.frombuffer(content, unit_type))).every(window)
                      for content in part.column("units").to_pylist()]
            sizes = np.array([len(h) for h in hashes])
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            begin = np.concatenate([np.arange(n) for n in sizes])
            yield pa.RecordBatch.from_arrays([
                *(part.column(c).take(owner) for c in ("trigger", "content", "copies")),
                pa.array(begin, pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))],
                ["trigger", "content", "copies", "begin", "hash"])

    unit_type = units.read(pa.array([""]))[0].dtype
    places = docs.select("row_key", "text").mapInArrow(
        parse, "trigger long, content long, row_key long, first int, windows int")
    groups = places.groupBy("trigger").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").drop("n")
    # As a table of its own it leaves Spark free to split a trigger with very many phrases.
    held = stored(places.join(stored(groups, f"{job}-triggers"), "trigger"), f"{job}-phrases")
    mixed = held.where("mixed")
    distinct = mixed.groupBy("trigger", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "windows")).alias("at"))
    distinct = stored(distinct.select("trigger", "content", "copies", "at.*"), f"{job}-distinct")
    large = distinct.groupBy("trigger").agg((F.count("*") > GROUP_PHRASES).alias("many"))
    asked = distinct.join(large, "trigger").groupBy("row_key").agg(
        F.collect_list(F.struct("trigger", "content", "copies", "many", "first", "windows")).alias("asked"))
    texts = stored(docs.join(asked, "row_key").select("text", "asked").mapInArrow(
        read, "trigger long, content long, copies long, many boolean, units binary"), f"{job}-texts")
    found = (texts.where("not many").repartition(chunk_count(docs.sparkSession), "trigger")
             .sortWithinPartitions("trigger").mapInArrow(match, "trigger long, content long, begin int, end int"))
    single = texts.where("many").mapInArrow(
        each_window, "trigger long, content long, copies long, begin int, hash long")
    twice = single.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    counted = single.join(twice, "hash").select("trigger", "content", "begin", (F.col("begin") + 1).alias("end"))
    partly = mixed.join(found.union(counted), ["trigger", "content"]).select(
        "row_key", (F.col("first") + F.col("begin")).alias("start"),
        (F.col("first") + F.col("end") + window - 1).alias("stop"))
    whole = held.where("not mixed").select(
        "row_key", F.col("first").alias("start"), (F.col("first") + F.col("windows") + window - 1).alias("stop"))
    return whole.union(partly).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def covered(ranges: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` units the ranges cover."""
    steps = np.zeros(size + 1, np.int64)
    for r in ranges or ():
        steps[r["start"]] += 1
        steps[r["stop"]] -= 1
    return np.cumsum(steps[:-1]) > 0

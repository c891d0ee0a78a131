"""Token ids of a corpus as directly addressable codes on disk.

An id is split into chunks of 8 bits. Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that need one, and so on. A bitmap per
level marks the ids that continue, and a rank directory counts the marks before
every 512th id, so any id is found by its position without decoding others.

Page layout (little endian): uint32 number of levels; per level a uint64 number
of chunks; then per level the chunks, the bitmap (one bit a chunk, lowest bit
first) and the uint32 rank directory. The last level has no ids that continue,
so it has neither bitmap nor directory.

Pages are rows of a Parquet folder. Spark's writer commits the folder as a
whole, on any store and after lost executors, and a reader opens single pages.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwatch.llm.bpe import ENCODE_BYTES, codec, default_tokenizer
from heatwatch.llm.text_arrays import slices, text_bytes
from heatwatch.session import chunk_count, job_dir

CHUNK_BITS = 8
RANK_STEP = 512
PAGE_TOKENS = 1 << 18
END_OF_DOCUMENT = 2

PAGE_SCHEMA = ("part int, page int, page_start long, page_tokens long, "
               "doc_ids array<bigint>, lengths array<int>, codes binary")


def pack(ids: np.ndarray) -> bytes:
    """The page of codes for ``ids`` (unsigned, up to 32 bits)."""
    rest, sizes, blocks = ids.astype(np.uint32), [], []
    while True:
        sizes.append(len(rest))
        blocks.append((rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes())
        rest = rest >> np.uint32(CHUNK_BITS)
        goes_on = rest > 0
        if not goes_on.any():
            break
        marks = np.concatenate([[0], np.cumsum(goes_on)])
        blocks.append(np.packbits(goes_on, bitorder="little").tobytes())
        blocks.append(marks[:-1:RANK_STEP].astype("<u4").tobytes())
        rest = rest[goes_on]
    return struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes) + b"".join(blocks)


class Page:
    """Reads ids of a packed page by position."""

    def __init__(self, codes: bytes):
        levels = struct.unpack_from("<I", codes)[0]
        sizes = struct.unpack_from(f"<{levels}Q", codes, 4)
        at, self._levels = 4 + 8 * levels, []
        for number, size in enumerate(sizes):
            chunks = np.frombuffer(codes, np.uint8, size, at)
            at += size
            bitmap = ranks = None
            if number < levels - 1:
                bitmap = np.frombuffer(codes, np.uint8, -(-size // 8), at)
                at += len(bitmap)
                ranks = np.frombuffer(codes, "<u4", -(-size // RANK_STEP), at)
                at += 4 * len(ranks)
            self._levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``; reads nothing but their own codes."""
        out = np.zeros(max(0, stop - start), np.uint32)
        where = np.arange(len(out))
        for number, (chunks, bitmap, ranks) in enumerate(self._levels):
            if start >= stop:
                break
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(CHUNK_BITS * number)
            if bitmap is None:
                break
            block = start // RANK_STEP * RANK_STEP
            bits = np.unpackbits(bitmap[block // 8:-(-stop // 8)], bitorder="little")
            goes_on = bits[start - block:stop - block].astype(bool)
            start = int(ranks[block // RANK_STEP]) + int(bits[:start - block].sum())
            where = where[goes_on]
            stop = start + len(where)
        return out


def _page(part: int, page: int, start: int, doc_ids: list, lengths: list, ids: list) -> pa.RecordBatch:
    tokens = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.RecordBatch.from_pylist([{
        "part": part, "page": page, "page_start": start, "page_tokens": len(tokens),
        "doc_ids": doc_ids, "lengths": lengths, "codes": pack(tokens)}], schema=pa.schema([
            ("part", pa.int32()), ("page", pa.int32()), ("page_start", pa.int64()), ("page_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("codes", pa.binary())]))


def write_token_pages(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every text, end it with id 2, and write all ids in ascending doc_id order.

    Each part of the folder covers a range of doc_id. A null or empty text is
    the end id alone, a null doc_id comes first, and rows that share a doc_id
    follow each other in the order of their texts. An empty table makes no page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part = codec(tokenizer_path), TaskContext.get().partitionId()
        page = start = held = 0
        doc_ids, lengths, ids = [], [], []
        for batch in slices(batches, max_bytes=ENCODE_BYTES):
            tokens, offsets = pieces.encode(*text_bytes(batch.column("text")))
            ends = offsets[1:]
            ids.append(np.insert(tokens, ends, END_OF_DOCUMENT))
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += (np.diff(offsets) + 1).tolist()
            held += len(ids[-1])
            if held >= PAGE_TOKENS:
                yield _page(part, page, start, doc_ids, lengths, ids)
                page, start, held = page + 1, start + held, 0
                doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield _page(part, page, start, doc_ids, lengths, ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(chunk_count(docs.sparkSession), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, PAGE_SCHEMA)
     .write.parquet(path))


def read_token_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place and ids, read back from written pages: (doc_id, start, token_ids)."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    # One row for each part: its position is the sum of the parts before it.
    parts = pages.groupBy("part").agg(F.sum("page_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page, at = Page(row["codes"]), 0
                starts, ids = [], []
                for length in row["lengths"]:
                    starts.append(row["part_start"] + row["page_start"] + at)
                    ids.append(page.ids(at, at + length).astype(np.int32))
                    at += length
                offsets = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))],
                    ["doc_id", "start", "token_ids"])

    return (pages.join(parts, "part").select("part_start", "page_start", "doc_ids", "lengths", "codes")
            .mapInArrow(run, "doc_id long, start long, token_ids array<int>"))


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' ids as directly addressable codes, read them back, and sum them up."""
    path = job_dir(spark, "token-pages")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_pages(docs, path, tokenizer_path or default_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(ids) for ids in lists], pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_pages(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

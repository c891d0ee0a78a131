"""Score text quality by which examples help to compress a text.

Two zstandard dictionaries are built, from good and from bad labelled texts. A text
like the good ones is smaller when compressed with their dictionary. The difference
of the two sizes, relative to their sum, and how far the text shrinks at all are
turned into a probability by a logistic curve fitted on other labelled texts.

Texts are compressed in blocks, so that a dictionary counts as much at the end of a
long text as at its beginning.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2048
LEVEL = 3
DICTIONARY_BYTES = 64 << 10
# Labelled texts used for fitting, of each label at most, and how much of each.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 8192
GOOD_SCORE = 0.7
HELD_OUT_PARTS, HELD_OUT_PART = 4, 2


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-(_measures(texts, self.good, self.bad) @ np.array(self.weights))))


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def _compressed_bytes(text: bytes, dictionary: bytes) -> int:
    compress = _compressor(dictionary).compress
    return sum(len(compress(text[i:i + BLOCK_BYTES])) for i in range(0, len(text), BLOCK_BYTES))


def _measures(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Size difference, how far the text shrinks, its square and 1; an empty text is average in all."""
    out = np.zeros((len(texts), 4))
    for row, text in zip(out, texts, strict=True):
        if text:
            a, b = _compressed_bytes(text, good), _compressed_bytes(text, bad)
            shrunk = np.log((a + b) / (2 * len(text)))
            row[:3] = 20 * (b - a) / (a + b), shrunk, shrunk * shrunk
        row[3] = 1
    return out


def _dictionary(texts: list[bytes]) -> bytes:
    samples = [t[i:i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: use it as it is
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit(texts: list[str], good: list[bool]) -> QualityModel:
    """Build dictionaries from every other text and calibrate on the rest.

    Without texts of both labels nothing can be told apart, and every score is 0.5.
    """
    if len(set(good)) < 2:
        return QualityModel(b"\n" * 8, b"\n" * 8, (0.0,) * 4)
    data, labels = [t.encode() for t in texts], np.array(good)
    chosen = {label: [t for t, g in zip(data, good, strict=True) if g == label] for label in (True, False)}
    dictionaries = [_dictionary(chosen[label][::2]) for label in (True, False)]
    rest = [(t, label) for label in (True, False) for t in chosen[label][1::2] or chosen[label]]
    measures = _measures([t for t, _ in rest], *dictionaries)
    labels = np.array([label for _, label in rest], float)
    # Both labels weigh the same: how often they were labelled says little about other texts.
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights = np.zeros(measures.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        slope = measures.T @ (share * (labels - chance)) - 0.1 * weights
        curve = (measures * (share * chance * (1 - chance))[:, None]).T @ measures + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return QualityModel(*dictionaries, tuple(float(w) for w in weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """(good, text): a part of up to 2000 texts of each label; texts and parts are chosen by their hash."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col(label) == 1).alias("good"), F.xxhash64("doc_id").alias("at"))
    # Each label keeps one id in each of 2000 cells, so the table to broadcast has 4000 rows at most.
    chosen = marked.groupBy("good", F.pmod("at", F.lit(SAMPLE_TEXTS)).alias("cell")).agg(
        F.min_by("doc_id", "at").alias("doc_id")).select("doc_id", "good")
    # The part may begin anywhere, so that a model doesn't learn from beginnings alone.
    starts = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    part = F.substr("text", (F.pmod(F.xxhash64("text"), starts) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    return (docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("good", part.alias("text"))
            .orderBy("good", "text").limit(2 * SAMPLE_TEXTS))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row, from its whole text; a null text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_PARTS == HELD_OUT_PART


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(F.col("doc_id")))
    sample = labelled_sample(docs, labels).collect()
    scored = score_quality(docs, fit([r.text for r in sample], [r.good for r in sample]))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))

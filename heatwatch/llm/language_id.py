"""Predict the language of documents with a string kernel.

Two texts are as similar as the share of character n-grams, one to four bytes long,
that both have (a blended spectrum of presences). A bounded sample of labelled texts
gives the landmarks of a Nyström approximation: a text becomes the vector of its
similarities to them, whitened by the landmarks' own similarities. Kernel ridge
regression then fits one score for each language against the rest. Texts are scored in
batches, as two matrix products.

N-grams are counted as present in one of 4096 hashed places. A long text would fill
them all, whatever its language, so texts are scored in blocks no longer than the texts
that the model is fitted on, and the scores of all blocks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.text_arrays import slices, text_bytes

GRAM_BYTES = (1, 2, 3, 4)
PLACES = 4096
# The model is fitted on this many texts of each language at most, the same ones each time.
# With many languages each has fewer, so that all are learnt from about as many texts in total.
SAMPLE_TEXTS = 400
ALL_SAMPLE_TEXTS = 80_000
SAMPLE_CHARS = 2000
LANDMARKS = 256
RIDGE = 1e-3
HELD_OUT_PARTS = 5
BLOCKS_PER_PRODUCT = 4096

UNDETERMINED = "und"


def presences(column: pa.Array) -> np.ndarray:
    """For each text, which hashed n-grams it has: one row of unit length."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    out = np.zeros((len(column), PLACES), np.float32)
    padded = np.concatenate([data, np.zeros(max(GRAM_BYTES), np.uint8)]).astype(np.uint32)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    left = offsets[1:][row] - np.arange(len(data))
    grams = np.zeros(len(data), np.uint32)
    for i in range(max(GRAM_BYTES)):
        grams = (grams << np.uint32(8)) | padded[i:i + len(data)]
        if i + 1 in GRAM_BYTES:
            place = ((grams + np.uint32(i)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            inside = left > i
            out[row[inside], place[inside]] = 1
    return out / np.maximum(np.sqrt(out.sum(axis=1, keepdims=True)), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of texts for each language: ``presences @ landmarks @ weights``, plus the last weight."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 that add up to 1 for each text."""
        if not self.languages:
            return np.zeros((len(column), 0))
        raw = (presences(column) @ self.landmarks) @ self.weights[:-1] + self.weights[-1]
        raised = np.exp(8 * (raw - raw.max(axis=1, keepdims=True)))
        return raised / raised.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit on a sample of labelled texts. Without any, the model knows no language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((PLACES, 0)), np.zeros((1, 0)))
    labels_of = np.array(labels)
    chosen = np.argsort(labels_of, kind="stable")[np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int)]
    landmarks = presences(pa.array([texts[i] for i in chosen]))
    # Whitening by the inverse root of the landmarks' kernel makes dot products approximate the kernel.
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])
    # Languages count alike, however many of the texts are theirs.
    share = {language: 1 / count for language, count in zip(*np.unique(labels_of, return_counts=True), strict=True)}
    products, goals = RIDGE * np.eye(root.shape[1] + 1), np.zeros((root.shape[1] + 1, len(languages)))
    for at in range(0, len(texts), BLOCKS_PER_PRODUCT):
        some = labels_of[at:at + BLOCKS_PER_PRODUCT]
        mapped = presences(pa.array(texts[at:at + BLOCKS_PER_PRODUCT])) @ landmarks.T @ root
        mapped = np.hstack([mapped, np.ones((len(some), 1))])
        weighted = mapped * np.array([share[label] for label in some])[:, None]
        products += mapped.T @ weighted
        goals += weighted.T @ (some[:, None] == np.array(languages))
    weights = np.linalg.solve(products, goals)
    weights = np.vstack([root @ weights[:-1], weights[-1:]])
    return LanguageModel(languages, landmarks.T.astype(np.float32), weights.astype(np.float32))


def labelled_sample(docs: DataFrame, label: Column) -> DataFrame:
    """(label, text): a part of up to 400 texts for each label; texts and parts are chosen by their hash.

    With more than 200 labels each has an equal part of 80,000 texts, and one at least.
    """
    labels = docs.select(label.cast("string").alias("label")).where("label is not null").distinct().count()
    texts = max(1, min(SAMPLE_TEXTS, ALL_SAMPLE_TEXTS // max(labels, 1)))
    # The part may begin anywhere, so that a model doesn't learn from beginnings alone.
    starts = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    part = F.substr("text", (F.pmod(F.xxhash64("text"), starts) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    cut = docs.select(label.cast("string").alias("label"), part.alias("text"))
    cut = cut.where("label is not null and text rlike '\\\\p{L}'").withColumn("at", F.xxhash64("text"))
    # Texts are dealt into as many cells as are wanted and each cell keeps one, before anything is shuffled.
    cells = cut.groupBy("label", F.pmod("at", F.lit(texts)).alias("cell")).agg(F.min_by("text", "at").alias("text"))
    return cells.select("label", "text").orderBy("label", "text")


def _blocks(text: str | None) -> list[str]:
    """The text in equal blocks of at most 2000 characters, without those that have no letter."""
    if not text:
        return []
    size = -(-len(text) // -(-len(text) // SAMPLE_CHARS))
    return [block for at in range(0, len(text), size) if any(map(str.isalpha, block := text[at:at + size]))]


def _mean_scores(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's scores, averaged over its blocks, and how many blocks it has."""
    blocks = [_blocks(text) for text in texts]
    counts = np.array([len(b) for b in blocks])
    owner = np.repeat(np.arange(len(texts)), counts)
    flat = [block for b in blocks for block in b]
    total = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(flat), BLOCKS_PER_PRODUCT):
        part = slice(at, at + BLOCKS_PER_PRODUCT)
        np.add.at(total, owner[part], model.scores(pa.array(flat[part], pa.string())))
    return total / np.maximum(counts, 1)[:, None], counts


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language. On a tie the language that comes first is predicted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1 << 20):
            for at in range(0, part.num_rows, 4096):
                rows = part.slice(at, 4096)
                scores, blocks = _mean_scores(model, rows.column("text").to_pylist())
                known = (blocks > 0) & bool(model.languages)
                best = scores.argmax(axis=1) if model.languages else np.zeros(len(blocks), int)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]),
                    pa.array([float(s[b]) if k else 0.0 for s, b, k in zip(scores, best, known, strict=True)])],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_PARTS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sample = labelled_sample(docs.where(~_held_out(F.col("doc_id"))), F.col("lang")).collect()
    model = fit([r.text for r in sample], [r.label for r in sample])
    return predict_languages(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

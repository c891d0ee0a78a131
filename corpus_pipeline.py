"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept. ``run`` writes every stage's result as Parquet in the shared folder, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import bpe, decontamination, line_rules, near_duplicates, repeated_words
from heatwatch.llm.storage import stored


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Let n_chars follow a text that was cut."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, without common lines."""
    return _with_lengths(line_rules.keep_documents_that_pass(spark, docs, data_dir))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that repeat elsewhere."""
    return _with_lengths(repeated_words.cut_repeated_words(spark, docs, data_dir))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, token_ids) of every document."""
    return bpe.encode(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", near_duplicates.keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

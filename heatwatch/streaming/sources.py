"""Streaming sources over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_parquet(spark: SparkSession, folder: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``.

    Files are picked up in modification order; ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet``, be it one file or a folder of files.

    A stream takes a plain path for a folder; a pattern matches a file as well.
    """
    return stream_parquet(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}", schema)


def run_available(writer, checkpoint: str, timeout: float | None = None):
    """Start a stream that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query

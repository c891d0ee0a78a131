"""Reading the observation tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, keeping only the declared columns.

    Selecting the declared columns lets Catalyst prune the scan to whatever a
    job really uses.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields])

"""Intermediate tables of long jobs, kept on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatwatch.session import job_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return the written table.

    Lost executors then cost no more than the tasks they ran, the steps before
    are not computed again, and joins see the table's true size.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""JSON staging files between the extract, transform and load steps.

Staging is written as JSON Lines (one record per line), which splits across
tasks, keeps non-ASCII text unescaped, and can be read back with a declared
schema. Times keep microseconds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heatwatch.schemas import STAGED

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": NTZ_FORMAT, "ignoreNullFields": "false"}


class MissingInputError(FileNotFoundError):
    """A staged input that a step needs is absent."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, using only the public reader API (lists files, reads nothing)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_json_batch(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "overwrite", rebalance: bool = True) -> None:
    """Write (by default replace) a staging folder as JSON Lines.

    With ``rebalance`` (the default) rows are regrouped by the partition
    columns first; pass ``False`` to keep an ordering the caller arranged.
    """
    if partition_by and rebalance:
        # Few files per folder; AQE splits an oversized (skewed) partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_batch(spark: SparkSession, path: str, schema: StructType = STAGED,
                    missing_ok: bool = False) -> DataFrame | None:
    """Read a staging folder with a declared schema.

    A missing folder raises ``MissingInputError`` unless ``missing_ok``, in
    which case ``None`` is returned and the caller skips its load.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return None
        raise MissingInputError(f"staged input not found: {path}")
    df = spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
    return df.select(*[f.name for f in schema.fields])


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read staged records and let Spark infer the types from all of them.

    Integers and decimals in one field widen to double.
    """
    return spark.read.json(path)

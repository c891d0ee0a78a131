"""History and snapshot targets: Parquet folders or JDBC tables.

History is append-only; the snapshot is replaced wholesale on every
non-empty load. Rows are always written by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from heatwatch.schemas import HISTORY, HISTORY_COLUMNS, SNAPSHOT, SNAPSHOT_COLUMNS
from heatwatch.sources.staging import JSON_OPTIONS, path_exists
from heatwatch.sources.versions import publish, read_current


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if none exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_target(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def largest_id(spark: SparkSession, path: str) -> int:
    """Largest id stored in a history target (0 when empty or absent)."""
    if not path_exists(spark, path):
        return 0
    row = spark.read.parquet(path).agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def append_history(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows to the history target by column name; never truncates."""
    ensure_table(spark, path, HISTORY)
    rows.select(*HISTORY_COLUMNS).write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                         sort_by: list[str] | None = None) -> None:
    """Write ``df`` by folders, replacing only those folders that it has rows for."""
    # Rebalancing on the partition columns gives each folder few files; AQE
    # still splits a partition that one hot run would make too large.
    df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    if fmt == "json":
        writer.options(**JSON_OPTIONS).json(path)
    else:
        writer.parquet(path)


def overwrite_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> bool:
    """Replace the snapshot with ``rows``; an empty batch keeps the old snapshot.

    Readers see the old snapshot until the new one is complete. Returns whether it was replaced.
    """
    batch = rows.select(*SNAPSHOT_COLUMNS)
    if batch.isEmpty():
        return False
    publish(batch, path)
    return True


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot; empty before the first load."""
    return read_current(spark, path, SNAPSHOT)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, split into parallel range reads when a numeric
    partition column (such as ``id``) and its bounds are given."""
    options = dict(properties or {})
    options.setdefault("preferTimestampNTZ", "true")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()


def append_history_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                        batch_size: int = 1000) -> None:
    """Append to a JDBC history table by column name (creating it if absent).

    Each task commits its own partition, so a retried job can append twice:
    JDBC appends are at-least-once.
    """
    (rows.select(*HISTORY_COLUMNS).write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).save())


def overwrite_snapshot_jdbc(rows: DataFrame, url: str, table: str,
                            properties: dict | None = None) -> bool:
    """Truncate and reload a JDBC snapshot table; an empty batch is skipped."""
    batch = rows.select(*SNAPSHOT_COLUMNS)
    if batch.isEmpty():
        return False
    (batch.write.format("jdbc").mode("overwrite").option("truncate", "true")
     .option("url", url).option("dbtable", table).options(**(properties or {})).save())
    return True

"""Tables that are replaced in one step, as a whole or part by part.

New rows are written completely into a folder of their own. Only then is a single small
file appended to the table's log, which names that folder as the newest load of the
parts it holds. Readers follow the log, so they see the old rows until that moment and the
new ones from then on. A write that fails leaves the table as it was. One writer at a time may
publish to a table. Folders that the log no longer needs stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from heatwatch.sources.staging import path_exists

LOG = "part string, load string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, f"{path}/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{path}/log")


def publish(rows: DataFrame, path: str, part: str | None = None) -> None:
    """Replace the table at ``path`` with ``rows``, or only those parts of it that ``rows`` has.

    ``part`` is the column that names the parts; it may not be null. ``rows`` may come from the table itself.
    """
    spark = rows.sparkSession
    newest = _log(spark, path).agg(F.max("load")).first()[0]
    load = f"{int(newest[:12]) + 1 if newest else 1:012d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/data/load={load}"
    if part is None:
        rows.write.parquet(folder)
        parts = spark.createDataFrame([("",)], "part string")
    else:
        rows.hint("rebalance", part).write.partitionBy(part).parquet(folder)
        parts = spark.read.schema(rows.schema).parquet(folder).select(F.col(part).cast("string").alias("part")).distinct()
    parts.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_current(spark: SparkSession, path: str, schema: StructType, part: str | None = None) -> DataFrame:
    """The rows published last, of each part if the table has parts; none before the first load."""
    log = _log(spark, path)
    if part is None:
        load = log.agg(F.max("load")).first()[0]
        return spark.read.schema(schema).parquet(f"{path}/data/load={load}") if load else spark.createDataFrame([], schema)
    if log.isEmpty():
        return spark.createDataFrame([], schema)
    newest = log.groupBy("part").agg(F.max("load").alias("load"))
    loads = StructType([*schema.fields]).add("load", StringType())
    rows = spark.read.schema(loads).parquet(f"{path}/data").withColumn("part", F.col(part).cast("string"))
    return rows.join(newest, ["load", "part"]).select(*schema.names)

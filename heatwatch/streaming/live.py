"""Live views kept current as history rows arrive.

The latest view is a streaming aggregation: per province, the maximum of
(timestamp, id, payload) — null timestamps compare lowest — so a late older
row never displaces a newer one and no province ever expires. Complete
mode republishes the whole (one row per province) view after each update,
so alerts that cleared disappear from the published set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null
from heatwatch.operators.dashboard import filter_locations
from heatwatch.sources.staging import path_exists
from heatwatch.streaming.sources import run_available

LIVE_COLUMNS = ["province", "id", "timestamp", "temperature", "humidity", "heat_level",
                "latitude", "longitude"]


def live_latest(history_stream: DataFrame) -> DataFrame:
    """Streaming latest view with the columns the live map needs."""
    payload = [c for c in LIVE_COLUMNS if c != "province"]
    newest = F.max(F.struct(F.col("timestamp").alias("_ts"), F.col("id").alias("_id"),
                            *[F.col(c) for c in payload])).alias("r")
    return history_stream.groupBy("province").agg(newest).select(
        "province", *[F.col(f"r.{c}").alias(c) for c in payload])


def publish_table(path: str):
    """``foreachBatch`` handler that replaces ``path`` with each complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def publish_alerts(path: str, threshold: float = EXTREME_HEAT_THRESHOLD,
                   names: list[str] | None = None):
    """``foreachBatch`` handler that republishes the full current alert set.

    ``names`` restricts the alerts to a selection of provinces (all by
    default); selection is applied to the latest rows, before the threshold.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (filter_locations(batch, names).filter(nan_to_null("temperature") >= F.lit(float(threshold)))
         .select("province", "temperature", "timestamp")
         .write.mode("overwrite").parquet(path))
    return write


def read_published(spark, path: str, schema) -> DataFrame:
    """A published table, or an empty one with ``schema`` before the first update."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_complete(result: DataFrame, handler, checkpoint: str, timeout: float | None = None):
    writer = result.writeStream.outputMode("complete").foreachBatch(handler)
    return run_available(writer, checkpoint, timeout)


def live_heat_alerts(history_stream: DataFrame, target: str, checkpoint: str,
                     names: list[str] | None = None, threshold: float = EXTREME_HEAT_THRESHOLD,
                     timeout: float | None = None):
    """Keep ``target`` holding the current alert set of the (selected) latest view."""
    return run_complete(live_latest(history_stream), publish_alerts(target, threshold, names),
                        checkpoint, timeout)

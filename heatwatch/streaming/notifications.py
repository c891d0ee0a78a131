"""One notification when a province enters extreme heat, and one when it leaves.

Each micro-batch starts from the provinces' latest rows after the batch before it, and writes its events and
the new latest rows into folders of its own number. A batch that runs again after a failure writes the
same folders again, so every event is published exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD
from heatwatch.operators.arrivals import alert_changes, became_latest, is_extreme
from heatwatch.sources.staging import path_exists
from heatwatch.streaming.sources import run_available

EVENTS = "id long, province string, event string, temperature double, timestamp timestamp_ntz"
_LATEST = "id long, province string, temperature double, timestamp timestamp_ntz, hot boolean"


def notify_changes(root: str, threshold: float = EXTREME_HEAT_THRESHOLD):
    """``foreachBatch`` handler that writes the batch's events under ``root``; rows must arrive in id order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = f"{root}/latest/batch_id={batch_id - 1}"
        known = spark.read.schema(_LATEST).parquet(before) if batch_id else spark.createDataFrame([], _LATEST)
        arrived = batch.select("id", "province", "temperature", "timestamp", is_extreme(threshold).alias("hot"))
        # Earlier rows have smaller ids, so they come first and cause no event of their own.
        rows = known.withColumn("arrived", F.lit(False)).unionByName(arrived.withColumn("arrived", F.lit(True)))
        latest = became_latest(rows)
        event = F.when(F.col("hot"), "raised").otherwise("cleared").alias("event")
        (alert_changes(latest).where("arrived").select("id", "province", event, "temperature", "timestamp")
         .write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}"))
        newest = latest.groupBy("province").agg(F.max(F.struct("id", "temperature", "timestamp", "hot")).alias("row"))
        (newest.select("row.id", "province", "row.temperature", "row.timestamp", "row.hot")
         .write.mode("overwrite").parquet(f"{root}/latest/batch_id={batch_id}"))

    return write


def heat_notifications(history_stream: DataFrame, root: str, threshold: float = EXTREME_HEAT_THRESHOLD,
                       timeout: float | None = None):
    """Publish the changes in all history rows that have arrived; goes on from where it stopped."""
    writer = history_stream.writeStream.foreachBatch(notify_changes(root, threshold))
    return run_available(writer, f"{root}/_checkpoint", timeout)


def read_events(spark, root: str) -> DataFrame:
    """All events published so far."""
    if not path_exists(spark, f"{root}/events"):
        return spark.createDataFrame([], EVENTS)
    return spark.read.schema(EVENTS).parquet(f"{root}/events").select("id", "province", "event", "temperature", "timestamp")

"""Evenly spaced hourly temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatwatch.functions import nan_to_null
from heatwatch.functions.times import local_hour, local_hour_start


def hourly_temperatures(history: DataFrame) -> DataFrame:
    """(province, hour, n, temperature, gap) for every hour from a province's first reading to its last.

    An hour without readings lies on the straight line between the hours with readings around it, and ``gap`` says how many
    such hours follow each other there. Rows without a province, time or temperature play no part.
    """
    usable = history.select("province", local_hour("timestamp").alias("at"), nan_to_null("temperature").alias("temperature")).dropna()
    # Readings become one row an hour before anything is ordered, however many a province has.
    read = usable.groupBy("province", "at").agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("temperature"))
    by_hour = Window.partitionBy("province").orderBy("at")
    spans = read.select("*", F.coalesce(F.lead("at").over(by_hour) - F.col("at"), F.lit(1)).alias("span"),
                        F.lead("temperature").over(by_hour).alias("next"))
    filled = spans.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("span") - 1)).alias("step"))
    is_read = F.col("step") == 0
    between = F.col("temperature") + (F.col("next") - F.col("temperature")) * F.col("step") / F.col("span")
    return filled.select(
        "province", local_hour_start(F.col("at") + F.col("step")).alias("hour"), F.when(is_read, F.col("n")).otherwise(0).alias("n"),
        F.when(is_read, F.col("temperature")).otherwise(between).alias("temperature"), F.when(is_read, 0).otherwise(F.col("span") - 1).alias("gap"))

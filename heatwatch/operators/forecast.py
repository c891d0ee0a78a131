"""Temperature forecasts from sums over the history.

A forecast is the usual temperature at that hour of the day, plus how much warmer than
usual the province has been lately. Readings count half as much with each day of age, and a
province with few recent ones leans on all provinces together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import nan_to_null

HALF_LIFE_HOURS = 24.0
# The recent readings of all provinces weigh as much as so many new ones of the province itself.
SHARED_READINGS = 3.0


def forecast_next_day(history: DataFrame, cut: dt.datetime | None = None) -> DataFrame:
    """(province, hour, predicted) for the 24 whole local hours that begin after ``cut``.

    Only readings up to ``cut`` are used, by default a day before the newest one. Provinces without any
    have no forecast, and so does an empty history.
    """
    cut = cut or history.agg(F.max("timestamp") - F.expr("INTERVAL 24 HOURS")).first()[0]
    at = F.lit(cut).cast("timestamp_ntz")
    known = history.select("province", "timestamp", nan_to_null("temperature").alias("temperature")).where(
        (F.col("timestamp") <= at) & F.col("temperature").isNotNull())
    by_hour = known.groupBy(F.hour("timestamp").alias("hour_of_day")).agg(F.avg("temperature").alias("usual"))
    age = F.timestamp_diff("SECOND", F.col("timestamp"), at) / 3600
    warmer = known.withColumn("hour_of_day", F.hour("timestamp")).join(F.broadcast(by_hour), "hour_of_day").select(
        "province", (F.col("temperature") - F.col("usual")).alias("excess"), F.pow(F.lit(0.5), age / HALF_LIFE_HOURS).alias("weight"))
    sums = [F.sum(F.col("excess") * F.col("weight")).alias("excess"), F.sum("weight").alias("weight")]
    shared = F.coalesce(warmer.agg(*sums).select(F.try_divide("excess", "weight")).scalar(), F.lit(0.0))
    recent = warmer.where("province IS NOT NULL").groupBy("province").agg(*sums).select(
        "province", ((F.col("excess") + SHARED_READINGS * shared) / (F.col("weight") + SHARED_READINGS)).alias("excess"))
    hours = history.sparkSession.range(1, 25).select(
        (F.date_trunc("HOUR", at) + F.make_dt_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("hour"))
    # An hour of the day that was never read takes the mean of those that were.
    usual = hours.withColumn("hour_of_day", F.hour("hour")).join(by_hour, "hour_of_day", "left").select(
        "hour", F.coalesce("usual", by_hour.agg(F.avg("usual")).scalar()).alias("usual"))
    # 24 rows for each province are what the forecast consists of.
    listed = usual.agg(F.collect_list(F.struct("hour", "usual"))).scalar()
    return recent.select("province", "excess", F.explode(listed).alias("at")).select(
        "province", F.col("at.hour").alias("hour"), (F.col("at.usual") + F.col("excess")).alias("predicted"))

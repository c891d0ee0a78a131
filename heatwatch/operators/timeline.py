"""The dashboard's figures at every past hour.

A province's latest row is in force from the hour in which it was loaded until a newer one was. Such a
span of hours is cut into blocks whose lengths are powers of two, at most two of each length. Rows
are summed up once for each block, and an hour's figures are those of the about twenty blocks that contain it. So
hours are never multiplied by provinces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null

# Blocks of up to 2^20 hours cover all times from 1970 to 2089.
BLOCK_LEVELS = 20


def latest_spans(history: DataFrame) -> DataFrame:
    """(province, row, start, stop): each latest row with the hours, counted from 1970, in which it was in force.

    Hours are numbered by their end, and ``stop`` is the first one that a newer row shows in, or null.
    """
    hour = F.expr("(unix_micros(created_at) + 3599999999) div 3600000000")
    row = F.struct("timestamp", "id", nan_to_null("temperature").alias("temperature"), "humidity")
    # One row for each hour is left before anything is ordered, however many a province has.
    newest = history.groupBy("province", hour.alias("start")).agg(F.max(row).alias("row"))
    by_hour = Window.partitionBy("province").orderBy("start")
    so_far = newest.withColumn("best", F.max("row").over(by_hour)).where("row.id = best.id")
    return so_far.select("province", "row", "start", F.lead("start").over(by_hour).alias("stop"))


def _figures() -> dict:
    temperature, tie = F.col("row.temperature"), [F.col("row.timestamp"), F.col("row.id"), F.col("province")]

    def extreme(value):
        return F.max(F.when(temperature.isNotNull(), F.struct(value.alias("value"), *tie)))

    return {"active": F.count(F.lit(1)), "last_sync": F.max("row.timestamp"), "hottest": extreme(temperature),
            "coolest": extreme(-temperature), "humidity": F.sum("row.humidity"), "humid": F.count("row.humidity"),
            "alerts": F.count_if(temperature >= EXTREME_HEAT_THRESHOLD)}


def dashboard_timeline(history: DataFrame) -> DataFrame:
    """The dashboard's figures at the end of every hour in which history rows were loaded."""
    spans = latest_spans(history)
    last = history.agg(F.max(F.expr("(unix_micros(created_at) + 3599999999) div 3600000000"))).scalar()
    levels = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS))).alias("level")
    cut = spans.withColumn("stop", F.coalesce("stop", last + 1)).select("*", levels).select(
        "province", "row", "level", F.expr("shiftright(start + shiftleft(1L, level) - 1, level)").alias("left"),
        F.expr("shiftright(stop, level)").alias("right")).where("left < right")
    ends = F.array(F.when(F.col("left") % 2 == 1, F.col("left")), F.when(F.col("right") % 2 == 1, F.col("right") - 1))
    blocks = cut.select("province", "row", "level", F.explode(ends).alias("block")).where("block IS NOT NULL")
    summed = blocks.groupBy("level", "block").agg(*(f.alias(n) for n, f in _figures().items()))

    hours = history.select(F.expr("(unix_micros(created_at) + 3599999999) div 3600000000").alias("hour")).distinct()
    around = hours.select("hour", levels).withColumn("block", F.expr("shiftright(hour, level)"))
    total = {n: F.max(n) if n in ("last_sync", "hottest", "coolest") else F.sum(n) for n in _figures()}
    at_hour = around.join(summed, ["level", "block"]).groupBy("hour").agg(*(f.alias(n) for n, f in total.items()))
    return at_hour.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "active", "last_sync",
        F.col("hottest.province").alias("hottest_province"), F.col("hottest.value").alias("hottest_temperature"),
        F.col("coolest.province").alias("coolest_province"), (-F.col("coolest.value")).alias("coolest_temperature"),
        F.try_divide("humidity", "humid").cast("int").alias("avg_humidity"), "alerts")

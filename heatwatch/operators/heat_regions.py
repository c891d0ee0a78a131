"""Heat waves that spread over neighbouring places and days.

Hot readings are put into cubes so small that all readings in one are near each other. A cube's readings
of one day then act as one, however many there are, and only readings in neighbouring cubes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null
from heatwatch.functions.geo import EARTH_RADIUS_M, MIN_CELL_SIDE_M, cell, cells_around, distance_m
from heatwatch.operators.components import smallest_reachable

RADIUS_M = 25_000


def _links(hot: DataFrame, spots: DataFrame, radius_m: int) -> DataFrame:
    """(a, b): spots, which are cubes on a day, with readings at most a day and ``radius_m`` apart."""
    cubes = spots.select("cell").distinct()
    around = cubes.select(F.col("cell").alias("other"), F.explode(cells_around("cell", 2)).alias("cell")).join(cubes, "cell")
    days = F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("other_day")
    others = spots.select(F.col("spot").alias("b"), F.col("cell").alias("other"), F.col("day").alias("other_day"))
    pairs = spots.withColumnRenamed("spot", "a").join(around, "cell").select("*", days).join(others, ["other", "other_day"]).where("a > b")
    points = hot.select("cell", "day", "latitude", "longitude").distinct()
    other_points = points.select(F.col("cell").alias("other"), F.col("day").alias("other_day"),
                                 F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"))
    near = pairs.where("cell != other").join(points, ["cell", "day"]).join(other_points, ["other", "other_day"]).where(
        distance_m("latitude", "longitude", "other_latitude", "other_longitude") <= radius_m)
    return pairs.where("cell = other").select("a", "b").union(near.select("a", "b"))


def regional_heat_waves(history: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD, radius_m: int = RADIUS_M) -> DataFrame:
    """(wave_id, first_day, last_day, readings, provinces, peak) of each heat wave.

    Readings of ``threshold`` or more belong to one wave if a chain of them links both, each at most one day and ``radius_m``
    metres from the next. Readings without temperature, time or position play no part. The radius must be 13 metres or more.
    """
    side = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2)) / math.sqrt(3)
    if side < MIN_CELL_SIDE_M:
        raise ValueError("radius_m must be 13 or more")
    numbers = [nan_to_null(c).alias(c) for c in ("temperature", "latitude", "longitude")]
    hot = history.select("id", "province", F.col("timestamp").cast("date").alias("day"), *numbers).where(
        F.col("temperature") >= threshold).dropna(subset=["day", "latitude", "longitude"]).withColumn("cell", cell("latitude", "longitude", F.lit(side)))
    spots = hot.groupBy("cell", "day").agg(F.min("id").alias("spot")).checkpoint()
    waves = smallest_reachable(_links(hot, spots, radius_m)).select(F.col("a").alias("spot"), F.col("to").alias("wave"))
    of_spot = spots.join(waves, "spot", "left").select("cell", "day", F.coalesce("wave", "spot").alias("wave_id"))
    return hot.join(of_spot, ["cell", "day"]).groupBy("wave_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("readings"),
        F.count_distinct("province").alias("provinces"), F.max("temperature").alias("peak"))

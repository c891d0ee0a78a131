"""Audits of the accumulated observation history.

Per-province sequences (late loads, heat episodes) use the sliced ordered
scan of ``operators.ordered`` so that a province holding a large share of
the history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null
from heatwatch.operators.ordered import running_aggregates, with_position

HISTORY_PAYLOAD = [
    "city", "province", "country", "latitude", "longitude", "temperature", "feels_like",
    "temp_min", "temp_max", "humidity", "pressure", "weather", "weather_main", "wind_speed",
    "wind_deg", "cloudiness", "visibility", "heat_level", "timestamp",
]


def rerun_duplicates(history: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but id and created_at (null equals null).

    A hash aggregate with map-side combining, so even a very large group of
    copies is reduced before the shuffle.
    """
    groups = history.groupBy(*HISTORY_PAYLOAD).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    return groups.filter(F.col("n") >= 2).select("first_id", "n", "province", "timestamp")


def late_rows(history: DataFrame) -> DataFrame:
    """Rows loaded after a newer reading of the same province was already loaded."""
    rows = (history.select("id", "province", "timestamp")
            .filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull()))
    scanned = running_aggregates(rows, [F.col("id").asc()], partition_by=["province"],
                                 maxes={"newest_before": F.col("timestamp")}, exclusive=True)
    return (scanned.filter(F.col("timestamp") < F.col("newest_before"))
            .select("id", "province", "timestamp", "newest_before"))


def coverage(history: DataFrame) -> DataFrame:
    """Rows, first and last reading, and distinct local days per province."""
    return (history.filter(F.col("province").isNotNull())
            .groupBy("province").agg(
                F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
                F.max("timestamp").alias("last_ts"),
                F.count_distinct(F.to_date("timestamp")).alias("days")))


def daily_summary(history: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Per province and local day: readings, extremes, mean humidity, alerting readings."""
    t = nan_to_null("temperature")
    return (history.filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("province", F.to_date("timestamp").alias("day")).agg(
                F.count(F.lit(1)).alias("n"), F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
                F.avg("humidity").alias("avg_humidity"),
                F.count_if(t >= F.lit(float(threshold))).alias("alert_readings")))


def heat_episodes(history: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive readings at or above ``threshold`` per province.

    Each reading learns the position (timestamp, id) of the last reading
    below the threshold before it; hot readings sharing that anchor form one
    episode, which a plain aggregation then summarises.
    """
    t = nan_to_null("temperature")
    rows = (history.select("id", "province", "timestamp", t.alias("temperature"))
            .filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull()
                    & F.col("temperature").isNotNull()))
    hot = F.col("temperature") >= F.lit(float(threshold))
    key = F.struct(F.col("timestamp").alias("ts"), F.col("id").alias("id"))
    scanned = running_aggregates(
        rows, [F.col("timestamp").asc(), F.col("id").asc()], partition_by=["province"],
        maxes={"anchor": F.when(~hot, key)})
    episodes = scanned.filter(hot).groupBy("province", "anchor").agg(
        F.min(key).alias("first"), F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("peak"))
    return episodes.select("province", F.col("first.id").alias("start_id"),
                           F.col("first.ts").alias("start_ts"), "end_ts", "readings", "peak")


def heat_level_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("heat_level").agg(F.count(F.lit(1)).alias("n"))


def approx_daily_active(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct provinces per local day, plus exact row counts."""
    return (history.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day")).agg(
                F.approx_count_distinct("province", rsd).cast("double").alias("provinces_est"),
                F.count(F.lit(1)).alias("readings")))


def approx_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-province median and 90th percentile from mergeable quantile sketches.

    ``percentile_approx`` returns stored values whose rank error is at most
    n / accuracy, and its sketches merge map-side, so a hot province costs
    no more than a cold one.
    """
    t = nan_to_null("temperature")
    q = (history.filter(F.col("province").isNotNull())
         .select("province", t.alias("temperature"))
         .filter(F.col("temperature").isNotNull())
         .groupBy("province").agg(
             F.count(F.lit(1)).alias("n"),
             F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("q")))
    return q.select("province", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def daily_trend(history: DataFrame) -> DataFrame:
    """Per province and local day: the day's highest temperature and its change
    against the province's previous day with a temperature.

    The previous day comes from a sliced running maximum of (day, max_temp)
    over earlier days, so no province's days are gathered in one task.
    """
    t = nan_to_null("temperature")
    daily = (history.filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull())
             .select("province", F.to_date("timestamp").alias("day"), t.alias("temperature"))
             .filter(F.col("temperature").isNotNull())
             .groupBy("province", "day").agg(F.max("temperature").alias("max_temp")))
    scanned = running_aggregates(
        daily, [F.col("day").asc()], partition_by=["province"],
        maxes={"prev": F.struct(F.col("day").alias("d"), F.col("max_temp").alias("t"))}, exclusive=True)
    return scanned.select(
        "province", "day", "max_temp", F.col("prev.d").alias("prev_day"),
        F.col("prev.t").alias("prev_max_temp"), (F.col("max_temp") - F.col("prev.t")).alias("change"))


def heat_wave_days(history: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Per province: local days whose highest reading reached ``threshold``, and
    the longest run of such consecutive days.

    Consecutive hot days share ``day - position`` (gaps and islands); the
    positions come from the sliced numbering, so a province with a long
    history is still spread over many tasks.
    """
    t = nan_to_null("temperature")
    hot_days = (history.filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull())
                .select("province", F.to_date("timestamp").alias("day"), t.alias("temperature"))
                .groupBy("province", "day").agg(F.max("temperature").alias("max_temp"))
                .filter(F.col("max_temp") >= F.lit(float(threshold))))
    numbered = with_position(hot_days, [F.col("day").asc()], partition_by=["province"])
    islands = numbered.select("province", "day",
                              F.date_sub(F.col("day"), F.col("position").cast("int")).alias("island"))
    streaks = islands.groupBy("province", "island").agg(F.count(F.lit(1)).alias("length"),
                                                       F.min("day").alias("first_day"))
    return streaks.groupBy("province").agg(
        F.sum("length").alias("hot_days"), F.max("length").alias("longest_streak"),
        F.max_by("first_day", F.struct("length", "first_day")).alias("streak_start"))


def temperature_jumps(history: DataFrame, min_change: float = 5.0) -> DataFrame:
    """Readings whose temperature moved by more than ``min_change`` degrees since
    the province's previous reading with a temperature.

    Readings are taken in (timestamp, id) order. The previous reading is the
    exclusive running maximum of (timestamp, id, temperature), which is the
    row just before, so the sliced ordered scan spreads a province with a
    long history over many tasks instead of one window partition.
    """
    t = nan_to_null("temperature")
    rows = (history.select("id", "province", "timestamp", t.alias("temperature"))
            .filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull()
                    & F.col("temperature").isNotNull()))
    prev = F.struct(F.col("timestamp").alias("ts"), F.col("id").alias("id"),
                    F.col("temperature").alias("t"))
    scanned = running_aggregates(rows, [F.col("timestamp").asc(), F.col("id").asc()],
                                 partition_by=["province"], maxes={"prev": prev}, exclusive=True)
    change = F.col("temperature") - F.col("prev.t")
    return scanned.filter(F.abs(change) > F.lit(float(min_change))).select(
        "province", "id", "timestamp", "temperature", F.col("prev.id").alias("prev_id"),
        F.col("prev.ts").alias("prev_timestamp"), F.col("prev.t").alias("prev_temperature"),
        change.alias("change"))


def hourly_profile(history: DataFrame) -> DataFrame:
    """Per province and local hour of day: readings, mean and extreme temperature,
    mean humidity (the daily cycle of each place).

    A hash aggregate whose partial sums are combined map-side, so a hot
    province sends at most 24 rows per map task.
    """
    t = nan_to_null("temperature")
    return (history.filter(F.col("province").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("province", F.hour("timestamp").alias("hour")).agg(
                F.count(F.lit(1)).alias("n"), F.avg(t).alias("avg_temp"),
                F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
                F.avg("humidity").alias("avg_humidity")))


def condition_mix(history: DataFrame) -> DataFrame:
    """Per province: readings under each main weather condition and their share
    of the province's readings (a missing condition counts as its own group).

    The share's denominator is a window over the aggregated rows, one per
    province and condition, so it never sees raw readings.
    """
    per = (history.filter(F.col("province").isNotNull())
           .groupBy("province", "weather_main").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("province"))
    return per.select("province", "weather_main", "n", (F.col("n") / total).alias("share"))

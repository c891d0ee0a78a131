"""History jobs on small hand-built tables, against brute-force versions."""

import datetime as dt
import math
import random

from pyspark.sql import Window, functions as F

from heatwatch.operators.history_checks import condition_mix, hourly_profile, temperature_jumps

SCHEMA = "id long, province string, `timestamp` timestamp_ntz, temperature double, humidity int, weather_main string"


def _history(spark, n=2000, seed=11):
    rng = random.Random(seed)
    start = dt.datetime(2024, 4, 1)
    rows = []
    for i in range(n):
        # Made-up readings: one province holds most rows; equal timestamps, NaN,
        # null temperatures, null provinces and null conditions are mixed in.
        province = "Hot" if i % 3 else rng.choice(["A", "B", None])
        ts = start + dt.timedelta(hours=rng.randint(0, 200))
        t = rng.choice([None, math.nan, round(rng.uniform(20, 45), 1)])
        rows.append((i, province, ts, t, rng.choice([None, 40, 77]), rng.choice(["Rain", "Clear", None])))
    return spark.createDataFrame(rows, SCHEMA)


def test_temperature_jumps_match_lag(spark):
    df = _history(spark)
    got = {tuple(r) for r in temperature_jumps(df, 5.0).select("id", "prev_id", "change").collect()}
    rows = df.filter(F.col("province").isNotNull() & F.col("temperature").isNotNull()
                     & ~F.isnan("temperature"))
    w = Window.partitionBy("province").orderBy("timestamp", "id")
    lagged = rows.select("id", F.lag("id").over(w).alias("prev_id"),
                         (F.col("temperature") - F.lag("temperature").over(w)).alias("change"))
    want = {tuple(r) for r in lagged.filter(F.abs("change") > 5.0).collect()}
    assert got and got == want


def test_temperature_jumps_order_ties_by_id(spark):
    ts = dt.datetime(2024, 4, 1, 12)
    rows = [(2, "P", ts, 30.0, 50, "Rain"), (1, "P", ts, 20.0, 50, "Rain"), (3, "P", ts, 31.0, 50, "Rain")]
    got = temperature_jumps(spark.createDataFrame(rows, SCHEMA), 5.0).collect()
    assert [(r.id, r.prev_id, r.change) for r in got] == [(2, 1, 10.0)]


def test_hourly_profile_skips_nan(spark):
    ts = dt.datetime(2024, 4, 1, 5, 30)
    rows = [(1, "P", ts, 30.0, 60, "Rain"), (2, "P", ts, math.nan, 80, "Rain"), (3, "P", ts, None, None, "Rain")]
    (r,) = hourly_profile(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r.hour, r.n, r.avg_temp, r.min_temp, r.max_temp, r.avg_humidity) == (5, 3, 30.0, 30.0, 30.0, 70.0)


def test_condition_shares_sum_to_one(spark):
    mix = condition_mix(_history(spark))
    totals = mix.groupBy("province").agg(F.sum("share").alias("s"), F.sum("n").alias("n")).collect()
    assert totals and all(abs(r.s - 1.0) < 1e-9 for r in totals)
    assert sum(r.n for r in totals) == _history(spark).filter(F.col("province").isNotNull()).count()

"""Temperature statistics of any period, from summaries of each day.

A day's summary counts how often each province had each temperature. Stored temperatures have one decimal, so
that is a few hundred rows at most, however many readings there are. Summaries of several days add up
exactly, which quantiles of single days don't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from heatwatch.functions import nan_to_null
from heatwatch.sources.versions import publish, read_current

SUMMARY = T.StructType([T.StructField("province", T.StringType()), T.StructField("temperature", T.DoubleType()),
                        T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])


def refresh_daily_summaries(history: DataFrame, path: str) -> None:
    """Store the summaries of all days that ``history`` has readings of; other days stay as they are.

    After a late load, pass the whole history of the days that it reached.
    """
    usable = history.select("province", nan_to_null("temperature").alias("temperature"), F.to_date("timestamp").alias("day")).dropna()
    publish(usable.groupBy("province", "temperature", "day").agg(F.count("*").alias("n")).select(*SUMMARY.names), path, part="day")


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_current(spark, path, SUMMARY, part="day")


def _in_periods(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None) -> DataFrame:
    """Each summary row with every period that has its day: the given ones, or its month and its week."""
    if periods is not None:
        listed = summaries.sparkSession.createDataFrame(periods, "first_day date, last_day date").distinct()
        return summaries.join(F.broadcast(listed), F.col("day").between(F.col("first_day"), F.col("last_day")))
    month, week = F.trunc("day", "month"), F.trunc("day", "week")
    own = F.array(F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")),
                  F.struct(week.alias("first_day"), F.date_add(week, 6).alias("last_day")))
    return summaries.withColumn("period", F.explode(own)).select("*", "period.*")


def period_report(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """(first_day, last_day, province, n, provinces, p50, p90) for each period and province, and for all together.

    A quantile is the temperature at that share of all readings, rounded up, in ascending order. Rows
    without a province are about all of them. Periods without readings have no rows.
    """
    period = ["first_day", "last_day"]
    apart = _in_periods(summaries, periods).groupBy(*period, "province", "temperature").agg(F.sum("n").alias("n"))
    together = apart.groupBy(*period, "temperature").agg(F.sum("n").alias("n")).withColumn("province", F.lit(None).cast("string"))
    group = Window.partitionBy(*period, "province")
    counted = apart.unionByName(together).withColumn("total", F.sum("n").over(group)).withColumn(
        "up_to", F.sum("n").over(group.orderBy("temperature")))

    def quantile(percent: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("temperature")))

    report = counted.groupBy(*period, "province").agg(F.sum("n").alias("n"), quantile(50).alias("p50"), quantile(90).alias("p90"))
    named = apart.groupBy(*period).agg(F.count_distinct("province").alias("named"))
    return report.join(named, period).select(
        *period, "province", "n", F.when(F.col("province").isNull(), F.col("named")).otherwise(1).alias("provinces"), "p50", "p90")

"""Which rows became a province's latest reading at the time they arrived.

Rows arrive in the order of their ids. A row becomes the latest unless its reading time is older
than that of the latest one; a missing time is older than any other and as old as itself. All scans
are split within provinces, so one that holds most rows doesn't load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null
from heatwatch.operators.ordered import running_aggregates
from heatwatch.schemas import HISTORY
from heatwatch.sources.versions import publish, read_current


def became_latest(rows: DataFrame) -> DataFrame:
    """The rows that displaced their province's latest row when they arrived, the first ones included."""
    seen = running_aggregates(rows, [F.col("id").asc()], ["province"], maxes={"_newest": F.col("timestamp")}, exclusive=True)
    return seen.where("_newest IS NULL OR timestamp >= _newest").drop("_newest")


def is_extreme(threshold: float = EXTREME_HEAT_THRESHOLD) -> Column:
    """Whether a row is in extreme heat; a missing temperature isn't."""
    return F.coalesce(nan_to_null("temperature") >= F.lit(float(threshold)), F.lit(False))


def alert_changes(latest: DataFrame) -> DataFrame:
    """Rows of ``became_latest`` whose state ``hot`` differs from that of the row before; provinces start cool."""
    before = running_aggregates(latest, [F.col("id").asc()], ["province"], maxes={"_before": F.struct("id", "hot")}, exclusive=True)
    return before.where(F.col("hot") != F.coalesce("_before.hot", F.lit(False))).drop("_before")


LATEST_VERSIONS = T.StructType([*HISTORY.fields, T.StructField("replaced_by", T.LongType()),
                                T.StructField("replaced_at", T.TimestampType()), T.StructField("part", T.StringType())])


def read_latest_versions(spark, path: str) -> DataFrame:
    """Every row that ever was a province's latest one, and what displaced it."""
    return read_current(spark, path, LATEST_VERSIONS, part="part").drop("part")


def refresh_latest_versions(history: DataFrame, path: str) -> None:
    """Bring the stored versions up to date from history rows that arrived since the last refresh.

    Versions that were displaced are never read or written again; only those still in force, one for each
    province, take part. Both go into the table in one step. Without new rows nothing changes.
    """
    spark = history.sparkSession
    stored = read_current(spark, path, LATEST_VERSIONS, part="part")
    in_force = stored.where("part = 'in force'")
    # Later rows than the newest version were late, and are found to be late again.
    newest = in_force.agg(F.max("id")).first()[0]
    arrived = history if newest is None else history.where(F.col("id") > newest)
    if arrived.isEmpty():
        return
    latest = became_latest(in_force.select(*HISTORY.names).unionByName(arrived.select(*HISTORY.names)))
    nearest = F.struct((-F.col("id")).alias("less"), F.col("created_at").alias("at"))
    followed = running_aggregates(latest, [F.col("id").desc()], ["province"], maxes={"_next": nearest}, exclusive=True)
    publish(followed.select(*HISTORY.names, (-F.col("_next.less")).alias("replaced_by"), F.col("_next.at").alias("replaced_at"),
                            F.when(F.col("_next").isNull(), "in force").otherwise(f"displaced after {newest or 0}").alias("part")),
            path, part="part")

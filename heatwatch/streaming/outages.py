"""Unbroken outages of monitored places, kept right while responses land.

Stored are the stretches of runs in which a place was served without a break; outages are the gaps between
them. A new response is a stretch of one run, and stretches that meet or overlap become one. That gives
the same table in whatever order responses land, and however often: late responses correct the outages
reported before, and a batch that runs again after a failure changes nothing.

Runs are told apart by their position in the list of runs, so a run may only be listed later than those with smaller ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from heatwatch.operators.ordered import with_position
from heatwatch.operators.validate import ACCEPTED, validate
from heatwatch.sources.versions import publish, read_current
from heatwatch.streaming.sources import run_available

# A stretch from run ``first`` to run ``last``, with the time of its first response. A rejected response has no ``last``.
STRETCHES = (StructType().add("location_id", LongType()).add("first", LongType()).add("last", LongType())
             .add("fetched_at", TimestampNTZType()))


def _numbered(runs: DataFrame) -> DataFrame:
    return with_position(runs.select("run_id"), [F.col("run_id").asc()])


def join_stretches(rows: DataFrame) -> DataFrame:
    """Make one stretch of those that meet or overlap, and drop repeated rejects."""
    in_order = Window.partitionBy("location_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    served = rows.where("last IS NOT NULL").withColumn("begins", begins)
    joined = served.withColumn("nth", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "location_id", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min_by("fetched_at", "first").alias("fetched_at"))
    return joined.drop("nth").unionByName(rows.where("last IS NULL").dropDuplicates(["location_id", "first"]))


def add_responses(root: str, runs: DataFrame, locations: DataFrame):
    """``foreachBatch`` handler that adds the batch's responses to the stretches under ``root``."""
    numbered, listed = _numbered(runs), locations.select("location_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = validate(batch).join(numbered, "run_id").join(listed, "location_id", "left_semi").select(
            "location_id", F.col("position").alias("first"), F.when(F.col("outcome") == ACCEPTED, F.col("position")).alias("last"), "fetched_at")
        known = read_current(batch.sparkSession, f"{root}/stretches", STRETCHES)
        publish(join_stretches(known.unionByName(landed)), f"{root}/stretches")

    return write


def follow_outages(responses_stream: DataFrame, runs: DataFrame, locations: DataFrame, root: str, timeout: float | None = None):
    """Take in all responses that have landed; goes on from where it stopped."""
    writer = responses_stream.writeStream.foreachBatch(add_responses(root, runs, locations))
    return run_available(writer, f"{root}/_checkpoint", timeout)


def read_outages(spark, root: str, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """One row for each unbroken series of runs that left a listed place unserved, by all responses taken in so far.

    A run without any response counts as missed by every place.
    """
    numbered = _numbered(runs)
    # An empty stretch before the first run gives every place a gap to begin with.
    start = locations.select("location_id", F.lit(0).alias("first"), F.lit(0).alias("last"), F.lit(None).alias("fetched_at"))
    in_order = Window.partitionBy("location_id").orderBy("first", F.col("last").asc_nulls_last())
    rows = read_current(spark, f"{root}/stretches", STRETCHES).unionByName(start).withColumn("reached", F.max("last").over(in_order))
    # A reject within a stretch was made good by another response for the same run.
    gaps = rows.where("last IS NOT NULL OR first > reached").groupBy("location_id", "reached").agg(
        F.min("first").alias("first"), F.min_by("fetched_at", "first").alias("fetched_at"), F.count_if(F.col("last").isNull()).alias("rejected"))
    following = Window.partitionBy("location_id").orderBy("reached")
    end = F.coalesce(F.lead("first").over(following) - 1, numbered.agg(F.max("position")).scalar())
    outages = gaps.select("location_id", (F.col("reached") + 1).alias("from"), end.alias("to"), "rejected",
                          F.lead("fetched_at").over(following).alias("recovered_at")).where("from <= to")
    first = numbered.select(F.col("position").alias("from"), F.col("run_id").alias("first_run_id"))
    last = numbered.select(F.col("position").alias("to"), F.col("run_id").alias("last_run_id"))
    return outages.join(first, "from").join(last, "to").select(
        "location_id", "first_run_id", "last_run_id", (F.col("to") - F.col("from") + 1).alias("missed"), "rejected", "recovered_at")

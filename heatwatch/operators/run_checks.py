"""Audits of extract runs, landed responses and the location list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatwatch.functions import ntz_epoch_micros, strip_whitespace


def missed_hours(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Whole hours between the first and last scheduled slot that no run served.

    Only the two bounds reach the driver; the hours are generated by a
    distributed ``range`` and matched with an anti join.
    """
    bounds = runs.agg(F.min("scheduled_for").alias("lo"), F.max("scheduled_for").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "slot timestamp_ntz")
    n_hours = int((bounds["hi"] - bounds["lo"]).total_seconds() // 3600)
    first_slot = runs.agg(F.min("scheduled_for")).scalar()
    slots = spark.range(0, n_hours + 1).select(
        F.timestamp_add("HOUR", F.col("id"), first_slot).alias("slot"))
    served = runs.select(F.col("scheduled_for").alias("slot"))
    return slots.join(served, "slot", "left_anti")


def rerun_slots(runs: DataFrame) -> DataFrame:
    """Slots served by two or more runs."""
    return (runs.groupBy(F.col("scheduled_for").alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("run_id").alias("first_run_id"),
        F.count_if(F.col("trigger") == F.lit("manual")).alias("manual"))
        .filter(F.col("n") >= 2))


def duplicate_names(locations: DataFrame) -> DataFrame:
    """Stripped names listed under more than one id, with their ids ascending."""
    return (locations.groupBy(strip_whitespace("name").alias("name_clean")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("location_id")).alias("location_ids"))
        .filter(F.col("n") >= 2))


def relanded(responses: DataFrame) -> DataFrame:
    """(run_id, location_id) pairs landed more than once."""
    return (responses.groupBy("run_id", "location_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def landing_delay_seconds() -> "F.Column":
    """Whole seconds from fetched_at (UTC wall clock) to landed_at (instant)."""
    micros = F.unix_micros("landed_at") - ntz_epoch_micros("fetched_at")
    return F.floor(micros / F.lit(1000000))


def late_landed(responses: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Responses that landed more than ``limit_seconds`` after they were fetched."""
    delayed = responses.select("run_id", "location_id", landing_delay_seconds().alias("delay_seconds"))
    return (delayed.filter(F.col("delay_seconds") > F.lit(limit_seconds))
            .dropDuplicates(["run_id", "location_id"]))


def run_delays(runs: DataFrame, responses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: how late it started and how late its responses landed.

    Responses are aggregated per run before meeting the run table, so the
    join carries one row per run whatever the response volume. Copies of a
    response are identical and count once.
    """
    per_response = (responses.select("run_id", "location_id", landing_delay_seconds().alias("delay"))
                    .groupBy("run_id", "location_id").agg(F.max("delay").alias("delay")))
    per_run = per_response.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("delay").alias("max_landing_delay_seconds"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("late_landings"))
    start_delay = F.timestamp_diff("SECOND", F.col("scheduled_for"), F.col("started_at"))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "scheduled_for", "trigger", start_delay.alias("start_delay_seconds"),
                    F.coalesce("responses", F.lit(0)).alias("responses"),
                    "max_landing_delay_seconds",
                    F.coalesce("late_landings", F.lit(0)).alias("late_landings")))

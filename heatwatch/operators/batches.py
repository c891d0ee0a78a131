"""Per-run views of cleaned batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import (
    full_to_compact_level, heat_level_compact, heat_level_full, nan_to_null,
    parse_local_timestamp, round_half_up,
)
from heatwatch.operators.latest import latest_per_location
from heatwatch.operators.ordered import with_position


def hottest_first_order(tie: str = "obs_seq"):
    """Loader order inside a run: rounded temperature descending (nulls last), then ``tie``."""
    return [F.col("temperature").desc_nulls_last(), F.col(tie).asc()]


def batch_hottest_first(cleaned: DataFrame) -> DataFrame:
    """Position of each cleaned row inside its run, hottest first."""
    rows = cleaned.select("run_id", "obs_seq", "province", "temperature")
    ranked = with_position(rows, hottest_first_order(), partition_by=["run_id"])
    return ranked.select("run_id", "position", "obs_seq", "province", "temperature")


def batch_extremes(cleaned: DataFrame) -> DataFrame:
    """Each run's hottest row (ties: smallest obs_seq) and coolest (ties: largest obs_seq)."""
    t = F.col("temperature")
    payload = [F.col("obs_seq"), F.col("province"), t.alias("temperature")]
    hot = F.when(t.isNotNull(), F.struct(t.alias("_k"), (-F.col("obs_seq")).alias("_t"), *payload))
    cool = F.when(t.isNotNull(), F.struct((-t).alias("_k"), F.col("obs_seq").alias("_t"), *payload))
    agg = cleaned.groupBy("run_id").agg(F.max(hot).alias("hottest"), F.max(cool).alias("coolest"))
    pairs = agg.select("run_id", F.explode(F.array(
        F.struct(F.lit("hottest").alias("kind"), F.col("hottest").alias("row")),
        F.struct(F.lit("coolest").alias("kind"), F.col("coolest").alias("row")))).alias("e"))
    return (pairs.filter(F.col("e.row").isNotNull())
            .select("run_id", F.col("e.kind").alias("kind"), F.col("e.row.obs_seq").alias("obs_seq"),
                    F.col("e.row.province").alias("province"),
                    F.col("e.row.temperature").alias("temperature")))


def profile_level_disagreements(readings: DataFrame) -> DataFrame:
    """Readings the two profiles label differently because one rounds first."""
    t = nan_to_null("temperature")
    rows = (readings.select("obs_seq", t.alias("temperature"))
            .filter(F.col("temperature").isNotNull()))
    labelled = rows.select(
        "obs_seq", "temperature", heat_level_full("temperature").alias("full_level"),
        heat_level_compact(round_half_up("temperature")).alias("compact_level"))
    return (labelled.filter(full_to_compact_level("full_level") != F.col("compact_level"))
            .dropDuplicates(["obs_seq"]))


def parse_reading_timestamps(readings: DataFrame) -> DataFrame:
    """Staged local-time text, its parsed value, and whether it parsed."""
    rows = readings.select("obs_seq", F.col("timestamp").alias("timestamp_text")).dropDuplicates(["obs_seq"])
    ts = parse_local_timestamp("timestamp_text")
    return rows.select("obs_seq", "timestamp_text", ts.alias("ts"), ts.isNotNull().alias("valid"))


def current_heat_ranking(compact: DataFrame) -> DataFrame:
    """Newest compact-cleaned reading per province, ranked hottest first."""
    latest = latest_per_location(compact, key="province", ts="timestamp", tie="obs_seq")
    order = [F.col("temperature").desc_nulls_last(), F.col("province").asc_nulls_last()]
    ranked = with_position(latest.select("province", "temperature", "heat_level", "timestamp"), order)
    return ranked.select("position", "province", "temperature", "heat_level", "timestamp")

"""Saved dashboard selections evaluated for every watchlist at once.

A watchlist's list is exploded into (watchlist_id, name) pairs, so each
selection becomes an equi-join against the latest view instead of a
per-watchlist filter. The latest view holds one row per province, so the
join side is small; if many watchlists pick the same province, AQE splits
that skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null
from heatwatch.operators import dashboard


def _distinct_names():
    return F.array_distinct(F.filter(F.col("provinces"), lambda x: x.isNotNull()))


def selected_names(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, name): non-null list elements, repeats once; empty lists give nothing."""
    return watchlists.select("watchlist_id", F.explode(_distinct_names()).alias("name"))


def select_latest(latest: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Latest rows picked by each watchlist, with the watchlist id in front."""
    names = selected_names(watchlists)
    joined = names.join(latest, names["name"] == latest["province"], "inner")
    return joined.select("watchlist_id", *[latest[c] for c in latest.columns])


def watchlist_kpis(latest: DataFrame, watchlists: DataFrame,
                   threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """KPIs per watchlist that selects at least one latest row."""
    selected = select_latest(latest, watchlists)
    agg = selected.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("active"), *dashboard.extreme_aggregates(),
        F.count_if(nan_to_null("temperature") >= F.lit(float(threshold))).alias("alerts"))
    return agg.select(
        "watchlist_id", "active",
        F.col("_hot.province").alias("hottest_province"),
        F.col("_hot.temperature").alias("hottest_temperature"),
        F.col("_cool.province").alias("coolest_province"),
        F.col("_cool.temperature").alias("coolest_temperature"),
        "avg_humidity", "alerts")


def watchlist_alerts(latest: DataFrame, watchlists: DataFrame,
                     threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Selection and de-duplication first, then the threshold."""
    selected = select_latest(latest, watchlists)
    return (selected.filter(nan_to_null("temperature") >= F.lit(float(threshold)))
            .select("watchlist_id", "province", "temperature", "timestamp"))


def watchlist_node_counts(latest: DataFrame, watchlists: DataFrame, locations: DataFrame) -> DataFrame:
    """total, selected, active and expected for every watchlist, empty ones included."""
    provinces = latest.select(F.col("province").alias("matched")).filter(F.col("matched").isNotNull())
    names = watchlists.select("watchlist_id", F.explode_outer(_distinct_names()).alias("name"))
    matched = names.join(provinces, names["name"] == provinces["matched"], "left")
    per_list = matched.groupBy("watchlist_id").agg(
        F.count("name").alias("selected"), F.count("matched").alias("active"))
    total = latest.agg(F.count(F.lit(1))).scalar()
    return per_list.select("watchlist_id", total.alias("total"), "selected", "active",
                           dashboard.expected_nodes(locations).alias("expected"))


def watchlist_unknown_names(history: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Saved names that match no province of the history exactly."""
    provinces = history.select(F.col("province").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return selected_names(watchlists).join(provinces, "name", "left_anti").select("watchlist_id", "name")


def watchlist_ranking(latest: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Temperature ranking inside every watchlist."""
    selected = select_latest(latest, watchlists)
    return dashboard.temperature_ranking(selected, partition_by=["watchlist_id"])

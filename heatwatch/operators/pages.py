"""The whole dashboard page of every selection, from one latest view."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import EXTREME_HEAT_THRESHOLD, nan_to_null, temperature_color
from heatwatch.operators.ordered import with_position
from heatwatch.operators.watchlists import select_latest
from heatwatch.schemas import HISTORY_COLUMNS

PAGE_COLUMNS = ["watchlist_id", *HISTORY_COLUMNS, "rank", "alert", "elevation", "color", "rel"]
# What each part of a page shows, and which of its rows.
PAGE_PARTS = {
    "alerts": ("alert", ["watchlist_id", "province", "temperature", "timestamp"]),
    "ranking": ("true", ["watchlist_id", "rank", "province", "temperature", "rel"]),
    "map_points": ("true", ["watchlist_id", "province", "longitude", "latitude", "elevation", "color"]),
    "details": ("true", ["watchlist_id", *HISTORY_COLUMNS]),
}


def dashboard_pages(latest: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row for each page and latest row that it shows, with rank, alert, map and shading values.

    The page without a watchlist_id shows all provinces. A watchlist that selects none has no page.
    """
    latest = latest.withColumn("temperature", nan_to_null("temperature"))
    everything = latest.withColumn("watchlist_id", F.lit(None).cast("long"))
    rows = everything.unionByName(select_latest(latest, watchlists))
    order = [F.col("temperature").desc_nulls_last(), F.col("province").asc_nulls_last()]
    ranked = with_position(rows, order, ["watchlist_id"], "rank")
    # One row for each page, so the bounds are joined instead of windowed over a page of all provinces.
    bounds = ranked.groupBy(F.col("watchlist_id").alias("page")).agg(F.min("temperature").alias("low"), F.max("temperature").alias("high"))
    t = F.col("temperature")
    shade = F.when(t.isNotNull(), F.when(F.col("high") == F.col("low"), 0.0).otherwise((t - F.col("low")) / (F.col("high") - F.col("low"))))
    return ranked.join(bounds, F.col("watchlist_id").eqNullSafe(F.col("page"))).select(
        "watchlist_id", *HISTORY_COLUMNS, "rank", F.coalesce(t >= EXTREME_HEAT_THRESHOLD, F.lit(False)).alias("alert"),
        (t * 1500.0).alias("elevation"), temperature_color(t).alias("color"), shade.alias("rel"))

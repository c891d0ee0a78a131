"""Dashboard questions over the latest view (or a selection of it).

All aggregates are single passes with map-side partial aggregation. Arg-max
and arg-min use ``max`` over an ordering struct, which is null (and so
skipped) when the temperature is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from heatwatch.functions import (
    EXTREME_HEAT_THRESHOLD, alert_banner, degrees_label, legend_band, nan_to_null, percent_label, ratio_label,
    strip_whitespace, temperature_color,
)
from heatwatch.operators.ordered import with_position


def _extreme_struct(hottest: bool, extra: list[str] = ("province", "temperature")) -> Column:
    t = nan_to_null("temperature")
    key = t if hottest else -t
    ordered = F.struct(key.alias("_k"), F.col("timestamp").alias("_ts"), F.col("id").alias("_id"),
                       *[F.col(c).alias(c) for c in extra])
    return F.when(t.isNotNull(), ordered)


def extreme_aggregates() -> list[Column]:
    """Aggregates giving the hottest and coolest rows and the mean humidity."""
    return [
        F.max(_extreme_struct(True)).alias("_hot"),
        F.max(_extreme_struct(False)).alias("_cool"),
        F.avg("humidity").try_cast("int").alias("avg_humidity"),
    ]


def flatten_extremes(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(
        *keep,
        F.col("_hot.province").alias("hottest_province"),
        F.col("_hot.temperature").alias("hottest_temperature"),
        F.col("_cool.province").alias("coolest_province"),
        F.col("_cool.temperature").alias("coolest_temperature"),
        *[c for c in df.columns if c not in keep and not c.startswith("_")])


def filter_locations(latest: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Select latest rows by exact province name.

    ``None`` selects everything (the dashboard default); an empty list
    selects nothing. For a selection stored as a table, join it instead
    (see ``operators.watchlists``).
    """
    if names is None:
        return latest
    if not names:
        return latest.limit(0)
    return latest.filter(F.col("province").isin(list(dict.fromkeys(names))))


def extreme_location(selected: DataFrame, hottest: bool = True) -> DataFrame:
    """The row with the highest (or lowest) non-null temperature.

    Ties go to the newer timestamp (nulls last), then the greater id. No row
    when no temperature is present.
    """
    picked = selected.agg(F.max(_extreme_struct(hottest, ["province", "temperature", "timestamp", "id"])).alias("r"))
    return (picked.filter(F.col("r").isNotNull())
            .select("r.province", "r.temperature", "r.timestamp", "r.id"))


def hottest_location(selected: DataFrame) -> DataFrame:
    return extreme_location(selected, hottest=True)


def coolest_location(selected: DataFrame) -> DataFrame:
    return extreme_location(selected, hottest=False)


def avg_humidity(selected: DataFrame) -> DataFrame:
    """Mean of non-null humidity truncated toward zero, and how many were averaged."""
    return selected.agg(F.avg("humidity").try_cast("int").alias("avg_humidity"),
                        F.count("humidity").alias("n"))


def extreme_heat_alerts(selected: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Rows whose stored temperature is at least ``threshold``; heat_level is ignored."""
    return (selected.filter(nan_to_null("temperature") >= F.lit(float(threshold)))
            .select("province", "temperature", "timestamp"))


def hidden_heat_alerts(selected: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Rows whose feels-like temperature reaches ``threshold`` while the stored
    temperature does not (or is missing): humid heat the temperature alert misses."""
    t = F.lit(float(threshold))
    hidden = (nan_to_null("feels_like") >= t) & ~F.coalesce(nan_to_null("temperature") >= t, F.lit(False))
    return selected.filter(hidden).select("province", "temperature", "feels_like", "humidity", "timestamp")


def extreme_heat_count(selected: DataFrame, threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Number of alerting rows; no row when there are none."""
    n = selected.agg(F.count_if(nan_to_null("temperature") >= F.lit(float(threshold))).alias("n"))
    return n.filter(F.col("n") > 0)


def kpi_summary(selected: DataFrame) -> DataFrame:
    """Hottest, coolest, mean humidity and active count; no row for an empty selection."""
    agg = selected.agg(*extreme_aggregates(), F.count(F.lit(1)).alias("active"))
    return flatten_extremes(agg.filter(F.col("active") > 0), [])


def temperature_ranking(selected: DataFrame, partition_by: list[str] | tuple = ()) -> DataFrame:
    """Every row, hottest first; ties by province (nulls last); no limit."""
    order = [F.col("temperature").desc_nulls_last(), F.col("province").asc_nulls_last()]
    ranked = with_position(selected.select(*partition_by, "province", "temperature"), order,
                           partition_by=list(partition_by))
    return ranked.select(*partition_by, "position", "province", "temperature")


def map_points(selected: DataFrame) -> DataFrame:
    """Map layer data: [longitude, latitude], column height and RGBA colour."""
    t = F.col("temperature")
    return selected.select(
        "province", "temperature",
        F.array(F.col("longitude"), F.col("latitude")).alias("position"),
        (t * F.lit(1500.0)).alias("elevation"),
        temperature_color(t).alias("color"))


def relative_temperature(selected: DataFrame) -> DataFrame:
    """Temperature scaled between the selection's lowest and highest values.

    The bounds come from a scalar subquery (one aggregate row), so no join or
    cross product is needed.
    """
    bounds = selected.agg(F.min("temperature").alias("lo"), F.max("temperature").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    t = F.col("temperature")
    rel = F.when(t.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (t - lo) / (hi - lo))
    return selected.select("province", "temperature", rel.alias("rel"))


def legend_bands(selected: DataFrame) -> DataFrame:
    return selected.select("province", "temperature", legend_band("temperature").alias("band"))


def detail_table(selected: DataFrame) -> DataFrame:
    """Every stored column of the selected rows (display-only columns dropped)."""
    return selected.drop("color")


def location_names(locations: DataFrame) -> DataFrame:
    """Distinct listed place names after stripping surrounding white space."""
    return locations.select(strip_whitespace("name").alias("name_clean")).distinct()


def expected_nodes(locations: DataFrame) -> Column:
    """Scalar: how many distinct place names the extract is expected to report."""
    return location_names(locations).agg(F.count(F.lit(1))).scalar()


def last_sync(latest: DataFrame) -> DataFrame:
    """Newest non-null timestamp of the unfiltered view (null when empty)."""
    return latest.agg(F.max("timestamp").alias("last_sync"))


def node_counts(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """total, selected, active and expected for the all-provinces selection."""
    return latest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("province").alias("selected"),
        F.count("province").alias("active"),
    ).select("total", "selected", "active", expected_nodes(locations).alias("expected"))


def stale_locations(latest: DataFrame, max_age_hours: float = 3.0) -> DataFrame:
    """Latest rows older than ``max_age_hours`` before the newest reading of all.

    The dashboard counts every province with a latest row as active, however
    old; this lists the ones whose newest reading lags the last sync. A row
    without a timestamp is stale with an unknown age.
    """
    newest = latest.agg(F.max("timestamp")).scalar()
    age = (F.timestamp_diff("SECOND", F.col("timestamp"), newest) / F.lit(3600.0))
    return (latest.select("province", "timestamp", newest.alias("last_sync"), age.alias("age_hours"))
            .filter(F.col("timestamp").isNull() | (F.col("age_hours") > F.lit(float(max_age_hours)))))


def distinct_locations(history: DataFrame) -> DataFrame:
    """Distinct non-null province names, numbered in code point order."""
    names = history.select("province").filter(F.col("province").isNotNull()).distinct()
    return with_position(names, [F.col("province").asc()]).select("position", "province")


def display_labels(latest: DataFrame, locations: DataFrame,
                   threshold: float = EXTREME_HEAT_THRESHOLD) -> DataFrame:
    """Card texts and alert banner for the selected latest rows; no row when empty.

    Temperatures use their shortest decimal text with at least one decimal
    (``38.0°C``), humidity is the truncated mean (``70%``), the active card
    reads ``12 / 25`` against the distinct stripped place names.
    """
    agg = latest.agg(*extreme_aggregates(), F.count(F.lit(1)).alias("active"),
                     F.count_if(nan_to_null("temperature") >= F.lit(float(threshold))).alias("alerts"))
    return agg.filter(F.col("active") > 0).select(
        degrees_label(F.col("_hot.temperature")).alias("hottest_label"),
        degrees_label(F.col("_cool.temperature")).alias("coolest_label"),
        percent_label("avg_humidity").alias("humidity_label"),
        ratio_label("active", expected_nodes(locations)).alias("active_label"),
        alert_banner("alerts", threshold).alias("alert_text"))

"""Flattening accepted payloads into staged raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import request_url, local_timestamp
from heatwatch.functions.text import strip_whitespace
from heatwatch.operators.ordered import with_position
from heatwatch.operators.validate import PAYLOAD_COL, RESPONSE_KEY, primary_condition
from heatwatch.schemas import STAGED_COLUMNS

LOCAL_OFFSET_HOURS = 7


def attach_location(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """Join responses to the listed place; responses for unlisted ids drop out.

    The location list is a dimension: Spark broadcasts it when its measured
    size is under the broadcast threshold and falls back to a sort-merge
    join otherwise.
    """
    places = locations.select("location_id", F.col("name").alias("_name"),
                              F.col("country").alias("_country"),
                              F.col("lat").alias("_req_lat"), F.col("lon").alias("_req_lon"))
    return accepted.join(places, "location_id", "inner")


def default_optional_fields(c) -> "F.Column":
    """An absent or null optional value (wind direction, visibility) becomes 0."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))


def flatten_payload(joined: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The 18 raw reading columns, keyed by (run_id, location_id).

    Names are the listed ones, untrimmed; coordinates are the payload's;
    wind_deg and visibility default to 0; the timestamp is the fetch time in
    local time.
    """
    p = PAYLOAD_COL
    first = primary_condition()
    return joined.select(
        "run_id", "location_id",
        F.col("_name").alias("city"), F.col("_name").alias("province"),
        F.col("_country").alias("country"),
        F.col(f"{p}.coord.lat").alias("latitude"), F.col(f"{p}.coord.lon").alias("longitude"),
        F.col(f"{p}.main.temp").alias("temperature"),
        F.col(f"{p}.main.feels_like").alias("feels_like"),
        F.col(f"{p}.main.temp_min").alias("temp_min"),
        F.col(f"{p}.main.temp_max").alias("temp_max"),
        F.col(f"{p}.main.humidity").alias("humidity"),
        F.col(f"{p}.main.pressure").alias("pressure"),
        first["description"].alias("weather"), first["main"].alias("weather_main"),
        F.col(f"{p}.wind.speed").alias("wind_speed"),
        default_optional_fields(f"{p}.wind.deg").alias("wind_deg"),
        F.col(f"{p}.clouds.all").alias("cloudiness"),
        default_optional_fields(f"{p}.visibility").alias("visibility"),
        local_timestamp("fetched_at", offset_hours).alias("timestamp"))


def stage_readings(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """Accepted responses joined to their place and flattened, one row per response.

    Copies are removed once, after flattening, so the shuffle carries typed
    columns rather than the response text.
    """
    staged = flatten_payload(attach_location(accepted, locations))
    return staged.dropDuplicates(RESPONSE_KEY).select(*STAGED_COLUMNS)


def coordinate_mismatches(accepted: DataFrame, locations: DataFrame, tol: float = 0.001) -> DataFrame:
    """Accepted responses whose payload coordinates stray from the listed ones."""
    joined = attach_location(accepted, locations)
    lat = F.col(f"{PAYLOAD_COL}.coord.lat")
    lon = F.col(f"{PAYLOAD_COL}.coord.lon")
    off = (F.abs(lat - F.col("_req_lat")) > F.lit(tol)) | (F.abs(lon - F.col("_req_lon")) > F.lit(tol))
    return joined.filter(off).select(
        "run_id", "location_id", F.col("_req_lat").alias("req_lat"),
        F.col("_req_lon").alias("req_lon"), lat.alias("lat"), lon.alias("lon")).dropDuplicates(RESPONSE_KEY)


def location_directory(locations: DataFrame) -> DataFrame:
    """Listed places in list order with cleaned names; every row stays."""
    dim = locations.select("location_id", "name", strip_whitespace("name").alias("name_clean"),
                           "lat", "lon", "country")
    ranked = with_position(dim, [F.col("location_id").asc()])
    return ranked.select("location_id", "position", "name", "name_clean", "lat", "lon", "country")


def request_urls(locations: DataFrame, base: str | None = None) -> DataFrame:
    """The request address of every listed place; names play no part."""
    url = request_url("lat", "lon") if base is None else request_url("lat", "lon", base)
    return locations.select("location_id", url.alias("url"))

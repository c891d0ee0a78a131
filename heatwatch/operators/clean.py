"""The two cleaning profiles of staged readings.

``full`` produces the 19-column history shape: names stripped of all white
space, five values rounded on their exact binary value (ties to even),
integers truncated, five heat levels from the unrounded temperature.
``compact`` produces the 10-column snapshot shape: names trimmed of spaces
only, temperature rounded halves away from zero, three heat levels from the
rounded temperature. NaN counts as null in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from heatwatch.functions import (
    heat_level_compact, heat_level_full, lower_description, nan_to_null, parse_local_timestamp,
    round_exact, round_half_up, strip_whitespace, trim_spaces, trim_then_lower, truncate_to_int,
)
from heatwatch.schemas import FULL_COLUMNS, SNAPSHOT_COLUMNS


def local_time(df: DataFrame, name: str = "timestamp") -> Column:
    """The reading time as TIMESTAMP_NTZ, parsing staged text when needed."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_local_timestamp(name)
    return F.col(name)


def _carry(df: DataFrame, keep) -> list[str]:
    return [c for c in keep if c in df.columns]


def clean_full(raw: DataFrame, keep=("obs_seq", "run_id", "location_id")) -> DataFrame:
    """Full profile; ``keep`` columns present in ``raw`` are carried in front."""
    t = nan_to_null("temperature")

    def rounded(c):
        return round_exact(nan_to_null(c)).alias(c)

    def whole(c):
        return truncate_to_int(nan_to_null(c)).alias(c)

    cleaned = raw.select(
        *_carry(raw, keep),
        strip_whitespace("city").alias("city"), strip_whitespace("province").alias("province"),
        "country", "latitude", "longitude",
        round_exact(t).alias("temperature"), rounded("feels_like"), rounded("temp_min"),
        rounded("temp_max"), whole("humidity"), whole("pressure"),
        lower_description("weather").alias("weather"), "weather_main",
        rounded("wind_speed"), whole("wind_deg"), whole("cloudiness"), whole("visibility"),
        heat_level_full(t).alias("heat_level"), local_time(raw).alias("timestamp"))
    return cleaned.select(*_carry(raw, keep), *FULL_COLUMNS)


def clean_compact(raw: DataFrame, keep=("obs_seq", "run_id", "location_id")) -> DataFrame:
    """Compact profile; ``keep`` columns present in ``raw`` are carried in front."""
    t = round_half_up(nan_to_null("temperature"))
    cleaned = raw.select(
        *_carry(raw, keep),
        trim_spaces("city").alias("city"), trim_spaces("province").alias("province"),
        "country", "latitude", "longitude", t.alias("temperature"),
        truncate_to_int(nan_to_null("humidity")).alias("humidity"),
        trim_then_lower("weather").alias("weather"), local_time(raw).alias("timestamp"),
        heat_level_compact(t).alias("heat_level"))
    return cleaned.select(*_carry(raw, keep), *SNAPSHOT_COLUMNS)

"""Weather-service request addresses."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of

DEFAULT_BASE_URL = "https://weather.example/v1/current"
QUERY_SUFFIX = "&units=metric&lang=en"


def plain_decimal(c) -> Column:
    """Shortest plain decimal text that reads back to the same double.

    16.5 stays ``16.5``, 17.0 becomes ``17``, and an exponent form such as
    1.0E-5 is expanded to ``0.00001``.
    """
    x = col_of(c)
    text = x.cast("string")
    expanded = F.regexp_replace(x.cast("decimal(38,30)").cast("string"), "0+$", "")
    plain = F.when(text.contains("E"), expanded).otherwise(text)
    return F.regexp_replace(plain, r"\.0*$", "")


def request_url(lat, lon, base: str = DEFAULT_BASE_URL) -> Column:
    """Request address without any credential; a key is added only when sending."""
    return F.concat(F.lit(base), F.lit("?lat="), plain_decimal(lat),
                    F.lit("&lon="), plain_decimal(lon), F.lit(QUERY_SUFFIX))

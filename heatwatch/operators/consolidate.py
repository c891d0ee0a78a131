"""One clean history out of what several loaders and reruns have appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from heatwatch.functions import heat_level_full, lower_description, nan_to_null, strip_whitespace
from heatwatch.functions.heat import FULL_BELOW, FULL_SCALE
from heatwatch.schemas import FULL_COLUMNS, HISTORY, HISTORY_COLUMNS


def consolidate(history: DataFrame) -> DataFrame:
    """Unify names and heat levels, then keep the first row of each observation.

    Rows that are equal in all but id and load time are one observation. A heat level of the five-level scale
    stays, as it was set before rounding; any other is set anew from the stored temperature.
    """
    doubles = {f.name: nan_to_null(f.name) for f in HISTORY.fields if isinstance(f.dataType, DoubleType)}
    unified = history.withColumns(doubles | {
        "city": strip_whitespace("city"), "province": strip_whitespace("province"), "weather": lower_description("weather")})
    known = F.col("heat_level").isin(*(label for _, label in FULL_SCALE), FULL_BELOW)
    levelled = unified.withColumn("heat_level", F.when(known, F.col("heat_level")).otherwise(heat_level_full("temperature")))
    first = levelled.groupBy(*FULL_COLUMNS).agg(F.min(F.struct("id", "created_at")).alias("first"))
    return first.select("first.*", *FULL_COLUMNS).select(*HISTORY_COLUMNS)

"""Column -> Column building blocks. All are native Spark expressions."""

from heatwatch.functions.colors import ratio_color, temperature_color, temperature_ratio
from heatwatch.functions.heat import (
    EXTREME_HEAT_THRESHOLD, classify, full_to_compact_level, heat_level_compact,
    heat_level_full, legend_band,
)
from heatwatch.functions.labels import (
    alert_banner, alert_label, degrees_label, percent_label, ratio_label, temperature_text,
)
from heatwatch.functions.numbers import nan_to_null, round_exact, round_half_up, truncate_to_int
from heatwatch.functions.text import (
    WHITESPACE, lower_description, strip_whitespace, trim_spaces, trim_then_lower,
)
from heatwatch.functions.times import (
    format_last_sync, local_timestamp, ntz_epoch_micros, parse_local_timestamp,
)
from heatwatch.functions.urls import plain_decimal, request_url

__all__ = [
    "EXTREME_HEAT_THRESHOLD", "WHITESPACE", "alert_banner", "alert_label", "classify",
    "degrees_label", "format_last_sync", "full_to_compact_level", "local_timestamp", "heat_level_compact",
    "heat_level_full", "legend_band", "lower_description", "nan_to_null",
    "ntz_epoch_micros", "parse_local_timestamp", "percent_label", "plain_decimal",
    "ratio_color", "ratio_label", "request_url", "round_exact", "round_half_up",
    "strip_whitespace", "temperature_color", "temperature_ratio",
    "temperature_text", "trim_spaces", "trim_then_lower", "truncate_to_int",
]

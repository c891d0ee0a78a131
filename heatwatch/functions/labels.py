"""Display text of the dashboard cards, alerts and banner."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of


def temperature_text(c) -> Column:
    """Shortest decimal text with at least one decimal: 38 gives ``38.0``."""
    return col_of(c).cast("string")


def alert_label(province, temperature) -> Column:
    """``🥵 Kelvaran — 38.4°C``."""
    return F.concat(F.lit("🥵 "), col_of(province), F.lit(" — "),
                    temperature_text(temperature), F.lit("°C"))


def degrees_label(temperature) -> Column:
    return F.concat(temperature_text(temperature), F.lit("°C"))


def percent_label(value) -> Column:
    return F.concat(col_of(value).cast("string"), F.lit("%"))


def ratio_label(part, whole) -> Column:
    """``12 / 25``."""
    return F.concat(col_of(part).cast("string"), F.lit(" / "), col_of(whole).cast("string"))


def alert_banner(n, threshold: float = 38) -> Column:
    """Banner text when ``n`` provinces alert; null when none do."""
    limit = int(threshold) if float(threshold).is_integer() else threshold
    text = F.concat(F.lit("Extreme heat detected in "), col_of(n).cast("string"),
                    F.lit(f" province(s). Temperature ≥ {limit}°C. Stay hydrated."))
    return F.when(col_of(n) > 0, text)

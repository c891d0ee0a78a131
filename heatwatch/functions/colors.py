"""Temperature colour ramp of the map layer, as native expressions.

Each step is one double operation in the order written, and channels are
truncated toward zero, so results match a plain per-value implementation
bit for bit (31.0 gives [105, 200, 149, 220], not the exact-arithmetic 150).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of

RAMP_LOW = 25.0
RAMP_HIGH = 42.0
ALPHA = 220


def temperature_ratio(c, lo: float = RAMP_LOW, hi: float = RAMP_HIGH) -> Column:
    """(t - lo) / (hi - lo) clamped to [0, 1]; null gives 1."""
    t = col_of(c)
    ratio = (t - F.lit(float(lo))) / F.lit(float(hi - lo))
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ratio))
    return F.when(t.isNull(), F.lit(1.0)).otherwise(clamped)


def _channel(x: Column) -> Column:
    return x.cast("int")


def ratio_color(ratio) -> Column:
    """Four-segment RGBA ramp: blue, to yellow-green, to orange, to red."""
    r = col_of(ratio)
    one = F.lit(1.0)
    q = F.lit(0.25)
    u1 = r / q
    u2 = (r - F.lit(0.25)) / q
    u3 = (r - F.lit(0.5)) / q
    u4 = (r - F.lit(0.75)) / q
    a = F.lit(ALPHA)
    return (F.when(r < 0.25, F.array(F.lit(0), _channel(u1 * 200.0), F.lit(255), a))
            .when(r < 0.5, F.array(_channel(u2 * 255.0), F.lit(200), _channel((one - u2) * 255.0), a))
            .when(r < 0.75, F.array(F.lit(255), _channel((one - u3) * 200.0), F.lit(0), a))
            .otherwise(F.array(F.lit(255), _channel((one - u4) * 120.0), F.lit(0), a)))


def temperature_color(c, lo: float = RAMP_LOW, hi: float = RAMP_HIGH) -> Column:
    """RGBA colour of a temperature; null is drawn red."""
    return ratio_color(temperature_ratio(c, lo, hi))

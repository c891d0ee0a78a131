"""Heat classification scales.

Each scale is a list of (lower bound, label) pairs, hottest first, plus the
label below the last bound. A bound is inclusive unless marked exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of

# Five-level scale of the full profile, applied to the unrounded temperature.
FULL_SCALE = [(38, "Extreme Heat 🔴"), (35, "Very Hot 🟠"), (30, "Hot 🟡"), (25, "Warm 🟢")]
FULL_BELOW = "Cool 🔵"

# Three-level scale of the compact profile, applied to the rounded temperature.
COMPACT_SCALE = [(38, "Extreme Heat"), (30, "Hot")]
COMPACT_BELOW = "Cool"

# Dashboard legend bands; exactly 25 falls in Cool, so that bound is exclusive.
LEGEND_SCALE = [(38, "Extreme"), (33, "Hot"), (29, "Warm"), (25, "Mild", "exclusive")]
LEGEND_BELOW = "Cool"

EXTREME_HEAT_THRESHOLD = 38.0


def classify(c, scale, below: str, null_label: str | None = None) -> Column:
    """Build a ``when`` chain from a scale; null input gives ``null_label``."""
    t = col_of(c)
    expr = F.when(t.isNull(), F.lit(null_label))
    for bound in scale:
        limit, label = bound[0], bound[1]
        exclusive = len(bound) > 2 and bound[2] == "exclusive"
        expr = expr.when(t > limit if exclusive else t >= limit, F.lit(label))
    return expr.otherwise(F.lit(below))


def heat_level_full(c) -> Column:
    """Five levels with emoji; null temperature gives null."""
    return classify(c, FULL_SCALE, FULL_BELOW)


def heat_level_compact(c) -> Column:
    """Three plain levels; null temperature is ``Cool``."""
    return classify(c, COMPACT_SCALE, COMPACT_BELOW, null_label=COMPACT_BELOW)


def legend_band(c) -> Column:
    """Legend band; null temperature gives null."""
    return classify(c, LEGEND_SCALE, LEGEND_BELOW)


def full_to_compact_level(c) -> Column:
    """Map a five-level label onto the three-level vocabulary."""
    label = col_of(c)
    return (F.when(label == FULL_SCALE[0][1], F.lit("Extreme Heat"))
            .when(label.isin(FULL_SCALE[1][1], FULL_SCALE[2][1]), F.lit("Hot"))
            .when(label.isin(FULL_SCALE[3][1], FULL_BELOW), F.lit("Cool")))

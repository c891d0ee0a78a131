"""Scalar expressions against hand-worked cases and Python's own definitions."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from heatwatch import functions as hf


def _eval(spark, values, expr_fn, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


ROUNDING_CASES = [
    # input, full value, full level, compact value, compact level
    (24.95, 24.9, "Cool 🔵", 25.0, "Cool"),
    (25.0, 25.0, "Warm 🟢", 25.0, "Cool"),
    (29.95, 29.9, "Warm 🟢", 30.0, "Hot"),
    (30.0, 30.0, "Hot 🟡", 30.0, "Hot"),
    (30.15, 30.1, "Hot 🟡", 30.2, "Hot"),
    (30.25, 30.2, "Hot 🟡", 30.3, "Hot"),
    (34.95, 35.0, "Hot 🟡", 35.0, "Hot"),
    (35.0, 35.0, "Very Hot 🟠", 35.0, "Hot"),
    (37.94, 37.9, "Very Hot 🟠", 37.9, "Hot"),
    (37.96, 38.0, "Very Hot 🟠", 38.0, "Extreme Heat"),
    (38.0, 38.0, "Extreme Heat 🔴", 38.0, "Extreme Heat"),
    (None, None, None, None, "Cool"),
]


def test_rounding_and_heat_levels(spark):
    values = [c[0] for c in ROUNDING_CASES]
    assert _eval(spark, values, hf.round_exact) == [c[1] for c in ROUNDING_CASES]
    assert _eval(spark, values, hf.heat_level_full) == [c[2] for c in ROUNDING_CASES]
    assert _eval(spark, values, hf.round_half_up) == [c[3] for c in ROUNDING_CASES]
    assert _eval(spark, values, lambda c: hf.heat_level_compact(hf.round_half_up(c))) == [
        c[4] for c in ROUNDING_CASES]


def test_round_exact_equals_python_round_on_two_decimal_grid(spark):
    values = [n / 100 for n in range(-6000, 6001)]
    got = _eval(spark, values, hf.round_exact)
    assert got == [round(v, 1) + 0.0 for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_round_exact_property(spark, values):
    got = _eval(spark, values, hf.round_exact)
    assert got == [round(v, 1) + 0.0 for v in values]


def test_nan_becomes_null(spark):
    assert _eval(spark, [float("nan"), 1.5, None], hf.nan_to_null) == [None, 1.5, None]


def test_strip_whitespace_equals_str_strip(spark):
    samples = [" Café ", "\tAlpha\n", "\xa0Kelvaran　", "\x1cA B\x1f", "​X", "", "   ",
               "Luễnrin", "a ", "\x85x\x85"]
    got = _eval(spark, samples, hf.strip_whitespace, "string")
    assert got == [s.strip() for s in samples]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x30FF, blacklist_categories=("Cs",))),
                min_size=1, max_size=20))
def test_strip_whitespace_property(spark, samples):
    assert _eval(spark, samples, hf.strip_whitespace, "string") == [s.strip() for s in samples]


def test_compact_trim_keeps_tabs(spark):
    got = _eval(spark, [" Café ", "\tAlpha\n"], hf.trim_spaces, "string")
    assert got == ["Café", "\tAlpha\n"]


def test_descriptions(spark):
    assert _eval(spark, [" Light RAIN "], hf.lower_description, "string") == ["light rain"]
    assert _eval(spark, [" Light RAIN "], hf.trim_then_lower, "string") == ["light rain"]


def test_truncation(spark):
    assert _eval(spark, [70.9, -3.7, None, 1e20], hf.truncate_to_int) == [70, -3, None, None]


COLOR_CASES = [
    (20.0, [0, 0, 255, 220]), (27.0, [0, 94, 255, 220]), (29.25, [0, 200, 255, 220]),
    (31.0, [105, 200, 149, 220]), (32.0, [164, 200, 90, 220]), (33.5, [255, 200, 0, 220]),
    (37.7, [255, 2, 0, 220]), (37.75, [255, 120, 0, 220]), (45.0, [255, 0, 0, 220]),
    (None, [255, 0, 0, 220]),
]


def test_colour_ramp(spark):
    got = _eval(spark, [c[0] for c in COLOR_CASES], hf.temperature_color)
    assert [list(x) for x in got] == [c[1] for c in COLOR_CASES]


def _python_colour(t):
    ratio = 1.0 if t is None else max(0.0, min(1.0, (t - 25.0) / 17.0))
    if ratio < 0.25:
        u = ratio / 0.25
        return [0, int(u * 200), 255, 220]
    if ratio < 0.5:
        u = (ratio - 0.25) / 0.25
        return [int(u * 255), 200, int((1 - u) * 255), 220]
    if ratio < 0.75:
        u = (ratio - 0.5) / 0.25
        return [255, int((1 - u) * 200), 0, 220]
    u = (ratio - 0.75) / 0.25
    return [255, int((1 - u) * 120), 0, 220]


def test_colour_ramp_matches_plain_python_on_grid(spark):
    values = [n / 10 for n in range(150, 500)]
    got = _eval(spark, values, hf.temperature_color)
    assert [list(x) for x in got] == [_python_colour(v) for v in values]


def test_legend_bands(spark):
    values = [38.0, 37.9, 33.0, 29.0, 25.1, 25.0, 10.0, None]
    assert _eval(spark, values, hf.legend_band) == [
        "Extreme", "Hot", "Hot", "Warm", "Mild", "Cool", "Cool", None]


def test_timestamp_parsing(spark):
    texts = ["2025-03-01T22:01:17.397233", "2025-03-01 22:01:17", "2025-03-01T22:01:17.5",
             "not-a-time", None, "2025-03-01", "2025-02-30 10:00:00", "2025-03-01 22:01:17\n",
             "2025-03-01  22:01:17", "2025-03-01T22:01:17.1234567"]
    got = _eval(spark, texts, hf.parse_local_timestamp, "string")
    assert [None if g is None else g.isoformat() for g in got] == [
        "2025-03-01T22:01:17.397233", "2025-03-01T22:01:17", "2025-03-01T22:01:17.500000",
        None, None, None, None, None, None, None]


def test_sync_label(spark):
    import datetime as dt
    got = _eval(spark, [dt.datetime(2024, 4, 1, 11, 3, 59), None], hf.format_last_sync, "timestamp_ntz")
    assert got == ["01 Apr 2024 · 11:03", "No data yet"]


def test_labels(spark):
    df = spark.createDataFrame([("Kelvaran", 38.4), ("B", 38.0)], "p string, t double")
    got = [r[0] for r in df.select(hf.alert_label("p", "t")).collect()]
    assert got == ["🥵 Kelvaran — 38.4°C", "🥵 B — 38.0°C"]
    banner = spark.range(1).select(hf.alert_banner(F.lit(2)), hf.alert_banner(F.lit(0))).first()
    assert banner[0] == "Extreme heat detected in 2 province(s). Temperature ≥ 38°C. Stay hydrated."
    assert banner[1] is None


def test_request_url_has_no_exponent(spark):
    values = [16.5, 0.00001, 104.9282, 17.0, -3.25, 1e7]
    got = _eval(spark, values, lambda c: hf.request_url(c, c))
    assert got[0] == "https://weather.example/v1/current?lat=16.5&lon=16.5&units=metric&lang=en"
    texts = [u.split("lat=")[1].split("&")[0] for u in got]
    assert texts == ["16.5", "0.00001", "104.9282", "17", "-3.25", "10000000"]
    assert all(float(t) == v for t, v in zip(texts, values))

"""Maps with silent places, hourly series, and outages that late responses correct."""

import datetime as dt
import itertools
import json
import math
import os
import random
import tempfile

import pytest
from heatwatch.operators.components import smallest_reachable
from heatwatch.operators.heat_regions import regional_heat_waves
from heatwatch.operators.hourly import hourly_temperatures
from heatwatch.plans.streams import PLACE_OUTAGES_STREAM_SQL
from heatwatch.plans.tables import read_table
from heatwatch.schemas import LOCATIONS, RESPONSES, RUNS
from heatwatch.streaming import outages
from tests.compare import duck, duck_rows, spark_rows

AT = dt.datetime(2025, 1, 1)


def _response(run, place, temperature=None):
    """A made-up response, accepted if it has a temperature."""
    body = {"coord": {"lat": 0, "lon": 0}, "main": dict.fromkeys(["temp", "feels_like", "temp_min", "temp_max", "humidity", "pressure"], temperature),
            "weather": [{"main": "Clear", "description": "clear sky"}], "wind": {"speed": 1}, "clouds": {"all": 0}}
    return run, place, AT + dt.timedelta(hours=run), None if temperature is None else 200, json.dumps(body), None, AT


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(min(1.0, half))))


def test_missed_hours_lie_on_a_straight_line(spark):
    rows = [("A", AT.replace(hour=10, minute=5), 29.0), ("A", AT.replace(hour=10, minute=50), 31.0), ("A", AT.replace(hour=13), 33.0),
            ("A", AT.replace(hour=20), float("nan")), ("A", None, 1.0), (None, AT, 1.0), ("B", AT, None), ("C", dt.datetime(1969, 12, 31, 23, 59), 5.0)]
    got = hourly_temperatures(spark.createDataFrame(rows, "province string, timestamp timestamp_ntz, temperature double"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", AT.replace(hour=10), 2, 30.0, 0), ("A", AT.replace(hour=11), 0, 31.0, 2), ("A", AT.replace(hour=12), 0, 32.0, 2),
        ("A", AT.replace(hour=13), 1, 33.0, 0), ("C", dt.datetime(1969, 12, 31, 23), 1, 5.0, 0)]


def _land(spark, folder, root, runs, places, rows):
    """Land made-up responses as one more file, take them in after a restart, and return (place, first, last, missed, rejected, recovered)."""
    spark.createDataFrame(rows, RESPONSES).coalesce(1).write.mode("append").parquet(folder)
    outages.follow_outages(spark.readStream.schema(RESPONSES).parquet(folder), runs, places, root)
    return sorted((tuple(r) for r in outages.read_outages(spark, root, runs, places).collect()), key=lambda r: r[:2])


def test_late_responses_split_shorten_and_remove_outages(spark):
    folder, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="outages-")
    runs = spark.createDataFrame([(run, AT, AT, "schedule") for run in (10, 20, 30, 40, 50)], RUNS)
    places = spark.createDataFrame([(p, "name", 0.0, 0.0, "XX") for p in (1, 2)], LOCATIONS)

    def at(run):
        return AT + dt.timedelta(hours=run)

    never = (2, 10, 50, 5, 0, None)
    got = _land(spark, folder, root, runs, places, [_response(10, 1, 5.0), _response(30, 1), _response(30, 1), _response(10, 3, 5.0), _response(15, 1, 5.0)])
    assert got == [(1, 20, 50, 4, 1, None), never]
    got = _land(spark, folder, root, runs, places, [_response(40, 1, 5.0), _response(10, 1, 5.0)])
    assert got == [(1, 20, 30, 2, 1, at(40)), (1, 50, 50, 1, 0, None), never]
    late = [_response(20, 1, 5.0), _response(50, 1, 5.0), _response(30, 2, 5.0)]
    want = [(1, 30, 30, 1, 1, at(40)), (2, 10, 20, 2, 0, at(30)), (2, 40, 50, 2, 0, None)]
    assert _land(spark, folder, root, runs, places, late) == want
    # The last batch runs again, as after a failure.
    outages.add_responses(root, runs, places)(spark.createDataFrame(late, RESPONSES), 2)
    assert sorted((tuple(r) for r in outages.read_outages(spark, root, runs, places).collect()), key=lambda r: r[:2]) == want


def test_landing_order_does_not_change_outages(spark, data_root):
    data_dir, root = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="outages-")
    runs, places, responses = (read_table(spark, data_dir, name) for name in ("runs", "locations", "responses"))
    take = outages.add_responses(root, runs, places)
    for part in (2, 0, 1):
        take(responses.where(f"pmod(hash(run_id, location_id, landed_at), 3) = {part}"), part)
    assert spark_rows(outages.read_outages(spark, root, runs, places)) == duck_rows(duck(data_dir), PLACE_OUTAGES_STREAM_SQL)


def test_heat_waves_spread_over_places_and_days(spark):
    """Made-up readings: one wave crosses the date line day by day, others are too far, too late or not hot."""
    def row(key, day, lat, lon, temperature=40.0, province="A"):
        return key, province, AT + dt.timedelta(days=day, hours=23 * (key % 2)), temperature, lat, lon

    rows = [row(9, 0, 0.0, 179.9), row(8, 1, 0.0, -179.9, 41.0, "B"), row(7, 2, 0.0, -179.7, province=None), row(6, 4, 0.0, -179.7),
            row(5, 2, 0.3, -179.7), row(4, 2, 0.0, -179.8, 37.9), row(3, 1, 0.0, -179.9, float("nan")), row(2, 1, None, 0.0), row(1, 1, float("nan"), 0.0)]
    history = spark.createDataFrame(rows, "id long, province string, timestamp timestamp_ntz, temperature double, latitude double, longitude double")
    first = AT.date()
    assert sorted(tuple(r) for r in regional_heat_waves(history).collect()) == [
        (5, first + dt.timedelta(days=2), first + dt.timedelta(days=2), 1, 1, 40.0),
        (6, first + dt.timedelta(days=4), first + dt.timedelta(days=4), 1, 1, 40.0),
        (7, first, first + dt.timedelta(days=2), 3, 2, 41.0)]


def test_long_chains_are_followed_to_their_end(spark):
    order = random.Random(3).sample(range(100, 200), 100)
    chain = list(zip(order, order[1:], strict=False)) + [(1, 1), (300, 301)]
    got = {r.a: r.to for r in smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(order, 100), 1: 1, 300: 300, 301: 300}

"""The extract job with an injected fetcher: no network needed."""

import json

from heatwatch.operators import validate as val
from heatwatch.sources.fetch import fetch_observations

SECRET = "not-a-real-key-123"  # made up for the test


def fake_fetcher(url, timeout):
    """Answers like a weather service; made-up bodies for the test."""
    if "lat=2&" in url:
        raise TimeoutError(f"read timed out for {url}")
    if "lat=3&" in url:
        return 401, json.dumps({"cod": 401, "message": "denied"})
    body = {"coord": {"lat": 1.0, "lon": 5.0}, "main": {"temp": 30.0, "feels_like": 31.0,
            "temp_min": 29.0, "temp_max": 31.0, "humidity": 50, "pressure": 1000},
            "weather": [{"main": "Rain", "description": "rain"}], "wind": {"speed": 1.0},
            "clouds": {"all": 5}}
    return 200, json.dumps(body)


def test_fetch_lands_every_result(spark):
    locations = spark.createDataFrame([(1, "A", 1.0, 5.0, "X"), (2, "B", 2.0, 5.0, "X"), (3, "C", 3.0, 5.0, "X")],
                                      "location_id long, name string, lat double, lon double, country string")
    landed = fetch_observations(locations, 42, fetcher=fake_fetcher, api_key=SECRET, parallelism=2).cache()
    rows = {r.location_id: r for r in landed.collect()}
    assert set(rows) == {1, 2, 3} and all(r.run_id == 42 for r in rows.values())
    assert rows[1].status == 200 and rows[2].status is None and rows[3].status == 401
    assert "TimeoutError" in rows[2].error and SECRET not in rows[2].error
    for r in rows.values():
        assert SECRET not in (r.body or "") and SECRET not in (r.error or "")
    verdicts = {r.location_id: r.reason for r in val.validate(landed).collect()}
    assert verdicts == {1: None, 2: "transport_error", 3: "http_error"}

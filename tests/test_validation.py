"""Acceptance rule on made-up response bodies covering every rejection reason."""

import datetime as dt
import json

from heatwatch.operators import validate as val
from heatwatch.operators.stage import stage_readings
from heatwatch.schemas import RESPONSES

# An invented valid body.
BODY = {"coord": {"lat": 11.5, "lon": 104.9},
        "main": {"temp": 37.96, "feels_like": 41.25, "temp_min": 36.04, "temp_max": 38.55,
                 "humidity": 48, "pressure": 1006},
        "weather": [{"main": "Clouds", "description": " Scattered Clouds "}],
        "wind": {"speed": 3.09, "deg": 170}, "clouds": {"all": 40}, "visibility": 10000}


def _variant(**changes):
    body = json.loads(json.dumps(BODY))
    for path, value in changes.items():
        node = body
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is ...:
            node.pop(keys[-1])
        else:
            node[keys[-1]] = value
    return json.dumps(body)


def _responses(spark, rows):
    fetched = dt.datetime(2025, 3, 1, 0, 0, 5)
    landed = dt.datetime(2025, 3, 1, 0, 1, tzinfo=dt.timezone.utc)
    data = [(1, i, fetched, status, body, error, landed) for i, (status, body, error) in enumerate(rows)]
    return spark.createDataFrame(data, RESPONSES)


CASES = [
    ((200, json.dumps(BODY), None), None, None),
    ((200, _variant(wind__deg=..., visibility=...), None), None, None),
    ((200, _variant(weather=[{"main": "Rain", "description": "a"}, {"main": "X", "description": "b"}]), None), None, None),
    ((200, _variant(coord={"lat": 12.0, "lon": 100.0}), None), None, None),
    ((200, _variant(weather=[]), None), "missing_field", None),
    ((200, _variant(wind=...), None), "missing_field", None),
    ((200, _variant(main__temp=...), None), "missing_field", None),
    ((200, _variant(main__temp=None), None), "missing_field", None),
    ((401, json.dumps({"cod": 401, "message": "denied"}), None), "http_error", "denied"),
    ((502, "<html><body>Bad gateway</body></html>", None), "malformed_json", None),
    ((200, '{"coord": {"lon": 1.0, "lat": 2.0}, "main": {"temp": 30.1', None), "malformed_json", None),
    ((200, None, None), "malformed_json", None),
    ((503, "", None), "malformed_json", None),
    ((200, "[1, 2]", None), "malformed_json", None),
    ((None, None, "ReadTimeout: read timed out"), "transport_error", "ReadTimeout: read timed out"),
]


def test_reasons_and_messages(spark):
    verdicts = {r.location_id: r for r in val.validate(_responses(spark, [c[0] for c in CASES])).collect()}
    for i, (_, reason, message) in enumerate(CASES):
        assert verdicts[i].reason == reason, (i, verdicts[i])
        assert verdicts[i].message == message, (i, verdicts[i])
        assert verdicts[i].outcome == ("accepted" if reason is None else "rejected")


def test_accepted_and_rejected_partition_the_input(spark):
    once = _responses(spark, [c[0] for c in CASES])
    responses = once.unionByName(once)  # every response landed twice
    acc = {(r.run_id, r.location_id) for r in val.accepted_responses(responses).collect()}
    rej = {(r.run_id, r.location_id) for r in val.rejected(responses).collect()}
    assert not acc & rej
    assert len(acc) + len(rej) == len(CASES)
    assert val.accepted_responses(responses).count() == len(acc)


def test_flatten_defaults_and_first_weather(spark):
    responses = _responses(spark, [c[0] for c in CASES[:4]])
    locations = spark.createDataFrame([(i, f" Place {i}\t", 11.5, 104.9, "Testland") for i in range(3)],
                                      "location_id long, name string, lat double, lon double, country string")
    staged = {r.location_id: r for r in stage_readings(val.accepted_rows(responses), locations).collect()}
    assert set(staged) == {0, 1, 2}          # location 3 is not listed
    assert staged[0].province == " Place 0\t" and staged[0].weather == " Scattered Clouds "
    assert (staged[1].wind_deg, staged[1].visibility) == (0.0, 0.0)
    assert staged[2].weather_main == "Rain"
    assert staged[0].timestamp == dt.datetime(2025, 3, 1, 7, 0, 5)


def test_bodies_that_are_not_one_json_object(spark):
    # Made-up bodies: each differs from a valid one in a way that lenient parsers accept.
    valid = ('{"coord":{"lat":1,"lon":2},"main":{"temp":3.5,"feels_like":3,"temp_min":3,"temp_max":4,"humidity":7,'
             '"pressure":9},"weather":[{"main":"Cloud","description":"cloudy"}],"wind":{"speed":1},"clouds":{"all":2}}')
    bodies = [valid, f" {valid}\n", f"{valid} xx", valid + valid, f"{valid},{valid}", valid.replace('"', "'"),
              valid.replace("3.5", "NaN")]
    rows = spark.createDataFrame([(i, 1, 200, b, None) for i, b in enumerate(bodies)],
                                 "run_id long, location_id long, status int, body string, error string")
    reasons = {r.run_id: r.reason for r in val.classify(rows).collect()}
    assert [reasons[i] for i in range(len(bodies))] == [None, None] + ["malformed_json"] * 5

"""Latest view and KPIs on a hand-made history with ties, late rows and nulls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import dashboard, watchlists
from heatwatch.operators.latest import latest_per_location


def _t(h, m):
    return dt.datetime(2024, 4, 1, h, m)


# Made-up history rows: (id, province, timestamp, temperature, humidity).
ROWS = [
    (1, "A", _t(10, 0), 39.0, 40),   # old extreme; must not alert
    (2, "A", _t(11, 0), 33.0, 70),
    (3, "B", _t(11, 1), 38.0, 71),   # exactly at the threshold
    (4, "C", _t(11, 2), 36.0, 50),   # loses the timestamp tie
    (5, "C", _t(11, 2), 38.0, 71),   # ties with B on temperature, and is newer
    (6, "D", _t(11, 3), None, None),  # active, but skipped by the KPIs
    (7, "B", _t(9, 0), 20.0, 90),    # arrives late; must not replace row 3
]


@pytest.fixture()
def history(spark):
    return spark.createDataFrame(
        ROWS, "id long, province string, timestamp timestamp_ntz, temperature double, humidity int")


def test_latest_view(history):
    latest = latest_per_location(history)
    assert sorted(r.id for r in latest.collect()) == [2, 3, 5, 6]
    again = latest_per_location(latest)
    assert sorted(r.id for r in again.collect()) == [2, 3, 5, 6]


def test_kpis_all_selected(history):
    latest = latest_per_location(history)
    assert dashboard.hottest_location(latest).first()["province"] == "C"
    cool = dashboard.coolest_location(latest).first()
    assert (cool["province"], cool["temperature"]) == ("A", 33.0)
    assert dashboard.avg_humidity(latest).first()["avg_humidity"] == 70
    assert sorted(r.province for r in dashboard.extreme_heat_alerts(latest).collect()) == ["B", "C"]
    assert dashboard.last_sync(history).first()["last_sync"] == _t(11, 3)


def test_selection_of_one_and_none(spark, history):
    latest = latest_per_location(history)
    lists = spark.createDataFrame([(1, ["A"]), (2, []), (3, None), (4, ["A", "A", None, " A", "Z"])],
                                  "watchlist_id long, provinces array<string>")
    kpis = {r.watchlist_id: r for r in watchlists.watchlist_kpis(latest, lists).collect()}
    assert set(kpis) == {1, 4}
    assert (kpis[1].hottest_province, kpis[1].coolest_province, kpis[1].avg_humidity) == ("A", "A", 70)
    assert watchlists.watchlist_alerts(latest, lists).count() == 0
    locs = spark.createDataFrame([(1, "A"), (2, " A")], "location_id long, name string")
    counts = {r.watchlist_id: (r.total, r.selected, r.active, r.expected)
              for r in watchlists.watchlist_node_counts(latest, lists, locs).collect()}
    assert counts == {1: (4, 1, 1, 1), 2: (4, 0, 0, 1), 3: (4, 0, 0, 1), 4: (4, 3, 1, 1)}
    unknown = {(r.watchlist_id, r.name) for r in watchlists.watchlist_unknown_names(history, lists).collect()}
    assert unknown == {(4, " A"), (4, "Z")}


def test_empty_history(spark):
    empty = spark.createDataFrame(
        [], "id long, province string, timestamp timestamp_ntz, temperature double, humidity int")
    latest = latest_per_location(empty)
    assert dashboard.kpi_summary(latest).count() == 0
    assert dashboard.extreme_heat_count(latest).count() == 0
    assert dashboard.hottest_location(latest).count() == 0
    row = dashboard.last_sync(empty).select(F.col("last_sync")).first()
    assert row["last_sync"] is None


def test_filter_locations(history):
    latest = latest_per_location(history)
    assert latest.transform(lambda d: dashboard.filter_locations(d)).count() == 4
    assert dashboard.filter_locations(latest, []).count() == 0
    assert [r.id for r in dashboard.filter_locations(latest, ["A", "A", "Z"]).collect()] == [2]


def test_hidden_heat_alerts_skip_rows_the_temperature_alert_covers(spark):
    # Made-up latest rows: (province, temperature, feels_like, humidity).
    rows = [("A", 36.0, 41.0, 80),   # humid heat below the alert line
            ("B", 39.0, 44.0, 60),   # already a temperature alert
            ("C", None, 38.0, 90),   # no temperature, feels extreme
            ("D", 37.9, 37.9, 50),   # below on both
            ("E", 30.0, None, 50)]   # no feels-like value
    df = spark.createDataFrame(rows, "province string, temperature double, feels_like double, humidity int") \
        .withColumn("timestamp", F.lit(_t(12, 0)))
    got = sorted(r.province for r in dashboard.hidden_heat_alerts(df).collect())
    assert got == ["A", "C"]

"""Histories that are replaced, completed or followed step by step."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import arrivals, dashboard, periods
from heatwatch.operators.consolidate import consolidate
from heatwatch.operators.latest import latest_per_location
from heatwatch.operators.slots import read_slots
from heatwatch.operators.timeline import dashboard_timeline
from heatwatch.plans import history as jobs
from heatwatch.plans import loads, watchlists
from heatwatch.plans.tables import read_table
from heatwatch.schemas import HISTORY
from heatwatch.sources.versions import publish, read_current
from heatwatch.streaming import notifications
from tests.compare import duck, duck_rows, spark_rows


def _history(spark, data_root, name="sf0.001"):
    return read_table(spark, os.path.join(data_root, name), "history")


def _folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_failed_write_leaves_the_old_table(spark):
    path = _folder("versions")
    table = spark.range(5)
    assert read_current(spark, path, table.schema).count() == 0
    publish(table, path)
    breaks = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        publish(breaks, path)
    assert read_current(spark, path, table.schema).count() == 5
    # A table can be replaced by rows read from itself.
    publish(read_current(spark, path, table.schema).where("id > 2"), path)
    assert sorted(r.id for r in read_current(spark, path, table.schema).collect()) == [3, 4]


def test_only_named_parts_are_replaced(spark):
    path = _folder("parts")
    schema = spark.createDataFrame([], "n long, part_name string").schema
    publish(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], schema), path, part="part_name")
    publish(spark.createDataFrame([(4, "b"), (5, "c / d")], schema), path, part="part_name")
    assert sorted(map(tuple, read_current(spark, path, schema, part="part_name").collect())) == [(1, "a"), (4, "b"), (5, "c / d")]


def test_loading_all_runs_twice_changes_only_ids_and_times(spark, data_root):
    data_dir, out = os.path.join(data_root, "odd"), _folder("reruns")
    first = spark_rows(loads.rerun_safe_etl(spark, data_dir, out))
    rows = spark_rows(read_slots(spark, f"{out}/history").drop("id", "created_at"))
    assert spark_rows(loads.rerun_safe_etl(spark, data_dir, out)) == first
    history = read_slots(spark, f"{out}/history")
    assert spark_rows(history.drop("id", "created_at")) == rows
    assert history.select("slot", "location_id").distinct().count() == history.select("id").distinct().count() == len(rows)
    # (run_id, slot, inserted, replaced, history_rows, kept)
    assert sum(r[2] for r in first) == sum(r[5] for r in first) == len(rows) and sum(r[3] for r in first) > 0


def test_consolidating_again_changes_nothing(spark, data_root):
    once = consolidate(_history(spark, data_root, "odd")).persist()
    assert spark_rows(consolidate(once)) == spark_rows(once)
    once.unpersist()


def test_last_hour_of_the_timeline_is_the_current_dashboard(spark, data_root):
    history = _history(spark, data_root)
    last = dashboard_timeline(history).orderBy(F.desc("hour")).first()
    now = dashboard.kpi_summary(latest_per_location(history)).first()
    assert (last.active, last.hottest_province, last.hottest_temperature, last.coolest_province, last.avg_humidity) == (
        now.active, now.hottest_province, now.hottest_temperature, now.coolest_province, now.avg_humidity)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_beats_the_usual_temperature(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    got = jobs.forecast_next_day(spark, data_dir).toPandas()
    assert got.predicted.notna().all() and (got.groupby("province").hour.nunique() == 24).all()
    con = duck(data_dir)
    con.register("forecast", got)
    errors = con.execute("""
        WITH u AS (SELECT * FROM history WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
        p AS (SELECT hour("timestamp") AS h, avg(temperature) AS usual FROM u
              WHERE "timestamp" <= (SELECT max("timestamp") - INTERVAL 24 HOUR FROM history) GROUP BY 1)
        SELECT count(*), avg(abs(temperature - predicted)), avg(abs(temperature - usual))
        FROM u JOIN forecast f ON u.province = f.province AND date_trunc('hour', "timestamp") = f.hour JOIN p ON h = hour("timestamp")""").fetchall()[0]
    assert errors[0] >= 100 and errors[1] < 0.8 * errors[2]


def test_forecast_of_little_history(spark, data_root):
    none = _history(spark, data_root).limit(0)
    assert jobs.forecast.forecast_next_day(none).count() == 0
    one = spark.createDataFrame([("A", dt.datetime(2025, 1, 1, 5, 30), 20.0), ("B", dt.datetime(2025, 1, 9), 9.0)],
                                "province string, timestamp timestamp_ntz, temperature double")
    got = jobs.forecast.forecast_next_day(one, dt.datetime(2025, 1, 1, 6)).collect()
    assert {(r.province, r.predicted) for r in got} == {("A", 20.0)}
    assert min(r.hour for r in got) == dt.datetime(2025, 1, 1, 7) and len(got) == 24


def _in_batches(history, bounds):
    """The history cut at some ids, to arrive piece by piece."""
    edges = [0, *bounds, 2**62]
    return [history.where((F.col("id") > a) & (F.col("id") <= b)) for a, b in zip(edges, edges[1:], strict=False)]


def test_latest_versions_refresh_from_new_rows_alone(spark, data_root):
    history, path = _history(spark, data_root), _folder("versions-of-latest")
    for i, _ in enumerate(parts := _in_batches(history, [700, 1500])):
        arrived = parts[0]
        for part in parts[1:i + 1]:
            arrived = arrived.union(part)
        arrivals.refresh_latest_versions(arrived, path)
    want = duck_rows(duck(os.path.join(data_root, "sf0.001")), jobs.LATEST_VIEW_VERSIONS_SQL)
    assert spark_rows(arrivals.read_latest_versions(spark, path)) == want
    arrivals.refresh_latest_versions(history, path)
    assert spark_rows(arrivals.read_latest_versions(spark, path)) == want
    in_force = arrivals.read_latest_versions(spark, path).where("replaced_by IS NULL").select(*HISTORY.names)
    assert spark_rows(in_force) == spark_rows(latest_per_location(history))


@pytest.mark.parametrize("bounds", [[], [3, 6, 7]])
def test_one_notification_for_each_change(spark, bounds):
    """Made-up readings of two provinces; some arrive late or without a time or temperature."""
    at = [dt.datetime(2025, 6, 1, h) for h in range(12)]
    rows = [(1, "A", at[1], 39.0), (2, "A", at[2], 40.0), (3, None, None, 38.0), (4, "A", at[1], 20.0), (5, None, None, float("nan")),
            (6, "A", at[3], None), (7, "A", at[3], 38.0), (8, None, at[0], 41.0), (9, None, None, 10.0), (10, "A", at[4], 37.9)]
    landing, root = _folder("landing"), _folder("notifications")
    history = spark.createDataFrame(rows, "id long, province string, timestamp timestamp_ntz, temperature double")
    for i, part in enumerate(_in_batches(history, bounds)):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
        # Each piece arrives after a restart.
        notifications.heat_notifications(spark.readStream.schema(history.schema).parquet(f"{landing}/*"), root)
    want = [(1, "raised"), (3, "raised"), (5, "cleared"), (6, "cleared"), (7, "raised"), (8, "raised"), (10, "cleared")]
    assert sorted((r.id, r.event) for r in notifications.read_events(spark, root).collect()) == want
    # The last batch runs again, as after a failure.
    notifications.notify_changes(root)(part, len(bounds))
    assert sorted((r.id, r.event) for r in notifications.read_events(spark, root).collect()) == want


def test_a_refresh_shows_new_history_on_all_pages(spark, data_root):
    out = _folder("dashboards")
    for name in ("sf0.001", "odd"):
        pages = watchlists.publish_dashboards(spark, os.path.join(data_root, name), out)
        alerts = read_current(spark, f"{out}/alerts", pages.select("watchlist_id", "province", "temperature", "timestamp").schema)
        assert spark_rows(alerts) == spark_rows(pages.where("alert").select(*alerts.columns))
    assert spark_rows(pages) == duck_rows(duck(os.path.join(data_root, "odd")), watchlists.PUBLISH_DASHBOARDS_SQL)


def test_any_period_is_answered_from_daily_summaries(spark):
    """Made-up readings of three days, of which one is loaded again with a late reading."""
    path, days = _folder("summaries"), [dt.date(2025, 3, 31), dt.date(2025, 4, 1), dt.date(2025, 4, 2)]
    rows = [("A", dt.datetime.combine(day, dt.time(i)), float(i)) for day in days for i in range(10)]
    schema = "province string, timestamp timestamp_ntz, temperature double"
    odd = [(None, rows[0][1], 90.0), ("A", None, 90.0), ("A", rows[0][1], None), ("A", rows[0][1], float("nan"))]
    periods.refresh_daily_summaries(spark.createDataFrame(rows + odd, schema), path)
    late = [r for r in rows if r[1].date() == days[1]] + [("B", dt.datetime.combine(days[1], dt.time(3)), 50.0)]
    periods.refresh_daily_summaries(spark.createDataFrame(late, schema), path)
    got = periods.period_report(periods.read_daily_summaries(spark, path), [(days[1], days[2]), (days[0], days[0]), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (days[1], days[2], "A", 20, 1, 4.0, 8.0), (days[1], days[2], "B", 1, 1, 50.0, 50.0), (days[1], days[2], None, 21, 2, 5.0, 9.0),
        (days[0], days[0], "A", 10, 1, 4.0, 8.0), (days[0], days[0], None, 10, 1, 4.0, 8.0)], key=str)


def test_a_reading_that_is_no_number_is_not_hot(spark):
    rows = [(1, "A", None, float("nan"), 50, float("nan")), (2, "B", None, 39.0, 60, 40.0)]
    latest = spark.createDataFrame(rows, "id long, province string, timestamp timestamp_ntz, temperature double, humidity int, feels_like double")
    assert [r.province for r in dashboard.extreme_heat_alerts(latest).collect()] == ["B"]
    assert dashboard.hottest_location(latest).first().province == "B"
    assert dashboard.extreme_heat_count(latest).first().n == 1 and dashboard.hidden_heat_alerts(latest).count() == 0

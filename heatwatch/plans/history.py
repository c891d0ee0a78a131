"""Jobs over the whole accumulated history: clean-up, versions, past figures and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from heatwatch.operators import arrivals, forecast, heat_regions, hourly, periods, timeline
from heatwatch.operators.consolidate import consolidate
from heatwatch.plans.cleaning import WS_SQL
from heatwatch.plans.ingest import metres_sql
from heatwatch.plans.tables import read_table
from heatwatch.schemas import FULL_COLUMNS, HISTORY, HISTORY_COLUMNS
from heatwatch.session import job_dir
from heatwatch.sources.versions import publish, read_current


def consolidate_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the history as one clean table without rerun copies.

    Readers of ``target`` see its old rows until the new ones are complete. Running the job on its own
    output changes nothing.
    """
    path = target or job_dir(spark, "consolidated-history")
    publish(consolidate(read_table(spark, data_dir, "history")), path)
    return read_current(spark, path, HISTORY)


_DOUBLES = ["latitude", "longitude", "temperature", "feels_like", "temp_min", "temp_max", "wind_speed"]
_QUOTED = ", ".join('"timestamp"' if c == "timestamp" else c for c in FULL_COLUMNS)
CONSOLIDATE_HISTORY_SQL = f"""
WITH n AS (
  SELECT * REPLACE (trim(city, {WS_SQL}) AS city, trim(province, {WS_SQL}) AS province, trim(lower(weather), {WS_SQL}) AS weather,
    {', '.join(f'CASE WHEN NOT isnan({c}) THEN {c} END AS {c}' for c in _DOUBLES)}) FROM history),
l AS (
  SELECT * REPLACE (CASE WHEN heat_level IN ('Extreme Heat 🔴', 'Very Hot 🟠', 'Hot 🟡', 'Warm 🟢', 'Cool 🔵') THEN heat_level
    WHEN temperature >= 38 THEN 'Extreme Heat 🔴' WHEN temperature >= 35 THEN 'Very Hot 🟠' WHEN temperature >= 30 THEN 'Hot 🟡'
    WHEN temperature >= 25 THEN 'Warm 🟢' WHEN temperature < 25 THEN 'Cool 🔵' END AS heat_level) FROM n)
SELECT {', '.join('"timestamp"' if c == 'timestamp' else c for c in HISTORY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_QUOTED} ORDER BY id) AS nth FROM l)
WHERE nth = 1
"""


def latest_view_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every version of the latest view, brought up to date from newly loaded history rows alone."""
    path = target or job_dir(spark, "latest-view-versions")
    arrivals.refresh_latest_versions(read_table(spark, data_dir, "history"), path)
    return arrivals.read_latest_versions(spark, path)


BECAME_LATEST_CTE = """
w AS (SELECT *, max("timestamp") OVER (PARTITION BY province ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM history),
c AS (SELECT * EXCLUDE (newest) FROM w WHERE newest IS NULL OR "timestamp" >= newest)
"""
LATEST_VIEW_VERSIONS_SQL = f"""
WITH {BECAME_LATEST_CTE}
SELECT {', '.join('"timestamp"' if c == 'timestamp' else c for c in HISTORY_COLUMNS)},
  lead(id) OVER (PARTITION BY province ORDER BY id) AS replaced_by, lead(created_at) OVER (PARTITION BY province ORDER BY id) AS replaced_at
FROM c
"""


def dashboard_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dashboard showed at each past hour, as far as rows had been loaded by then."""
    return timeline.dashboard_timeline(read_table(spark, data_dir, "history"))


DASHBOARD_TIMELINE_SQL = """
WITH t AS (SELECT * REPLACE (CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature) FROM history),
h AS (SELECT DISTINCT date_trunc('hour', created_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour FROM history),
s AS (SELECT hour, province, max({'ts': coalesce("timestamp", TIMESTAMP '0001-01-01'), 'id': id}) AS newest
      FROM h JOIN t ON created_at <= hour GROUP BY hour, province),
l AS (SELECT hour, t.* FROM s JOIN t ON t.id = s.newest.id)
SELECT hour, count(*) AS active, max("timestamp") AS last_sync,
  first(province ORDER BY temperature DESC NULLS LAST, "timestamp" DESC NULLS LAST, id DESC) FILTER (WHERE temperature IS NOT NULL) AS hottest_province,
  max(temperature) AS hottest_temperature,
  first(province ORDER BY temperature, "timestamp" DESC NULLS LAST, id DESC) FILTER (WHERE temperature IS NOT NULL) AS coolest_province,
  min(temperature) AS coolest_temperature, CAST(trunc(avg(humidity)) AS INTEGER) AS avg_humidity,
  count(*) FILTER (WHERE temperature >= 38) AS alerts
FROM l GROUP BY hour
"""


def forecast_next_day(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Every province's expected temperature in each of the 24 hours after ``cut``."""
    return forecast.forecast_next_day(read_table(spark, data_dir, "history"), cut)


def period_temperature_report(spark: SparkSession, data_dir: str, periods_asked: list[tuple[dt.date, dt.date]] | None = None,
                              target: str | None = None) -> DataFrame:
    """Temperature quantiles of weeks and months, or of ``periods_asked``, from stored daily summaries."""
    path = target or job_dir(spark, "daily-summaries")
    periods.refresh_daily_summaries(read_table(spark, data_dir, "history"), path)
    return periods.period_report(periods.read_daily_summaries(spark, path), periods_asked)


PERIOD_TEMPERATURE_REPORT_SQL = """
WITH u AS (SELECT province, temperature, CAST("timestamp" AS DATE) AS day FROM history
           WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
p AS (SELECT CAST(date_trunc('month', day) AS DATE) AS first_day, last_day(day) AS last_day, province, temperature FROM u
      UNION ALL SELECT CAST(date_trunc('week', day) AS DATE), CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE), province, temperature FROM u),
g AS (SELECT first_day, last_day, province, province AS name, temperature FROM p
      UNION ALL SELECT first_day, last_day, NULL, province, temperature FROM p),
r AS (SELECT *, row_number() OVER w AS nth, count(*) OVER (PARTITION BY first_day, last_day, province) AS total
      FROM g WINDOW w AS (PARTITION BY first_day, last_day, province ORDER BY temperature))
SELECT first_day, last_day, province, count(*) AS n, count(DISTINCT name) AS provinces,
  min(temperature) FILTER (WHERE nth * 100 >= total * 50) AS p50, min(temperature) FILTER (WHERE nth * 100 >= total * 90) AS p90
FROM r GROUP BY first_day, last_day, province
"""


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An evenly spaced hourly temperature series for every province, missed hours filled in."""
    return hourly.hourly_temperatures(read_table(spark, data_dir, "history"))


HOURLY_TEMPERATURE_SERIES_SQL = """
WITH r AS (SELECT province, date_trunc('hour', "timestamp") AS h, count(*) AS n, avg(temperature) AS t FROM history
           WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL),
s AS (SELECT province, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour FROM r GROUP BY province),
b AS (SELECT s.*, e.h AS a, e.t AS ta, e.n FROM s ASOF JOIN r e ON s.province = e.province AND s.hour >= e.h),
c AS (SELECT b.*, e.h AS z, e.t AS tz FROM b ASOF JOIN r e ON b.province = e.province AND b.hour <= e.h)
SELECT province, hour, CASE WHEN a = z THEN n ELSE 0 END AS n,
  CASE WHEN a = z THEN ta ELSE ta + (tz - ta) * date_diff('hour', a, hour) / date_diff('hour', a, z) END AS temperature,
  greatest(date_diff('hour', a, z) - 1, 0) AS gap FROM c
"""


def regional_heat_waves(spark: SparkSession, data_dir: str, threshold: float = 38.0, radius_m: int = 25_000) -> DataFrame:
    """Extreme-heat readings of neighbouring places and days, joined into regional heat waves."""
    return heat_regions.regional_heat_waves(read_table(spark, data_dir, "history"), threshold, radius_m)


REGIONAL_HEAT_WAVES_SQL = f"""
WITH RECURSIVE h AS (SELECT id, province, temperature, latitude, longitude, CAST("timestamp" AS DATE) AS day FROM history
  WHERE temperature >= 38 AND NOT isnan(temperature) AND "timestamp" IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
l AS (SELECT a.id AS a, b.id AS b FROM h a JOIN h b ON abs(a.day - b.day) <= 1
      WHERE {metres_sql('a', 'b', 'latitude', 'longitude')} <= 25000),
c AS (SELECT id, id AS reached FROM h UNION SELECT c.id, l.b FROM c JOIN l ON l.a = c.reached)
SELECT wave_id, min(day) AS first_day, max(day) AS last_day, count(*) AS readings, count(DISTINCT province) AS provinces, max(temperature) AS peak
FROM h JOIN (SELECT id, min(reached) AS wave_id FROM c GROUP BY id) USING (id) GROUP BY wave_id
"""

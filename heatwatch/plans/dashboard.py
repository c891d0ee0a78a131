"""Dashboard jobs: every question the dashboard answers on a refresh.

Every job starts from the latest view of the history table (the newest row
of each exact province value) and, except where noted, selects all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatwatch.functions import alert_label, format_last_sync, ratio_color, temperature_ratio
from heatwatch.operators import dashboard as ops
from heatwatch.operators.latest import latest_per_location as latest_view, newest_first
from heatwatch.operators.ordered import with_position
from heatwatch.plans.tables import read_table
from heatwatch.session import job_dir

# DuckDB statement of the latest view, shared by the reference SQL below.
LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY province ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS rn
    FROM history)
  WHERE rn = 1)
"""

# Colour ramp in DuckDB, one double operation at a time, channels truncated.
_RAMP_SQL = """
CASE WHEN r < 0.25 THEN [0, trunc((r / 0.25) * 200.0)::INTEGER, 255, 220]
     WHEN r < 0.5 THEN [trunc(((r - 0.25) / 0.25) * 255.0)::INTEGER, 200,
                        trunc((1.0 - (r - 0.25) / 0.25) * 255.0)::INTEGER, 220]
     WHEN r < 0.75 THEN [255, trunc((1.0 - (r - 0.5) / 0.25) * 200.0)::INTEGER, 0, 220]
     ELSE [255, trunc((1.0 - (r - 0.75) / 0.25) * 120.0)::INTEGER, 0, 220] END
"""
_RATIO_SQL = ("CASE WHEN temperature IS NULL THEN 1.0 "
              "ELSE greatest(0.0, least(1.0, (temperature - 25.0) / 17.0)) END")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_view(_history(spark, data_dir))


def read_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history with all 21 columns exactly as stored."""
    return _history(spark, data_dir)


READ_HISTORY_TABLE_SQL = "SELECT * FROM history"


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest whole row per exact province value."""
    return _latest(spark, data_dir)


LATEST_PER_LOCATION_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All history rows numbered newest first (ties by the greater id)."""
    rows = _history(spark, data_dir).select("id", "province", "timestamp")
    ranked = with_position(rows, newest_first())
    return ranked.select("position", "id", "province", "timestamp")


HISTORY_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS position,
       id, province, "timestamp"
FROM history
"""


def hottest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hottest_location(_latest(spark, data_dir))


HOTTEST_LOCATION_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, "timestamp", id FROM latest WHERE temperature IS NOT NULL
ORDER BY temperature DESC, "timestamp" DESC NULLS LAST, id DESC LIMIT 1
"""


def coolest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coolest_location(_latest(spark, data_dir))


COOLEST_LOCATION_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, "timestamp", id FROM latest WHERE temperature IS NOT NULL
ORDER BY temperature ASC, "timestamp" DESC NULLS LAST, id DESC LIMIT 1
"""


def avg_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_humidity(_latest(spark, data_dir))


AVG_HUMIDITY_SQL = f"""
WITH {LATEST_CTE}
SELECT trunc(avg(humidity))::INTEGER AS avg_humidity, count(humidity) AS n FROM latest
"""


def extreme_heat_alerts(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    return ops.extreme_heat_alerts(_latest(spark, data_dir), threshold)


EXTREME_HEAT_ALERTS_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, "timestamp" FROM latest WHERE temperature >= 38
"""


def hidden_heat_alerts(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    """Latest readings that feel extremely hot although their temperature is below the alert line."""
    return ops.hidden_heat_alerts(_latest(spark, data_dir), threshold)


HIDDEN_HEAT_ALERTS_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, feels_like, humidity, "timestamp" FROM latest
WHERE feels_like >= 38 AND NOT coalesce(temperature >= 38, false)
"""


def extreme_heat_count(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    return ops.extreme_heat_count(_latest(spark, data_dir), threshold)


EXTREME_HEAT_COUNT_SQL = f"""
WITH {LATEST_CTE}
SELECT count(*) AS n FROM latest WHERE temperature >= 38 HAVING count(*) > 0
"""


def temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_ranking(_latest(spark, data_dir))


TEMPERATURE_RANKING_SQL = f"""
WITH {LATEST_CTE}
SELECT row_number() OVER (ORDER BY temperature DESC NULLS LAST, province ASC NULLS LAST)
         AS position, province, temperature
FROM latest
"""


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.map_points(_latest(spark, data_dir))


MAP_POINTS_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, [longitude, latitude] AS position,
       temperature * 1500.0 AS elevation, {_RAMP_SQL} AS color
FROM (SELECT *, {_RATIO_SQL} AS r FROM latest)
"""


def temperature_color_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio and colour of every distinct stored temperature (null once)."""
    temps = _history(spark, data_dir).select("temperature").distinct()
    ratio = temperature_ratio("temperature")
    return temps.select("temperature", ratio.alias("ratio"), ratio_color(ratio).alias("color"))


TEMPERATURE_COLOR_RAMP_SQL = f"""
SELECT temperature, r AS ratio, {_RAMP_SQL} AS color
FROM (SELECT temperature, {_RATIO_SQL} AS r FROM (SELECT DISTINCT temperature FROM history))
"""


def relative_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.relative_temperature(_latest(spark, data_dir))


RELATIVE_TEMPERATURE_SQL = f"""
WITH {LATEST_CTE}, b AS (SELECT min(temperature) AS lo, max(temperature) AS hi FROM latest)
SELECT province, temperature,
       CASE WHEN temperature IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (temperature - lo) / (hi - lo) END AS rel
FROM latest, b
"""


def legend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legend_bands(_latest(spark, data_dir))


LEGEND_BANDS_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature,
       CASE WHEN temperature IS NULL THEN NULL WHEN temperature >= 38 THEN 'Extreme'
            WHEN temperature >= 33 THEN 'Hot' WHEN temperature >= 29 THEN 'Warm'
            WHEN temperature > 25 THEN 'Mild' ELSE 'Cool' END AS band
FROM latest
"""


def location_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null province names in code point order, numbered."""
    return ops.distinct_locations(_history(spark, data_dir))


LOCATION_LIST_SQL = """
SELECT row_number() OVER (ORDER BY province) AS position, province
FROM (SELECT DISTINCT province FROM history WHERE province IS NOT NULL)
"""


def last_sync_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading time over all provinces and its display text."""
    newest = ops.last_sync(_history(spark, data_dir))
    return newest.select("last_sync", format_last_sync("last_sync").alias("label"))


LAST_SYNC_LABEL_SQL = """
SELECT max("timestamp") AS last_sync,
       coalesce(strftime(max("timestamp"), '%d %b %Y · %H:%M'), 'No data yet') AS label
FROM history
"""


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "locations")
    return ops.node_counts(_latest(spark, data_dir), locations)


_EXPECTED_SQL = """
(SELECT count(DISTINCT trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28)
   || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192)
   || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
   || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
   || chr(12288))) FROM locations)
"""

NODE_COUNTS_SQL = f"""
WITH {LATEST_CTE}
SELECT count(*) AS total, count(DISTINCT province) AS selected, count(province) AS active,
       {_EXPECTED_SQL} AS expected
FROM latest
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kpi_summary(_latest(spark, data_dir)).select(
        "hottest_province", "hottest_temperature", "coolest_province", "coolest_temperature",
        "avg_humidity", "active")


_EXTREMES_SQL = """
(SELECT province FROM latest WHERE temperature IS NOT NULL
  ORDER BY temperature DESC, "timestamp" DESC NULLS LAST, id DESC LIMIT 1) AS hottest_province,
(SELECT max(temperature) FROM latest) AS hottest_temperature,
(SELECT province FROM latest WHERE temperature IS NOT NULL
  ORDER BY temperature ASC, "timestamp" DESC NULLS LAST, id DESC LIMIT 1) AS coolest_province,
(SELECT min(temperature) FROM latest) AS coolest_temperature,
(SELECT trunc(avg(humidity))::INTEGER FROM latest) AS avg_humidity
"""

KPI_SUMMARY_SQL = f"""
WITH {LATEST_CTE}
SELECT {_EXTREMES_SQL}, (SELECT count(*) FROM latest) AS active
WHERE (SELECT count(*) FROM latest) > 0
"""


def alert_labels(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    alerts = ops.extreme_heat_alerts(_latest(spark, data_dir), threshold)
    return alerts.select("province", "temperature",
                         alert_label("province", "temperature").alias("label"))


ALERT_LABELS_SQL = f"""
WITH {LATEST_CTE}
SELECT province, temperature, '🥵 ' || province || ' — ' || CAST(temperature AS VARCHAR) || '°C' AS label
FROM latest WHERE temperature >= 38
"""


def kpi_labels(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    """Card texts and the alert banner of the default selection."""
    return ops.display_labels(_latest(spark, data_dir), read_table(spark, data_dir, "locations"),
                              threshold)


KPI_LABELS_SQL = f"""
WITH {LATEST_CTE}
SELECT CAST(max(temperature) AS VARCHAR) || '°C' AS hottest_label,
       CAST(min(temperature) AS VARCHAR) || '°C' AS coolest_label,
       CAST(trunc(avg(humidity))::INTEGER AS VARCHAR) || '%' AS humidity_label,
       CAST(count(*) AS VARCHAR) || ' / ' || CAST({_EXPECTED_SQL} AS VARCHAR) AS active_label,
       CASE WHEN count(*) FILTER (WHERE temperature >= 38) > 0 THEN
         'Extreme heat detected in ' || CAST(count(*) FILTER (WHERE temperature >= 38) AS VARCHAR)
         || ' province(s). Temperature ≥ 38°C. Stay hydrated.' END AS alert_text
FROM latest HAVING count(*) > 0
"""


def dashboard_outputs(latest: DataFrame, locations: DataFrame,
                      threshold: float = 38.0) -> dict[str, DataFrame]:
    """Everything one refresh shows, all derived from a single latest view."""
    agg = latest.agg(
        F.count(F.lit(1)).alias("total"), F.max("timestamp").alias("last_sync"),
        *ops.extreme_aggregates(),
        F.count_if(F.col("temperature") >= F.lit(float(threshold))).alias("alerts"))
    summary = agg.select(
        "total", F.col("total").alias("active"), ops.expected_nodes(locations).alias("expected"),
        "last_sync", format_last_sync("last_sync").alias("sync_label"),
        F.col("_hot.province").alias("hottest_province"),
        F.col("_hot.temperature").alias("hottest_temperature"),
        F.col("_cool.province").alias("coolest_province"),
        F.col("_cool.temperature").alias("coolest_temperature"),
        "avg_humidity", "alerts")
    return {
        "summary": summary,
        "alerts": ops.extreme_heat_alerts(latest, threshold),
        "ranking": ops.temperature_ranking(latest),
        "map_points": ops.map_points(latest),
        "detail": ops.detail_table(latest),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row of a refresh for the default selection (also when empty).

    The latest view is written once under ``out_dir`` and everything else is read
    from it: the ``summary`` returned, and the ``alerts``, ``ranking``,
    ``map_points`` and ``detail`` tables beside it. Nothing stays cached, so the
    next refresh sees rows that arrived meanwhile.
    """
    root = (out_dir or job_dir(spark, "dashboard")).rstrip("/")
    latest_view(_history(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/latest")
    outputs = dashboard_outputs(spark.read.parquet(f"{root}/latest"), read_table(spark, data_dir, "locations"))
    for name, output in outputs.items():
        output.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/summary")


DASHBOARD_REFRESH_SQL = f"""
WITH {LATEST_CTE}
SELECT (SELECT count(*) FROM latest) AS total, (SELECT count(*) FROM latest) AS active,
       {_EXPECTED_SQL} AS expected,
       (SELECT max("timestamp") FROM latest) AS last_sync,
       coalesce(strftime((SELECT max("timestamp") FROM latest), '%d %b %Y · %H:%M'),
                'No data yet') AS sync_label,
       {_EXTREMES_SQL},
       (SELECT count(*) FROM latest WHERE temperature >= 38) AS alerts
"""


def stale_provinces(spark: SparkSession, data_dir: str, max_age_hours: float = 3.0) -> DataFrame:
    """Provinces whose newest reading lags the last sync by more than ``max_age_hours``."""
    return ops.stale_locations(_latest(spark, data_dir), max_age_hours)


STALE_PROVINCES_SQL = f"""
WITH {LATEST_CTE}, s AS (SELECT max("timestamp") AS last_sync FROM latest)
SELECT province, "timestamp", last_sync,
       date_diff('second', "timestamp", last_sync) / 3600.0 AS age_hours
FROM latest, s
WHERE "timestamp" IS NULL OR date_diff('second', "timestamp", last_sync) / 3600.0 > 3.0
"""

"""Audit jobs over history, runs, responses and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.operators import history_checks as hist
from heatwatch.operators import run_checks as runs_ops
from heatwatch.plans.tables import read_table

_STRIP_CHARS_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) "
    "|| chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) "
    "|| chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) "
    "|| chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)")


def history_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.rerun_duplicates(read_table(spark, data_dir, "history"))


HISTORY_RERUN_DUPLICATES_SQL = """
SELECT min(id) AS first_id, count(*) AS n, province, "timestamp"
FROM history
GROUP BY city, province, country, latitude, longitude, temperature, feels_like, temp_min,
         temp_max, humidity, pressure, weather, weather_main, wind_speed, wind_deg, cloudiness,
         visibility, heat_level, "timestamp"
HAVING count(*) >= 2
"""


def late_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.late_rows(read_table(spark, data_dir, "history"))


LATE_HISTORY_ROWS_SQL = """
SELECT id, province, "timestamp", newest_before FROM (
  SELECT id, province, "timestamp",
         max("timestamp") OVER (PARTITION BY province ORDER BY id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM history WHERE province IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE "timestamp" < newest_before
"""


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.coverage(read_table(spark, data_dir, "history"))


LOCATION_COVERAGE_SQL = """
SELECT province, count(*) AS n, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM history WHERE province IS NOT NULL GROUP BY province
"""


def daily_heat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.daily_summary(read_table(spark, data_dir, "history"))


DAILY_HEAT_SUMMARY_SQL = """
SELECT province, CAST("timestamp" AS DATE) AS day, count(*) AS n, max(temperature) AS max_temp,
       min(temperature) AS min_temp, avg(humidity) AS avg_humidity,
       count(*) FILTER (WHERE temperature >= 38) AS alert_readings
FROM history WHERE province IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY province, CAST("timestamp" AS DATE)
"""


def heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.heat_episodes(read_table(spark, data_dir, "history"))


HEAT_EPISODES_SQL = """
WITH rows AS (
  SELECT id, province, "timestamp", temperature, temperature >= 38 AS hot,
         row_number() OVER (PARTITION BY province ORDER BY "timestamp", id) AS rn
  FROM history
  WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)),
marked AS (
  SELECT *, rn - row_number() OVER (PARTITION BY province, hot ORDER BY "timestamp", id) AS grp
  FROM rows)
SELECT province, arg_min(id, rn) AS start_id, min("timestamp") AS start_ts,
       max("timestamp") AS end_ts, count(*) AS readings, max(temperature) AS peak
FROM marked WHERE hot GROUP BY province, grp
"""


def heat_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.heat_level_counts(read_table(spark, data_dir, "history"))


HEAT_LEVEL_COUNTS_SQL = "SELECT heat_level, count(*) AS n FROM history GROUP BY heat_level"


def approx_daily_active_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct provinces per local day (within 5% relative)."""
    return hist.approx_daily_active(read_table(spark, data_dir, "history"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated per-province median and 90th percentile of temperature."""
    return hist.approx_quantiles(read_table(spark, data_dir, "history"))


def missed_extract_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.missed_hours(spark, read_table(spark, data_dir, "runs"))


MISSED_EXTRACT_HOURS_SQL = """
SELECT slot FROM (
  SELECT unnest(generate_series(min(scheduled_for), max(scheduled_for), INTERVAL 1 HOUR)) AS slot
  FROM runs)
WHERE slot NOT IN (SELECT scheduled_for FROM runs)
"""


def rerun_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.rerun_slots(read_table(spark, data_dir, "runs"))


RERUN_SLOTS_SQL = """
SELECT scheduled_for AS slot, count(*) AS n, min(run_id) AS first_run_id,
       count(*) FILTER (WHERE "trigger" = 'manual') AS manual
FROM runs GROUP BY scheduled_for HAVING count(*) >= 2
"""


def duplicate_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.duplicate_names(read_table(spark, data_dir, "locations"))


DUPLICATE_LOCATION_NAMES_SQL = f"""
SELECT trim(name, {_STRIP_CHARS_SQL}) AS name_clean, count(*) AS n,
       list_sort(list(location_id)) AS location_ids
FROM locations GROUP BY 1 HAVING count(*) >= 2
"""


def relanded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.relanded(read_table(spark, data_dir, "responses"))


RELANDED_RESPONSES_SQL = """
SELECT run_id, location_id, count(*) AS copies FROM responses
GROUP BY run_id, location_id HAVING count(*) >= 2
"""


def late_landed_responses(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    return runs_ops.late_landed(read_table(spark, data_dir, "responses"), limit_seconds)


LATE_LANDED_RESPONSES_SQL = """
SELECT DISTINCT run_id, location_id,
       floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS delay_seconds
FROM responses
WHERE floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) > 3600
"""


def province_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highest temperature per province and its change since the previous reported day."""
    return hist.daily_trend(read_table(spark, data_dir, "history"))


PROVINCE_DAILY_TREND_SQL = """
WITH d AS (
  SELECT province, CAST("timestamp" AS DATE) AS day, max(temperature) AS max_temp
  FROM history
  WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)
  GROUP BY 1, 2)
SELECT province, day, max_temp,
       lag(day) OVER w AS prev_day, lag(max_temp) OVER w AS prev_max_temp,
       max_temp - lag(max_temp) OVER w AS change
FROM d WINDOW w AS (PARTITION BY province ORDER BY day)
"""


def extract_run_delays(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Start delay of every run and how late its responses landed."""
    return runs_ops.run_delays(read_table(spark, data_dir, "runs"),
                               read_table(spark, data_dir, "responses"), late_after_seconds)


EXTRACT_RUN_DELAYS_SQL = """
WITH d AS (
  SELECT run_id, location_id,
         floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS delay
  FROM responses),
p AS (
  SELECT run_id, count(DISTINCT location_id) AS responses, max(delay) AS max_landing_delay_seconds,
         count(DISTINCT location_id) FILTER (WHERE delay > 3600) AS late_landings
  FROM d GROUP BY run_id)
SELECT r.run_id, r.scheduled_for, r."trigger",
       date_diff('second', r.scheduled_for, r.started_at) AS start_delay_seconds,
       coalesce(p.responses, 0) AS responses, p.max_landing_delay_seconds,
       coalesce(p.late_landings, 0) AS late_landings
FROM runs r LEFT JOIN p ON r.run_id = p.run_id
"""


def heat_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-heat days per province and the longest streak of consecutive ones."""
    return hist.heat_wave_days(read_table(spark, data_dir, "history"))


HEAT_WAVE_DAYS_SQL = """
WITH d AS (
  SELECT province, CAST("timestamp" AS DATE) AS day, max(temperature) AS max_temp
  FROM history
  WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
  GROUP BY 1, 2 HAVING max(temperature) >= 38),
i AS (
  SELECT province, day,
         day - CAST(row_number() OVER (PARTITION BY province ORDER BY day) AS INTEGER) AS island
  FROM d),
s AS (SELECT province, island, count(*) AS length, min(day) AS first_day FROM i GROUP BY 1, 2)
SELECT province, sum(length)::BIGINT AS hot_days, max(length) AS longest_streak,
       arg_max(first_day, (length, first_day)) AS streak_start
FROM s GROUP BY province
"""


def temperature_jumps(spark: SparkSession, data_dir: str, min_change: float = 5.0) -> DataFrame:
    """Readings that moved by more than ``min_change`` degrees since the previous one."""
    return hist.temperature_jumps(read_table(spark, data_dir, "history"), min_change)


TEMPERATURE_JUMPS_SQL = """
WITH r AS (
  SELECT id, province, "timestamp", temperature,
         lag(id) OVER w AS prev_id, lag("timestamp") OVER w AS prev_timestamp,
         lag(temperature) OVER w AS prev_temperature
  FROM history
  WHERE province IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)
  WINDOW w AS (PARTITION BY province ORDER BY "timestamp", id))
SELECT province, id, "timestamp", temperature, prev_id, prev_timestamp, prev_temperature,
       temperature - prev_temperature AS change
FROM r
WHERE abs(temperature - prev_temperature) > 5.0
"""


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cycle per province: readings, temperature and humidity by local hour."""
    return hist.hourly_profile(read_table(spark, data_dir, "history"))


HOURLY_TEMPERATURE_PROFILE_SQL = """
WITH h AS (
  SELECT province, hour("timestamp") AS hour,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t, humidity
  FROM history
  WHERE province IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT province, hour, count(*) AS n, avg(t) AS avg_temp, min(t) AS min_temp, max(t) AS max_temp,
       avg(humidity) AS avg_humidity
FROM h GROUP BY province, hour
"""


def weather_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per province and main weather condition, with their share."""
    return hist.condition_mix(read_table(spark, data_dir, "history"))


WEATHER_CONDITION_MIX_SQL = """
SELECT province, weather_main, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM history
WHERE province IS NOT NULL
GROUP BY province, weather_main
"""

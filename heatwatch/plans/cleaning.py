"""Cleaning jobs over the staged readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatwatch.operators import batches
from heatwatch.operators.clean import clean_compact, clean_full
from heatwatch.plans.tables import read_table
from heatwatch.session import job_dir
from heatwatch.sources.staging import read_json_inferred, write_json_batch

# Characters Python's str.isspace() accepts, as a DuckDB expression.
WS_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) "
    "|| chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) "
    "|| chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) "
    "|| chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)")


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _exact(c: str) -> str:
    return f"(printf('%.1f', {_nn(c)})::DOUBLE + 0.0)"


def _whole(c: str) -> str:
    return f"trunc({_nn(c)})::INTEGER"


_TS_SQL = ("CASE WHEN regexp_full_match(\"timestamp\", "
           "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
           "THEN TRY_CAST(\"timestamp\" AS TIMESTAMP) END")

_FULL_LEVEL_SQL = (f"CASE WHEN {_nn('temperature')} IS NULL THEN NULL "
                   "WHEN temperature >= 38 THEN 'Extreme Heat 🔴' WHEN temperature >= 35 THEN 'Very Hot 🟠' "
                   "WHEN temperature >= 30 THEN 'Hot 🟡' WHEN temperature >= 25 THEN 'Warm 🟢' "
                   "ELSE 'Cool 🔵' END")

def full_clean_sql(keys: str = "obs_seq, run_id", source: str = "readings",
                   timestamp_is_text: bool = True) -> str:
    """DuckDB statement of the full cleaning profile over ``source``."""
    ts = _TS_SQL if timestamp_is_text else '"timestamp"'
    return f"""
SELECT {keys}, trim(city, {WS_SQL}) AS city, trim(province, {WS_SQL}) AS province,
  country, latitude, longitude, {_exact('temperature')} AS temperature,
  {_exact('feels_like')} AS feels_like, {_exact('temp_min')} AS temp_min,
  {_exact('temp_max')} AS temp_max, {_whole('humidity')} AS humidity,
  {_whole('pressure')} AS pressure, trim(lower(weather), {WS_SQL}) AS weather, weather_main,
  {_exact('wind_speed')} AS wind_speed, {_whole('wind_deg')} AS wind_deg,
  {_whole('cloudiness')} AS cloudiness, {_whole('visibility')} AS visibility,
  {_FULL_LEVEL_SQL} AS heat_level, {ts} AS "timestamp"
FROM {source}
"""


FULL_CLEAN_SQL = full_clean_sql()

COMPACT_CLEAN_SQL = f"""
SELECT obs_seq, run_id, trim(city, ' ') AS city, trim(province, ' ') AS province, country, latitude,
  longitude, round({_nn('temperature')}, 1) AS temperature, {_whole('humidity')} AS humidity,
  lower(trim(weather, ' ')) AS weather, {_TS_SQL} AS "timestamp",
  CASE WHEN round({_nn('temperature')}, 1) >= 38 THEN 'Extreme Heat'
       WHEN round({_nn('temperature')}, 1) >= 30 THEN 'Hot' ELSE 'Cool' END AS heat_level
FROM readings
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def write_clean_batches(cleaned: DataFrame, path: str) -> None:
    """Write each run's cleaned batch hottest first as a clean staging folder.

    Rows are range-partitioned on the loader order, so a large run spans
    several ordered files instead of one task, and each file is sorted.
    """
    order = [F.col("run_id").asc()] + batches.hottest_first_order()
    ordered = cleaned.repartitionByRange(*order).sortWithinPartitions(*order)
    write_json_batch(ordered, path, partition_by=["run_id"], rebalance=False)


def clean_full_readings(spark: SparkSession, data_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Full-profile cleaning of every staged reading (copies stay separate rows).

    Each run's cleaned batch is also written, hottest first, as clean
    staging under ``clean_dir`` (a fresh job folder by default).
    """
    cleaned = clean_full(_readings(spark, data_dir))
    write_clean_batches(cleaned, clean_dir or job_dir(spark, "clean-staging"))
    return cleaned


CLEAN_FULL_READINGS_SQL = FULL_CLEAN_SQL


def clean_compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_compact(_readings(spark, data_dir))


CLEAN_COMPACT_READINGS_SQL = COMPACT_CLEAN_SQL


def parse_reading_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.parse_reading_timestamps(_readings(spark, data_dir))


PARSE_READING_TIMESTAMPS_SQL = f"""
SELECT DISTINCT obs_seq, "timestamp" AS timestamp_text, {_TS_SQL} AS ts, ({_TS_SQL}) IS NOT NULL AS valid
FROM readings
"""


def batch_hottest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_hottest_first(clean_full(_readings(spark, data_dir)))


BATCH_HOTTEST_FIRST_SQL = f"""
SELECT run_id,
  row_number() OVER (PARTITION BY run_id ORDER BY temperature DESC NULLS LAST, obs_seq) AS position,
  obs_seq, province, temperature
FROM ({FULL_CLEAN_SQL})
"""


def batch_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_extremes(clean_full(_readings(spark, data_dir)))


BATCH_EXTREMES_SQL = f"""
WITH c AS ({FULL_CLEAN_SQL}),
h AS (SELECT run_id, 'hottest' AS kind, obs_seq, province, temperature,
        row_number() OVER (PARTITION BY run_id ORDER BY temperature DESC, obs_seq ASC) AS k
      FROM c WHERE temperature IS NOT NULL),
l AS (SELECT run_id, 'coolest' AS kind, obs_seq, province, temperature,
        row_number() OVER (PARTITION BY run_id ORDER BY temperature ASC, obs_seq DESC) AS k
      FROM c WHERE temperature IS NOT NULL)
SELECT run_id, kind, obs_seq, province, temperature FROM h WHERE k = 1
UNION ALL
SELECT run_id, kind, obs_seq, province, temperature FROM l WHERE k = 1
"""


def profile_level_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.profile_level_disagreements(_readings(spark, data_dir))


PROFILE_LEVEL_DISAGREEMENTS_SQL = """
SELECT * FROM (
  SELECT DISTINCT obs_seq, temperature,
    CASE WHEN temperature >= 38 THEN 'Extreme Heat 🔴' WHEN temperature >= 35 THEN 'Very Hot 🟠'
         WHEN temperature >= 30 THEN 'Hot 🟡' WHEN temperature >= 25 THEN 'Warm 🟢'
         ELSE 'Cool 🔵' END AS full_level,
    CASE WHEN round(temperature, 1) >= 38 THEN 'Extreme Heat'
         WHEN round(temperature, 1) >= 30 THEN 'Hot' ELSE 'Cool' END AS compact_level
  FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
WHERE CASE WHEN full_level = 'Extreme Heat 🔴' THEN 'Extreme Heat'
           WHEN full_level IN ('Very Hot 🟠', 'Hot 🟡') THEN 'Hot' ELSE 'Cool' END <> compact_level
"""


def current_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest places right now from the staged readings, compact-cleaned."""
    return batches.current_heat_ranking(clean_compact(_readings(spark, data_dir)))


CURRENT_HEAT_RANKING_SQL = f"""
WITH c AS ({COMPACT_CLEAN_SQL}),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY province
                                     ORDER BY "timestamp" DESC NULLS LAST, obs_seq DESC) AS rn
        FROM c) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY temperature DESC NULLS LAST, province ASC NULLS LAST) AS position,
       province, temperature, heat_level, "timestamp"
FROM l
"""


def read_staged_inferred(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage the readings as JSON Lines, then read them back with inferred types."""
    target = staging_dir or job_dir(spark, "staged-readings")
    write_json_batch(_readings(spark, data_dir), target)
    return read_json_inferred(spark, target)

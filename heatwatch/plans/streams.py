"""Streaming jobs run on demand: each processes everything landed so far and stops.

Every job keeps its checkpoint and outputs in its own folder under the
cluster's shared folder (or ``out_dir``), so calling it again with the same
folder resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwatch.plans.cleaning import full_clean_sql
from heatwatch.plans.dashboard import EXTREME_HEAT_ALERTS_SQL, LATEST_CTE
from heatwatch.plans.history import BECAME_LATEST_CTE
from heatwatch.plans.ingest import INGEST_COVERAGE_SQL, STAGED_SELECT_SQL, VERDICT_CTE
from heatwatch.plans.tables import read_table
from heatwatch.schemas import HISTORY, RESPONSES, STAGED
from heatwatch.session import job_dir
from heatwatch.streaming import etl, live, notifications, outages, responses
from heatwatch.streaming.sources import stream_table


def _responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "responses", RESPONSES)


def _history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "history", HISTORY)


def incremental_etl_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly ETL over the landed responses as a restartable stream."""
    targets = etl.EtlTargets(out_dir or job_dir(spark, "etl-stream"))
    etl.incremental_etl(_responses_stream(spark, data_dir), read_table(spark, data_dir, "locations"),
                        targets)
    return etl.read_stream_history(spark, targets)


INCREMENTAL_ETL_STREAM_SQL = f"""
WITH {VERDICT_CTE}, s AS ({STAGED_SELECT_SQL})
{full_clean_sql(keys="run_id, location_id", source="s", timestamp_is_text=False)}
"""


def live_latest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the newest reading per province current while history rows arrive."""
    root = (out_dir or job_dir(spark, "live-latest")).rstrip("/")
    result = live.live_latest(_history_stream(spark, data_dir))
    live.run_complete(result, live.publish_table(f"{root}/latest"), f"{root}/_checkpoint")
    return live.read_published(spark, f"{root}/latest", result.schema).select(*live.LIVE_COLUMNS)


LIVE_LATEST_STREAM_SQL = f"""
WITH {LATEST_CTE}
SELECT province, id, "timestamp", temperature, humidity, heat_level, latitude, longitude FROM latest
"""


def live_heat_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            threshold: float = 38.0) -> DataFrame:
    """Maintain the current extreme-heat alert set while history rows arrive."""
    root = (out_dir or job_dir(spark, "live-alerts")).rstrip("/")
    stream = _history_stream(spark, data_dir)
    live.live_heat_alerts(stream, f"{root}/alerts", f"{root}/_checkpoint", threshold=threshold)
    schema = live.live_latest(stream).select("province", "temperature", "timestamp").schema
    return live.read_published(spark, f"{root}/alerts", schema)


LIVE_HEAT_ALERTS_STREAM_SQL = EXTREME_HEAT_ALERTS_SQL


def stream_reject_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of distinct rejected responses per reason."""
    root = (out_dir or job_dir(spark, "reject-counts")).rstrip("/")
    responses.follow_rejects(_responses_stream(spark, data_dir), root)
    return responses.read_rejects(spark, root)


STREAM_REJECT_COUNTS_SQL = f"""
WITH {VERDICT_CTE}
SELECT reason, count(*) AS n FROM v WHERE reason IS NOT NULL GROUP BY reason
"""


def stream_ingest_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-run coverage kept current as responses (late ones included) land."""
    root = (out_dir or job_dir(spark, "ingest-coverage")).rstrip("/")
    responses.follow_coverage(_responses_stream(spark, data_dir), root)
    return responses.read_coverage(spark, root)


STREAM_INGEST_COVERAGE_SQL = INGEST_COVERAGE_SQL


def stream_stage_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten accepted responses into a JSON Lines staging folder as they land."""
    root = (out_dir or job_dir(spark, "stage-stream")).rstrip("/")
    responses.follow_readings(_responses_stream(spark, data_dir), read_table(spark, data_dir, "locations"), root)
    return responses.read_readings(spark, root, STAGED)


STREAM_STAGE_READINGS_SQL = f"WITH {VERDICT_CTE} {STAGED_SELECT_SQL}"


def heat_notifications_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              threshold: float = 38.0) -> DataFrame:
    """Notify once when a province enters extreme heat and once when it leaves, as history rows arrive."""
    root = (out_dir or job_dir(spark, "heat-notifications")).rstrip("/")
    notifications.heat_notifications(_history_stream(spark, data_dir), root, threshold)
    return notifications.read_events(spark, root)


HEAT_NOTIFICATIONS_STREAM_SQL = f"""
WITH {BECAME_LATEST_CTE},
a AS (SELECT *, coalesce(temperature >= 38 AND NOT isnan(temperature), false) AS hot FROM c),
e AS (SELECT *, lag(hot, 1, false) OVER (PARTITION BY province ORDER BY id) AS was_hot FROM a)
SELECT id, province, CASE WHEN hot THEN 'raised' ELSE 'cleared' END AS event, temperature, "timestamp" FROM e WHERE hot <> was_hot
"""


def place_outages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every unbroken outage of a monitored place, corrected when late responses land."""
    root = (out_dir or job_dir(spark, "place-outages")).rstrip("/")
    runs, locations = (read_table(spark, data_dir, name) for name in ("runs", "locations"))
    outages.follow_outages(_responses_stream(spark, data_dir), runs, locations, root)
    return outages.read_outages(spark, root, runs, locations)


PLACE_OUTAGES_STREAM_SQL = f"""
WITH {VERDICT_CTE},
a AS (SELECT u.run_id, l.location_id, v.fetched_at, v.reason, v.run_id IS NOT NULL AND v.reason IS NULL AS served
      FROM runs u CROSS JOIN locations l LEFT JOIN v ON v.run_id = u.run_id AND v.location_id = l.location_id),
b AS (SELECT *, count(*) FILTER (WHERE served) OVER (PARTITION BY location_id ORDER BY run_id) AS nth FROM a),
o AS (SELECT location_id, nth, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS missed, count(reason) AS rejected
      FROM b WHERE NOT served GROUP BY location_id, nth)
SELECT o.location_id, first_run_id, last_run_id, missed, rejected, b.fetched_at AS recovered_at
FROM o LEFT JOIN b ON served AND b.location_id = o.location_id AND b.nth = o.nth + 1
"""

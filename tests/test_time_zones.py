"""Jobs give the same answer whatever the session time zone is."""

import os

import pytest

from heatwatch.plans import audits, dashboard, loads
from tests.compare import spark_rows

JOBS = [audits.late_landed_responses, audits.missed_extract_hours, dashboard.last_sync_label,
        dashboard.stale_provinces, audits.daily_heat_summary, audits.location_coverage,
        loads.replay_run_loads, audits.extract_run_delays, audits.heat_wave_days,
        audits.temperature_jumps, audits.hourly_temperature_profile]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_session_zone_does_not_change_results(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(job(spark, data_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = spark_rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

"""Load jobs: append-only history, replaced snapshot, and the whole hourly run.

Targets default to fresh folders under the cluster's shared folder; pass
explicit paths to load into a long-lived table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatwatch.operators import loads as load_ops
from heatwatch.operators import validate as val
from heatwatch.operators.clean import clean_compact, clean_full
from heatwatch.operators.slots import load_into_slots, load_report, read_slots
from heatwatch.operators.stage import stage_readings
from heatwatch.plans.cleaning import COMPACT_CLEAN_SQL, WS_SQL
from heatwatch.plans.ingest import STAGED_SELECT_SQL, VERDICT_CTE
from heatwatch.plans.tables import read_table
from heatwatch.schemas import HISTORY, SNAPSHOT_COLUMNS
from heatwatch.session import job_dir
from heatwatch.sources.staging import read_json_batch, write_json_batch
from heatwatch.sources.targets import (
    append_history, ensure_table, largest_id, overwrite_snapshot, read_snapshot, read_target,
)
from heatwatch.sources.versions import publish


def append_history_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean every staged reading (full profile) and append it to history with rising ids.

    Ids follow run_id, then hottest first, then obs_seq, and continue after
    the target's largest id; the target is created if absent and never
    truncated.
    """
    path = target or job_dir(spark, "history")
    ensure_table(spark, path, HISTORY)
    cleaned = clean_full(read_table(spark, data_dir, "readings"))
    rows = load_ops.with_history_ids(cleaned, start_after=largest_id(spark, path))
    append_history(spark, rows, path)
    return read_target(spark, path, HISTORY)


def replace_snapshot_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the snapshot with the newest run's compact-cleaned readings."""
    path = target or job_dir(spark, "snapshot")
    compact = clean_compact(read_table(spark, data_dir, "readings"))
    overwrite_snapshot(spark, load_ops.newest_run_rows(compact), path)
    return read_snapshot(spark, path)


REPLACE_SNAPSHOT_LOAD_SQL = f"""
SELECT {', '.join('"timestamp"' if c == 'timestamp' else c for c in SNAPSHOT_COLUMNS)}
FROM ({COMPACT_CLEAN_SQL}) WHERE run_id = (SELECT max(run_id) FROM readings)
"""


def hourly_etl_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, stage, clean, append history and replace the snapshot for every landed run.

    All runs are handled in one set-based pass whose result equals loading
    them one after another in run order. Side outputs under ``out_dir``:
    ``quarantine`` (rejects), ``staging`` (raw batches per run), ``history``,
    ``snapshot`` and ``run_report`` (per-run stage counts). A missing input
    or a failed write raises.
    """
    root = (out_dir or job_dir(spark, "hourly-etl")).rstrip("/")
    locations = read_table(spark, data_dir, "locations")
    # Parsed once and written without bodies; quarantine, staging and the report read it.
    val.classify(read_table(spark, data_dir, "responses")).drop("body").write.mode("overwrite").parquet(
        f"{root}/classified")
    responses = spark.read.parquet(f"{root}/classified")

    (val.rejected(responses).repartitionByRange("run_id", "location_id")
     .sortWithinPartitions("run_id", "location_id").write.mode("overwrite").parquet(f"{root}/quarantine"))
    write_json_batch(stage_readings(val.accepted_rows(responses), locations), f"{root}/staging",
                     partition_by=["run_id"])
    staged = read_json_batch(spark, f"{root}/staging")

    history_path = f"{root}/history"
    ensure_table(spark, history_path, HISTORY)
    before = largest_id(spark, history_path)
    load_ops.with_history_ids(clean_full(staged), start_after=before, tie="location_id",
                              keep=("run_id",)).write.mode("overwrite").parquet(f"{root}/cleaned")
    cleaned = spark.read.parquet(f"{root}/cleaned")
    append_history(spark, cleaned.drop("run_id"), history_path)
    history = read_target(spark, history_path, HISTORY)
    newest = cleaned.agg(F.max("run_id")).first()[0]
    overwrite_snapshot(spark, clean_compact(staged.filter(F.col("run_id") == newest)), f"{root}/snapshot")
    # Earlier loads have smaller ids, so their files are skipped.
    loaded = cleaned.select("id", "run_id").join(history.where(F.col("id") > before).select("id"), "id", "left_semi")
    load_ops.stage_row_counts(responses, locations, cleaned, loaded).write.mode("overwrite").parquet(
        f"{root}/run_report")
    return history


def replay_run_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and snapshot state right after each run's load, runs in ascending order."""
    responses = read_table(spark, data_dir, "responses")
    staged = stage_readings(val.accepted_rows(responses), read_table(spark, data_dir, "locations"))
    return load_ops.replay_state(responses.select("run_id"), staged)


REPLAY_RUN_LOADS_SQL = f"""
WITH {VERDICT_CTE}, s AS ({STAGED_SELECT_SQL}),
rr AS (SELECT DISTINCT run_id FROM responses),
b AS (SELECT run_id, count(*) AS size, max("timestamp") AS run_newest FROM s GROUP BY run_id),
f AS (SELECT run_id, count(*) AS new_names
      FROM (SELECT trim(province, {WS_SQL}) AS name, min(run_id) AS run_id FROM s GROUP BY 1)
      GROUP BY run_id),
pr AS (SELECT rr.run_id, coalesce(b.size, 0) AS size, b.run_newest,
              coalesce(f.new_names, 0) AS new_names
       FROM rr LEFT JOIN b ON rr.run_id = b.run_id LEFT JOIN f ON rr.run_id = f.run_id)
SELECT run_id, CAST(sum(size) OVER w AS BIGINT) AS history_rows,
  CAST(coalesce(last_value(CASE WHEN size > 0 THEN size END IGNORE NULLS) OVER w, 0) AS BIGINT)
    AS snapshot_rows,
  CAST(sum(new_names) OVER w AS BIGINT) AS provinces, max(run_newest) OVER w AS newest
FROM pr WINDOW w AS (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "responses")
    return load_ops.stage_row_counts(val.classify(responses), read_table(spark, data_dir, "locations"))


STAGE_ROW_COUNTS_SQL = f"""
WITH {VERDICT_CTE},
per AS (
  SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reason IS NULL
                     AND location_id IN (SELECT location_id FROM locations)) AS staged
  FROM v GROUP BY run_id)
SELECT run_id, 'requested' AS stage, requested AS n FROM per
UNION ALL SELECT run_id, 'accepted', accepted FROM per
UNION ALL SELECT run_id, 'staged', staged FROM per
UNION ALL SELECT run_id, 'cleaned', staged FROM per
UNION ALL SELECT run_id, 'loaded', staged FROM per
"""


def rerun_safe_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed run so that a rerun completes its hourly slot instead of duplicating it.

    The history under ``out_dir`` keeps one row for each slot and place, that of the newest run
    which got a reading, so loading runs again changes nothing but ids and load times. The
    runs' rejected responses are kept in ``quarantine``. Returns, for each run, what it really left in
    the written history: rows inserted and replaced, rows after its load, and rows still kept.
    """
    root = (out_dir or job_dir(spark, "rerun-safe-etl")).rstrip("/")
    runs = read_table(spark, data_dir, "runs").select("run_id", F.col("scheduled_for").alias("slot"))
    # Parsed once and written without bodies; quarantine and history read it.
    landed = read_table(spark, data_dir, "responses").join(runs.select("run_id"), "run_id", "left_semi")
    classified = job_dir(spark, "classified-responses")
    val.classify(landed).drop("body").write.parquet(classified)
    responses = spark.read.parquet(classified)
    publish(val.rejected(responses), f"{root}/quarantine", part="run_id")
    staged = stage_readings(val.accepted_rows(responses), read_table(spark, data_dir, "locations"))
    load_into_slots(clean_full(staged).join(runs, "run_id"), f"{root}/history")
    return load_report(read_slots(spark, f"{root}/history"), runs)


RERUN_SAFE_ETL_SQL = f"""
WITH {VERDICT_CTE},
b AS (SELECT v.run_id, scheduled_for AS slot, location_id FROM v JOIN runs USING (run_id)
      WHERE reason IS NULL AND location_id IN (SELECT location_id FROM locations)),
s AS (SELECT run_id, row_number() OVER (PARTITION BY slot, location_id ORDER BY run_id) AS nth,
             row_number() OVER (PARTITION BY slot, location_id ORDER BY run_id DESC) AS nth_last FROM b),
c AS (SELECT run_id, count(*) FILTER (WHERE nth = 1) AS inserted, count(*) FILTER (WHERE nth > 1) AS replaced,
             count(*) FILTER (WHERE nth_last = 1) AS kept FROM s GROUP BY run_id)
SELECT run_id, scheduled_for AS slot, coalesce(inserted, 0) AS inserted, coalesce(replaced, 0) AS replaced,
  CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run_id) AS BIGINT) AS history_rows, coalesce(kept, 0) AS kept
FROM runs LEFT JOIN c USING (run_id)
"""

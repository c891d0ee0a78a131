"""Loads: ids, snapshot replacement and the whole hourly run."""

import os
import tempfile

from pyspark.sql import functions as F

from heatwatch.operators.clean import clean_compact
from heatwatch.operators import validate as val
from heatwatch.operators.loads import newest_run_rows, stage_row_counts, with_history_ids
from heatwatch.operators.stage import stage_readings
from heatwatch.plans import cleaning, loads
from heatwatch.plans.tables import read_table
from heatwatch.schemas import HISTORY_COLUMNS
from heatwatch.sources import targets
from tests.compare import diff, duck, duck_rows, spark_rows

COLS = ", ".join('"timestamp"' if c == "timestamp" else c for c in HISTORY_COLUMNS[1:-1])


def test_append_history_load_ids(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="hist-"), "history")
    first = loads.append_history_load(spark, data_dir, target)
    got = spark_rows(first.drop("created_at"))
    sql = (f"SELECT row_number() OVER (ORDER BY run_id, temperature DESC NULLS LAST, obs_seq) AS id, "
           f"{COLS} FROM ({cleaning.FULL_CLEAN_SQL})")
    want = duck_rows(duck(data_dir), sql)
    assert got == want, diff(got, want)
    # A second load appends again with ids continuing after the largest one.
    again = loads.append_history_load(spark, data_dir, target)
    n = len(want)
    assert again.count() == 2 * n
    assert again.agg(F.min("id"), F.max("id")).first() == (1, 2 * n)


def test_snapshot_skips_empty_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    compact = clean_compact(read_table(spark, data_dir, "readings"))
    assert targets.overwrite_snapshot(spark, newest_run_rows(compact), path)
    before = targets.read_snapshot(spark, path).count()
    assert not targets.overwrite_snapshot(spark, compact.limit(0), path)
    assert targets.read_snapshot(spark, path).count() == before > 0


def test_ids_follow_hottest_first_within_run(spark):
    rows = [(1, 10, 30.0), (2, 10, 35.0), (3, 10, None), (4, 11, 20.0), (5, 10, 35.0)]
    df = spark.createDataFrame(rows, "obs_seq long, run_id long, temperature double")
    for c in HISTORY_COLUMNS:
        if c not in df.columns and c not in ("id", "created_at"):
            df = df.withColumn(c, F.lit(None).cast("string"))
    ids = {r.id: r.temperature for r in with_history_ids(df, start_after=100).collect()}
    assert sorted(ids) == [101, 102, 103, 104, 105]
    assert [ids[i] for i in sorted(ids)] == [35.0, 35.0, 30.0, None, 20.0]


def test_derby_round_trip(spark):
    """Append and overwrite through JDBC with the embedded Derby driver, when it is available."""
    import glob

    import pyspark
    import pytest
    if not glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "derby-*.jar")):
        pytest.skip("embedded Derby driver not shipped with this Spark")
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    rows = clean_compact(spark.createDataFrame(
        [(1, 7, " A ", " A ", "X", 1.0, 2.0, 30.04, 70.9, " Rain ", "2025-03-01T00:00:00")],
        "obs_seq long, run_id long, city string, province string, country string, latitude double, "
        "longitude double, temperature double, humidity double, weather string, timestamp string"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    assert targets.overwrite_snapshot_jdbc(rows, url, "snapshot", props)
    back = targets.read_jdbc_table(spark, url, "snapshot", props)
    assert back.count() == 1 and back.first()["HEAT_LEVEL" if "HEAT_LEVEL" in back.columns else "heat_level"] == "Hot"
    # History appends twice; a partitioned read splits the scan on id.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = spark.read.parquet(os.path.join(data_dir, "history.parquet")).limit(50)
    targets.append_history_jdbc(history, url, "history", props)
    targets.append_history_jdbc(history, url, "history", props)
    scanned = targets.read_jdbc_table(spark, url, "history", props, partition_column="id",
                                      lower=0, upper=10000, num_partitions=3)
    assert scanned.count() == 100 and scanned.rdd.getNumPartitions() == 3


def test_clean_staging_files_are_hottest_first(spark, data_root):
    import glob
    import json

    clean_dir = os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean")
    cleaning.clean_full_readings(spark, os.path.join(data_root, "sf0.01"), clean_dir)
    files = glob.glob(os.path.join(clean_dir, "run_id=*", "*.json"))
    assert files
    for name in files:
        with open(name, encoding="utf-8") as handle:
            rows = [json.loads(line) for line in handle]
        keys = [(r["temperature"] is None, -(r["temperature"] or 0), r["obs_seq"]) for r in rows]
        assert keys == sorted(keys)


def test_loaded_counts_follow_lost_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    responses, locations = (read_table(spark, data_dir, t) for t in ("responses", "locations"))
    classified = val.classify(responses)
    rows = stage_readings(val.accepted_rows(classified), locations)
    counts = stage_row_counts(classified, locations, rows, rows.filter("location_id % 2 = 0"))
    totals = {r.stage: r.n for r in counts.groupBy("stage").agg(F.sum("n").alias("n")).collect()}
    assert 0 < totals["loaded"] < totals["cleaned"] == totals["staged"]

"""Streams equal their batch counterparts across batching, restarts, copies and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import validate as val
from heatwatch.operators.clean import clean_full
from heatwatch.operators.latest import latest_per_location
from heatwatch.operators.stage import stage_readings
from heatwatch.plans import streams
from heatwatch.plans.tables import read_table
from heatwatch.schemas import FULL_COLUMNS, HISTORY, RESPONSES, STAGED
from heatwatch.sources.targets import read_snapshot
from heatwatch.streaming import etl, live, responses as taken
from heatwatch.streaming.sources import stream_parquet
from tests.compare import normalize


def _land(df, folder, n_parts, order_col):
    """Split rows into ``n_parts`` files by ``order_col`` quantile, landing them one by one."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for part in range(1, n_parts + 1):
        (ranked.filter(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{part}")))


def _batch_history(spark, data_dir):
    responses = read_table(spark, data_dir, "responses")
    staged = stage_readings(val.accepted_rows(responses), read_table(spark, data_dir, "locations"))
    return clean_full(staged, keep=("run_id", "location_id")).select("run_id", "location_id", *FULL_COLUMNS)


@pytest.mark.parametrize("runs_per_folder", [100, 1])
def test_etl_stream_restart_copies_and_replay(spark, data_root, monkeypatch, runs_per_folder):
    monkeypatch.setattr(etl, "RUNS_PER_FOLDER", runs_per_folder)
    data_dir = os.path.join(data_root, "sf0.001")
    responses = read_table(spark, data_dir, "responses")
    locations = read_table(spark, data_dir, "locations")
    scratch = tempfile.mkdtemp(prefix="etl-stream-")
    landing = os.path.join(scratch, "landing")
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    _land(first, os.path.join(landing, "a"), 2, "landed_at")
    # A later file repeats some responses that already landed (copies across batches).
    copies = first.limit(40)
    targets = etl.EtlTargets(os.path.join(scratch, "out"))
    source = os.path.join(landing, "*")

    def run():
        stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(source, "*"))
        etl.incremental_etl(stream, locations, targets)

    run()
    _land(second.unionByName(copies), os.path.join(landing, "b"), 2, "landed_at")
    run()  # restart from the checkpoint with new files
    got = normalize(etl.read_stream_history(spark, targets).collect())
    want = normalize(_batch_history(spark, data_dir).collect())
    assert got == want

    # Replaying the last micro-batch leaves history unchanged.
    batches = sorted(int(p.split("=")[1]) for p in os.listdir(targets.history) if p.startswith("batch_id="))
    last = batches[-1]
    replay = spark.read.parquet(os.path.join(landing, "b", "part2"))
    etl.EtlBatch(locations, targets)(replay, last)
    assert normalize(etl.read_stream_history(spark, targets).collect()) == want


def test_snapshot_holds_newest_run(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    responses = read_table(spark, data_dir, "responses")
    locations = read_table(spark, data_dir, "locations")
    targets = etl.EtlTargets(tempfile.mkdtemp(prefix="etl-snap-"))
    handler = etl.EtlBatch(locations, targets)
    newest = responses.agg(F.max("run_id")).first()[0]
    handler(responses.filter(F.col("run_id") == newest), 0)
    before = sorted(map(tuple, read_snapshot(spark, targets.snapshot).collect()))
    handler(responses.filter(F.col("run_id") < newest), 1)   # older runs never replace it
    after = sorted(map(tuple, read_snapshot(spark, targets.snapshot).collect()))
    assert before == after and len(after) > 0


@pytest.mark.parametrize("arrival", ["id", "id_desc"])
def test_live_latest_equals_batch_view(spark, data_root, arrival):
    data_dir = os.path.join(data_root, "sf0.001")
    history = read_table(spark, data_dir, "history")
    scratch = tempfile.mkdtemp(prefix="live-")
    landing = os.path.join(scratch, "landing")
    _land(history, landing, 3, F.col("id").desc() if arrival == "id_desc" else F.col("id"))
    out = os.path.join(scratch, "latest")
    alerts = os.path.join(scratch, "alerts")
    stream = stream_parquet(spark, os.path.join(landing, "*"), HISTORY, max_files_per_trigger=1)
    live.run_complete(live.live_latest(stream), live.publish_table(out), os.path.join(scratch, "ck1"))
    stream = stream_parquet(spark, os.path.join(landing, "*"), HISTORY, max_files_per_trigger=1)
    live.run_complete(live.live_latest(stream), live.publish_alerts(alerts), os.path.join(scratch, "ck2"))
    want = latest_per_location(history)
    got_rows = normalize(spark.read.parquet(out).select(*live.LIVE_COLUMNS).collect())
    assert got_rows == normalize(want.select(*live.LIVE_COLUMNS).collect())
    got_alerts = normalize(spark.read.parquet(alerts).collect())
    want_alerts = normalize(want.filter("temperature >= 38").select("province", "temperature", "timestamp").collect())
    assert got_alerts == want_alerts


def test_alerts_clear_when_a_newer_reading_is_cooler(spark):
    scratch = tempfile.mkdtemp(prefix="alerts-")
    import datetime as dt
    rows = [[(1, "A", dt.datetime(2025, 6, 1, 10), 39.0)], [(2, "A", dt.datetime(2025, 6, 1, 11), 30.0)]]
    schema = "id long, province string, timestamp timestamp_ntz, temperature double"
    alerts = os.path.join(scratch, "alerts")
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).withColumn("humidity", F.lit(50)).withColumn(
            "heat_level", F.lit(None).cast("string")).withColumn("latitude", F.lit(1.0)).withColumn(
            "longitude", F.lit(2.0)).write.parquet(os.path.join(scratch, "landing", f"p{i}"))
        stream = spark.readStream.schema(schema + ", humidity int, heat_level string, latitude double, longitude double").parquet(
            os.path.join(scratch, "landing", "*"))
        live.run_complete(live.live_latest(stream), live.publish_alerts(alerts), os.path.join(scratch, "ck"))
        current = [r.province for r in spark.read.parquet(alerts).collect()]
        assert current == (["A"] if i == 0 else [])


@pytest.mark.parametrize("table,job", [
    ("history", streams.live_latest_stream), ("history", streams.live_heat_alerts_stream),
    ("responses", streams.stream_reject_counts), ("responses", streams.stream_ingest_coverage),
    ("responses", streams.stream_stage_readings), ("responses", streams.incremental_etl_stream)])
def test_streams_read_tables_of_many_files(spark, data_root, table, job):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = tempfile.mkdtemp(prefix="many-files-")
    read_table(spark, data_dir, "locations").write.parquet(os.path.join(parts, "locations.parquet"))
    spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).repartition(3).write.parquet(
        os.path.join(parts, f"{table}.parquet"))
    want = normalize(job(spark, data_dir).collect())
    assert len(want) > 0
    assert normalize(job(spark, parts).collect()) == want


def test_history_lookup_opens_only_folders_of_its_runs(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-folders-"), "history")
    rows = spark.range(1000).selectExpr("id AS run_id", "1L AS location_id", "floor(id / 100) AS run_folder")
    rows.write.partitionBy("run_folder").parquet(folder)
    keys = etl.loaded_keys(spark.read.parquet(folder), 250, 260)
    assert keys.count() == 11
    assert len(keys.inputFiles()) >= 1
    assert {r[0] for r in keys.selectExpr("input_file_name()").distinct().collect()} <= set(
        spark.read.parquet(folder).filter("run_folder = 2").inputFiles())


def _response(run, place, status, temperature=30.0):
    """A response made up for the test."""
    body = ('{"coord":{"lat":1.0,"lon":2.0},"main":{"temp":%s,"feels_like":31,"temp_min":29,"temp_max":33,"humidity":70,'
            '"pressure":1009},"weather":[{"main":"Clouds","description":"few clouds"}],"wind":{"speed":2},"clouds":{"all":20}}' % temperature)
    return {"run_id": run, "location_id": place, "status": status, "body": body if status == 200 else '{"message":"no"}'}


def test_responses_count_once_whatever_the_batches(spark, monkeypatch):
    monkeypatch.setattr(taken, "RUNS_PER_FOLDER", 2)
    first = [_response(1, 1, 200), _response(1, 2, 500), _response(1, 2, 500), _response(None, 1, 500), _response(5, 1, 200)]
    # Copies of both kinds, a reject that is made good, a late response of an old run and one of an unlisted place.
    second = [_response(1, 1, 200, 99.0), _response(1, 2, 200), _response(1, 3, None), _response(None, 1, 500), _response(1, 9, 200)]
    nullable = "run_id long, location_id long, status int, body string, error string, fetched_at timestamp_ntz"
    batches = [spark.createDataFrame(rows, nullable) for rows in (first, second)]
    locations = spark.createDataFrame([(i, f"place {i}", "XX", 1.0, 2.0) for i in (1, 2, 3)],
                                      "location_id long, name string, country string, lat double, lon double")
    root = tempfile.mkdtemp(prefix="taken-responses-")
    shares = {"rejects": (taken.new_rejects,), "coverage": (taken.new_coverage,),
              "readings": (taken.new_readings(locations), "json", taken.READING_COLUMNS)}

    def results():
        readings = taken.read_readings(spark, f"{root}/readings", STAGED).collect()
        return (sorted(map(tuple, taken.read_rejects(spark, f"{root}/rejects").collect())),
                sorted(map(tuple, taken.read_coverage(spark, f"{root}/coverage").collect()), key=str),
                sorted((r.run_id, r.location_id, r.temperature) for r in readings))

    want = ([("http_error", 2), ("transport_error", 1)], [(1, 4, 3, 1), (5, 1, 1, 0), (None, 1, 0, 1)],
            [(1, 1, 30.0), (1, 2, 30.0), (5, 1, 30.0)])
    # The last batch runs again, as it does after a failure.
    for batch_id in (0, 1, 1):
        for name, share in shares.items():
            taken.add_responses(f"{root}/{name}", *share)(batches[batch_id], batch_id)
        if batch_id:
            assert results() == want


def test_response_streams_keep_no_state_and_resume(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, data_dir, "responses")
    root = tempfile.mkdtemp(prefix="coverage-stream-")
    first, second = rows.randomSplit([0.5, 0.5], seed=5)
    for part in (first, second.unionByName(first.limit(30))):
        part.repartition(2).write.mode("append").parquet(f"{root}/landing")
        taken.follow_coverage(stream_parquet(spark, f"{root}/landing", RESPONSES, max_files_per_trigger=1), f"{root}/out")
    assert normalize(taken.read_coverage(spark, f"{root}/out").collect()) == normalize(val.ingest_coverage(rows).collect())
    assert not os.path.exists(f"{root}/out/_checkpoint/state")


def test_response_lookup_opens_only_folders_of_its_runs(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="response-folders-"), "responses")
    rows = spark.range(1000).selectExpr("id AS run_id", "1L AS location_id", "true AS requested", "true AS collected",
                                        "string(null) AS reason", "floor(id / 100) AS run_folder", "id % 2 AS batch_id")
    rows.write.partitionBy("run_folder", "batch_id").parquet(path)
    found = taken._known(spark, path, 1, 2, 3)
    assert {r.run_folder for r in found.select("run_folder").distinct().collect()} == {2, 3}
    assert "PartitionFilters: [isnotnull(run_folder" in found._jdf.queryExecution().toString()

"""A dashboard refresh delivers its tables and always reads current history."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from heatwatch.plans import dashboard
from tests.compare import spark_rows


def test_refresh_sees_new_rows_and_delivers_every_table(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    data_dir, out = tempfile.mkdtemp(prefix="refresh-"), tempfile.mkdtemp(prefix="refresh-out-")
    shutil.copy(os.path.join(source, "locations.parquet"), data_dir)
    history = spark.read.parquet(os.path.join(source, "history.parquet"))
    path = os.path.join(data_dir, "history.parquet")
    history.write.parquet(path)
    before = dashboard.dashboard_refresh(spark, data_dir, out).first()
    for name, job in (("alerts", dashboard.extreme_heat_alerts), ("ranking", dashboard.temperature_ranking),
                      ("map_points", dashboard.map_points)):
        assert spark_rows(spark.read.parquet(os.path.join(out, name))) == spark_rows(job(spark, data_dir))
    assert spark.read.parquet(os.path.join(out, "detail")).count() == before.total

    # A made-up reading, hotter and newer than all others, arrives from another loader.
    newest = history.orderBy(F.desc_nulls_last("timestamp")).limit(1)
    newest = newest.withColumn("temperature", F.lit(55.5)).withColumn("id", F.col("id") + 10**9)
    newest.withColumn("timestamp", F.expr("timestamp + INTERVAL 1 HOUR")).write.mode("append").parquet(path)
    assert dashboard.dashboard_refresh(spark, data_dir, out).first().hottest_temperature == 55.5
    assert dashboard.hottest_location(spark, data_dir).first().temperature == 55.5

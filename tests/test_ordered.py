"""Parallel ordered scans against a brute-force single-window version."""

import random

from pyspark.sql import Window, functions as F

from heatwatch.operators.ordered import running_aggregates, with_position


def _skewed(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds most rows, a few small groups and a null group (made up for the test).
        g = "hot" if i % 10 < 7 else rng.choice(["a", "b", "c", None])
        rows.append((i, g, rng.randint(0, 50), rng.choice([None, 1.0, 2.5, 3.0, 7.25])))
    return spark.createDataFrame(rows, "id long, g string, k int, v double")


def test_global_position_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {(r.id, r.position) for r in with_position(df, order).collect()}
    want = {(r.id, r.p) for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_grouped_position_with_hot_and_null_groups(spark):
    df = _skewed(spark)
    order = [F.col("k").asc(), F.col("id").desc()]
    got = {(r.id, r.position) for r in with_position(df, order, partition_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.id, r.p) for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_running_sum_and_max_exclusive_and_inclusive(spark):
    df = _skewed(spark)
    order = [F.col("id").asc()]
    for exclusive in (False, True):
        got = running_aggregates(df, order, ["g"], sums={"s": F.col("k")}, maxes={"m": F.col("v")},
                                 exclusive=exclusive)
        frame = (Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
        w = Window.partitionBy("g").orderBy(*order).rowsBetween(*frame)
        want = df.select("id", F.coalesce(F.sum("k").over(w), F.lit(0)).alias("s"), F.max("v").over(w).alias("m"))
        assert {(r.id, r.s, r.m) for r in got.select("id", "s", "m").collect()} == {
            (r.id, r.s, r.m) for r in want.collect()}


def test_slices_split_a_hot_group(spark):
    df = _skewed(spark)
    ranged = df.repartitionByRange(4, "g", "id").withColumn("slice", F.spark_partition_id())
    assert ranged.filter(F.col("g") == "hot").select("slice").distinct().count() > 1

"""Every job copes with empty tables and still agrees with its reference SQL."""

import os
import tempfile

import pytest

from tests.compare import TABLE_NAMES, diff, duck, duck_rows, plan_pairs, spark_rows

PAIRS = plan_pairs()


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in TABLE_NAMES:
        source = os.path.join(data_root, "sf0.001", f"{name}.parquet")
        spark.read.parquet(source).limit(0).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_empty_tables(spark, empty_dir, name, fn, sql):
    got = spark_rows(fn(spark, empty_dir))
    want = duck_rows(duck(empty_dir), sql)
    assert got == want, diff(got, want)

"""Every job that has reference SQL returns exactly what DuckDB returns for that SQL."""

import os

import pytest

from tests.compare import diff, duck, duck_rows, plan_pairs, spark_rows

PAIRS = plan_pairs()
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_root, dataset, name, fn, sql):
    data_dir = os.path.join(data_root, dataset)
    got = spark_rows(fn(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert got == want, diff(got, want)

"""Approximate aggregates stay within their stated error of the exact answers."""

import math
import os

import pytest

from heatwatch.plans import audits
from tests.compare import duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_active_provinces_within_five_percent(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = {r.day: (r.provinces_est, r.readings)
           for r in audits.approx_daily_active_provinces(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        'SELECT CAST("timestamp" AS DATE), count(DISTINCT province), count(*) FROM history '
        'WHERE "timestamp" IS NOT NULL GROUP BY 1').fetchall()
    assert len(got) == len(exact)
    for day, distinct, readings in exact:
        est, n = got[day]
        assert n == readings
        assert abs(est - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_temperature_quantiles_within_rank_and_value_error(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = {r.province: r for r in audits.approx_temperature_quantiles(spark, data_dir).collect()}
    values = duck(data_dir).execute(
        "SELECT province, list(temperature ORDER BY temperature) FROM history "
        "WHERE province IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) "
        "GROUP BY province").fetchall()
    assert set(got) == {p for p, _ in values}
    for province, temps in values:
        row = got[province]
        n = len(temps)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            exact = temps[target - 1]
            assert est in temps
            ranks = [i + 1 for i, t in enumerate(temps) if t == est]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) or est == exact
            assert abs(est - exact) <= 0.02 * abs(exact)

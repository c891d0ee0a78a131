"""Randomised checks of the latest view."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from heatwatch.operators.latest import latest_per_location

BASE = dt.datetime(2025, 6, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", " A", "a", None]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
              st.one_of(st.none(), st.floats(min_value=10, max_value=45, allow_nan=False))),
    min_size=0, max_size=40)


def _history(spark, rows):
    data = [(i + 1, p, None if h is None else BASE + dt.timedelta(hours=h), t)
            for i, (p, h, t) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, province string, timestamp timestamp_ntz, temperature double")


def _brute_force(rows):
    best = {}
    for i, (p, h, t) in enumerate(rows):
        key = (h is not None, h if h is not None else -1, i + 1)
        if p not in best or key > best[p][0]:
            best[p] = (key, i + 1)
    return sorted(v[1] for v in best.values())


@settings(max_examples=25, deadline=None)
@given(rows_strategy, st.integers(min_value=1, max_value=5))
def test_latest_view_matches_brute_force_and_ignores_partitioning(spark, rows, parts):
    history = _history(spark, rows)
    want = _brute_force(rows)
    assert sorted(r.id for r in latest_per_location(history).collect()) == want
    shuffled = history.repartition(parts)
    assert sorted(r.id for r in latest_per_location(shuffled).collect()) == want
    latest = latest_per_location(history)
    assert sorted(r.id for r in latest_per_location(latest).collect()) == want

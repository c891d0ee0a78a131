"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

from heatwatch.operators import loads as load_ops, validate as val
from heatwatch.operators.latest import latest_per_location
from heatwatch.operators.ordered import running_aggregates
from heatwatch.operators.stage import stage_readings
from heatwatch.plans import audits, dashboard, loads
from heatwatch.plans.tables import read_table


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_latest_view_limits_rows_before_the_shuffle(spark, data_root):
    history = read_table(spark, os.path.join(data_root, "sf0.001"), "history")
    plan = _plan(latest_per_location(history))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dashboard_scan_reads_only_needed_columns(spark, data_root):
    df = dashboard.hottest_location(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,province:string,temperature:double,timestamp:timestamp_ntz>" in plan


def test_body_parsed_once_and_no_python_in_validation(spark, data_root):
    responses = read_table(spark, os.path.join(data_root, "sf0.001"), "responses")
    plan = _plan(val.rejected(responses))
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_location_dimension_is_broadcast_when_small(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    staged = stage_readings(val.accepted_rows(read_table(spark, data_dir, "responses")),
                            read_table(spark, data_dir, "locations"))
    assert "BroadcastHashJoin" in _plan(staged)


def test_no_single_partition_exchange_over_history(spark, data_root):
    df = audits.late_history_rows(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "_slice" in plan
    assert "SinglePartition" not in plan


def test_replay_parses_each_response_once(spark, data_root, monkeypatch):
    plans = []

    def keep_plan(per_run, *args, **kwargs):
        per_run.collect()
        plans.append(per_run._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return running_aggregates(per_run, *args, **kwargs)

    monkeypatch.setattr(load_ops, "running_aggregates", keep_plan)
    loads.replay_run_loads(spark, os.path.join(data_root, "sf0.001"))
    assert plans[0].count("from_json") == 1

"""Plan shape: no Python evaluation and no single-task exchange in the batch jobs."""

import contextlib
import io

import pytest

from tidewater.plans import (activity, login, purchases, sensor,
                             )

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_timer_runs_without_python(spark, small_dir):
    plan = physical_plan(login.login_fail_timer(spark, small_dir))
    assert "Pandas" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [sensor.sensor_running_sum, sensor.sensor_delta_alarm])
def test_running_values_shuffle_four_times(spark, small_dir, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.split("\n\n")[0].count("Exchange") <= 4, plan

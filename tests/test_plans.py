"""Physical-plan checks: batch scoring and the warehouse stay JVM-side, without
Cartesian products, and per-customer history is not one window per customer."""

import contextlib
import io
import os
import re

import pytest

from cardwatch.plans import detection, marts


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("build", [
    lambda s, d: detection.score_transactions(s, d),
    lambda s, d: marts.fact_transactions(s, d),
    lambda s, d: marts.daily_fraud(s, d),
    lambda s, d: marts.alert_kpis(s, d),
])
def test_no_python_or_cartesian_operators(spark, data_root, build):
    plan = physical(build(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_history_windows_are_split_by_time_bucket(spark, data_root):
    plan = physical(detection.score_transactions(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows
    row_windows = [w for w in windows if "_t#" in w]
    assert row_windows and all(re.search(r"\[_c#\d+, _b#\d+L?\]", w) for w in row_windows)
    assert plan.count("Exchange hashpartitioning(_c#") >= 1

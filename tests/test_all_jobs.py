"""Every ready-made job runs on the smallest tables and returns its declared columns."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from ledgerlink.plans import queries

ELSEWHERE = {"daily_reference_register"}  # merges half a year day by day; test_register runs it on the same tables

JOBS = sorted(
    name for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and name not in ELSEWHERE and fn.__module__ == queries.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)


def test_there_are_jobs():
    assert len(JOBS) >= 65


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan.getvalue(), slow

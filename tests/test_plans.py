"""Physical plans: filters reach the scans, no Python runs per row, no single-task row windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlink.plans import queries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_extract_filters_are_pushed_to_parquet(spark, sf0001):
    gl = _plan(queries.gl_extract(spark, sf0001))
    assert "EqualTo(fl_account,2110399)" in gl
    assert "GreaterThanOrEqual(journal_date" in gl and "LessThan(journal_date" in gl
    ds = _plan(queries.downstream_extract(spark, sf0001))
    assert "In(product_id" in ds and "LessThanOrEqual(request_datetime" in ds


@pytest.mark.parametrize("name", ["gl_extract", "downstream_extract", "mismatch_summary", "reconciliation_digest",
                                  "monthly_reconciliation", "near_miss_references", "reconciliation_counts"])
def test_no_python_evaluation_or_nested_loops(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_comparison_shuffles_once_on_the_key(spark, sf0001):
    from ledgerlink.plans import extract, reports
    from ledgerlink.sources.tables import load_sources

    src = load_sources(spark, sf0001)
    keys = reports.compare(extract.gl_extract(src), extract.downstream_extract(src)).keys
    plan = _plan(keys)
    assert plan.count("hashpartitioning(key") == 1
    assert "partial_min" in plan


def test_requests_are_parsed_once_and_before_the_join(spark, sf0001):
    plan = queries.downstream_extract(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") > 0
    generators = [line for line in plan.splitlines() if "Generate explode" in line]
    assert len(generators) == 1
    assert all("from_json" not in line and "jsontostructs" not in line for line in plan.splitlines() if "Generate explode" not in line)
    assert plan.index("Join") < plan.index("Generate explode")

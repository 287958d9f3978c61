"""Laws that tie the outputs together, checked on the real tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams, Status
from ledgerlink.plans import extract, reports
from ledgerlink.sources.tables import load_sources


@pytest.fixture(scope="module")
def outputs(spark, sf001):
    src = load_sources(spark, sf001)
    cmp = reports.compare(extract.gl_extract(src), extract.downstream_extract(src))
    d2g = [tuple(r) for r in cmp.downstream_to_gl().collect()]
    g2d = [tuple(r) for r in cmp.gl_to_downstream().collect()]
    summary = [tuple(r) for r in cmp.mismatch_summary().collect()]
    keys = {(r["key"], r["g"] is not None, r["d"] is not None) for r in cmp.keys.collect()}
    return d2g, g2d, summary, keys


def test_status_counts_add_up(outputs):
    d2g, g2d, summary, keys = outputs
    matched = sum(1 for r in d2g if r[5] == Status.MATCHED)
    ds_only = sum(1 for r in d2g if r[5] == Status.DOWNSTREAM_ONLY)
    ds_keys = sum(1 for _, _, d in keys if d)
    gl_keys = sum(1 for _, g, _ in keys if g)
    assert matched + ds_only == ds_keys == len(d2g)
    assert matched + len(g2d) == gl_keys
    assert len(summary) == ds_only + len(g2d)


def test_numbers_are_exactly_one_to_n(outputs):
    for table in outputs[:3]:
        assert sorted(r[0] for r in table) == list(range(1, len(table) + 1))


def test_keys_are_unique_per_output(outputs):
    for table in outputs[:3]:
        counts = collections.Counter(r[1] for r in table)
        assert max(counts.values()) == 1


def test_summary_keeps_report_order(outputs):
    d2g, g2d, summary, _ = outputs
    ds_order = [r[1] for r in sorted(d2g) if r[5] != Status.MATCHED]
    gl_order = [r[1] for r in sorted(g2d)]
    assert [r[1] for r in sorted(summary)] == ds_order + gl_order


def test_repartitioned_input_changes_nothing(spark, sf001, outputs):
    src = load_sources(spark, sf001)
    gl = extract.gl_extract(src).repartition(13)
    ds = extract.downstream_extract(src).repartition(3, "amount")
    cmp = reports.compare(gl, ds)
    assert sorted(tuple(r) for r in cmp.downstream_to_gl().collect()) == sorted(outputs[0])
    assert sorted(tuple(r) for r in cmp.gl_to_downstream().collect()) == sorted(outputs[1])


def test_monthly_equals_separate_runs(spark, sf001):
    import datetime as dt

    from ledgerlink.plans import analysis

    src = load_sources(spark, sf001)
    months = analysis.month_starts(dt.date(2024, 7, 1), dt.date(2024, 8, 1))
    monthly = {(r[0], r[1]): r[2] for r in analysis.monthly_reconciliation(src, ReconParams(), months).collect()}
    for start, end in ((dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)), (dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1))):
        p = ReconParams().with_period(start, end)
        cmp = reports.compare(extract.gl_extract(src, p), extract.downstream_extract(src, p))
        label = start.strftime("%Y-%m")
        d2g = cmp.downstream_rows().groupBy("Status_Compare").count().collect()
        for r in d2g:
            assert monthly[(label, r[0])] == r[1]
        assert monthly[(label, Status.GL_ONLY)] == cmp.gl_rows().count()


def test_empty_guard_counts_match_extracts(spark, sf001):
    import datetime as dt

    from ledgerlink.plans import analysis

    src = load_sources(spark, sf001)
    months = analysis.month_starts(dt.date(2024, 6, 1), dt.date(2024, 11, 1))
    got = {r[0]: (r[1], r[2]) for r in analysis.empty_extract_guard(src, ReconParams(), months).collect()}
    for m in months[:2]:
        nxt = analysis._next_month(m)
        n = extract.downstream_extract(src, ReconParams().with_period(m, nxt)).count()
        assert got[m.strftime("%Y-%m")] == (n, n > 0)


def test_all_products_matched_never_exceeds_keys(spark, sf001):
    from ledgerlink.plans import analysis

    src = load_sources(spark, sf001)
    out = analysis.reconcile_all_products(src, ReconParams()).collect()
    assert all(r["matched"] <= r["downstream_keys"] for r in out)
    stored = {r[0] for r in src.account_created.where(F.col("product_id").isNotNull()).select("product_id").distinct().collect()}
    assert {r["product_id"] for r in out} == stored
    one = {r["product_id"]: r for r in out}["hajj_plan"]
    p = ReconParams().with_products(["hajj_plan"])
    cmp = reports.compare(extract.gl_extract(src), extract.downstream_extract(src, p))
    d2g = cmp.downstream_rows().collect()
    assert one["downstream_keys"] == len(d2g)
    assert one["matched"] == sum(1 for r in d2g if r["Status_Compare"] == Status.MATCHED)


def test_newest_first_positions(spark, sf001):
    from ledgerlink.plans import analysis

    src = load_sources(spark, sf001)
    ds = extract.downstream_extract(src)
    copies = ds.unionByName(ds).unionByName(ds)  # every row stored three times
    got = sorted(tuple(r) for r in analysis.newest_first(copies).collect())
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    times = [r[1] for r in got]
    assert times == sorted(times, reverse=True)
    assert collections.Counter(r[1:] for r in got) == collections.Counter(
        (r[0], r[1], r[2]) for r in copies.select("request_datetime", "event_id", "nomor_referensi").collect())

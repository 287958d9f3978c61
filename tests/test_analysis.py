"""Analyses without reference SQL, checked against brute-force versions or tolerances."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams, Status
from ledgerlink.operators.compare import key_table
from ledgerlink.operators.components import connected_components
from ledgerlink.plans import analysis, breaks, extract, queries, reports
from ledgerlink.plans.reports import Comparison
from ledgerlink.sources.tables import load_sources


def _table(folder, name):
    return os.path.join(folder, f"{name}.parquet")


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _keys_comparison(spark, ds_only, gl_only):
    g = spark.createDataFrame([(k,) for k in gl_only], "key string").select("key", F.struct(F.lit(1).alias("x")).alias("g"))
    d = spark.createDataFrame([(k,) for k in ds_only], "key string").select("key", F.struct(F.lit(1).alias("y")).alias("d"))
    return Comparison(key_table(g, d))


def test_near_miss_against_brute_force(spark):
    ds_only = ["AB12", "ab 12", "X9Y", "QRS10", "QRS01", "Z", "A B12", "MM"]
    gl_only = ["AB12 ", "XY9", "QRS01X", "QSR10", "B", "AB21", "ZZ", "NN"]
    got = {(r[0], r[1], r[2]) for r in analysis.near_miss_references(_keys_comparison(spark, ds_only, gl_only)).collect()}

    def fold(s):
        return "".join(c for c in s if not c.isspace()).upper()

    def one_swap(a, b):
        return len(a) == len(b) and any(a[:i] + a[i + 1] + a[i] + a[i + 2:] == b for i in range(len(a) - 1))

    expected = set()
    for a in ds_only:
        for b in gl_only:
            if fold(a) == fold(b):
                expected.add((a, b, "case_or_space"))
            elif one_swap(a, b):
                expected.add((a, b, "adjacent_swap"))
    assert got == expected and expected


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_against_union_find(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain, reversed below
    edges = chain[::-1] + [("x", "y"), ("y", "x"), ("b", "a"), ("q", "q"), ("m", "n"), ("n", "o"), ("o", "m")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


@pytest.mark.parametrize("order", ["shuffled", "smallest beside largest"])
def test_component_rounds_stay_few_for_any_key_order(spark, order):
    keys = list(range(2001))
    if order == "shuffled":
        random.Random(1).shuffle(keys)
    else:
        keys = [0, *reversed(keys[1:])]
    rounds = []
    edges = spark.createDataFrame(list(zip(keys, keys[1:])), "src long, dst long")
    got = connected_components(edges, on_round=rounds.append).groupBy("label", "size").count().collect()
    assert [tuple(r) for r in got] == [(0, 2001, 2001)]
    assert len(rounds) <= 16


def test_forward_reference_chains_on_tables(spark, sf0001):
    out = queries.forward_reference_chains(spark, sf0001).collect()
    roots = {r["key"]: (r["root"], r["size"]) for r in out}
    assert all(root <= key for key, (root, _) in roots.items())
    sizes = collections.Counter(root for root, _ in roots.values())
    assert all(size == sizes[root] for root, size in roots.values())


def test_approximate_statistics_within_tolerance(spark, sf001):
    src = load_sources(spark, sf001)
    est = {r[0]: r[1] for r in queries.approx_distinct_keys(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in queries._stripped_reference_keys(src).groupBy("side").agg(F.count_distinct("key")).collect()}
    for side in ("gl", "downstream"):
        assert abs(est[side] - exact[side]) <= 0.05 * exact[side]
    top = queries.approx_top_accounts(spark, sf001).collect()
    counts = sorted((r[1] for r in src.gl_posting.groupBy("account_id").count().collect()), reverse=True)
    n = sum(counts)
    c20 = counts[19]
    exact_by_account = {r[0]: r[1] for r in src.gl_posting.groupBy("account_id").count().collect()}
    assert len(top) == 20
    for r in top:
        assert abs(r["postings_estimate"] - exact_by_account[r["account_id"]]) <= 0.001 * n
        assert exact_by_account[r["account_id"]] >= c20 - 0.002 * n


def test_quantiles_rank_rule(spark, sf001):
    out = {r[0]: r for r in queries.approx_amount_quantiles(spark, sf001).collect()}
    amounts = duckdb.sql(
        f"SELECT a.product_id, g.amount FROM '{_table(sf001, 'gl_posting')}' g JOIN '{_table(sf001, 'account_created')}' a "
        "USING (account_id) WHERE g.amount IS NOT NULL").fetchall()
    groups = collections.defaultdict(list)
    for p, a in amounts:
        groups[p].append(a)
    assert set(out) == set(groups)
    for p, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == out[p][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (p, col)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = _bag(queries.sampled_line_audit(spark, sf001))
    b = _bag(queries.sampled_line_audit(spark, sf001))
    lines = _bag(queries.account_filter(spark, sf001))
    assert a == b
    assert all(lines[k] >= v for k, v in a.items())
    n = sum(lines.values())
    assert abs(sum(a.values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_quarantine_matches_python_json(spark, sf001):
    got = {(r[0], r[1]) for r in queries.request_json_quarantine(spark, sf001).collect()}
    expected = set()
    for tag, table in (("external", "event_history_external"), ("externals", "event_history_externals")):
        for event_id, payload in duckdb.sql(f"SELECT event_id, request_data FROM '{_table(sf001, table)}'").fetchall():
            try:
                ok = isinstance(json.loads(payload, parse_constant=lambda c: 1 / 0), dict)
            except (ValueError, ZeroDivisionError):
                ok = False
            if not ok:
                expected.add((tag, event_id))
    assert got == expected


def test_locale_amount_of_nominal_literals(spark, sf001):
    rows = queries.parse_locale_amount_query(spark, sf001).where(F.col("nominal_text").isNotNull()).collect()
    for r in rows:
        text = r["nominal_text"].replace(".", "").replace(",", ".").strip()
        try:
            expected = round(float(text), 2) if text.replace(".", "", 1).lstrip("+-").isdigit() else 0.0
        except ValueError:
            expected = 0.0
        assert abs(float(r["amount"]) - expected) < 0.005, r


def test_source_checks_against_duckdb(spark, sf001):
    orphans = _bag(queries.orphan_journal_lines(spark, sf001))
    ref = collections.Counter(duckdb.sql(
        f"SELECT * FROM '{_table(sf001, 'journalitem')}' i WHERE NOT EXISTS "
        f"(SELECT 1 FROM '{_table(sf001, 'journal')}' j WHERE j.journal_no = i.fl_journal)").fetchall())
    assert orphans == ref
    unbalanced = {r[0]: (r[2], r[3]) for r in queries.unbalanced_journals(spark, sf001).collect()}
    ref = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        f"SELECT fl_journal, sum(coalesce(amount_debit, 0)), sum(coalesce(amount_credit, 0)) FROM '{_table(sf001, 'journalitem')}' "
        f"WHERE fl_journal IN (SELECT journal_no FROM '{_table(sf001, 'journal')}') GROUP BY 1 "
        "HAVING sum(coalesce(amount_debit, 0)) <> sum(coalesce(amount_credit, 0))").fetchall()}
    assert unbalanced == ref
    posting_orphans = _bag(queries.orphan_postings(spark, sf001))
    ref = collections.Counter(duckdb.sql(
        f"SELECT * FROM '{_table(sf001, 'gl_posting')}' g WHERE g.event_id NOT IN ("
        f"SELECT CAST(event_id AS VARCHAR) FROM '{_table(sf001, 'event_history_external')}' UNION ALL "
        f"SELECT CAST(event_id AS VARCHAR) FROM '{_table(sf001, 'event_history_externals')}')").fetchall())
    assert posting_orphans == ref
    anomalies = {r[0]: (r[1], r[2]) for r in queries.posting_direction_anomalies(spark, sf001).collect()}
    ref = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        f"SELECT jenis_mutasi, count(*), sum(amount) FROM '{_table(sf001, 'gl_posting')}' "
        "WHERE jenis_mutasi IS NULL OR jenis_mutasi NOT IN ('D', 'C') GROUP BY 1").fetchall()}
    assert anomalies == ref
    dup = {r[0]: (r[1], r[2], r[3]) for r in queries.cross_history_duplicates(spark, sf001).collect()}
    ref = {r[0]: (r[1], r[2], r[3]) for r in duckdb.sql(
        f"WITH h AS (SELECT 'a' AS t, event_id, request_data FROM '{_table(sf001, 'event_history_external')}' UNION ALL "
        f"SELECT 'b', event_id, request_data FROM '{_table(sf001, 'event_history_externals')}') "
        "SELECT event_id, count(*) FILTER (WHERE t = 'a'), count(*) FILTER (WHERE t = 'b'), count(DISTINCT request_data) = 1 "
        "FROM h GROUP BY event_id HAVING count(*) FILTER (WHERE t = 'a') > 0 AND count(*) FILTER (WHERE t = 'b') > 0").fetchall()}
    assert dup == ref


def test_period_boundary_breaks_against_brute_force(spark, sf001):
    src = load_sources(spark, sf001)
    p = ReconParams()
    cmp = reports.compare(extract.gl_extract(src, p), extract.downstream_extract(src, p))
    got = {(r[0], r[1]): r[2] for r in analysis.period_boundary_breaks(src, cmp, p).collect()}
    d_only = {r[0] for r in cmp.downstream_rows().where(F.col("Status_Compare") == Status.DOWNSTREAM_ONLY).select("Nomor_Referensi").collect()}
    g_only = {r[0] for r in cmp.gl_rows().select("Nomor_Referensi").collect()}
    after = p.with_period(dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 8))
    gl_after = collections.defaultdict(list)
    for r in reports.gl_side(extract.gl_extract(src, after)).select("key", "g.at").collect():
        gl_after[r[0]].append(r[1])
    before = ReconParams(start=dt.datetime(2024, 7, 25), end=dt.datetime(2024, 8, 1), downstream_end_inclusive=False)
    ds_before = collections.defaultdict(list)
    for r in reports.downstream_side(extract.downstream_extract(src, before)).select("key", "d.at").collect():
        ds_before[r[0]].append(r[1])
    expected = {}
    for k in d_only:
        if k is not None and gl_after.get(k):
            expected[(k, Status.DOWNSTREAM_ONLY)] = min(gl_after[k])
    for k in g_only:
        if k is not None and ds_before.get(k):
            expected[(k, Status.GL_ONLY)] = max(ds_before[k])
    assert got == expected


def test_open_breaks_merge_is_idempotent(spark, sf0001, scratch):
    src = load_sources(spark, sf0001)
    months = analysis.month_starts(dt.date(2024, 6, 1), dt.date(2024, 11, 1))
    once = _bag(breaks.upsert_months(spark, src, ReconParams(), months, scratch))
    twice = _bag(breaks.upsert_months(spark, src, ReconParams(), months, scratch))
    assert once == twice
    again = _bag(breaks.upsert_months(spark, src, ReconParams(), months[2:3], scratch))
    assert again == once
    monthly = {}
    inputs = breaks.month_inputs(src, ReconParams(), months).collect()
    for r in inputs:
        monthly.setdefault(r["month"], []).append(r)
    for (key, status, first, closed), _ in once.items():
        assert first is not None and (closed is None or closed > first)
        first_rows = [r for r in monthly[first] if r["key"] == key]
        assert first_rows and (first_rows[0]["in_ds"] != first_rows[0]["in_gl"])
        if closed:
            other = [r for r in monthly[closed] if r["key"] == key][0]
            assert other["in_gl"] if status == Status.DOWNSTREAM_ONLY else other["in_ds"]


@pytest.mark.parametrize("name", ["retried_requests", "null_key_rows", "daily_amount_totals"])
def test_queries_run_on_odd_tables(spark, data_root, name):
    assert getattr(queries, name)(spark, os.path.join(data_root, "odd")).count() >= 0

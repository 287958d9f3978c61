"""The lasting register of references, and the two-sided stream that feeds one."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest

from ledgerlink.config import ReconParams
from ledgerlink.plans import breaks_sql, extract, queries
from ledgerlink.plans.analysis import match_status_table
from ledgerlink.plans.register import Register, merge_day
from ledgerlink.plans.reports import compare
from ledgerlink.sources.tables import load_sources
from ledgerlink.streaming.jobs import HistoryStreams, LedgerStreams, run_two_sided_status
from tests import oracle


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_stored_keys_are_not_shuffled(spark, sf0001, scratch):
    src, params = load_sources(spark, sf0001), ReconParams()
    register = Register(spark, scratch)
    merge_day(register, src, params, dt.date(2024, 8, 1))
    keys = compare(extract.gl_extract(src, params), extract.downstream_extract(src, params)).keys
    plan = register.merged(keys)._jdf.queryExecution().executedPlan().toString()
    stored = plan.split("FullOuter")[1].split("Bucketed: true")[0]  # the left side of the join, down to its scan
    assert "register_" in stored and "Exchange" not in stored


def test_merges_rewrite_a_row_few_times(spark, scratch):
    register, written = Register(spark, scratch, buckets=2), 0
    rows = [(f"k{i}" if i else None, (i,), None) for i in range(1600)]
    for start in range(0, 1600, 100):
        register.merge(spark.createDataFrame([*rows[start:start + 100], *rows[:1][:start]], "key string, g struct<at: int>, d struct<at: int>"))
        written += spark.read.parquet(f"{scratch}/{register.parts(start // 100 + 1)[-1][0]}").count()
    assert written < 5 * len(rows)
    assert _bag(register.comparison().keys) == collections.Counter((key, g, None) for key, g, _ in rows)


def test_day_by_day_equals_reference_sql(spark, sf0001):
    missing, extra, expected, got = oracle.diff(queries.daily_reference_register(spark, sf0001), sf0001, breaks_sql.REFERENCE_REGISTER_SQL)
    assert not missing and not extra and expected == got > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_two_sided_status_in_any_order_and_after_a_restart(spark, sf001, scratch, seed):
    src, params, rng = load_sources(spark, sf001), ReconParams(start="2024-08-01", end="2024-08-08"), random.Random(seed)
    tables = ("journal", "journalitem", "event_history_external", "event_history_externals")
    pieces = [(table, piece) for table in tables for piece in getattr(src, table).randomSplit([1.0] * 3, seed)]
    rng.shuffle(pieces)
    folders = {table: os.path.join(scratch, table) for table in tables}
    ledger = LedgerStreams(folders["journal"], folders["journalitem"], max_files_per_trigger=1)
    requests = HistoryStreams(folders["event_history_external"], folders["event_history_externals"], max_files_per_trigger=1)
    for folder in folders.values():
        os.makedirs(folder)
    for part in (pieces[:7], pieces[7:] + pieces[:1]):  # a stop in between, and one piece that arrives twice
        for table, piece in part:
            piece.coalesce(1).write.mode("append").parquet(folders[table])
        status = run_two_sided_status(spark, ledger, requests, src.gl_posting, src.account_created, params, Register(spark, f"{scratch}/register"), f"{scratch}/progress")
    cmp = compare(extract.gl_extract(src, params), extract.downstream_extract(src, params))
    assert dict(status.select("key", "Status_Compare").collect()) == dict(match_status_table(cmp).collect())
    first = {r["key"]: r["first_posted"] for r in status.collect()}
    assert all(r["key"] in first and first[r["key"]] == r["g"]["at"] for r in cmp.keys.where("g IS NOT NULL").collect())

"""One-to-one pairing against a plain loop that always takes the closest pair left."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlink.config import ReconParams
from ledgerlink.operators.pairing import pair_nearest
from ledgerlink.plans import extract, queries
from ledgerlink.plans.corrections import open_side
from ledgerlink.plans.reports import compare
from ledgerlink.sources.tables import load_sources

T0 = dt.datetime(2024, 8, 1)


def _plain(requests, postings):
    by_amount = defaultdict(lambda: ([], []))
    for event, at, amount in requests:
        by_amount[amount][0].append((at, event))
    for journal, at, amount in postings:
        by_amount[amount][1].append((at, journal))
    out = set()
    for amount, (left, right) in by_amount.items():
        ways = sorted((abs(r - p), r, e, p, j) for r, e in left for p, j in right)
        used = set()
        for _, r, e, p, j in ways if amount is not None else ():
            if (0, r, e) not in used and (1, p, j) not in used:
                used |= {(0, r, e), (1, p, j)}
                out.add((amount, e, r, j, p))
    return out


def _pairs(spark, requests, postings, size):
    left = spark.createDataFrame(requests, "event_id string, requested timestamp_ntz, amount decimal(19,2)")
    right = spark.createDataFrame(postings, "journal_no long, posted timestamp_ntz, amount decimal(19,2)")
    return [tuple(r) for r in pair_nearest(left, right, rows_per_stretch=size).collect()]


@pytest.mark.parametrize("size", [15, 10_000])
@pytest.mark.parametrize("kind", ["mixed", "one time", "even steps", "few postings"])
def test_closest_rows_pair_first(spark, kind, size):
    rng = random.Random(6)
    step = {"mixed": lambda i: rng.randint(0, 400), "one time": lambda i: 0, "even steps": lambda i: i, "few postings": lambda i: rng.randint(0, 9000)}[kind]
    postings = {"few postings": 4, "one time": 30}.get(kind, 90)
    amounts = [*map(Decimal, (1, 1, 1, 2, 3)), None] if kind == "mixed" else [Decimal(1)]
    row = lambda i: (T0 + dt.timedelta(minutes=step(i)), rng.choice(amounts))
    left = [(str(i), *row(2 * i)) for i in range(100)]
    right = [(i, *row(2 * i + 1)) for i in range(postings)]
    found = _pairs(spark, left, right, size)
    assert set(found) == _plain(left, right) and len(found) == len(set(found)) > 0


def test_one_side_only(spark):
    assert _pairs(spark, [("1", T0, Decimal(5))], [], 10) == []


def test_open_rows_of_the_tables(spark, sf001):
    src, params = load_sources(spark, sf001), ReconParams()
    gl, ds = extract.gl_extract(src, params), extract.downstream_extract(src, params)
    cmp = compare(gl, ds)
    left = {(r["event_id"], r["request_datetime"], r["amount"]) for r in open_side(ds, "nomor_referensi", cmp).collect() if r["amount"]}
    right = {(r["JOURNAL_NO"], r["JOURNALDATE"], (r["AMOUNT_DEBIT"] or 0) + (r["AMOUNT_CREDIT"] or 0)) for r in open_side(gl, "REFERENCE_NO", cmp).collect()}
    expected = {(e, r, j, p, a) for a, e, r, j, p in _plain(left, {x for x in right if x[2]})}
    assert {tuple(r) for r in queries.open_row_pairs(spark, sf001).collect()} == expected and expected


def test_corrections_hold_all_evidence(spark, sf001):
    rows = queries.proposed_corrections(spark, sf001).collect()
    described = {tuple(r) for r in queries.described_references(spark, sf001).collect()}
    assert described == {(r["journal_no"], r["gl_key"], r["downstream_key"]) for r in rows if r["described"]}
    swapped = {(r["gl_key"], r["downstream_key"]) for r in queries.swapped_digit_references(spark, sf001).where("NOT gl_matched").collect()}
    assert swapped == {(r["gl_key"], r["downstream_key"]) for r in rows if r["swapped_digits"]}
    ranks = defaultdict(list)
    for r in rows:
        assert r["votes"] == sum(r[k] for k in ("forward", "near_miss", "swapped_digits", "described", "amount_time")) > 0
        ranks[r["journal_no"]].append((-r["votes"], r["downstream_key"], r["rank"]))
    assert all([rank for *_, rank in sorted(group)] == [*range(1, len(group) + 1)] for group in ranks.values())
    assert max(r["votes"] for r in rows) >= 3

"""The comparison against a plain-Python model of the rules, on generated small extracts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlink.config import Status
from ledgerlink.functions.text import NA_SPELLINGS
from ledgerlink.plans.reports import compare

KEYS = st.sampled_from(["R1", " R1", "R1\t", "r1", "R2", "007", "7", "", "  ", "NA", "null", None, "R 3"])
TEXT = st.sampled_from(["a", "b", "", "NA", None, "a;b", "B"])
BRANCH = st.sampled_from(["7", "12", "1234", "-5", "", None, "012"])
TIMES = st.sampled_from([f"2024-08-0{d} 10:00:0{s}" for d in (1, 2) for s in (0, 1)])
DS_ROW = st.tuples(TIMES, BRANCH, KEYS, TEXT, TEXT)
GL_ROW = st.tuples(TIMES, st.sampled_from(["1", "2", "10", "9"]), BRANCH, KEYS, TEXT, TEXT)

DS_COLS = "request_datetime string, branch_code string, nomor_referensi string, nomor_referensi_fwd string, keterangan string"
GL_COLS = "JOURNALDATE string, JOURNAL_NO string, BRANCH_CODE string, REFERENCE_NO string, REFERENCE_NO_FWD string, DESCRIPTION string"


def nt(v):
    return None if v is None or v in NA_SPELLINGS else v


def key(v):
    v = nt(v)
    return None if v is None else v.strip()


def pad(b):
    if b is None or len(b) >= 3:
        return b
    if b[0] in "+-":
        return b[0] + b[1:].rjust(2, "0")
    return b.rjust(3, "0")


def asc(v):
    """Sort key: values ascending by code point, nulls last."""
    return (v is None, v or "")


def model(gl_rows, ds_rows):
    ds = {}
    for t, b, r, f, k in sorted(ds_rows, key=lambda x: (asc(None), -int(x[0][8:10] + x[0][11:19].replace(":", "")),
                                                             asc(nt(x[3])), asc(nt(x[1])), asc(nt(x[4])))):
        ds.setdefault(key(r), (t, nt(f), nt(b), nt(k)))
    gl = {}
    for t, n, b, r, f, d in sorted(gl_rows, key=lambda x: (x[0], int(x[1]), asc(nt(x[4])), asc(nt(x[2])), asc(nt(x[5])))):
        gl.setdefault(key(r), (t, int(n), nt(f), nt(b), nt(d)))
    d2g = sorted(ds.items(), key=lambda kv: (tuple(-ord(c) for c in kv[1][0]), asc(kv[0])))
    d2g = [(i + 1, k, v[1], pad(v[2]), v[3], Status.MATCHED if k in gl else Status.DOWNSTREAM_ONLY)
           for i, (k, v) in enumerate(d2g)]
    g_only = sorted(((k, v) for k, v in gl.items() if k not in ds), key=lambda kv: (kv[1][0], kv[1][1], asc(kv[0])))
    g2d = [(i + 1, k, v[2], pad(v[3]), v[4], Status.GL_ONLY) for i, (k, v) in enumerate(g_only)]
    summary = [r for r in d2g if r[5] == Status.DOWNSTREAM_ONLY] + g2d
    summary = [(i + 1, r[1], r[5]) for i, r in enumerate(summary)]
    return d2g, g2d, summary


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gl_rows=st.lists(GL_ROW, max_size=8), ds_rows=st.lists(DS_ROW, max_size=8))
def test_comparison_matches_model(spark, gl_rows, ds_rows):
    cmp = compare(spark.createDataFrame(gl_rows, GL_COLS), spark.createDataFrame(ds_rows, DS_COLS))
    d2g, g2d, summary = cmp.numbered_outputs()
    exp_d2g, exp_g2d, exp_summary = model(gl_rows, ds_rows)
    assert sorted(tuple(r) for r in d2g.collect()) == exp_d2g
    assert sorted(tuple(r) for r in g2d.collect()) == exp_g2d
    assert sorted(tuple(r) for r in summary.collect()) == exp_summary

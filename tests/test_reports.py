"""The comparison on a hand-made golden case and on edge cases."""

from __future__ import annotations

import pytest

from ledgerlink.config import NO_MISMATCH_HTML, REPORT_COLUMNS, ReconParams, Status
from ledgerlink.plans.reports import MissingKeyColumn, compare, reconciliation_digest

M, D, G = Status.MATCHED, Status.DOWNSTREAM_ONLY, Status.GL_ONLY

DS_COLS = "request_datetime string, branch_code string, nomor_referensi string, nomor_referensi_fwd string, keterangan string"
GL_COLS = ("JOURNALDATE string, JOURNAL_NO string, BRANCH_CODE string, REFERENCE_NO string, REFERENCE_NO_FWD string, "
           "JURNALDESCRIPTION string, DESCRIPTION string")

# Staged extracts as text, the way they read back from CSV (empty fields are '').
DS_ROWS = [
    ("2024-08-31 10:00:00", "7", " R1 ", "F1", "newest"),
    ("2024-08-30 10:00:00", "8", "R1", "F0", "older"),
    ("2024-08-29 10:00:00", "1234", "R2", "", ""),
    ("2024-08-28 10:00:00", "-5", "r3", "F3", "a;b <i>"),
    ("2024-08-27 10:00:00", "", "", "F4", "no key"),
    ("2024-08-26 10:00:00", "12", "007", "F5", "zeros"),
]
GL_ROWS = [
    ("2024-08-01 00:00:00", "1", "7", "R1", "F1", "head", "line"),
    ("2024-08-02 00:00:00", "2", "21", "R3", "R2", "head", "line a"),
    ("2024-08-02 00:00:00", "2", "21", "R3", "R2", "head", "line b"),
    ("2024-08-03 00:00:00", "3", "1", "NULL", "", "head", "na token"),
    ("2024-08-04 00:00:00", "4", "1", "7", "", "head", "seven"),
]


@pytest.fixture()
def golden(spark):
    return compare(spark.createDataFrame(GL_ROWS, GL_COLS), spark.createDataFrame(DS_ROWS, DS_COLS))


def rows(df):
    return [tuple(r) for r in df.orderBy("No").collect()]


def test_downstream_to_gl_golden(golden):
    assert rows(golden.downstream_to_gl()) == [
        (1, "R1", "F1", "007", "newest", M),
        (2, "R2", None, "1234", None, D),
        (3, "r3", "F3", "-05", "a;b <i>", D),
        (4, None, "F4", None, "no key", M),
        (5, "007", "F5", "012", "zeros", D),
    ]


def test_gl_to_downstream_golden(golden):
    assert rows(golden.gl_to_downstream()) == [(1, "R3", "R2", "021", "line a", G), (2, "7", None, "001", "seven", G)]


def test_summary_and_digest_golden(golden):
    summary = golden.mismatch_summary()
    assert rows(summary) == [(1, "R2", D), (2, "r3", D), (3, "007", D), (4, "R3", G), (5, "7", G)]
    digest = reconciliation_digest(summary, ReconParams(batch_id="b1")).first()
    assert digest["mismatch_total"] == 5
    assert digest["period_start"] == "01-08-2024" and digest["period_end"] == "01-09-2024"
    assert digest["rows_html"].startswith(f"<tr><td>R2</td><td>{D}</td></tr><tr><td>r3</td>")
    assert digest["rows_html"].count("<tr>") == 5


def test_no_gl_only_keys_keeps_schema_and_placeholder(spark):
    gl = spark.createDataFrame([r for r in GL_ROWS if r[3] in ("R1",)], GL_COLS)
    ds = spark.createDataFrame([DS_ROWS[0]], DS_COLS)
    cmp = compare(gl, ds)
    report = cmp.gl_to_downstream()
    assert tuple(report.columns) == REPORT_COLUMNS and report.count() == 0
    digest = reconciliation_digest(cmp.mismatch_summary()).first()
    assert digest["mismatch_total"] == 0 and digest["rows_html"] == NO_MISMATCH_HTML


def test_empty_downstream_makes_every_gl_key_gl_only(spark):
    cmp = compare(spark.createDataFrame(GL_ROWS, GL_COLS), spark.createDataFrame([], DS_COLS))
    assert cmp.downstream_to_gl().count() == 0
    assert {r[1] for r in cmp.gl_to_downstream().collect()} == {"R1", "R3", None, "7"}


def test_missing_key_column_names_it(spark):
    ds = spark.createDataFrame(DS_ROWS, DS_COLS).drop("nomor_referensi")
    with pytest.raises(MissingKeyColumn, match="NOMOR_REFERENSI"):
        compare(spark.createDataFrame(GL_ROWS, GL_COLS), ds)


def test_absent_optional_columns_take_defaults(spark):
    ds = spark.createDataFrame(DS_ROWS, DS_COLS).drop("nomor_referensi_fwd", "branch_code", "keterangan")
    got = rows(compare(spark.createDataFrame(GL_ROWS, GL_COLS), ds).downstream_to_gl())
    assert got[0] == (1, "R1", "", "000", "-", M)
    assert [r[1] for r in got] == ["R1", "R2", "r3", None, "007"]


def test_numbering_is_gap_free_across_partitions(spark):
    many = [(f"2024-08-{1 + i % 28:02d} {i % 24:02d}:00:00", "1", f"K{i:05d}", None, None) for i in range(3000)]
    ds = spark.createDataFrame(many, DS_COLS).repartition(7)
    report = compare(spark.createDataFrame(GL_ROWS, GL_COLS), ds).downstream_to_gl()
    got = report.collect()
    assert sorted(r["No"] for r in got) == list(range(1, 3001))
    by_no = sorted(got, key=lambda r: r["No"])
    times = [next(m for m in many if m[2] == r["Nomor_Referensi"])[0] for r in by_no]
    assert times == sorted(times, reverse=True)


def test_outputs_numbered_together_equal_separate_numbering(golden):
    d2g, g2d, summary = golden.numbered_outputs()
    assert rows(d2g) == rows(golden.downstream_to_gl())
    assert rows(g2d) == rows(golden.gl_to_downstream())
    assert rows(summary) == rows(golden.mismatch_summary())

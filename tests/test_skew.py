"""Hot keys: a third of the rows on one key, or on the null key, or at one instant."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ledgerlink.config import Status
from ledgerlink.operators.numbering import sort_spec
from ledgerlink.plans.reports import compare

DS_COLS = "request_datetime string, branch_code string, nomor_referensi string, nomor_referensi_fwd string, keterangan string"
GL_COLS = "JOURNALDATE string, JOURNAL_NO string, BRANCH_CODE string, REFERENCE_NO string, DESCRIPTION string"


def _ds_rows(n):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            ref = None                      # a third without a reference
        elif i % 3 == 1:
            ref = "HOT"                     # a third on one reference
        else:
            ref = f"K{i:05d}"
        rows.append((f"2024-08-{1 + i % 28:02d} {i % 24:02d}:{i % 60:02d}:00", str(i % 50), ref, f"F{i % 7}", "x"))
    return rows


def test_hot_and_null_keys_reconcile_to_one_row_each(spark):
    ds_rows = _ds_rows(6000)
    gl_rows = [("2024-08-01 00:00:00", str(i), "1", "HOT" if i % 2 else None, "line") for i in range(3000)]
    gl_rows += [("2024-08-02 00:00:00", "9", "1", f"K{i:05d}", "line") for i in range(2, 6000, 6)]
    cmp = compare(spark.createDataFrame(gl_rows, GL_COLS).repartition(8), spark.createDataFrame(ds_rows, DS_COLS).repartition(8))
    d2g, g2d, summary = cmp.numbered_outputs()
    got = {r["Nomor_Referensi"]: r["Status_Compare"] for r in d2g.collect()}
    ds_keys = {r[2] for r in ds_rows}
    gl_keys = {r[3] for r in gl_rows}
    assert set(got) == ds_keys
    assert all(got[k] == (Status.MATCHED if k in gl_keys else Status.DOWNSTREAM_ONLY) for k in ds_keys)
    assert g2d.count() == len(gl_keys - ds_keys)
    assert summary.count() == sum(1 for k in ds_keys if k not in gl_keys) + len(gl_keys - ds_keys)


def test_range_partitions_stay_balanced_when_a_third_share_one_instant(spark):
    n = 9000
    rows = [("2024-08-31 23:59:59" if i % 3 == 0 else f"2024-08-{1 + i % 28:02d} {i % 24:02d}:00:00", f"K{i:05d}")
            for i in range(n)]
    df = spark.createDataFrame(rows, "at string, key string")
    ranged = df.repartitionByRange(8, sort_spec("at", descending=True), sort_spec("key"))
    sizes = collections.Counter(r[0] for r in ranged.select(F.spark_partition_id()).collect())
    assert max(sizes.values()) < 0.25 * n

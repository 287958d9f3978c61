"""Streaming jobs: rows arriving in several files, late and repeated, with a stop and restart."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams
from ledgerlink.plans import analysis, extract, reports
from ledgerlink.sources.tables import load_sources
from ledgerlink.streaming.jobs import (
    HistoryStreams,
    run_daily_request_counts,
    run_downstream_extract,
    run_json_quarantine,
    run_reconciliation_status,
)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _land(spark, df, folder, parts, order):
    """Write the rows as ``parts`` files, newest first, so old rows arrive late."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{p}"))


@pytest.fixture()
def arrivals(spark, sf0001, scratch):
    """History rows split into files that land in two rounds, newest first (late rows last)."""
    src = load_sources(spark, sf0001)
    staged = os.path.join(scratch, "staged")
    for name in ("event_history_external", "event_history_externals"):
        _land(spark, getattr(src, name), os.path.join(staged, name), 4, F.col("request_datetime").desc())
    landing = os.path.join(scratch, "landing")

    def deliver(parts):
        for name in ("event_history_external", "event_history_externals"):
            os.makedirs(os.path.join(landing, name), exist_ok=True)
            for p in parts:
                src_dir = os.path.join(staged, name, f"part{p}")
                for f in os.listdir(src_dir):
                    if f.endswith(".parquet"):
                        os.link(os.path.join(src_dir, f), os.path.join(landing, name, f"p{p}-{f}"))

    streams = HistoryStreams(os.path.join(landing, "event_history_external"),
                             os.path.join(landing, "event_history_externals"), max_files_per_trigger=1)
    return src, streams, deliver


def test_extract_survives_restart(spark, arrivals, scratch):
    src, streams, deliver = arrivals
    out, quarantine, ck = (os.path.join(scratch, n) for n in ("out", "quarantine", "ck"))
    deliver([1, 2])
    run_downstream_extract(spark, streams, src.gl_posting, src.account_created, ReconParams(), out, quarantine, ck)
    deliver([3, 4])  # the stop, then more (older) rows arrive
    got = run_downstream_extract(spark, streams, src.gl_posting, src.account_created, ReconParams(), out, quarantine, ck)
    assert _bag(got) == _bag(extract.downstream_extract(src))
    again = run_downstream_extract(spark, streams, src.gl_posting, src.account_created, ReconParams(), out, quarantine, ck)
    assert _bag(again) == _bag(got)


def test_status_and_quarantine_and_daily_counts(spark, arrivals, scratch):
    src, streams, deliver = arrivals
    deliver([1])

    def j(name):
        return os.path.join(scratch, name)

    run_reconciliation_status(spark, streams, src.gl_posting, src.account_created, extract.gl_extract(src), ReconParams(), j("st"), j("ck1"))
    run_daily_request_counts(spark, streams, j("daily"), j("ck2"))
    run_json_quarantine(spark, streams, j("q"), j("ck3"))
    deliver([2, 3, 4])
    status = run_reconciliation_status(spark, streams, src.gl_posting, src.account_created, extract.gl_extract(src),
                                       ReconParams(), j("st"), j("ck1"))
    report = reports.compare(extract.gl_extract(src), extract.downstream_extract(src)).downstream_to_gl()
    assert _bag(status) == _bag(report.select("Nomor_Referensi", "Status_Compare"))
    daily = run_daily_request_counts(spark, streams, j("daily"), j("ck2"))
    hist = src.event_history_external.unionByName(src.event_history_externals)
    assert _bag(daily) == _bag(hist.groupBy(F.to_date("request_datetime").alias("day")).agg(F.count(F.lit(1)).alias("requests")))
    quarantined = run_json_quarantine(spark, streams, j("q"), j("ck3"))
    assert _bag(quarantined) == _bag(analysis.request_json_quarantine(src))


def test_a_batch_stopped_before_its_rename_is_not_read(spark, scratch):
    from ledgerlink.streaming.jobs import _publish_batch, _read_batches

    df = spark.range(3).selectExpr("id as n")
    df.write.parquet(f"{scratch}/.attempt-1-batch=0")  # fully written, never renamed
    _publish_batch(spark, scratch, 0, df)
    assert sorted(r["n"] for r in _read_batches(spark, scratch, "n long").collect()) == [0, 1, 2]

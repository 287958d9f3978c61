"""A lasting table of reconciliation breaks, merged month by month.

Table columns: key, Status_Compare, first_month, closed_month.  Merging a
month inserts its new breaks (a key and status in that month's mismatch
summary), keeps the earliest first_month of known ones, and closes an open
break when the month's extract on the other side holds its key (the GL
extract for a downstream-only break, the downstream extract for a GL-only one).
The merge is a union and a grouped ``min``: repeating a month, or all months,
gives the same table.

The table is a folder of immutable versions ``state-<n>``; a merge writes
version n+1 atomically and readers take the highest complete version, so a
reader never sees a half-merged table and a failed merge changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams, Status
from ledgerlink.plans.analysis import monthly_comparison
from ledgerlink.sources import staging
from ledgerlink.sources.tables import Sources

SCHEMA = "key string, Status_Compare string, first_month string, closed_month string"


def read_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table (empty when nothing was merged yet)."""
    versions = staging.versions(spark, root)
    if not versions:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(f"{root.rstrip('/')}/state-{versions[-1]:06d}")


def month_inputs(src: Sources, params: ReconParams, months: list[dt.datetime]) -> DataFrame:
    """Per month and key: whether the key is on the GL side and on the downstream side.

    Computed for all months in one job and checkpointed, so each merge reads
    a stable snapshot.
    """
    cmp = monthly_comparison(src, params, months)
    keys = cmp.keys.select("month", "key", F.col("g").isNotNull().alias("in_gl"), F.col("d").isNotNull().alias("in_ds"))
    return keys.checkpoint(eager=True)


def merge_month(current: DataFrame, inputs: DataFrame, month: str) -> DataFrame:
    """The table after merging one month's breaks and closures."""
    m = inputs.where(F.col("month") == month)
    status = F.when(F.col("in_ds") & ~F.col("in_gl"), F.lit(Status.DOWNSTREAM_ONLY)).when(
        F.col("in_gl") & ~F.col("in_ds"), F.lit(Status.GL_ONLY))
    new = m.select("key", status.alias("Status_Compare")).where(F.col("Status_Compare").isNotNull()).select(
        "key", "Status_Compare", F.lit(month).alias("first_month"), F.lit(None).cast("string").alias("closed_month"))
    merged = current.unionByName(new).groupBy("key", "Status_Compare").agg(
        F.min("first_month").alias("first_month"), F.min("closed_month").alias("closed_month"))
    closers = m.select(
        F.col("key").alias("_k"),
        F.when(F.col("in_gl"), F.lit(Status.DOWNSTREAM_ONLY)).alias("_close_ds"),
        F.when(F.col("in_ds"), F.lit(Status.GL_ONLY)).alias("_close_gl"),
    )
    closers = closers.select("_k", F.explode(F.array("_close_ds", "_close_gl")).alias("_st")).where(F.col("_st").isNotNull())
    joined = merged.join(
        closers, merged["key"].eqNullSafe(closers["_k"]) & (merged["Status_Compare"] == closers["_st"]), "left")
    closes = F.col("_st").isNotNull()
    closed = F.when(closes & (F.col("first_month") < F.lit(month)),
                    F.least(F.coalesce("closed_month", F.lit(month)), F.lit(month))).otherwise(F.col("closed_month"))
    return joined.select("key", "Status_Compare", "first_month", closed.alias("closed_month"))


def upsert_months(spark: SparkSession, src: Sources, params: ReconParams, months: list[dt.datetime], root: str) -> DataFrame:
    """Merge each month in order into the table at ``root``; returns the final version."""
    inputs = month_inputs(src, params, months)
    for month in [m.strftime("%Y-%m") for m in months]:
        current = read_breaks(spark, root)
        nxt = merge_month(current, inputs, month)
        versions = staging.versions(spark, root)
        seq = (versions[-1] + 1) if versions else 1
        staging.publish(spark, f"{root.rstrip('/')}/state-{seq:06d}", lambda tmp, df=nxt: df.write.parquet(tmp))
    return read_breaks(spark, root)

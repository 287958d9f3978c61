"""Equi-joins between the source tables, and the null-safe key probes.

Join algorithms are left to adaptive execution: a side that turns out small at
run time is broadcast, a skewed partition (a hot settlement or collection
account) is split by the skew-join rule, and the rest is sort-merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.config import HISTORY_TABLES


def journal_line_join(journal: DataFrame, journalitem: DataFrame) -> DataFrame:
    """Every header-line pair with ``journal_no = fl_journal`` (inner join)."""
    return journal.join(journalitem, journal["journal_no"] == journalitem["fl_journal"], "inner")


def union_event_histories(external: DataFrame, externals: DataFrame) -> DataFrame:
    """Both request histories stacked by column name, duplicates kept, tagged by table."""
    names = list(HISTORY_TABLES)
    return external.withColumn("history", F.lit(names[0])).unionByName(
        externals.withColumn("history", F.lit(names[1]))
    )


def account_posting_join(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each posting with its account's branch_code and product_id (inner join)."""
    acc = accounts.select("account_id", "branch_code", "product_id")
    return postings.join(acc, "account_id", "inner").select(
        "event_id", "account_id", "amount", "jenis_mutasi", "branch_code", "product_id"
    )


def event_id_text(column: str = "event_id"):
    """A numeric event id written as decimal text, the form postings store it in."""
    return F.col(column).cast("string")


def posting_event_join(history: DataFrame, postings: DataFrame, posting_columns=None) -> DataFrame:
    """History rows joined to postings whose event_id text equals the history id in digits.

    Both sides are compared as strings, so ' 12' or '012' never match 12 and a
    non-numeric posting id simply matches nothing.
    """
    posting_columns = posting_columns or [c for c in postings.columns if c != "event_id"]
    p = postings.select(F.col("event_id").alias("_posting_event_id"), *posting_columns)
    h = history.withColumn("_event_id_text", event_id_text())
    return h.join(p, h["_event_id_text"] == p["_posting_event_id"], "inner").drop("_event_id_text")


def key_presence(probe: DataFrame, keys: DataFrame, key: str = "key", flag: str = "present") -> DataFrame:
    """``probe`` with a boolean ``flag``: whether its key occurs in ``keys`` (null equals null).

    ``keys`` is reduced to distinct values first, so probe rows are never
    multiplied; the distinct step aggregates map-side before its shuffle.
    """
    distinct = keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = probe.join(distinct, probe[key].eqNullSafe(distinct["_k"]), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")


def anti_join_null_safe(probe: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """Rows of ``probe`` whose key is not among ``keys``; null equals null (never NOT IN)."""
    distinct = keys.select(F.col(key).alias("_k")).distinct()
    return probe.join(distinct, probe[key].eqNullSafe(distinct["_k"]), "left_anti")

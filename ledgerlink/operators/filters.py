"""Row filters of the two extracts.

Each compares a bare source column with a typed literal, so Spark pushes the
predicate into the parquet scan (row-group skipping) or the JDBC query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.dates import ntz_literal


def _ts(value: dt.datetime):
    return ntz_literal(value)


def period_half_open(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= column < end``; a null time is out."""
    c = F.col(column)
    return df.where((c >= _ts(start)) & (c < _ts(end)))


def period_closed(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= column <= end``; a null time is out."""
    c = F.col(column)
    return df.where((c >= _ts(start)) & (c <= _ts(end)))


def in_period(column: str, start: dt.datetime | None, end: dt.datetime | None, end_inclusive: bool) -> Column:
    """Whether a time lies in a period; a limit that is None holds for every time."""
    c = F.col(column)
    after = c >= _ts(start) if start else F.lit(True)
    before = F.lit(True) if not end else c <= _ts(end) if end_inclusive else c < _ts(end)
    return after & before


def period(df: DataFrame, column: str, start, end, end_inclusive: bool) -> DataFrame:
    """Rows of a period, which may be open on either side."""
    return df.where(in_period(column, start, end, end_inclusive))


def account_filter(df: DataFrame, account: str, column: str = "fl_account") -> DataFrame:
    """Journal lines posted on one ledger account, compared exactly as stored."""
    return df.where(F.col(column) == F.lit(account))


def product_filter(df: DataFrame, products, column: str = "product_id") -> DataFrame:
    """Accounts whose product code equals one of ``products`` exactly; None means any that is not null."""
    if products is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column).isin(*products))

"""Run reference SQL in DuckDB over the parquet tables and compare with a Spark result."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "journal", "journalitem", "account_created", "gl_posting",
    "event_history_external", "event_history_externals",
)


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """(missing_in_spark, extra_in_spark) samples; both empty when equal as multisets."""
    cols, expected = run_sql(folder, sql)
    got = [tuple(r) for r in spark_df.select(*spark_df.columns).collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    e, g = as_bag(expected), as_bag(got)
    missing = list((e - g).items())[:limit]
    extra = list((g - e).items())[:limit]
    return missing, extra, sum(e.values()), sum(g.values())

"""Approximate statistics and sampling over whole tables.

All are single-pass aggregates with bounded per-group state: HyperLogLog++
sketches for distinct counts, Greenwald-Khanna summaries for quantiles, and a
Bernoulli sample whose draws are seeded per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (relative standard deviation ``rsd``)."""
    return F.approx_count_distinct(column, rsd)


def approx_quantiles(column: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> Column:
    """Array of approximate quantiles; rank error is at most about 1/accuracy of the group size."""
    return F.percentile_approx(column, list(quantiles), accuracy)


def top_counts(df: DataFrame, key: str, n: int, name: str = "count") -> DataFrame:
    """The ``n`` keys with the most rows.

    Counts are aggregated map-side before the shuffle, and the top-n selection
    keeps only n rows per partition before merging, so neither step holds a
    whole group or the whole key set in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(n)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``; same seed and input, same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)

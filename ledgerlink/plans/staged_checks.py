"""Header checks of staged extracts, done before any data row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.plans.reports import DOWNSTREAM_KEY, GL_KEY, MissingKeyColumn
from ledgerlink.sources import staging


def header_table(spark: SparkSession, path: str) -> DataFrame:
    """``(position, name)`` of a staged extract's cleaned header (fails on a collision)."""
    names = staging.clean_headers(staging.read_header(spark, path))
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position long, name string")


def key_column_check(spark: SparkSession, gl_path: str, downstream_path: str) -> DataFrame:
    """One row per side with its key column and whether the cleaned header holds it.

    Raises MissingKeyColumn naming the column when either is absent.
    """
    rows = []
    for side, path, key in (("gl", gl_path, GL_KEY), ("downstream", downstream_path, DOWNSTREAM_KEY)):
        rows.append((side, key, key in staging.clean_headers(staging.read_header(spark, path))))
    missing = [key for _, key, present in rows if not present]
    if missing:
        raise MissingKeyColumn(f"key column(s) missing from the staged extract: {', '.join(missing)}")
    return spark.createDataFrame(rows, "side string, key_column string, present boolean")

"""The six source tables of a reconciliation, read from files.

Each table is one parquet dataset named after the table under a common folder.
Reads are lazy: filters and projections applied later reach the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

GL_TABLES = ("journal", "journalitem")
DOWNSTREAM_TABLES = ("account_created", "gl_posting", "event_history_external", "event_history_externals")


@dataclass(frozen=True)
class Sources:
    """DataFrames of the ledger and downstream tables."""

    journal: DataFrame
    journalitem: DataFrame
    account_created: DataFrame
    gl_posting: DataFrame
    event_history_external: DataFrame
    event_history_externals: DataFrame


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table: ``<folder>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def load_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sources:
    """All six tables from one folder."""
    return Sources(**{name: read_table(spark, folder, name, fmt) for name in GL_TABLES + DOWNSTREAM_TABLES})

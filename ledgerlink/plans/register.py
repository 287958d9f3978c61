"""A lasting register of all references, kept current one day at a time.

The register stores keys with the survivor of each side, as a comparison has them, in buckets by key.
Survivors are minima, so those of a new day are merged with the stored ones without going back to
earlier rows, and merging a day again changes nothing.  Only the new day's keys are shuffled: they are
dealt to the buckets, and each bucket is merged and written by one task.

The rows lie in a few parts, each the result of one or more merges.  A merge takes in the latest parts
as long as they hold no more merges than the new one, and leaves the larger ones as they are.  So n
merges write a row about log2(n) times at most, not n times, and readers combine log2(n) parts.

Every merge makes the next version of the register, a list of its parts, visible when its rows are
complete.  Versions and parts that the same run made and replaced are removed again; any that it found
stay.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams
from ledgerlink.operators.compare import with_status
from ledgerlink.plans import extract
from ledgerlink.plans.reports import Comparison, compare
from ledgerlink.sources import staging
from ledgerlink.sources.tables import Sources


VERSIONS_KEPT = 2  # of those that a run made: the current one and the one that readers may still have open


class Register:
    """The register under the folder ``root``; ``buckets`` is fixed when its first version is written."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root, self.made, self.written = spark, root.rstrip("/"), [], []
        self.buckets = (staging.read_json(spark, f"{self.root}/_register.json") or {"buckets": buckets})["buckets"]
        self.known: dict[int, list] = {0: []}

    def _latest(self) -> int:
        return max(staging.versions(self.spark, self.root), default=0)

    def _path(self, version: int) -> str:
        return f"{self.root}/state-{version:06d}"

    def parts(self, version: int) -> list[tuple[str, int]]:
        """The folders with the rows of a version, each with its number of merges."""
        if version not in self.known:
            listed = staging.read_json(self.spark, f"{self._path(version)}/_parts.json")
            # A version without a list has all of its rows itself.
            self.known[version] = [tuple(part) for part in listed["parts"]] if listed else [(f"state-{version:06d}", version)]
        return self.known[version]

    def _due(self, version: int) -> int:
        """How many of the version's parts the next merge leaves as they are."""
        parts, merges = self.parts(version), 1
        left = len(parts)
        while left and parts[left - 1][1] <= merges:
            left -= 1
            merges += parts[left][1]
        return left

    def _stored(self, folder: str) -> DataFrame:
        """A part as a bucketed table, so that Spark knows how its rows are dealt."""
        name, path = f"register_{uuid.uuid4().hex}", f"{self.root}/{folder}"
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        self.spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY (id) SORTED BY (id) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        stored = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # an entry of the catalog only; the files stay
        return stored

    def _combined(self, folders: list[str], *new: DataFrame) -> DataFrame:
        """One row per key of some parts, the largest first, and of new rows; the largest is not shuffled."""
        rows = [*(self.spark.read.parquet(f"{self.root}/{folder}") for folder in folders[1:]), *new]
        if not rows:
            return self._stored(folders[0])
        others = reduce(DataFrame.unionByName, rows).repartition(self.buckets, "id")
        if len(rows) > 1:
            others = others.groupBy("id", "key").agg(F.min("g").alias("g"), F.min("d").alias("d"))
        if not folders:
            return others
        return self._stored(folders[0]).alias("old").join(others.alias("new"), "id", "full").select(
            "id", F.coalesce("old.key", "new.key").alias("key"), *[F.least(f"old.{side}", f"new.{side}").alias(side) for side in ("g", "d")])

    def merged(self, keys: DataFrame) -> DataFrame:
        """The next part: the keys of the parts that are due with ``key, g, d`` rows, at most one for each key."""
        id_ = F.coalesce(F.concat(F.lit("="), "key"), F.lit(""))  # never null, so that it can be joined and dealt by value
        latest = self._latest()
        return self._combined([folder for folder, _ in self.parts(latest)[self._due(latest):]], keys.select(id_.alias("id"), "key", "g", "d"))

    def merge(self, keys: DataFrame) -> None:
        """Merge keys into the register, as its next version."""
        merged, latest = self.merged(keys), self._latest()
        if not latest:
            staging.write_json(self.spark, f"{self.root}/_register.json", {"buckets": self.buckets})
        parts, left = self.parts(latest), self._due(latest)
        name = f"register_{uuid.uuid4().hex}"
        folder = f"rows-{latest + 1:06d}-{uuid.uuid4().hex}"
        merged.write.bucketBy(self.buckets, "id").sortBy("id").option("path", f"{self.root}/{folder}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        self.written.append(folder)
        listed = {"parts": [*parts[:left], (folder, 1 + sum(merges for _, merges in parts[left:]))]}
        if staging.publish(self.spark, self._path(latest + 1), lambda path: staging.write_json(self.spark, f"{path}/_parts.json", listed)):
            self.made.append(latest + 1)
        while len(self.made) > VERSIONS_KEPT:
            staging.remove_own(self.spark, self._path(self.made.pop(0)))
        used = {part for version in staging.versions(self.spark, self.root) for part, _ in self.parts(version)}
        for part in [part for part in self.written if part not in used]:
            staging.remove_own(self.spark, f"{self.root}/{part}")
            self.written.remove(part)

    def comparison(self) -> Comparison | None:
        """All keys so far, for any report on them; None before the first merge."""
        latest = self._latest()
        return Comparison(self._combined([folder for folder, _ in self.parts(latest)]).drop("id")) if latest else None


def merge_day(register: Register, src: Sources, params: ReconParams, day: dt.date) -> None:
    """Merge the ledger and downstream rows of one day, reading no others."""
    scope = replace(params.with_period(day, day + dt.timedelta(days=1)), gl_end_inclusive=False, downstream_end_inclusive=False)
    register.merge(compare(extract.gl_extract(src, scope), extract.downstream_extract(src, scope)).keys)


def merge_history(register: Register, src: Sources, params: ReconParams, table: str) -> None:
    """Merge every day of the sources in order.

    The sources are read once: the keys of each day are written to the new folder ``table``, where each
    merge finds those of its day.
    """
    every = params.at_any_time()
    gl = extract.gl_extract(src, every).withColumn("day", F.to_date("JOURNALDATE"))
    ds = extract.downstream_extract(src, every).withColumn("day", F.to_date("request_datetime"))
    keys = compare(gl, ds, by=("day",)).keys
    keys.repartition("day", F.pmod(F.xxhash64("key"), F.lit(register.buckets))).write.partitionBy("day").parquet(table)
    days = register.spark.read.schema(keys.schema).parquet(table)
    for (day,) in days.select("day").distinct().orderBy("day").collect():  # one row for each day of the calendar
        register.merge(days.where(F.col("day") == F.lit(day)))


def register_rows(cmp: Comparison) -> DataFrame:
    """Every reference with its status and the current row of each side."""
    return with_status(cmp.keys).select(
        "key", "Status_Compare", F.col("d.at").alias("request_datetime"), F.col("d.fwd").alias("nomor_referensi_fwd"), F.col("d.branch").alias("branch_code"),
        F.col("d.desc").alias("keterangan"), F.col("g.at").alias("journal_date"), F.col("g.number").alias("journal_no"))

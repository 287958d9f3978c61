"""Structured Streaming jobs over the two request histories.

Both history tables arrive as file streams (parquet files landing in a folder
or matching a glob); postings and accounts are static.  No job uses a
watermark: nothing may be dropped for arriving late, so state is kept per day
(a small table) or per distinct reference (in the state store; use the RocksDB
provider for large key counts).

Restarts resume from the checkpoint folder.  Outputs are exactly once:

* appends go to Spark's file sink, whose metadata log records committed files;
* per-batch outputs written from ``foreachBatch`` are published atomically
  under ``batch=<id>`` and skipped when a replayed batch finds them complete,
  so a batch that is re-run after a failure is never counted twice.

* the two-sided status merges each batch into a register of all keys, where merging rows again
  changes nothing.

Each ``run_*`` function processes everything available (``availableNow``),
then returns the output as a batch DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import DOWNSTREAM_COLUMNS, HISTORY_TABLES, ReconParams, Status
from ledgerlink.functions.json import REFERENCE_FIELDS, parse_fields
from ledgerlink.functions.text import comparison_key
from ledgerlink.operators.filters import account_filter, period, product_filter
from ledgerlink.operators.compare import with_status
from ledgerlink.operators.joins import account_posting_join
from ledgerlink.plans import extract
from ledgerlink.plans.register import Register
from ledgerlink.sources import staging

HISTORY_SCHEMA = "event_id bigint, request_datetime timestamp_ntz, response_datetime timestamp_ntz, request_data string"


@dataclass(frozen=True)
class HistoryStreams:
    """Where the two history streams land: a folder or a glob of parquet files each."""

    external: str
    externals: str
    max_files_per_trigger: int | None = None


def history_stream(spark: SparkSession, streams: HistoryStreams) -> DataFrame:
    """Both history streams unioned and tagged with ``history``."""
    parts = []
    for tag, path in zip(HISTORY_TABLES, (streams.external, streams.externals)):
        reader = spark.readStream.schema(HISTORY_SCHEMA)
        if streams.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", streams.max_files_per_trigger)
        parts.append(reader.parquet(path).withColumn("history", F.lit(tag)))
    return parts[0].unionByName(parts[1])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _publish_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> None:
    staging.publish(spark, f"{root.rstrip('/')}/batch={batch_id}", lambda tmp: df.write.parquet(tmp))


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not staging.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch long").parquet(root)


def _scoped(history: DataFrame, postings: DataFrame, accounts: DataFrame, params: ReconParams) -> DataFrame:
    """Stream rows in the period joined to static postings of the products, with parsed JSON."""
    h = period(history, "request_datetime", params.start, params.end, params.downstream_end_inclusive)
    acc = product_filter(accounts, params.products)
    p = account_posting_join(postings, acc).select(
        F.col("event_id").alias("_posting_event_id"), "account_id", "amount", "jenis_mutasi", "branch_code")
    joined = h.join(p, h["event_id"].cast("string") == p["_posting_event_id"], "inner")
    return joined.withColumn("_req", parse_fields("request_data", REFERENCE_FIELDS))


# ---- the downstream extract, continuously ---------------------------------------------

EXTRACT_SCHEMA = (
    "request_datetime timestamp_ntz, response_datetime timestamp_ntz, event_id string, account_id bigint, "
    "branch_code string, amount decimal(18,2), jenis_mutasi string, nomor_referensi string, "
    "nomor_referensi_fwd string, keterangan string, amount_debit decimal(18,2), amount_credit decimal(18,2), "
    "REFERENCE_NO string, REFERENCE_NO_FWD string"
)
QUARANTINE_SCHEMA = "history string, event_id bigint, request_datetime timestamp_ntz, request_data string"


def run_downstream_extract(spark: SparkSession, streams: HistoryStreams, postings: DataFrame, accounts: DataFrame,
                           params: ReconParams, out: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Build the downstream extract as history rows arrive; unreadable payloads go to ``quarantine``."""
    scoped = _scoped(history_stream(spark, streams), postings, accounts, params)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _publish_batch(spark, out, batch_id, extract.shape_downstream(batch))
        bad = batch.where(~F.col("_req.valid")).select("history", "event_id", "request_datetime", "request_data")
        _publish_batch(spark, quarantine, batch_id, bad)
        batch.unpersist()

    _run(scoped.writeStream.foreachBatch(write), checkpoint)
    return _read_batches(spark, out, EXTRACT_SCHEMA).select(*DOWNSTREAM_COLUMNS)


# ---- quarantine of unreadable payloads -----------------------------------------------------

def run_json_quarantine(spark: SparkSession, streams: HistoryStreams, out: str, checkpoint: str) -> DataFrame:
    """Append every history row whose payload is not one JSON object to a parquet table."""
    h = history_stream(spark, streams).withColumn("_valid", parse_fields("request_data", ())["valid"])
    bad = h.where(~F.col("_valid")).select("history", "event_id", "request_datetime", "request_data")
    _run(bad.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


# ---- requests per day, late rows included ------------------------------------------------------

def run_daily_request_counts(spark: SparkSession, streams: HistoryStreams, out: str, checkpoint: str) -> DataFrame:
    """Requests per calendar day; each batch publishes the days it changed, the newest count wins."""
    counts = history_stream(spark, streams).groupBy(F.to_date("request_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _publish_batch(spark, out, batch_id, batch)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    changes = _read_batches(spark, out, "day date, requests long")
    latest = changes.groupBy("day").agg(F.max_by("requests", "batch").alias("requests"))
    return latest.select("day", F.col("requests").cast("long").alias("requests"))


# ---- match status per reference against a fixed GL extract ---------------------------------------

def run_reconciliation_status(spark: SparkSession, streams: HistoryStreams, postings: DataFrame, accounts: DataFrame,
                              gl_extract: DataFrame, params: ReconParams, out: str, checkpoint: str) -> DataFrame:
    """One row per downstream reference with its status, kept current as requests arrive.

    The GL side is fixed for the run, so a reference's status is settled the
    first time it is seen: the stream is de-duplicated on the key (state holds
    each key once, null included) and only first sightings are appended.
    """
    scoped = _scoped(history_stream(spark, streams), postings, accounts, params).where(F.col("_req.valid"))
    keys = scoped.select(comparison_key(F.col("_req.nomor_referensi")).alias("key")).dropDuplicates(["key"])
    gl_keys = gl_extract.select(comparison_key("REFERENCE_NO").alias("_gk")).distinct().withColumn("_hit", F.lit(True))
    flagged = keys.join(gl_keys, keys["key"].eqNullSafe(gl_keys["_gk"]), "left")
    rows = flagged.select(
        F.col("key").alias("Nomor_Referensi"),
        F.when(F.col("_hit"), F.lit(Status.MATCHED)).otherwise(F.lit(Status.DOWNSTREAM_ONLY)).alias("Status_Compare"),
    )
    _run(rows.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.schema("Nomor_Referensi string, Status_Compare string").parquet(out)


# ---- match status per reference while both sides stream in -----------------------------------------

JOURNAL_SCHEMA = "journal_no bigint, journal_date timestamp_ntz, reference_no string"
JOURNALITEM_SCHEMA = "fl_journal bigint, fl_account string"


@dataclass(frozen=True)
class LedgerStreams:
    """Where journal headers and lines land: a folder or a glob of parquet files each."""

    journal: str
    journalitem: str
    max_files_per_trigger: int | None = None


def ledger_stream(spark: SparkSession, streams: LedgerStreams, params: ReconParams) -> DataFrame:
    """``journal_date, reference_no`` of the account's lines in the period, as soon as both header and line are there.

    Either may come first, however much earlier, so the join's state keeps the rows of the scope.
    """
    def read(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if streams.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", streams.max_files_per_trigger)
        return reader.parquet(path)

    headers = period(read(JOURNAL_SCHEMA, streams.journal), "journal_date", params.start, params.end, params.gl_end_inclusive)
    lines = account_filter(read(JOURNALITEM_SCHEMA, streams.journalitem), params.account)
    return headers.join(lines, F.col("journal_no") == F.col("fl_journal")).select("journal_date", "reference_no")


def run_two_sided_status(spark: SparkSession, ledger: LedgerStreams, requests: HistoryStreams, postings: DataFrame, accounts: DataFrame,
                         params: ReconParams, register: Register, checkpoint: str) -> DataFrame:
    """Every reference's status with its first request and posting, whatever order the rows arrive in.

    Each batch is reduced to one row per key and merged into ``register``, which always has one current
    row per key.
    """
    at = lambda column: F.struct(F.col(column).alias("at"))
    posted = ledger_stream(spark, ledger, params).select(comparison_key("reference_no").alias("key"), at("journal_date").alias("g"))
    requested = _scoped(history_stream(spark, requests), postings, accounts, params).where(F.col("_req.valid")).select(
        comparison_key(F.col("_req.nomor_referensi")).alias("key"), at("request_datetime").alias("d"))
    rows = posted.unionByName(requested, allowMissingColumns=True)

    def merge(batch: DataFrame, _: int) -> None:
        register.merge(batch.groupBy("key").agg(F.min("g").alias("g"), F.min("d").alias("d")))

    _run(rows.writeStream.foreachBatch(merge), checkpoint)
    cmp = register.comparison()
    if cmp is None:
        return spark.createDataFrame([], "key string, Status_Compare string, first_request timestamp_ntz, first_posted timestamp_ntz")
    return with_status(cmp.keys).select("key", "Status_Compare", F.col("d.at").alias("first_request"), F.col("g.at").alias("first_posted"))

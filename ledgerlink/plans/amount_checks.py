"""Do the amounts agree: postings with their requests, and the two sides of a reversed reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams
from ledgerlink.functions.dates import epoch_micros
from ledgerlink.functions.json import parse_amount
from ledgerlink.functions.text import comparison_key
from ledgerlink.operators.joins import event_id_text, posting_event_join, union_event_histories
from ledgerlink.plans import extract
from ledgerlink.sources.tables import Sources


def _or_zero(amount: str) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(18,2)"))


def _requested(src: Sources) -> DataFrame:
    """Readable requests of both histories with the amount that each names."""
    history = union_event_histories(src.event_history_external, src.event_history_externals)
    # A filter on the amount cannot move below the generator, where it would parse again.
    parsed = history.select("event_id", "request_datetime", F.inline(F.array(parse_amount("request_data", "nominal"))))
    return parsed.where("valid").withColumnRenamed("amount", "nominal")


def fee_leg_postings(src: Sources) -> DataFrame:
    """Events posted in several legs, and whether those add up to the amount of their latest request.

    Postings that are equal in every column count once, their direction does not matter, and a
    missing amount is 0.  ``principal_found`` says that one leg alone has the requested amount, so
    that the difference is a fee.
    """
    latest = F.min(F.struct((-epoch_micros("request_datetime")).alias("newest"), "nominal"))["nominal"]
    requests = _requested(src).withColumn("_id", event_id_text()).groupBy("_id").agg(F.first("event_id").alias("event_id"), latest.alias("nominal"))
    # Dealt by event once, for the distinct postings, the join and the sums.
    postings = src.gl_posting.select(F.col("event_id").alias("_id"), "account_id", "amount", "jenis_mutasi").repartition("_id").distinct()
    legs = postings.join(requests, "_id").groupBy("_id").agg(
        F.first("event_id").alias("event_id"), F.count(F.lit(1)).alias("postings"), F.sum(_or_zero("amount")).cast("decimal(28,2)").alias("total_amount"),
        F.first("nominal").alias("nominal"), F.coalesce(F.bool_or(F.col("amount") == F.col("nominal")), F.lit(False)).alias("principal_found"))
    difference = (F.col("total_amount") - F.col("nominal")).cast("decimal(38,2)")
    return legs.where(F.col("postings") >= 2).select(
        "event_id", "postings", "total_amount", "nominal", difference.alias("difference"), (difference == 0).alias("adds_up"), "principal_found")


def nominal_amount_check(spark: SparkSession, src: Sources, table: str) -> DataFrame:
    """Per product and day, postings whose amount differs from the one that their request names.

    Every posting is written once to the new folder ``table`` with both amounts; those that differ are
    the partition ``differs=true``, a table of their own.
    """
    joined = posting_event_join(_requested(src), src.gl_posting, ["account_id", "amount"])
    accounts = src.account_created.select("account_id", "product_id")
    (joined.join(accounts, "account_id").select(
        "event_id", "account_id", "product_id", F.to_date("request_datetime").alias("day"), "amount", "nominal", "present",
        (~F.coalesce(F.col("amount") == F.col("nominal"), F.lit(False))).alias("differs")).write.partitionBy("differs").parquet(table))
    written = spark.read.schema(
        "event_id long, account_id long, product_id string, day date, amount decimal(18,2), nominal decimal(38,2), present boolean, differs boolean").parquet(table)
    off = (_or_zero("amount") - F.col("nominal")).cast("decimal(38,2)")
    return written.groupBy("product_id", "day").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("differs").alias("differing"), F.count_if(F.col("differs") & ~F.col("present")).alias("without_nominal"),
        F.coalesce(F.sum(F.when(F.col("differs"), off)), F.lit(0)).cast("decimal(38,2)").alias("difference"))


def reversed_references(src: Sources, params: ReconParams) -> DataFrame:
    """References with both debits and credits on the settlement account, netted over all dates.

    A reference that is ``cancelled`` and yet ``in_downstream`` matches by presence although no money is
    left on the account.  Both sides meet in one grouping by key.
    """
    every = params.at_any_time()
    sums = ("AMOUNT_DEBIT", "AMOUNT_CREDIT")
    lines = extract.gl_extract(src, every).select(comparison_key("REFERENCE_NO").alias("key"), "JOURNAL_NO", *sums, F.lit(False).alias("_there"))
    requests = extract.downstream_extract(src, every).select(comparison_key("nomor_referensi").alias("key"), F.lit(True).alias("_there"))
    journals = lines.unionByName(requests, allowMissingColumns=True).where(F.col("key").isNotNull()).groupBy("key", "JOURNAL_NO").agg(
        *[F.sum(_or_zero(c)).alias(c) for c in sums], *[F.coalesce(F.bool_or(F.col(c) != 0), F.lit(False)).alias(f"_{c}") for c in sums], F.bool_or("_there").alias("_there"))
    keys = journals.groupBy("key").agg(
        F.count("JOURNAL_NO").alias("journals"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in sums], *[F.bool_or(f"_{c}").alias(f"_{c}") for c in sums], F.bool_or("_there").alias("in_downstream"))
    net = (F.col("AMOUNT_DEBIT") - F.col("AMOUNT_CREDIT")).cast("decimal(29,2)")
    return keys.where("_AMOUNT_DEBIT AND _AMOUNT_CREDIT").select(
        "key", "journals", F.col("AMOUNT_DEBIT").alias("debit"), F.col("AMOUNT_CREDIT").alias("credit"), net.alias("net"), (net == 0).alias("cancelled"), "in_downstream")

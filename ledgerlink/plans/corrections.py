"""Evidence on how unreconciled references belong together.

Each function proposes, for ledger journals whose reference is missing or unknown downstream, the
downstream reference that they probably mean.  All of them are equi-joins on something that both
sides must share, with an exact check behind; no reference is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.text import WHITESPACE, comparison_key
from ledgerlink.operators.pairing import pair_nearest
from ledgerlink.plans.analysis import near_miss_references
from ledgerlink.plans.reports import Comparison
from ledgerlink.session import shared_dir


def ledger_amount() -> Column:
    """What a GL extract line moves: debit plus credit, nulls as 0."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (F.coalesce("AMOUNT_DEBIT", zero) + F.coalesce("AMOUNT_CREDIT", zero)).cast("decimal(19,2)")


def missing_from_ledger(cmp: Comparison) -> DataFrame:
    """Non-null keys that only the downstream side has, as ``downstream_key``."""
    return cmp.keys.where(F.col("d").isNotNull() & F.col("g").isNull() & F.col("key").isNotNull()).select(F.col("key").alias("downstream_key"))


def words(text: Column | str) -> Column:
    """The distinct words of a text, cut at the white space that keys are stripped of."""
    return F.array_distinct(F.split(F.translate(text, WHITESPACE, " " * len(WHITESPACE)), " "))


def described_references(gl: DataFrame, cmp: Comparison) -> DataFrame:
    """References that are missing from the ledger but named in the line text of a journal without a known one.

    The words of such lines form an inverted index that is joined with the missing keys, so a key is
    found by whole words only, case as is.  One row per journal and proposed key.
    """
    unknown = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNull()).select(F.col("key").alias("unknown_key"))
    lines = gl.where(F.col("DESCRIPTION").isNotNull()).select("JOURNAL_NO", comparison_key("REFERENCE_NO").alias("gl_key"), "DESCRIPTION")
    lines = lines.join(unknown, F.col("gl_key") == F.col("unknown_key"), "left").where(F.col("gl_key").isNull() | F.col("unknown_key").isNotNull())
    index = lines.select("JOURNAL_NO", "gl_key", F.explode(words("DESCRIPTION")).alias("word")).where(F.col("word") != "")
    found = index.join(missing_from_ledger(cmp), F.col("word") == F.col("downstream_key"))
    return found.select(F.col("JOURNAL_NO").alias("journal_no"), "gl_key", "downstream_key").distinct()


def _differing_places(a: str, b: str) -> Column:
    return F.size(F.filter(F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda c: c["a"] != c["b"]))


def swapped_digit_references(gl: DataFrame, ds: DataFrame, cmp: Comparison) -> DataFrame:
    """Ledger references that become a missing downstream one by exchanging two digits, on the same day and amount.

    Two such keys have the same digits in another order and the same other characters in the same
    places.  Both, the day and the amount make up the join key; what is left must differ in exactly
    two places.
    """
    def signed(rows: DataFrame, key: str, amount: Column, at: str) -> DataFrame:
        digits = F.array_join(F.array_sort(F.regexp_extract_all(key, F.lit("[0-9]"), 0)), "")
        return rows.select(key, F.to_date(at).alias("day"), amount.cast("decimal(19,2)").alias("amount")).distinct().select(
            "*", F.regexp_replace(key, "[0-9]", "0").alias("_rest"), digits.alias("_digits"))

    missing = missing_from_ledger(cmp)
    requests = ds.withColumn("_key", comparison_key("nomor_referensi")).join(missing, F.col("_key") == F.col("downstream_key"))
    lines = gl.withColumn("gl_key", comparison_key("REFERENCE_NO"))
    pairs = signed(requests, "downstream_key", F.col("amount"), "request_datetime").join(
        signed(lines, "gl_key", ledger_amount(), "TRANSACTION_DATE"), ["_rest", "_digits", "day", "amount"])
    pairs = pairs.where(_differing_places("gl_key", "downstream_key") == 2)
    matched = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNotNull()).select(F.col("key").alias("_matched"))
    return pairs.join(matched, F.col("gl_key") == F.col("_matched"), "left").select(
        "gl_key", "downstream_key", "day", "amount", F.col("_matched").isNotNull().alias("gl_matched"))


def open_side(rows: DataFrame, key: str, cmp: Comparison) -> DataFrame:
    """Extract rows with their key as ``key`` where that is missing, empty or a break."""
    broken = cmp.keys.where((F.col("g").isNull() | F.col("d").isNull()) & F.col("key").isNotNull()).select(F.col("key").alias("_broken"))
    keyed = rows.withColumn("key", comparison_key(key))
    return keyed.join(broken, F.col("key") == F.col("_broken"), "left").where(
        F.col("_broken").isNotNull() | F.col("key").isNull() | (F.col("key") == "")).drop("_broken")


def forward_reference_matches(gl: DataFrame, ds: DataFrame, cmp: Comparison) -> DataFrame:
    """Open references of both sides that carry the same forward reference, with the events and journals behind.

    A missing or mistyped reference is found by the second one.  Rows are counted per reference and
    forward reference before the sides meet.
    """
    def counted(rows: DataFrame, key: str, forward: str, name: str, number: str, ids: str) -> DataFrame:
        forwards = open_side(rows, key, cmp).select(comparison_key(forward).alias("forward_reference"), F.col("key").alias(name), number).where("forward_reference != ''")
        return forwards.groupBy("forward_reference", name).agg(F.count_distinct(number).alias(ids))

    requests = counted(ds, "nomor_referensi", "nomor_referensi_fwd", "downstream_key", "event_id", "events")
    lines = counted(gl, "REFERENCE_NO", "REFERENCE_NO_FWD", "gl_key", "JOURNAL_NO", "journals")
    return requests.join(lines, "forward_reference").select("forward_reference", "downstream_key", "gl_key", "events", "journals")


def open_row_pairs(gl: DataFrame, ds: DataFrame, cmp: Comparison) -> DataFrame:
    """Open rows of both sides paired one to one by equal amount and nearest time.

    Rows without a reference, or with one that fails to reconcile, find the counterpart that they
    probably belong to.  Repeated rows count once; an amount of 0 or null pairs with nothing.
    """
    requests = open_side(ds, "nomor_referensi", cmp).select(
        F.col("amount").cast("decimal(19,2)").alias("amount"), "event_id", F.col("request_datetime").alias("requested")).where("amount != 0").distinct()
    postings = open_side(gl, "REFERENCE_NO", cmp).select(
        ledger_amount().alias("amount"), F.col("JOURNAL_NO").alias("journal_no"), F.col("JOURNALDATE").alias("posted")).where("amount != 0").distinct()
    return pair_nearest(requests, postings).select(
        "event_id", F.col("requested").alias("request_datetime"), "journal_no", F.col("posted").alias("journal_date"), "amount")


EVIDENCE = ("forward", "near_miss", "swapped_digits", "described", "amount_time")


def proposed_corrections(gl: DataFrame, ds: DataFrame, cmp: Comparison) -> DataFrame:
    """Downstream references proposed for each open ledger journal, by how much evidence speaks for them.

    The open rows and keys are kept first, since all kinds of evidence read them.  Each kind is reduced to
    pairs of journal and proposed key; stacked and grouped once, they give one row per pair with what
    speaks for it.
    """
    shared_dir(gl.sparkSession)
    cmp = Comparison(cmp.keys.where(F.col("g").isNull() | F.col("d").isNull()).checkpoint())
    gl, ds = open_side(gl, "REFERENCE_NO", cmp).checkpoint(), open_side(ds, "nomor_referensi", cmp).checkpoint()
    lines = open_side(gl, "REFERENCE_NO", cmp).select(
        F.col("JOURNAL_NO").alias("journal_no"), F.col("key").alias("gl_key"), comparison_key("REFERENCE_NO_FWD").alias("forward_reference")).distinct()
    journals = lines.select("journal_no", "gl_key").distinct()

    def by_key(pairs: DataFrame) -> DataFrame:
        return journals.join(pairs.select("gl_key", "downstream_key").distinct(), "gl_key")

    forward = forward_reference_matches(gl, ds, cmp).select("forward_reference", F.col("gl_key").alias("_key"), "downstream_key")
    requests = open_side(ds, "nomor_referensi", cmp).select(
        F.col("key").alias("downstream_key"), "event_id", "request_datetime", F.col("amount").cast("decimal(19,2)").alias("amount")).distinct()
    found = (
        lines.join(forward, "forward_reference").where(F.col("gl_key").eqNullSafe(F.col("_key"))),
        by_key(near_miss_references(cmp)),
        by_key(swapped_digit_references(gl, ds, cmp)),
        described_references(gl, cmp),
        open_row_pairs(gl, ds, cmp).join(requests, ["event_id", "request_datetime", "amount"]).join(journals, "journal_no"),
    )
    stacked = None
    for kind, pairs in zip(EVIDENCE, found):
        part = pairs.select("journal_no", "gl_key", "downstream_key", *[F.lit(kind == name).alias(name) for name in EVIDENCE])
        stacked = part if stacked is None else stacked.unionByName(part)
    proposals = stacked.where("downstream_key != ''").groupBy("journal_no", "gl_key", "downstream_key").agg(*[F.bool_or(name).alias(name) for name in EVIDENCE])
    votes = sum((F.col(name).cast("int") for name in EVIDENCE), F.lit(0))
    best_first = Window.partitionBy("journal_no").orderBy(F.desc("votes"), "downstream_key")
    return proposals.withColumn("votes", votes).withColumn("rank", F.row_number().over(best_first))

"""The two extracts of a reconciliation: GL lines and downstream postings.

Both are lazy DataFrames.  Filters sit directly on the scanned columns so they
reach the parquet reader.  The JSON of a request is parsed once, when its time is
in the period, and a payload that cannot be read is set aside.  Staging and
writing are the work of ``plans.batch``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.config import DOWNSTREAM_COLUMNS, GL_COLUMNS, ReconParams
from ledgerlink.functions.amounts import credit_amount, debit_amount
from ledgerlink.functions.json import REFERENCE_FIELDS, parse_fields
from ledgerlink.operators.filters import account_filter, period, product_filter
from ledgerlink.operators.joins import account_posting_join, posting_event_join, union_event_histories
from ledgerlink.sources.tables import Sources


def journal_projection(joined: DataFrame) -> DataFrame:
    """Header-line pairs shaped into the twelve GL extract columns.

    The header's description becomes JURNALDESCRIPTION and the line's
    DESCRIPTION; values are copied unchanged.
    """
    return joined.select(
        F.col("journal_date").alias("JOURNALDATE"),
        F.col("transaction_date").alias("TRANSACTION_DATE"),
        F.col("userid_create").alias("USERID_CREATE"),
        F.col("journal_no").alias("JOURNAL_NO"),
        F.col("branch_code").alias("BRANCH_CODE"),
        F.col("reference_no").alias("REFERENCE_NO"),
        F.col("reference_no_fwd").alias("REFERENCE_NO_FWD"),
        F.col("serial_no").alias("NOMORSERI"),
        F.col("header_description").alias("JURNALDESCRIPTION"),
        F.col("amount_debit").alias("AMOUNT_DEBIT"),
        F.col("amount_credit").alias("AMOUNT_CREDIT"),
        F.col("line_description").alias("DESCRIPTION"),
    )


def journal_lines(journal: DataFrame, journalitem: DataFrame) -> DataFrame:
    """Header-line pairs with both descriptions kept apart (header_/line_description)."""
    header = journal.withColumnRenamed("description", "header_description")
    lines = journalitem.withColumnRenamed("description", "line_description")
    return header.join(lines, header["journal_no"] == lines["fl_journal"], "inner")


def gl_extract(src: Sources, params: ReconParams = ReconParams()) -> DataFrame:
    """Journal lines on ``params.account`` whose header falls in the GL period."""
    headers = period(src.journal, "journal_date", params.start, params.end, params.gl_end_inclusive)
    lines = account_filter(src.journalitem, params.account)
    out = journal_projection(journal_lines(headers, lines))
    assert tuple(out.columns) == GL_COLUMNS
    return out


@dataclass(frozen=True)
class DownstreamExtract:
    """Rows of the downstream extract and the in-scope rows set aside for bad JSON."""

    rows: DataFrame
    quarantine: DataFrame


def downstream_scope(src: Sources, params: ReconParams = ReconParams(), accounts: DataFrame | None = None) -> DataFrame:
    """In-scope history x posting x account rows with the parsed request fields.

    Columns: history, the raw history columns, the posting and account columns
    (with product_id), and ``_req`` (struct of the three reference fields plus
    ``valid``).  Each payload is parsed once, before the join, and its text
    only travels on where it cannot be read.  ``params.products`` None means
    every non-null product; ``accounts`` replaces the accounts of the products.
    """
    history = union_event_histories(src.event_history_external, src.event_history_externals)
    history = period(history, "request_datetime", params.start, params.end, params.downstream_end_inclusive)
    # A filter on the fields cannot move below the generator, where it would parse again.
    history = history.select("*", F.explode(F.array(parse_fields("request_data", REFERENCE_FIELDS))).alias("_req"))
    history = history.withColumn("request_data", F.when(~F.col("_req.valid"), F.col("request_data")))
    accounts = product_filter(src.account_created, params.products) if accounts is None else accounts
    postings = account_posting_join(src.gl_posting, accounts)
    return posting_event_join(history, postings, ["account_id", "amount", "jenis_mutasi", "branch_code", "product_id"])


def shape_downstream(scoped: DataFrame, keep=()) -> DataFrame:
    """Valid in-scope rows as the fourteen downstream extract columns (then ``keep``)."""
    out = scoped.where(F.col("_req.valid")).select(
        "request_datetime",
        "response_datetime",
        F.col("_posting_event_id").alias("event_id"),
        "account_id",
        "branch_code",
        "amount",
        "jenis_mutasi",
        F.col("_req.nomor_referensi").alias("nomor_referensi"),
        F.col("_req.nomor_referensi_fwd").alias("nomor_referensi_fwd"),
        F.col("_req.keterangan").alias("keterangan"),
        debit_amount("amount", "jenis_mutasi").alias("amount_debit"),
        credit_amount("amount", "jenis_mutasi").alias("amount_credit"),
        *keep,
    )
    out = alias_reference_columns(out)
    return out.select(*DOWNSTREAM_COLUMNS, *keep)


def alias_reference_columns(df: DataFrame) -> DataFrame:
    """Copy nomor_referensi(_fwd) to the GL names REFERENCE_NO(_FWD) where present."""
    copies = {
        target: F.col(source)
        for source, target in (("nomor_referensi", "REFERENCE_NO"), ("nomor_referensi_fwd", "REFERENCE_NO_FWD"))
        if source in df.columns
    }
    return df.withColumns(copies)


def quarantine_rows(scoped: DataFrame) -> DataFrame:
    """In-scope rows whose request JSON cannot be read, with the raw payload."""
    return scoped.where(~F.col("_req.valid")).select(
        "history", "event_id", "request_datetime", "response_datetime", "request_data",
        F.col("_posting_event_id").alias("posting_event_id"), "account_id",
    )


def split_scope(scoped: DataFrame) -> DownstreamExtract:
    rows = shape_downstream(scoped)
    assert tuple(rows.columns) == DOWNSTREAM_COLUMNS
    return DownstreamExtract(rows, quarantine_rows(scoped))


def downstream_extract_parts(src: Sources, params: ReconParams = ReconParams()) -> DownstreamExtract:
    return split_scope(downstream_scope(src, params))


def downstream_extract(src: Sources, params: ReconParams = ReconParams()) -> DataFrame:
    """Postings of ``params.products`` in the downstream period with their request references."""
    return downstream_extract_parts(src, params).rows

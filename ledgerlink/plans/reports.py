"""Comparison of the two extracts: reports, mismatch summary and digest.

The extracts may be the typed DataFrames of ``plans.extract`` or staged text
read back as strings; column names are matched case-insensitively, text values
that spell a missing value (see ``NA_SPELLINGS``) count as null, and times and
journal numbers are compared as values, not as text.

Rules:

* keys are the downstream ``nomor_referensi`` and the GL ``REFERENCE_NO``,
  stripped of surrounding white space; all null keys form one key;
* the downstream survivor of a key is its newest request (then smallest
  forward reference, raw branch code, description; nulls last); the GL
  survivor is its earliest journal (then smallest journal number, forward
  reference, raw branch code, line description; nulls last);
* the downstream -> GL report has every downstream key, labelled matched or
  downstream-only; the GL -> downstream report has the GL-only keys;
* both are numbered 1..N in report order without gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlink.config import (
    ABSENT_BRANCH_DEFAULT,
    ABSENT_DESCRIPTION_DEFAULT,
    ABSENT_FWD_DEFAULT,
    NO_MISMATCH_HTML,
    REPORT_COLUMNS,
    ReconParams,
    Status,
)
from ledgerlink.functions.dates import epoch_micros, format_report_date
from ledgerlink.functions.text import comparison_key, html_row, null_tokens, pad_branch_code
from ledgerlink.operators.compare import OrderTerm, key_table, survivor_struct
from ledgerlink.operators.numbering import number_rows, sort_spec

GL_KEY = "REFERENCE_NO"
DOWNSTREAM_KEY = "NOMOR_REFERENSI"


class MissingKeyColumn(KeyError):
    """An extract lacks the reference column the comparison needs."""


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose trimmed, upper-cased name equals ``name``."""
    for c in df.columns:
        if c.strip().upper() == name.upper():
            return c
    return None


def require_key_columns(gl: DataFrame, downstream: DataFrame) -> None:
    """Fail, naming the column, if either extract lacks its key column."""
    missing = [n for df, n in ((downstream, DOWNSTREAM_KEY), (gl, GL_KEY)) if find_column(df, n) is None]
    if missing:
        raise MissingKeyColumn(f"key column(s) missing from the extract: {', '.join(missing)}")


def _text(df: DataFrame, name: str, default: str | None) -> Column:
    c = find_column(df, name)
    if c is None:
        return F.lit(default).cast("string")
    col = F.col(f"`{c}`").cast("string")
    return null_tokens(col)


def _typed(df: DataFrame, name: str, sql_type: str) -> Column | None:
    c = find_column(df, name)
    if c is None:
        return None
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, T.StringType):
        col = null_tokens(col)
    return col.try_cast(sql_type)


def _present(df: DataFrame, name: str) -> bool:
    return find_column(df, name) is not None


def gl_side(gl: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(key, g)`` rows of the GL extract; ``g`` is the survivor struct of each row."""
    date = _typed(gl, "JOURNALDATE", "timestamp_ntz")
    number = _typed(gl, "JOURNAL_NO", "bigint")
    fwd = _text(gl, "REFERENCE_NO_FWD", ABSENT_FWD_DEFAULT)
    branch = _text(gl, "BRANCH_CODE", ABSENT_BRANCH_DEFAULT)
    desc = _text(gl, "DESCRIPTION", ABSENT_DESCRIPTION_DEFAULT)
    order = []
    if date is not None:
        order.append(OrderTerm(date, "time"))
    if number is not None:
        order.append(OrderTerm(number, "number"))
    order += [OrderTerm(c) for n, c in (("REFERENCE_NO_FWD", fwd), ("BRANCH_CODE", branch), ("DESCRIPTION", desc)) if _present(gl, n)]
    debit = _typed(gl, "AMOUNT_DEBIT", "decimal(18,2)") if _present(gl, "AMOUNT_DEBIT") else F.lit(None).cast("decimal(18,2)")
    credit = _typed(gl, "AMOUNT_CREDIT", "decimal(18,2)") if _present(gl, "AMOUNT_CREDIT") else F.lit(None).cast("decimal(18,2)")
    # Lines that still tie differ at most in amounts: the smaller debit, then credit, wins (nulls last).
    order += [OrderTerm(debit, "number"), OrderTerm(credit, "number")]
    payload = {
        "fwd": fwd,
        "branch": branch,
        "desc": desc,
        "at": date if date is not None else F.lit(None).cast("timestamp_ntz"),
        "number": number if number is not None else F.lit(None).cast("bigint"),
        "debit": debit,
        "credit": credit,
    }
    key = comparison_key(F.col(f"`{find_column(gl, GL_KEY)}`").cast("string"))
    return gl.select(*by, key.alias("key"), survivor_struct(order, payload).alias("g"))


def downstream_side(ds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(key, d)`` rows of the downstream extract; ``d`` is the survivor struct of each row."""
    at = _typed(ds, "REQUEST_DATETIME", "timestamp_ntz")
    fwd = _text(ds, "NOMOR_REFERENSI_FWD", ABSENT_FWD_DEFAULT)
    branch = _text(ds, "BRANCH_CODE", ABSENT_BRANCH_DEFAULT)
    desc = _text(ds, "KETERANGAN", ABSENT_DESCRIPTION_DEFAULT)
    order = []
    if at is not None:
        order.append(OrderTerm(at, "time", descending=True))
    order += [OrderTerm(c) for n, c in (("NOMOR_REFERENSI_FWD", fwd), ("BRANCH_CODE", branch), ("KETERANGAN", desc)) if _present(ds, n)]
    amount = _typed(ds, "AMOUNT", "decimal(18,2)") if _present(ds, "AMOUNT") else F.lit(None).cast("decimal(18,2)")
    event_id = _text(ds, "EVENT_ID", None)
    # Rows that still tie (an event's principal and fee postings): the smaller amount, then event id, wins (nulls last).
    order += [OrderTerm(amount, "number"), OrderTerm(event_id)]
    payload = {
        "fwd": fwd,
        "branch": branch,
        "desc": desc,
        "at": at if at is not None else F.lit(None).cast("timestamp_ntz"),
        "amount": amount,
        "event_id": event_id,
    }
    key = comparison_key(F.col(f"`{find_column(ds, DOWNSTREAM_KEY)}`").cast("string"))
    return ds.select(*by, key.alias("key"), survivor_struct(order, payload).alias("d"))


@dataclass
class Comparison:
    """Result of comparing a GL extract with a downstream extract.

    ``keys`` holds one row per distinct key of either side with the survivor
    of each side (``g``, ``d``; null when absent).  Reports are derived from it.
    """

    keys: DataFrame
    by: tuple[str, ...] = ()

    def downstream_rows(self) -> DataFrame:
        """Unnumbered downstream -> GL report rows plus the sort column ``_at``."""
        k = self.keys.where(F.col("d").isNotNull())
        return k.select(
            *self.by,
            F.col("key").alias("Nomor_Referensi"),
            F.col("d.fwd").alias("Nomor_Referensi_FWD"),
            pad_branch_code(F.col("d.branch")).alias("Branch_Code"),
            F.col("d.desc").alias("Deskripsi"),
            F.when(F.col("g").isNotNull(), F.lit(Status.MATCHED)).otherwise(F.lit(Status.DOWNSTREAM_ONLY)).alias("Status_Compare"),
            F.col("d.at").alias("_at"),
            F.col("d.amount").alias("_amount"),
        )

    def gl_rows(self) -> DataFrame:
        """Unnumbered GL -> downstream report rows plus the sort columns ``_at``, ``_number``."""
        k = self.keys.where(F.col("g").isNotNull() & F.col("d").isNull())
        return k.select(
            *self.by,
            F.col("key").alias("Nomor_Referensi"),
            F.col("g.fwd").alias("Nomor_Referensi_FWD"),
            pad_branch_code(F.col("g.branch")).alias("Branch_Code"),
            F.col("g.desc").alias("Deskripsi"),
            F.lit(Status.GL_ONLY).alias("Status_Compare"),
            F.col("g.at").alias("_at"),
            F.col("g.number").alias("_number"),
        )

    def downstream_to_gl(self) -> DataFrame:
        """Every distinct downstream key once, labelled and numbered."""
        rows = self.downstream_rows()
        numbered = number_rows(rows, [sort_spec("_at", descending=True), sort_spec("Nomor_Referensi")])
        return numbered.select(*REPORT_COLUMNS)

    def gl_to_downstream(self) -> DataFrame:
        """Each distinct GL key missing downstream, once, numbered."""
        rows = self.gl_rows()
        numbered = number_rows(rows, [sort_spec("_at"), sort_spec("_number"), sort_spec("Nomor_Referensi")])
        return numbered.select(*REPORT_COLUMNS)

    def mismatch_summary(self) -> DataFrame:
        """Key and status of every mismatch: downstream-only keys first, then GL-only keys."""
        ds = self.downstream_rows().where(F.col("Status_Compare") == Status.DOWNSTREAM_ONLY).select(
            F.lit(0).alias("_side"), "Nomor_Referensi", "Status_Compare",
            (-epoch_micros(F.col("_at"))).alias("_t"), F.lit(None).cast("bigint").alias("_n"),
        )
        gl = self.gl_rows().select(
            F.lit(1).alias("_side"), "Nomor_Referensi", "Status_Compare",
            epoch_micros(F.col("_at")).alias("_t"), F.col("_number").alias("_n"),
        )
        order = [sort_spec("_side"), sort_spec("_t"), sort_spec("_n"), sort_spec("Nomor_Referensi")]
        numbered = number_rows(ds.unionByName(gl), order)
        return numbered.select("No", "Nomor_Referensi", "Status_Compare")


    def numbered_outputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Both reports and the summary, numbered together in one range shuffle.

        The three outputs are rows of one checkpoint, so they describe the same
        snapshot; numbering restarts for each output.
        """
        def shape(rows: DataFrame, grp: int, side: int, t: Column, n: Column) -> DataFrame:
            return rows.select(
                F.lit(grp).alias("_grp"), F.lit(side).alias("_s"), t.alias("_t"), n.cast("bigint").alias("_n"),
                "Nomor_Referensi", "Nomor_Referensi_FWD", "Branch_Code", "Deskripsi", "Status_Compare",
            )

        ds = self.downstream_rows()
        gl = self.gl_rows()
        ds_desc = -epoch_micros(F.col("_at"))
        gl_asc = epoch_micros(F.col("_at"))
        stacked = (
            shape(ds, 0, 0, ds_desc, F.lit(None))
            .unionByName(shape(gl, 1, 0, gl_asc, F.col("_number")))
            .unionByName(shape(ds.where(F.col("Status_Compare") == Status.DOWNSTREAM_ONLY), 2, 0, ds_desc, F.lit(None)))
            .unionByName(shape(gl, 2, 1, gl_asc, F.col("_number")))
        )
        order = [sort_spec("_s"), sort_spec("_t"), sort_spec("_n"), sort_spec("Nomor_Referensi")]
        numbered = number_rows(stacked, order, group="_grp")
        d2g = numbered.where(F.col("_grp") == 0).select(*REPORT_COLUMNS)
        g2d = numbered.where(F.col("_grp") == 1).select(*REPORT_COLUMNS)
        summary = numbered.where(F.col("_grp") == 2).select("No", "Nomor_Referensi", "Status_Compare")
        return d2g, g2d, summary


def compare(gl: DataFrame, downstream: DataFrame, by: tuple[str, ...] = ()) -> Comparison:
    """Compare two extracts (typed or staged text); raises MissingKeyColumn first.

    ``by`` names scope columns present on both sides (a month, a product); keys
    are then compared within each scope value, all in one shuffle.
    """
    require_key_columns(gl, downstream)
    return Comparison(key_table(gl_side(gl, by), downstream_side(downstream, by), by), by)


def mismatch_html(summary: DataFrame) -> DataFrame:
    """``(No, html)``: each summary row as an escaped two-cell table row."""
    return summary.select("No", html_row(F.col("Nomor_Referensi"), F.col("Status_Compare")).alias("html"))


def digest_blocks(summary: DataFrame, block_rows: int = 4096) -> DataFrame:
    """``(block, mismatches, rows_html)``: the mismatches as HTML, ``block_rows`` consecutive ones to a row."""
    html = mismatch_html(summary).withColumn("block", F.floor((F.col("No") - 1) / block_rows))
    return html.groupBy("block").agg(
        F.count(F.lit(1)).alias("mismatches"), F.expr("listagg(html, '') WITHIN GROUP (ORDER BY No)").alias("rows_html"))


def digest_header(params: ReconParams, mismatches: Column) -> list[Column]:
    """Columns that open a notification: batch, period and number of mismatches."""
    return [
        F.lit(params.batch_id).alias("batch_id"),
        format_report_date(F.lit(params.start.date())).alias("period_start"),
        format_report_date(F.lit(params.end.date())).alias("period_end"),
        F.coalesce(mismatches, F.lit(0)).cast("long").alias("mismatch_total"),
    ]


def reconciliation_digest(summary: DataFrame, params: ReconParams = ReconParams(), block_rows: int = 4096) -> DataFrame:
    """One row: batch id, period labels, mismatch total and all mismatch rows as HTML.

    The blocks are written in parallel; only joining them happens in one task, which is the size of the
    output value itself.  Batches publish the blocks instead, so that no value grows with the data.
    """
    whole = digest_blocks(summary, block_rows).agg(
        F.expr("listagg(rows_html, '') WITHIN GROUP (ORDER BY block)").alias("_html"), F.sum("mismatches").alias("_rows"))
    return whole.select(*digest_header(params, F.col("_rows")), F.coalesce("_html", F.lit(NO_MISMATCH_HTML)).alias("rows_html"))

"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the six source tables as ``<name>.parquet``.  Every job uses
the default run scope (ReconParams()): period 2024-08-01 to 2024-09-01,
settlement account 2110399, products saver_wadiah_ib and hajj_plan, batch
batch-0001.  The functions here only wire sources to the pipelines; the work is
in ``plans`` and ``operators``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams
from ledgerlink.functions.amounts import credit_amount, debit_amount, parse_locale_amount
from ledgerlink.functions.dates import format_report_date
from ledgerlink.functions.json import parse_fields
from ledgerlink.functions.text import comparison_key, normalize_key, null_tokens, pad_branch_code, strip_whitespace
from ledgerlink.operators import filters, joins
from ledgerlink.operators.components import connected_components
from ledgerlink.operators.stats import approx_distinct, approx_quantiles, bernoulli_sample, top_counts
from ledgerlink.plans import amount_checks, analysis, causes, corrections, extract, reports
from ledgerlink.plans.breaks import upsert_months
from ledgerlink.plans.register import Register, merge_history, register_rows
from ledgerlink.plans.staged_checks import key_column_check
from ledgerlink.session import work_path
from ledgerlink.sources.tables import load_sources
from ledgerlink.streaming.jobs import (
    HistoryStreams,
    LedgerStreams,
    run_daily_request_counts,
    run_downstream_extract,
    run_json_quarantine,
    run_reconciliation_status,
    run_two_sided_status,
)

DEFAULT = ReconParams()


def _sources(spark: SparkSession, folder: str):
    return load_sources(spark, folder)


def _comparison(spark: SparkSession, folder: str, params: ReconParams = DEFAULT) -> reports.Comparison:
    src = _sources(spark, folder)
    return reports.compare(extract.gl_extract(src, params), extract.downstream_extract(src, params))


# ---- pipelines -------------------------------------------------------------

def gl_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines on the settlement account in the period, joined to their headers."""
    return extract.gl_extract(_sources(spark, folder), DEFAULT)


def downstream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the two products in the period with the references in their request JSON."""
    return extract.downstream_extract(_sources(spark, folder), DEFAULT)


def downstream_to_gl_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct downstream reference labelled matched or downstream-only, numbered."""
    return _comparison(spark, folder).downstream_to_gl()


def gl_to_downstream_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct GL reference missing downstream, numbered."""
    return _comparison(spark, folder).gl_to_downstream()


def mismatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Key and status of every reference that fails to reconcile in either direction."""
    return _comparison(spark, folder).mismatch_summary()


def reconciliation_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One-row notification content: batch, period, mismatch total and HTML rows."""
    return reports.reconciliation_digest(_comparison(spark, folder).mismatch_summary(), DEFAULT)


def mismatch_html_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each mismatch as an escaped two-cell HTML table row, in summary order."""
    return reports.mismatch_html(_comparison(spark, folder).mismatch_summary())


# ---- building blocks over the source tables ----------------------------------

def journal_line_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal line joined to its header, over the whole tables."""
    src = _sources(spark, folder)
    return extract.journal_lines(src.journal, src.journalitem).select(
        "journal_no", "journal_date", "reference_no", "header_description",
        "fl_account", "amount_debit", "amount_credit", "line_description",
    )


def journal_projection(spark: SparkSession, folder: str) -> DataFrame:
    """All header-line pairs shaped into the twelve GL extract columns."""
    src = _sources(spark, folder)
    return extract.journal_projection(extract.journal_lines(src.journal, src.journalitem))


def period_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """Journals with start <= journal_date < end."""
    src = _sources(spark, folder)
    return filters.period_half_open(src.journal, "journal_date", DEFAULT.start, DEFAULT.end)


def account_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines on the settlement account, compared exactly."""
    return filters.account_filter(_sources(spark, folder).journalitem, DEFAULT.account)


def product_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of either default product, compared exactly."""
    return filters.product_filter(_sources(spark, folder).account_created, DEFAULT.products)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    src = _sources(spark, folder)
    return joins.union_event_histories(src.event_history_external, src.event_history_externals)


def union_event_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Both request histories stacked, every stored row kept, tagged by table."""
    return _history(spark, folder).select("history", "event_id", "request_datetime", "response_datetime", "request_data")


def period_closed(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with start <= request_datetime <= end."""
    h = filters.period_closed(_history(spark, folder), "request_datetime", DEFAULT.start, DEFAULT.end)
    return h.select("history", "event_id", "request_datetime", "response_datetime", "request_data")


def account_posting_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting with its account's branch and product."""
    src = _sources(spark, folder)
    return joins.account_posting_join(src.gl_posting, src.account_created)


def posting_event_join(spark: SparkSession, folder: str) -> DataFrame:
    """History rows joined to postings on the event id compared as text."""
    src = _sources(spark, folder)
    joined = joins.posting_event_join(_history(spark, folder), src.gl_posting, ["account_id", "amount", "jenis_mutasi"])
    return joined.select("history", "event_id", "request_datetime", "request_data", "account_id", "amount", "jenis_mutasi")


def debit_credit_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's amount in a debit or credit column by its exact direction code."""
    p = _sources(spark, folder).gl_posting
    return p.select(
        "event_id", "account_id", "amount", "jenis_mutasi",
        debit_amount("amount", "jenis_mutasi").alias("amount_debit"),
        credit_amount("amount", "jenis_mutasi").alias("amount_credit"),
    )


def json_reference_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Reference, forward reference and description of every request's JSON, with validity."""
    h = _history(spark, folder).withColumn("_req", parse_fields("request_data"))
    return h.select(
        "history", "event_id", "_req.nomor_referensi", "_req.nomor_referensi_fwd", "_req.keterangan", "_req.valid"
    )


def normalize_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each journal's reference and its comparison key (white space stripped)."""
    j = _sources(spark, folder).journal
    return j.select("journal_no", "reference_no", normalize_key("reference_no").alias("key"))


def pad_branch_code_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's branch code padded to three characters as the reports print it."""
    a = _sources(spark, folder).account_created
    return a.select("account_id", "branch_code", pad_branch_code("branch_code").alias("branch_padded"))


def parse_locale_amount_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 'nominal' text of every request and its value as decimal(38,2)."""
    h = _history(spark, folder).withColumn("_n", parse_fields("request_data", ("nominal",)))
    return h.select(
        "history", "event_id", F.col("_n.nominal").alias("nominal_text"),
        parse_locale_amount(F.col("_n.nominal")).alias("amount"),
    )


def null_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Journal text columns with missing-value spellings turned into null."""
    j = _sources(spark, folder).journal
    cols = ("userid_create", "branch_code", "reference_no", "reference_no_fwd", "description")
    return j.select("journal_no", *[null_tokens(c).alias(c) for c in cols])


def format_report_date_query(spark: SparkSession, folder: str) -> DataFrame:
    """Journal value dates as dd-MM-yyyy."""
    j = _sources(spark, folder).journal
    return j.select("journal_no", format_report_date("transaction_date").alias("value_date"))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised keys of each side ('gl', 'downstream'); null is one key."""
    src = _sources(spark, folder)
    gl = extract.gl_extract(src, DEFAULT).select(F.lit("gl").alias("side"), comparison_key("REFERENCE_NO").alias("key"))
    ds = extract.downstream_extract(src, DEFAULT).select(
        F.lit("downstream").alias("side"), comparison_key("nomor_referensi").alias("key")
    )
    return gl.unionByName(ds).distinct()


# ---- comparison-derived analyses -------------------------------------------------

def _extracts(spark: SparkSession, folder: str, params: ReconParams = DEFAULT):
    src = _sources(spark, folder)
    return src, extract.gl_extract(src, params), extract.downstream_extract(src, params)


def keep_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One survivor row per normalised downstream reference: the newest request."""
    return analysis.keep_first_per_key(_extracts(spark, folder)[2])


def sequence_number(spark: SparkSession, folder: str) -> DataFrame:
    """Survivor references numbered 1..N in report order."""
    return analysis.sequence_number(analysis.keep_first_per_key(_extracts(spark, folder)[2]))


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Downstream extract rows with their position, newest request first."""
    return analysis.newest_first(_extracts(spark, folder)[2])


def match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct key of either side, labelled matched, downstream-only or GL-only."""
    return analysis.match_status_table(_comparison(spark, folder))


def key_difference(spark: SparkSession, folder: str) -> DataFrame:
    """GL keys with no downstream counterpart."""
    return analysis.key_difference(_comparison(spark, folder))


def existence_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each downstream row flagged by whether its key exists in the GL extract."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.existence_join(ds, gl)


def gl_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """GL extract rows whose key does not occur downstream."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.gl_anti_join(gl, ds)


def reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row, null-key and distinct-key counts of both extracts in one row."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.reconciliation_counts(gl, ds, DEFAULT)


def daily_reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per day and status."""
    return analysis.daily_reconciliation_counts(_comparison(spark, folder))


def mismatch_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Unreconciled keys per branch and direction."""
    return analysis.mismatch_by_branch(_comparison(spark, folder))


def unmatched_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Age in days at period end of each downstream-only reference."""
    return analysis.unmatched_aging(_comparison(spark, folder), DEFAULT)


def forward_reference_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Matched references whose forward references disagree."""
    return analysis.forward_reference_crosscheck(_comparison(spark, folder))


def matched_amount_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Matched references whose downstream amount differs from the GL amount."""
    return analysis.matched_amount_differences(_comparison(spark, folder))


def near_miss_references(spark: SparkSession, folder: str) -> DataFrame:
    """Downstream-only / GL-only key pairs equal up to case, white space or one adjacent swap."""
    return analysis.near_miss_references(_comparison(spark, folder))


def period_boundary_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatches whose counterpart lies within a week outside the other side's period."""
    src, gl, ds = _extracts(spark, folder)
    return analysis.period_boundary_breaks(src, reports.compare(gl, ds), DEFAULT)


def duplicate_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """References on more than one row of a side's extract."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.duplicate_reference_report(gl, ds)


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that carry no reference."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.null_key_rows(gl, ds)


def retried_requests(spark: SparkSession, folder: str) -> DataFrame:
    """References requested by more than one event."""
    return analysis.retried_requests(_extracts(spark, folder)[2])


def daily_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily debit and credit totals of both extracts side by side."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.daily_amount_totals(gl, ds)


def request_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request whose JSON payload cannot be read, written to a table of their own."""
    table = f"{_fresh_root(spark, 'quarantine')}/requests"
    rows = analysis.request_json_quarantine(_sources(spark, folder))
    rows.write.parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose event id matches no request in either history."""
    return analysis.orphan_postings(_sources(spark, folder))


def orphan_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines without a header."""
    return analysis.orphan_journal_lines(_sources(spark, folder))


def unbalanced_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Journals whose debits and credits differ."""
    return analysis.unbalanced_journals(_sources(spark, folder))


def cross_history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored in both request history tables."""
    return analysis.cross_history_duplicates(_sources(spark, folder))


def posting_direction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Posting counts and amounts per direction code other than exactly D or C."""
    return analysis.posting_direction_anomalies(_sources(spark, folder))


DATA_MONTHS = ("2024-06-01", "2024-11-01")


def _months():
    first, last = (dt.date.fromisoformat(d) for d in DATA_MONTHS)
    return analysis.month_starts(first, last)


def monthly_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per status for each month June-November 2024, each month on its own period."""
    return analysis.monthly_reconciliation(_sources(spark, folder), DEFAULT, _months())


def empty_extract_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Per month June-November 2024: downstream rows and whether the batch compares."""
    return analysis.empty_extract_guard(_sources(spark, folder), DEFAULT, _months())


def reconcile_all_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored product code: downstream keys of the period and how many match the GL."""
    return analysis.reconcile_all_products(_sources(spark, folder), DEFAULT)


# ---- staging, reports on disk and whole batches -------------------------------------

def _fresh_root(spark: SparkSession, job: str) -> str:
    return work_path(spark, job, uuid.uuid4().hex)


# ---- statistics, sampling, graphs and lasting tables ------------------------------------

def _stripped_reference_keys(src):
    gl = src.journal.select(F.lit("gl").alias("side"), strip_whitespace("reference_no").alias("key"))
    h = joins.union_event_histories(src.event_history_external, src.event_history_externals)
    h = h.withColumn("_req", parse_fields("request_data", ("nomor_referensi",))).where(F.col("_req.valid"))
    ds = h.select(F.lit("downstream").alias("side"), strip_whitespace(F.col("_req.nomor_referensi")).alias("key"))
    return gl.unionByName(ds).where(F.col("key").isNotNull())


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct stripped references per side over the whole tables."""
    keys = _stripped_reference_keys(_sources(spark, folder))
    return keys.groupBy("side").agg(approx_distinct(keys, F.col("key"), 0.01).cast("double").alias("distinct_estimate"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile posting amount per product."""
    src = _sources(spark, folder)
    p = joins.account_posting_join(src.gl_posting, src.account_created).where(F.col("amount").isNotNull())
    q3 = p.groupBy("product_id").agg(approx_quantiles("amount").alias("_q"))
    return q3.select("product_id", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 accounts with the most postings."""
    top = top_counts(_sources(spark, folder).gl_posting, "account_id", 20, "postings")
    return top.select("account_id", F.col("postings").cast("double").alias("postings_estimate"))


def sampled_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample (seed 42) of settlement-account journal lines."""
    lines = filters.account_filter(_sources(spark, folder).journalitem, DEFAULT.account)
    return bernoulli_sample(lines, 0.01, 42)


def forward_reference_chains(spark: SparkSession, folder: str) -> DataFrame:
    """References linked through forward references, grouped into chains named by their smallest key."""
    src = _sources(spark, folder)
    gl = src.journal.select(strip_whitespace("reference_no").alias("src"), strip_whitespace("reference_no_fwd").alias("dst"))
    h = joins.union_event_histories(src.event_history_external, src.event_history_externals)
    h = h.withColumn("_req", parse_fields("request_data")).where(F.col("_req.valid"))
    ds = h.select(strip_whitespace(F.col("_req.nomor_referensi")).alias("src"),
                  strip_whitespace(F.col("_req.nomor_referensi_fwd")).alias("dst"))
    edges = gl.unionByName(ds).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != ""))
    cc = connected_components(edges.distinct())
    return cc.select(F.col("node").alias("key"), F.col("label").alias("root"), F.col("size").cast("long").alias("size"))


def open_breaks_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks of June-November 2024 merged month by month into a lasting table."""
    return upsert_months(spark, _sources(spark, folder), DEFAULT, _months(), _fresh_root(spark, "open_breaks"))


# ---- streaming ------------------------------------------------------------------------------

def _history_streams(folder: str):
    base = folder.rstrip("/")
    return HistoryStreams(f"{base}/event_history_external.parquet*", f"{base}/event_history_externals.parquet*")


def streaming_downstream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The downstream extract built continuously from the two history streams."""
    src, root = _sources(spark, folder), _fresh_root(spark, "streaming_extract")
    return run_downstream_extract(spark, _history_streams(folder), src.gl_posting, src.account_created, DEFAULT,
                                  f"{root}/extract", f"{root}/quarantine", f"{root}/_checkpoint")


def streaming_reconciliation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed downstream reference's status against the fixed GL extract."""
    src, root = _sources(spark, folder), _fresh_root(spark, "streaming_status")
    return run_reconciliation_status(spark, _history_streams(folder), src.gl_posting, src.account_created,
                                     extract.gl_extract(src, DEFAULT), DEFAULT, f"{root}/status", f"{root}/_checkpoint")


def streaming_daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day counted as the history streams arrive."""
    root = _fresh_root(spark, "streaming_daily")
    return run_daily_request_counts(spark, _history_streams(folder), f"{root}/counts", f"{root}/_checkpoint")


def streaming_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable request payloads appended to their own table as the streams arrive."""
    root = _fresh_root(spark, "streaming_quarantine")
    return run_json_quarantine(spark, _history_streams(folder), f"{root}/quarantine", f"{root}/_checkpoint")


# ---- further checks -----------------------------------------------------------------------

def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement lines valued in the period but posted after it, and whether they explain a break."""
    src, gl, ds = _extracts(spark, folder)
    return analysis.late_postings(src, reports.compare(gl, ds), DEFAULT)


def double_posted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines stored more than once, with their number of copies."""
    return analysis.double_posted_lines(_sources(spark, folder))


def break_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Unreconciled references and their amounts per day and direction."""
    return analysis.break_exposure(_comparison(spark, folder))


# ---- explaining and correcting breaks ---------------------------------------------------------

def described_references(spark: SparkSession, folder: str) -> DataFrame:
    """References missing from the ledger that the text of a journal without a known one names."""
    _, gl, ds = _extracts(spark, folder)
    return corrections.described_references(gl, reports.compare(gl, ds))


def swapped_digit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger references that are a missing downstream one with two digits exchanged, on the same day and amount."""
    _, gl, ds = _extracts(spark, folder)
    return corrections.swapped_digit_references(gl, ds, reports.compare(gl, ds))


def break_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely cause of every reference that fails to reconcile."""
    return causes.break_causes(_sources(spark, folder), DEFAULT)


def null_keys_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Unreconciled references when rows without a reference match nothing."""
    _, gl, ds = _extracts(spark, folder)
    return analysis.unmatched_rows(gl, ds)


def fee_leg_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Events posted in several legs, and whether those add up to the requested amount."""
    return amount_checks.fee_leg_postings(_sources(spark, folder))


def nominal_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per product and day whose amount differs from their request's."""
    return amount_checks.nominal_amount_check(spark, _sources(spark, folder), f"{_fresh_root(spark, 'nominal_amounts')}/postings")


def reversed_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger references with debits and credits, netted, and whether they hide a break."""
    return amount_checks.reversed_references(_sources(spark, folder), DEFAULT)


def forward_reference_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Unreconciled references of both sides that share a forward reference."""
    _, gl, ds = _extracts(spark, folder)
    return corrections.forward_reference_matches(gl, ds, reports.compare(gl, ds))


def open_row_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that references leave open, paired by equal amount and nearest time."""
    _, gl, ds = _extracts(spark, folder)
    return corrections.open_row_pairs(gl, ds, reports.compare(gl, ds))


def proposed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """References proposed for ledger journals without a known one, ranked by the evidence."""
    _, gl, ds = _extracts(spark, folder)
    return corrections.proposed_corrections(gl, ds, reports.compare(gl, ds))


def settlement_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger accounts on which each product settles, by shared references."""
    return analysis.settlement_accounts(_sources(spark, folder))


# ---- all dates --------------------------------------------------------------------------------

def daily_open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """References that wait for their counterpart at the end of each day."""
    _, gl, ds = _extracts(spark, folder, DEFAULT.at_any_time())
    return analysis.daily_open_backlog(gl, ds)


def daily_reference_register(spark: SparkSession, folder: str) -> DataFrame:
    """A register of every reference's status and rows, built by merging one day after the other."""
    root = _fresh_root(spark, "register")
    register = Register(spark, f"{root}/register")
    merge_history(register, _sources(spark, folder), DEFAULT, f"{root}/days")
    return register_rows(register.comparison())


def streaming_two_sided_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every reference's status while ledger and request rows both stream in."""
    src, root, base = _sources(spark, folder), _fresh_root(spark, "two_sided_status"), folder.rstrip("/")
    ledger = LedgerStreams(f"{base}/journal.parquet*", f"{base}/journalitem.parquet*")
    return run_two_sided_status(spark, ledger, _history_streams(folder), src.gl_posting, src.account_created, DEFAULT,
                                Register(spark, f"{root}/register"), f"{root}/_checkpoint")

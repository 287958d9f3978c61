"""Spark jobs against the reference SQL run in DuckDB, row for row, on the real tables."""

from __future__ import annotations

import os

import pytest

from ledgerlink.plans import breaks_sql
from ledgerlink.plans import queries as q
from ledgerlink.plans import reconcile_sql as sql
from ledgerlink.plans import source_sql
from tests import oracle

CASES = {
    "gl_extract": (q.gl_extract, sql.GL_EXTRACT_SQL),
    "downstream_extract": (q.downstream_extract, sql.DOWNSTREAM_EXTRACT_SQL),
    "downstream_to_gl_report": (q.downstream_to_gl_report, sql.DOWNSTREAM_TO_GL_REPORT_SQL),
    "gl_to_downstream_report": (q.gl_to_downstream_report, sql.GL_TO_DOWNSTREAM_REPORT_SQL),
    "mismatch_summary": (q.mismatch_summary, sql.MISMATCH_SUMMARY_SQL),
    "reconciliation_digest": (q.reconciliation_digest, sql.RECONCILIATION_DIGEST_SQL),
    "mismatch_html_rows": (q.mismatch_html_rows, sql.MISMATCH_HTML_ROWS_SQL),
    "distinct_keys": (q.distinct_keys, sql.DISTINCT_KEYS_SQL),
    "match_status": (q.match_status, sql.MATCH_STATUS_SQL),
    "key_difference": (q.key_difference, sql.KEY_DIFFERENCE_SQL),
    "reconciliation_counts": (q.reconciliation_counts, sql.RECONCILIATION_COUNTS_SQL),
    "existence_join": (q.existence_join, sql.EXISTENCE_JOIN_SQL),
    "gl_anti_join": (q.gl_anti_join, sql.GL_ANTI_JOIN_SQL),
    "keep_first_per_key": (q.keep_first_per_key, sql.KEEP_FIRST_PER_KEY_SQL),
    "sequence_number": (q.sequence_number, sql.SEQUENCE_NUMBER_SQL),
    "null_key_rows": (q.null_key_rows, sql.NULL_KEY_ROWS_SQL),
    "daily_reconciliation_counts": (q.daily_reconciliation_counts, sql.DAILY_RECONCILIATION_COUNTS_SQL),
    "mismatch_by_branch": (q.mismatch_by_branch, sql.MISMATCH_BY_BRANCH_SQL),
    "unmatched_aging": (q.unmatched_aging, sql.UNMATCHED_AGING_SQL),
    "daily_amount_totals": (q.daily_amount_totals, sql.DAILY_AMOUNT_TOTALS_SQL),
    "duplicate_reference_report": (q.duplicate_reference_report, sql.DUPLICATE_REFERENCE_REPORT_SQL),
    "retried_requests": (q.retried_requests, sql.RETRIED_REQUESTS_SQL),
    "forward_reference_crosscheck": (q.forward_reference_crosscheck, sql.FORWARD_REFERENCE_CROSSCHECK_SQL),
    "matched_amount_differences": (q.matched_amount_differences, sql.MATCHED_AMOUNT_DIFFERENCES_SQL),
    "late_postings": (q.late_postings, sql.LATE_POSTINGS_SQL),
    "double_posted_lines": (q.double_posted_lines, sql.DOUBLE_POSTED_LINES_SQL),
    "break_exposure": (q.break_exposure, sql.BREAK_EXPOSURE_SQL),
    "described_references": (q.described_references, breaks_sql.DESCRIBED_REFERENCES_SQL),
    "swapped_digit_references": (q.swapped_digit_references, breaks_sql.SWAPPED_DIGIT_REFERENCES_SQL),
    "break_causes": (q.break_causes, breaks_sql.BREAK_CAUSES_SQL),
    "forward_reference_matches": (q.forward_reference_matches, breaks_sql.FORWARD_REFERENCE_MATCHES_SQL),
    "settlement_accounts": (q.settlement_accounts, breaks_sql.SETTLEMENT_ACCOUNTS_SQL),
    "daily_open_backlog": (q.daily_open_backlog, breaks_sql.DAILY_OPEN_BACKLOG_SQL),
    "streaming_two_sided_status": (q.streaming_two_sided_status, breaks_sql.TWO_SIDED_STATUS_SQL),
    "null_keys_unmatched": (q.null_keys_unmatched, breaks_sql.UNMATCHED_ROWS_SQL),
    "fee_leg_postings": (q.fee_leg_postings, breaks_sql.FEE_LEG_POSTINGS_SQL),
    "nominal_amount_check": (q.nominal_amount_check, breaks_sql.NOMINAL_AMOUNT_CHECK_SQL),
    "reversed_references": (q.reversed_references, breaks_sql.REVERSED_REFERENCES_SQL),
    "journal_line_join": (q.journal_line_join, source_sql.JOURNAL_LINE_JOIN_SQL),
    "journal_projection": (q.journal_projection, source_sql.JOURNAL_PROJECTION_SQL),
    "period_half_open": (q.period_half_open, source_sql.PERIOD_HALF_OPEN_SQL),
    "account_filter": (q.account_filter, source_sql.ACCOUNT_FILTER_SQL),
    "product_filter": (q.product_filter, source_sql.PRODUCT_FILTER_SQL),
    "union_event_histories": (q.union_event_histories, source_sql.UNION_EVENT_HISTORIES_SQL),
    "period_closed": (q.period_closed, source_sql.PERIOD_CLOSED_SQL),
    "account_posting_join": (q.account_posting_join, source_sql.ACCOUNT_POSTING_JOIN_SQL),
    "posting_event_join": (q.posting_event_join, source_sql.POSTING_EVENT_JOIN_SQL),
    "debit_credit_split": (q.debit_credit_split, source_sql.DEBIT_CREDIT_SPLIT_SQL),
    "json_reference_fields": (q.json_reference_fields, source_sql.JSON_REFERENCE_FIELDS_SQL),
    "parse_locale_amount": (q.parse_locale_amount_query, source_sql.PARSE_LOCALE_AMOUNT_SQL),
    "request_json_quarantine": (q.request_json_quarantine, source_sql.REQUEST_JSON_QUARANTINE_SQL),
    "null_tokens": (q.null_tokens_query, source_sql.NULL_TOKENS_SQL),
    "normalize_key": (q.normalize_key_query, source_sql.NORMALIZE_KEY_SQL),
    "pad_branch_code": (q.pad_branch_code_query, source_sql.PAD_BRANCH_CODE_SQL),
    "format_report_date": (q.format_report_date_query, source_sql.FORMAT_REPORT_DATE_SQL),
    "orphan_postings": (q.orphan_postings, source_sql.ORPHAN_POSTINGS_SQL),
    "orphan_journal_lines": (q.orphan_journal_lines, source_sql.ORPHAN_JOURNAL_LINES_SQL),
    "unbalanced_journals": (q.unbalanced_journals, source_sql.UNBALANCED_JOURNALS_SQL),
    "cross_history_duplicates": (q.cross_history_duplicates, source_sql.CROSS_HISTORY_DUPLICATES_SQL),
    "posting_direction_anomalies": (q.posting_direction_anomalies, source_sql.POSTING_DIRECTION_ANOMALIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, reference = CASES[name]
    missing, extra, n_expected, n_got = oracle.diff(job(spark, folder), folder, reference)
    assert not missing and not extra, (missing, extra)
    assert n_expected == n_got

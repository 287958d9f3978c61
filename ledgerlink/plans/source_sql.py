"""Reference SQL (DuckDB dialect) for the jobs over single source tables.

Each constant is a complete query over the source tables registered as views
under their own names; the tests compare it with the Spark job row for row.
"""

from __future__ import annotations

from ledgerlink.plans.reconcile_sql import HISTORY, VALID, _NA, _WS, _json_field

_PERIOD = "TIMESTAMP '2024-08-01 00:00:00' AND TIMESTAMP '2024-09-01 00:00:00'"

JOURNAL_LINE_JOIN_SQL = """
SELECT j.journal_no, j.journal_date, j.reference_no, j.description AS header_description,
       i.fl_account, i.amount_debit, i.amount_credit, i.description AS line_description
FROM journal j JOIN journalitem i ON j.journal_no = i.fl_journal"""

JOURNAL_PROJECTION_SQL = """
SELECT j.journal_date AS JOURNALDATE, j.transaction_date AS TRANSACTION_DATE, j.userid_create AS USERID_CREATE,
       j.journal_no AS JOURNAL_NO, j.branch_code AS BRANCH_CODE, j.reference_no AS REFERENCE_NO,
       j.reference_no_fwd AS REFERENCE_NO_FWD, j.serial_no AS NOMORSERI, j.description AS JURNALDESCRIPTION,
       i.amount_debit AS AMOUNT_DEBIT, i.amount_credit AS AMOUNT_CREDIT, i.description AS DESCRIPTION
FROM journal j JOIN journalitem i ON j.journal_no = i.fl_journal"""

PERIOD_HALF_OPEN_SQL = """
SELECT * FROM journal
WHERE journal_date >= TIMESTAMP '2024-08-01 00:00:00' AND journal_date < TIMESTAMP '2024-09-01 00:00:00'"""

ACCOUNT_FILTER_SQL = "SELECT * FROM journalitem WHERE fl_account = '2110399'"

PRODUCT_FILTER_SQL = "SELECT * FROM account_created WHERE product_id IN ('saver_wadiah_ib', 'hajj_plan')"

UNION_EVENT_HISTORIES_SQL = f"WITH {HISTORY.strip()} SELECT * FROM hist"

PERIOD_CLOSED_SQL = f"WITH {HISTORY.strip()} SELECT * FROM hist WHERE request_datetime BETWEEN {_PERIOD}"

ACCOUNT_POSTING_JOIN_SQL = """
SELECT g.event_id, g.account_id, g.amount, g.jenis_mutasi, a.branch_code, a.product_id
FROM gl_posting g JOIN account_created a ON a.account_id = g.account_id"""

POSTING_EVENT_JOIN_SQL = f"""
WITH {HISTORY.strip()}
SELECT h.history, h.event_id, h.request_datetime, h.request_data, g.account_id, g.amount, g.jenis_mutasi
FROM hist h JOIN gl_posting g ON CAST(h.event_id AS VARCHAR) = g.event_id"""

DEBIT_CREDIT_SPLIT_SQL = """
SELECT event_id, account_id, amount, jenis_mutasi,
       CASE WHEN jenis_mutasi = 'D' THEN amount END AS amount_debit,
       CASE WHEN jenis_mutasi = 'C' THEN amount END AS amount_credit
FROM gl_posting"""

JSON_REFERENCE_FIELDS_SQL = f"""
WITH {HISTORY.strip()},
v AS (SELECT *, {VALID} AS valid FROM hist)
SELECT history, event_id,
       CASE WHEN valid THEN {_json_field('nomor_referensi')} END AS nomor_referensi,
       CASE WHEN valid THEN {_json_field('nomor_referensi_fwd')} END AS nomor_referensi_fwd,
       CASE WHEN valid THEN {_json_field('keterangan')} END AS keterangan,
       valid
FROM v"""

_AMOUNT_TEXT = f"trim(replace(replace(nominal_text, '.', ''), ',', '.'), {_WS})"

PARSE_LOCALE_AMOUNT_SQL = f"""
WITH {HISTORY.strip()},
v AS (SELECT history, event_id, CASE WHEN {VALID} THEN {_json_field('nominal')} END AS nominal_text FROM hist)
SELECT history, event_id, nominal_text,
       CAST(CASE WHEN regexp_full_match({_AMOUNT_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                 THEN coalesce(TRY_CAST({_AMOUNT_TEXT} AS DECIMAL(38,2)), 0) ELSE 0 END AS DECIMAL(38,2)) AS amount
FROM v"""

REQUEST_JSON_QUARANTINE_SQL = f"""
WITH {HISTORY.strip()}
SELECT history, event_id, request_datetime, request_data FROM hist WHERE NOT {VALID}"""


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN {_NA} THEN NULL ELSE {c} END AS {c}"


NULL_TOKENS_SQL = f"""
SELECT journal_no, {_nt('userid_create')}, {_nt('branch_code')}, {_nt('reference_no')},
       {_nt('reference_no_fwd')}, {_nt('description')}
FROM journal"""

NORMALIZE_KEY_SQL = f"SELECT journal_no, reference_no, trim(reference_no, {_WS}) AS key FROM journal"

PAD_BRANCH_CODE_SQL = """
SELECT account_id, branch_code,
       CASE WHEN branch_code IS NULL THEN NULL
            WHEN length(branch_code) >= 3 THEN branch_code
            WHEN branch_code[1] IN ('+', '-') THEN branch_code[1] || lpad(branch_code[2:], 2, '0')
            ELSE lpad(branch_code, 3, '0') END AS branch_padded
FROM account_created"""

FORMAT_REPORT_DATE_SQL = "SELECT journal_no, strftime(transaction_date, '%d-%m-%Y') AS value_date FROM journal"

ORPHAN_POSTINGS_SQL = f"""
WITH {HISTORY.strip()}
SELECT g.* FROM gl_posting g
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE CAST(h.event_id AS VARCHAR) = g.event_id)"""

ORPHAN_JOURNAL_LINES_SQL = """
SELECT i.* FROM journalitem i WHERE NOT EXISTS (SELECT 1 FROM journal j WHERE j.journal_no = i.fl_journal)"""

UNBALANCED_JOURNALS_SQL = """
SELECT j.journal_no, j.journal_date, t.total_debit, t.total_credit
FROM journal j JOIN (
  SELECT fl_journal, CAST(sum(coalesce(amount_debit, 0)) AS DECIMAL(28,2)) AS total_debit,
         CAST(sum(coalesce(amount_credit, 0)) AS DECIMAL(28,2)) AS total_credit
  FROM journalitem GROUP BY fl_journal) t ON t.fl_journal = j.journal_no
WHERE t.total_debit <> t.total_credit"""

CROSS_HISTORY_DUPLICATES_SQL = f"""
WITH {HISTORY.strip()}
SELECT event_id, count(*) FILTER (WHERE history = 'external') AS rows_external,
       count(*) FILTER (WHERE history = 'externals') AS rows_externals,
       count(DISTINCT request_data) = 1 AS same_request
FROM hist GROUP BY event_id
HAVING count(*) FILTER (WHERE history = 'external') > 0 AND count(*) FILTER (WHERE history = 'externals') > 0"""

POSTING_DIRECTION_ANOMALIES_SQL = """
SELECT jenis_mutasi, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM gl_posting WHERE jenis_mutasi IS NULL OR jenis_mutasi NOT IN ('D', 'C')
GROUP BY jenis_mutasi"""

"""Reference SQL (DuckDB dialect) stating what the reconciliation queries return.

Each constant is a complete query over the six source tables registered as views
under their own names, with the default run scope.  The tests run them in
DuckDB and compare the results with the Spark jobs row for row.  JSON fields
are read with a regular expression over the raw payload (last top-level
occurrence of the key, number literals as written), independently of the
Spark implementation.
"""

from __future__ import annotations

from ledgerlink.functions.text import NA_SPELLINGS, WHITESPACE

_WS = "(" + "||".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_NA = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_SPELLINGS) + ")"


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN {_NA} THEN NULL ELSE {x} END)"


def _key(x: str) -> str:
    return f"trim({_nt(x)}, {_WS})"


def _json_field(key: str) -> str:
    token = (
        f"""regexp_extract_all(request_data, '"{key}"[ \\t\\n\\r]*:[ \\t\\n\\r]*"""
        """("(?:[^"\\\\]|\\\\.)*"|-?[0-9][0-9eE.+-]*|null|true|false|\\{|\\[)', 1)[-1]"""
    )
    return (
        f"(CASE WHEN {token} IS NULL OR {token} = 'null' THEN NULL "
        f"WHEN {token} LIKE '\"%' THEN json_extract_string({token}, '$') ELSE {token} END)"
    )


HISTORY = """
hist AS (
  SELECT 'external' AS history, event_id, request_datetime, response_datetime, request_data FROM event_history_external
  UNION ALL
  SELECT 'externals' AS history, event_id, request_datetime, response_datetime, request_data FROM event_history_externals
)"""

VALID = (
    "(json_valid(request_data) AND CASE WHEN json_valid(request_data) "
    "THEN json_type(request_data) = 'OBJECT' ELSE false END)"
)

BASE = f"""
WITH {HISTORY.strip()},
gl AS (
  SELECT j.journal_date AS JOURNALDATE, j.transaction_date AS TRANSACTION_DATE, j.userid_create AS USERID_CREATE,
         j.journal_no AS JOURNAL_NO, j.branch_code AS BRANCH_CODE, j.reference_no AS REFERENCE_NO,
         j.reference_no_fwd AS REFERENCE_NO_FWD, j.serial_no AS NOMORSERI, j.description AS JURNALDESCRIPTION,
         i.amount_debit AS AMOUNT_DEBIT, i.amount_credit AS AMOUNT_CREDIT, i.description AS DESCRIPTION
  FROM journal j JOIN journalitem i ON j.journal_no = i.fl_journal
  WHERE i.fl_account = '2110399'
    AND j.journal_date >= TIMESTAMP '2024-08-01 00:00:00' AND j.journal_date < TIMESTAMP '2024-09-01 00:00:00'
),
scope AS (
  SELECT h.history, h.event_id AS h_event_id, h.request_datetime, h.response_datetime, h.request_data,
         g.event_id, g.account_id, g.amount, g.jenis_mutasi, a.branch_code
  FROM hist h
  JOIN gl_posting g ON CAST(h.event_id AS VARCHAR) = g.event_id
  JOIN account_created a ON a.account_id = g.account_id
  WHERE a.product_id IN ('saver_wadiah_ib', 'hajj_plan')
    AND h.request_datetime BETWEEN TIMESTAMP '2024-08-01 00:00:00' AND TIMESTAMP '2024-09-01 00:00:00'
),
parsed AS (
  SELECT *, {VALID} AS valid,
         {_json_field('nomor_referensi')} AS f_ref,
         {_json_field('nomor_referensi_fwd')} AS f_fwd,
         {_json_field('keterangan')} AS f_ket
  FROM scope
),
ds AS (
  SELECT request_datetime, response_datetime, event_id, account_id, branch_code, amount, jenis_mutasi,
         f_ref AS nomor_referensi, f_fwd AS nomor_referensi_fwd, f_ket AS keterangan,
         CASE WHEN jenis_mutasi = 'D' THEN amount END AS amount_debit,
         CASE WHEN jenis_mutasi = 'C' THEN amount END AS amount_credit,
         f_ref AS REFERENCE_NO, f_fwd AS REFERENCE_NO_FWD
  FROM parsed WHERE valid
),
glk AS (
  SELECT {_key('REFERENCE_NO')} AS key, JOURNALDATE, JOURNAL_NO,
         {_nt('REFERENCE_NO_FWD')} AS fwd, {_nt('BRANCH_CODE')} AS branch, {_nt('DESCRIPTION')} AS descr,
         AMOUNT_DEBIT, AMOUNT_CREDIT
  FROM gl
),
dsk AS (
  SELECT {_key('nomor_referensi')} AS key, request_datetime, event_id,
         {_nt('nomor_referensi_fwd')} AS fwd, {_nt('branch_code')} AS branch, {_nt('keterangan')} AS descr, amount
  FROM ds
),
gl_surv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY JOURNALDATE ASC NULLS LAST, JOURNAL_NO ASC NULLS LAST,
             fwd ASC NULLS LAST, branch ASC NULLS LAST, descr ASC NULLS LAST,
             AMOUNT_DEBIT ASC NULLS LAST, AMOUNT_CREDIT ASC NULLS LAST) AS rn
    FROM glk) WHERE rn = 1
),
ds_surv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY request_datetime DESC NULLS LAST,
             fwd ASC NULLS LAST, branch ASC NULLS LAST, descr ASC NULLS LAST,
             amount ASC NULLS LAST, event_id ASC NULLS LAST) AS rn
    FROM dsk) WHERE rn = 1
),
d2g AS (
  SELECT row_number() OVER (ORDER BY d.request_datetime DESC NULLS LAST, d.key ASC NULLS LAST) AS No,
         d.key AS Nomor_Referensi, d.fwd AS Nomor_Referensi_FWD,
         CASE WHEN d.branch IS NULL THEN NULL
              WHEN length(d.branch) >= 3 THEN d.branch
              WHEN d.branch[1] IN ('+', '-') THEN d.branch[1] || lpad(d.branch[2:], 2, '0')
              ELSE lpad(d.branch, 3, '0') END AS Branch_Code,
         d.descr AS Deskripsi,
         CASE WHEN EXISTS (SELECT 1 FROM glk g WHERE g.key IS NOT DISTINCT FROM d.key) THEN 'Cocok'
              ELSE 'Tidak Cocok, Ada di Downstream namun tidak ada di GL' END AS Status_Compare,
         d.request_datetime AS sort_at
  FROM ds_surv d
),
g2d AS (
  SELECT row_number() OVER (ORDER BY g.JOURNALDATE ASC NULLS LAST, g.JOURNAL_NO ASC NULLS LAST, g.key ASC NULLS LAST) AS No,
         g.key AS Nomor_Referensi, g.fwd AS Nomor_Referensi_FWD,
         CASE WHEN g.branch IS NULL THEN NULL
              WHEN length(g.branch) >= 3 THEN g.branch
              WHEN g.branch[1] IN ('+', '-') THEN g.branch[1] || lpad(g.branch[2:], 2, '0')
              ELSE lpad(g.branch, 3, '0') END AS Branch_Code,
         g.descr AS Deskripsi,
         'Tidak Cocok, Ada di GL namun tidak ada di Downstream' AS Status_Compare,
         g.JOURNALDATE AS sort_at
  FROM gl_surv g
  WHERE NOT EXISTS (SELECT 1 FROM dsk d WHERE d.key IS NOT DISTINCT FROM g.key)
),
summary AS (
  SELECT row_number() OVER (ORDER BY side, pos) AS No, Nomor_Referensi, Status_Compare FROM (
    SELECT 0 AS side, No AS pos, Nomor_Referensi, Status_Compare FROM d2g WHERE Status_Compare <> 'Cocok'
    UNION ALL
    SELECT 1 AS side, No AS pos, Nomor_Referensi, Status_Compare FROM g2d)
)
"""

GL_EXTRACT_SQL = BASE + "SELECT * FROM gl"

DOWNSTREAM_EXTRACT_SQL = BASE + "SELECT * FROM ds"

DOWNSTREAM_TO_GL_REPORT_SQL = (
    BASE + "SELECT No, Nomor_Referensi, Nomor_Referensi_FWD, Branch_Code, Deskripsi, Status_Compare FROM d2g"
)

GL_TO_DOWNSTREAM_REPORT_SQL = (
    BASE + "SELECT No, Nomor_Referensi, Nomor_Referensi_FWD, Branch_Code, Deskripsi, Status_Compare FROM g2d"
)

MISMATCH_SUMMARY_SQL = BASE + "SELECT No, Nomor_Referensi, Status_Compare FROM summary"

def _esc(x: str) -> str:
    for search, repl in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&#x27;")):
        x = f"replace({x}, '{search}', '{repl}')"
    return x


_HTML = f"'<tr><td>' || coalesce({_esc('Nomor_Referensi')}, '') || '</td><td>' || {_esc('Status_Compare')} || '</td></tr>'"

MISMATCH_HTML_ROWS_SQL = BASE + f"SELECT No, {_HTML} AS html FROM summary"

RECONCILIATION_DIGEST_SQL = BASE + f""",
html AS (SELECT No, {_HTML} AS html FROM summary)
SELECT 'batch-0001' AS batch_id, '01-08-2024' AS period_start, '01-09-2024' AS period_end,
       (SELECT count(*) FROM summary) AS mismatch_total,
       coalesce((SELECT string_agg(html, '' ORDER BY No) FROM html),
                '<tr><td colspan="2">Tidak ada data yang tidak cocok</td></tr>') AS rows_html"""

DISTINCT_KEYS_SQL = BASE + """
SELECT DISTINCT 'gl' AS side, key FROM glk
UNION ALL
SELECT DISTINCT 'downstream' AS side, key FROM dsk"""

MATCH_STATUS_SQL = BASE + """
SELECT key,
       CASE WHEN ing AND ind THEN 'Cocok'
            WHEN ind THEN 'Tidak Cocok, Ada di Downstream namun tidak ada di GL'
            ELSE 'Tidak Cocok, Ada di GL namun tidak ada di Downstream' END AS Status_Compare
FROM (SELECT key, bool_or(side = 'gl') AS ing, bool_or(side = 'ds') AS ind
      FROM (SELECT key, 'gl' AS side FROM glk UNION ALL SELECT key, 'ds' FROM dsk) GROUP BY key)"""

KEY_DIFFERENCE_SQL = BASE + """
SELECT DISTINCT key FROM glk g WHERE NOT EXISTS (SELECT 1 FROM dsk d WHERE d.key IS NOT DISTINCT FROM g.key)"""

RECONCILIATION_COUNTS_SQL = BASE + """
SELECT (SELECT count(*) FROM glk) AS gl_rows,
       (SELECT count(*) FROM glk WHERE key IS NULL) AS gl_null_keys,
       (SELECT count(DISTINCT coalesce(key, chr(0) || 'null')) FROM glk) AS gl_distinct_keys,
       (SELECT count(*) FROM dsk) AS downstream_rows,
       (SELECT count(*) FROM dsk WHERE key IS NULL) AS downstream_null_keys,
       (SELECT count(DISTINCT coalesce(key, chr(0) || 'null')) FROM dsk) AS downstream_distinct_keys,
       (SELECT count(*) FROM dsk WHERE request_datetime = TIMESTAMP '2024-09-01 00:00:00') AS downstream_at_end"""

EXISTENCE_JOIN_SQL = BASE + """
SELECT event_id, request_datetime, key,
       EXISTS (SELECT 1 FROM glk g WHERE g.key IS NOT DISTINCT FROM d.key) AS in_gl
FROM dsk d"""

GL_ANTI_JOIN_SQL = BASE + """
SELECT JOURNAL_NO, JOURNALDATE, REFERENCE_NO, """ + _key("REFERENCE_NO") + """ AS key, DESCRIPTION
FROM gl WHERE NOT EXISTS (SELECT 1 FROM dsk d WHERE d.key IS NOT DISTINCT FROM """ + _key("gl.REFERENCE_NO") + ")"

KEEP_FIRST_PER_KEY_SQL = BASE + "SELECT key, request_datetime, fwd AS nomor_referensi_fwd, branch AS branch_code, descr AS keterangan FROM ds_surv"

SEQUENCE_NUMBER_SQL = (
    "SELECT row_number() OVER (ORDER BY request_datetime DESC NULLS LAST, key ASC NULLS LAST) AS No, key, "
    "request_datetime FROM (" + KEEP_FIRST_PER_KEY_SQL + ")"
)

NULL_KEY_ROWS_SQL = BASE + """
SELECT 'gl' AS side, CAST(JOURNAL_NO AS VARCHAR) AS id, JOURNALDATE AS at FROM gl WHERE """ + _nt("REFERENCE_NO") + """ IS NULL
UNION ALL
SELECT 'downstream', event_id, request_datetime FROM ds WHERE """ + _nt("nomor_referensi") + " IS NULL"

DAILY_RECONCILIATION_COUNTS_SQL = BASE + """
SELECT CAST(sort_at AS DATE) AS day, Status_Compare, count(*) AS keys
FROM (SELECT sort_at, Status_Compare FROM d2g UNION ALL SELECT sort_at, Status_Compare FROM g2d)
GROUP BY 1, 2"""

MISMATCH_BY_BRANCH_SQL = BASE + """
SELECT Branch_Code, count(*) FILTER (WHERE side = 'd') AS downstream_only, count(*) FILTER (WHERE side = 'g') AS gl_only
FROM (SELECT Branch_Code, 'd' AS side FROM d2g WHERE Status_Compare <> 'Cocok'
      UNION ALL SELECT Branch_Code, 'g' FROM g2d)
GROUP BY Branch_Code"""

UNMATCHED_AGING_SQL = BASE + """
SELECT Nomor_Referensi AS key, sort_at AS request_datetime,
       CAST(date_diff('day', CAST(sort_at AS DATE), DATE '2024-09-01') AS INTEGER) AS age_days
FROM d2g WHERE Status_Compare <> 'Cocok'"""

DAILY_AMOUNT_TOTALS_SQL = BASE + """
SELECT day, CAST(sum(dd) AS DECIMAL(28,2)) AS ds_debit, CAST(sum(dc) AS DECIMAL(28,2)) AS ds_credit,
       CAST(sum(gd) AS DECIMAL(28,2)) AS gl_debit, CAST(sum(gc) AS DECIMAL(28,2)) AS gl_credit
FROM (
  SELECT CAST(request_datetime AS DATE) AS day, coalesce(amount_debit, 0) AS dd, coalesce(amount_credit, 0) AS dc,
         0 AS gd, 0 AS gc FROM ds
  UNION ALL
  SELECT CAST(JOURNALDATE AS DATE), 0, 0, coalesce(AMOUNT_DEBIT, 0), coalesce(AMOUNT_CREDIT, 0) FROM gl)
GROUP BY day"""

DUPLICATE_REFERENCE_REPORT_SQL = BASE + """
SELECT side, key, rows, ids FROM (
  SELECT 'gl' AS side, key, count(*) AS rows, count(DISTINCT JOURNAL_NO) AS ids FROM glk GROUP BY key
  UNION ALL
  SELECT 'downstream', key, count(*), count(DISTINCT event_id) FROM dsk GROUP BY key)
WHERE rows >= 2"""

RETRIED_REQUESTS_SQL = BASE + """
SELECT key, count(DISTINCT event_id) AS events, min(request_datetime) AS first_request, max(request_datetime) AS last_request
FROM dsk WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT event_id) >= 2"""

FORWARD_REFERENCE_CROSSCHECK_SQL = BASE + """
SELECT d.Nomor_Referensi AS key, trim(d.Nomor_Referensi_FWD, """ + _WS + """) AS downstream_fwd,
       trim(g.fwd, """ + _WS + """) AS gl_fwd
FROM d2g d JOIN gl_surv g ON g.key IS NOT DISTINCT FROM d.Nomor_Referensi
WHERE d.Status_Compare = 'Cocok'
  AND trim(d.Nomor_Referensi_FWD, """ + _WS + """) IS DISTINCT FROM trim(g.fwd, """ + _WS + ")"

MATCHED_AMOUNT_DIFFERENCES_SQL = BASE + """
SELECT d.key, d.amount AS downstream_amount,
       CAST(coalesce(g.AMOUNT_DEBIT, 0) + coalesce(g.AMOUNT_CREDIT, 0) AS DECIMAL(19,2)) AS gl_amount,
       CAST(d.amount - (coalesce(g.AMOUNT_DEBIT, 0) + coalesce(g.AMOUNT_CREDIT, 0)) AS DECIMAL(20,2)) AS difference
FROM ds_surv d JOIN gl_surv g ON g.key IS NOT DISTINCT FROM d.key
WHERE d.amount IS NULL OR d.amount <> coalesce(g.AMOUNT_DEBIT, 0) + coalesce(g.AMOUNT_CREDIT, 0)"""

LATE_POSTINGS_SQL = BASE + """
SELECT j.journal_no AS JOURNAL_NO, """ + _key("j.reference_no") + """ AS key, j.transaction_date AS TRANSACTION_DATE,
       j.journal_date AS JOURNALDATE, CAST(date_diff('day', CAST(j.transaction_date AS DATE), CAST(j.journal_date AS DATE)) AS INTEGER) AS days_late,
       EXISTS (SELECT 1 FROM dsk d WHERE d.key IS NOT DISTINCT FROM """ + _key("j.reference_no") + """)
         AND NOT EXISTS (SELECT 1 FROM glk g WHERE g.key IS NOT DISTINCT FROM """ + _key("j.reference_no") + """) AS explains_break
FROM journal j JOIN journalitem i ON j.journal_no = i.fl_journal
WHERE i.fl_account = '2110399'
  AND j.transaction_date >= TIMESTAMP '2024-08-01 00:00:00' AND j.transaction_date < TIMESTAMP '2024-09-01 00:00:00'
  AND j.journal_date >= TIMESTAMP '2024-09-01 00:00:00'"""

DOUBLE_POSTED_LINES_SQL = """
SELECT fl_journal, fl_account, amount_debit, amount_credit, description, count(*) AS copies
FROM journalitem GROUP BY ALL HAVING count(*) > 1"""

BREAK_EXPOSURE_SQL = BASE + """
SELECT day, Status_Compare, count(*) AS keys, CAST(sum(amt) AS DECIMAL(28,2)) AS amount FROM (
  SELECT CAST(d.request_datetime AS DATE) AS day, 'Tidak Cocok, Ada di Downstream namun tidak ada di GL' AS Status_Compare,
         coalesce(d.amount, 0) AS amt
  FROM ds_surv d WHERE NOT EXISTS (SELECT 1 FROM glk g WHERE g.key IS NOT DISTINCT FROM d.key)
  UNION ALL
  SELECT CAST(g.JOURNALDATE AS DATE), 'Tidak Cocok, Ada di GL namun tidak ada di Downstream',
         coalesce(g.AMOUNT_DEBIT, 0) + coalesce(g.AMOUNT_CREDIT, 0)
  FROM gl_surv g WHERE NOT EXISTS (SELECT 1 FROM dsk d WHERE d.key IS NOT DISTINCT FROM g.key))
GROUP BY day, Status_Compare"""

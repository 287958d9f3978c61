"""Reference SQL (DuckDB dialect) for the jobs that explain and correct breaks.

Like ``reconcile_sql``: complete queries over the six source tables with the default run scope, which
the tests compare with the Spark jobs row for row.
"""

from __future__ import annotations

from ledgerlink.plans.reconcile_sql import _WS, BASE, HISTORY, VALID, _json_field, _key

_DS_ONLY = "Tidak Cocok, Ada di Downstream namun tidak ada di GL"
_GL_ONLY = "Tidak Cocok, Ada di GL namun tidak ada di Downstream"

_EVIDENCE = BASE + f""",
missing AS (SELECT DISTINCT key FROM dsk WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM glk WHERE key IS NOT NULL)),
unknown AS (SELECT DISTINCT key FROM glk WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM dsk WHERE key IS NOT NULL)),
described AS (
  SELECT DISTINCT w.JOURNAL_NO AS journal_no, w.key AS gl_key, m.key AS downstream_key
  FROM (SELECT JOURNAL_NO, {_key('REFERENCE_NO')} AS key, unnest(string_split(translate(DESCRIPTION, {_WS}, repeat(' ', length({_WS}))), ' ')) AS word FROM gl) w
  JOIN missing m ON m.key = w.word AND w.word <> ''
  WHERE w.key IS NULL OR w.key IN (SELECT key FROM unknown)
)
"""

DESCRIBED_REFERENCES_SQL = _EVIDENCE + "SELECT * FROM described"

SWAPPED_DIGIT_REFERENCES_SQL = _EVIDENCE + """
SELECT DISTINCT g.key AS gl_key, d.key AS downstream_key, CAST(d.request_datetime AS DATE) AS day, CAST(d.amount AS DECIMAL(19,2)) AS amount,
       g.key IN (SELECT key FROM dsk WHERE key IS NOT NULL) AS gl_matched
FROM (SELECT * FROM dsk WHERE key IN (SELECT key FROM missing)) d
JOIN (SELECT glk.*, TRANSACTION_DATE FROM glk JOIN gl USING (JOURNAL_NO, JOURNALDATE)) g
  ON CAST(d.request_datetime AS DATE) = CAST(g.TRANSACTION_DATE AS DATE)
 AND d.amount = coalesce(g.AMOUNT_DEBIT, 0) + coalesce(g.AMOUNT_CREDIT, 0)
 AND length(d.key) = length(g.key) AND d.key <> g.key
WHERE len(list_filter(range(1, length(d.key) + 1), lambda i: d.key[i] <> g.key[i])) = 2
  AND len(list_filter(range(1, length(d.key) + 1), lambda i: d.key[i] <> g.key[i] AND NOT (d.key[i] BETWEEN '0' AND '9'))) = 0
  AND list_sort(string_split(d.key, '')) = list_sort(string_split(g.key, ''))"""

_FOLD = f"upper(regexp_replace(translate({{0}}, {_WS}, repeat(' ', length({_WS}))), ' ', '', 'g'))"

BREAK_CAUSES_SQL = _EVIDENCE + f""",
all_gl AS (SELECT {_key('reference_no')} AS key, bool_or(fl_account = '2110399') AS ours FROM journal JOIN journalitem ON journal_no = fl_journal GROUP BY 1),
all_ds AS (
  SELECT {_key(_json_field('nomor_referensi'))} AS key, bool_or(coalesce(product_id IN ('saver_wadiah_ib', 'hajj_plan'), false)) AS ours
  FROM hist h JOIN gl_posting g ON CAST(h.event_id AS VARCHAR) = g.event_id JOIN account_created a ON a.account_id = g.account_id
  WHERE {VALID} GROUP BY 1),
near AS (
  SELECT m.key AS downstream_key, u.key AS gl_key FROM missing m, unknown u
  WHERE {_FOLD.format('m.key')} = {_FOLD.format('u.key')}
     OR (length(m.key) = length(u.key) AND len(list_filter(range(1, length(m.key)), lambda i: m.key[:i-1] || m.key[i+1] || m.key[i] || m.key[i+2:] = u.key)) > 0))
SELECT s.Nomor_Referensi AS key, Status_Compare,
       CASE WHEN coalesce(s.Nomor_Referensi, '') = '' THEN 'no_reference'
            WHEN o.ours THEN 'other_period'
            WHEN o.key IS NOT NULL THEN 'other_scope'
            WHEN s.Nomor_Referensi IN (SELECT CASE WHEN Status_Compare = '{_DS_ONLY}' THEN downstream_key ELSE gl_key END FROM near) THEN 'mistyped'
            WHEN s.Nomor_Referensi IN (SELECT CASE WHEN Status_Compare = '{_DS_ONLY}' THEN downstream_key ELSE gl_key END FROM described) THEN 'in_description'
            ELSE 'unexplained' END AS cause
FROM summary s LEFT JOIN (SELECT *, '{_DS_ONLY}' AS side FROM all_gl UNION ALL SELECT *, '{_GL_ONLY}' FROM all_ds) o
  ON o.side = s.Status_Compare AND o.key = s.Nomor_Referensi"""

UNMATCHED_ROWS_SQL = BASE + f"""
SELECT key, '{_DS_ONLY}' AS Status_Compare, count(*) AS rows FROM dsk WHERE NOT EXISTS (SELECT 1 FROM glk WHERE glk.key = dsk.key) GROUP BY key
UNION ALL
SELECT key, '{_GL_ONLY}', count(*) FROM glk WHERE NOT EXISTS (SELECT 1 FROM dsk WHERE dsk.key = glk.key) GROUP BY key"""

# The value of the last top-level "nominal" as written, its text if it has any, and the amount.
_TOKEN = ("""regexp_extract_all(request_data, '"nominal"[ \\t\\n\\r]*:[ \\t\\n\\r]*"""
          """("(?:[^"\\\\]|\\\\.)*"|-?[0-9][0-9eE.+-]*|null|true|false|\\{|\\[)', 1)[-1]""")
_TEXT = f"trim(replace(replace(json_extract_string({_TOKEN}, '$'), '.', ''), ',', '.'), {_WS})"
_REQUESTS = f"""
WITH {HISTORY.strip()},
requests AS (
  SELECT event_id, request_datetime, coalesce({_TOKEN}, 'null') <> 'null' AS present,
         coalesce(CASE WHEN {_TOKEN} LIKE '"%' THEN
                         CASE WHEN regexp_full_match({_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({_TEXT} AS DECIMAL(38,2)) END
                       WHEN regexp_matches({_TOKEN}, '^-?[0-9]') THEN TRY_CAST({_TOKEN} AS DECIMAL(38,2)) END, 0) AS nominal
  FROM hist WHERE {VALID})
"""

FEE_LEG_POSTINGS_SQL = _REQUESTS + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY request_datetime DESC, nominal) AS rn FROM requests) WHERE rn = 1)
SELECT l.event_id, count(*) AS postings, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_amount, any_value(nominal) AS nominal,
       CAST(sum(coalesce(amount, 0)) - any_value(nominal) AS DECIMAL(38,2)) AS difference,
       sum(coalesce(amount, 0)) = any_value(nominal) AS adds_up, coalesce(bool_or(amount = nominal), false) AS principal_found
FROM latest l JOIN (SELECT DISTINCT * FROM gl_posting) p ON CAST(l.event_id AS VARCHAR) = p.event_id
GROUP BY l.event_id HAVING count(*) >= 2"""

NOMINAL_AMOUNT_CHECK_SQL = _REQUESTS + """
SELECT product_id, CAST(request_datetime AS DATE) AS day, count(*) AS postings, count(*) FILTER (WHERE amount IS DISTINCT FROM nominal) AS differing,
       count(*) FILTER (WHERE amount IS DISTINCT FROM nominal AND NOT present) AS without_nominal,
       CAST(coalesce(sum(coalesce(amount, 0) - nominal) FILTER (WHERE amount IS DISTINCT FROM nominal), 0) AS DECIMAL(38,2)) AS difference
FROM requests r JOIN gl_posting p ON CAST(r.event_id AS VARCHAR) = p.event_id JOIN account_created a USING (account_id)
GROUP BY 1, 2"""

REVERSED_REFERENCES_SQL = f"""
WITH {HISTORY.strip()},
lines AS (SELECT {_key('reference_no')} AS key, journal_no, coalesce(amount_debit, 0) AS d, coalesce(amount_credit, 0) AS c
          FROM journal JOIN journalitem ON journal_no = fl_journal WHERE fl_account = '2110399'),
requested AS (SELECT {_key(_json_field('nomor_referensi'))} AS key FROM hist h
              JOIN gl_posting g ON CAST(h.event_id AS VARCHAR) = g.event_id JOIN account_created a ON a.account_id = g.account_id
              WHERE product_id IN ('saver_wadiah_ib', 'hajj_plan') AND {VALID})
SELECT key, count(DISTINCT journal_no) AS journals, CAST(sum(d) AS DECIMAL(28,2)) AS debit, CAST(sum(c) AS DECIMAL(28,2)) AS credit,
       CAST(sum(d) - sum(c) AS DECIMAL(29,2)) AS net, sum(d) = sum(c) AS cancelled,
       key IN (SELECT key FROM requested WHERE key IS NOT NULL) AS in_downstream
FROM lines WHERE key IS NOT NULL GROUP BY key HAVING bool_or(d <> 0) AND bool_or(c <> 0)"""

FORWARD_REFERENCE_MATCHES_SQL = _EVIDENCE + f"""
SELECT d.fwd AS forward_reference, d.key AS downstream_key, g.key AS gl_key, count(DISTINCT d.event_id) AS events, count(DISTINCT g.JOURNAL_NO) AS journals
FROM (SELECT * REPLACE (trim(fwd, {_WS}) AS fwd) FROM dsk WHERE coalesce(key, '') = '' OR key IN (SELECT key FROM missing)) d
JOIN (SELECT * REPLACE (trim(fwd, {_WS}) AS fwd) FROM glk WHERE coalesce(key, '') = '' OR key IN (SELECT key FROM unknown)) g ON d.fwd = g.fwd AND d.fwd <> ''
GROUP BY ALL"""

SETTLEMENT_ACCOUNTS_SQL = f"""
WITH {HISTORY.strip()},
p AS (SELECT DISTINCT product_id, {_key(_json_field('nomor_referensi'))} AS key FROM hist h
      JOIN gl_posting g ON CAST(h.event_id AS VARCHAR) = g.event_id JOIN account_created a ON a.account_id = g.account_id WHERE {VALID} AND product_id IS NOT NULL),
l AS (SELECT DISTINCT fl_account, {_key('reference_no')} AS key FROM journal JOIN journalitem ON journal_no = fl_journal),
s AS (SELECT product_id, fl_account, count(*) AS n FROM p JOIN l USING (key) WHERE key <> '' GROUP BY ALL)
SELECT product_id, fl_account, coalesce(n, 0) AS shared_keys, (SELECT count(*) FROM p WHERE key <> '' AND p.product_id = a.product_id) AS product_keys,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY n DESC, fl_account) AS INTEGER) AS rank
FROM (SELECT DISTINCT product_id FROM account_created WHERE product_id IS NOT NULL) a LEFT JOIN s USING (product_id)"""

# The same comparison over all dates.
_EVER = BASE.replace("AND j.journal_date >= TIMESTAMP '2024-08-01 00:00:00' AND j.journal_date < TIMESTAMP '2024-09-01 00:00:00'", "").replace(
    "AND h.request_datetime BETWEEN TIMESTAMP '2024-08-01 00:00:00' AND TIMESTAMP '2024-09-01 00:00:00'", "")

DAILY_OPEN_BACKLOG_SQL = _EVER + """,
k AS (SELECT coalesce(d.key, g.key) AS key, r, p FROM (SELECT key, min(CAST(request_datetime AS DATE)) AS r FROM dsk WHERE key IS NOT NULL GROUP BY key) d
      FULL JOIN (SELECT key, min(CAST(JOURNALDATE AS DATE)) AS p FROM glk WHERE key IS NOT NULL GROUP BY key) g ON d.key = g.key),
days AS (SELECT r AS day FROM k WHERE r IS NOT NULL UNION SELECT p FROM k WHERE p IS NOT NULL)
SELECT day, count(*) FILTER (WHERE r <= day AND (p IS NULL OR p > day)) AS awaiting_ledger, count(*) FILTER (WHERE p <= day AND (r IS NULL OR r > day)) AS awaiting_downstream,
       count(*) FILTER (WHERE least(r, p) = day AND r IS DISTINCT FROM p) AS opened, count(*) FILTER (WHERE greatest(r, p) = day AND r < p OR greatest(r, p) = day AND p < r) AS cleared
FROM days, k GROUP BY day"""

REFERENCE_REGISTER_SQL = _EVER + f"""
SELECT coalesce(d.key, g.key) AS key,
       CASE WHEN d.here IS NULL THEN '{_GL_ONLY}' WHEN g.here THEN 'Cocok' ELSE '{_DS_ONLY}' END AS Status_Compare,
       d.request_datetime, d.fwd AS nomor_referensi_fwd, d.branch AS branch_code, d.descr AS keterangan, g.JOURNALDATE AS journal_date, g.JOURNAL_NO AS journal_no
FROM (SELECT *, true AS here FROM ds_surv) d FULL JOIN (SELECT *, true AS here FROM gl_surv) g ON d.key IS NOT DISTINCT FROM g.key"""

TWO_SIDED_STATUS_SQL = BASE + f"""
SELECT coalesce(d.key, g.key) AS key,
       CASE WHEN first_request IS NULL THEN '{_GL_ONLY}' WHEN first_posted IS NULL THEN '{_DS_ONLY}' ELSE 'Cocok' END AS Status_Compare, first_request, first_posted
FROM (SELECT key, min(request_datetime) AS first_request FROM dsk GROUP BY key) d
FULL JOIN (SELECT key, min(JOURNALDATE) AS first_posted FROM glk GROUP BY key) g ON d.key IS NOT DISTINCT FROM g.key"""

"""ledgerlink: ledger reconciliation on Spark.

Given a general ledger (GL) and the postings and request history of a downstream
transaction system, ledgerlink extracts a period from each side, normalises the
transaction references, and reports which references match and which exist on
only one side.  Every step is a DataFrame-in, DataFrame-out function built from
Spark's own expressions, so the same code runs over parquet, CSV or JDBC inputs
on a laptop or a cluster.

Sub-packages:

* ``functions`` -- column expressions (key normalisation, null spellings, JSON
  fields, amounts, branch padding, HTML escaping, date formats).
* ``sources``   -- table loading, staged CSV, report CSV and JDBC readers.
* ``operators`` -- filters, joins, de-duplication, gap-free numbering, the
  key comparison, approximate statistics and graph components.
* ``plans``     -- the reconciliation pipelines and the analyses built on them.
* ``streaming`` -- Structured Streaming versions of the extract and checks.
"""

from ledgerlink.config import ReconParams, Status

__all__ = ["ReconParams", "Status"]

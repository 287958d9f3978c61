"""Run one reconciliation batch from the command line.

    python -m ledgerlink --tables /data/recon --root /shared/recon \
        --start 2024-08-01 --end 2024-09-01 --account 2110399 \
        --products saver_wadiah_ib hajj_plan --batch-id batch-0001

Tables are read from ``<tables>/<name>.parquet``, or over JDBC with --database.  The ledger may live
in a database of its own (--gl-database).  Both name JSON files with the fields of
``sources.jdbc.Database``: url, options such as driver, user and password, and table names.
Outputs go under
``<root>/<batch-id>/``.  Each run gets a new batch id; give one to resume a stopped batch.
"""

from __future__ import annotations

import argparse
import json
import uuid

from ledgerlink.config import ReconParams
from ledgerlink.plans.batch import reconcile_batch
from ledgerlink.session import build_session
from ledgerlink.sources.jdbc import Database, read_databases
from ledgerlink.sources.tables import load_sources


def _database(path: str) -> Database:
    with open(path, encoding="utf-8") as f:
        return Database(**json.load(f))


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="ledgerlink", description="Reconcile a GL period against downstream postings.")
    p.add_argument("--tables", help="folder holding <table>.parquet for the six source tables")
    p.add_argument("--database", help="JSON file that describes the database to read from instead")
    p.add_argument("--gl-database", help="JSON file that describes the database of the ledger tables")
    p.add_argument("--root", required=True, help="shared folder for staged extracts, reports and summaries")
    p.add_argument("--start", default="2024-08-01")
    p.add_argument("--end", default="2024-09-01")
    p.add_argument("--account", default="2110399")
    p.add_argument("--products", nargs="+", default=["saver_wadiah_ib", "hajj_plan"])
    p.add_argument("--batch-id", default=None)
    p.add_argument("--skip-if-downstream-empty", action="store_true")
    args = p.parse_args(argv)
    if not (args.tables or args.database):
        p.error("give --tables or --database")

    spark = build_session()
    if args.database:
        downstream = _database(args.database)
        gl = _database(args.gl_database) if args.gl_database else downstream
        src = read_databases(spark, gl, downstream)
    else:
        src = load_sources(spark, args.tables)
    params = ReconParams(start=args.start, end=args.end, account=args.account, products=tuple(args.products),
                         batch_id=args.batch_id or f"batch-{uuid.uuid4().hex}")
    counts = reconcile_batch(spark, src, params, args.root, args.skip_if_downstream_empty).first()
    print(json.dumps(counts.asDict()))


if __name__ == "__main__":
    main()

"""JDBC reads against an embedded in-memory Derby database inside the Spark JVM."""

from __future__ import annotations

import collections
import datetime
import json
import uuid

import pytest
from ledgerlink.plans import extract

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_command_line_batch(spark, sf0001, scratch, capsys):
    from ledgerlink.__main__ import main

    main(["--tables", sf0001, "--root", scratch])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["batch_id"].startswith("batch-")
    assert counts["matched"] + counts["downstream_only"] == counts["downstream_to_gl_rows"]

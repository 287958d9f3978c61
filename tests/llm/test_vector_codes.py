"""Vector codes against plain product quantisation in whole numbers."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlink.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + rng.normal(size=8) / 4).astype("f4").tolist(), i % 4 if i % 7 else None) for i in range(700)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(300)]  # one very common vector
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 7, 1), (2002, [float("nan")] + [0.5] * 7, 2), (2003, [float("-inf")] * 8, None)]
    return [(*r, "x", "y") for r in rows]


def _plain(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int).reshape(len(rows), parts, -1)
    books = points[:entries].copy()
    for last in [False] * rounds + [True]:
        away = ((points[:, None] - books) ** 2).sum(axis=3)
        names, least = away.argmin(axis=1), away.min(axis=1).sum(axis=1)
        for part, entry in np.ndindex(parts, len(books)):
            mine = points[names[:, part] == entry, part]
            if len(mine) and not last:
                books[entry, part] = [int(total) // len(mine) for total in mine.sum(axis=0)]
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).reshape(-1))).encode()).hexdigest()
    by_label = defaultdict(int)
    for r, error in zip(rows, least):
        by_label[r[2]] += int(error)
    return {r[0]: ("".join(f"{n:02x}" for n in code), int(error), by_label[r[2]], digest) for r, code, error in zip(rows, names, least)}


@pytest.mark.parametrize("entries", [16, 2000])
def test_codes_are_those_of_plain_arithmetic(spark, entries, monkeypatch):
    monkeypatch.setattr(vector_codes, "VECTORS_PER_CHUNK", 150)
    rows, entries = _vectors(), min(entries, 256)
    coded = vector_codes.add_label_errors(vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries))
    found = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in coded.collect()}
    assert found == _plain(rows, 4, entries, 2)


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-300, 300, (8000, 3)), rng.integers(-300, 300, (40, 3))
    blocks = vector_codes.FlatBlocks.sort(points)
    sizes, listed = blocks.shortlists(entries)
    away = ((points[blocks.order][:, None] - entries) ** 2).sum(axis=2)
    assert sizes.mean() < 20
    for i in range(len(points)):
        block = i // vector_codes.BLOCK
        assert set(np.flatnonzero(away[i] == away[i].min())) <= set(listed[block, :sizes[block]])


def test_neighbours_on_the_curve_are_neighbours():
    grid = np.array(list(np.ndindex(8, 8, 8)))
    walk = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_few_or_no_vectors(spark):
    rows = [(2, [1.0, -0.001], None, "", ""), (1, [0.0, 0.0], 3, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    coded = {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.compress(table, parts=2).collect()}
    assert coded == {1: ("0000", 0), 2: ("0101", 0)}
    assert vector_codes.add_label_errors(vector_codes.compress(table.limit(0))).collect() == []


def test_vectors_of_different_lengths_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "", ""), (2, [1.0, 2.0, 3.0, 4.0], 1, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(table, parts=2)

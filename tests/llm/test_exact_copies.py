"""Exact copies against plain grouping, and the hash function by its properties."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from ledgerlink.llm import copies


def _groups(corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        groups[text or ""].append(doc_id)
    return groups


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hash_gives_each_digest_its_own_slot():
    for n in (0, 1, 2, 777, 20_000):
        digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(n)), np.uint8).reshape(-1, 32)
        sizes, bits = copies.build_hash(digests)
        assert sorted(copies.find_slots(digests, sizes, bits)) == list(range(n))
        assert len(bits) < 6 * n + 200


def test_the_largest_id_of_equal_texts_stays(documents, corpus, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_PART", 20)  # many parts, and the part of the commonest text in shares
    monkeypatch.setattr(copies, "ROWS_PER_SHARE", 3)
    rows = copies.find_copies(documents).collect()
    groups = _groups(corpus)
    assert len(rows) == len(corpus)
    found = defaultdict(list)
    for r in rows:
        found[r["text_sha256"]].append(r)
    assert set(found) == {_digest(text) for text in groups}
    for text, ids in groups.items():
        group = found[_digest(text)]
        largest = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in group)
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(largest, len(ids))}
        assert [r["doc_id"] for r in group if r["kept"]] == [largest]


def test_texts_known_from_earlier_documents_go(spark):
    old = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "doc_id long, text string")
    new = spark.createDataFrame([(5, "a"), (6, "c"), (7, "c"), (8, ""), (9, "d")], "doc_id long, text string")
    history = copies.index_digests(copies.digest_documents(old))
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in copies.find_copies(new, history).collect()}
    assert rows == {5: (2, 2, False), 6: (7, 2, False), 7: (7, 2, True), 8: (4, 1, False), 9: (9, 1, True)}


def test_no_documents(no_documents):
    assert copies.find_copies(no_documents).collect() == []

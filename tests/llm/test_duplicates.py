"""Near duplicates, repeated passages and repeated lines against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import lines, passages, similar
from ledgerlink.llm.words import mix

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Nine words; the middle five have so small a hash that windows around them gather there.
SHARED = "river cloud north sun star wood bird rain rain"


def groups_by_brute_force(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [512, 4])
def test_similar_groups(documents, corpus, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)  # small blocks: every large region is cut
    got = Counter(tuple(r) for r in similar.group_similar(documents, 4, 85).collect())
    assert got == groups_by_brute_force(corpus, 4, 85)


def test_regions_lose_no_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**40, 200)
    sets = [np.unique(np.where(rng.random(200) < 0.06, rng.integers(0, 2**40, 200), base)) for _ in range(40)]
    links = similar.link_sets(np.arange(40), sets, np.ones(40, bool), 85)
    group = list(range(40))
    for a, b in links.tolist():
        group = [group[a] if g == group[b] else g for g in group]
    for i in range(40):
        for j in range(i):
            overlap = len(np.intersect1d(sets[i], sets[j]))
            assert group[i] == group[j] or 100 * overlap < 85 * (len(sets[i]) + len(sets[j]) - overlap)


def test_repeated_passages(documents, corpus):
    words = [WORD.findall(r[1] or "") for r in corpus]
    order = [-1 if r[0] is None else r[0] for r in corpus]
    first = {}
    for i, w in zip(order, words):
        for k in range(len(w) - 19):
            key = tuple(w[k:k + 20])
            first[key] = min(first.get(key, (i, k)), (i, k))
    expected = Counter()
    for row, i, w in zip(corpus, order, words):
        gone = set()
        for k in range(len(w) - 19):
            if first[tuple(w[k:k + 20])] != (i, k):
                gone.update(range(k, k + 20))
        expected[(row[0], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    assert Counter(tuple(r) for r in passages.remove_repeats(documents).collect()) == expected


@pytest.mark.parametrize("common", [passages.COMMON_ANCHORS, 0])
def test_different_text_around_a_shared_passage_stays(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON_ANCHORS", common)
    around = [F.hex(F.xxhash64("id", F.lit(i))) for i in range(11)]
    texts = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *around, F.lit(SHARED)).alias("text"))
    assert passages.remove_repeats(texts).agg(F.sum("n_removed")).first()[0] == 0


def _different_bits(one, other):
    block, _, _ = lines.normalised_lines(pa.array([one, other]))
    a, b = lines.simhash(block.hash, block.first[:-1], block.counts)
    return int(np.bitwise_count(a ^ b))


def test_fingerprints_take_the_majority_of_each_bit():
    rng = np.random.default_rng(7)
    words, count = rng.integers(0, 2**63, 3000).astype(np.uint64), np.array([1, 2, 7, 255, 256, 900])
    first = np.array([5, 0, 40, 100, 101, 2000])
    bits = np.unpackbits(mix(words).view(np.uint8).reshape(-1, 8), axis=1).astype(int)
    expected = [np.packbits(2 * bits[a:a + n].sum(axis=0) > n).view(np.uint64)[0] for a, n in zip(first, count)]
    assert lines.simhash(words, first, count).tolist() == expected


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank " * 4
    near = next(x for w in line.split() for x in [line.replace(w, w + "s", 1)] if 0 < _different_bits(line, x) <= lines.DIFFERENT_BITS)
    rows = [(2, f"{line}\nonly here, once and for all\nshort"), (1, f"short\n{near}"), (3, line.upper() + "!"), (4, None), (5, ""), (None, "a b c d e f"),
            (6, "A b, c d e f?\nkept"), (7, f"{line}\n{line}"), (7, f"{line}\n{line}")]
    got = {(r["doc_id"], r["text"], r["n_lines"], r["n_removed"], r["gone"]) for r in
           lines.remove_repeated_lines(spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, gone int")).collect()}
    assert got == {
        (1, f"short\n{near}", 2, 0, 9), (2, "only here, once and for all\nshort", 3, 1, 9), (3, "", 1, 1, 9), (4, None, 0, 0, 9), (5, "", 1, 0, 9),
        (None, "a b c d e f", 1, 0, 9), (6, "kept", 2, 1, 9), (7, "", 2, 2, 9)}


def test_long_lines_without_spaces_are_compared(spark):
    chinese, thai, short = "今天天气很好我们一起去公园散步吧", "วันนี้อากาศดีมากเราไปเดินเล่นกันเถอะ", "阅读更多"
    text = "\n".join([chinese, thai, short])
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{short}\nkept")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(docs).collect()} == {1: text, 2: short, 3: f"{short}\nkept"}


def test_characters_without_spaces_are_fingerprinted_in_pairs():
    block, _, _ = lines.normalised_lines(pa.array(["ab 天气好", "好", "née “x” 𠀀𠀁"]))
    units, first, length = lines.line_units(block)
    assert first.tolist() == [0, 5, 7, 12] and length.tolist() == [3, 1, 4]
    assert units[2] == lines.normalised_lines(pa.array(["天气"]))[0].hash[0]


def test_edit_distance():
    for one, other, expected in (("", "", 0), ("abc", "", 3), ("kitten", "sitting", 3), ("aaa", "aa", 1), ("née x", "nee y", 2), ("ab", "ba", 2)):
        assert lines.edit_distance(one, other) == lines.edit_distance(other, one) == expected


def test_edits_above_the_allowed_number_stay_above_it():
    for one, other, edits in (("kitten", "sitting", 3), ("abcdef", "fedcba", 6), ("a" * 200, "b" * 150, 200), ("", "abc", 3)):
        for enough in range(edits + 2):
            assert (lines.edit_distance(one, other, enough) <= enough) == (edits <= enough)


def test_similar_texts_are_those_with_few_edits():
    rng = random.Random(1)
    signs = lambda n: "".join(rng.choice("ab c") for _ in range(n))
    for _ in range(3000):
        one = signs(rng.randint(0, 70))
        other = "".join(signs(1) if rng.random() < 0.2 else x for x in one)[rng.randint(0, 4):] + signs(rng.randint(0, 5))
        longest = max(len(one), len(other))
        assert lines.is_similar(one, other, 80) == (lines.edit_distance(one, other) <= longest * 20 // 100)


@pytest.mark.parametrize("percent", [0, 50, 80, 95, 100])
def test_many_pairs_are_compared_as_one_by_one(monkeypatch, percent):
    monkeypatch.setattr(lines, "STRIPS", 200)  # several groups
    rng = random.Random(percent)
    pairs = [("", ""), ("", "abc"), ("a" * 64, "a" * 64), ("a" * 65, "a" * 64 + "b"), ("x y " * 600, "x y " * 590)]
    for signs in ("ab c", "ab cé", "a ’\u0119\u0219天"):  # the last ones share their last byte
        for longest in (12, 70, 400):
            for _ in range(60):
                one = "".join(rng.choice(signs) for _ in range(rng.randint(0, longest)))
                rate = rng.random() * 0.6
                pairs.append((one, "".join(rng.choice(signs) if rng.random() < rate else x for x in one)[rng.randint(0, 9):]))
    expected = [lines.edit_distance(one, other) <= max(len(one), len(other)) * (100 - percent) // 100 for one, other in pairs]
    assert lines.similar_pairs(*map(list, zip(*pairs)), percent).tolist() == expected
    assert lines.similar_pairs([], [], percent).tolist() == []


def test_ordinary_lines_are_not_compared_one_by_one(monkeypatch):
    monkeypatch.setattr(lines, "is_similar", None)
    one = "the quick brown fox jumps over the lazy dog"
    assert lines.similar_pairs([one, one], [one + "s", one[::-1]], 80).tolist() == [True, False]


def test_line_sizes_count_normalised_characters():
    block, _, _ = lines.normalised_lines(pa.array(["Née, x!\n\n  a  b ", "", "ß"]))
    assert lines.line_sizes(block).tolist() == [5, 0, 3, 0, 1]


def _changed_lines(shortest, longest, rate):
    """Pairs of a made-up line and the same with some words replaced, dropped or added, at least 80% alike."""
    rng = random.Random(longest)
    word = lambda: "".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8)))
    while True:
        words = [word() for _ in range(rng.randint(shortest, longest))]
        other = [x for w in words for x in ([w] if rng.random() > rate else rng.choice([[word()], [], [w, word()]]))]
        one, other = " ".join(words), " ".join(other)
        if one != other and lines.edit_distance(one, other) * 5 <= max(len(one), len(other)):
            yield one, other


@pytest.mark.parametrize("shortest, longest", [(8, 20), (21, 50), (51, 100), (101, 300)])
def test_most_lines_that_are_80_percent_alike_are_found(spark, shortest, longest):
    pairs = list(islice(_changed_lines(shortest, longest, 0.07), 400))
    docs = spark.createDataFrame([(2 * i + k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)], "doc_id long, text string")
    removed = {r["doc_id"] for r in lines.remove_repeated_lines(docs).where("n_removed > 0").collect()}
    assert all(i % 2 for i in removed) and len(removed) >= 0.9 * len(pairs)


def test_lines_that_differ_in_one_word_share_a_block():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8)))
    texts = []
    for n in [*range(5, 120), 500, 3000]:
        words = [word() for _ in range(n)]
        texts += [" ".join(words), " ".join([*words[:n // 3], word(), *words[n // 3 + 1:]])]
    block, _, _ = lines.normalised_lines(pa.array(texts))
    line, keys = lines.block_keys(block.hash, block.first[:-1], block.counts)
    blocks = [set(keys[line == i].tolist()) for i in range(len(texts))]
    assert all(blocks[i] & blocks[i + 1] for i in range(0, len(texts), 2))


def test_pairs_of_a_block_connect_all_close_lines():
    rng = np.random.default_rng(2)
    join, line = rng.integers(0, 5, 300), np.arange(300)
    prints = rng.integers(0, 2**63, 4)[rng.integers(0, 4, 300)] ^ (1 << rng.integers(0, 60, 300))
    size = np.full(300, 50, np.int32)

    def groups(a, b):
        label = line.copy()
        for x, y in zip(a, b):
            label[label == label[x]] = label[y]
        return {frozenset(np.flatnonzero(label == x).tolist()) for x in label}

    some, every = (lines.close_pairs(join, line, prints, size, line, 80, connect) for connect in (True, False))
    close = [(i, j) for i in range(300) for j in range(i) if join[i] == join[j] and int(prints[i] ^ prints[j]).bit_count() <= lines.DIFFERENT_BITS]
    assert {(int(b), int(a)) for a, b in zip(*every)} == set(close)
    assert len(some[0]) < 300 and groups(*some) == groups(*zip(*close))


def test_empty_tables(no_documents):
    assert similar.group_similar(no_documents).count() == 0
    assert passages.remove_repeats(no_documents).count() == 0
    assert lines.remove_repeated_lines(no_documents).count() == 0

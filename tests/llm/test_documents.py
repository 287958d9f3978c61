"""Packing, quality rules, language, scores and benchmark passages."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import decontamination, language, packing, pseudo_likelihood, quality


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_complete_and_gapless(documents, corpus, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, size = Tokenizer.from_file(tokenizer_file), 256
    expected = Counter()
    for doc_id, text, *_ in corpus:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece in range(-(-len(ids) // size)):
            part = ids[piece * size:(piece + 1) * size]
            expected[(doc_id, piece, piece * size, len(part), zlib.crc32(part))] += 1
    rows = packing.pack(documents, tokenizer_file, size).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // size)


@pytest.mark.parametrize("bits", [6, 17, 21])
def test_cached_ids_are_the_tokenizers_own(corpus, tokenizer_file, bits):
    """Also where the cache is too small for the units, or has to grow."""
    with open(tokenizer_file, encoding="utf-8") as f:
        cached = packing.CachedTokenizer(f.read(), bits)
    texts = [text or "" for _, text, *_ in corpus] + [" ".join(f"{i:x}q{i}" for i in range(n, n + 15_000)) for n in (0, 10_000)]
    for some in (texts, texts[::-1]):
        for text, ids in zip(some, cached.texts(pa.array(some, pa.large_string())), strict=True):
            assert ids.tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids


def test_tokenizer_cache_takes_memory_as_it_fills(tokenizer_file):
    """Python workers keep it while they do other work."""
    with open(tokenizer_file, encoding="utf-8") as f:
        cached = packing.CachedTokenizer(f.read())
    list(cached.texts(pa.array(["a few words"], pa.large_string())))
    assert sum(x.nbytes for x in vars(cached).values() if isinstance(x, np.ndarray)) < 2e6


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4])  # six bins of one item each; three full ones are possible
    bins = packing.local_search(lengths, np.arange(6), 10)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= 10 and (fill > 0).sum() == 3


def test_quality_counts(documents, corpus, spark):
    word = re.compile("[^\x20\x09-\x0D]+")
    expected = Counter()
    for doc_id, text, *_ in corpus:
        words, seen, repeated_lines, again = word.findall(text or ""), set(), 0, set()
        for line in (text or "").split("\n"):
            if word.search(line):
                repeated_lines += line in seen
                seen.add(line)
        threes = Counter(zip(words, words[1:], words[2:]))
        for i, three in enumerate(zip(words, words[1:], words[2:])):
            if threes[three] > 1:
                again.update(range(i, i + 3))
        expected[(doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(again),
                  len(words) < 50 or 100 * len(again) > 50 * len(words))] += 1
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    rows = quality.judge(documents, quality.fit_field(documents, labels)).collect()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(r[n] for n in names) for r in rows) == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(2)
    field = quality.ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, first = rng.normal(size=(9, 3)), np.array([0, 5, 5, 9])
    got = field.decode(features, first)
    for a, b in ((0, 5), (5, 9)):
        def score(labels, a=a):
            return sum(features[a + i] @ field.weights * x for i, x in enumerate(labels)) + sum(field.change[x, y] for x, y in zip(labels, labels[1:]))
        best = max(np.ndindex(*[2] * (b - a)), key=score)
        assert tuple(got[a:b]) == best


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(documents, language.fit_network(documents, ~unseen)).where(unseen).join(documents.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right >= 0.97 * total > 0


def test_texts_without_a_letter_have_no_language(documents):
    network = language.fit_network(documents, F.lit(True))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(documents, network).collect()}
    assert [found[i] for i in (123, 124, 125, 126, 128, 129)] == ["und", "und", "und", "en", "und", "und"]


def test_scores_prefer_the_order_that_the_corpus_has(spark):
    usual = "the cat sat on the mat and the dog lay by the door of the house "
    rows = [(i, usual * 8) for i in range(60)] + [(60, " ".join(reversed((usual * 8).split()))), (61, None), (62, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudo_likelihood.score(docs, pseudo_likelihood.fit_model(docs)).collect()}
    assert found[0]["mean_log_likelihood"] > found[60]["mean_log_likelihood"] + 1
    assert (found[61]["n_words"], found[61]["log_likelihood"], found[62]["mean_log_likelihood"]) == (0, 0, None)


def test_scores_learn_from_every_word(spark):
    text = " ".join(["the cat sat on the mat and the dog lay by the door of the house"] * 2000)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pseudo_likelihood.score(docs, pseudo_likelihood.fit_model(docs)).first()["mean_log_likelihood"] > -0.5


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_benchmark_passages(spark, documents, corpus, block_bytes):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [r[1] for r in corpus if r[1] and len(r[1]) > 300]
    items = [(i, t[40:240].upper() if i % 2 else t[40:240]) for i, t in enumerate(texts[:12])] + [(90, "one"), (91, None), (92, "..."), (None, texts[3][:60]), (93, "x x")]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(lower))
        for i in range(max(1, len(words) - 12)):
            if words:
                windows[tuple(words[i:i + 13])].add(item)
    expected = Counter()
    for doc_id, text, *_ in corpus:
        words, hit, found = word.findall((text or "").translate(lower)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    found |= windows[window]
                    hit.update(range(i, i + size))
        expected[(doc_id, len(words), len(hit), tuple(sorted(str(x) for x in found if x is not None)))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_benchmark(documents, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in rows) == expected


def test_empty_tables(spark, no_documents, documents, tokenizer_file):
    assert packing.pack(no_documents, tokenizer_file).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(no_documents, quality.fit_field(no_documents, labels)).count() == 0
    assert language.identify(no_documents, language.fit_network(no_documents, F.lit(True))).count() == 0
    assert pseudo_likelihood.score(no_documents, pseudo_likelihood.fit_model(no_documents)).count() == 0
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark(no_documents, nothing).count() == 0
    assert decontamination.find_benchmark(documents, nothing).where("n_hit > 0").count() == 0

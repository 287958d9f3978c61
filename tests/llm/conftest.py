"""A small corpus made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, key string"


def make_corpus() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(45)]
    line = " ".join(word() for _ in range(12))
    base = [word() for _ in range(300)]
    texts = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(1, 150))]
        if i % 3 == 0:  # a third of all documents share a line
            words += ["\n" + line + "\n"]
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[: rng.randint(15, 45)]
        if i % 5 == 0:  # near copies
            words = [w if rng.random() > 0.01 else word() for w in base]
        texts.append(" ".join(words))
    texts += [texts[0], texts[1], texts[5], None, "", " \t\n", "one", "A b\nA B\n", "7 7 7", "*** $$$ |", "x " * 4000, "née\x0bÀ " * 30]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(3, texts[3]), (3, texts[3]), (4, texts[9]), (None, texts[7]), (None, None)]
    rng.shuffle(rows)
    # The other columns have names that the operators use themselves.
    return [(i, t, "en", "s", len(t or ""), "x", "y", None) for i, t in rows]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    return make_corpus()


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

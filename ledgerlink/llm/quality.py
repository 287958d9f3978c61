"""Quality rules by labelling the lines of each document as content or boilerplate.

A linear-chain conditional random field scores each line from its own features (signs, capitals,
repetition, length) and from the label of the line before it; Viterbi decoding gives the most
likely labelling of the whole document.  The share of words on content lines decides whether the
document is kept.  Plain base rules on length and repetition come first.

The field is fitted on a bounded sample of documents with a quality label: every line takes the
label of its document.  Everything else runs over all documents and whole texts.

Defined cases: a null or empty text has no words and fails the base rules; rows may repeat and
ids may be null; without labels of both kinds every line counts as content; an empty table gives
an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.words import WordBlock, covered, mix, text_blocks, text_column

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
SAMPLE_DOCUMENTS = 2_000
FEATURES = 11

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_IS_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_ENDS = np.isin(np.arange(256), list(b".!?:;,\"')"))


class LineTable:
    """Counts per text and features per line (lines with a word only) of some texts."""

    def __init__(self, texts: pa.Array):
        block = WordBlock(texts)
        raw, n = block.data, len(texts)
        doc = block.doc
        self.n_words = block.counts

        sums = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        word_chars = sums(block.inside & ((raw & 0xC0) != 0x80))
        symbols, upper, digits, bangs = (sums(x) for x in (_IS_SYMBOL[raw], _IS_UPPER[raw], _IS_DIGIT[raw], raw == ord("!")))
        per_text = lambda s: s[block.offsets[1:]] - s[block.offsets[:-1]]
        self.word_chars, self.n_symbols = per_text(word_chars), per_text(symbols)

        at, window = block.windows(3)
        _, back, times = np.unique(mix(window + doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        repeated = covered(len(block), at[times[back] > 1], 3)
        self.n_repeat_words = np.bincount(doc, repeated, minlength=n).astype(np.int64)

        # A line begins with a text or behind a line feed; it counts if a word begins in it.
        begins = np.unique(np.concatenate([block.offsets[:-1], np.flatnonzero(raw == 10) + 1]))
        word_line = np.searchsorted(begins, block.start, "right") - 1
        lines, first = np.unique(word_line, return_index=True)
        start = begins[lines]
        end = np.concatenate([begins, [len(raw)]])[lines + 1]
        end = np.where(raw[end - 1] == 10, end - 1, end) if len(lines) else end
        self.doc = doc[first]
        self.words = np.diff(np.append(first, len(block)))
        _, earliest = np.unique(mix(block.bytes_hash(start, end) + self.doc.astype(np.uint64)), return_index=True)
        again = np.ones(len(lines), bool)
        again[earliest] = False
        self.n_dup_lines = np.bincount(self.doc, again, minlength=n).astype(np.int64)
        self.first = np.searchsorted(self.doc, np.arange(n + 1))

        chars = np.maximum(word_chars[end] - word_chars[start], 1)
        share = lambda s: (s[end] - s[start]) / chars
        in_repeats = sums(repeated)
        last = block.end[np.append(first[1:], len(block)) - 1] - 1 if len(lines) else np.zeros(0, np.int64)
        self.features = np.column_stack([
            np.ones(len(lines)), np.log1p(self.words) / 4, (self.words < 4), np.minimum(chars / self.words, 20) / 10,
            np.minimum(4 * share(symbols), 1), share(upper), share(digits), np.minimum(4 * share(bangs), 1), again,
            (in_repeats[first + self.words] - in_repeats[first]) / self.words, _ENDS[raw[last]],
        ]).astype(np.float64)


def _steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """The t-th lines of all chains that have one, for t = 0, 1, ..."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    starts, length = first[:-1][order], length[order]
    for t in range(int(length.max(initial=0))):
        yield starts[: np.searchsorted(-length, -t, "left")] + t


def _log_sum(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[:, 0], x[:, 1])


class ChainField:
    """Linear-chain conditional random field with the labels 0 (boilerplate) and 1 (content)."""

    def __init__(self, weights: np.ndarray, change: np.ndarray):
        self.weights, self.change = weights, change  # a weight per feature; a score per pair of labels

    def _line_scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels of every chain (Viterbi)."""
        best = self._line_scores(features)
        came = np.zeros(best.shape, np.int8)
        steps = list(_steps(first))
        for rows in steps[1:]:
            paths = best[rows - 1][:, :, None] + self.change
            came[rows] = paths.argmax(1)
            best[rows] += paths.max(1)
        labels = np.zeros(len(features), np.int8)
        ends = first[1:][np.diff(first) > 0] - 1
        labels[ends] = best[ends].argmax(1)
        for rows in reversed(steps[1:]):
            labels[rows - 1] = came[rows, labels[rows]]
        return labels

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 150) -> ChainField:
        """Maximum likelihood with a small penalty, by gradient steps of adapted size."""
        k = features.shape[1]
        if len(labels) == 0 or labels.min() == labels.max():
            constant = np.zeros(k)
            constant[0] = 1.0 if len(labels) == 0 or labels[0] == 1 else -1.0
            return cls(constant, np.zeros((2, 2)))
        steps = list(_steps(first))
        later = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, np.int64)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[later - 1], labels[later]), 1)
        theta, mean, square = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
        for t in range(1, rounds + 1):
            field = cls(theta[:k], theta[k:].reshape(2, 2))
            scores = field._line_scores(features)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for rows in steps[1:]:
                x = ahead[rows - 1][:, :, None] + field.change
                ahead[rows] += np.logaddexp(x[:, 0], x[:, 1])
            for rows in reversed(steps[1:]):
                x = field.change + (scores[rows] + behind[rows])[:, None, :]
                behind[rows - 1] = np.logaddexp(x[:, :, 0], x[:, :, 1])
            total = _log_sum(ahead + behind)
            content = np.exp(ahead[:, 1] + behind[:, 1] - total)
            pairs = np.exp(ahead[later - 1][:, :, None] + field.change + (scores[later] + behind[later])[:, None, :] - total[later][:, None, None])
            slope = np.concatenate([features.T @ (labels - content), (seen - pairs.sum(0)).ravel()]) / len(labels) - 1e-4 * theta
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            theta = theta + 0.2 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        return cls(theta[:k], theta[k:].reshape(2, 2))


def fit_field(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ChainField:
    """Fit the field on at most ``sample`` labelled documents, picked by a hash of their id."""
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def describe(batches):
        for batch in batches:
            column = text_column(batch.column(1))
            for a, b in text_blocks(column):
                table = LineTable(column.slice(a, b - a))
                rows = [table.features[s:e].ravel() for s, e in zip(table.first[:-1], table.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(rows, pa.list_(pa.float64()))], names=["label", "lines"])

    # Lines of the sampled documents only: bounded by ``sample``.
    found = texts.mapInArrow(describe, "label int, lines array<double>").toArrow()
    chains = [np.asarray(x, float).reshape(-1, FEATURES) for x in found["lines"].to_pylist()]
    sizes = np.array([len(x) for x in chains], np.int64)
    return ChainField.fit(
        np.concatenate(chains) if chains else np.zeros((0, FEATURES)), np.concatenate([[0], np.cumsum(sizes)]),
        np.repeat(found["label"].to_numpy().astype(np.int64), sizes))


def judge(documents: DataFrame, field: ChainField, min_share: float = 0.5) -> DataFrame:
    """One row per document: counts, ``base_failed``, ``content_share`` and ``kept``."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            column = text_column(batch.column(1))
            for a, b in text_blocks(column):
                t = LineTable(column.slice(a, b - a))
                content = field.decode(t.features, t.first)
                share = np.bincount(t.doc, t.words * content, minlength=b - a) / np.maximum(t.n_words, 1)
                failed = (t.n_words < MIN_WORDS) | (t.n_repeat_words > MAX_REPEATED * t.n_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(getattr(t, x).astype(np.int64)) for x in names),
                     pa.array(failed), pa.array(share), pa.array(~failed & (share >= min_share))],
                    names=["doc_id", *names, "base_failed", "content_share", "kept"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {', '.join(x + ' long' for x in names)}, base_failed boolean, content_share double, kept boolean")

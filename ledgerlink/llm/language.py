"""Language identification with a small byte-level convolutional network.

A text is cut into windows of fixed length.  Filters of several widths slide over the embedded
bytes of a window, the strongest answer of each filter feeds a softmax over the languages, and
the windows of a text vote with their log probabilities.  Training is plain numpy on a bounded
sample of labelled texts; prediction covers every byte of every text and needs the text alone.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; without labelled
texts every text is ``und``; rows may repeat and ids may be null; an empty table gives an empty
result; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.words import text_blocks, text_column

UNKNOWN = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 8
EMBEDDING = 8
SAMPLE_PER_LANGUAGE = 800
WINDOWS_PER_TEXT = 6

_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def windows(text: bytes) -> np.ndarray:
    """The text as rows of WINDOW bytes; the last row is filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embed: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # (widest * EMBEDDING) x filters; zero where a filter is narrower
    bias: np.ndarray
    dense: np.ndarray  # filters x languages
    dense_bias: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, languages: list[str], rounds: int = 4, batch: int = 128, seed: int = 7) -> ByteNetwork:
        """Train on windows ``x`` with language numbers ``y`` by stochastic gradient steps (Adam)."""
        rng = np.random.default_rng(seed)
        widest, n = max(WIDTHS), len(WIDTHS) * FILTERS_PER_WIDTH
        mask = np.zeros((widest, EMBEDDING, n), np.float32)
        for i, width in enumerate(WIDTHS):
            mask[:width, :, i * FILTERS_PER_WIDTH:(i + 1) * FILTERS_PER_WIDTH] = 1
        mask = mask.reshape(-1, n)
        p = [rng.normal(0, s, shape).astype(np.float32) for s, shape in
             ((0.5, (256, EMBEDDING)), (0.3, mask.shape), (0.0, n), (0.3, (n, len(languages))), (0.0, len(languages)))]
        p[1] *= mask
        m, v, t = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
        for _ in range(rounds):
            order = rng.permutation(len(x))
            for s in range(0, len(x), batch):
                rows = order[s:s + batch]
                xb, k = x[rows], len(rows)
                e = p[0][xb]
                spots = WINDOW - widest + 1
                cols = np.lib.stride_tricks.sliding_window_view(e, widest, axis=1).transpose(0, 1, 3, 2).reshape(k, spots, -1)
                conv = cols @ p[1] + p[2]
                top = conv.argmax(1)
                peak = np.take_along_axis(conv, top[:, None], 1)[:, 0]
                hidden = np.maximum(peak, 0)
                logits = hidden @ p[3] + p[4]
                prob = np.exp(logits - logits.max(1, keepdims=True))
                prob /= prob.sum(1, keepdims=True)
                prob[np.arange(k), y[rows]] -= 1
                prob /= k
                back = (prob @ p[3].T) * (peak > 0)
                picked = np.take_along_axis(cols, top[:, :, None], 1)  # k x n x (widest * EMBEDDING)
                grad_embed = np.zeros_like(p[0])
                into = (back[:, :, None] * p[1].T[None]).reshape(k, n, widest, EMBEDDING)
                places = top[:, :, None] + np.arange(widest)
                np.add.at(grad_embed, xb[np.arange(k)[:, None, None], places].ravel(), into.reshape(-1, EMBEDDING))
                grads = [grad_embed, np.einsum("kn,knd->dn", back, picked) * mask, back.sum(0), hidden.T @ prob, prob.sum(0)]
                t += 1
                for i, g in enumerate(grads):
                    m[i] = 0.9 * m[i] + 0.1 * g
                    v[i] = 0.999 * v[i] + 0.001 * g * g
                    p[i] -= (0.01 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
        return cls(languages, *p)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a pair of neighbouring bytes adds to each filter, as the first and as the second half."""
        halves = self.filters.reshape(2, 2, EMBEDDING, -1)
        one = np.einsum("be,hpen->hpbn", self.embed, halves)
        tables = one[:, 0, None, :, :] + one[:, 1, :, None, :]  # half x second byte x first byte x filter
        return tuple(np.ascontiguousarray(x.reshape(65536, -1), np.float32) for x in tables)

    def log_probabilities(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log probabilities of the languages for each window."""
        out = np.empty((len(x), len(self.languages)), np.float32)
        for s in range(0, len(x), 256):
            pairs = x[s:s + 256, :-1] + (x[s:s + 256, 1:].astype(np.uint16) << 8)
            conv = tables[0].take(pairs[:, :-2], axis=0)
            conv += tables[1].take(pairs[:, 2:], axis=0)
            logits = np.maximum(conv.max(1) + self.bias, 0) @ self.dense + self.dense_bias
            top = logits.max(1, keepdims=True)
            out[s:s + 256] = logits - top - np.log(np.exp(logits - top).sum(1, keepdims=True))
        return out


def fit_network(documents: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit on about ``per_language`` texts of each label among the rows where ``may_learn`` holds.

    Rows are picked by a hash of their id, at a rate that follows from the label's count, and give
    at most WINDOWS_PER_TEXT windows each, spread over the whole text.
    """
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    rate = F.lit(0.0)
    for lang in languages:
        rate = F.when(F.col("lang") == lang, min(1.0, per_language / counts[lang])).otherwise(rate)
    sample = labelled.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < rate * 1_000_000)

    def cut(batches):
        for batch in batches:
            texts = text_column(batch.column(1))
            langs, found = [], []
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                rows = windows(text.as_buffer().to_pybytes())
                for i in np.unique(np.linspace(0, len(rows) - 1, WINDOWS_PER_TEXT).astype(int)):
                    langs.append(lang)
                    found.append(rows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], names=["lang", "bytes"])

    table = sample.select("lang", "text").mapInArrow(cut, "lang string, bytes binary").toArrow()
    if not len(table):
        return None
    x = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    number = {lang: i for i, lang in enumerate(languages)}
    return ByteNetwork.fit(x, np.array([number[lang] for lang in table["lang"].to_pylist()]), languages)


def has_letter(text: bytes) -> bool:
    raw = np.frombuffer(text, np.uint8)
    return bool(_ASCII_LETTER[raw[:64]].any() or _ASCII_LETTER[raw].any()) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify(documents: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id") -> DataFrame:
    """``id, lang_pred, score``: score is the mean probability of the predicted language."""

    def run(batches):
        tables = network.pair_tables() if network else None
        for batch in batches:
            texts = text_column(batch.column(1))
            for a, b in text_blocks(texts):
                raw = [t.as_buffer().to_pybytes() for t in texts.slice(a, b - a)]
                langs, scores = [UNKNOWN] * len(raw), [0.0] * len(raw)
                known = [i for i, t in enumerate(raw) if network and has_letter(t)]
                if known:
                    parts = [windows(raw[i]) for i in known]
                    logs = network.log_probabilities(np.concatenate(parts), tables)
                    size = np.array([len(x) for x in parts])
                    first = np.cumsum(size) - size
                    best = np.add.reduceat(logs, first, axis=0).argmax(1)
                    mean = np.add.reduceat(np.exp(logs), first, axis=0) / size[:, None]
                    for k, i in enumerate(known):
                        langs[i], scores[i] = network.languages[best[k]], min(1.0, float(mean[k, best[k]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    kind = dict(documents.dtypes)[id_column]
    return (documents.select(F.col(id_column).alias("id"), "text").mapInArrow(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))

"""Score texts by the pseudo-likelihood of a masked language model.

A small network looks at the two words on either side of a hidden word and predicts the hidden
word; the log probabilities of all words of a text are summed.  Every word belongs to a class:
the most frequent words are classes of their own, the others share a class by their ending.  The
network predicts the class, and the word's share of its class comes from counts over the whole
corpus, so a word's probability is the product of both.

Counts, training and scores cover all words of all texts.  The network is trained where the texts are:
in each of a few rounds, every partition goes on from the shared weights with its own texts, and the mean
of what the partitions arrive at, weighted by their words, is shared for the next round.  A small corpus
is used in every round; a large one is dealt over the rounds, so that each text is learned from once.

Defined cases: a null text or one without words has ``n_words`` 0, ``log_likelihood`` 0 and a null
``mean_log_likelihood``; rows may repeat and ids may be null; an empty table gives an empty result;
other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.words import WordBlock, text_blocks, text_column

FREQUENT = 96  # words with a class of their own
ENDINGS = 32  # classes of all other words
BUCKETS = 8192  # counters per ending
SIDE = 2  # words seen on each side
HIDDEN = 32
LEAST_ROUNDS, MOST_ROUNDS = 3, 6
ROUND_WORDS = 2_000_000  # a round has as many at least, if the corpus does
PARTITION_WORDS = 200_000  # fewer in a partition are too few steps to learn from
BATCH_WORDS = 2048
SMALL_BATCH_WORDS = 512  # for a corpus that is used whole in every round
UNIT = 1 << 20  # weights are summed as whole numbers of 1 / UNIT, so that the order doesn't matter

_CLASSES = FREQUENT + ENDINGS
_EDGE = _CLASSES  # stands beyond both ends of a text


def word_buckets(block: WordBlock) -> np.ndarray:
    """The counter of each word; counters are grouped by the word's last two bytes."""
    last = block.data[block.end - 1].astype(np.int64)
    before = block.data[np.maximum(block.end - 2, block.start)].astype(np.int64)
    return (last * 31 + before) % ENDINGS * BUCKETS + (block.hash % np.uint64(BUCKETS)).astype(np.int64)


def count_words(documents: DataFrame) -> np.ndarray:
    """Occurrences per counter over all texts; ENDINGS * BUCKETS numbers, whatever the input."""

    def count(batches):
        total = np.zeros(ENDINGS * BUCKETS, np.int64)
        for batch in batches:
            texts = text_column(batch.column(0))
            for a, b in text_blocks(texts):
                total += np.bincount(word_buckets(WordBlock(texts.slice(a, b - a))), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    table = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(ENDINGS * BUCKETS, np.int64)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


@dataclass
class Vocabulary:
    word_class: np.ndarray  # per counter
    log_share: np.ndarray  # log of the counter's share of its class

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        word_class = FREQUENT + np.arange(len(counts)) // BUCKETS
        top = np.argsort(-counts, kind="stable")[:FREQUENT]
        word_class[top] = np.arange(len(top))
        total = np.bincount(word_class, counts, minlength=_CLASSES)
        share = np.maximum(counts, 1) / np.maximum(total[word_class], 1)
        return cls(word_class.astype(np.int16), np.log(share).astype(np.float32))

    def contexts(self, block: WordBlock, classes: np.ndarray) -> np.ndarray:
        """The classes around every word: SIDE before it and SIDE after it."""
        n, doc = len(block), block.doc
        out = np.full((n, 2 * SIDE), _EDGE, np.int16)
        for step in range(1, min(SIDE, n - 1) + 1):
            same = doc[step:] == doc[:-step]
            out[step:, SIDE - step][same] = classes[:-step][same]
            out[:-step, SIDE + step - 1][same] = classes[step:][same]
        return out


@dataclass
class WindowNetwork:
    tables: np.ndarray  # what each class adds to the hidden layer, by place in the window
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 11) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        p = [rng.normal(0, 0.1, (2 * SIDE, _CLASSES + 1, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, _CLASSES)), np.zeros(_CLASSES)]
        return cls(*[a.astype(np.float32) for a in p])

    def weights(self) -> list[np.ndarray]:
        return [self.tables, self.bias, self.dense, self.dense_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.weights()])

    def with_flat(self, values: np.ndarray) -> WindowNetwork:
        cuts = np.cumsum([a.size for a in self.weights()])[:-1]
        return WindowNetwork(*[v.reshape(a.shape).astype(np.float32) for v, a in zip(np.split(values, cuts), self.weights())])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean loss over contexts ``x`` with hidden classes ``y``."""
        n = len(x)
        hidden = np.tanh(sum(self.tables[i].take(x[:, i], axis=0) for i in range(2 * SIDE)) + self.bias)
        prob = hidden @ self.dense + self.dense_bias
        prob -= prob.max()
        np.exp(prob, out=prob)
        prob /= prob.sum(1, keepdims=True) * np.float32(n)
        prob[np.arange(n), y] -= np.float32(1 / n)
        back = (prob @ self.dense.T) * (1 - hidden**2)
        tables = np.zeros_like(self.tables)
        for i in range(2 * SIDE):
            order = np.argsort(x[:, i], kind="stable")
            seen = x[order, i]
            first = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]]))
            tables[i][seen[first]] = np.add.reduceat(back[order], first)
        return [tables, back.sum(0), hidden.T @ prob, prob.sum(0)]

    def log_probability(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Log probability of class ``y`` in each context ``x``."""
        out = np.empty(len(x), np.float32)
        for s in range(0, len(x), 2048):
            xb = x[s:s + 2048]
            hidden = np.tanh(sum(self.tables[i].take(xb[:, i], axis=0) for i in range(2 * SIDE)) + self.bias)
            logits = hidden @ self.dense + self.dense_bias
            own = logits[np.arange(len(xb)), y[s:s + 2048]]
            top = logits.max(1, keepdims=True)
            logits -= top
            np.exp(logits, out=logits)
            out[s:s + 2048] = own - top[:, 0] - np.log(logits.sum(1))
        return out


class Trainer:
    """Improves a copy of a network step by step (Adam)."""

    def __init__(self, network: WindowNetwork, batch_words: int = BATCH_WORDS):
        self.batch_words = batch_words
        self.network = WindowNetwork(*[a.copy() for a in network.weights()])
        self.mean, self.square = ([np.zeros_like(a) for a in network.weights()] for _ in range(2))
        self.steps = self.words = 0

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Take every place once, in mixed order."""
        order = np.random.default_rng(self.words).permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // self.batch_words)) if len(x) else ():
            self.steps += 1
            up, down = 0.005 / (1 - 0.9**self.steps), 1 - 0.999**self.steps
            for p, m, v, g in zip(self.network.weights(), self.mean, self.square, self.network.gradients(x[rows], y[rows])):
                m += np.float32(0.1) * (g - m)
                v += np.float32(0.001) * (g * g - v)
                p -= np.float32(up) * m / (np.sqrt(v / np.float32(down)) + np.float32(1e-8))
        self.words += len(x)


@dataclass
class MaskedModel:
    vocabulary: Vocabulary
    network: WindowNetwork


def train_round(texts: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, batch_words: int) -> WindowNetwork:
    """The mean of the networks that the partitions of ``texts`` train, each on all of its words."""

    def train(batches):
        trainer = Trainer(network, batch_words)
        for batch in batches:
            column = text_column(batch.column(0))
            for a, b in text_blocks(column):
                block = WordBlock(column.slice(a, b - a))
                classes = vocabulary.word_class[word_buckets(block)]
                trainer.learn(vocabulary.contexts(block, classes), classes)
        if trainer.words:
            values = np.rint(trainer.network.flat().astype(np.float64) * UNIT).astype(np.int64) * trainer.words
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), trainer.words))], names=["place", "value", "words"])

    found = texts.mapInArrow(train, "place long, value long, words long").groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toArrow()
    if not len(found):
        return network
    values = np.empty(len(found))
    values[found["place"].to_numpy()] = found["value"].to_numpy() / UNIT
    return network.with_flat(values)


def fit_model(documents: DataFrame) -> MaskedModel:
    """Count all words, then train on every word of every text."""
    counts = count_words(documents)
    vocabulary, network, words = Vocabulary.of(counts), WindowNetwork.start(), int(counts.sum())
    shares = min(MOST_ROUNDS, max(1, words // ROUND_WORDS))
    for number in range(max(LEAST_ROUNDS, shares) if words else 0):
        texts = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(shares)) == number % shares)
        network = train_round(texts.coalesce(max(1, words // shares // PARTITION_WORDS)), vocabulary, network, BATCH_WORDS if shares > 1 else SMALL_BATCH_WORDS)
    return MaskedModel(vocabulary, network)


def score(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document (natural logarithm)."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(1))
            for a, b in text_blocks(texts):
                block = WordBlock(texts.slice(a, b - a))
                buckets = word_buckets(block)
                classes = model.vocabulary.word_class[buckets]
                logs = model.network.log_probability(model.vocabulary.contexts(block, classes), classes) + model.vocabulary.log_share[buckets]
                total = np.bincount(block.doc, logs, minlength=b - a)
                n = block.counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n.astype(np.int64)), pa.array(total),
                     pa.array(total / np.maximum(n, 1), mask=n == 0)], names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, log_likelihood double, mean_log_likelihood double")

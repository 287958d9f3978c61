"""Remove passages that already occur earlier in the corpus.

A window of ``size`` consecutive words is repeated if the same words also start earlier: in a
document with a smaller id, or further up in the same document.  Every word under a repeated window
goes.  The search is a relative Lempel-Ziv parse with the whole corpus as its reference:

1. Each document is factored greedily into blocks.  Windows whose smallest five-word *anchor* is the
   same one form a block, so equal text is cut at equal places wherever it stands.
2. Blocks are indexed by anchor.  Where an anchor is known, the blocks' windows are compared one by
   one, so a factor ends exactly at the last word that it shares with earlier text.
3. The repeated stretches of a document are joined to its text and cut out.

Blocks that are equal within an Arrow batch meet there: only the earliest goes on to the index, the
others are known to be repeated.  The commonest anchors (a fixed number) are indexed window by
window.  So a passage that a third of all documents share costs a row per batch, and no task gathers
what stands around it.  Anchors and windows are told apart by 64-bit hashes.

Ids are integers.  Defined cases: a null text or one without words has nothing removed; null ids
come before all others; rows that share an id count as one document; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.dealing import WORDS_PER_BUCKET, contains, deal, dealt, frequent_keys
from ledgerlink.llm.words import WordBlock, covered, mix, run_hash, run_sums, text_blocks, text_column

ANCHOR = 5
COMMON_ANCHORS = 100_000
NO_ID = -(2**63)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value in each run of ``width`` values, the leftmost of equals."""
    low = (values >> np.uint64(30) << np.uint64(30)) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return (low & np.uint64(2**30 - 1)).astype(np.int64)


class Factors:
    """The blocks of some texts: ``text``, ``start`` (first window, from the text's first word),
    ``count`` of windows, ``anchor`` and ``window`` hashes (of all blocks in a row)."""

    def __init__(self, block: WordBlock, size: int):
        n = len(block)
        self.text = self.start = self.count = np.zeros(0, np.int64)
        self.anchor = self.window = np.zeros(0, np.uint64)
        if n < size:
            return
        sums = run_sums(block.hash)
        at = np.arange(n - ANCHOR + 1)
        grams = run_hash(sums, at, at + ANCHOR)
        anchor = _smallest(grams, size - ANCHOR + 1)
        doc = block.doc
        windows = np.flatnonzero(doc[: n - size + 1] == doc[size - 1:])
        if not len(windows):
            return
        new = np.ones(len(windows), bool)
        new[1:] = (np.diff(windows) > 1) | (np.diff(anchor[windows]) != 0) | (np.diff(doc[windows]) != 0)
        opens = np.flatnonzero(new)
        first = windows[opens]
        self.text = doc[first]
        self.start = first - block.first[self.text]
        self.count = np.diff(np.append(opens, len(windows)))
        self.anchor = grams[anchor[first]]
        self.window = run_hash(sums, windows, windows + size)


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``count[i]`` members of every i: the i and the number within it."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _later(keys: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows stand behind the earliest place (id, start) of their key."""
    order = np.lexsort((start, ids, keys))
    k, i, s = keys[order], ids[order], start[order]
    opens = np.ones(len(order), bool)
    opens[1:] = k[1:] != k[:-1]
    lead = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = (i != i[lead]) | (s != s[lead])
    return out


def _index_rows(size: int, buckets: int, common: np.ndarray):
    """Arrow batches of (id, text hash, text) to blocks dealt by anchor, equal ones met."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(2))
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64) & 0xFFFFFFFF
            parts = []
            for a, b in text_blocks(texts):
                f = Factors(WordBlock(texts.slice(a, b - a)), size)
                parts.append((ids[f.text + a], f.start << 32 | marks[f.text + a], f.count, f.anchor, f.window))
            if not parts:
                continue
            # place: the start in the high half and the text's hash in the low half
            id_, place, count, anchor, window = (np.concatenate(x) for x in zip(*parts))
            if not len(id_):
                continue
            begin = np.cumsum(count) - count
            content = np.add.reduceat(mix(window + (_spread(count)[1].astype(np.uint64) << np.uint64(32))), begin)
            known = _later(mix(content) ^ anchor ^ count.astype(np.uint64), id_, place >> 32)

            alone = contains(common, anchor)
            owner, step = _spread(count)
            single = (alone & ~known)[owner]
            whole = (~alone & ~known)[owner]
            rest = ~alone & ~known
            key = np.concatenate([anchor[rest], mix(anchor[owner[single]] + window[single])])
            bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
            # The key of a single window already has its hash: a count of 0 stands for it.
            counts = np.concatenate([count[rest], np.zeros(single.sum(), np.int64)])
            of_known = (mix(place[known].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            yield deal({
                "key": (bucket, key.view(np.int64)),
                "id": (bucket, np.concatenate([id_[rest], id_[owner[single]]])),
                "place": (bucket, np.concatenate([place[rest], place[owner[single]] + (step[single] << 32)])),
                "count": (bucket, counts.astype(np.int8)),
                "window": (np.repeat(bucket, counts), window[whole].view(np.int64)),
                "known_id": (of_known, id_[known]), "known_place": (of_known, place[known]), "known_count": (of_known, count[known].astype(np.int8)),
            })

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """The repeated stretches among the blocks of one bucket."""
    key, ids, place, count = (dealt(table, x) for x in ("key", "id", "place", "count"))
    single = count == 0
    count = np.where(single, 1, count).astype(np.int64)
    owner, step = _spread(count)
    window = np.zeros(len(owner), np.uint64)
    window[~single[owner]] = dealt(table, "window").view(np.uint64)
    _, back, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = times[back] > 1
    some = shared[owner]
    owner, step, window = owner[some], step[some], window[some]
    start = (place[owner] >> 32) + step
    later = np.flatnonzero(_later(mix(key[owner].view(np.uint64) + window), ids[owner], start))
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) > 1) | (np.diff(owner[later]) != 0)
    opens = np.flatnonzero(new)
    one = later[opens]
    all_ids = np.concatenate([ids[owner[one]], dealt(table, "known_id")])
    known = dealt(table, "known_place")
    return pa.table({
        "id": all_ids, "mark": (np.concatenate([place[owner[one]], known]) & 0xFFFFFFFF).astype(np.uint32).view(np.int32),
        "start": np.concatenate([start[one], known >> 32]).astype(np.int32),
        "count": np.concatenate([np.diff(np.append(opens, len(later))), dealt(table, "known_count")]).astype(np.int32)})


def remove_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: the kept words, joined by one space."""
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").alias("mark"), "doc_id", "text")
    n_words, common = frequent_keys(documents, lambda block: Factors(block, size).anchor, 100, COMMON_ANCHORS)
    index = keyed.select("id", "mark", "text").mapInArrow(_index_rows(size, 1 + n_words // WORDS_PER_BUCKET, common), (
        "bucket long, key array<long>, id array<long>, place array<long>, count array<byte>, window array<long>, "
        "known_id array<long>, known_place array<long>, known_count array<byte>"))
    stretches = index.groupBy("bucket").applyInArrow(_repeated, "id long, mark int, start int, count int")
    per_text = stretches.groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches):
        for batch in batches:
            texts = text_column(batch.column(1))
            for a, b in text_blocks(texts):
                block = WordBlock(texts.slice(a, b - a))
                starts, counts = batch.column(2).slice(a, b - a), batch.column(3).slice(a, b - a)
                owner = np.repeat(np.arange(b - a), np.diff(starts.offsets.to_numpy()))
                gone = covered(len(block), block.first[owner] + starts.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64) + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(block.counts), pa.array(np.bincount(block.doc, gone, minlength=b - a).astype(np.int64)),
                     pa.array(block.join_words(~gone), pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    none = F.array().cast("array<int>")
    return (keyed.join(per_text, ["id", "mark"], "left")
            .select("doc_id", "text", F.coalesce("starts", none), F.coalesce("counts", none))
            .mapInArrow(cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_removed long, text string"))

"""Groups of documents whose word shingles overlap strongly: an exact Jaccard join.

The Jaccard distance (1 - overlap / union) is a metric, and two documents are linked when it is at
most r.  Nearly all documents of a corpus lie at distance 1 from each other, where whole documents
as pivots would separate nothing.  So there are two kinds of regions:

* **Around single shingles.**  A document lies nearest to the shingles that it has itself.  Its
  region is that of the first one in a fixed order, rare before common, and its window holds the
  next ones: the sets of two linked documents differ so little that their windows must share one.
  Such a pair goes on only if its sizes and its sketches allow the link.  A sketch counts a set's
  shingles in 256 classes, so two of them can only understate how much the sets differ.
* **Around documents.**  Documents whose window reaches the commonest shingles resemble very many
  others.  Among these, pivots create Voronoi regions; a document also goes to every pivot that is
  not further than its own by 2r, as the triangle inequality asks; and documents far from all pivots
  are joined again with new ones.

Within a region, sets are compared exactly, a large region in blocks of bounded size.  Documents with
equal sets are joined once, and members already linked aren't compared again, so copies cost no pairs.

Defined cases: a null text or one without words has no shingles and links with nothing; a text of
fewer words than a shingle is one shingle; null ids take part and never name a group that has
another id; rows may repeat; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.dealing import WORDS_PER_BUCKET, contains, deal, dealt, frequent_keys
from ledgerlink.llm.words import WordBlock, mix, run_hash, run_sums, text_blocks, text_column
from ledgerlink.operators.components import connected_components
from ledgerlink.session import shared_dir

COMMON_SHINGLES = 1_000_000
CLASSES = 256  # of a sketch
PIVOTS = 1024
FAR = 0.6  # a document further than this from all pivots waits for new ones
BLOCK = 512  # documents of a region that are compared in one go
TASK_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000


class ShingleSets:
    """The distinct shingles of some texts, ascending within each text."""

    def __init__(self, block: WordBlock, size: int, common: np.ndarray | None = None):
        at, values = block.windows(size)
        doc = block.doc[at]
        short = np.flatnonzero((block.counts > 0) & (block.counts < size))
        if len(short):
            sums = run_sums(block.hash)
            doc = np.concatenate([doc, short])
            values = np.concatenate([values, run_hash(sums, block.first[short], block.first[short + 1])])
        late = np.zeros(len(values), bool) if common is None else contains(common, values)
        order = np.lexsort((values, late, doc))
        doc, values, late = doc[order], values[order], late[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
        self.doc, self.values, self.common = doc[new], values[new], late[new]
        n_texts = len(block.offsets) - 1
        self.n = np.bincount(self.doc, minlength=n_texts)
        self.first = np.concatenate([[0], np.cumsum(self.n)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values))])
        self.key = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.n.astype(np.uint64))

    def sketches(self) -> np.ndarray:
        """Number of shingles in each class, at most 255."""
        n_texts = len(self.n)
        counts = np.bincount(self.doc * CLASSES + (self.values % np.uint64(CLASSES)).astype(np.int64), minlength=n_texts * CLASSES)
        return np.minimum(counts, 255).astype(np.uint8).reshape(n_texts, CLASSES)


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of sets of n and m values that links them."""
    return -(-percent * (n + m) // (100 + percent))


def _describe(size: int, percent: int, common: np.ndarray):
    """Per document: size and key of its set, whether its window reaches common shingles, sketch."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(1))
            for a, b in text_blocks(texts):
                s = ShingleSets(WordBlock(texts.slice(a, b - a), lower=True), size, common)
                window_end = s.first[:-1] + s.n - least_overlap_one(s.n, percent)
                some = s.n > 0
                reaches = np.zeros(len(s.n), bool)
                reaches[some] = s.common[window_end[some]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(s.n.astype(np.int64)), pa.array(s.key.view(np.int64), mask=~some),
                     pa.array(reaches), pa.array([x.tobytes() for x in s.sketches()], pa.binary())],
                    names=["doc_id", "n_shingles", "key", "resembles_many", "sketch"])

    return run


def least_overlap_one(n: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap that links a set of n values to any other."""
    return -(-percent * n // 100)


def _windows(size: int, percent: int, common: np.ndarray, buckets: int):
    """The rare shingles in each distinct set's window, dealt by shingle."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(0))
            parts, seen = [], np.zeros(0, np.uint64)
            for a, b in text_blocks(texts):
                s = ShingleSets(WordBlock(texts.slice(a, b - a), lower=True), size, common)
                fresh = np.zeros(len(s.n), bool)
                keys, one = np.unique(s.key, return_index=True)
                fresh[one[~contains(seen, keys)]] = True
                seen = np.union1d(seen, keys)
                left = s.first[1:][s.doc] - np.arange(len(s.doc))  # values from this one on
                inside = (left >= least_overlap_one(s.n, percent)[s.doc]) & ~s.common & fresh[s.doc]
                parts.append((s.values[inside], s.key[s.doc[inside]], s.n[s.doc[inside]], left[inside]))
            if parts:
                shingle, key, n, left = (np.concatenate(x) for x in zip(*parts))
                bucket = (mix(shingle) % np.uint64(buckets)).astype(np.int64)
                if len(bucket):
                    yield deal({"shingle": (bucket, shingle.view(np.int64)), "key": (bucket, key.view(np.int64)),
                                "n": (bucket, n.astype(np.int32)), "left": (bucket, left.astype(np.int32))})

    return run


def _pairs(percent: int):
    """Pairs of sets that share a shingle of one bucket and could be linked by their sizes."""

    def run(table: pa.Table) -> pa.Table:
        shingle, key, n, left = (dealt(table, x) for x in ("shingle", "key", "n", "left"))
        _, back, times = np.unique(shingle, return_inverse=True, return_counts=True)
        some = times[back] > 1
        shingle, key, n, left = shingle[some], key[some], n[some].astype(np.int64), left[some]
        order = np.lexsort((key, n, shingle))
        shingle, key, n, left = shingle[order], key[order], n[order], left[order]
        found = [np.zeros((0, 2), np.int64)]
        for step in range(1, len(key)):
            same = np.flatnonzero(shingle[step:] == shingle[:-step])
            if not len(same):
                break
            i, j = same, same + step
            fits = (key[i] != key[j]) & (np.minimum(left[i], left[j]) >= least_overlap(n[i], n[j], percent))
            if fits.any():
                found.append(np.unique(np.sort(np.column_stack([key[i[fits]], key[j[fits]]]), axis=1), axis=0))
        both = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return run


def _could_link(percent: int):
    """Keeps pairs whose sketches differ by no more than linked sets may."""

    def run(batches):
        for batch in batches:
            n, m = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(n), CLASSES).astype(np.int16) for i in (4, 5))
            fits = np.abs(one - other).sum(1, dtype=np.int64) <= n + m - 2 * least_overlap(n, m, percent)
            yield batch.select([0, 1]).filter(pa.array(fits))

    return run


def link_sets(keys: np.ndarray, sets: list[np.ndarray], probe: np.ndarray, percent: int) -> np.ndarray:
    """Links between the sets marked in ``probe`` and all others, without those that follow from others."""
    n = np.array([len(x) for x in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(n) - n
    group, links = np.arange(len(n)), []
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    for i in np.flatnonzero(probe):
        if (group == group[i]).all():
            continue
        own = codes[first[i]:first[i] + n[i]]
        mark[own] = True
        overlap = np.add.reduceat(mark[codes], first, dtype=np.int64)
        mark[own] = False
        for j in np.flatnonzero((100 * overlap >= percent * (n + n[i] - overlap)) & (group != group[i])):
            if group[j] != group[i]:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return np.array(links, np.int64).reshape(-1, 2)


def _join_regions(percent: int):
    def run(table: pa.Table) -> pa.Table:
        region, key, probe = table["region"].to_numpy(), table["key"].to_numpy(), table["probe"].to_numpy()
        order = np.lexsort((key, region))
        again = np.append(False, (np.diff(region[order]) == 0) & (np.diff(key[order]) == 0))[:len(order)]
        order = order[~again]
        bounds = np.flatnonzero(np.append(np.diff(region[order]) != 0, True)) + 1
        shingles = table["shingles"]
        links, start = [np.zeros((0, 2), np.int64)], 0
        for end in bounds.tolist():
            rows = order[start:end]
            if len(rows) > 1:
                links.append(link_sets(key[rows], [np.frombuffer(shingles[int(i)].as_buffer(), np.int64) for i in rows], probe[rows], percent))
            start = end
        both = np.concatenate(links)
        return pa.table({"src": both[:, 0], "dst": both[:, 1]})

    return run


def _with_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``wanted`` with the ``shingles`` (eight bytes each) of each ``key``; copies may repeat a row."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(0))
            seen = np.zeros(0, np.uint64)
            for a, b in text_blocks(texts):
                s = ShingleSets(WordBlock(texts.slice(a, b - a), lower=True), size)
                keys, one = np.unique(s.key, return_index=True)
                one = one[~contains(seen, keys) & (s.n[one] > 0)]
                seen = np.union1d(seen, keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.key[one].view(np.int64)), pa.array([s.values[s.first[i]:s.first[i + 1]].tobytes() for i in one], pa.binary())], names=["key", "shingles"])

    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return documents.select("text").mapInArrow(run, "key long, shingles binary").join(wanted, "key")


class Pivots:
    """Some documents' sets, indexed by shingle."""

    def __init__(self, keys: list[int], sets: list[np.ndarray]):
        self.keys, self.sizes = np.array(keys, np.int64), np.array([len(x) for x in sets], np.int64)
        values = np.concatenate([np.zeros(0, np.int64), *sets])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def distances(self, values: np.ndarray) -> np.ndarray:
        """Jaccard distance of a set to every pivot."""
        start, end = np.searchsorted(self.values, values), np.searchsorted(self.values, values, "right")
        count = end - start
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
        overlap = np.bincount(self.owner[at], minlength=len(self.keys))
        return 1 - overlap / (self.sizes + len(values) - overlap)


def choose_pivots(keys: list[int], sets: list[np.ndarray]) -> Pivots:
    """Those of the given documents that are not close to an earlier one."""
    every, chosen = Pivots(keys, sets), []
    covered = np.zeros(len(keys), bool)
    for i in range(len(keys)):
        if not covered[i]:
            chosen.append(i)
            covered |= every.distances(sets[i]) <= 0.5
    return Pivots([keys[i] for i in chosen], [sets[i] for i in chosen])


def _document_regions(sets: DataFrame, percent: int) -> DataFrame:
    """``region, key, probe``: Voronoi regions of documents that resemble many others."""
    radius = 1 - percent / 100
    regions = []
    waiting = sets.select("key", "shingles")
    while sample := waiting.orderBy(F.xxhash64("key")).limit(PIVOTS).collect():
        pivots = choose_pivots([r["key"] for r in sample], [np.frombuffer(r["shingles"], np.int64) for r in sample])

        def place(batches, pivots=pivots):
            for batch in batches:
                near = []
                for raw in batch.column(1):
                    distance = pivots.distances(np.frombuffer(raw.as_buffer(), np.int64))
                    own = distance.min()
                    near.append(pivots.keys[distance <= min(own + 2 * radius, FAR + radius) + 1e-9].tolist() + [None] * bool(own > FAR))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.list_(pa.int64()))], names=["key", "pivots"])

        placed = waiting.mapInArrow(place, "key long, pivots array<long>").select("key", F.explode("pivots").alias("pivot")).checkpoint()
        regions.append(placed.where("pivot is not null"))
        waiting = waiting.join(placed.where("pivot is null"), "key", "left_semi").checkpoint()
    if not regions:
        return sets.sparkSession.createDataFrame([], "region long, key long, probe boolean")
    members = regions[0]
    for more in regions[1:]:
        members = members.unionByName(more)
    # A region of many documents is cut into blocks, and each block meets itself and every later one.
    size = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key", "pivot"), F.col("blocks")).cast("int")
    blocked = members.join(size, "pivot").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return blocked.select(F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "key", (F.col("own") <= F.col("other")).alias("probe"))


def group_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to.

    A link joins documents with ``100 * overlap >= percent * union`` over distinct runs of ``size`` words.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    documents = documents.select("doc_id", "text")
    n_words, common = frequent_keys(documents, lambda block: ShingleSets(block, size).values, 20, COMMON_SHINGLES, lower=True)
    kind = dict(documents.dtypes)["doc_id"]
    described = documents.mapInArrow(
        _describe(size, percent, common), f"doc_id {kind}, n_shingles long, key long, resembles_many boolean, sketch binary").checkpoint()

    dealt_windows = documents.select("text").mapInArrow(
        _windows(size, percent, common, 1 + n_words // WORDS_PER_BUCKET), "bucket long, shingle array<long>, key array<long>, n array<int>, left array<int>")
    pairs = dealt_windows.groupBy("bucket").applyInArrow(_pairs(percent), "a long, b long").distinct()
    one = described.where("key is not null").groupBy("key").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    side = lambda x: one.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    close = (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
             .mapInArrow(_could_link(percent), "a long, b long").checkpoint())
    around_sets = close.select(F.col("a").alias("region"), F.col("b").alias("key"), F.lit(False).alias("probe")).unionByName(
        close.select("a").distinct().select(F.col("a").alias("region"), F.col("a").alias("key"), F.lit(True).alias("probe")))

    many = described.where("resembles_many").select("key").distinct().checkpoint()
    around_documents = _document_regions(_with_sets(documents, many, size).groupBy("key").agg(F.first("shingles").alias("shingles")).checkpoint(), percent)
    regions = around_sets.unionByName(around_documents).checkpoint()
    total = regions.join(one, "key").agg(F.sum("n")).first()[0] or 0
    task = F.pmod(F.xxhash64("region"), F.lit(1 + 4 * total // TASK_SHINGLES)).alias("task")
    links = _with_sets(documents, regions, size).groupBy(task).applyInArrow(_join_regions(percent), "src long, dst long")

    groups = connected_components(links).select(F.col("node").alias("key"), "label")
    labelled = described.select("doc_id", "n_shingles", "key").join(groups, "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))

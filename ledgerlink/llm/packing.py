"""Pack tokenised documents into fixed-length training sequences.

Every document becomes its token ids and one end id.  Documents longer than a sequence are cut
into full pieces; only the tail of each document (its last, shorter piece) has to be packed.
Tails are dealt evenly into groups of bounded size, and each group is packed by itself: best fit
in decreasing order, then a local search that moves and exchanges tails between underfull
sequences so that the sum of squared fills grows until sequences fall empty.  A group wastes less
than about one sequence, so the total stays within one sequence per ``GROUP_ROWS`` documents of
what one global packing could reach.

Defined cases: a null or empty text has only the end id; rows may repeat and ids may be null or
tied (every row is packed as a document of its own); an empty table gives an empty result; other
columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.words import WHITE_SPACE, WordBlock, text_blocks, text_column

GROUP_ROWS = 20_000
FIRST_PLACES = 1 << 16  # of a tokenizer's cache
ENCODED_TOGETHER = 4096  # units at a time, since the tokenizer's answer takes many times the memory of its ids
END_ID = 0

# --- token ids -------------------------------------------------------------------------------

# Kinds of bytes for cutting words into units that the tokenizer treats independently: letters,
# digits and other ASCII signs.  Anything else (an apostrophe, most other characters) may belong
# with its neighbours, so no cut is made beside it.
_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, np.uint8)
for _b in range(128):
    _KIND[_b] = _LETTER if chr(_b).isalpha() else _DIGIT if chr(_b).isdigit() else _SIGN
_KIND[ord("'")] = _OTHER
_KIND[list(WHITE_SPACE)] = 0
_LATIN_LEAD = 0xC3  # with 0x80-0xBF after it: the letters from A-grave to y-diaeresis, except:
_NOT_LETTERS = (0x97, 0xB7)  # the multiplication and division signs


class CachedTokenizer:
    """Token ids of many texts; each distinct unit of a word goes through the tokenizer once.

    Only for tokenizers that drop white space, lower-case their input and split letters, digits
    and other signs from each other.  A Python worker keeps the cache for as long as it lives, also
    while it does other work, so the cache only grows with the units that it meets, up to ``2**bits``
    places.  A unit lies in one of two places.
    """

    def __init__(self, definition: str, bits: int = 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most = 2**bits
        self._clear()

    def _clear(self) -> None:
        self._make_places(min(FIRST_PLACES, self.most))
        self.ids = np.zeros(FIRST_PLACES, np.uint32)
        self.used = 0

    def _make_places(self, size: int) -> None:
        self.keys, self.at, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int32), np.zeros(size, np.int32)

    def _places(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = np.uint64(len(self.keys) - 1)
        return (key & last).astype(np.int64), (key >> np.uint64(32) & last).astype(np.int64)

    def _put(self, key: np.ndarray, at: np.ndarray, length: np.ndarray) -> None:
        """Each unit in its first place if that is free, else in the second."""
        first, second = self._places(key)
        for slot in (first, second):
            some = np.flatnonzero(self.keys[first] == 0 if slot is first else self.keys[first] != key)
            self.keys[slot[some]], self.at[slot[some]], self.length[slot[some]] = key[some], at[some], length[some]

    def _keep(self, key: np.ndarray, at: np.ndarray, length: np.ndarray) -> None:
        size, units = len(self.keys), np.count_nonzero(self.keys) + len(key)
        while size < min(3 * units, self.most):
            size *= 2
        if size > len(self.keys):
            known = np.flatnonzero(self.keys)
            old = self.keys[known], self.at[known], self.length[known]
            self._make_places(size)
            self._put(*old)
        self._put(key, at, length)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units, one after the other, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int32)

    def _look_up(self, block: WordBlock, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.used > 4 * self.most:
            self._clear()
        key = block.bytes_hash(start, end)
        slot, second = self._places(key)
        slot = np.where(self.keys[slot] == key, slot, second)
        at, length = self.at[slot], self.length[slot]
        missed = np.flatnonzero(self.keys[slot] != key)
        if len(missed):
            _, one, back = np.unique(key[missed], return_index=True, return_inverse=True)
            one = missed[one]
            raw, n = block.data, np.zeros(len(one), np.int32)
            began = self.used
            for i in range(0, len(one), ENCODED_TOGETHER):
                some = one[i:i + ENCODED_TOGETHER]
                ids, n[i:i + len(some)] = self._encode([raw[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(start[some].tolist(), end[some].tolist())])
                while len(self.ids) < self.used + len(ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
            begin = (began + np.cumsum(n, dtype=np.int64) - n).astype(np.int32)
            self._keep(key[one], begin, n)
            at[missed], length[missed] = begin[back], n[back]
        return at, length

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        block = WordBlock(texts, lower=True)
        raw = block.data
        kind = _KIND[raw]
        if len(raw):
            lead = np.flatnonzero(raw[:-1] == _LATIN_LEAD)
            lead = lead[~np.isin(raw[lead + 1], _NOT_LETTERS)]
            kind[lead] = kind[lead + 1] = _LETTER
        cut = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1:
            cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] < _OTHER) & (kind[:-1] < _OTHER) & block.inside[1:] & block.inside[:-1]
        starts, ends = cut.copy(), cut
        starts[block.start] = True
        ends[block.end] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        # Where a word ends and the next text begins with a word, one place is both.
        first = np.searchsorted(starts, block.offsets)
        at, length = self._look_up(block, starts, ends)
        before = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        ids = self.ids[np.repeat(at - before[:-1], length) + np.arange(before[-1])]
        bounds = before[first]
        whole = raw.tobytes()
        odd = any(s in whole for s in self.special)
        for i in range(len(texts)):
            if odd and any(s in block.text(i) for s in self.special):
                yield self._encode([texts[i].as_py()])[0]
            else:
                yield ids[bounds[i]:bounds[i + 1]]


_tokenizers: dict[int, CachedTokenizer] = {}


def _cached(definition: str) -> CachedTokenizer:
    # Kept between the tasks of one Python worker.
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = CachedTokenizer(definition)
    return _tokenizers[key]


def piece_checksums(ids: np.ndarray, size: int) -> list[int]:
    """CRC-32 of each piece of the ids and the end id, as little-endian 32-bit integers."""
    raw = ids.astype("<u4", copy=False)
    crcs = [zlib.crc32(raw[i:i + size]) for i in range(0, len(raw) + 1, size)]
    crcs[-1] = zlib.crc32(END_ID.to_bytes(4, "little"), crcs[-1])
    return crcs


# --- packing ---------------------------------------------------------------------------------


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of each item: items in decreasing order, each to the fullest bin that still holds it."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set where some bin has room r
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, used
            used += 1
        bins[i] = b
        room -= n
        with_room[room].append(b)
        rooms |= 1 << room
    return bins


def local_search(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Empty bins by moves and exchanges that increase the sum of squared fills.

    The emptiest bin gives items away: one item for none, for one smaller item, or two items for
    one.  Each step makes a fuller bin fuller, so the search ends; it also ends as soon as no
    packing could use fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, minlength=bins.max(initial=-1) + 1).astype(np.int64)
    least = -(-int(lengths.sum()) // size)
    stuck: set[int] = set()
    while np.count_nonzero(fill) > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < size))
        open_bins = open_bins[~np.isin(open_bins, list(stuck))]
        if len(open_bins) < 2:
            break
        giver = int(open_bins[np.argmin(fill[open_bins])])
        others = np.flatnonzero((fill[bins] < size) & (bins != giver))
        taken = np.concatenate([lengths[others], np.zeros(len(open_bins), np.int64)])  # 0: a plain move
        into = np.concatenate([bins[others], open_bins])
        room = np.where(into == giver, -1, size - fill[into])
        mine = np.flatnonzero(bins == giver)
        gifts = [(i,) for i in mine.tolist()] + [(i, j) for a, i in enumerate(mine.tolist()) for j in mine[a + 1:].tolist()]
        best, step = 0, None
        for gift in gifts:
            gain = int(lengths[list(gift)].sum()) - taken
            worth = np.where((gain > 0) & (gain <= room), gain * (fill[into] - fill[giver] + gain), 0)
            k = int(np.argmax(worth))
            if worth[k] > best:
                best, step = int(worth[k]), (gift, k, int(gain[k]))
        if step is None:
            stuck.add(giver)
            continue
        gift, k, gain = step
        target = int(into[k])
        bins[list(gift)] = target
        if k < len(others):
            bins[others[k]] = giver
        fill[target] += gain
        fill[giver] -= gain
        stuck.discard(target)
    return bins


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in the bin of each item (0 < length <= size); bins count from 0."""
    lengths = lengths.astype(np.int64)
    bins = local_search(lengths, best_fit(lengths, size), size)
    _, bins = np.unique(bins, return_inverse=True)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    opens = np.concatenate([[True], np.diff(bins[order]) > 0])[:len(order)]
    base = np.maximum.accumulate(np.where(opens, ends - lengths[order], 0))
    places = np.empty(len(order), np.int64)
    places[order] = ends - lengths[order] - base
    return bins, places


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, group_rows: int = GROUP_ROWS,
         id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids.

    One row per piece: the document's id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    groups = max(1, -(-documents.count() // group_rows))

    def tokenise(batches):
        tokenizer = _cached(definition)
        row = TaskContext.get().partitionId()
        for batch in batches:
            texts = text_column(batch.column(1))
            for a, b in text_blocks(texts):
                crcs, n_ids = [], []
                for ids in tokenizer.texts(texts.slice(a, b - a)):
                    n_ids.append(len(ids) + 1)
                    crcs.append(piece_checksums(ids, size))
                group = (row + np.arange(b - a)) % groups
                row += b - a
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n_ids, pa.int64()), pa.array(crcs, pa.list_(pa.int64())), pa.array(group, pa.int64())],
                    names=["id", "n_ids", "crcs", "group"])

    def place(table: pa.Table) -> pa.Table:
        n_ids = table["n_ids"].to_numpy()
        tail = n_ids % size
        full = n_ids // size
        bins, places = np.zeros(len(tail), np.int64), np.zeros(len(tail), np.int64)
        some = np.flatnonzero(tail)
        bins[some], places[some] = pack_lengths(tail[some], size)
        base = int(table["group"][0].as_py()) << 40
        first_full = base + bins.max(initial=0) + 1 + np.cumsum(full) - full
        return (table.drop_columns(["group"]).append_column("tail_sequence", pa.array(base + bins))
                .append_column("tail_offset", pa.array(places)).append_column("full_sequence", pa.array(first_full)))

    kind = dict(documents.dtypes)[id_column]
    tokens = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        tokenise, f"id {kind}, n_ids long, crcs array<long>, `group` long")
    placed = tokens.groupBy("group").applyInArrow(
        place, f"id {kind}, n_ids long, crcs array<long>, tail_sequence long, tail_offset long, full_sequence long")
    pieces = placed.select("*", F.posexplode("crcs").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * size
    is_full = F.col("n_ids") - start >= size
    return pieces.select(
        F.col("id").alias(id_column), "piece", start.alias("start"),
        F.least(F.col("n_ids") - start, F.lit(size)).cast("long").alias("length"), "ids_crc32",
        F.when(is_full, F.col("full_sequence") + F.col("piece")).otherwise(F.col("tail_sequence")).alias("sequence_id"),
        F.when(is_full, F.lit(0)).otherwise(F.col("tail_offset")).cast("long").alias("offset"),
    )

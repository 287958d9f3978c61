"""Remove exact copies of texts by a minimal perfect hash over known digests.

Every text is known by its SHA-256.  Digests are dealt to small parts by their leading bits, and
each part gets a minimal perfect hash: a function of about three bits a digest that gives each one a
slot of its own, with no slot left over.  A slot holds the full digest and where its winner is.  A
text is looked up by computing its slot and comparing all bytes of the digest, so a text that the
index doesn't hold is never taken for one that it does.

``find_copies`` judges documents against an index of earlier documents, or against themselves.  In
the latter case only digests that occur twice or more need slots; a text without a slot is unique.

A third of all documents may be copies of one text: digests are counted where they are before any
shuffle, and the documents of a full part are dealt to as many tasks as they need, each with its
own copy of the part's index.  Tasks stream their documents, whatever their number.

Defined cases: a null text is an empty one; texts are compared whole, also very long ones; of rows
that repeat the winning id and text exactly one is kept; null ids lose to all others; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

ROWS_PER_PART = 2_000  # documents that the digests of one part stand for, if none has many copies
ROWS_PER_SHARE = 4_000  # documents of a part that one task looks up
BITS_PER_DIGEST = 1.7
EMPTY_SLOT = -1


# ---- the hash function -------------------------------------------------------------------------

def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (four 64-bit words) in the bit array of a level."""
    mixed = words[:, (level + 1) % 4] * np.uint64(2 * level + 1) ^ (words[:, level % 4] >> np.uint64(level % 29))
    return ((mixed >> np.uint64(11)) % np.uint64(size)).astype(np.int64)


def build_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of all levels for distinct digests of 32 bytes each.

    A digest that is alone at its place of a level sets the bit there; the others go on to the next.
    """
    sizes, levels, rest = [], [], digests.view(np.uint64).reshape(-1, 4)
    for level in count():
        if not len(rest):
            return sizes, np.concatenate([np.zeros(0, bool), *levels])
        sizes.append(int(BITS_PER_DIGEST * len(rest)) + 8)
        place = _place(rest, level, sizes[-1])
        levels.append(np.bincount(place, minlength=sizes[-1]) == 1)
        rest = rest[~levels[-1][place]]


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest; one that the hash was not built for gets any slot, or EMPTY_SLOT."""
    words = digests.view(np.uint64).reshape(-1, 4)
    slots, rest, start, before = np.full(len(words), EMPTY_SLOT), np.arange(len(words)), 0, np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        place = start + _place(words[rest], level, size)
        hit = bits[place]
        slots[rest[hit]] = before[place[hit]]
        rest, start = rest[~hit], start + size
    return slots


# ---- the index ---------------------------------------------------------------------------------

def _digests(column: pa.Array) -> np.ndarray:
    """Digests as rows of 32 bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def digest_documents(documents: DataFrame) -> DataFrame:
    """``row, doc_id, digest`` of every document, kept so that texts are read once."""
    shared_dir(documents.sparkSession)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", digest.alias("digest")).checkpoint()


def _part(parts: int):
    """Part of a digest, from its first seven bytes."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(parts)).alias("part")


def index_digests(digests: DataFrame, least: int = 1) -> DataFrame:
    """Index of the digests with at least ``least`` documents; one row per part.

    The winner of a digest is the document with the largest id.  Columns: part, parts (how many
    there are), the hash, and in the order of the slots digests, winners and group sizes.
    """
    kind = dict(digests.dtypes)["doc_id"]
    parts = digests.count() // ROWS_PER_PART + 1
    known = (digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") >= least).select(_part(parts), "digest", "winner.doc_id", "winner.row", "copies"))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = _digests(table["digest"])
        sizes, bits = build_hash(keys)
        order = np.argsort(find_slots(keys, sizes, bits))
        held = table.take(order)
        one = lambda column: pa.array([column.to_pylist()], pa.list_(column.type))
        return pa.table({
            "part": table["part"][:1], "parts": pa.array([parts], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "bits": [np.packbits(bits).tobytes()], "digests": [keys[order].tobytes()],
            "winner_ids": one(held["doc_id"]), "winner_rows": one(held["row"]), "copies": one(held["copies"])})

    return known.groupBy("part").applyInArrow(
        build, f"part long, parts long, sizes array<long>, bits binary, digests binary, winner_ids array<{kind}>, winner_rows array<long>, copies array<long>")


class _Part:
    """The index of one part; without an entry, of none."""

    def __init__(self, entries: pa.StructArray):
        value = lambda name, none: entries.field(name)[0].as_py() if len(entries) else none
        self.sizes, self.digests = value("sizes", []), _digests(pa.array([value("digests", b"")]))
        self.bits = np.unpackbits(np.frombuffer(value("bits", b""), np.uint8), count=sum(self.sizes)).astype(bool)
        self.winners = [entries.field(name).flatten() for name in ("winner_ids", "winner_rows", "copies")]

    def find(self, digests: np.ndarray) -> list[pa.Array]:
        """Winner and group size of each digest, after comparing all its bytes; null where it isn't held."""
        slots = find_slots(digests, self.sizes, self.bits)
        some = np.flatnonzero(slots != EMPTY_SLOT)
        slots[some[(self.digests[slots[some]] != digests[some]).any(axis=1)]] = EMPTY_SLOT
        return [values.take(pa.array(slots, mask=slots == EMPTY_SLOT)) for values in self.winners]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers for documents that stand behind the index of their part.

    Documents of a part without an index stand behind that of another, which doesn't hold them.
    """
    part = None
    for batch in batches:
        index, found = batch.column("index"), []
        part = part or _Part(index[:0])
        heads = [*np.flatnonzero(index.is_valid()).tolist(), len(batch)]
        found.append(part.find(_digests(batch.column("digest")[:heads[0]])))
        for head, end in zip(heads, heads[1:]):
            part = _Part(index[head:head + 1])
            found.append(part.find(_digests(batch.column("digest")[head + 1:end])))
        documents = batch.filter(index.is_null())
        yield pa.RecordBatch.from_arrays([*[documents.column(c) for c in ("row", "doc_id", "digest")], *map(pa.concat_arrays, zip(*found))],
                                         names=["row", "doc_id", "digest", "keep_id", "keep_row", "copies"])


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digests`` with the winner and group size that the index has for each, null where it has none."""
    kind = dict(digests.dtypes)["doc_id"]
    parts = (index.select("parts").first() or (1,))[0]
    placed = digests.select("row", "doc_id", "digest", _part(parts))
    full = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SHARE).alias("shares")).where(F.col("shares") > 1)
    share = F.pmod(F.xxhash64("row"), F.coalesce("shares", F.lit(1)))
    documents = placed.join(full, "part", "left").select("part", share.alias("share"), "row", "doc_id", "digest")
    entries = index.join(full, "part", "left").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1)).alias("share"), F.struct(*index.columns[2:]).alias("index"))
    dealt = documents.unionByName(entries, allowMissingColumns=True).repartition("part", "share")
    return dealt.sortWithinPartitions("part", "share", F.col("index").isNull()).mapInArrow(
        _look_up, f"row long, doc_id {kind}, digest binary, keep_id {kind}, keep_row long, copies long")


# ---- copies ------------------------------------------------------------------------------------

def find_copies(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Without ``history`` the documents are judged among themselves.  ``history`` is an index made by
    ``index_digests`` from earlier documents: a text that it holds is dropped in favour of its
    earlier winner, and the texts that it doesn't hold are judged among themselves.
    """
    digests = digest_documents(documents)
    if history is None:
        found = look_up(digests, index_digests(digests, least=2).checkpoint())
        own = F.col("keep_row").isNull() | (F.col("keep_row") == F.col("row"))
        keep_id, size = F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")), F.coalesce("copies", F.lit(1))
        return found.select("doc_id", keep_id.alias("keep_id"), size.cast("long").alias("group_size"), own.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    known = look_up(digests, history).checkpoint()
    members = known.where(F.col("keep_row").isNotNull()).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.lit(False).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    new = known.where(F.col("keep_row").isNull())
    groups = new.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    return members.unionByName(new.select("doc_id", "row", "digest").join(groups, "digest").select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("winner.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256")))

"""Compress vectors to short codes with small integer codebooks.

Components become integers, ``floor(scale * x)``, and a vector is cut into equal consecutive parts.
Each part position has a codebook of integer entries; the code of a vector names the nearest entry
for each of its parts.  Integers make distances, sums and so the codes exact, however Spark deals
the rows.

Each task keeps its vectors as flat blocks: for each part position it sorts the parts along a
Hilbert curve and cuts them into blocks of neighbours, with the smallest box around each block and
the sum of its parts.  In a round the distances from a box to the entries rule most of them out: an
entry whose nearest corner is farther than another's farthest can't win anywhere in the box.  A block
with one entry left is counted by its sum alone; in the others only the listed entries are
compared.  Blocks are written once and read in every round; a round sends one sum per component of
an entry from each task.

Defined cases: a vector that is null or holds a null or non-finite component is left out; ties go to
the lower entry; rows that repeat an id are all coded, and count among the first entries like any
other; with fewer vectors than entries there are as many entries as vectors; an empty table gives no
rows; null labels form one group; other columns are ignored.  Vectors of different lengths, or
components beyond +-2**24 after scaling, whose squares could leave 64 bits, stop the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

VECTORS_PER_CHUNK = 32_768
BLOCK = 16
LARGEST_COMPONENT = 2**24
KERNEL_CELLS = 2**20  # distances that are computed at once


# ---- flat blocks along a Hilbert curve ---------------------------------------------------------

def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point (row) on a Hilbert curve through the box around all of them.

    Skilling's transform: from the highest bit down, swap or invert the axes as the curve turns,
    then Gray-decode.  The key interleaves the bits of at most 60 axes.
    """
    axes = (points - points.min(axis=0)).T[:60].copy()
    bits = min(max(int(axes.max(initial=0)).bit_length(), 1), max(60 // len(axes), 1))
    axes >>= max(int(axes.max(initial=0)).bit_length() - bits, 0)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


@dataclass
class FlatBlocks:
    """Parts of one position, sorted and cut into blocks; the last point fills up the last block."""

    order: np.ndarray  # vector of each point
    points: np.ndarray  # blocks x BLOCK x width
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    counts: np.ndarray

    @classmethod
    def sort(cls, parts: np.ndarray) -> FlatBlocks:
        return cls.cut(order := np.argsort(hilbert_keys(parts), kind="stable"), parts[order])

    @classmethod
    def cut(cls, order: np.ndarray, points: np.ndarray) -> FlatBlocks:
        starts = np.arange(0, len(points), BLOCK)
        full = np.concatenate([points, np.repeat(points[-1:], -len(points) % BLOCK, axis=0)]).reshape(len(starts), BLOCK, -1)
        return cls(order, full, full.min(axis=1), full.max(axis=1), np.add.reduceat(points, starts, axis=0), np.diff(np.append(starts, len(points))))

    def shortlists(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per block, how many entries can be nearest to a point of its box, and all entries, those first."""
        low, high = self.low[:, None] - entries, entries - self.high[:, None]
        near = (np.maximum(np.maximum(low, high), 0) ** 2).sum(axis=2)
        far = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        possible = near <= far.min(axis=1, keepdims=True)
        return possible.sum(axis=1), np.argsort(~possible, axis=1, kind="stable")

    def nearest(self, entries: np.ndarray, settled: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(blocks, nearest entry of each of their points, squared distance), for blocks alike in length of list.

        Without ``settled``, blocks with a single possible entry are left out.
        """
        sizes, listed = self.shortlists(entries)
        width, least = 1, 0 if settled else 1
        while least < len(entries):
            alike = np.flatnonzero((sizes > least) & (sizes <= width))
            step = max(KERNEL_CELLS // (BLOCK * width), 1)
            for blocks in (alike[i:i + step] for i in range(0, len(alike), step)):
                names = listed[blocks, :width]
                names = np.where(np.arange(names.shape[1]) < sizes[blocks, None], names, names[:, :1])
                away = ((self.points[blocks][:, :, None] - entries[names][:, None]) ** 2).sum(axis=3)
                best = away.argmin(axis=2)
                yield blocks, np.take_along_axis(names, best, axis=1), np.take_along_axis(away, best[:, :, None], axis=2)[:, :, 0]
            width, least = 2 * width, max(width, 1)

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry: how many points it is nearest to, and their sum."""
        out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        sizes, listed = self.shortlists(entries)
        alone = sizes == 1
        np.add.at(out, listed[alone, 0], np.column_stack([self.counts, self.sums])[alone])
        for blocks, names, _ in self.nearest(entries, settled=False):
            real = np.arange(BLOCK) < self.counts[blocks, None]
            points = self.points[blocks][real]
            np.add.at(out, names[real], np.column_stack([np.ones(len(points), np.int64), points]))
        return out

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance, in the order of the vectors."""
        names, away = np.zeros((2, *self.points.shape[:2]), np.int64)
        for blocks, found, distance in self.nearest(entries):
            names[blocks], away[blocks] = found, distance
        out = np.zeros((2, len(self.order)), np.int64)
        out[:, self.order] = names.reshape(-1)[:len(self.order)], away.reshape(-1)[:len(self.order)]
        return out[0], out[1]


# ---- Spark jobs --------------------------------------------------------------------------------

def usable_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the usable rows, components as integers."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    return table.where(sound).select("vec_id", "label", whole.alias("vector"))


def block_vectors(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Chunks of vectors as flat blocks: ids and labels, and per part position the order and the sorted points."""
    kinds = dict(vectors.dtypes)

    def chunk(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
        values = np.concatenate([c.flatten().to_numpy() for c in rows["vector"].chunks])
        if (lengths != parts * width).any() or np.abs(values).max(initial=0) > LARGEST_COMPONENT:
            raise ValueError(f"vectors need {parts * width} components of at most {LARGEST_COMPONENT} after scaling")
        values = values.reshape(-1, parts, width)
        sorted_parts = [FlatBlocks.sort(values[:, i]) for i in range(parts)]
        order = np.array([b.order for b in sorted_parts], "<i4")
        points = np.array([values[b.order, i] for i, b in enumerate(sorted_parts)], "<i4")
        one = lambda name: pa.array([rows[name].to_pylist()], pa.list_(rows[name].type))
        return pa.RecordBatch.from_arrays([one("vec_id"), one("label"), pa.array([order.tobytes()]), pa.array([points.tobytes()])], names=["vec_ids", "labels", "order", "points"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= VECTORS_PER_CHUNK:
                yield chunk(pa.Table.from_batches(held))
                held = []
        if sum(map(len, held)):
            yield chunk(pa.Table.from_batches(held))

    return vectors.mapInArrow(chunks, f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, order binary, points binary")


def _flat_blocks(order: pa.Scalar, points: pa.Scalar, parts: int) -> list[FlatBlocks]:
    order = np.frombuffer(order.as_py(), "<i4").reshape(parts, -1)
    points = np.frombuffer(points.as_py(), "<i4").reshape(*order.shape, -1).astype(np.int64)
    return [FlatBlocks.cut(o, p) for o, p in zip(order, points)]


def train_codebooks(chunks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (parts x entries x width) after rounds of moving each entry to the mean of its parts."""
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
            for batch in batches:
                for order, points in zip(batch.column("order"), batch.column("points")):
                    total += [b.entry_sums(book) for b, book in zip(_flat_blocks(order, points, len(books)), books)]
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], names=["cell", "total"])

        # As many rows as the codebooks have numbers, whatever the number of vectors.
        rows = chunks.select("order", "points").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), np.int64)
        total.reshape(-1)[rows["cell"].to_numpy()] = rows["total"].to_numpy()
        codebooks = np.where(total[:, :, :1] > 0, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), codebooks)
    return codebooks


def compress(table: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` of every usable vector.

    The codebooks start from the vectors with the smallest ids.  ``code`` has two hexadecimal
    digits for each part; ``error`` is the squared distance to the coded vector.
    """
    if not 0 < entries <= 256:
        raise ValueError("two digits name at most 256 entries")
    shared_dir(table.sparkSession)
    vectors = usable_vectors(table, vector, scale)
    first = vectors.orderBy(F.col("vec_id").isNull(), "vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].to_pylist()
    if first and (len({*map(len, first)}) > 1 or not first[0] or len(first[0]) % parts):
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    width = len(first[0]) // parts if first else 1
    start = np.array(first, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    chunks = block_vectors(vectors, parts, width).checkpoint()
    codebooks = train_codebooks(chunks, start, rounds) if first else start
    kinds = dict(vectors.dtypes)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, order, points in zip(*batch.columns):
                found = [b.assign(book) for b, book in zip(_flat_blocks(order, points, parts), codebooks)]
                digits = np.array([names for names, _ in found], np.uint8).T.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array(sum(away for _, away in found))], names=["vec_id", "label", "code", "error"])

    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = chunks.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def add_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the error summed over all rows with an equal label."""
    shared_dir(coded.sparkSession)
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).drop("_label")

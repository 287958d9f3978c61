"""Words of many texts at once, as numpy arrays.

Tasks receive texts as Arrow batches.  ``text_blocks`` cuts a batch into blocks of about
a megabyte (a longer single text is a block of its own), and ``WordBlock`` finds every word of
a block and a 64-bit hash of it without a Python loop over words.  Equal words, and equal runs
of words, have equal hashes in every block, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2**64))


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", _inverse(self.base))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``run_hash`` gives the hash of any run of ``values``."""
    up, _ = _powers.get(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=out[1:])
    return out


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end), equal wherever the same run of values stands."""
    _, down = _powers.get(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one string array, null as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``block_bytes`` each, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield start, stop
        start = stop


class WordBlock:
    """The words of some texts.

    ``start`` and ``end`` are byte places in ``data``; ``first[i]:first[i + 1]`` are the words
    of text i; ``hash`` has a 64-bit hash per word.  ``separators`` are the bytes between words.
    """

    def __init__(self, texts: pa.Array, separators=WHITE_SPACE, lower: bool = False):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        if lower:
            raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
        self.data = raw
        kind = np.ones(256, bool)
        kind[list(separators)] = False
        inside = kind[raw]
        before = np.empty_like(inside)
        if len(raw):
            before[0], before[1:] = False, inside[:-1]
            before[self.offsets[:-1][self.offsets[:-1] < len(raw)]] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        if len(raw):
            after[-1], after[:-1] = False, inside[1:]
            ends = self.offsets[1:]
            after[ends[ends > 0] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.inside = inside
        self.first = np.searchsorted(self.start, self.offsets)
        self._byte_sums: np.ndarray | None = None
        self._hash: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def bytes_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if self._byte_sums is None:
            self._byte_sums = run_sums(_BYTE_VALUES[self.data])
        return run_hash(self._byte_sums, start, end)

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            self._hash = self.bytes_hash(self.start, self.end)
        return self._hash

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one text."""
        n = len(self)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], self.counts)[: n - size + 1]
        at = np.flatnonzero(np.arange(size, n + 1) <= last)
        return at, run_hash(run_sums(self.hash), at, at + size)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def join_words(self, keep: np.ndarray) -> list[bytes]:
        """For each text, its words for which ``keep`` holds, joined by one space."""
        kept = np.flatnonzero(keep)
        last = np.ones(len(kept), bool)
        last[:-1] = np.diff(self.doc[kept]) > 0
        raw, steps = self.data.copy(), np.zeros(len(self.data) + 2, np.int8)
        raw[self.end[kept[~last]]] = 0x20  # the byte behind a word that another one follows
        steps[self.start[kept]] += 1
        np.subtract.at(steps, self.end[kept] + ~last, 1)
        taken = np.cumsum(steps[:len(raw)], dtype=np.int8) > 0
        places = np.concatenate([[0], np.cumsum(taken)])[self.offsets]
        out = raw[taken].tobytes()
        return [out[s:e] for s, e in zip(places[:-1].tolist(), places[1:].tolist())]


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in a window that begins at ``starts`` and has ``size`` places."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:-1]) > 0

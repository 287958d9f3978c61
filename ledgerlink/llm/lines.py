"""Remove lines that the corpus already has elsewhere, also when they differ slightly.

1. Lines are normalised: capitals, digits and signs don't count.  Of lines that are then equal, the
   earliest (by document id, then place) stays.
2. Each different line gets a 64-bit SimHash of its words, and its words are dealt to parts by their
   hash.  The blocks to join on are made of whole parts: two parts of six for short lines, one of more
   parts for long ones.  A changed word touches two parts at most, so by the pigeonhole principle lines
   with few changes share a block.  Blocks of fingerprint bits would not do: lines that are 80% alike
   differ in a dozen bits, and blocks short enough to survive that are shared by chance everywhere.
3. Lines that share a block and have close fingerprints (``DIFFERENT_BITS``, or ``LONG_LINE_BITS`` for
   long ones) are verified by the edit distance of their normalised text.  Of the lines of a block only
   as many pairs are tried as connect them.  Where one of these fails, all pairs between the parts that
   it leaves are tried as well.
4. Of each connected group of lines, one occurrence stays: the earliest.

Lines of fewer than ``min_words`` words always stay.  In scripts written without spaces, two Chinese
or Japanese characters count as a word, or four Thai, Lao, Tibetan, Burmese or Khmer ones, and the
SimHash also takes each pair of neighbouring characters.  Copies meet in their Arrow batch first, so a
line that a third of all documents share costs a few rows per batch.  Of all pairs of lines that are
80% alike, well over nine in ten are found; most of the others are short and differ in several words.

Ids are integers.  Defined cases: a null text has no lines and stays null; null ids come before all
others; rows that share id and text count as one document; an empty table gives an empty result; all
other columns are kept.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.dealing import contains, deal, dealt
from ledgerlink.llm.words import WordBlock, mix, run_hash, run_sums, text_blocks, text_column
from ledgerlink.operators.components import connected_components
from ledgerlink.session import shared_dir

DIFFERENT_BITS = 18
LONG_LINE, LONG_LINE_BITS = 150, 14  # characters from which a line's fingerprint is steadier, and its bits
SHORT_LINE = 24  # words from which a line's blocks are single parts
PARTS = 6  # of a short line; a long one has as many per SHORT_LINE words
PARTS_USED = 2 * PARTS
BLOCK_WORDS = 4  # least words of a block of a long line
BYTES_PER_BUCKET = 1 << 21
BROADCAST_ROWS = 1_000_000
TOGETHER = 2048  # characters up to which lines are compared many at a time
STRIPS, STEPS = 8192, 32  # 64-row strips of edit tables at a time, and columns after which idle ones are left out
NO_ID = -(2**63)
LOW_HALF = 2**32 - 1  # a line's place has its number in the high half and its text's hash in the low half

_SIGNS = [b for b in range(128) if not chr(b).isalnum()]
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[ord("0"):ord("9") + 1] = ord("0")

# Scripts written without spaces: first and last character, and quarters of a word that one stands for.
UNSPACED = ((0x0E00, 0x109F, 1), (0x1780, 0x17FF, 1), (0x3040, 0x30FF, 2), (0x3400, 0x4DBF, 2), (0x4E00, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0xFF66, 0xFF9D, 2))
_UNSPACED_LEAD = np.zeros(256, bool)
_UNSPACED_LEAD[[0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0]] = True


def normalised_lines(texts: pa.Array) -> tuple[WordBlock, np.ndarray, np.ndarray]:
    """The words of every line, and each line's text and number in it."""
    texts = texts.cast(pa.large_string())
    parts = pc.split_pattern(texts, "\n")
    offsets = parts.offsets.to_numpy()
    lines = parts.flatten()
    _, at, data = lines.buffers()
    raw = _PLAIN[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0, np.uint8)
    plain = pa.LargeStringArray.from_buffers(len(lines), at, pa.py_buffer(raw), None, 0, lines.offset)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return WordBlock(plain, _SIGNS), text, np.arange(len(lines)) - (offsets[:-1] - offsets[0])[text]


def unspaced_characters(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and part of a word (in quarters) of each character of a script written without spaces."""
    lead = np.flatnonzero(_UNSPACED_LEAD[block.data])
    end = lead + np.where(block.data[lead] == 0xF0, 4, 3)
    lead, end = lead[end <= len(block.data)], end[end <= len(block.data)]
    a, b, c = (block.data[lead + i].astype(np.int64) for i in range(3))
    code = np.where(a == 0xF0, (b & 63) << 12 | (c & 63) << 6, (a & 15) << 12 | (b & 63) << 6 | c & 63)
    part = np.zeros(len(code), np.int64)
    for first, last, quarters in UNSPACED:
        part[(a != 0xF0) & (code >= first) & (code <= last)] = quarters
    part[(a == 0xF0) & (code >= 0x20000)] = 2  # rare Chinese characters
    some = part > 0
    return lead[some], end[some], part[some]


def line_units(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What lines are fingerprinted by: hashes, the first of each line, and each line's length in words."""
    start, end, part = unspaced_characters(block)
    if not len(start):
        return block.hash, block.first, block.counts
    line = np.searchsorted(block.offsets, start, "right") - 1
    pair_end = end.copy()
    joined = (end[:-1] == start[1:]) & (line[:-1] == line[1:])
    pair_end[:-1][joined] = end[1:][joined]
    owner = np.concatenate([block.doc, line])
    order = np.argsort(owner, kind="stable")
    units = np.concatenate([block.hash, block.bytes_hash(start, pair_end)])[order]
    length = block.counts + np.bincount(line, part, minlength=len(block.counts)).astype(np.int64) // 4
    return units, np.searchsorted(owner[order], np.arange(len(block.counts) + 1)), length


def line_hashes(block: WordBlock) -> np.ndarray:
    """One hash per line, from its words in order."""
    return run_hash(run_sums(block.hash), block.first[:-1], block.first[1:])


def line_sizes(block: WordBlock) -> np.ndarray:
    """Characters of each line's normalised text: its words, joined by one space."""
    chars = np.concatenate([[0], np.cumsum(block.inside & ((block.data & 0xC0) != 0x80))])
    words = np.concatenate([[0], np.cumsum(chars[block.end] - chars[block.start])])
    return words[block.first[1:]] - words[block.first[:-1]] + np.maximum(block.counts - 1, 0)


def simhash(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the runs ``words[first:first + count]`` (count > 0).

    Bits are counted in byte-wide counters, eight to a number, so that differences of eight running sums
    count all bits of a run; a run of more than 255 words is counted in pieces.
    """
    if not len(first):
        return np.zeros(0, np.uint64)
    start = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(first - start, count)
    mixed, sums = mix(words[at]), np.zeros((8, len(at) + 1), np.uint64)
    for bit, total in enumerate(sums):
        np.cumsum(mixed >> np.uint64(bit) & np.uint64(0x0101010101010101), out=total[1:])
    pieces = -(-count // 255)
    first_piece = np.cumsum(pieces) - pieces
    begin = np.repeat(start, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first_piece, pieces))
    end = np.minimum(begin + 255, np.repeat(start + count, pieces))
    ones = np.ascontiguousarray((sums[:, end] - sums[:, begin]).T).view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1)[:, :, ::-1].reshape(-1, 64)
    if len(ones) > len(count):
        ones = np.add.reduceat(ones, first_piece, axis=0, dtype=np.int32)
    return np.packbits(ones > count[:, None] // 2, axis=1).view(np.uint64).ravel()


def _earliest(keys: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows are the earliest of their key."""
    order = np.lexsort((place, ids, keys))
    out = np.zeros(len(keys), bool)
    out[order[np.append(True, np.diff(keys[order]) != 0)[:len(order)]]] = True
    return out


def block_keys(units: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of the lines ``units[first:first + count]``: the line's number and the block's hash, whatever the order of words.

    Lines of nearly twice the length at which parts double also get the blocks of the next length, so
    that they meet slightly longer ones.  Lines of a few words also have blocks that leave out one word.
    """
    start = np.cumsum(count) - count
    words, line = mix(units[np.arange(count.sum()) + np.repeat(first - start, count)]), np.repeat(np.arange(len(count)), count)
    found = []

    def deal_words(lines: np.ndarray, parts: np.ndarray, used: int) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the words in each of the first ``used`` parts of the chosen lines."""
        some = np.flatnonzero(lines[line])
        part = ((words[some] >> np.uint64(8)) % parts[line[some]]).astype(np.int64)
        some, part = some[part < used], part[part < used]
        slot, sums = line[some] * used + part, np.zeros(len(count) * used, np.uint64)
        np.add.at(sums, slot, words[some])
        return sums.reshape(-1, used), np.bincount(slot, minlength=len(sums)).reshape(-1, used)

    short = count < SHORT_LINE
    sums, times = deal_words(short, np.full(len(count), PARTS, np.uint64), PARTS)
    for i, j in combinations(range(PARTS), 2):
        chosen = np.flatnonzero(short & (times[:, i] + times[:, j] >= np.minimum(BLOCK_WORDS - 1, (count + 1) // 2)))
        found.append((chosen, sums[chosen, i] + sums[chosen, j]))
    few, whole = (count > 2) & (count < 8), sums.sum(axis=1, dtype=np.uint64)
    left_out = np.flatnonzero(few[line])
    found += [(np.flatnonzero(few), whole[few]), (line[left_out], whole[line[left_out]] - words[left_out])]

    level = np.floor(np.log2(np.maximum(count, 1) / SHORT_LINE)).astype(np.int64)
    above = np.floor(np.log2(np.maximum(count, 1) / SHORT_LINE / 0.85)).astype(np.int64)
    for lines, height in ((~short, level), ((above > level) & (above >= 0), above)):
        sums, times = deal_words(lines, (PARTS << np.maximum(height, 0)).astype(np.uint64), PARTS_USED)
        chosen, part = np.nonzero(times >= BLOCK_WORDS)
        found.append((chosen, sums[chosen, part]))
    return np.concatenate([x for x, _ in found]), mix(np.concatenate([x for _, x in found]))


def _earliest(keys: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows are the earliest of their key."""
    order = np.lexsort((place, ids, keys))
    out = np.zeros(len(keys), bool)
    out[order[np.append(True, np.diff(keys[order]) != 0)[:len(order)]]] = True
    return out


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _deal_lines(min_words: int, buckets: int):
    """Lines dealt by their text, and their blocks dealt by the block's hash."""

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(2))
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            places, blocks, known = [], [], np.zeros(0, np.uint64)
            for a, b in text_blocks(texts):
                block, text, number = normalised_lines(texts.slice(a, b - a))
                units, first_unit, length = line_units(block)
                some, hashes = np.flatnonzero((length >= min_words) & (block.counts > 0)), line_hashes(block)
                keys = hashes[some]
                places.append((keys.view(np.int64), ids[text[some] + a], number[some] << 32 | marks[text[some] + a]))
                new, one = np.unique(keys, return_index=True)
                fresh = ~contains(known, new)
                one, known = some[one[fresh]], np.sort(np.concatenate([known, new[fresh]]))
                blocks.append(_blocks_of(hashes[one], units, first_unit[one], np.diff(first_unit)[one], line_sizes(block)[one]))
            if not sum(len(x) for x, *_ in places):
                continue
            key, id_, place = (np.concatenate(x) for x in zip(*places))
            first = _earliest(key, id_, place)
            bucket, other = _bucket(key[first], buckets), _bucket(place[~first], buckets)
            join, *columns = (np.concatenate(x) for x in zip(*blocks))
            join_bucket = _bucket(join, buckets)
            yield deal({"key": (bucket, key[first]), "id": (bucket, id_[first]), "place": (bucket, place[first]), "gone_id": (other, id_[~first]), "gone_place": (other, place[~first]),
                        "join": (join_bucket, join)} | {name: (join_bucket, x) for name, x in zip(("line", "print", "size"), columns)})

    return run


def _blocks_of(keys: np.ndarray, units: np.ndarray, first: np.ndarray, count: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash of each block of the lines, with the line's key, fingerprint and size."""
    line, join = block_keys(units, first, count)
    return join.view(np.int64), keys.view(np.int64)[line], simhash(units, first, count).view(np.int64)[line], size.astype(np.int32)[line]


_PLACES = "bucket long, key array<long>, id array<long>, place array<long>, gone_id array<long>, gone_place array<long>"
_BLOCKS = "join array<long>, line array<long>, print array<long>, size array<int>"


def _meet(percent: int):
    """Of equal lines in a bucket the earliest stays, the others are gone; lines that share a block are paired."""

    def run(table: pa.Table) -> pa.Table:
        key, ids, place = (dealt(table, x) for x in ("key", "id", "place"))
        first = _earliest(key, ids, place)
        line = dealt(table, "line")
        a, b = close_pairs(dealt(table, "join"), line, dealt(table, "print"), dealt(table, "size"), line, percent, connect=True)
        columns = {"key": key[first], "id": ids[first], "place": place[first], "gone_id": np.concatenate([ids[~first], dealt(table, "gone_id")]),
                   "gone_place": np.concatenate([place[~first], dealt(table, "gone_place")]), "a": a, "b": b}
        return pa.Table.from_batches([deal({name: (np.zeros(len(x), np.int64), x) for name, x in columns.items()})])

    return run


def close_pairs(join: np.ndarray, line: np.ndarray, prints: np.ndarray, size: np.ndarray, part: np.ndarray, percent: int, connect: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines of different parts that share a block and have close fingerprints; enough to ``connect`` them, or all.

    Lines whose lengths alone need too many edits are no pair.  In each round one line of every block
    meets all others of it that are not connected yet; lines already connected come first.
    """
    order = np.lexsort((line, join))
    order = order[np.append(True, (np.diff(join[order]) != 0) | (np.diff(line[order]) != 0))[:len(order)]]
    join, line, prints, size, part = (x[order] for x in (join, line, prints, size, part))
    seen, found = np.zeros(len(join), bool), [np.zeros((0, 2), np.int64)]
    while len(join):
        start = np.flatnonzero(np.append(True, join[1:] != join[:-1]))
        count, at = np.diff(np.append(start, len(join))), np.arange(len(join))
        lead = np.minimum.reduceat(np.where(seen, at, at + len(join)), start) % len(join)
        of = np.repeat(lead, count)
        near = np.flatnonzero(~seen & (part != part[of]) & (np.abs(size - size[of]) <= np.maximum(size, size[of]) * (100 - percent) // 100))
        near = near[np.bitwise_count(prints[near].view(np.uint64) ^ prints[of[near]].view(np.uint64)) <= np.where(np.minimum(size[near], size[of[near]]) < LONG_LINE, DIFFERENT_BITS, LONG_LINE_BITS)]
        found.append(np.column_stack([line[near], line[of[near]]]))
        if connect:
            seen[near] = True
        rest = np.ones(len(join), bool)
        rest[lead] = False
        rest &= np.repeat((count > 2) & np.logical_or.reduceat(rest & ~seen, start), count)
        join, line, prints, size, part, seen = (x[rest] for x in (join, line, prints, size, part, seen))
    both = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return both[:, 0], both[:, 1]


def _deal_candidates(buckets: int):
    """Blocks of normalised lines, given with their keys and parts."""

    def run(batches):
        for batch in batches:
            keys, texts, part = batch.column(0).to_numpy().view(np.uint64), text_column(batch.column(1)), batch.column(2).to_numpy()
            for a, b in text_blocks(texts):
                block = WordBlock(texts.slice(a, b - a), _SIGNS)
                units, first_unit, _ = line_units(block)
                line, _ = block_keys(units, first_unit[:-1], np.diff(first_unit))
                join, *columns = _blocks_of(keys[a:b], units, first_unit[:-1], np.diff(first_unit), line_sizes(block))
                bucket = _bucket(join, buckets)
                yield deal({name: (bucket, x) for name, x in zip(("join", "line", "print", "size", "part"), (join, *columns, part[a:b][line]))})

    return run


def _pairs_between_parts(percent: int):
    def run(table: pa.Table) -> pa.Table:
        a, b = close_pairs(*(dealt(table, x) for x in ("join", "line", "print", "size", "part")), percent, connect=False)
        return pa.table({"a": a, "b": b})

    return run


def _texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, line``: normalised text of the wanted lines.

    Up to ``BROADCAST_ROWS`` keys go to the tasks, which then write no other lines; more are joined.
    """
    few = wanted.count() <= BROADCAST_ROWS
    held = np.sort(wanted.toArrow()["key"].to_numpy().view(np.uint64)) if few else None

    def run(batches):
        for batch in batches:
            texts = text_column(batch.column(0))
            for a, b in text_blocks(texts):
                block, _, _ = normalised_lines(texts.slice(a, b - a))
                keys = line_hashes(block)
                some = np.arange(len(keys)) if held is None else np.flatnonzero(contains(held, keys))
                keys, one = np.unique(keys[some], return_index=True)
                one = some[one]
                chosen = WordBlock(pa.array([block.text(i) for i in one], pa.large_binary()).cast(pa.large_string()), _SIGNS)
                lines = pa.array(chosen.join_words(np.ones(len(chosen), bool)), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), lines.cast(pa.string())], names=["key", "line"])

    lines = documents.select("text").mapInArrow(run, "key long, line string")
    return (lines if few else lines.join(wanted, "key", "left_semi")).groupBy("key").agg(F.first("line").alias("line"))


def edit_distance(one: str, other: str, enough: int | None = None) -> int:
    """Edits between two texts; with ``enough``, any number above it once there are certainly more.

    A column of the edit table is kept as two whole numbers, whose bits say where it rises and falls
    from one row to the next (Myers' bit-vector method), so a column costs a few operations.  Any way
    through the table costs at least its diagonal's value less the difference in length, so texts that
    have little in common are given up early.
    """
    if len(one) > len(other):
        one, other = other, one
    if enough is not None and len(other) - len(one) > enough:
        return len(other) - len(one)
    if not one:
        return len(other)
    places: dict[str, int] = {}
    for i, sign in enumerate(one):
        places[sign] = places.get(sign, 0) | 1 << i
    last, every = 1 << len(one) - 1, (1 << len(one)) - 1
    rises, falls, edits = every, 0, len(one)
    for left, sign in zip(range(len(other) - 1, -1, -1), other):
        equal = places.get(sign, 0)
        level = ((equal & rises) + rises ^ rises) | equal
        more, fewer = falls | every & ~(level | rises), rises & level
        if more & last:
            edits += 1
            if enough is not None and edits - left > enough:
                return edits - left
        elif fewer & last:
            edits -= 1
        more, fewer, equal = more << 1 | 1, fewer << 1, equal | falls
        rises, falls = (fewer | ~(equal | more)) & every, more & equal & every
        if enough is not None and not left & 15:
            column = len(other) - left
            above = (1 << min(column, len(one))) - 1
            least = column + (rises & above).bit_count() - (falls & above).bit_count() - len(other) + len(one)
            if least > enough:
                return least
    return edits


def _equal_start(one: str, other: str) -> int:
    """Length of the longest common beginning."""
    least, most = 0, min(len(one), len(other))
    while least < most:
        middle = (least + most + 1) // 2
        if one[least:middle] == other[least:middle]:
            least = middle
        else:
            most = middle - 1
    return least


def edits_by_words(one: str, other: str, enough: int) -> int:
    """Edits that certainly turn one text into the other, or a number above ``enough``.

    Equal text is passed over; at a difference the rest of a word is replaced, dropped or added,
    whichever is followed by most equal text.
    """
    edits = 0
    while edits <= enough:
        at = _equal_start(one, other)
        one, other = one[at:], other[at:]
        if not one or not other:
            return edits + len(one) + len(other)
        a, b = (x.find(" ") + 1 or len(x) for x in (one, other))
        _, cost, i, j = max((_equal_start(one[i:], other[j:]), -max(i, j), i, j) for i, j in ((a, b), (a, 0), (0, b)))
        one, other, edits = one[i:], other[j:], edits - cost
    return edits


def is_similar(one: str, other: str, percent: int) -> bool:
    """Whether edits leave at least ``percent`` of the longer text's characters."""
    allowed = max(len(one), len(other)) * (100 - percent) // 100
    return edits_by_words(one, other, allowed) <= allowed or edit_distance(one, other, allowed) <= allowed


def _few_edits(ones: list[str], others: list[str], allowed: np.ndarray) -> np.ndarray:
    """For each pair of texts (not empty, the first no longer than the second), whether ``allowed`` edits can do.

    This is the method of ``edit_distance`` for many pairs at once.  The rows of a pair's edit table lie
    in strips of 64, one number each.  In step t, strip s works on column t - s, when the strip above has
    just said whether that column rises or falls.  A strip only works near the diagonal, where few edits
    can lead.  Values never fall along a diagonal, so a pair is given up as soon as a strip's last row
    exceeds ``allowed`` on the diagonal that ends in the last cell.  Characters are told apart by their
    last byte only, so texts with others than Latin-1 may seem closer.
    """
    rows, columns = (np.array([len(x) for x in side]) for side in (ones, others))
    signs, text = (np.frombuffer("".join(side).encode("utf-32-le"), np.uint32).astype(np.uint8).astype(np.int64) for side in (ones, others))
    strips = (rows + 63) // 64
    first, n = np.cumsum(strips) - strips, strips.sum()
    pair = np.repeat(np.arange(len(rows)), strips)
    strip = np.arange(n) - first[pair]
    end = np.minimum(64 * (strip + 1), rows[pair])
    place = np.arange(len(signs)) - np.repeat(np.cumsum(rows) - rows, rows)
    places = np.zeros(256 * n, np.uint64)
    np.add.at(places, signs * n + np.repeat(first, rows) + place // 64, np.uint64(1) << (place % 64).astype(np.uint64))

    text *= n
    text_start, last = (np.cumsum(columns) - columns)[pair] - strip, ((end - 1) % 64).astype(np.uint64)
    start, stop, check = 65 * strip - allowed[pair] - 1, end + allowed[pair] + strip, end + (columns - rows)[pair] - 1 + strip
    one, every = np.uint64(1), np.uint64(2**64 - 1)
    state = np.zeros((5, n), np.uint64)  # where a strip's column rises and falls, its last value, and whether that rose or fell
    state[0], state[2] = every, end
    fits, done, at = np.zeros(len(rows), bool), np.zeros(len(rows), bool), np.zeros(0, np.int64)
    rises, falls, edits, up, down = state[:, at]
    for step in count(0):
        if step % STEPS == 0:
            state[:, at] = rises, falls, edits, up, down
            new = np.flatnonzero((start >= step) & (start < step + STEPS)) if step else at
            state[2, new] = state[2, new - 1] - state[3, new - 1] + state[4, new - 1] + (end[new] - end[new - 1]).astype(np.uint64)
            at = np.flatnonzero(~done[pair] & (start < step + STEPS) & (stop >= step))
            if not len(at):
                return fits
            rises, falls, edits, up, down = state[:, at]
            shift, sign = last[at], text_start[at] + step
            top, soon = np.flatnonzero(np.append(True, pair[at[1:]] != pair[at[:-1]])), np.flatnonzero(check[at] < step + STEPS)
        above_up, above_down = np.empty_like(up), np.empty_like(down)
        above_up[1:], above_down[1:] = up[:-1], down[:-1]
        above_up[top], above_down[top] = one, 0
        equal = places.take(text.take(sign, mode="clip") + at)
        sign += 1
        level = equal | falls
        equal |= above_down
        across = ((equal & rises) + rises ^ rises) | equal
        more, fewer = falls | ~(across | rises), rises & across
        up, down = more >> shift & one, fewer >> shift & one
        edits += up
        edits -= down
        more, fewer = more << one | above_up, fewer << one | above_down
        rises, falls = fewer | ~(level | more), more & level
        if step < TOGETHER // 64:
            waiting = np.flatnonzero(strip[at] > step)
            rises[waiting], falls[waiting], edits[waiting], up[waiting], down[waiting] = every, 0, end[at[waiting]], 0, 0
        due = soon[check[at[soon]] == step]
        if len(due):
            few, of = edits[due].astype(np.int64) <= allowed[pair[at[due]]], pair[at[due]]
            ended = end[at[due]] == rows[of]
            fits[of[ended & few]] = True
            done[of[ended | ~few]] = True


def similar_pairs(ones: list[str], others: list[str], percent: int) -> np.ndarray:
    """``is_similar`` of many pairs; all but long texts are compared together, in groups of like length."""
    ones, others = zip(*(sorted(x, key=len) for x in zip(ones, others))) if ones else ((), ())
    sizes = np.array([len(x) for x in others], np.int64)
    allowed, fits = sizes * (100 - percent) // 100, np.zeros(len(sizes), bool)
    together = np.array([0 < len(one) and len(other) <= TOGETHER for one, other in zip(ones, others)], bool)
    order = np.flatnonzero(together)[np.argsort(sizes[together], kind="stable")]
    for some in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // (64 * STRIPS))) + 1):
        if len(some):
            fits[some] = _few_edits([ones[i] for i in some], [others[i] for i in some], allowed[some])
    for i in np.flatnonzero(fits | ~together).tolist():
        if not together[i] or max(max(ones[i]), max(others[i])) > "\xff":
            fits[i] = is_similar(ones[i], others[i], percent)
    return fits


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            fits = similar_pairs(batch.column(2).to_pylist(), batch.column(3).to_pylist(), percent)
            yield batch.select([0, 1]).rename_columns(["src", "dst"]).filter(pa.array(fits, pa.bool_()))

    # Few rows, but each takes long: without this they would end up in one task.
    n_pairs, cores = pairs.count(), pairs.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(n_pairs // 5000, min(n_pairs // 50, 4 * cores))
    side = lambda x: texts.select(F.col("key").alias(x), F.col("line").alias(f"line_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "line_a", "line_b").repartition(tasks, "a", "b")
            .mapInArrow(run, "src long, dst long"))


def _between_parts(links: DataFrame, parts: DataFrame) -> DataFrame:
    """Links of lines as links of the different parts that these belong to."""
    side = lambda x: parts.select(F.col("key").alias(x), F.col("part").alias(f"part_{x}"))
    return links.join(side("src"), "src").join(side("dst"), "dst").select(F.col("part_src").alias("src"), F.col("part_dst").alias("dst")).where("src != dst").distinct()


def remove_repeated_lines(documents: DataFrame, percent: int = 80, min_words: int = 5) -> DataFrame:
    """``documents`` with the repeated lines cut out of ``text``, and ``n_lines`` and ``n_removed``."""
    spark = documents.sparkSession
    shared_dir(spark)
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    mark = F.hash("text").cast("long").bitwiseAND(LOW_HALF)
    texts = documents.select(id_.alias("id"), mark.alias("mark"), "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_BUCKET
    met = texts.mapInArrow(_deal_lines(min_words, buckets), f"{_PLACES}, {_BLOCKS}").groupBy("bucket").applyInArrow(_meet(percent), f"{_PLACES}, a array<long>, b array<long>").checkpoint()

    pairs = met.select(F.explode(F.arrays_zip("a", "b")).alias("x")).select("x.*").distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    candidates = _texts_of(texts, wanted).checkpoint()
    links = _similar(pairs, candidates, percent).checkpoint()
    groups = connected_components(links).select(F.col("node").alias("key"), F.col("label").alias("part")).checkpoint()
    failed = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).exceptAll(links).checkpoint()
    if not failed.isEmpty():
        # Each candidate with the part that still holds together.  From here on parts are linked, not lines.
        parts = wanted.join(groups, "key", "left").select("key", F.coalesce("part", "key").alias("part")).checkpoint()
        broken = _between_parts(failed, parts).select(F.explode(F.array("src", "dst")).alias("part")).distinct()
        again = candidates.join(parts.join(broken, "part", "left_semi"), "key").select("key", "line", "part")
        more = (again.mapInArrow(_deal_candidates(buckets), f"bucket long, {_BLOCKS}, part array<long>").groupBy("bucket")
                .applyInArrow(_pairs_between_parts(percent), "a long, b long").distinct().join(pairs, ["a", "b"], "left_anti").checkpoint())
        joined = connected_components(_between_parts(_similar(more, candidates, percent), parts)).select(F.col("node").alias("part"), "label")
        groups = parts.join(joined, "part", "left").select("key", F.coalesce("label", "part").alias("part"))
    groups = groups.withColumnRenamed("part", "label")
    grouped = met.select(F.explode(F.arrays_zip("key", "id", "place")).alias("x")).select("x.*").join(groups, "key")
    stays = grouped.groupBy("label").agg(F.min(F.struct("id", "place")).alias("stays"))
    alike = grouped.join(stays, "label").where(F.struct("id", "place") != F.col("stays")).select("id", "place")

    gone = met.select(F.explode(F.arrays_zip("gone_id", "gone_place")).alias("x")).select(F.col("x.gone_id").alias("id"), F.col("x.gone_place").alias("place"))
    per_text = (gone.unionByName(alike).select("id", F.shiftright("place", 32).cast("int").alias("line"), F.col("place").bitwiseAND(LOW_HALF).alias("mark"))
                .groupBy("id", "mark").agg(F.collect_set("line").alias("gone")))
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("gone", i)), "\n")
    rows = documents.select(F.struct("*").alias("row"), id_.alias("id"), mark.alias("mark")).join(per_text, ["id", "mark"], "left")
    return rows.select(
        *[F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"))

"""Pairing the rows of two sides one to one, the nearest in time first.

Only rows of an equal amount pair.  Of all that are left, the two that are closest in time pair first, and
so on until one side is used up.  The closest two are always neighbours in the order of time, so each task
gets a stretch of rows in order and settles it from the inside: a pair is sure if it is closer than
anything beyond the stretch can be.  What is not sure goes into the next round, with longer stretches if
little was settled, until one stretch holds the rest.  An amount that very many rows have is thus shared
by many tasks, and amounts within a stretch are done at once.

Rows that can't find a partner any more are left out early: of neighbours of one side, those that have
more of their own kind on either hand than the other side has rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

ROWS_PER_STRETCH = 100_000
COLUMNS = ("amount", "event_id", "requested", "journal_no", "posted")
FAR = float("inf")


def settle_stretch(rows: list[tuple], before: float = -FAR, after: float = FAR) -> tuple[list[tuple[int, int]], list[int]]:
    """Sure pairs among ``(time, is_request, id)`` rows of one amount in order, and the unsettled rows.

    Rows beyond the stretch lie at or before ``before`` and at or after ``after``.  At one time there are
    rows of one side only.  Pairs name the request first.
    """
    # Rows of one time are interchangeable but for their ids: a node hands them out in order.
    nodes = [[i for i, _ in same] for _, same in groupby(enumerate(rows), lambda r: r[1][0])]
    left, right, unsure, pairs, heap = [*range(-1, len(nodes) - 1)], [*range(1, len(nodes) + 1)], set(), [], []
    taken = [0] * len(nodes)

    def offer(a: int, b: int) -> None:
        if a < 0 or b >= len(nodes):
            return
        i, j = nodes[a][taken[a]], nodes[b][taken[b]]
        if rows[i][1] != rows[j][1]:
            (request, _, event), (posting, _, journal) = (rows[i], rows[j]) if rows[i][1] else (rows[j], rows[i])
            heapq.heappush(heap, (rows[j][0] - rows[i][0], request, event, posting, journal, a, b, i, j))

    for a in range(len(nodes) - 1):
        offer(a, a + 1)
    while heap:
        distance, *_, a, b, i, j = heapq.heappop(heap)
        if right[a] != b or taken[a] == len(nodes[a]) or taken[b] == len(nodes[b]) or nodes[a][taken[a]] != i or nodes[b][taken[b]] != j:
            continue  # one of them has paired since
        if a in unsure or b in unsure or distance >= min(rows[i][0] - before, after - rows[j][0]):
            unsure |= {a, b}
            continue
        pairs.append((i, j) if rows[i][1] else (j, i))
        for node in (a, b):
            taken[node] += 1
            if taken[node] == len(nodes[node]):
                if left[node] >= 0:
                    right[left[node]] = right[node]
                if right[node] < len(nodes):
                    left[right[node]] = left[node]
        first = a if taken[a] < len(nodes[a]) else left[a]
        last = b if taken[b] < len(nodes[b]) else right[b]
        offer(first, last)
        if first == a:
            offer(left[a], a)
        if last == b:
            offer(b, right[b])
    return pairs, [i for node, used in zip(nodes, taken) for i in node[used:]]


def _within_reach(rows: list[tuple], rest: list[int], requests: int, postings: int) -> Iterator[int]:
    """Unsettled rows without those too deep among their own kind."""
    for is_request, run in groupby(rest, lambda i: rows[i][1]):
        run, others = list(run), postings if is_request else requests
        yield from run if len(run) <= 2 * others else run[:others] + run[-others:]


def _settle(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Pairs and unsettled rows of a task's stretch; ``whole`` says that no rows lie beyond it."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    events, journals, amounts = (table[c].to_pylist() for c in ("event_id", "journal_no", "amount"))
    rows = [(at, event is not None, journal if event is None else event) for at, event, journal in zip(table["at"].cast(pa.int64()).to_pylist(), events, journals)]
    requests, postings, start = [], [], 0
    for amount, same in groupby(amounts):
        end = start + len(list(same))
        stretch = rows[start:end]
        before = stretch[0][0] if start == 0 and not whole else -FAR
        after = stretch[-1][0] if end == len(rows) and not whole else FAR
        pairs, rest = settle_stretch(stretch, before, after)
        requests += [start + i for i, _ in pairs]
        postings += [start + j for _, j in pairs]
        if before != -FAR or after != FAR:  # else there is nobody left to wait for
            rest = [start + i for i in _within_reach(stretch, rest, table["requests"][start].as_py(), table["postings"][start].as_py())]
            requests += [i if events[i] is not None else None for i in rest]
            postings += [i if events[i] is None else None for i in rest]
        start = end
    requests, postings = pa.array(requests, pa.int64()), pa.array(postings, pa.int64())
    either = pa.array([j if i is None else i for i, j in zip(requests.to_pylist(), postings.to_pylist())], pa.int64())
    yield pa.RecordBatch.from_arrays([table[c].combine_chunks().take(rows_) for c, rows_ in zip(("amount", "event_id", "at", "journal_no", "at"), (either, requests, requests, postings, postings))], names=list(COLUMNS))


def pair_nearest(requests: DataFrame, postings: DataFrame, rows_per_stretch: int = ROWS_PER_STRETCH) -> DataFrame:
    """Pairs of ``event_id, requested, amount`` and ``journal_no, posted, amount`` rows, each row in one at most.

    Ties go to the earlier request, the smaller event id, the earlier posting and the smaller journal
    number, in this order.  A null amount pairs with nothing.
    """
    shared_dir(requests.sparkSession)
    rank = lambda at, number: F.row_number().over(Window.partitionBy("amount", at).orderBy(number))
    # Rows of the same time pair first, in the order of their ids.
    left = requests.select("amount", "event_id", "requested", rank("requested", "event_id").alias("rank"))
    right = postings.select(F.col("amount").alias("_amount"), "journal_no", "posted", rank("posted", "journal_no").alias("_rank"))
    together = (F.col("amount") == F.col("_amount")) & (F.col("requested") == F.col("posted")) & (F.col("rank") == F.col("_rank"))
    found = left.join(right, together, "full").select(F.coalesce("amount", "_amount").alias("amount"), *COLUMNS[1:]).checkpoint()
    schema, paired, pairs = found.schema, F.col("event_id").isNotNull() & F.col("journal_no").isNotNull(), []
    while True:
        pairs.append(found.where(paired))
        rest = found.where(~paired)
        sides = rest.groupBy("amount").agg(F.count("event_id").alias("requests"), F.count("journal_no").alias("postings"))
        rest = rest.join(sides.where("requests > 0 AND postings > 0"), "amount").withColumn("at", F.coalesce("requested", "posted"))
        left_over = rest.count()
        if not left_over:
            break
        stretches = -(-left_over // rows_per_stretch)
        order = ["amount", "at", "event_id", "journal_no"]
        whole = stretches == 1
        found = rest.repartitionByRange(stretches, *order).sortWithinPartitions(*order).mapInArrow(
            lambda batches, whole=whole: _settle(batches, whole), schema).checkpoint()
        if found.where(~paired).count() > left_over / 2:
            rows_per_stretch *= 4
    out = pairs[0]
    for more in pairs[1:]:
        out = out.unionByName(more)
    return out

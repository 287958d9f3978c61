"""Find and repair the faults of conversations, turn by turn, at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Turns may be kept, given the role ``user`` or ``assistant``, deleted, or inserted with empty text;
``COSTS`` prices the edits.  Blank and repeated turns must go, and keeping a truncated one costs extra.
The edits' initials form the audit of a conversation: the cheapest one, and of equally cheap ones the
first in ASCII order.

The cost of all edits from each turn on comes from a dynamic program that runs through the turns of
many conversations at once.  The cheapest edits form a graph, and ranks by prefix doubling order
the ways through it: the order of all edits by the 2**k initials that follow, and where those lead,
give the order by 2**(k+1).  The best ranked first edit starts the audit, and the doubled pointers
read it off.

Turns are planned from their roles, flags and hashes alone, a few bytes each.  Texts cross the network
once, behind the audit of their conversation, and stream through: a conversation of any length takes
no more memory than its audit needs.

Defined cases: null roles and texts count as one space; turns without a number come first; turns with
one number stand in order of their role, then of a hash of their text; a null ``conv_id`` is a
conversation like any other; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS = "DIKR"  # delete, insert, keep, new role; in ASCII order
DELETE, INSERT, KEEP, RENAME = 4, 3, 0, 3  # what each costs
TRUNCATED = 3  # and what keeping a truncated turn costs besides
NEVER = 2**29
SPACE = " \t\n\x0b\x0c\r"
# States of a repaired conversation: nothing yet, after the system turn, after a user's, after an assistant's.
ANSWER = np.array([2, 2, 3, 2])  # state after the turn that can be added in each state
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])  # after keeping a turn: by initial (s, u, a, other) and state
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


# ---- the cheapest edits ------------------------------------------------------------------------

def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Cost from each state (columns) if turns, two at most, can be inserted first."""
    for _ in range(2):
        cost = np.minimum(cost, INSERT + cost[:, ANSWER])
    return cost


def cheapest_audits(first: np.ndarray, initial: np.ndarray, gone: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Least cost and audit of each conversation.

    ``first`` says where each conversation starts among the turns, and at last how many those are.
    ``initial`` is a role's initial as its place in "sua", or 3; ``gone`` turns must be deleted; ``extra`` is
    what it costs besides to keep one.
    """
    lengths = np.diff(first)
    start = first[:-1] + np.arange(len(lengths))  # a conversation has one layer for each turn and one for its end
    ends = start + lengths
    turns = np.delete(np.arange(ends[-1] + 1), ends)
    cost = np.full((ends[-1] + 1, 4, 4), NEVER, np.int32)  # layers x states x edits
    state = np.zeros(cost.shape, np.int8)
    state[:, :, 0], state[:, :, 1], state[:, :, 3] = np.arange(4), ANSWER, ANSWER
    state[turns, :, 2] = np.maximum(KEPT[initial], 0)
    cost[:, :, 1], cost[turns, :, 0] = INSERT, DELETE
    cost[turns, :, 2] = np.where((KEPT[initial] >= 0) & ~gone[:, None], KEEP + extra[:, None], NEVER)
    cost[turns, :, 3] = np.where(gone, NEVER, RENAME + extra)[:, None]

    to_go = np.zeros((len(cost), 4), np.int64)
    to_go[ends] = _with_inserts(np.array([[0, NEVER, NEVER, 0]]))
    longest = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[longest], -np.arange(lengths.max()), "left")  # how many have a turn i
    for i in range(len(longer) - 1, -1, -1):
        at = start[longest[:longer[i]]] + i
        onward = cost[at] + np.take_along_axis(to_go[at + 1], state[at].reshape(-1, 16).astype(np.int64), axis=1).reshape(-1, 4, 4)
        to_go[at] = _with_inserts(onward[:, :, [0, 2, 3]].min(axis=2))

    layer = np.arange(len(cost))[:, None, None] + (np.arange(4) != 1)  # inserting a turn uses none up
    layer = np.minimum(layer, len(cost) - 1)
    best = np.flatnonzero((cost < NEVER) & (cost + to_go[layer, state] == to_go[:, :, None]))
    leads_to = (layer * 4 + state).reshape(-1)[best]
    return to_go[start, 0], least_paths(best, leads_to, start * 4)


def least_paths(edits: np.ndarray, leads_to: np.ndarray, starts: np.ndarray) -> list[str]:
    """The first path in ASCII order from each start node to a node without edits.

    ``edits`` has ascending numbers, 4 * node + edit, and ``leads_to`` the node after each.
    """
    end = len(edits)  # stands for the edit after the last one
    nodes = edits // 4
    least = lambda node: np.where(np.append(nodes, -1)[at := np.searchsorted(nodes, node)] == node, at, end)
    pointers = [np.append(least(leads_to), end)]
    rank = np.append(edits % 4 + 1, 0)
    while (pointers[-1] != end).any():
        rank = np.unique(rank * (end + 5) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    path = least(starts)
    for other in path + np.arange(1, 4)[:, None]:
        other = np.minimum(other, end)
        path = np.where((np.append(nodes, -1)[other] == starts) & (rank[other] < rank[path]), other, path)
    owner = np.arange(len(starts))
    for pointer in reversed(pointers):  # between two edits of the path stands the one half way
        path, owner = np.column_stack([path, pointer[path]]).reshape(-1), np.repeat(owner, 2)
        path, owner = path[path != end], owner[path != end]
    letters = "".join(EDITS[e] for e in edits[path] % 4)
    ends = np.searchsorted(owner, np.arange(len(starts) + 1))
    return [letters[a:b] for a, b in zip(ends, ends[1:])]


# ---- faults ------------------------------------------------------------------------------------

def _plan(table: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations, whose turns stand in order."""
    same, blank, cut, initial = (table[c].to_numpy() for c in ("same", "blank", "cut", "initial"))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    number = lambda some: np.bincount(owner[some], minlength=len(first) - 1)
    alike = np.lexsort((same, owner))
    repeated = np.zeros(len(table), bool)
    repeated[alike[1:]] = (same[alike[1:]] == same[alike[:-1]]) & (owner[alike[1:]] == owner[alike[:-1]])
    repeated &= ~blank
    cut = cut & ~repeated & ~blank
    joined = np.append(False, owner[1:] == owner[:-1])  # to the turn before
    sound = np.isin(np.append(0, initial[:-1] * 4 + initial[1:]), (1, 6, 9))  # su, ua, au
    numbered, turn = table["turn"].is_valid().to_numpy(), table["turn"].fill_null(0).to_numpy()
    new = numbered & ~(joined & np.append(False, numbered[:-1] & (turn[1:] == turn[:-1])))
    span = turn[first[1:] - 1] - turn[np.minimum(first[1:] - number(numbered), len(turn) - 1)] + 1
    gaps = np.where(number(numbered) > 0, span - number(new), 0)
    cost, audits = cheapest_audits(first, initial, blank | repeated, np.where(cut, TRUNCATED, 0))
    counts = [gaps, number(blank), number(repeated), number(cut), number(joined & ~sound), cost]
    ids = table["conv_id"].combine_chunks().take(pa.array(first[:-1]))
    return pa.RecordBatch.from_arrays([ids, *[pa.array(c.astype(np.int64)) for c in counts], pa.array(audits, pa.string())], names=["conv_id", *FAULTS, "audit"])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [batch] if batch else []
        if not held:
            continue
        table = pa.Table.from_batches(held)
        ids = table["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [] if batch else [len(ids)]]).astype(np.int64)
        if len(first) > 1:  # the last conversation may go on in the next batch
            yield _plan(table.slice(0, first[-1]), first)
            held = table.slice(first[-1]).to_batches()


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("same"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults by kind, the cost of the cheapest repair and its audit.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours that may not follow each other.
    """
    kind = dict(conversations.dtypes)["conv_id"]
    body = F.rtrim("text", F.lit(SPACE))
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    turns = _turns(conversations).select(
        "conv_id", "turn", "role", "same", (body == "").alias("blank"), (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut"), initial.alias("initial"))
    columns = ", ".join(f"{c} long" for c in FAULTS)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "same")
            .drop("role").mapInArrow(_plans, f"conv_id {kind}, {columns}, audit string"))


# ---- repaired texts ----------------------------------------------------------------------------

def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """``(plan, "", "")`` at the start of each conversation, then ``(None, role, text)`` for its repaired turns."""
    edits, last = iter(""), ""
    added = lambda: "assistant" if last.startswith("u") else "user"
    rows = chain.from_iterable(zip(*[batch.column(c).to_pylist() for c in ("plan", "role", "text")]) for batch in batches)
    for plan, role, text in chain(rows, [({}, "", "")]):
        for edit in edits:  # up to the one that uses this turn up; before a new conversation, the rest
            if edit == "D":
                break
            last = role if edit == "K" else added()
            yield None, last, "" if edit == "I" else text
            if edit != "I":
                break
        if plan:
            edits, last = iter(plan["audit"]), ""
            yield plan, "", ""


def _behind_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row with its plan."""
    heads = plans.select("conv_id", F.struct("*").alias("plan"))
    rows = _turns(conversations).unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("plan").isNull(), F.col("turn").asc_nulls_first(), "role", "same").select("plan", "role", "text")


def _blocks(values: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(values, 4096)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*block), kinds)], names=names)


def repair(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, turns numbered from 0."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for head, role, text in _repaired(chain([first], batches)):
                if head:
                    conversation, place = head["conv_id"], count()
                else:
                    yield conversation, next(place), role, text

        if first := next(batches, None):
            yield from _blocks(rows(), ["conv_id", "turn", "role", "text"], [first.schema.field("plan").type["conv_id"].type, pa.int64(), pa.string(), pa.string()])

    return _behind_plans(conversations, plans).mapInArrow(write, f"conv_id {dict(conversations.dtypes)['conv_id']}, turn long, role string, text string")


def add_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``: the digest of the repaired turns as lines ``role:text``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            plan = None
            for head, role, text in chain(_repaired(chain([first], batches)), [({}, "", "")]):
                if head is None:
                    whole.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                    continue
                if plan:
                    yield plan, whole.hexdigest()
                plan, whole, between = head, hashlib.sha256(), b""

        if first := next(batches, None):
            yield from _blocks(digests(), ["plan", "repaired_sha256"], [first.schema.field("plan").type, pa.string()])

    plan = plans.select(F.struct("*").alias("plan")).schema["plan"].dataType.simpleString()
    return _behind_plans(conversations, plans).mapInArrow(write, f"plan {plan}, repaired_sha256 string").select("plan.*", "repaired_sha256")

"""Repair of conversations against a plain search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from ledgerlink.llm import conversations

SCHEMA = "conv_id string, turn int, role string, text string, audit string, plan string"


def _search(turns):
    """Faults, cost, audit and repaired turns of ``(turn, role, text)`` rows, by trying every edit."""
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i, state, inserted):
        ways, answer = [], {"u": ("a", "assistant")}.get(state, ("u", "user"))
        if i == len(turns) and state in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 2:
            cost, audit, rest = best(i, answer[0], inserted + 1)
            ways.append((3 + cost, "I" + audit, ((answer[1], ""), *rest)))
        if i < len(turns):
            (_, role, text), fault = turns[i], faults[i]
            cost, audit, rest = best(i + 1, state, 0)
            ways.append((4 + cost, "D" + audit, rest))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                if role[:1] == answer[0] or (role[:1] == "s" and not state):
                    cost, audit, rest = best(i + 1, role[0], 0)
                    ways.append((extra + cost, "K" + audit, ((role, text), *rest)))
                cost, audit, rest = best(i + 1, answer[0], 0)
                ways.append((3 + extra + cost, "R" + audit, ((answer[1], text), *rest)))
        return min(ways, default=(10**6, "", ()))

    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, repaired = best(0, "", 0)
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), list(repaired)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    out = {}
    for i in range(150):
        size = rng.choice([1, 2, 3, 5, 8, 40]) if i else 130
        roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", "User"], ["Yes.", "No!", "Why?\n", "and so", " \t", "", "é\xa0"]
        turns = [(rng.choice([n, n, n + 1]), rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < 0.3 else f"{n} {rng.choice(texts)}") for n in range(size)]
        turns = sorted({(n, *rest) for n, *rest in turns}, key=lambda t: t[0])
        numbers = [n for n, *_ in turns]
        out[f"c{i}"] = [t for t in turns if numbers.count(t[0]) == 1]  # one turn a number: their order is plain
    out["unnumbered"] = [(None, "user", "Hello."), (4, "assistant", "Hello."), (7, "assistant", "Well.")]
    out[None] = [(0, "user", "Hello."), (1, "assistant", "Good day.")]
    return out


def test_cheapest_repairs(spark, made_up):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # conversations go on in the next batch
    rows = [(c, *t, "x", "y") for c, turns in made_up.items() for t in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    plans = conversations.plan_repairs(table)
    found = {r["conv_id"]: r for r in conversations.add_digests(table, plans).collect()}
    repaired = {c: [] for c in made_up}
    for r in sorted(conversations.repair(table, plans).collect(), key=lambda r: r["turn"]):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for c, turns in made_up.items():
        if turns:
            plan, texts = _search(turns)
            assert tuple(found[c])[1:-1] == plan, turns
            assert repaired[c] == texts
            assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, texts)).encode()).hexdigest()
            assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in texts))


def test_nulls_and_repeated_rows(spark):
    rows = [(None, None, None, None), ("a", None, None, "Hm."), ("a", 1, "user", None), ("b", 2, "user", "Hi."), ("b", 2, "user", "Hi.")]
    plans = conversations.plan_repairs(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA))
    found = {r["conv_id"]: (r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in plans.collect()}
    # Blank and repeated turns go; a lone question gets an empty answer.
    assert found == {None: (1, 0, 4, "D"), "a": (1, 0, 8, "DD"), "b": (0, 1, 7, "KDI")}


def test_a_very_long_conversation():
    initial = np.tile([1, 2], 50_000)
    cost, audits = conversations.cheapest_audits(np.array([0, len(initial)]), initial, np.zeros(len(initial), bool), np.zeros(len(initial), int))
    assert list(cost) == [0] and audits == ["K" * len(initial)]


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert conversations.add_digests(table, conversations.plan_repairs(table)).collect() == []

"""Conversation repair against a search through all edits. The turns are made up."""

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from pipescope.llm import turn_repair

WHITE = r"[\x20\x09-\x0D]"


def brute_force(turns):
    """Faults, and the least (cost, letters, repaired lines) of all ways to edit."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = re.sub(WHITE, "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)

    @lru_cache(maxsize=None)
    def best(i, initials, inserted):
        """Least way to go on from turn ``i`` when the text so far ends with ``initials``."""
        options = []
        if i == len(turns) and initials in ("", "a"):
            options.append((0, "", ()))

        def take(cost, letter, initial, line, j, inserts):
            allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[initials]
            if initial is not None and initial not in allowed or initial == "":
                return
            rest = best(j, initials if initial is None else initial, inserts)
            if rest:
                options.append((cost + rest[0], letter + rest[1], (() if line is None else (line,)) + rest[2]))

        if inserted < 3:
            for name in ("user", "assistant"):
                take(2, "I", name[0], name + ":", i, inserted + 1)
        if i < len(turns):
            _, role, text = turns[i]
            take(3, "D", None, None, i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                take(more, "K", role[:1], f"{role}:{text}", i + 1, 0)
                for name in ("user", "assistant"):
                    take(2 + more, "R", name[0], f"{name}:{text}", i + 1, 0)
        return min(options, default=None)

    cost, letters, lines = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, letters, sha256("\n".join(lines).encode()).hexdigest()


def some_turns(rng, most):
    turns = []
    for n in range(rng.randint(0, most)):
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", " "])
        turns.append((rng.choice([None, n, n, n, n + 1]), role, rng.choice(["", " \n", "yes.", f"a{n}!", f"b{n}? ", f"cut {n}", f"c{n}."])))
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("stretch", [1, 2, 512])
def test_repairs_cost_least(monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(1500):
        turns = some_turns(rng, 9)
        assert turn_repair.reported(turn_repair.repaired(turns)) == brute_force(turns), turns


def test_long_conversation_is_settled_on_the_way():
    """Edits leave while later turns are still to come."""
    read = []

    def turns():
        for n in range(20_000):
            read.append(n)
            yield n, ("user", "assistant")[n % 2], f"turn {n}."

    first = next(turn_repair.repaired(turns()))
    assert first[4] == "K" and len(read) <= turn_repair.STRETCH


def test_tables(spark):
    rng = random.Random(9)
    schema = "conv_id long, turn int, role string, text string, cost string"
    talks = {c: some_turns(rng, 12) for c in range(60)}
    rows = [(c, *t, "other") for c, turns in talks.items() for t in turns] + [(100, None, None, None, "x")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, schema).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*talks, 100, 101]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turn_repair.report(turn_repair.repair(df), ids).collect()}
    assert got == {c: brute_force(t) for c, t in talks.items()} | {100: brute_force([(None, " ", " ")]), 101: brute_force([])}
    assert turn_repair.report(turn_repair.repair(df.where("conv_id < 0"))).count() == 0

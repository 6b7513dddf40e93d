"""Jobs over the network of all projects, against plain searches through every action
and instance, on the sample data and on made-up networks with circles."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from table_rows import rows_of

from pipescope.operators import backfill as B


HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plain_reruns(events, bad):
    """All actions and instances one by one, breadth first."""
    reads, writes = defaultdict(set), defaultdict(set)
    for project, path, first, every, n, kind, place, t0, step, lo, hi in events:
        for a in range(n):
            base = (first + a * every - t0) // step
            for i in range(base + lo, base + hi + 1):
                if i >= 0 and kind == "in":
                    reads[place, t0 + i * step].add((project, path, a))
                elif i >= 0:
                    writes[project, path, a].add((place, t0 + i * step))
    hops, frontier, h = {}, set(bad), 0
    while frontier:
        h += 1
        new = {a for i in frontier for a in reads.get(i, ())} - hops.keys()
        hops |= dict.fromkeys(new, h)
        frontier = {i for a in new for i in writes.get(a, ())}
    return [(*a, h) for a, h in hops.items()]


def circles(events):
    """The smallest coordinator that each one can reach and be reached from."""
    reads, writes, onward = defaultdict(set), defaultdict(set), {}
    for project, path, *_, kind, place, _, _, _, _ in events:
        (reads if kind == "in" else writes)[project, path].add(place)
    everyone = sorted({e[:2] for e in events})
    for c in everyone:
        seen, todo = set(), [c]
        while todo:
            at = todo.pop()
            new = {d for d in everyone if reads[d] & writes[at]} - seen
            seen |= new
            todo += new
        onward[c] = seen
    return {c: str(min([d for d in onward[c] if c in onward[d]] + [c])) for c in everyone}


@pytest.mark.parametrize("seed", range(4))
def test_reruns_equal_plain_search(spark, seed):
    """Coordinators of several frequencies that share locations, some reading their own
    last output; definitions of one location may start at different times."""
    rng = random.Random(seed)
    events = []
    for c in range(9):
        first, every = rng.randrange(0, 5) * HOUR // 2, rng.choice([HOUR // 2, HOUR, 3 * HOUR])
        own = (1, f"c{c}", first, every, rng.randrange(1, 30))
        for kind in rng.choices(["in", "out"], k=rng.randint(2, 4)):
            lo = rng.randint(-3, 1)
            hi = lo + rng.choice([0, 0, 2])
            events.append((*own, kind, f"/{rng.randrange(7)}", rng.randrange(3) * HOUR // 2, rng.choice([HOUR // 2, HOUR, 2 * HOUR]), lo, hi))
    bad = [("/0", t * HOUR // 2) for t in range(4, 9)] + [("/1", 4 * HOUR)]
    circle = circles(events)
    df = spark.createDataFrame([(*e, circle[e[:2]]) for e in events], f"{B.COORDINATOR}, {B.EVENT}, circle string")
    got = B.actions_to_rerun(df, spark.createDataFrame([(*b, 0) for b in bad], B.BAD))
    assert rows_of(got.collect()) == rows_of(plain_reruns(events, bad))


def plain_causes(status, reads, writes):
    """From every stuck action upwards, one step at a time."""
    needs, writers = defaultdict(set), defaultdict(set)
    for a, i in reads:
        needs[a].add(i)
    for a, i in writes:
        writers[i].add(a)
    stuck = {a for a, s in status.items() if s in ("WAITING", "TIMEDOUT")}
    done = {i for i, by in writers.items() if any(status[a] == "SUCCEEDED" for a in by)}
    above = lambda a: {w for i in needs[a] - done for w in writers[i] if w != a}
    out = []
    for a in stuck:
        seen, frontier, h = {}, {a}, 0
        while frontier:
            h += 1
            new = {w for b in frontier for w in above(b)} - seen.keys()
            seen |= dict.fromkeys(new, h)
            frontier = new & stuck
        out += [(a, c, status[c], h) for c, h in seen.items() if c not in stuck]
    return out

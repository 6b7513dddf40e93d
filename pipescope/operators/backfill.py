"""Which planned actions must run again after bad data.

An action that reads a bad instance must run again, which makes the instances it
writes bad for their readers, and so on, through all projects. Followed one instance at
a time, a coordinator that reads its own last output would take one step for each of its
actions up to the end of the plan. So the work is cut along circles of projects:

* the coordinators of a project, or of a few that depend on each other in a circle, are
  followed together in one task, as a shortest-path search whose moves are intervals of
  actions: all actions that read an instance stand next to each other;
* bad instances pass between these groups with Spark joins, once per group on the way
  from the first bad data, however long its time range is.

Times are microseconds since 1970.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.session import cut_lineage

EVENT = "kind string, location string, t0 bigint, step bigint, lo int, hi int"
COORDINATOR = "project_id bigint, path string, first bigint, every bigint, n int"
BAD = "location string, ts bigint, hops int"
RERUN = "project_id bigint, path string, action int, hops int"


class Reruns:
    """The actions of one coordinator: how many reruns lead to each, and for each action
    the next one that has no number yet, so that none is looked at twice."""

    def __init__(self, first: int, every: int, n: int):
        self.first, self.every, self.n = first, every, n
        self.hops: dict[int, int] = {}
        self.free = list(range(n + 1))

    def next_free(self, action: int) -> int:
        end = action
        while self.free[end] != end:
            end = self.free[end]
        while self.free[action] != end:
            self.free[action], action = end, self.free[action]
        return end

    def reading(self, ts: int, t0: int, step: int, lo: int, hi: int) -> range:
        """The actions for which instance ``ts`` is one of the lo-th to hi-th after the
        latest instance not after their nominal time."""
        if ts < t0 or (ts - t0) % step:
            return range(0)
        k = (ts - t0) // step
        until = lambda bound: min(max(-((self.first - t0 - bound * step) // self.every), 0), self.n)
        return range(until(k - hi), until(k - lo + 1))

    def take(self, actions: range, hops: int) -> list[int]:
        """Numbers those of ``actions`` that have no number yet, and returns them."""
        taken, a = [], self.next_free(actions.start) if actions else self.n
        while a < actions.stop:
            self.hops[a] = hops
            self.free[a] = a + 1
            taken.append(a)
            a = self.next_free(a)
        return taken


def follow(events: pd.DataFrame, bad: pd.DataFrame) -> dict[tuple[int, str], Reruns]:
    """Reruns among coordinators that are followed together. ``events`` has the columns
    of COORDINATOR and EVENT; ``bad`` are the instances that arrive from elsewhere."""
    found: dict[tuple[int, str], Reruns] = {}
    reads, writes = defaultdict(list), defaultdict(list)
    for e in events.itertuples():
        c = (e.project_id, e.path)
        found.setdefault(c, Reruns(e.first, e.every, e.n))
        if e.kind == "in":
            reads[e.location].append((c, (e.t0, e.step, e.lo, e.hi)))
        else:
            writes[c].append((e.location, e.t0, e.step, e.lo, e.hi))
    agenda = sorted(zip(bad["bad_hops"], bad["bad_location"], bad["bad_ts"]))
    done = set()
    while agenda:
        hops, location, ts = heappop(agenda)
        if (location, ts) in done:
            continue
        done.add((location, ts))
        for c, window in reads[location]:
            runs = found[c]
            for action in runs.take(runs.reading(ts, *window), hops + 1):
                for written, t0, step, lo, hi in writes[c]:
                    k = (runs.first + action * runs.every - t0) // step
                    for i in range(max(k + lo, 0), k + hi + 1):
                        if written in reads:
                            heappush(agenda, (hops + 1, written, t0 + i * step))
    return found


def actions_to_rerun(events: DataFrame, first_bad: DataFrame) -> DataFrame:
    """Every action that bad instances reach, with the least number of reruns on the way.

    ``events`` has the columns of COORDINATOR and EVENT and ``circle``, which should be the
    same for coordinators that can reach each other; ``first_bad`` those of BAD. Each round
    hands bad instances on by one group; the result is final when a round changes nothing,
    after as many rounds as groups lie behind each other."""
    events = cut_lineage(events)
    readers = cut_lineage(events.where("kind = 'in'").select("location", "circle").distinct())

    def search(key: tuple, own: pd.DataFrame, bad: pd.DataFrame) -> pd.DataFrame:
        found = follow(own, bad) if len(own) else {}
        rows = [(*c, action, hops) for c, runs in found.items() for action, hops in runs.hops.items()]
        return pd.DataFrame(rows, columns=["project_id", "path", "action", "hops"])

    bad, before = first_bad, None
    while True:
        arriving = bad.join(readers, "location").select(*[F.col(c).alias(f"bad_{c}") for c in ("circle", "location", "ts", "hops")])
        both = events.groupBy("circle").cogroup(arriving.groupBy("bad_circle"))
        reruns = cut_lineage(both.applyInPandas(search, RERUN))
        size = reruns.agg(F.count("*"), F.sum("hops")).first()
        # Each round finds the earlier actions again, with as many hops or fewer.
        if size == before:
            return reruns
        before = size
        bad = cut_lineage(first_bad.unionByName(written(events, reruns)).groupBy("location", "ts").agg(F.min("hops").alias("hops")))


def written(events: DataFrame, reruns: DataFrame) -> DataFrame:
    """The instances that reruns write and anyone reads."""
    read = events.where("kind = 'in'").select("location").distinct()
    out = events.where("kind = 'out'").join(read, "location", "left_semi").join(reruns, ["project_id", "path"])
    k = F.floor((F.col("first") + F.col("action") * F.col("every") - F.col("t0")) / F.col("step"))
    i = F.explode(F.sequence(k + F.col("lo"), k + F.col("hi"))).alias("i")
    return out.select("location", "t0", "step", "hops", i).where("i >= 0").select("location", (F.col("t0") + F.col("i") * F.col("step")).alias("ts"), "hops")

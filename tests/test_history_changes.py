"""Commit ancestry and snapshot changes against plain Python walks."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of

from pipescope.plans import compile as C
from pipescope.sources.ancestry import nearest_marked, newest
from pipescope.sources.tables import Tables

COMMITS = "project_id bigint, commit_id string, parent_id string"


def walk(parent: dict, start: tuple) -> list:
    """Ancestors of a commit, nearest first, until the history ends or repeats."""
    out, at = [], parent.get(start)
    while at is not None and at not in out:
        out.append(at)
        at = parent.get(at)
    return out


@pytest.fixture(scope="module")
def history(spark):
    """Two projects with the same commit ids: a forest, a chain of 300 commits, a circle
    and a parent that was never recorded."""
    rng = random.Random(3)
    rows = [(p, f"c{i}", f"c{rng.randrange(i)}" if i and rng.random() < 0.95 else None) for p in (1, 2) for i in range(120)]
    rows += [(1, f"long{i}", f"long{i - 1}" if i else "c5") for i in range(300)]
    rows += [(2, "round0", "round1"), (2, "round1", "round2"), (2, "round2", "round0"), (2, "late", "unknown")]
    return rows, spark.createDataFrame(rows, COMMITS)


def test_nearest_marked_ancestor(spark, history):
    rows, commits = history
    rng = random.Random(4)
    marks = {(p, c) for p, c, _ in rows if not c.startswith(("long", "round")) and rng.random() < 0.3}
    marks |= {(1, "long299"), (1, "c5"), (2, "round1"), (2, "late"), (2, "unknown")}
    parent = {(p, c): (p, up) if up else None for p, c, up in rows}
    want = []
    for p, c in marks:
        up = next((a for a in walk(parent, (p, c)) if a in marks), None)
        if up is not None and (p, c) in parent:
            want.append((p, c, up[1]))
    got = nearest_marked(commits, spark.createDataFrame(sorted(marks), "project_id bigint, commit_id string"))
    assert rows_of(got.select("project_id", "commit_id", "up").collect()) == rows_of(want)
    assert (1, "long299", "c5") in want and (2, "late", "unknown") in want


@pytest.mark.parametrize("depth", [1, 5, 32])
def test_newest_commits(spark, history, depth):
    rows, commits = history
    parent = {(p, c): (p, up) if up else None for p, c, up in rows}
    starts = [(1, "c99"), (1, "long299"), (2, "c7"), (2, "late"), (2, "none")]
    want = []
    for s in starts:
        if s in parent:
            chain = [s, *(a for a in walk(parent, s) if a in parent)][:depth]
            want += [(s[0], s[1], c, d) for d, (_, c) in enumerate(chain, 1)]
    df = spark.createDataFrame([(p, c, c) for p, c in starts], "project_id bigint, start string, commit_id string")
    got = newest(df, commits, depth).select("project_id", "start", "commit_id", "depth")
    assert rows_of(got.collect()) == rows_of(want)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_snapshot_diff_equals_plain_comparison(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    entities = defaultdict(dict)
    for r in C.extract_coordinators(spark, root).collect():
        fields = r.asDict()
        key = fields.pop("project_id"), fields.pop("commit_id")
        entities[key]["coordinator", fields.pop("path"), ""] = fields
    for r in C.extract_datasets(spark, root).orderBy("position").collect():
        fields = r.asDict()
        key = fields.pop("project_id"), fields.pop("commit_id")
        fields.pop("position")
        entities[key]["dataset", fields.pop("path"), fields.pop("name") or ""] = fields
    tables = Tables(spark, root)
    snapshots = {tuple(r) for r in tables.tree_files.where(~F.col("path").rlike(r"(^|/)\.")).select("project_id", "commit_id").distinct().collect()}
    parent = {(r.project_id, r.commit_id): (r.project_id, r.parent_id) if r.parent_id else None for r in tables.commits.collect()}
    want = []
    for s in snapshots:
        before = next((a for a in walk(parent, s) if a in snapshots), None)
        if before is None:
            continue
        new, old = entities[s], entities[before]
        for e in new.keys() | old.keys():
            head = (*s, before[1], *e)
            if e not in old or e not in new:
                want.append((*head, "", "added" if e in new else "removed", None, None))
            else:
                want += [(*head, f, "changed", old[e][f], v) for f, v in new[e].items() if v != old[e][f]]
    got = C.snapshot_diff(spark, root)
    assert want and rows_of(got.collect()) == rows_of(want)

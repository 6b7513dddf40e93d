"""Schedule, storage and scheduler-health jobs against plain Python over the
sample data sets (state tables from jobs tested elsewhere)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pipescope.plans import compile as C
from pipescope.plans import history as H
from pipescope.plans import schedule as S

from table_rows import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _main(spark, root):
    refs = H.current_refs(spark, root).collect()
    return {(r.project_id, r.commit_id) for r in refs if r.ref_name == "refs/heads/main"}


def test_duplicate_app_names(spark, root):
    main = _main(spark, root)
    owners = defaultdict(set)
    for c in C.extract_coordinators(spark, root).collect():
        if (c.project_id, c.commit_id) in main and c.name is not None:
            owners[c.name].add(c.project_id)
    want = [(n, len(p), sorted(p)) for n, p in owners.items() if len(p) >= 2]
    assert rows_of(S.duplicate_app_names(spark, root).collect()) == rows_of(want)


def _setting(spark, root, column):
    main = _main(spark, root)
    best = {}
    for c in C.extract_coordinators(spark, root).collect():
        if (c.project_id, c.commit_id) in main and c.name is not None:
            k = (c.project_id, c.name)
            if k not in best or c.path < best[k][0]:
                best[k] = (c.path, getattr(c, column))
    return {k: v for k, (_, v) in best.items()}


def _int(v):
    try:
        return int(v.strip())
    except (AttributeError, ValueError):
        return None


def test_timed_out_actions(spark, root):
    actions = H.action_state(spark, root).collect()
    raw = spark.read.parquet(f"{root}/coord_actions.parquet").collect()
    now = max(r.last_modified_ts for r in raw)
    timeouts = _setting(spark, root, "timeout")
    want = []
    for a in actions:
        if a.status not in ("WAITING", "TIMEDOUT"):
            continue
        t = _int(timeouts.get((a.project_id, a.app_name)))
        t = t if t is not None and t > 0 else None
        late = t is not None and (now - a.created_ts) > dt.timedelta(minutes=t)
        if a.status == "TIMEDOUT" or late:
            want.append((a.action_id, a.app_name, a.status, a.created_ts, t))
    assert rows_of(S.timed_out_actions(spark, root).collect()) == rows_of(want)


def test_concurrency_breaches(spark, root):
    runs = {r.run_id: r for r in H.run_state(spark, root).collect()}
    horizon = max(r.event_ts for r in spark.read.parquet(f"{root}/job_runs.parquet").select("event_ts").collect())
    conc = _setting(spark, root, "concurrency")
    per_run = defaultdict(list)
    limit = {}
    for a in H.action_state(spark, root).collect():
        r = runs.get(a.external_id) if a.external_id is not None else None
        if r is None or r.start_ts is None:
            continue
        end = r.end_ts if r.end_ts is not None else horizon
        if end <= r.start_ts:
            continue
        per_run[a.coord_run_id].append((r.start_ts, end))
        c = _int(conc.get((a.project_id, a.app_name)))
        limit[a.coord_run_id] = max(limit.get(a.coord_run_id, c if c is not None else 1), c if c is not None else 1)
    want = []
    for run, ivs in per_run.items():
        for ts in {s for s, _ in ivs}:
            n = sum(1 for s, e in ivs if s <= ts < e)
            if n > limit[run]:
                want.append((run, ts, n, limit[run]))
    assert rows_of(S.concurrency_breaches(spark, root).collect()) == rows_of(want)


def _inventory(spark, root):
    return H.inventory(spark, root).collect()


def test_dataset_size_totals_and_orphans(spark, root):
    bases = {r.base_path for r in S.dataset_catalogue(spark, root).collect()}
    inv = _inventory(spark, root)
    files = [r for r in inv if not r.is_dir]
    want = []
    for b in bases:
        below = [f for f in files if f.path.startswith(b + "/")]
        size = sum(f.size_bytes for f in below)
        want.append((b, len(below), size, sum(f.space_bytes for f in below)))
    got = S.dataset_size_totals(spark, root).drop("size_text").collect()
    assert rows_of(got) == rows_of(want)
    folders = {r.path for r in inv if r.is_dir and r.path.startswith("/data/") and len(r.path[1:].split("/")) == 4}
    orphans = []
    for f in folders - bases:
        below = [x for x in files if x.path.startswith(f + "/")]
        orphans.append((f, len(below), sum(x.size_bytes for x in below)))
    assert rows_of(S.orphan_storage(spark, root).collect()) == rows_of(orphans)

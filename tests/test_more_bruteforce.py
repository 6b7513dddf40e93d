"""More jobs against plain Python on the sample data sets: schedules,
positions, version and instance rules, closure, one-hop links and links
across projects."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest

from pipescope.plans import compile as C
from pipescope.plans import history as H
from pipescope.plans import schedule as S

from table_rows import rows_of

UNTIL = dt.datetime(2026, 4, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _minutes(freq):
    if freq is None:
        return None
    f = freq.strip()
    if re.fullmatch(r"[0-9]+", f):
        n = int(f)
    else:
        m = re.fullmatch(r"\$\{coord:(minutes|hours|days)\(([0-9]+)\)\}", f)
        if not m:
            return None
        n = int(m.group(2)) * {"minutes": 1, "hours": 60, "days": 1440}[m.group(1)]
    return n if n > 0 else None


def _utc(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%MZ")
    except ValueError:
        return None


def test_planned_actions_and_expected_instances(spark, root):
    planned = defaultdict(int)
    for c in C.extract_coordinators(spark, root).collect():
        f, s, e = _minutes(c.frequency), _utc(c.start), _utc(c.end)
        if f and s and e:
            n, t = 0, s
            while t < e and t <= UNTIL:
                n, t = n + 1, t + dt.timedelta(minutes=f)
            if n:
                planned[(c.project_id, c.commit_id, c.path)] = n
    got = S.planned_actions(spark, root).groupBy("project_id", "commit_id", "path").agg({"action_number": "max", "*": "count"})
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in got.collect()}
    assert got == {k: (n, n) for k, n in planned.items()}

    expected = {}
    for d in C.extract_datasets(spark, root).collect():
        f, t0 = _minutes(d.frequency), _utc(d.initial_instance)
        if f and t0 and t0 <= UNTIL:
            expected[(d.project_id, d.commit_id, d.path, d.position)] = (UNTIL - t0) // dt.timedelta(minutes=f) + 1
    got = S.expected_instances(spark, root).groupBy("project_id", "commit_id", "path", "position").count()
    assert {(r[0], r[1], r[2], r[3]): r[4] for r in got.collect()} == expected


def _docs(root):
    files = pd.read_parquet(f"{root}/tree_files.parquet")
    files = files[~files["path"].str.contains(r"(?:^|/)\.", regex=True)]
    files = files.sort_values("file_id").groupby(["project_id", "commit_id", "path"], as_index=False).last()
    out = {}
    for r in files.itertuples():
        if r.path.endswith(".xml") and r.content is not None:
            text = r.content[1:] if r.content.startswith("\ufeff") else r.content
            try:
                el = ET.fromstring(text)
            except ET.ParseError:
                continue
            for e in el.iter():
                e.tag = e.tag.rsplit("}", 1)[-1]
            out[(int(r.project_id), r.commit_id, r.path)] = (el, text)
    return out


def test_element_positions(spark, root):
    tags = ("coordinator-app", "workflow-app", "dataset", "include", "data-in", "data-out", "property", "datasets")
    want = []
    for k, (el, text) in _docs(root).items():
        for tag in tags:
            if tag == "datasets" and el.tag != "datasets":
                continue
            starts = [m.start() for m in re.finditer(rf"<{re.escape(tag)}(?=[\s/>])", text)]
            if tag == "datasets":
                starts = starts[:1]
            for n, pos in enumerate(starts):
                line = text.count("\n", 0, pos) + 1
                col = pos - (text.rfind("\n", 0, pos) + 1) + 1
                want.append((*k, tag, n, line, col))
    assert rows_of(C.element_positions(spark, root).collect()) == rows_of(want)


def test_schema_versions_instance_choice_and_ranges(spark, root):
    since = {"coordinator-app": {"throttle": (0, 2), "parameters": (0, 4), "input-logic": (0, 5)},
             "workflow-app": {"retry-policy": (0, 5), "chgrp": (0, 5)}}
    versions, choices = [], []
    for k, (el, text) in _docs(root).items():
        m = re.search(r'\sxmlns="([^"]*)"', text.split(">", 1)[0])
        version = m.group(1).rsplit(":", 1)[-1] if m else None
        if version and el.tag in since and re.fullmatch(r"[0-9]+(\.[0-9]+)*", version):
            v = tuple(int(x) for x in version.split("."))
            for name, need in since[el.tag].items():
                used = any(e.tag == name for e in el.iter())
                if name == "retry-policy":
                    used = used or any("retry-policy" in e.attrib for e in el.iter())
                if used and v < need:
                    versions.append((*k, name, version, ".".join(map(str, need))))
        if el.tag == "coordinator-app":
            for pos, e in enumerate(el.findall("input-events/data-in")):
                inst = len(e.findall("instance")) > 0
                start, end = e.find("start-instance") is not None, e.find("end-instance") is not None
                if not ((inst and not (start or end)) or (not inst and start and end)):
                    choices.append((*k, pos, e.get("name"), "both" if inst and (start or end) else "neither"))
    assert rows_of(C.validate_schema_versions(spark, root).collect()) == rows_of(versions)
    assert rows_of(C.validate_instance_choice(spark, root).collect()) == rows_of(choices)
    ranges = [(c.project_id, c.commit_id, c.path, c.name, c.start, c.end)
              for c in C.extract_coordinators(spark, root).collect()
              if _utc(c.start) and _utc(c.end) and _utc(c.start) >= _utc(c.end)]
    assert rows_of(C.bad_time_ranges(spark, root).collect()) == rows_of(ranges)


def test_closure_and_one_hop(spark, root):
    edges = C.lineage_edges(spark, root).collect()
    down = defaultdict(lambda: defaultdict(set))
    for e in edges:
        down[(e.project_id, e.commit_id)][e.parent].add(e.child)
    want = []
    for k, g in down.items():
        for seed in g["root"]:
            dist, frontier, h = {}, [seed], 0
            while frontier:
                h += 1
                nxt = []
                for n in frontier:
                    for c in g[n]:
                        if c not in dist:
                            dist[c] = h
                            nxt.append(c)
                frontier = nxt
            want += [(*k, seed, n, d) for n, d in dist.items()]
    assert rows_of(C.lineage_closure(spark, root).collect()) == rows_of(want)

    hop = set()
    for k, g in down.items():
        chosen = {c for ext in g["root"] for c in g[ext]}
        for e in edges:
            if (e.project_id, e.commit_id) == k and (e.child in chosen or e.parent in chosen):
                hop.add((*k, e.child, e.parent))
    assert rows_of(C.one_hop_links(spark, root).collect()) == rows_of(hop)


def test_cross_project_lineage(spark, root):
    refs = H.current_refs(spark, root).collect()
    main = {(r.project_id, r.commit_id) for r in refs if r.ref_name == "refs/heads/main"}
    base = defaultdict(set)
    for d in S.dataset_catalogue(spark, root).collect():
        base[(d.project_id, d.commit_id, d.path, d.name)].add(d.base_path)
    prod, cons = set(), set()
    for u in C.dataset_users(spark, root).collect():
        if (u.project_id, u.commit_id) not in main:
            continue
        for b in base[(u.project_id, u.commit_id, u.dataset_path, u.dataset_name)]:
            (prod if u.role == "producer" else cons).add((b, u.project_id, u.coordinator))
    want = {(b, pp, pc, cp, cc) for (b, pp, pc) in prod for (b2, cp, cc) in cons if b == b2 and pp != cp}
    assert rows_of(S.cross_project_lineage(spark, root).collect()) == rows_of(want)


def test_lineage_extra_edges(spark, root):
    parents = defaultdict(set)
    edges = C.lineage_edges(spark, root).collect()
    for e in edges:
        parents[(e.project_id, e.commit_id, e.child)].add(e.parent)
    want = [tuple(e) for e in edges if e.parent != min(parents[(e.project_id, e.commit_id, e.child)])]
    assert rows_of(C.lineage_extra_edges(spark, root).collect()) == rows_of(want)


def test_coordinator_activity(spark, root):
    live = ("PREP", "RUNNING", "SUSPENDED", "PREPSUSPENDED", "PREPPAUSED", "PAUSED",
            "RUNNINGWITHERROR", "SUSPENDEDWITHERROR", "PAUSEDWITHERROR")
    runs = [r for r in H.run_state(spark, root).collect() if r.kind == "C" and r.status in live]
    acts = defaultdict(list)
    for a in H.action_state(spark, root).collect():
        acts[a.coord_run_id].append(a)
    got = {r.run_id: r for r in H.coordinator_activity(spark, root).collect()}
    assert set(got) == {r.run_id for r in runs}
    for r in runs:
        mine = acts.get(r.run_id, [])
        g = got[r.run_id]
        assert (g.n_actions or 0) == len(mine)
        assert g.last_action_ts == (max(a.created_ts for a in mine) if mine else None)
        waiting = [a.nominal_ts for a in mine if a.status in ("WAITING", "READY")]
        assert g.next_nominal_ts == (min(waiting) if waiting else None)
        assert (g.last_action_age is None) == (not mine)


def test_lineage_paths_form_one_shortest_tree(spark, root):
    edges = {(r.project_id, r.commit_id, r.parent, r.child) for r in C.lineage_edges(spark, root).collect()}
    depth = {tuple(r[:3]): r.depth for r in C.lineage_depth(spark, root).collect() if r.depth is not None}
    paths = {(r.project_id, r.commit_id, r.node): r.path for r in C.lineage_paths(spark, root).collect()}
    assert paths.keys() == depth.keys() and max(depth.values()) > 2
    for (p, c, node), path in paths.items():
        assert path[0] == "root" and path[-1] == node and len(path) == depth[p, c, node] + 1
        assert all((p, c, a, b) in edges for a, b in zip(path, path[1:]))
        assert len(path) == 2 or paths[p, c, path[-2]] == path[:-1]

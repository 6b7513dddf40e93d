"""Linking and lineage jobs against plain-Python nested loops over the
extracted tables of the sample data sets (every candidate of a snapshot is
tried, no blocking), compared row for row."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pipescope.operators.link import longest_common_substring
from pipescope.plans import compile as C

from table_rows import rows_of


def _trailing(a: str, b: str, skip_dots: bool = False) -> int:
    x, y = a.split("/"), b.split("/")
    n = 0
    while n < min(len(x), len(y)) and x[-1 - n] == y[-1 - n]:
        if skip_dots and x[-1 - n] in (".", ".."):
            break
        n += 1
    return n


def _best(cands):
    """(score, path) with the highest score, ties to the smallest path; (None, None) if none."""
    if not cands:
        return None, None
    score, path = min(cands, key=lambda c: (-c[0], c[1]))
    return path, score


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _by_snapshot(rows, value):
    out = defaultdict(list)
    for r in rows:
        out[(r.project_id, r.commit_id)].append(value(r))
    return out


def test_link_includes(spark, root):
    bundles = _by_snapshot(C.list_databundles(spark, root).collect(), lambda r: r.path)
    want = []
    for i in C.extract_includes(spark, root).collect():
        last = i.include_path.split("/")[-1]
        cands = [(_trailing(i.include_path, b, True), b) for b in bundles[(i.project_id, i.commit_id)]
                 if b.split("/")[-1] == last]
        path, score = _best(cands)
        want.append((i.project_id, i.commit_id, i.path, i.position, i.include_path, path, score))
    assert rows_of(C.link_includes(spark, root).collect()) == rows_of(want)


def test_link_includes_lcs(spark, root):
    bundles = _by_snapshot(C.list_databundles(spark, root).collect(), lambda r: r.path)
    want = []
    for i in C.extract_includes(spark, root).collect():
        cands = []
        for b in bundles[(i.project_id, i.commit_id)]:
            c = longest_common_substring(i.include_path, b)
            if i.include_path.endswith(c) and b.endswith(c):
                cands.append((len(c), b))
        path, score = _best(cands)
        want.append((i.project_id, i.commit_id, i.path, i.position, i.include_path, path, score))
    assert rows_of(C.link_includes_lcs(spark, root).collect()) == rows_of(want)


def test_link_workflows(spark, root):
    scan = C.entity_scan(spark, root).collect()
    wfs = _by_snapshot([r for r in scan if r.root_label == "workflow-app"], lambda r: r.path)
    want = []
    for c in C.extract_coordinators(spark, root).collect():
        path = score = None
        if c.wpath is not None:
            target = c.wpath if c.wpath.split("/")[-1].endswith(".xml") else c.wpath + "/workflow.xml"
            cands = [(_trailing(target, w), w) for w in wfs[(c.project_id, c.commit_id)]]
            path, score = _best([x for x in cands if x[0] >= 2])
        want.append((c.project_id, c.commit_id, c.path, c.wpath, path, score))
    assert rows_of(C.link_workflows(spark, root).collect()) == rows_of(want)


def test_link_workflow_files(spark, root):
    files = _by_snapshot(C.Project(spark, root).snapshot.select("project_id", "commit_id", "path").collect(),
                         lambda r: r.path)
    want = []
    for f in C.workflow_file_refs(spark, root).collect():
        if f.is_absolute:
            continue
        cands = [(_trailing(f.ref, p), p) for p in files[(f.project_id, f.commit_id)]]
        path, n = _best([x for x in cands if x[0] >= 1])
        suffix = "/".join(f.ref.split("/")[-n:]) if path is not None else None
        want.append((f.project_id, f.commit_id, f.path, f.position, f.ref, suffix, path,
                     None if path is not None else "warning"))
    assert rows_of(C.link_workflow_files(spark, root).collect()) == rows_of(want)


def test_link_events_and_lineage(spark, root):
    datasets = C.extract_datasets(spark, root).collect()
    inc = C.link_includes(spark, root).collect()
    inline = defaultdict(dict)
    bundle = defaultdict(dict)
    for d in sorted(datasets, key=lambda d: d.position):
        key = (d.project_id, d.commit_id, d.path)
        (inline if d.owner_kind == "coordinator" else bundle)[key][d.name] = d
    visible = defaultdict(dict)
    for i in sorted(inc, key=lambda i: i.position):
        if i.bundle_path is not None:
            visible[(i.project_id, i.commit_id, i.path)].update(bundle[(i.project_id, i.commit_id, i.bundle_path)])
    want = []
    events = [("in", e) for e in C.extract_input_events(spark, root).collect()]
    events += [("out", e) for e in C.extract_output_events(spark, root).collect()]
    for kind, e in events:
        key = (e.project_id, e.commit_id, e.path)
        d = inline[key].get(e.dataset_name) or visible[key].get(e.dataset_name)
        want.append((*key, kind, e.position, e.name, e.dataset_name, d.path if d else None,
                     d.uri if d else None, d.frequency if d else None))
    assert rows_of(C.link_events(spark, root).collect()) == rows_of(want)

    coords = {(c.project_id, c.commit_id, c.path): c.name for c in C.extract_coordinators(spark, root).collect()}
    users = {(p, c, dpath, dname, path, coords.get((p, c, path)), "consumer" if kind == "in" else "producer")
             for (p, c, path, kind, _, _, dname, dpath, _, _) in want if dpath is not None}
    assert rows_of(C.dataset_users(spark, root).collect()) == rows_of(users)
    consumers = defaultdict(set)
    produced = set()
    for (p, c, dpath, dname, path, _, role) in users:
        if role == "consumer":
            consumers[(p, c, dpath, dname)].add(path)
        else:
            produced.add((p, c, dpath, dname))
    external = [(*k, len(v)) for k, v in consumers.items() if k not in produced]
    assert rows_of(C.external_inputs(spark, root).collect()) == rows_of(external)


def test_event_refs_and_workflow_variables(spark, root):
    import re

    pattern = re.compile(r"""coord:(dataIn|dataOut)\((['"])([A-Za-z0-9_.\-]+)\2\)""")
    ins = {(e.project_id, e.commit_id, e.path, e.name) for e in C.extract_input_events(spark, root).collect()}
    outs = {(e.project_id, e.commit_id, e.path, e.name) for e in C.extract_output_events(spark, root).collect()}
    props = C.extract_coordinator_variables(spark, root).collect()
    want = []
    for v in props:
        for occ, m in enumerate(pattern.finditer(v.value)):
            fn, name = m.group(1), m.group(3)
            defined = ins if fn == "dataIn" else outs
            if (v.project_id, v.commit_id, v.path, name) not in defined:
                want.append((v.project_id, v.commit_id, v.path, v.name, occ, fn, name))
    assert rows_of(C.event_refs_check(spark, root).collect()) == rows_of(want)

    names = defaultdict(set)
    for v in props:
        if v.name is not None:
            names[(v.project_id, v.commit_id, v.path)].add(v.name)
    uses = _by_snapshot(C.workflow_variables(spark, root).collect(), lambda r: r)
    want = []
    for link in C.link_workflows(spark, root).collect():
        if link.workflow_path is None:
            continue
        for u in uses[(link.project_id, link.commit_id)]:
            if u.path == link.workflow_path and u.name not in names[(link.project_id, link.commit_id, link.path)]:
                want.append((link.project_id, link.commit_id, link.path, link.workflow_path, u.position, u.name))
    assert rows_of(C.undefined_workflow_variables(spark, root).collect()) == rows_of(want)


def test_lineage_depth_and_cycles(spark, root):
    edges = C.lineage_edges(spark, root).collect()
    graph = defaultdict(lambda: defaultdict(set))
    nodes = defaultdict(set)
    for e in edges:
        k = (e.project_id, e.commit_id)
        graph[k][e.parent].add(e.child)
        nodes[k].update([e.child, e.parent])
    depth_want, cycle_want = [], []
    for k, g in graph.items():
        dist, frontier = {"root": 0}, ["root"]
        while frontier:
            nxt = []
            for n in frontier:
                for c in g[n]:
                    if c not in dist:
                        dist[c] = dist[n] + 1
                        nxt.append(c)
            frontier = nxt
        depth_want += [(*k, n, dist.get(n)) for n in nodes[k] if n != "root"]
        on_cycle = []
        for n in nodes[k]:
            seen, stack = set(), list(g[n])
            while stack:
                x = stack.pop()
                if x == n:
                    on_cycle.append(n)
                    break
                if x not in seen:
                    seen.add(x)
                    stack.extend(g[x])
        cycle_want += [(*k, n, len(on_cycle)) for n in on_cycle]
    assert rows_of(C.lineage_depth(spark, root).collect()) == rows_of(depth_want)
    assert rows_of(C.lineage_cycles(spark, root).collect()) == rows_of(cycle_want)

"""Deploy jobs against plain Python over the sample data sets: request
parsing, reconciliation with recorded state, folding and the exported record."""

from __future__ import annotations

import pandas as pd
import pytest

from pipescope.plans import compile as C
from pipescope.plans import deploy as D

from table_rows import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _split(actions):
    if actions is None:
        return []
    return [p.strip(" ") for p in actions.split(",") if p.strip(" ") != ""]


def _plan(spark, root):
    names = {(c.project_id, c.commit_id, c.name) for c in C.extract_coordinators(spark, root).collect()}
    req = pd.read_parquet(f"{root}/deploy_requests.parquet")
    rows = []
    for r in req.itertuples():
        acts = _split(r.actions)
        found = (int(r.project_id), r.commit_id, r.coordinator_name) in names
        err = "coordinator not found" if "start" in acts and not found else None
        rows.append((int(r.request_id), int(r.project_id), r.commit_id, r.profile, r.coordinator_name, acts, found, err,
                     r.requested_ts))
    return rows


def _reconcile(spark, root):
    plan = _plan(spark, root)
    latest = {}
    for r in plan:
        k = (r[1], r[3])
        latest[k] = max(latest.get(k, r[8]), r[8])
    cmds = {}
    for r in sorted(plan, key=lambda r: r[0]):
        if r[8] == latest[(r[1], r[3])]:
            cmds[(r[1], r[3], r[4])] = (r[2], r[5], r[7])
    st = pd.read_parquet(f"{root}/deploy_state.parquet").sort_values(["recorded_ts", "state_id"])
    state = {}
    for s in st.itertuples():
        state[(int(s.project_id), s.profile, s.coordinator_name)] = s.state
    out = []
    for k in set(cmds) | set(state):
        commit, acts, err = cmds.get(k, (None, ["nop"], None))
        s = state.get(k)
        status = s.split("|", 1)[0] if s is not None else None
        job = s.rsplit("|", 1)[-1] if s is not None and "|" in s else None
        out.append((*k, commit, acts, err, status, job))
    return out


def _fold(row):
    *_, acts, err, status, job = row
    started = False
    if err is None:
        for a in acts:
            if a == "start":
                status, job, started = "RUNNING", None, True
            elif a == "kill":
                status, job = None, None
            elif a == "suspend":
                status = "SUSPENDED"
            elif a == "resume":
                status = "RUNNING"
    return status, job, started


def test_plan_deploy_commands(spark, root):
    want = [r[:8] for r in _plan(spark, root)]
    assert rows_of(D.plan_deploy_commands(spark, root).collect()) == rows_of(want)


def test_reconcile_fold_effective_export(spark, root):
    rec = _reconcile(spark, root)
    assert rows_of(D.reconcile_commands(spark, root).collect()) == rows_of(rec)
    folded = [(*r[:3], *_fold(r)) for r in rec]
    assert rows_of(D.fold_command_status(spark, root).collect()) == rows_of(folded)
    eff = [(*r[:3], r[4]) for r in rec if set(r[4]) & {"kill", "start", "suspend", "resume"}]
    assert rows_of(D.effective_commands(spark, root).collect()) == rows_of(eff)
    export = []
    for r in rec:
        status, job, _ = _fold(r)
        state = None if status is None else (status if job is None else f"{status}|{job}")
        export.append((*r[:3], ",".join(r[4]), state, [r[5]] if r[5] is not None else []))
    assert rows_of(D.export_deploy_state(spark, root).collect()) == rows_of(export)


def test_a_write_replaces_whole_groups_without_a_folder_for_each(spark, tmp_path):
    target = str(tmp_path / "state")
    row = lambda project, name, state: (name, "start", state, [], project, "prod")
    write = lambda *rows: D.write_deploy_state(spark.createDataFrame(list(rows), D.EXPORT_SCHEMA), target)
    write(*[row(k, name, "RUNNING") for k in range(50) for name in ("a", "b")])
    write(row(7, "a", "SUSPENDED"))
    write(row(8, "c", None))
    want = [row(k, name, "RUNNING") for k in range(50) for name in ("a", "b") if k not in (7, 8)]
    assert rows_of(D.read_deploy_state(spark, target).collect()) == rows_of([*want, row(7, "a", "SUSPENDED"), row(8, "c", None)])
    assert not [p for p in (tmp_path / "state").iterdir() if p.is_dir()]

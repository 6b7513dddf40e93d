"""When inputs were complete, and which instances actions need, against plain Python over
the same documents and storage listing, and for hand-written nested input logic."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of
from pipescope.plans import schedule as S
from pipescope.plans.compile import Project
from pipescope.sources.snapshots import FILE_KEY, project_trees
from pipescope.sources.tables import Tables

UNTIL = "2026-04-01 00:00:00"
SINCE = dt.datetime(2026, 3, 30)  # earlier actions are not compared, to save time
UNITS = {"minutes": 1, "hours": 60, "days": 1440}


def minutes(text):
    m = re.fullmatch(r"\$\{coord:(minutes|hours|days)\((\d+)\)\}", (text or "").strip())
    n = int(m[2]) * UNITS[m[1]] if m else int(text) if (text or "").strip().isdigit() else 0
    return dt.timedelta(minutes=n) if n else None


def time(text):
    m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)Z", (text or "").strip())
    return dt.datetime(*map(int, m.groups())) if m else None


def offsets(event):
    found = [re.fullmatch(r"\$\{coord:current\((-?\d+)\)\}", t) for t in (event.instance, event.start_instance, event.end_instance)]
    if found[0]:
        return range(int(found[0][1]), int(found[0][1]) + 1)
    return range(int(found[1][1]), int(found[2][1]) + 1) if found[1] and found[2] else range(0)


def needs(p):
    """Per coordinator its events, each with the function that names its instances."""
    linked = {(r.project_id, r.commit_id, r.path, r.position): r for r in p.linked_events.where("kind = 'in'").collect()}
    out = defaultdict(dict)
    for e in p.inputs.orderBy("position").collect():
        key = (e.project_id, e.commit_id, e.path)
        d = linked[*key, e.position]
        step, t0 = minutes(d.frequency), time(d.initial_instance)
        valid = d.dataset_path is not None and step and t0 and len(offsets(e))

        def instances(nominal, e=e, step=step, t0=t0, valid=valid):
            if not valid:
                return []
            latest = t0 + (nominal - t0) // step * step
            return [i for i in (latest + n * step for n in offsets(e)) if i >= t0]

        if valid or e.name not in out[key]:
            if e.name not in out[key] or not out[key][e.name][2]:
                out[key][e.name] = (instances, d, valid)
    return out


def actions(p):
    for c in p.coordinators.collect():
        step, at, end = minutes(c.frequency), time(c.start), time(c.end)
        n = 0
        while step and at and end and at < end and at <= dt.datetime.fromisoformat(UNTIL):
            n += 1
            if at >= SINCE:
                yield (c.project_id, c.commit_id, c.path), n, at
            at += step


def judge(element, events):
    """When an element of input logic was satisfied, by walking down the tree."""
    never = dt.datetime.max
    landed = lambda e: events.get(e.get("dataset"), [never]) or [never]
    if element.tag == "data-in":
        return max(landed(element))
    if element.tag == "combine":
        times = sorted(t for e in element for t in events.get(e.get("dataset"), []))
        m = int(element.get("min"))
        return times[m - 1] if m <= len(times) else never
    return (min if element.tag == "or" else max)(judge(e, events) for e in element)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    trees = project_trees(t.tree_files, t.module_files)
    return root, t, trees, Project(spark, root, snapshot=trees)


def test_needed_instances(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = Project(spark, root)
    events = needs(p)
    want = [(*key, n, name, i) for key, n, at in actions(p) for name, (instances, _, _) in events[key].items() for i in instances(at)]
    recent = S.planned_actions(spark, root, UNTIL).where(F.col("nominal_ts") >= F.lit(SINCE)).drop("name", "nominal_ts")
    got = S.needed_instances(spark, root, UNTIL).join(recent, [*FILE_KEY, "action_number"], "left_semi")
    assert want and rows_of(got.select(*FILE_KEY, "action_number", "event_name", "instance_ts").collect()) == rows_of(want)


NESTED = """<coordinator-app name="x"><input-logic>
<or><and><data-in dataset="a"/><or><data-in dataset="b"/><combine min="3"><data-in dataset="a"/><data-in dataset="c"/></combine></or></and><data-in dataset="d"/></or>
<or><data-in dataset="a"/><data-in dataset="gone"/></or></input-logic></coordinator-app>"""

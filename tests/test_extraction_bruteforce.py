"""Extraction jobs against a brute-force version: every XML file of a sample
data set parsed one by one with the standard library's ElementTree, rows
built in plain Python, compared with the Spark jobs' rows."""

from __future__ import annotations

import re
from collections import defaultdict
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from pipescope.plans import compile as C

from table_rows import rows_of


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _strip_ns(el):
    for e in el.iter():
        e.tag = _local(e.tag)
    return el


def _text(el):
    return None if el is None else (el.text or "").strip()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    files = pd.read_parquet(f"{root}/tree_files.parquet")
    files = files[~files["path"].str.contains(r"(?:^|/)\.", regex=True)]
    files = files.sort_values("file_id").groupby(["project_id", "commit_id", "path"], as_index=False).last()
    docs = {}
    for r in files.itertuples():
        if not r.path.endswith(".xml"):
            continue
        try:
            text = r.content if r.content is not None else None
            el = _strip_ns(ET.fromstring(text.lstrip("\ufeff"))) if text is not None else None
        except ET.ParseError:
            el = None
        docs[(int(r.project_id), r.commit_id, r.path)] = (el, r.content)
    return root, docs


def _coords(docs):
    return {k: el for k, (el, _) in docs.items() if el is not None and el.tag == "coordinator-app"}


def test_entity_scan(spark, sample):
    root, docs = sample
    want = []
    for k, (el, content) in docs.items():
        ns = None
        if el is not None and content is not None:
            m = re.search(r'<[A-Za-z_:][-\w.:]*[^>]*?\sxmlns="([^"]*)"', content.lstrip("\ufeff"))
            ns = m.group(1) if m else None
        version = ns.rsplit(":", 1)[-1] if ns else None
        want.append((*k, el.tag if el is not None else None, ns, version, el is not None))
    assert rows_of(C.entity_scan(spark, root).collect()) == rows_of(want)


def test_extract_coordinators(spark, sample):
    root, docs = sample
    want = []
    for k, el in _coords(docs).items():
        want.append((*k, el.get("name"), el.get("frequency"), el.get("start"), el.get("end"), el.get("timezone"),
                     _text(el.find("controls/timeout")), _text(el.find("controls/concurrency")),
                     _text(el.find("controls/throttle")), _text(el.find("action/workflow/app-path"))))
    got = C.extract_coordinators(spark, root).drop("version").collect()
    assert rows_of(got) == rows_of(want)


def test_extract_datasets_and_bundles(spark, sample):
    root, docs = sample
    want, bundles = [], []
    for k, (el, _) in docs.items():
        if el is None:
            continue
        if el.tag == "datasets":
            found = [("bundle", d) for d in el.findall("dataset")]
            bundles.append((*k, tuple(d.get("name") for d in el.findall("dataset")), len(el.findall("dataset"))))
        elif el.tag == "coordinator-app":
            found = [("coordinator", d) for d in el.findall("datasets/dataset")]
        else:
            continue
        for pos, (kind, d) in enumerate(found):
            want.append((*k, kind, pos, d.get("name"), d.get("frequency"), d.get("initial-instance"), d.get("timezone"),
                         _text(d.find("uri-template")), _text(d.find("done-flag"))))
    assert rows_of(C.extract_datasets(spark, root).collect()) == rows_of(want)
    assert rows_of(C.list_databundles(spark, root).collect()) == rows_of(bundles)


def test_extract_events_includes_and_properties(spark, sample):
    root, docs = sample
    inc, ins, outs, props = [], [], [], []
    for k, el in _coords(docs).items():
        name = el.get("name")
        for pos, i in enumerate(el.findall("datasets/include")):
            inc.append((*k, name, pos, _text(i)))
        for pos, e in enumerate(el.findall("input-events/data-in")):
            first = e.find("instance")
            ins.append((*k, name, pos, e.get("name"), e.get("dataset"), _text(first) if first is not None else "",
                        _text(e.find("start-instance")) or "", _text(e.find("end-instance")) or "",
                        len(e.findall("instance"))))
        for pos, e in enumerate(el.findall("output-events/data-out")):
            first = e.find("instance")
            outs.append((*k, name, pos, e.get("name"), e.get("dataset"), _text(first) if first is not None else ""))
        for pos, p in enumerate(el.findall("action/workflow/configuration/property")):
            props.append((*k, name, pos, _text(p.find("name")), _text(p.find("value")) or ""))
    assert rows_of(C.extract_includes(spark, root).collect()) == rows_of(inc)
    assert rows_of(C.extract_input_events(spark, root).collect()) == rows_of(ins)
    assert rows_of(C.extract_output_events(spark, root).collect()) == rows_of(outs)
    assert rows_of(C.extract_coordinator_variables(spark, root).collect()) == rows_of(props)


def test_workflow_file_refs(spark, sample):
    root, docs = sample
    want = []
    for k, (el, _) in docs.items():
        if el is None or el.tag != "workflow-app":
            continue
        for pos, f in enumerate(el.iter("file")):
            text = _text(f)
            ref, _, alias = text.partition("#")
            ref = ref.strip()
            absolute = ref.startswith("/") or re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", ref) is not None
            want.append((*k, pos, ref, alias if "#" in text else None, absolute))
    assert rows_of(C.workflow_file_refs(spark, root).collect()) == rows_of(want)


IDENT = re.compile(r"[a-zA-Z][-_a-zA-Z0-9]*")
WF_IDENT = re.compile(r"[a-zA-Z_][-_a-zA-Z0-9]*")


def _nth(el_list):
    """(element, 0-based order among elements of its name in document order)."""
    seen = defaultdict(int)
    out = []
    for e in el_list:
        out.append((e, seen[e.tag]))
        seen[e.tag] += 1
    return out


def test_validation_rules(spark, sample):
    root, docs = sample
    required, idents, structure, versions = [], [], [], []
    for k, (el, _) in docs.items():
        if el is None:
            continue
        ordered = _nth(list(el.iter()))
        for e, nth in ordered:
            if (e is el and e.tag == "coordinator-app") or e.tag == "dataset":
                attrs = ("name", "frequency", "start", "end", "timezone") if e.tag == "coordinator-app" else (
                    "name", "frequency", "initial-instance", "timezone")
                for a in attrs:
                    if a not in e.attrib:
                        required.append((*k, e.tag, nth, e.get("name"), a))
                if e.tag == "dataset" and e.find("uri-template") is None:
                    required.append((*k, e.tag, nth, e.get("name"), "uri-template"))
        if el.tag in ("coordinator-app", "datasets"):
            for e, nth in ordered:
                if ((e is el and e.tag == "coordinator-app") or e.tag in ("dataset", "data-in", "data-out")) \
                        and "name" in e.attrib and not IDENT.fullmatch(e.get("name")):
                    idents.append((*k, e.tag, nth, e.get("name")))
        if el.tag == "workflow-app":
            top = [el] + [c for c in el if c.tag in ("start", "action", "kill", "end", "fork", "join", "decision")]
            for e, nth in _nth(list(el.iter())):
                if any(e is t for t in top) and "name" in e.attrib and not WF_IDENT.fullmatch(e.get("name")):
                    idents.append((*k, e.tag, nth, e.get("name")))
            for rule, tag in (("wf_start", "start"), ("wf_end", "end")):
                n = len(el.findall(tag))
                if n != 1:
                    structure.append((*k, rule, el.get("name"), n))
            for a in el.findall("action"):
                n_ok, n_err = len(a.findall("ok")), len(a.findall("error"))
                if n_ok != 1 or n_err != 1:
                    structure.append((*k, "action_transitions", a.get("name"), n_ok + n_err))
                body = len(list(a)) - n_ok - n_err
                if body != 1:
                    structure.append((*k, "action_body", a.get("name"), body))
            for f in el.findall("fork"):
                if len(f.findall("path")) < 2:
                    structure.append((*k, "fork_paths", f.get("name"), len(f.findall("path"))))
            for d in el.findall("decision"):
                cases, defaults = len(d.findall("switch/case")), len(d.findall("switch/default"))
                if cases < 1 or defaults != 1:
                    structure.append((*k, "decision_cases", d.get("name"), cases if cases < 1 else defaults))
        if el.tag == "coordinator-app":
            n = len(el.findall("action"))
            if n != 1:
                structure.append((*k, "coord_action", el.get("name"), n))
    assert rows_of(C.validate_required_attributes(spark, root).collect()) == rows_of(required)
    assert rows_of(C.validate_identifiers(spark, root).collect()) == rows_of(idents)
    assert rows_of(C.validate_workflow_structure(spark, root).collect()) == rows_of(structure)

"""Rendering jobs against plain Python: every file of every snapshot and
profile rendered with a dictionary scope built from the (separately tested)
built-in variables and layered configuration."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
import pytest

from pipescope.plans import configure as T

TAG = re.compile(r"\{\{(.*?)\}\}", re.S)
RANDOM = re.compile(r"^_rnd_alnum_(5|10|15|20)_$")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rendered(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    files = pd.read_parquet(f"{root}/tree_files.parquet")
    files = files[~files["path"].str.contains(r"(?:^|/)\.", regex=True)]
    files = files.sort_values("file_id").groupby(["project_id", "commit_id", "path"], as_index=False).last()
    sysvars = defaultdict(dict)
    for r in T.system_variables(spark, root).collect():
        sysvars[(r.project_id, r.commit_id, r.profile)][r.name] = r.value
    conf = defaultdict(dict)
    for r in T.resolve_config(spark, root).collect():
        conf[(r.project_id, r.commit_id, r.profile, r.dir)][r.key] = r.value
    configured = {(p, c, d) for (p, c, _, d) in conf}

    def scope_of(p, c, prof, d):
        chain = [""] + ["/".join(d.split("/")[:i]) for i in range(1, len(d.split("/")) + 1)] if d else [""]
        near = next((a for a in reversed(chain) if (p, c, a) in configured), None)
        scope = dict(sysvars[(p, c, prof)])
        if near is not None:
            scope.update(conf.get((p, c, prof, near), {}))
        scope["CURRENT_DIR"] = d.split("/")[-1] if d else ""
        scope["CURRENT_PATH"] = scope["PROJECT_DIR"] + "/" + d
        return scope

    scopes = {}
    for f in files.itertuples():
        pid, cid = int(f.project_id), f.commit_id
        d = f.path.rsplit("/", 1)[0] if "/" in f.path else ""
        for (p, c, prof) in list(sysvars):
            if (p, c) == (pid, cid):
                scopes[(p, c, prof, f.path)] = (scope_of(p, c, prof, d), f.content)
    return root, scopes, scope_of


def _balanced(text):
    return text.count("{{") == text.count("}}")


def test_render_templates(spark, rendered):
    root, scopes, _ = rendered
    got = {(r.project_id, r.commit_id, r.profile, r.path): r.content for r in T.render_templates(spark, root).collect()}
    want_keys = {k for k, (_, text) in scopes.items() if not k[3].endswith(".plug") and (text is None or _balanced(text))}
    assert set(got) == want_keys
    for k in want_keys:
        scope, text = scopes[k]
        if text is None:
            assert got[k] is None
            continue
        pattern, last = [], 0
        for m in TAG.finditer(text):
            pattern.append(re.escape(text[last:m.start()]))
            value = scope.get(m.group(1).strip(), "")
            rnd = RANDOM.match(value)
            pattern.append(f"[A-Za-z0-9]{{{rnd.group(1)}}}" if rnd else re.escape(value))
            last = m.end()
        pattern.append(re.escape(text[last:]))
        assert re.fullmatch("".join(pattern), got[k], re.S), k


def _pattern(text, scope):
    pattern, last = [], 0
    for m in TAG.finditer(text):
        pattern.append(re.escape(text[last:m.start()]))
        value = scope.get(m.group(1).strip(), "")
        rnd = RANDOM.match(value)
        pattern.append(f"[A-Za-z0-9]{{{rnd.group(1)}}}" if rnd else re.escape(value))
        last = m.end()
    pattern.append(re.escape(text[last:]))
    return "".join(pattern)


def test_expand_plugins(spark, rendered):
    root, scopes, scope_of = rendered
    run_line = re.compile(r'(?m)^\s*run\s*=\s*"([^"]*)"')
    with_line = re.compile(r'(?m)^\s*with\.([^.\s=]+)\.([^\s=]+)\s*=\s*"([^"]*)"')
    want = {}
    for (p, c, prof, path), (scope, text) in scopes.items():
        if not path.endswith(".plug"):
            continue
        m = run_line.search(text or "")
        if not m:
            continue
        run, inst_dir = m.group(1), path.rsplit("/", 1)[0] if "/" in path else ""
        for (p2, c2, prof2, member), (member_scope, member_text) in scopes.items():
            if (p2, c2, prof2) != (p, c, prof) or not member.startswith(run + "/") or member.endswith(".plug"):
                continue
            full = dict(scope_of(p, c, prof, inst_dir))
            full.update(member_scope)
            full.update({k: v for (pr, k, v) in with_line.findall(text) if pr == prof})
            full["PLUGIN_INSTANCE_PATH"] = path.rsplit(".", 1)[0]
            full["PLUGIN_INSTANCE_NAME"] = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
            rel = member[len(run) + 1:]
            out = inst_dir + "/" + rel if inst_dir else rel
            want[(p, c, prof, path, out)] = (member_text, full)
    got = {(r.project_id, r.commit_id, r.profile, r.plugin_path, r.path): r.content
           for r in T.expand_plugins(spark, root).collect()}
    assert set(got) == set(want)
    for k, (text, scope) in want.items():
        if text is None:
            assert got[k] is None
        else:
            assert re.fullmatch(_pattern(text, scope), got[k], re.S), k


def test_unresolved_template_variables(spark, rendered):
    root, scopes, _ = rendered
    want = []
    for (p, c, prof, path), (scope, text) in scopes.items():
        if text is None or path.endswith(".plug") or not _balanced(text):
            continue
        for m in TAG.finditer(text):
            name = m.group(1).strip()
            if name not in scope:
                want.append((p, c, prof, path, text.count("\n", 0, m.start()) + 1, name))
    got = [tuple(r) for r in T.unresolved_template_variables(spark, root).collect()]
    assert sorted(got) == sorted(want)

"""Health, gate, publishing, streaming compile and quantiles on the sample data."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pipescope.operators import deploy as D
from pipescope.plans import configure as T
from pipescope.plans.compile import Project
from pipescope.plans import history as H
from pipescope.plans import release as R
from pipescope.sources.snapshots import SNAPSHOT_KEY

from table_rows import rows_of


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_health_and_gate_follow_the_error_table(spark, root):
    errors = R.errors(spark, root).collect()
    profiles = T.list_profiles(spark, root).collect()
    want = []
    for key in {(p.project_id, p.commit_id, p.name) for p in profiles}:
        mine = [e for e in errors if (e.project_id, e.commit_id) == key[:2] and e.profile in (None, key[2])]
        n_err = sum(e.severity == "error" for e in mine)
        want.append((*key, n_err, sum(e.severity == "warning" for e in mine), n_err == 0))
    assert rows_of(R.project_health(spark, root).collect()) == rows_of(want)

    conf = pd.read_parquet(f"{root}/config_entries.parquet")
    auto = conf[(conf["dir"] == "") & conf["section"].isna() & (conf["key"] == "autodeploy")]
    auto = {(int(r.project_id), r.commit_id): r.value.strip()
            for r in auto.sort_values("ordinal").groupby(["project_id", "commit_id"], as_index=False).last().itertuples()}
    deploy_err = {(r.project_id, r.commit_id, r.profile) for r in D.plan_deploy_commands(
        spark.read.parquet(f"{root}/deploy_requests.parquet"), Project(spark, root).coordinators).collect()
        if r.error is not None}
    req = pd.read_parquet(f"{root}/deploy_requests.parquet")
    declared = {(p.project_id, p.commit_id, p.name) for p in profiles}
    want = []
    for p, c, prof in {(int(r.project_id), r.commit_id, r.profile) for r in req.itertuples()}:
        a = auto.get((p, c))
        n_err = sum(e.severity == "error" for e in errors if (e.project_id, e.commit_id) == (p, c) and e.profile in (None, prof))
        reason = "profile" if prof != a else "compile_errors" if n_err or (p, c, prof) not in declared else "deploy_errors" if (p, c, prof) in deploy_err else None
        want.append((p, c, prof, a, reason is None, reason))
    assert rows_of(R.deploy_gate(spark, root).collect()) == rows_of(want)


def test_error_union_discriminators(spark, root):
    kinds = Counter((e.name, e.severity) for e in R.errors(spark, root).collect())
    assert set(kinds) <= {("XmlValidation", "error"), ("RenderError", "error"), ("VarNotFound", "error"),
                          ("LinkError", "error"), ("LinkError", "warning"), ("DeployError", "error")}
    assert kinds[("LinkError", "error")] > 0


def files_below(folder: str) -> dict[str, str]:
    out = {}
    for at, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(at, name), encoding="utf-8", newline="") as f:
                out[os.path.relpath(os.path.join(at, name), folder)] = f.read()
    return out


def test_publish_replaces_only_its_destination(spark, root):
    base = tempfile.mkdtemp(prefix="pipescope-publish-")
    keys = T.list_profiles(spark, root).select(*SNAPSHOT_KEY, F.col("name").alias("profile")).orderBy(*SNAPSHOT_KEY, "profile").limit(2)
    one, two = keys.collect()
    first = T.publish_rendered_tree(spark, root, *one, base=base).collect()
    second = T.publish_rendered_tree(spark, root, *two, base=base).collect()
    target, other = first[0].dest_path, second[0].dest_path
    with open(os.path.join(target, "left-over.txt"), "w") as f:
        f.write("from an earlier version")
    T.publish_rendered_tree(spark, root, *one, base=base)
    want = T.render_templates(spark, root, base=base).unionByName(T.expand_plugins(spark, root, base=base).drop("plugin_path"))
    for key, folder in ((one, target), (two, other)):
        mine = want.where((F.col("project_id") == key.project_id) & (F.col("commit_id") == key.commit_id) & (F.col("profile") == key.profile))
        assert files_below(folder) == {r.path: r.content or "" for r in mine.collect()}


def test_stream_compile_equals_batch_errors_of_snapshots(spark, root):
    snapshots = {(r.project_id, r.commit_id) for r in spark.read.parquet(f"{root}/tree_files.parquet").collect()}
    batch = [tuple(r) for r in R.errors(spark, root).collect() if (r.project_id, r.commit_id) in snapshots]
    streamed = [tuple(r) for r in H.stream_compile(spark, root).collect()]
    assert rows_of(streamed) == rows_of(batch)


def test_duration_quantiles_within_rank_error(spark, root):
    runs = H.run_state(spark, root).toPandas()
    done = runs[(runs["status"] == "SUCCEEDED") & runs["start_ts"].notna() & runs["end_ts"].notna()].copy()
    done["d"] = (done["end_ts"] - done["start_ts"]).dt.total_seconds()
    got = {r.app_name: r for r in H.run_duration_quantiles(spark, root).collect()}
    assert set(got) == set(done["app_name"])
    for app, g in done.groupby("app_name"):
        values = sorted(g["d"])
        n = len(values)
        assert got[app].n_runs == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[app], field)
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1

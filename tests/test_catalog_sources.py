"""Request functions on a sample data set, file-system sources on a small
folder made by the test, and a few helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pipescope import catalog
from pipescope.functions.text import relative_age
from pipescope.operators.lineage import tree_edges


def _some_project(spark, root):
    p = spark.read.parquet(f"{root}/projects.parquet").orderBy("project_id").first()
    return p.namespace, p.name, p.project_id


def test_requests_resolve_names_and_refs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ns, name, pid = _some_project(spark, root)
    refs = catalog.list_refs(spark, root, ns, name).collect()
    assert refs and all(r.project_id == pid for r in refs)
    key = catalog.snapshot_key(spark, root, ns, name, "main").collect()
    assert len(key) <= 1
    commits = catalog.list_commits(spark, root, ns, name, "main").collect()
    assert len(commits) <= 32 and sorted(r.depth for r in commits) == list(range(1, len(commits) + 1))
    if key:
        commit = key[0].commit_id
        ds = catalog.list_datasets(spark, root, ns, name, "main").collect()
        assert all(r.commit_id == commit for r in ds)
        files = spark.read.parquet(f"{root}/tree_files.parquet").filter(
            (F.col("project_id") == pid) & (F.col("commit_id") == commit) & ~F.col("path").rlike(r"(^|/)\.")
        ).select("path").limit(2).collect()
        paths = [files[-1].path, "no/such/file", files[0].path]
        got = [(r.position, r.path) for r in catalog.get_files(spark, root, ns, name, "main", paths).orderBy("position").collect()]
        assert got == [(0, paths[0]), (2, paths[2])]


def test_tree_edges_keeps_one_parent(spark):
    edges = spark.createDataFrame(
        [(1, "c", "x", "p2"), (1, "c", "x", "p1"), (1, "c", "y", "p1")],
        "project_id bigint, commit_id string, child string, parent string",
    )
    tree, extra = tree_edges(edges)
    assert sorted((r.child, r.parent) for r in tree.collect()) == [("x", "p1"), ("y", "p1")]
    assert [(r.child, r.parent) for r in extra.collect()] == [("x", "p2")]


def test_relative_age(spark):
    now = dt.datetime(2026, 1, 2, 12, 0, 0)
    df = spark.createDataFrame(
        [(now - dt.timedelta(seconds=5),), (now - dt.timedelta(minutes=1),), (now - dt.timedelta(hours=3),),
         (now - dt.timedelta(days=2),), (None,)],
        "ts timestamp",
    )
    got = [r[0] for r in df.select(relative_age(F.col("ts"), F.lit(now))).collect()]
    assert got == ["just now", "1 minute ago", "3 hours ago", "2 days ago", None]

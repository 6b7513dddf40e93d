"""Column helpers and small operators on hand-made rows, including odd ones
(nulls, empty strings, exact powers, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from pipescope.functions.paths import base_path, normalise_path
from pipescope.functions.text import format_bytes, split_actions
from pipescope.operators import config as CF
from pipescope.operators import deploy as D
from pipescope.operators import lineage as G
from pipescope.operators import render as RD
from pipescope.operators.link import longest_common_substring


def test_format_bytes(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (1500,), (1_234_567,), (10**15,), (100,)], "n bigint")
    got = [r[0] for r in df.select(format_bytes(F.col("n"))).collect()]
    assert got == ["0 Bytes", "999 Bytes", "1 KB", "1.5 KB", "1.23 MB", "1 PB", "100 Bytes"]


def test_base_path(spark):
    df = spark.createDataFrame(
        [(" ${nameNode}/data/a/b/${YEAR} ",), ("hdfs://host:8020/data//x/${MONTH}/y",), ("/Data/A",)], "u string"
    )
    assert [r[0] for r in df.select(base_path("u")).collect()] == ["/data/a/b", "/data/x/y", "/Data/A"]


def test_normalise_path(spark):
    df = spark.createDataFrame([("//a///b/",), ("/",), ("/a",), ("///",)], "p string")
    assert [r[0] for r in df.select(normalise_path("p")).collect()] == ["/a/b", "/", "/a", "/"]


def test_split_actions(spark):
    df = spark.createDataFrame([(" Start , kill,,",), (None,), ("",)], "a string")
    assert [r[0] for r in df.select(split_actions(F.col("a"))).collect()] == [["Start", "kill"], [], []]


def test_fold_status(spark):
    rows = [
        (["start", "suspend"], "KILLED", "old", None),
        (["suspend", "resume"], "RUNNING", "j1", None),
        (["kill"], "RUNNING", "j1", None),
        (["Start", "nop"], "RUNNING", "j1", None),
        (["start"], "RUNNING", "j1", "coordinator not found"),
    ]
    df = spark.createDataFrame(
        [("p", "c" + str(i), a, s, j, e) for i, (a, s, j, e) in enumerate(rows)],
        "profile string, coordinator_name string, actions array<string>, prior_status string, prior_id string, error string",
    ).withColumn("project_id", F.lit(1).cast("bigint"))
    got = {r.coordinator_name: (r.status, r.id, r.started) for r in D.fold_command_status(df).collect()}
    assert got == {
        "c0": ("SUSPENDED", None, True),
        "c1": ("RUNNING", "j1", False),
        "c2": (None, None, False),
        "c3": ("RUNNING", "j1", False),
        "c4": ("RUNNING", "j1", False),
    }


def test_longest_common_substring_last_longest_wins():
    assert longest_common_substring("abXcd", "cdYab") == "cd"
    assert longest_common_substring("a/core.xml", "b/ext.xml") == ".xml"
    assert longest_common_substring("", "x") == ""


def test_resolve_config_profile_section_hides_base_keys(spark):
    rows = [
        (1, "", None, "profiles.0.name", "prod", 1),
        (2, "", None, "queue", "root", 2),
        (3, "", None, "user", "base", 3),
        (4, "a", None, "queue", "a-base", 1),
        (5, "a", None, "extra", "x", 2),
        (6, "a", "prod", "queue", "a-prod", 3),
        (7, "a", "prod", "queue", "a-prod-later", 4),
    ]
    conf = spark.createDataFrame(
        [(i, 1, "c", d, "f", s, k, v, o) for i, d, s, k, v, o in rows],
        "entry_id bigint, project_id bigint, commit_id string, dir string, file string, section string, key string, value string, ordinal int",
    )
    res = CF.resolve_config(conf, CF.list_profiles(conf))
    got = {(r.dir, r.key): (r.value, r.source_dir) for r in res.collect()}
    assert got[("a", "queue")] == ("a-prod-later", "a")
    assert ("a", "extra") not in got  # the profile section hides the directory's base keys
    assert got[("a", "user")] == ("base", "")
    assert got[("", "queue")] == ("root", "")


def test_render_text_substitutes_and_keeps_other_text(spark):
    df = spark.createDataFrame(
        [("x {{ a }} y {{b}}{{ missing }} ${keep} {{ rnd }}", {"a": "1", "b": "two", "rnd": "_rnd_alnum_5_"}),
         ("no tags\r\n", {}), (None, {})],
        "content string, scope map<string,string>",
    )
    out = [r[0] for r in df.select(RD.render_text(F.col("content"), F.col("scope"), F.lit("salt"))).collect()]
    assert out[0].startswith("x 1 y two ${keep} ") and len(out[0].split(" ")[-1]) == 5
    assert out[0].split(" ")[-1].isalnum()
    assert out[1] == "no tags\r\n"
    assert out[2] is None


def test_closure_depth_and_cycles(spark):
    edges = spark.createDataFrame(
        [(1, "c", "a", "x", "root", "root"), (1, "c", "b", "x", "a", "x"), (1, "c", "c", "x", "b", "x"),
         (1, "c", "a", "x", "c", "x"), (1, "c", "z", "x", "y", "x")],
        "project_id bigint, commit_id string, child string, child_kind string, parent string, parent_kind string",
    )
    cyc = {r.node for r in G.cycle_nodes(edges).collect()}
    assert cyc == {"a", "b", "c"}
    depth = {r.node: r.depth for r in G.lineage_depth(edges).collect()}
    assert depth == {"a": 1, "b": 2, "c": 3, "y": None, "z": None}
    seeds = spark.createDataFrame([(1, "c", "a")], "project_id bigint, commit_id string, seed string")
    hops = {r.node: r.hops for r in G.closure(edges, seeds, "down").collect()}
    assert hops == {"b": 1, "c": 2, "a": 3}


def test_tag_lines_follow_tags_across_lines(spark):
    df = spark.createDataFrame([("a {{ x }}\nb {{ y\n }} {{z}}\n\n{{w}}",), ("none",)], "c string")
    got = [r[0] for r in df.select(RD.tag_lines(F.col("c"))).collect()]
    assert got == [[1, 2, 3, 5], []]


def test_global_rank_matches_a_window_rank(spark):
    from pyspark.sql import Window

    from pipescope.session import global_rank

    df = spark.range(0, 5000, 1, 7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    order = [F.col("a").desc(), F.col("b")]
    got = sorted((r.a, r.b, r.rank) for r in global_rank(df, order).collect())
    want = sorted((r.a, r.b, r.rank) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect())
    assert got == want

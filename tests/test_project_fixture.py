"""A small hand-written project tree, compiled end to end: extraction,
validation, linking and lineage give exactly the rows worked out by hand.

The project, its names and paths are made up for the test."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from pipescope.plans import compile as C
from pipescope.plans import schedule as S

BUNDLE = """<datasets xmlns="uri:oozie:coordinator:0.4">
  <dataset name="raw" frequency="60" initial-instance="2026-01-01T00:00Z" timezone="UTC">
    <uri-template>${nameNode}/data/ns/p/raw/${YEAR}/${MONTH}/${DAY}/${HOUR}</uri-template>
    <done-flag></done-flag>
  </dataset>
  <dataset name="clean" frequency="${coord:hours(1)}" initial-instance="2026-01-01T00:00Z" timezone="UTC">
    <uri-template>hdfs://nn:8020/data/ns/p/clean/${YEAR}/${MONTH}/${DAY}/${HOUR}</uri-template>
  </dataset>
</datasets>
"""

# a byte-order mark and CR LF line ends, as some editors save files
COORD_A = "\ufeff" + """<coordinator-app name="a" frequency="60" start="2026-01-01T00:00Z" end="2026-01-02T00:00Z" timezone="UTC" xmlns="uri:oozie:coordinator:0.4">\r
  <controls><timeout>30</timeout><concurrency>2</concurrency></controls>\r
  <datasets><include>../../datasets/core.xml</include></datasets>\r
  <input-events><data-in name="in1" dataset="raw"><instance>${coord:current(0)}</instance></data-in></input-events>\r
  <output-events><data-out name="out1" dataset="clean"><instance>${coord:current(0)}</instance></data-out></output-events>\r
  <action><workflow><app-path>${nameNode}/apps/x/workflows/wf-a</app-path><configuration>\r
    <property><name> inputDir </name><value>${coord:dataIn('in1')}</value></property>\r
    <property><name>bad</name><value>${coord:dataIn('gone')} ${coord:dataOut("out1")}</value></property>\r
  </configuration></workflow></action>\r
</coordinator-app>\r
"""

COORD_B = """<coordinator-app name="b" frequency="60" start="2026-01-03T00:00Z" end="2026-01-02T00:00Z" timezone="UTC" xmlns="uri:oozie:coordinator:0.4">
  <datasets>
    <include>../../datasets/core.xml</include>
    <dataset name="final" frequency="60" initial-instance="2026-01-01T00:00Z" timezone="UTC">
      <uri-template>/data/ns/p/final/${YEAR}</uri-template>
    </dataset>
  </datasets>
  <input-events><data-in name="in1" dataset="clean"><instance>${coord:current(0)}</instance></data-in>
    <data-in name="in2" dataset="nowhere"><instance>${coord:current(0)}</instance></data-in></input-events>
  <output-events><data-out name="out1" dataset="final"><instance>${coord:current(0)}</instance></data-out></output-events>
  <action><workflow><app-path>/apps/none</app-path></workflow></action>
</coordinator-app>
"""

WORKFLOW = """<workflow-app name="wf-a" xmlns="uri:oozie:workflow:0.5">
  <start to="s"/>
  <action name="s"><shell><exec>${inputDir}</exec><file>lib/run.py#run</file><file>missing/none.py</file>
    <arg>${nameNode}</arg><arg>${undefinedVar}</arg><arg>${wf:id()}</arg></shell>
    <ok to="end"/><error to="end"/></action>
  <end name="end"/>
</workflow-app>
"""

FILES = [
    ("datasets/core.xml", BUNDLE),
    ("coords/a/coordinator.xml", COORD_A),
    ("coords/b/coordinator.xml", COORD_B),
    ("workflows/wf-a/workflow.xml", WORKFLOW),
    ("workflows/wf-a/lib/run.py", "print('run')\n"),
    (".hidden/x.xml", "<datasets/>"),
    ("broken.xml", "<coordinator-app name='x'"),
    ("_draft.xml", None),
]


@pytest.fixture(scope="module")
def root(spark):
    d = tempfile.mkdtemp(prefix="pipescope-fixture-")
    rows = [(i, 1, "c1", p, c, len(c or "")) for i, (p, c) in enumerate(FILES)]
    # a repeated path: the greater file_id wins
    rows.append((100, 1, "c1", "workflows/wf-a/lib/run.py", "print('newer')\n", 15))
    spark.createDataFrame(
        rows, "file_id bigint, project_id bigint, commit_id string, path string, content string, size_bytes bigint"
    ).write.parquet(os.path.join(d, "tree_files.parquet"))
    listed = datetime.datetime(2026, 1, 1, 5, 0)
    listing = [
        ("/data/ns/p/raw/2026/01/01/00", True),
        ("/data/ns/p/raw/2026/01/01/01/part-0", False),
        ("/data/ns/p/clean/2026/01/01/00/_SUCCESS", False),
        ("/data/ns/p/clean//2026/01/01/01/", True),
    ]
    spark.createDataFrame(
        [(i, p, is_dir, listed, 0 if is_dir else 10, 0 if is_dir else 30, listed) for i, (p, is_dir) in enumerate(listing)],
        "entry_id bigint, path string, is_dir boolean, modified_ts timestamp, size_bytes bigint, space_bytes bigint, "
        "listed_ts timestamp",
    ).write.parquet(os.path.join(d, "storage_listing.parquet"))
    return d


def test_snapshot_hides_dot_paths_and_keeps_latest(spark, root):
    snap = {r.path: r.content for r in C.tree_snapshot_ingest(spark, root).collect()}
    assert ".hidden/x.xml" not in snap
    assert "_draft.xml" in snap and snap["_draft.xml"] is None
    assert snap["workflows/wf-a/lib/run.py"] == "print('newer')\n"


def test_entity_scan_and_malformed(spark, root):
    scan = {r.path: r for r in C.entity_scan(spark, root).collect()}
    assert scan["coords/a/coordinator.xml"].well_formed  # byte-order mark and CR LF are fine
    assert scan["coords/a/coordinator.xml"].version == "0.4"
    assert not scan["broken.xml"].well_formed and scan["broken.xml"].root_label is None
    bad = {(r.path, r.reason) for r in C.malformed_documents(spark, root).collect()}
    assert bad == {("broken.xml", "malformed"), ("_draft.xml", "malformed")}


def test_extracted_coordinators(spark, root):
    rows = {r.name: r for r in C.extract_coordinators(spark, root).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].timeout == "30" and rows["a"].concurrency == "2" and rows["a"].throttle is None
    assert rows["b"].timeout is None
    assert rows["a"].wpath == "${nameNode}/apps/x/workflows/wf-a"


def test_extracted_variables_are_trimmed(spark, root):
    rows = sorted((r.position, r.name, r.value) for r in C.extract_coordinator_variables(spark, root).collect()
                  if r.coordinator == "a")
    assert rows == [(0, "inputDir", "${coord:dataIn('in1')}"), (1, "bad", "${coord:dataIn('gone')} ${coord:dataOut(\"out1\")}")]


def test_datasets_from_bundles_and_inline(spark, root):
    rows = {(r.path, r.name): r for r in C.extract_datasets(spark, root).collect()}
    assert set(rows) == {("datasets/core.xml", "raw"), ("datasets/core.xml", "clean"), ("coords/b/coordinator.xml", "final")}
    assert rows[("datasets/core.xml", "raw")].done_flag == ""
    assert rows[("datasets/core.xml", "clean")].done_flag is None
    assert rows[("coords/b/coordinator.xml", "final")].owner_kind == "coordinator"


def test_include_links_by_trailing_segments(spark, root):
    rows = {(r.path, r.bundle_path, r.score) for r in C.link_includes(spark, root).collect()}
    assert rows == {("coords/a/coordinator.xml", "datasets/core.xml", 2), ("coords/b/coordinator.xml", "datasets/core.xml", 2)}


def test_events_resolve_inline_first_and_report_misses(spark, root):
    rows = {(r.path, r.kind, r.event_name): (r.dataset_path, r.dataset_name) for r in C.link_events(spark, root).collect()}
    assert rows[("coords/a/coordinator.xml", "in", "in1")] == ("datasets/core.xml", "raw")
    assert rows[("coords/b/coordinator.xml", "out", "out1")] == ("coords/b/coordinator.xml", "final")
    assert rows[("coords/b/coordinator.xml", "in", "in2")] == (None, "nowhere")
    missing = [(r.path, r.event_name) for r in C.missing_event_datasets(spark, root).collect()]
    assert missing == [("coords/b/coordinator.xml", "in2")]


def test_event_refs_check_counts_every_reference(spark, root):
    rows = [(r.variable, r.occurrence, r.function, r.event_name) for r in C.event_refs_check(spark, root).collect()]
    assert rows == [("bad", 0, "dataIn", "gone")]


def test_workflow_links_and_variables(spark, root):
    links = {r.path: r.workflow_path for r in C.link_workflows(spark, root).collect()}
    assert links == {"coords/a/coordinator.xml": "workflows/wf-a/workflow.xml", "coords/b/coordinator.xml": None}
    used = [r.name for r in C.workflow_variables(spark, root).orderBy("position").collect()]
    assert used == ["inputDir", "nameNode", "undefinedVar"]
    undefined = sorted(r.name for r in C.undefined_workflow_variables(spark, root).collect())
    assert undefined == ["nameNode", "undefinedVar"]


def test_workflow_file_refs_match_longest_suffix(spark, root):
    rows = {r.ref: (r.project_path, r.matched_suffix, r.severity) for r in C.link_workflow_files(spark, root).collect()}
    assert rows["lib/run.py"] == ("workflows/wf-a/lib/run.py", "lib/run.py", None)
    assert rows["missing/none.py"] == (None, None, "warning")


def test_lineage_depth_and_closure(spark, root):
    depth = {r.node: r.depth for r in C.lineage_depth(spark, root).collect()}
    assert depth == {
        "d:datasets/core.xml#raw": 1,
        "c:coords/a/coordinator.xml": 2,
        "d:datasets/core.xml#clean": 3,
        "c:coords/b/coordinator.xml": 4,
        "d:coords/b/coordinator.xml#final": 5,
    }
    assert C.lineage_cycles(spark, root).count() == 0
    hops = {r.node: r.hops for r in C.lineage_closure(spark, root).collect()}
    assert hops["d:coords/b/coordinator.xml#final"] == 4


def test_validation_rules(spark, root):
    ranges = [(r.name, r.start, r.end) for r in C.bad_time_ranges(spark, root).collect()]
    assert ranges == [("b", "2026-01-03T00:00Z", "2026-01-02T00:00Z")]
    structure = {(r.path, r.rule) for r in C.validate_workflow_structure(spark, root).collect()}
    assert structure == set()


UNTIL = "2026-01-01 03:00:00"


def test_missing_instances_against_listing(spark, root):
    got = sorted(
        (r.path, r.position, r.instance_ts.hour, r.state) for r in S.missing_instances(spark, root, UNTIL).collect()
    )
    assert got == [
        ("coords/b/coordinator.xml", 0, 0, "missing"),
        ("coords/b/coordinator.xml", 0, 1, "missing"),
        ("coords/b/coordinator.xml", 0, 2, "missing"),
        ("coords/b/coordinator.xml", 0, 3, "missing"),
        ("datasets/core.xml", 0, 2, "missing"),
        ("datasets/core.xml", 0, 3, "missing"),
        ("datasets/core.xml", 1, 1, "no_done_flag"),
        ("datasets/core.xml", 1, 2, "missing"),
        ("datasets/core.xml", 1, 3, "missing"),
    ]
    present_only = S.missing_instances(spark, root, UNTIL, require_flag=False).collect()
    assert not [r for r in present_only if r.state != "missing"]


def test_action_readiness_counts_available_instances(spark, root):
    got = sorted((r.path, r.action_number, r.n_needed, r.n_available, r.ready)
                 for r in S.action_readiness(spark, root, UNTIL).collect())
    assert got == [
        ("coords/a/coordinator.xml", 1, 1, 1, True),
        ("coords/a/coordinator.xml", 2, 1, 1, True),
        ("coords/a/coordinator.xml", 3, 1, 0, False),
        ("coords/a/coordinator.xml", 4, 1, 0, False),
    ]

"""Partitions that a rewrite leaves empty, late arrivals, and the compiled project's parts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pipescope.operators import activity as A
from pipescope.plans import compile as C
from pipescope.plans import release as R
from pipescope.sources.sinks import replace_partitions, stored_rows, upsert
from pipescope.streaming import activity as SA
from pipescope.streaming import arrivals as SR

from table_rows import rows_of


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="pipescope-parts-"), name)


def test_touched_partitions_without_rows_are_cleared(spark):
    table, schema = fresh("table"), "k bigint, v string"
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema), table, ["k"])
    touched = spark.createDataFrame([(1,), (2,)], "k bigint")
    replace_partitions(spark.createDataFrame([(1, "d")], schema), table, ["k"], touched)
    got = stored_rows(spark.read.schema(schema).parquet(table), ["k"]).select("k", "v")
    assert rows_of(got.collect()) == rows_of([(1, "d"), (3, "c")])


def test_a_session_may_move_to_the_day_before(spark):
    """An event that comes late joins a session after midnight to one before it."""
    root = fresh("feed")
    folder, out, events, checkpoint = f"{root}/job_runs.parquet", fresh("out"), fresh("events"), fresh("checkpoint")
    schema = ("job_event_id bigint, run_id string, kind string, app_name string, project_id bigint, profile string, "
              "user_name string, status string, start_ts timestamp, end_ts timestamp, event_ts timestamp, ingest_ts timestamp")

    def add(number, *times):
        rows = [(number * 10 + i, f"r{i}", "workflow", "app", 1, "prod", "u", "RUNNING", None, None, t, t) for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        SA.run_sessions(spark, root, out, events, checkpoint)
        want = A.run_sessions(spark.read.parquet(folder)).collect()
        assert rows_of(SA.read_sessions(spark, out).collect()) == rows_of(want)
        return want

    add(1, datetime(2026, 1, 2, 0, 10))
    assert len(add(2, datetime(2026, 1, 1, 23, 50))) == 1


def test_files_that_come_after_the_deadline_are_late(spark):
    table = fresh("arrivals")
    noon = datetime(2026, 1, 1, 12)
    came = [("/soon", noon.replace(minute=10)), ("/late", noon.replace(minute=50))]
    arrived = spark.createDataFrame(came, "wait_path string, arrived_ts timestamp").withColumn("neg_ts", -F.unix_micros("arrived_ts"))
    upsert(arrived, table, ["wait_path"], ["neg_ts"])
    needed = spark.createDataFrame(
        [(path, path, noon, path, noon, limit) for path, limit in [("/soon", 30), ("/late", 30), ("/never", 30), ("/open", None)]],
        "action_id string, event_name string, instance_ts timestamp, wait_path string, nominal_ts timestamp, timeout_min int",
    )
    found = SR.match_report(spark, needed, table, F.lit(noon.replace(hour=13)))
    assert {r.wait_path: r.state for r in found.collect()} == {
        "/soon": "arrived", "/late": "timed_out", "/never": "timed_out", "/open": "waiting",
    }


@pytest.fixture(scope="module")
def compiled(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return root, R.compile_project(spark, root).cache()


def test_compiled_projects_hold_every_row_of_their_parts(spark, compiled):
    root, projects = compiled
    parts = {
        "coordinators": C.extract_coordinators, "databundles": C.list_databundles, "datasets": C.extract_datasets,
        "includes": C.link_includes, "input_events": C.extract_input_events, "output_events": C.extract_output_events,
        "coordinator_variables": C.extract_coordinator_variables, "workflow_variables": C.workflow_variables,
        "workflow_files": C.workflow_file_refs,
    }
    key = ["project_id", "commit_id"]
    one = projects.groupBy(*key).agg(F.min_by(F.struct(*parts), "profile").alias("p")).select(*key, "p.*")
    for name, job in parts.items():
        held = one.select(*key, F.inline(name)).select(*key, "path")
        flat = job(spark, root).join(one.select(*key), key, "left_semi").select(*key, "path")
        assert rows_of(held.collect()) == rows_of(flat.collect()), name

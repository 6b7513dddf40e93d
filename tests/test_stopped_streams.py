"""Streams that stop in the middle of a write lose nothing, and go on where they stopped."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from table_rows import assert_same, rows_of

from pipescope.operators import activity as A
from pipescope.plans import history as H
from pipescope.plans import release as R
from pipescope.streaming import activity as SA
from pipescope.streaming import compile as SC
from pipescope.streaming import deadlines as SD


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="pipescope-stopped-"), name)


def feed(source: pd.DataFrame, folder: str, part: int, parts: int = 2) -> None:
    os.makedirs(folder, exist_ok=True)
    source.iloc[part::parts].to_parquet(os.path.join(folder, f"part-{part}.parquet"), index=False)


def stop(*args, **kwargs):
    raise OSError("stopped here")


def test_sessions_of_a_day_survive(spark, data_dir, monkeypatch):
    runs = pd.read_parquet(f"{data_dir}/odd/job_runs.parquet")
    root, out, events, ckpt = fresh("feed"), fresh("out"), fresh("events"), fresh("ckpt")
    folder = f"{root}/job_runs.parquet"
    feed(runs, folder, 0)
    SA.run_sessions(spark, root, out, events, ckpt)
    before = rows_of(SA.read_sessions(spark, out).collect())
    feed(runs, folder, 1)
    with monkeypatch.context() as m:
        m.setattr(SA, "replace_partitions", stop)
        with pytest.raises(Exception, match="stopped here"):
            SA.run_sessions(spark, root, out, events, ckpt)
    assert before and rows_of(SA.read_sessions(spark, out).collect()) == before
    SA.run_sessions(spark, root, out, events, ckpt)
    want = A.run_sessions(spark.read.parquet(folder).dropDuplicates(["job_event_id"]))
    assert rows_of(SA.read_sessions(spark, out).collect()) == rows_of(want.collect())


def test_files_of_a_snapshot_survive(spark, data_dir, monkeypatch):
    """The second batch holds half of each snapshot; the other half is only stored."""
    source = f"{data_dir}/sf0.001"
    root, out, ckpt = tempfile.mkdtemp(prefix="pipescope-feed-"), fresh("out"), fresh("ckpt")
    for name in os.listdir(source):
        if name != "tree_files.parquet":
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    files = pd.read_parquet(f"{source}/tree_files.parquet")
    feed(files, f"{root}/tree_files.parquet", 0)
    SC.stream_compile(spark, root, out, ckpt)
    feed(files, f"{root}/tree_files.parquet", 1)
    with monkeypatch.context() as m:
        m.setattr(SC, "replace_partitions", stop)
        with pytest.raises(Exception, match="stopped here"):
            SC.stream_compile(spark, root, out, ckpt)
    SC.stream_compile(spark, root, out, ckpt)
    assert rows_of(SC.read_errors(spark, out).collect()) == rows_of(H.stream_compile(spark, source).collect())
    snapshots = {(r.project_id, r.commit_id) for r in files.itertuples()}
    want = [r for r in R.errors(spark, source).collect() if (r.project_id, r.commit_id) in snapshots]
    assert rows_of(SC.read_errors(spark, out).collect()) == rows_of(want)


def test_deadlines_pass_without_news_of_the_action(spark, data_dir, monkeypatch):
    """Batches in the order of arrival; one of them stops before its alerts are written."""
    actions = pd.read_parquet(f"{data_dir}/sf0.001/coord_actions.parquet").sort_values("last_modified_ts")
    third = len(actions) // 3
    root, table, ckpt = fresh("feed"), fresh("alerts"), fresh("ckpt")
    folder = f"{root}/coord_actions.parquet"
    os.makedirs(folder)
    for number, part in enumerate((actions[third:], actions[: third // 2], actions[third // 2 : third], actions[::5])):
        part.to_parquet(f"{folder}/part-{number}.parquet", index=False)
        if number == 1:
            with monkeypatch.context() as m:
                m.setattr(SD, "judged", stop)
                with pytest.raises(Exception, match="stopped here"):
                    SD.deadline_alerts(spark, root, table, ckpt)
        SD.deadline_alerts(spark, root, table, ckpt)
        sql = H.MISSED_DEADLINES_SQL.replace("FROM coord_actions", f"FROM read_parquet('{folder}/*.parquet')")
        assert_same(SD.read_alerts(spark, table), sql, f"{data_dir}/sf0.001")


def test_alert_is_raised_when_time_passes(spark):
    """The second batch only tells of another action, an hour later."""
    root, table, ckpt = fresh("feed"), fresh("alerts"), fresh("ckpt")
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "coord_actions.parquet")).schema
    noon = datetime(2026, 1, 1, 23)

    def tell(action, at, status="WAITING"):
        row = {"action_id": action, "app_name": "x", "project_id": 1, "status": status, "nominal_ts": noon, "last_modified_ts": at}
        rows = [tuple(row.get(f.name) for f in schema)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/coord_actions.parquet")
        SD.deadline_alerts(spark, root, table, ckpt)
        return {r.action_id for r in SD.read_alerts(spark, table).collect()}

    assert tell("a", noon) == set()
    assert tell("b", noon + timedelta(minutes=61), "SUCCEEDED") == {"a", "b"}
    assert tell("a", noon + timedelta(minutes=59), "SUCCEEDED") == {"b"}  # came late, but was in time

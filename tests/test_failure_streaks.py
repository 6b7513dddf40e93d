"""Series of failed runs: the stream against reference SQL over what has arrived so far."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from table_rows import assert_same, rows_of

from pipescope.plans import history as H
from pipescope.streaming import streaks as SF

EVENTS = (
    "job_event_id bigint, run_id string, kind string, app_name string, project_id bigint, profile string, user_name string, "
    "status string, start_ts timestamp, end_ts timestamp, event_ts timestamp, ingest_ts timestamp"
)


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="pipescope-streaks-"), name)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_feed_in_one_batch(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_same(H.failure_streaks(spark, root), H.FAILURE_STREAKS_SQL, root)


def made_up_events(rng, n):
    """Runs of two applications over six days, mostly failing, whose events come in any order."""
    rows, t0 = [], datetime(2026, 1, 1)
    for i in range(n):
        at = t0 + timedelta(minutes=rng.randrange(6 * 24 * 60) // 40 * 40)
        app = rng.choice(["x", "x", "y"])
        for k in range(rng.randint(1, 3)):
            status = rng.choice(["FAILED", "KILLED", "failed ", "SUCCEEDED", "RUNNING"])
            at += timedelta(minutes=rng.choice([0, 30, 2000]))
            rows.append((len(rows), f"r{i}", rng.choice("WWWWC"), app, 1, "prod", "u", status, None, None, at, at))
    rng.shuffle(rows)
    return rows + rows[: n // 5]  # some arrive again


@pytest.mark.parametrize("seed", [1, 2])
def test_late_events_change_series(spark, seed):
    rows = made_up_events(random.Random(seed), 150)
    root = tempfile.mkdtemp(prefix="pipescope-feed-")
    feed, table, ckpt = os.path.join(root, "job_runs.parquet"), fresh("streaks"), fresh("ckpt")
    cuts = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[a:b], EVENTS).coalesce(1).write.mode("append").parquet(feed)
        SF.failure_streaks(spark, root, table, ckpt)
        got = rows_of(SF.read_streaks(spark, table).collect())
        sql = H.FAILURE_STREAKS_SQL.replace("FROM job_runs", f"FROM read_parquet('{feed}/*.parquet')")
        assert_same(SF.read_streaks(spark, table), sql, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    SF.failure_streaks(spark, root, table, ckpt)  # a restart finds nothing new
    SF.failure_streaks(spark, root, table, fresh("other"))  # every event a second time
    assert got and rows_of(SF.read_streaks(spark, table).collect()) == got


def test_repeated_batch_after_a_crash(spark, monkeypatch):
    """A batch that stopped between two of its writes is done again in full."""
    rows = made_up_events(random.Random(7), 80)
    root = tempfile.mkdtemp(prefix="pipescope-feed-")
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(os.path.join(root, "job_runs.parquet"))
    table, ckpt, whole = fresh("streaks"), fresh("ckpt"), fresh("whole")

    def stop(*args, **kwargs):
        raise OSError("stopped here")

    with monkeypatch.context() as m:
        m.setattr(SF, "upsert", stop)
        with pytest.raises(Exception, match="stopped here"):
            SF.failure_streaks(spark, root, table, ckpt)
    SF.failure_streaks(spark, root, table, ckpt)
    SF.failure_streaks(spark, root, whole, fresh("ckpt2"))
    assert rows_of(SF.read_streaks(spark, table).collect()) == rows_of(SF.read_streaks(spark, whole).collect()) != []


def test_events_without_application_or_time_raise_no_alert(spark):
    """Neither in the first batch, which finds nothing stored, nor in a later one."""
    root = tempfile.mkdtemp(prefix="pipescope-feed-")
    feed, table, ckpt = os.path.join(root, "job_runs.parquet"), fresh("streaks"), fresh("ckpt")
    for batch in range(2):
        rows = []
        for i in range(4):
            at = datetime(2026, 1, 1 + batch, i)
            for k, (app, ts) in enumerate([("x", at), (None, at), ("y", None)]):
                rows.append((100 * batch + 10 * i + k, f"r{batch}{i}{k}", "W", app, 1, "prod", "u", "FAILED", None, None, ts, at))
        spark.createDataFrame(rows + rows[:5], EVENTS).coalesce(1).write.mode("append").parquet(feed)
        SF.failure_streaks(spark, root, table, ckpt)
        got = [(r.app_name, r.first_run_id, r.last_run_id, r.n_runs, r.open) for r in SF.read_streaks(spark, table).collect()]
        assert got == [("x", "r000", f"r{batch}30", 4 + 4 * batch, True)]

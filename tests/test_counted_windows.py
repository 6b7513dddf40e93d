"""Counts of needed and stored instances, and of events per window, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pipescope.operators import activity as A
from pipescope.operators import releases as RL
from pipescope.streaming import streaks as SF

from table_rows import rows_of


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line and "Reused" not in line for line in plan.splitlines())


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_events_move_once_to_be_counted_per_window(spark):
    times = ["2026-01-01T23:50", "2026-01-02T00:10", "2026-01-02T00:50", "2026-01-02T00:50", "2026-01-02T01:05"]
    rows = [(i, f"r{i % 3}", "app", " running", at(t)) for i, t in enumerate(times)]
    events = spark.createDataFrame(rows, "job_event_id bigint, run_id string, app_name string, status string, event_ts timestamp")
    runs = defaultdict(list)
    for _, run, app, _, t in rows:
        quarter = t.replace(minute=t.minute // 15 * 15)
        runs["1h", t.replace(minute=0), app].append(run)
        for k in range(4):
            runs["1h/15m", quarter - dt.timedelta(minutes=15 * k), app].append(run)
    want = [(w, s, s + dt.timedelta(hours=1), app, "RUNNING", len(r), len(set(r))) for (w, s, app), r in runs.items()]
    counts = A.run_counts(events)
    assert exchanges(counts) == 1
    assert rows_of(counts.collect()) == rows_of(want)


def test_tasks_that_summarise_runs_do_not_grow(spark, monkeypatch):
    day = dt.date(2026, 1, 1)
    rows = [(p, "prod", "app", f"r{i}", 1, dt.datetime(2026, 1, 1, i), i != 5, day) for p in range(10) for i in range(10)]
    finished = spark.createDataFrame(rows, SF.FINISHED_SCHEMA)
    monkeypatch.setattr(SF, "RUNS_A_TASK", 10)
    days = SF.day_summaries(finished, 3)
    assert exchanges(days) == 1  # versions and series come from the same rows
    assert days.rdd.getNumPartitions() == 11
    got = {r.project_id: [(s.after, s.n) for s in sorted(r.series)] for r in days.collect()}
    assert got == {p: [(0, 5), (1, 4)] for p in range(10)}


def test_runs_around_deployments_move_once(spark):
    """Also with runs and deployments at the same moment, and with rows that lack a name or a time."""
    start, hour = at("2026-01-01T00:00"), dt.timedelta(hours=1)
    runs = [
        ("W", app, p, "prod", status, None if i % 11 == 0 else start + 5 * i * hour, start + (5 * i + i % 4) * hour)
        for p in (1, None) for app in ("x", "y", None) for i, status in enumerate(["SUCCEEDED", "FAILED", "SUCCEEDED", "RUNNING", "KILLED"] * 8)
    ]
    releases = [(1, "prod", c, t and start + t * hour) for c, t in [("a", 50), ("b", 50), (None, 74), ("d", 98), ("e", None), ("f", 900)]] + [(None, "prod", "a", start)]
    want = []
    for p, profile, commit, t in releases:
        for app in ("x", "y") if p and t else ():
            row = []
            for a, b in ((t - 48 * hour, t), (t, t + 48 * hour)):
                found = [r for r in runs if r[1:3] == (app, p) and r[4] != "RUNNING" and r[5] and a <= r[5] < b]
                took = [(r[6] - r[5]).total_seconds() for r in found if r[4] == "SUCCEEDED"]
                row += [len(found), sum(r[4] != "SUCCEEDED" for r in found), sum(took) / len(took) if took else None]
            if row[0] + row[3]:
                want.append((p, profile, commit, t, app, *row))
    got = RL.release_regressions(
        spark.createDataFrame(runs, "kind string, app_name string, project_id bigint, profile string, status string, start_ts timestamp, end_ts timestamp"),
        spark.createDataFrame(releases, "project_id bigint, profile string, commit_id string, requested_ts timestamp"), 2,
    )
    assert exchanges(got) <= 5
    assert rows_of(got.collect()) == rows_of(want) != []

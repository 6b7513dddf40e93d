"""Scheduler feeds: latest state per run and per coordinator action.

Both feeds are redelivered and arrive out of order: a run's state is decided
by event time (``event_ts``, ties by greater ``job_event_id``), never by
arrival (``ingest_ts``), and an action's by ``last_modified_ts`` with a
terminal status beating a non-terminal one. All of it is plain grouped
aggregation (``max_by``) with map-side partial merge, so one very busy
application never forms one giant group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_STATE_COLUMNS = [
    "run_id", "kind", "app_name", "project_id", "profile", "user_name", "status",
    "start_ts", "end_ts", "last_event_ts", "n_events",
]
RUN_STATE_SCHEMA = (
    "run_id string, kind string, app_name string, project_id bigint, profile string, user_name string, "
    "status string, start_ts timestamp, end_ts timestamp, last_event_ts timestamp, n_events bigint"
)

TERMINAL_ACTION = ("SUCCEEDED", "FAILED", "KILLED", "TIMEDOUT", "SKIPPED", "IGNORED")

ACTION_COLUMNS = [
    "action_id", "coord_run_id", "app_name", "project_id", "action_number", "status",
    "nominal_ts", "created_ts", "last_modified_ts", "external_id", "missing_deps",
]
ACTION_SCHEMA = (
    "action_id string, coord_run_id string, app_name string, project_id bigint, action_number int, "
    "status string, nominal_ts timestamp, created_ts timestamp, last_modified_ts timestamp, "
    "external_id string, missing_deps string"
)


def clean_status(c: F.Column) -> F.Column:
    return F.upper(F.trim(c))


LATEST_FIELDS = ("kind", "app_name", "project_id", "profile", "user_name", "status")


def run_state_aggs(columns=RUN_STATE_COLUMNS) -> list[F.Column]:
    """Aggregates of de-duplicated run events into one state row per run (only ``columns``)."""
    order = F.struct("event_ts", "job_event_id")
    fields = [c for c in LATEST_FIELDS if c in columns]
    aggs = [F.max_by(F.struct(*fields), order).alias("w")] if fields else []
    if "start_ts" in columns:
        aggs.append(F.max_by("start_ts", F.when(F.col("start_ts").isNotNull(), order)).alias("start_ts"))
    if "end_ts" in columns:
        aggs.append(F.max_by("end_ts", F.when(F.col("end_ts").isNotNull(), order)).alias("end_ts"))
    if "last_event_ts" in columns:
        aggs.append(F.max("event_ts").alias("last_event_ts"))
    if "n_events" in columns:
        aggs.append(F.count("*").alias("n_events"))
    return aggs


def run_state(job_runs: DataFrame, columns=RUN_STATE_COLUMNS) -> DataFrame:
    """Latest state per run from the whole status-change log (batch form).

    ``columns`` chooses the state columns to compute, so a report that needs
    three of them reads and aggregates only what those need (the latest-event
    struct is opaque to column pruning).
    """
    ev = job_runs.dropDuplicates(["job_event_id"]).withColumn("status", clean_status(F.col("status")))
    agg = ev.groupBy("run_id").agg(*run_state_aggs(columns))
    latest = ["w.*"] if any(c in columns for c in LATEST_FIELDS) else []
    rest = [c for c in ("start_ts", "end_ts", "last_event_ts", "n_events") if c in columns]
    return agg.select("run_id", *latest, *rest).select(*[c for c in RUN_STATE_COLUMNS if c in columns])


def action_state(coord_actions: DataFrame, columns=ACTION_COLUMNS) -> DataFrame:
    """Latest snapshot per action: greatest last_modified_ts, then a terminal status.

    ``columns`` chooses the columns carried from the winning snapshot, so the
    scan reads only those (the winner struct is opaque to column pruning).
    """
    a = coord_actions.withColumn("status", clean_status(F.col("status")))
    terminal = F.col("status").isin(*TERMINAL_ACTION).cast("int")
    order = F.struct("last_modified_ts", terminal.alias("t"))
    keep = [c for c in ACTION_COLUMNS if c in columns and c != "action_id"]
    w = a.groupBy("action_id").agg(F.max_by(F.struct(*keep), order).alias("w"))
    return w.select("action_id", "w.*").select(*[c for c in ACTION_COLUMNS if c == "action_id" or c in keep])

"""Named jobs over deploy requests and recorded scheduler state.

Requests are parsed and checked against the coordinators of their snapshot;
the latest batch per (project, profile) is reconciled with the latest
recorded state; folding the actions gives the state each command leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import deploy as D
from pipescope.plans.compile import Project
from pipescope.session import scratch_path
from pipescope.sources.sinks import read_groups, replace_groups

EXPORT_SCHEMA = (
    "coordinator_name string, actions_text string, state string, errors array<string>, "
    "project_id bigint, profile string"
)


def plan(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    p = Project(spark, root)
    return D.plan_deploy_commands(p.tables.deploy_requests, p.coordinators, with_time)


def reconciled(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return D.reconcile_commands(
        D.plan_deploy_commands(p.tables.deploy_requests, p.coordinators, True), p.tables.deploy_state
    )


def plan_deploy_commands(spark: SparkSession, root: str) -> DataFrame:
    return plan(spark, root)


def reconcile_commands(spark: SparkSession, root: str) -> DataFrame:
    return reconciled(spark, root)


def fold_command_status(spark: SparkSession, root: str) -> DataFrame:
    return D.fold_command_status(reconciled(spark, root))


def effective_commands(spark: SparkSession, root: str) -> DataFrame:
    return D.effective_commands(reconciled(spark, root))


def deploy_history(spark: SparkSession, root: str) -> DataFrame:
    return D.deploy_history(Project(spark, root).tables.deploy_requests)


def write_deploy_state(export: DataFrame, target: str) -> None:
    """Replace the state rows of every (project, profile) in ``export``; others stay."""
    replace_groups(export, target)


def read_deploy_state(spark: SparkSession, target: str) -> DataFrame:
    return read_groups(spark, target, EXPORT_SCHEMA, ["project_id", "profile"])


def export_deploy_state(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the deploy record per (project, profile) and read back what was written."""
    export = D.export_deploy_state(reconciled(spark, root))
    target = target or scratch_path(spark, "deploy-state")
    write_deploy_state(export, target)
    return read_deploy_state(spark, target).select(
        "project_id", "profile", "coordinator_name", "actions_text", "state", "errors"
    )


# Reference SQL of the request history (DuckDB dialect, raw tables as views).
REQUEST_HISTORY_SQL = """
SELECT request_id, project_id, profile, coordinator_name,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       list_filter(list_transform(string_split(coalesce(actions, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS actions,
       requested_ts, lag(requested_ts) OVER w AS prev_requested_ts
FROM deploy_requests
WINDOW w AS (PARTITION BY project_id, profile, coordinator_name ORDER BY requested_ts, request_id)
"""

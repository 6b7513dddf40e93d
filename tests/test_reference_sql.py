"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB
on the sample data sets, including the one with nulls and repeated rows."""

from __future__ import annotations

import pytest

from pipescope.plans import compile as C
from pipescope.plans import configure as T
from pipescope.plans import deploy as D
from pipescope.plans import history as H
from pipescope.plans import schedule as S

from table_rows import assert_same

CASES = {
    "list_projects": (H.list_projects, H.PROJECT_LIST_SQL),
    "list_namespaces": (H.list_namespaces, H.NAMESPACE_COUNTS_SQL),
    "refs_upsert": (H.refs_upsert, H.CURRENT_REFS_SQL),
    "list_refs": (H.list_refs, H.NAMED_REFS_SQL),
    "commit_log": (H.commit_log, H.COMMIT_LOG_SQL),
    "run_state_ingest": (H.run_state_ingest, H.RUN_STATE_SQL),
    "action_state_ingest": (H.action_state_ingest, H.ACTION_STATE_SQL),
    "stream_dedup_run_events": (H.stream_dedup_run_events, H.DISTINCT_RUN_EVENTS_SQL),
    "recent_runs": (H.recent_runs, H.RECENT_RUNS_SQL),
    "status_severity": (H.status_severity, H.STATUS_SEVERITY_SQL),
    "app_failure_rates": (H.app_failure_rates, H.FAILURE_RATES_SQL),
    "run_timeline": (H.run_timeline, H.RUN_TIMELINE_SQL),
    "inventory_ingest": (H.inventory_ingest, H.INVENTORY_SQL),
    "storage_ls": (H.storage_ls, H.DATA_FOLDER_LISTING_SQL),
    "stream_late_events": (H.stream_late_events, H.LATE_EVENTS_SQL),
    "stream_run_sessions": (H.stream_run_sessions, H.RUN_SESSIONS_SQL),
    "stream_run_counts": (H.stream_run_counts, H.RUN_COUNTS_SQL),
    "deploy_history": (D.deploy_history, D.REQUEST_HISTORY_SQL),
    "list_profiles": (T.list_profiles, T.DECLARED_PROFILES_SQL),
    "coordinator_info": (H.coordinator_info, H.LIVE_COORDINATOR_SQL),
    "runs_by_name": (H.runs_by_name, H.RUNS_FOR_REQUESTED_NAMES_SQL),
    "tree_snapshot_ingest": (C.tree_snapshot_ingest, C.VISIBLE_FILES_SQL),
    "resolve_config": (T.resolve_config, T.LAYERED_CONFIG_SQL),
    "system_variables": (T.system_variables, T.BUILTIN_VARIABLES_SQL),
    "render_errors": (T.render_errors, T.UNBALANCED_TEMPLATES_SQL),
    "list_plugins": (T.list_plugins, T.PLUGIN_INSTANCES_SQL),
    "release_regressions": (H.release_regressions, H.RELEASE_REGRESSIONS_SQL),
    "stream_deadline_alerts": (H.stream_deadline_alerts, H.MISSED_DEADLINES_SQL),
    "run_retries": (H.run_retries, H.RUN_RETRIES_SQL),
    "config_drift": (T.config_drift, T.CONFIG_DRIFT_SQL),
    "stale_coordinators": (S.stale_coordinators, S.STALE_COORDINATORS_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, sample):
    root = f"{data_dir}/{sample}"
    job, sql = CASES[name]
    assert_same(job(spark, root), sql, root)

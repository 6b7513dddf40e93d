"""Named jobs over the catalogue, git history, scheduler feeds and storage.

Where a job has a parameter (a time, a name, a prefix), its default is
derived from the data by a scalar subquery, so the job runs on any data set
and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipescope.operators import activity as A
from pipescope.functions.text import relative_age
from pipescope.operators import observe as O
from pipescope.operators import releases as RL
from pipescope.plans.schedule import main_snapshots
from pipescope.session import scratch_path
from pipescope.sources import refs as R
from pipescope.sources import runs as RS
from pipescope.sources.tables import Tables
from pipescope.streaming import activity as SA
from pipescope.streaming import arrivals as SR
from pipescope.streaming import compile as SC
from pipescope.streaming import deadlines as SD
from pipescope.streaming import ingest as SI
from pipescope.streaming import streaks as SF


# --- catalogue and git -------------------------------------------------------

def list_projects(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).projects.select(
        "project_id", "namespace", "name", "kind", "description", "origin", "remote", "image"
    )


def list_namespaces(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).projects.groupBy("namespace").agg(F.count("*").alias("n_projects"))


def refs_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ref move log into the refs table, then read the table."""
    table, ckpt = scratch_path(spark, "refs"), scratch_path(spark, "refs-ckpt")
    SI.refs_upsert(spark, root, table, ckpt)
    return SI.read_refs(spark, table)


def current_refs(spark: SparkSession, root: str) -> DataFrame:
    return R.current_refs(Tables(spark, root).ref_moves)


def list_refs(spark: SparkSession, root: str) -> DataFrame:
    return R.list_refs(current_refs(spark, root))


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.commit_log(R.current_refs(t.ref_moves), t.commits)


# --- scheduler feeds -----------------------------------------------------------

def run_state(spark: SparkSession, root: str, columns=RS.RUN_STATE_COLUMNS) -> DataFrame:
    return RS.run_state(Tables(spark, root).job_runs, ["run_id", *columns])


def action_state(spark: SparkSession, root: str, columns=RS.ACTION_COLUMNS) -> DataFrame:
    return RS.action_state(Tables(spark, root).coord_actions, columns)


def run_state_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream job_runs into the run state table (restartable), then read the table."""
    table, ckpt = scratch_path(spark, "run-state"), scratch_path(spark, "run-state-ckpt")
    SI.run_state_ingest(spark, root, table, ckpt)
    return SI.read_run_state(spark, table)


def action_state_ingest(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = scratch_path(spark, "action-state"), scratch_path(spark, "action-state-ckpt")
    SI.action_state_ingest(spark, root, table, ckpt)
    return SI.read_action_state(spark, table)


def stream_dedup_run_events(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = scratch_path(spark, "run-events"), scratch_path(spark, "run-events-ckpt")
    SI.dedup_run_events(spark, root, table, ckpt)
    return SI.read_run_events(spark, table).select("job_event_id", "run_id", "status", "event_ts", "ingest_ts")


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    out, ev, ckpt = (scratch_path(spark, n) for n in ("late", "late-events", "late-ckpt"))
    SA.late_events(spark, root, out, ev, ckpt)
    return SA.read_late_events(spark, out)


def stream_run_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ev, ckpt = (scratch_path(spark, n) for n in ("counts", "counts-events", "counts-ckpt"))
    SA.run_counts(spark, root, out, ev, ckpt)
    return SA.read_run_counts(spark, out)


def stream_run_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, ev, ckpt = (scratch_path(spark, n) for n in ("sessions", "sessions-events", "sessions-ckpt"))
    SA.run_sessions(spark, root, out, ev, ckpt)
    return SA.read_sessions(spark, out)


def failure_streaks(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Alerts: series of at least ``n`` failed or killed runs in a row of an application."""
    table, ckpt = scratch_path(spark, "streaks"), scratch_path(spark, "streaks-ckpt")
    SF.failure_streaks(spark, root, table, ckpt, n)
    return SF.read_streaks(spark, table, n)


def stream_deadline_alerts(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Actions that had not succeeded ``minutes`` after their nominal time."""
    table, ckpt = scratch_path(spark, "deadlines"), scratch_path(spark, "deadlines-ckpt")
    SD.deadline_alerts(spark, root, table, ckpt, minutes)
    return SD.read_alerts(spark, table)


def stream_compile(spark: SparkSession, root: str) -> DataFrame:
    """Compile snapshots from the tree_files stream; returns the stored errors."""
    out, ckpt = scratch_path(spark, "stream-compile"), scratch_path(spark, "stream-compile-ckpt")
    SC.stream_compile(spark, root, out, ckpt)
    return SC.read_errors(spark, out)


def stream_arrival_matching(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Needed instances of recorded actions matched with arriving flags from the listing stream.

    ``now`` defaults to the newest listing time."""
    table, ckpt = scratch_path(spark, "arrivals"), scratch_path(spark, "arrivals-ckpt")
    needed = SR.needed_by_actions(spark, root, main_snapshots(spark, root))
    SR.stream_arrivals(spark, root, needed, table, ckpt)
    n = F.lit(now).cast("timestamp") if now is not None else Tables(spark, root).storage_listing.select(
        F.max("listed_ts")
    ).scalar()
    return SR.match_report(spark, needed, table, n)


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).job_runs.dropDuplicates(["job_event_id"])


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return A.late_events(deduplicated_events(spark, root))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.run_counts(deduplicated_events(spark, root))


def run_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.run_sessions(deduplicated_events(spark, root))


def recent_runs(spark: SparkSession, root: str, statuses=O.RUN_STATUSES, n: int = 3000) -> DataFrame:
    return O.recent_runs(run_state(spark, root, ["kind", "app_name", "status", "start_ts", "end_ts"]), statuses, n)


def busiest_coordinator(runs: DataFrame) -> F.Column:
    """Scalar subquery: the coordinator application with the most runs (ties to the smallest name)."""
    c = runs.filter(F.col("kind") == "C").groupBy("app_name").agg(F.count("*").alias("n"))
    return c.select(F.min_by("app_name", F.struct((-F.col("n")).alias("n"), F.col("app_name")))).scalar()


def coordinator_info(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    runs = run_state(spark, root, ["kind", "app_name", "status"])
    who = F.lit(name) if name is not None else busiest_coordinator(runs)
    actions = action_state(
        spark, root, ["coord_run_id", "action_number", "status", "created_ts", "external_id", "nominal_ts"]
    )
    return O.coordinator_info(runs, actions, who)


def coordinator_activity(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per live coordinator run: its newest action, its next planned action and
    how long ago it last acted, as shown on a dashboard.

    ``now`` defaults to the newest action creation time."""
    runs = run_state(spark, root, ["kind", "app_name", "project_id", "status"]).filter(
        (F.col("kind") == "C") & F.col("status").isin(*O.LIVE_COORDINATOR_STATUSES)
    )
    actions = action_state(spark, root, ["coord_run_id", "status", "created_ts", "nominal_ts"])
    n = F.lit(now).cast("timestamp") if now is not None else Tables(spark, root).coord_actions.select(
        F.max("created_ts")
    ).scalar()
    per_run = actions.groupBy(F.col("coord_run_id").alias("run_id")).agg(
        F.max("created_ts").alias("last_action_ts"),
        F.min(F.when(F.col("status").isin("WAITING", "READY"), F.col("nominal_ts"))).alias("next_nominal_ts"),
        F.count("*").alias("n_actions"),
    )
    j = runs.join(per_run, "run_id", "left")
    return j.select(
        "run_id", "project_id", "app_name", "status", "n_actions", "last_action_ts", "next_nominal_ts",
        relative_age(F.col("last_action_ts"), n).alias("last_action_age"),
    )


def runs_by_name(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame:
    """By default the names are those of the requested deploy commands."""
    if names is None:
        names = Tables(spark, root).deploy_requests.select(F.col("coordinator_name").alias("name"))
    return O.runs_by_name(run_state(spark, root, ["kind", "app_name", "status", "start_ts"]), names)


def run_timeline(spark: SparkSession, root: str, now=None) -> DataFrame:
    runs = run_state(spark, root, ["app_name", "start_ts", "end_ts"])
    if now is None:
        now = Tables(spark, root).job_runs.select(F.max("event_ts")).scalar()
    return O.run_timeline(runs, now)


def status_severity(spark: SparkSession, root: str) -> DataFrame:
    return O.status_severity(run_state(spark, root, ["app_name", "status"]))


def app_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return O.app_failure_rates(run_state(spark, root, ["app_name", "project_id", "status"]))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return O.run_duration_quantiles(run_state(spark, root, ["app_name", "status", "start_ts", "end_ts"]))


def release_regressions(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Failures and run time of each application before and after every deployment."""
    deployments = Tables(spark, root).deploy_requests.select(*RL.DEPLOYMENT).distinct()
    runs = run_state(spark, root, ["kind", "app_name", "project_id", "profile", "status", "start_ts", "end_ts"])
    return RL.release_regressions(runs, deployments, days)


def run_retries(spark: SparkSession, root: str) -> DataFrame:
    """All starts of the actions that were started more than once, in order, with the
    outcome of each run (null if the run log lacks it)."""
    starts = Tables(spark, root).action_starts.dropDuplicates(["start_id"])
    again = starts.groupBy("action_id").agg(F.count("*").cast("int").alias("n_attempts")).where("n_attempts > 1")
    attempt = F.row_number().over(Window.partitionBy("action_id").orderBy("started_ts", "start_id"))
    starts = starts.join(again, "action_id").withColumn("attempt", attempt)
    runs = run_state(spark, root, ["status", "end_ts"])
    actions = action_state(spark, root, ["app_name", "nominal_ts"])
    return starts.join(runs, "run_id", "left").join(actions, "action_id", "left").select(
        "action_id", "attempt", "n_attempts", "app_name", "nominal_ts", "run_id", "started_ts", "status", "end_ts"
    )


# --- storage -----------------------------------------------------------------------

def inventory(spark: SparkSession, root: str) -> DataFrame:
    return O.inventory(Tables(spark, root).storage_listing)


def inventory_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the listing and write the inventory table, then read it."""
    target = scratch_path(spark, "inventory")
    inventory(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def storage_ls(spark: SparkSession, root: str, prefix: str = "/data") -> DataFrame:
    return O.storage_ls(inventory(spark, root), prefix)


# --- reference SQL -------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect, the raw tables as views
# under their own names, session time zone UTC); tests compare each job with it.

PROJECT_LIST_SQL = """
SELECT project_id, namespace, name, kind, description, origin, remote, image FROM projects
"""

NAMESPACE_COUNTS_SQL = """
SELECT namespace, count(*) AS n_projects FROM projects GROUP BY namespace
"""

CURRENT_REFS_SQL = """
WITH m AS (
  SELECT DISTINCT project_id,
         CASE WHEN starts_with(ref_name, 'refs/') THEN ref_name ELSE 'refs/heads/' || ref_name END AS ref_name,
         commit_id, moved_ts, move_id
  FROM ref_moves
),
named AS (
  SELECT project_id, ref_name, commit_id, moved_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, ref_name ORDER BY moved_ts DESC, move_id DESC) AS rn FROM m
  ) WHERE rn = 1
),
selfs AS (
  SELECT project_id, commit_id AS ref_name, commit_id, max(moved_ts) AS moved_ts FROM m GROUP BY project_id, commit_id
)
SELECT * FROM named UNION ALL SELECT * FROM selfs
"""

NAMED_REFS_SQL = f"""
SELECT project_id, ref_name, string_split(ref_name, '/')[-1] AS short_name, commit_id,
       starts_with(ref_name, 'refs/remotes') AS is_remote
FROM ({CURRENT_REFS_SQL}) WHERE ref_name <> commit_id
"""

COMMIT_LOG_SQL = f"""
WITH RECURSIVE refs AS ({NAMED_REFS_SQL}),
walk(project_id, ref_name, depth, commit_id) AS (
  SELECT r.project_id, r.ref_name, 1, r.commit_id
  FROM refs r JOIN commits c ON c.project_id = r.project_id AND c.commit_id = r.commit_id
  UNION ALL
  SELECT w.project_id, w.ref_name, w.depth + 1, p.commit_id
  FROM walk w
  JOIN commits c ON c.project_id = w.project_id AND c.commit_id = w.commit_id
  JOIN commits p ON p.project_id = w.project_id AND p.commit_id = c.parent_id
  WHERE w.depth < 32
)
SELECT w.project_id, w.ref_name, CAST(w.depth AS INTEGER) AS depth, w.commit_id, c.author, c.committer, c.message,
       c.author_ts, c.commit_ts
FROM walk w JOIN commits c ON c.project_id = w.project_id AND c.commit_id = w.commit_id
"""

RUN_STATE_SQL = """
WITH ev AS (
  SELECT DISTINCT job_event_id, run_id, kind, app_name, project_id, profile, user_name,
         upper(trim(status)) AS status, start_ts, end_ts, event_ts
  FROM job_runs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, job_event_id DESC) AS rn FROM ev
),
starts AS (
  SELECT run_id, start_ts FROM (
    SELECT run_id, start_ts, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, job_event_id DESC) AS rn
    FROM ev WHERE start_ts IS NOT NULL
  ) WHERE rn = 1
),
ends AS (
  SELECT run_id, end_ts FROM (
    SELECT run_id, end_ts, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC, job_event_id DESC) AS rn
    FROM ev WHERE end_ts IS NOT NULL
  ) WHERE rn = 1
),
agg AS (SELECT run_id, max(event_ts) AS last_event_ts, count(DISTINCT job_event_id) AS n_events FROM ev GROUP BY run_id)
SELECT r.run_id, r.kind, r.app_name, r.project_id, r.profile, r.user_name, r.status, s.start_ts, e.end_ts,
       a.last_event_ts, a.n_events
FROM ranked r JOIN agg a USING (run_id) LEFT JOIN starts s USING (run_id) LEFT JOIN ends e USING (run_id)
WHERE r.rn = 1
"""

ACTION_STATE_SQL = """
WITH a AS (
  SELECT DISTINCT action_id, coord_run_id, app_name, project_id, action_number, upper(trim(status)) AS status,
         nominal_ts, created_ts, last_modified_ts, external_id, missing_deps
  FROM coord_actions
)
SELECT action_id, coord_run_id, app_name, project_id, action_number, status, nominal_ts, created_ts,
       last_modified_ts, external_id, missing_deps
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY action_id
    ORDER BY last_modified_ts DESC,
             CASE WHEN status IN ('SUCCEEDED', 'FAILED', 'KILLED', 'TIMEDOUT', 'SKIPPED', 'IGNORED') THEN 1 ELSE 0 END DESC
  ) AS rn FROM a
) WHERE rn = 1
"""

DISTINCT_RUN_EVENTS_SQL = """
SELECT DISTINCT job_event_id, run_id, status, event_ts, ingest_ts FROM job_runs
"""

RECENT_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_ts DESC NULLS LAST, run_id) AS INTEGER) AS rank,
       run_id, app_name, status, start_ts, end_ts
FROM ({RUN_STATE_SQL})
WHERE kind = 'W' AND status IN ('PREP', 'RUNNING', 'SUCCEEDED', 'KILLED', 'FAILED', 'SUSPENDED')
ORDER BY start_ts DESC NULLS LAST, run_id
LIMIT 3000
"""

STATUS_SEVERITY_SQL = f"""
SELECT app_name,
       CASE WHEN status IN ('SUCCEEDED', 'RUNNING') THEN 'green'
            WHEN status IN ('FAILED', 'KILLED', 'TIMEDOUT') THEN 'red'
            WHEN status IN ('PREP', 'SUSPENDED', 'WAITING', 'READY') THEN 'orange'
            ELSE 'UNKNOWN' END AS severity,
       count(*) AS n_runs
FROM ({RUN_STATE_SQL}) GROUP BY ALL
"""

FAILURE_RATES_SQL = f"""
SELECT project_id, app_name, count(*) AS n_finished,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'KILLED') AS n_killed,
       (count(*) FILTER (WHERE status IN ('FAILED', 'KILLED')))::DOUBLE / count(*) AS failure_rate
FROM ({RUN_STATE_SQL}) WHERE status IN ('SUCCEEDED', 'FAILED', 'KILLED') GROUP BY project_id, app_name
"""

RUN_TIMELINE_SQL = f"""
WITH now AS (SELECT max(event_ts) AS now FROM job_runs),
r AS (
  SELECT s.*, now.now FROM ({RUN_STATE_SQL}) s, now
  WHERE s.start_ts < now.now + INTERVAL 2 MONTH AND coalesce(s.end_ts, now.now) > now.now - INTERVAL 2 MONTH
)
SELECT app_name, count(*) AS n_runs, min(start_ts) AS first_start, max(coalesce(end_ts, now)) AS last_end,
       list(run_id ORDER BY start_ts, run_id) AS runs
FROM r GROUP BY app_name
"""

INVENTORY_SQL = """
WITH n AS (
  SELECT *, regexp_replace(path, '/+', '/', 'g') AS p0 FROM (SELECT DISTINCT * FROM storage_listing)
),
m AS (SELECT *, CASE WHEN p0 = '/' THEN p0 ELSE regexp_replace(p0, '/$', '') END AS npath FROM n)
SELECT npath AS path, string_split(npath, '/')[-1] AS name, is_dir, modified_ts, size_bytes, space_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY npath ORDER BY listed_ts DESC, entry_id DESC) AS rn FROM m)
WHERE rn = 1
"""

DATA_FOLDER_LISTING_SQL = f"""
WITH b AS (
  SELECT *, substr(path, length('/data') + 2) AS rest FROM ({INVENTORY_SQL}) WHERE starts_with(path, '/data/')
),
c AS (SELECT *, split_part(rest, '/', 1) AS child, position('/' IN rest) > 0 AS deeper FROM b),
g AS (
  SELECT child, bool_or(deeper OR is_dir) AS is_dir,
         coalesce(sum(size_bytes) FILTER (WHERE NOT is_dir), 0)::BIGINT AS length,
         coalesce(sum(space_bytes) FILTER (WHERE NOT is_dir), 0)::BIGINT AS space,
         max(modified_ts) AS modified_ts
  FROM c GROUP BY child
)
SELECT CAST(row_number() OVER (ORDER BY modified_ts DESC, child) AS INTEGER) AS rank, * FROM g
"""

LATE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT job_event_id, app_name, event_ts, ingest_ts FROM job_runs)
SELECT app_name, CAST(event_ts AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM e GROUP BY ALL
"""

RUN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT job_event_id, app_name, event_ts, upper(trim(status)) AS status FROM job_runs),
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY app_name ORDER BY event_ts)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY app_name ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT app_name, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE status = 'FAILED') AS n_failed
FROM s GROUP BY app_name, session
"""

RUN_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT job_event_id, run_id, app_name, upper(trim(status)) AS status, event_ts FROM job_runs),
w AS (
  SELECT '1h' AS width, date_trunc('hour', event_ts) AS window_start, app_name, status, run_id FROM e
  UNION ALL
  SELECT '1h/15m', to_timestamp(floor(epoch(event_ts) / 900) * 900) - k * INTERVAL 15 MINUTE, app_name, status, run_id
  FROM e, range(4) t(k)
)
SELECT width, window_start, window_start + INTERVAL 1 HOUR AS window_end, app_name, status,
       count(*) AS n_events, count(DISTINCT run_id) AS n_runs
FROM w GROUP BY width, window_start, app_name, status
"""

RELEASE_REGRESSIONS_SQL = f"""
WITH r AS (
  SELECT *, status <> 'SUCCEEDED' AS bad, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS s
  FROM ({RUN_STATE_SQL}) WHERE kind = 'W' AND status IN ('SUCCEEDED', 'FAILED', 'KILLED') AND start_ts IS NOT NULL
),
d AS (SELECT DISTINCT project_id, profile, commit_id, requested_ts FROM deploy_requests),
j AS (
  SELECT d.*, r.app_name, r.bad, r.s, r.start_ts < d.requested_ts AS before
  FROM d JOIN r ON r.project_id = d.project_id AND r.profile = d.profile
    AND r.start_ts >= d.requested_ts - INTERVAL 7 DAY AND r.start_ts < d.requested_ts + INTERVAL 7 DAY
)
SELECT project_id, profile, commit_id, requested_ts, app_name,
       count(*) FILTER (WHERE before) AS n_before, count(*) FILTER (WHERE before AND bad) AS bad_before,
       avg(s) FILTER (WHERE before AND NOT bad) AS avg_s_before,
       count(*) FILTER (WHERE NOT before) AS n_after, count(*) FILTER (WHERE NOT before AND bad) AS bad_after,
       avg(s) FILTER (WHERE NOT before AND NOT bad) AS avg_s_after
FROM j GROUP BY ALL
"""

RUN_RETRIES_SQL = f"""
WITH s AS (SELECT DISTINCT start_id, action_id, run_id, started_ts FROM action_starts),
n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY action_id ORDER BY started_ts, start_id) AS INTEGER) AS attempt,
         CAST(count(*) OVER (PARTITION BY action_id) AS INTEGER) AS n_attempts
  FROM s
)
SELECT n.action_id, n.attempt, n.n_attempts, a.app_name, a.nominal_ts, n.run_id, n.started_ts, r.status, r.end_ts
FROM n LEFT JOIN ({RUN_STATE_SQL}) r USING (run_id) LEFT JOIN ({ACTION_STATE_SQL}) a USING (action_id)
WHERE n.n_attempts > 1
"""

MISSED_DEADLINES_SQL = f"""
WITH c AS (SELECT max(last_modified_ts) AS clock FROM coord_actions),
s AS (SELECT action_id, min(last_modified_ts) AS succeeded_ts FROM coord_actions WHERE upper(trim(status)) = 'SUCCEEDED' GROUP BY action_id)
SELECT a.action_id, a.app_name, a.project_id, a.nominal_ts + INTERVAL 60 MINUTE AS deadline_ts, s.succeeded_ts, a.status
FROM ({ACTION_STATE_SQL}) a LEFT JOIN s USING (action_id), c
WHERE a.nominal_ts + INTERVAL 60 MINUTE <= c.clock AND (s.succeeded_ts IS NULL OR s.succeeded_ts > a.nominal_ts + INTERVAL 60 MINUTE)
"""

FAILURE_STREAKS_SQL = f"""
WITH r AS (
  SELECT *, status <> 'SUCCEEDED' AS failed FROM ({RUN_STATE_SQL}) WHERE kind = 'W' AND status IN ('SUCCEEDED', 'FAILED', 'KILLED')
),
g AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS after, max((last_event_ts, run_id)) OVER (PARTITION BY project_id, profile, app_name) AS newest
  FROM r WINDOW w AS (PARTITION BY project_id, profile, app_name ORDER BY last_event_ts, run_id)
)
SELECT arg_min(run_id, (last_event_ts, run_id)) AS first_run_id, project_id, profile, app_name,
       arg_max(run_id, (last_event_ts, run_id)) AS last_run_id, count(*) AS n_runs,
       min(last_event_ts) AS streak_start, max(last_event_ts) AS streak_end, max((last_event_ts, run_id)) = any_value(newest) AS open
FROM g WHERE failed GROUP BY project_id, profile, app_name, after HAVING count(*) >= 3
"""

LIVE_COORDINATOR_SQL = f"""
WITH runs AS ({RUN_STATE_SQL}),
actions AS ({ACTION_STATE_SQL}),
busiest AS (
  SELECT app_name FROM (SELECT app_name, count(*) AS n FROM runs WHERE kind = 'C' GROUP BY app_name)
  ORDER BY n DESC, app_name LIMIT 1
),
live AS (
  SELECT run_id, status FROM runs
  WHERE kind = 'C' AND app_name = (SELECT app_name FROM busiest)
    AND status IN ('PREP', 'RUNNING', 'SUSPENDED', 'PREPSUSPENDED', 'PREPPAUSED', 'PAUSED',
                   'RUNNINGWITHERROR', 'SUSPENDEDWITHERROR', 'PAUSEDWITHERROR')
),
a AS (SELECT a.* FROM actions a JOIN live l ON a.coord_run_id = l.run_id),
per_run AS (
  SELECT coord_run_id, max(created_ts) AS last_action_ts,
         min(nominal_ts) FILTER (WHERE status IN ('WAITING', 'READY')) AS next_nominal_ts
  FROM a GROUP BY coord_run_id
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coord_run_id ORDER BY action_number DESC, action_id) AS rank FROM a
  ) WHERE rank <= 30
)
SELECT l.run_id, l.status, CAST(t.rank AS INTEGER) AS rank, t.action_id, t.action_number, t.status AS action_status,
       t.created_ts, t.external_id, p.last_action_ts, p.next_nominal_ts
FROM live l LEFT JOIN top t ON t.coord_run_id = l.run_id LEFT JOIN per_run p ON p.coord_run_id = l.run_id
"""

RUNS_FOR_REQUESTED_NAMES_SQL = f"""
WITH runs AS ({RUN_STATE_SQL}),
names AS (SELECT DISTINCT coordinator_name AS name FROM deploy_requests),
hit AS (
  SELECT n.name, r.run_id, r.status, r.start_ts,
         row_number() OVER (PARTITION BY n.name ORDER BY r.start_ts DESC NULLS LAST, r.run_id) AS rn
  FROM names n JOIN runs r ON r.kind = 'C' AND r.app_name = n.name
)
SELECT name, run_id, status, start_ts, false AS missing FROM hit WHERE rn <= 1000
UNION ALL
SELECT name, NULL, NULL, NULL, true FROM names WHERE name NOT IN (SELECT name FROM hit)
"""

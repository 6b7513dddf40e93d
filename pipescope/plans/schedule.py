"""Named jobs over schedules, dataset instances and storage.

What should exist (instance grids of datasets, planned actions of
coordinators) is generated per snapshot with ``sequence`` + ``explode`` and
compared with the storage inventory by equi-joins on paths. Jobs about the
live scheduler use the snapshot at each project's ``refs/heads/main``.

``until`` and ``now`` default to the end of the observed period; the
scheduler-facing jobs default ``now`` to the newest time in their feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipescope.operators import deploy as D
from pipescope.operators import entities as E
from pipescope.operators import lineage as G
from pipescope.operators import observe as O
from pipescope.operators import schedule as S
from pipescope.plans.compile import Project
from pipescope.session import cut_lineage
from pipescope.sources import refs as R
from pipescope.sources import runs as RS
from pipescope.sources.snapshots import FILE_KEY, SNAPSHOT_KEY
from pipescope.sources.tables import Tables

# default bound of instance grids and "now" of freshness reports
UNTIL = "2026-04-01 00:00:00"
MAIN = "refs/heads/main"


class Schedule:
    """Catalogue, instance grids and storage inventory of all snapshots, built lazily."""

    def __init__(self, spark: SparkSession, root: str, until: str = UNTIL):
        self.project = Project(spark, root)
        self.tables = self.project.tables
        self.until = until
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def catalogue(self) -> DataFrame:
        return self._memo("catalogue", lambda: S.dataset_catalogue(self.project.datasets))

    @property
    def expected(self) -> DataFrame:
        return self._memo("expected", lambda: S.expected_instances(self.project.datasets, self.until))

    @property
    def paths(self) -> DataFrame:
        return self._memo("paths", lambda: S.instance_paths(self.project.datasets, self.until))

    @property
    def inventory(self) -> DataFrame:
        return self._memo("inventory", lambda: O.inventory(self.tables.storage_listing))

    @property
    def status(self) -> DataFrame:
        def build():
            paths = S.instance_paths(self.project.datasets, self.until, with_flag=True)
            return S.instance_status(paths.filter("template_ok").drop("template_ok"), self.inventory)

        return self._memo("status", build)

    @property
    def planned(self) -> DataFrame:
        return self._memo("planned", lambda: S.planned_actions(self.project.coordinators, self.until))

    @property
    def needed(self) -> DataFrame:
        p = self.project
        return self._memo(
            "needed", lambda: S.planned_needs(
                S.action_range(p.coordinators, self.until), S.instance_windows(p.inputs, p.linked_events)
            )
        )


def main_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(project_id, commit_id) of each project's current 'refs/heads/main'."""
    refs = R.current_refs(Tables(spark, root).ref_moves)
    return refs.filter(F.col("ref_name") == MAIN).select(*SNAPSHOT_KEY)


def main_coordinators(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True, only=main_snapshots(spark, root)).coordinators


def dataset_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return S.dataset_catalogue(Project(spark, root, one_pass=True).datasets)


def expected_instances(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    return Schedule(spark, root, until).expected


def planned_actions(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    return Schedule(spark, root, until).planned


def instance_paths(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    return Schedule(spark, root, until).paths


def needed_instances(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    return Schedule(spark, root, until).needed.select(*FILE_KEY, "action_number", "event_name", "instance_ts")


def missing_instances(spark: SparkSession, root: str, until: str = UNTIL, require_flag: bool = True) -> DataFrame:
    return S.missing_instances(Schedule(spark, root, until).status, require_flag)


def dataset_freshness(spark: SparkSession, root: str, now: str = UNTIL) -> DataFrame:
    s = Schedule(spark, root, now)
    return S.dataset_freshness(s.catalogue, s.status, now)


def action_readiness(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    """Per planned action with inputs: instances needed, instances available, ready.

    An instance is available when its folder exists and its done flag (if
    any) is listed. Input logic ('and', 'or', 'combine' with ``min``) decides
    readiness from per-event counts; without it every event must be complete.
    """
    s = Schedule(spark, root, until)
    p = s.project
    uses = S.event_uses(S.action_range(p.coordinators, until), S.instance_windows(p.inputs, p.linked_events))
    listed = F.coalesce(F.array_contains("events", F.col("event_name")), F.lit(False))
    uses = cut_lineage(uses.join(E.input_logic(p.docs), FILE_KEY, "left").withColumn("listed", listed).drop("events"))
    needed = S.count_needed(uses, ("op", "min", "listed"))
    counts = needed.unionByName(S.count_available(uses, s.inventory), allowMissingColumns=True)
    # Counts of one action meet once, and both groupings below happen there.
    ev = counts.repartition(*FILE_KEY, "action_number").groupBy(*FILE_KEY, "action_number", "event_name").agg(
        *[F.max(c).alias(c) for c in ("op", "min", "listed", "n_needed")], F.coalesce(F.max("n_available"), F.lit(0)).alias("n_available")
    ).withColumn("satisfied", F.col("n_available") == F.col("n_needed"))
    agg = ev.groupBy(*FILE_KEY, "action_number").agg(
        F.first("op").alias("op"),
        F.first("min").alias("min"),
        F.sum("n_needed").alias("n_needed"),
        F.sum("n_available").alias("n_available"),
        F.bool_and("satisfied").alias("all_events"),
        F.bool_and(F.when(F.col("listed"), F.col("satisfied"))).alias("all_listed"),
        F.bool_or(F.when(F.col("listed"), F.col("satisfied"))).alias("any_listed"),
        F.sum(F.when(F.col("listed"), F.col("n_available"))).alias("listed_available"),
    )
    ready = (
        F.when(F.col("op").isNull(), F.col("all_events"))
        .when(F.col("op") == "and", F.coalesce("all_listed", F.lit(True)))
        .when(F.col("op") == "or", F.coalesce("any_listed", F.lit(False)))
        .when(F.col("op") == "combine", F.coalesce("listed_available", F.lit(0)) >= F.coalesce("min", F.lit(0)))
        .otherwise(F.col("all_events"))
    )
    return agg.select(
        *FILE_KEY, "action_number", F.col("n_needed").cast("bigint"), F.col("n_available").cast("bigint"),
        ready.alias("ready"),
    )


# --- storage -------------------------------------------------------------------

def dataset_size_totals(spark: SparkSession, root: str) -> DataFrame:
    s = Schedule(spark, root)
    return O.dataset_size_totals(s.catalogue, s.inventory)


def orphan_storage(spark: SparkSession, root: str) -> DataFrame:
    s = Schedule(spark, root)
    return O.orphan_storage(s.catalogue, s.inventory)


# --- scheduler health at the main snapshot ---------------------------------------

def _coordinator_setting(spark: SparkSession, root: str, column: str) -> DataFrame:
    """(project_id, name, value) of a coordinator control at 'refs/heads/main';
    a name defined twice in one snapshot keeps its smallest path."""
    c = main_coordinators(spark, root).filter(F.col("name").isNotNull())
    return c.groupBy("project_id", "name").agg(F.min_by(F.col(column), F.col("path")).alias("value"))


def timed_out_actions(spark: SparkSession, root: str, now: str | None = None) -> DataFrame:
    """Actions that timed out, or have waited longer than their coordinator's timeout."""
    t = Project(spark, root).tables
    actions = RS.action_state(t.coord_actions, ["app_name", "project_id", "status", "created_ts"])
    waiting = actions.filter(F.col("status").isin("WAITING", "TIMEDOUT"))
    timeout = _coordinator_setting(spark, root, "timeout").select(
        "project_id", F.col("name").alias("app_name"),
        F.regexp_replace("value", r"^\s+|\s+$", "").try_cast("int").alias("timeout_min"),
    ).withColumn("timeout_min", F.when(F.col("timeout_min") > 0, F.col("timeout_min")))
    j = waiting.join(timeout, ["project_id", "app_name"], "left")
    n = F.lit(now).cast("timestamp") if now is not None else t.coord_actions.select(F.max("last_modified_ts")).scalar()
    overdue = F.col("timeout_min").isNotNull() & (
        F.unix_micros(n) - F.unix_micros("created_ts") > F.col("timeout_min").cast("bigint") * 60_000_000
    )
    return j.filter((F.col("status") == "TIMEDOUT") | overdue).select(
        "action_id", "app_name", "status", "created_ts", "timeout_min"
    )


def concurrency_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Moments where a coordinator run had more actions running than its concurrency.

    Open intervals are counted with a prefix sum of +1/-1 events per run. The
    sum is computed in two levels so that a run with very many actions is
    never sorted in one task: a running sum within each (run, day), plus the
    totals of the run's earlier days (a small per-run window over days).
    """
    t = Project(spark, root).tables
    runs = RS.run_state(t.job_runs, ["run_id", "start_ts", "end_ts"])
    horizon = t.job_runs.select(F.max("event_ts")).scalar()
    actions = RS.action_state(t.coord_actions, ["coord_run_id", "app_name", "project_id", "external_id"]).filter(
        F.col("external_id").isNotNull()
    )
    iv = actions.join(
        runs.filter(F.col("start_ts").isNotNull()).select(
            F.col("run_id").alias("external_id"), "start_ts", F.coalesce("end_ts", horizon).alias("end_ts")
        ),
        "external_id",
    ).filter(F.col("end_ts") > F.col("start_ts"))
    conc = _coordinator_setting(spark, root, "concurrency").select(
        "project_id", F.col("name").alias("app_name"),
        F.regexp_replace("value", r"^\s+|\s+$", "").try_cast("int").alias("concurrency"),
    )
    iv = iv.join(conc, ["project_id", "app_name"], "left").withColumn(
        "concurrency", F.coalesce("concurrency", F.lit(1))
    )
    deltas = iv.select("coord_run_id", "concurrency", F.col("start_ts").alias("ts"), F.lit(1).alias("d"), F.lit(1).alias("s")).unionByName(
        iv.select("coord_run_id", "concurrency", F.col("end_ts").alias("ts"), F.lit(-1).alias("d"), F.lit(0).alias("s"))
    )
    per_ts = deltas.groupBy("coord_run_id", "ts").agg(
        F.sum("d").alias("net"), F.max("s").alias("is_start"), F.max("concurrency").alias("concurrency")
    ).withColumn("day", F.date_trunc("day", "ts"))
    within = Window.partitionBy("coord_run_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    per_ts = per_ts.withColumn("open_in_day", F.sum("net").over(within))
    days = per_ts.groupBy("coord_run_id", "day").agg(F.sum("net").alias("day_net"))
    before = Window.partitionBy("coord_run_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carry", F.coalesce(F.sum("day_net").over(before), F.lit(0)))
    j = per_ts.join(days.select("coord_run_id", "day", "carry"), ["coord_run_id", "day"])
    n_open = (F.col("open_in_day") + F.col("carry")).cast("bigint")
    return j.filter((F.col("is_start") == 1) & (n_open > F.col("concurrency"))).select(
        "coord_run_id", "ts", n_open.alias("n_open"), F.col("concurrency").cast("int")
    )


def stale_coordinators(spark: SparkSession, root: str, hours: int = 24, now: str | None = None) -> DataFrame:
    """Coordinators recorded as running whose application created no action recently."""
    t = Project(spark, root).tables
    state = D.latest_state(t.deploy_state).filter(F.col("prior_status") == "RUNNING")
    actions = RS.action_state(t.coord_actions, ["app_name", "project_id", "created_ts"])
    last = actions.groupBy("project_id", F.col("app_name").alias("coordinator_name")).agg(
        F.max("created_ts").alias("last_action_ts")
    )
    n = F.lit(now).cast("timestamp") if now is not None else t.coord_actions.select(F.max("created_ts")).scalar()
    j = state.join(last, ["project_id", "coordinator_name"], "left")
    cutoff = n - F.make_dt_interval(hours=F.lit(hours))
    return j.filter(F.col("last_action_ts").isNull() | (F.col("last_action_ts") < cutoff)).select(
        "project_id", "profile", "coordinator_name", "last_action_ts"
    )


def duplicate_app_names(spark: SparkSession, root: str) -> DataFrame:
    c = main_coordinators(spark, root).filter(F.col("name").isNotNull()).select("name", "project_id").distinct()
    agg = c.groupBy("name").agg(
        F.count("*").alias("n_projects"), F.sort_array(F.collect_list("project_id")).alias("project_ids")
    )
    return agg.filter(F.col("n_projects") >= 2)


def cross_project_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Producer and consumer coordinators of different projects that share a storage folder.

    Both sides are reduced to distinct (folder, project, coordinator) before
    they meet, so the join emits each cross-project pair once.
    """
    p = Project(spark, root, only=main_snapshots(spark, root))
    users = G.dataset_users(p.linked_events)
    cat = S.dataset_catalogue(p.datasets).select(
        *SNAPSHOT_KEY, F.col("path").alias("dataset_path"), F.col("name").alias("dataset_name"), "base_path"
    ).distinct()
    u = users.join(cat, [*SNAPSHOT_KEY, "dataset_path", "dataset_name"])
    prod = u.filter(F.col("role") == "producer").select(
        "base_path", F.col("project_id").alias("producer_project_id"), F.col("coordinator").alias("producer")
    ).distinct()
    cons = u.filter(F.col("role") == "consumer").select(
        "base_path", F.col("project_id").alias("consumer_project_id"), F.col("coordinator").alias("consumer")
    ).distinct()
    return prod.join(cons, "base_path").filter(F.col("producer_project_id") != F.col("consumer_project_id"))


# Reference SQL of stale coordinators for the default parameters (24 hours,
# now = the newest action creation time), DuckDB dialect over the raw tables.
STALE_COORDINATORS_SQL = """
WITH st AS (
  SELECT project_id, profile, coordinator_name, split_part(state, '|', 1) AS prior_status FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, profile, coordinator_name
                                 ORDER BY recorded_ts DESC, state_id DESC) AS rn
    FROM deploy_state
  ) WHERE rn = 1
),
a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY action_id
      ORDER BY last_modified_ts DESC,
               CASE WHEN upper(trim(status)) IN ('SUCCEEDED', 'FAILED', 'KILLED', 'TIMEDOUT', 'SKIPPED', 'IGNORED')
                    THEN 1 ELSE 0 END DESC) AS rn
    FROM coord_actions
  ) WHERE rn = 1
),
last AS (SELECT project_id, app_name, max(created_ts) AS last_action_ts FROM a GROUP BY project_id, app_name),
now AS (SELECT max(created_ts) AS now FROM coord_actions)
SELECT st.project_id, st.profile, st.coordinator_name, l.last_action_ts
FROM st LEFT JOIN last l ON l.project_id = st.project_id AND l.app_name = st.coordinator_name, now
WHERE st.prior_status = 'RUNNING' AND (l.last_action_ts IS NULL OR l.last_action_ts < now.now - INTERVAL 24 HOUR)
"""

"""Deploy commands: parse requests, reconcile with recorded state, fold actions.

A request is one command line per coordinator: comma-separated actions
(start, kill, suspend, resume, anything else is a no-op) for a snapshot and
profile. Recorded scheduler state per coordinator is the text ``STATUS|id``.
Folding a command's actions over the prior state uses ``aggregate`` on the
action array, JVM-side and per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.functions.text import split_actions

CHANGING_ACTIONS = ("kill", "start", "suspend", "resume")
NOT_FOUND = "coordinator not found"
STATE_KEY = ["project_id", "profile", "coordinator_name"]


def plan_deploy_commands(requests: DataFrame, coordinators: DataFrame, with_time: bool = False) -> DataFrame:
    names = coordinators.filter(F.col("name").isNotNull()).select(
        "project_id", "commit_id", F.col("name").alias("coordinator_name")
    ).distinct().withColumn("coordinator_found", F.lit(True))
    r = requests.withColumn("actions", split_actions(F.col("actions")))
    j = r.join(names, ["project_id", "commit_id", "coordinator_name"], "left").withColumn(
        "coordinator_found", F.coalesce("coordinator_found", F.lit(False))
    )
    err = F.when(F.array_contains("actions", "start") & ~F.col("coordinator_found"), F.lit(NOT_FOUND))
    cols = ["request_id", "project_id", "commit_id", "profile", "coordinator_name", "actions", "coordinator_found",
            err.alias("error")]
    return j.select(*cols, "requested_ts") if with_time else j.select(*cols)


def latest_state(state: DataFrame) -> DataFrame:
    """Latest recorded state per coordinator: greatest recorded_ts, ties by greater state_id."""
    w = state.groupBy(*STATE_KEY).agg(F.max_by("state", F.struct("recorded_ts", "state_id")).alias("state"))
    has_bar = F.instr("state", "|") > 0
    return w.select(
        *STATE_KEY,
        F.substring_index("state", "|", 1).alias("prior_status"),
        F.when(has_bar, F.substring_index("state", "|", -1)).alias("prior_id"),
    )


def latest_batch(plan: DataFrame) -> DataFrame:
    """Per (project, profile) the requests of the latest requested_ts; a repeated
    coordinator keeps the greater request_id. ``plan`` carries requested_ts."""
    newest = plan.groupBy("project_id", "profile").agg(F.max("requested_ts").alias("requested_ts"))
    batch = plan.join(newest, ["project_id", "profile", "requested_ts"])
    return batch.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct("commit_id", "actions", "error"), "request_id").alias("c")
    ).select(*STATE_KEY, "c.commit_id", "c.actions", "c.error")


def reconcile_commands(plan: DataFrame, state: DataFrame) -> DataFrame:
    cmds = latest_batch(plan)
    st = latest_state(state)
    j = cmds.join(st, STATE_KEY, "full_outer")
    return j.select(
        *STATE_KEY,
        "commit_id",
        F.coalesce("actions", F.array(F.lit("nop"))).alias("actions"),
        "error",
        "prior_status",
        "prior_id",
    )


def fold_status(actions: F.Column, status: F.Column, job_id: F.Column) -> F.Column:
    """Apply actions in order to (status, id, started)."""
    init = F.struct(status.alias("status"), job_id.alias("id"), F.lit(False).alias("started"))

    def step(acc, a):
        return (
            F.when(a == "start", F.struct(F.lit("RUNNING").alias("status"), F.lit(None).cast("string").alias("id"), F.lit(True).alias("started")))
            .when(a == "kill", F.struct(F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("id"), acc["started"].alias("started")))
            .when(a == "suspend", F.struct(F.lit("SUSPENDED").alias("status"), acc["id"].alias("id"), acc["started"].alias("started")))
            .when(a == "resume", F.struct(F.lit("RUNNING").alias("status"), acc["id"].alias("id"), acc["started"].alias("started")))
            .otherwise(acc)
        )

    return F.aggregate(actions, init, step)


def fold_command_status(reconciled: DataFrame) -> DataFrame:
    folded = F.when(
        F.col("error").isNull(), fold_status(F.col("actions"), F.col("prior_status"), F.col("prior_id"))
    ).otherwise(F.struct(F.col("prior_status").alias("status"), F.col("prior_id").alias("id"), F.lit(False).alias("started")))
    return reconciled.select(*STATE_KEY, folded.alias("f")).select(*STATE_KEY, "f.status", "f.id", "f.started")


def effective_commands(reconciled: DataFrame) -> DataFrame:
    changing = F.array(*[F.lit(a) for a in CHANGING_ACTIONS])
    return reconciled.filter(F.arrays_overlap("actions", changing)).select(*STATE_KEY, "actions")


def export_deploy_state(reconciled: DataFrame) -> DataFrame:
    f = fold_command_status(reconciled)
    j = reconciled.select(*STATE_KEY, "actions", "error").join(f, STATE_KEY)
    state = F.when(F.col("status").isNull(), F.lit(None).cast("string")).when(
        F.col("id").isNull(), F.col("status")
    ).otherwise(F.concat(F.col("status"), F.lit("|"), F.col("id")))
    errors = F.when(F.col("error").isNull(), F.array().cast("array<string>")).otherwise(F.array("error"))
    return j.select(
        *STATE_KEY, F.array_join("actions", ",").alias("actions_text"), state.alias("state"), errors.alias("errors")
    )


def deploy_history(requests: DataFrame) -> DataFrame:
    """Requests numbered per coordinator over time (a window per coordinator key)."""
    w = Window.partitionBy(*STATE_KEY).orderBy("requested_ts", "request_id")
    return requests.select(
        "request_id", *STATE_KEY,
        F.row_number().over(w).cast("int").alias("seq"),
        split_actions(F.col("actions")).alias("actions"),
        "requested_ts",
        F.lag("requested_ts").over(w).alias("prev_requested_ts"),
    )


def autodeploy(conf: DataFrame) -> DataFrame:
    root = conf.filter((F.col("dir") == "") & F.col("section").isNull() & (F.col("key") == "autodeploy"))
    return root.groupBy("project_id", "commit_id").agg(F.max_by("value", "ordinal").alias("autodeploy")).select(
        "project_id", "commit_id", F.regexp_replace("autodeploy", r"^\s+|\s+$", "").alias("autodeploy")
    )


def deploy_gate(requests: DataFrame, conf: DataFrame, errors: DataFrame, plan: DataFrame, profiles: DataFrame) -> DataFrame:
    """Whether each requested (snapshot, profile) may deploy automatically, and the first failed check.

    A profile that its snapshot does not declare was never compiled, so it fails as ``compile_errors``."""
    keys = requests.select("project_id", "commit_id", "profile").distinct()
    auto = autodeploy(conf)
    errs = errors.filter(F.col("severity") == "error")
    snap_err = errs.filter(F.col("profile").isNull()).groupBy("project_id", "commit_id").agg(F.count("*").alias("e0"))
    prof_err = errs.filter(F.col("profile").isNotNull()).groupBy("project_id", "commit_id", "profile").agg(
        F.count("*").alias("e1")
    )
    dep_err = plan.filter(F.col("error").isNotNull()).select("project_id", "commit_id", "profile").distinct().withColumn(
        "dep", F.lit(True)
    )
    declared = profiles.select("project_id", "commit_id", F.col("name").alias("profile")).distinct().withColumn("declared", F.lit(True))
    j = (
        keys.join(auto, ["project_id", "commit_id"], "left")
        .join(declared, ["project_id", "commit_id", "profile"], "left")
        .join(snap_err, ["project_id", "commit_id"], "left")
        .join(prof_err, ["project_id", "commit_id", "profile"], "left")
        .join(dep_err, ["project_id", "commit_id", "profile"], "left")
    )
    profile_ok = F.coalesce(F.col("profile") == F.col("autodeploy"), F.lit(False))
    compile_ok = F.col("declared").isNotNull() & ((F.coalesce("e0", F.lit(0)) + F.coalesce("e1", F.lit(0))) == 0)
    deploy_ok = F.col("dep").isNull()
    reason = (
        F.when(~profile_ok, F.lit("profile"))
        .when(~compile_ok, F.lit("compile_errors"))
        .when(~deploy_ok, F.lit("deploy_errors"))
    )
    return j.select(
        "project_id", "commit_id", "profile", "autodeploy",
        (profile_ok & compile_ok & deploy_ok).alias("passes"), reason.alias("reason"),
    )

"""Named jobs that combine everything a compile finds: the error table,
project health, the deploy gate, the compiled project document, the compile
job that stores it, and the deploy job that records commands' outcome.

Errors of every stage are one table with a discriminator ``name``
(XmlValidation, RenderError, VarNotFound, LinkError, DeployError) and a
``severity`` (error or warning). Render rows carry their profile; the rest
hold for every profile of their snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import deploy as D
from pipescope.operators import entities as E
from pipescope.operators import link as L
from pipescope.operators import render as RD
from pipescope.operators import validate as V
from pipescope.plans.compile import Project
from pipescope.plans.configure import BASE, NOW, USER, Templates
from pipescope.plans.deploy import write_deploy_state
from pipescope.session import cut_lineage, scratch_path
from pipescope.sources.sinks import replace_partitions, stored_rows
from pipescope.sources.snapshots import SNAPSHOT_KEY

ERROR_COLUMNS = ["project_id", "commit_id", "profile", "name", "severity", "path", "message"]


def _rows(df: DataFrame, name: str, message: Column, path: str = "path", severity: str = "error",
          profile: Column | None = None) -> DataFrame:
    return df.select(
        "project_id", "commit_id",
        (profile if profile is not None else F.lit(None).cast("string")).alias("profile"),
        F.lit(name).alias("name"), F.lit(severity).alias("severity"),
        F.col(path).alias("path"), message.alias("message"),
    )


def error_union(p: Project, t: Templates) -> DataFrame:
    """Every compile error and warning of every snapshot, one row per finding."""
    docs = p.docs
    s = F.concat_ws
    parts = [
        _rows(E.malformed_documents(E.entity_scan(docs)), "XmlValidation", F.col("message")),
        _rows(V.validate_required_attributes(docs), "XmlValidation",
              s(" ", F.col("entity"), F.coalesce("entity_name", F.lit("")), F.lit("lacks attribute"), F.col("attribute"))),
        _rows(V.validate_identifiers(docs), "XmlValidation",
              s(" ", F.col("entity"), F.lit("name is not an identifier:"), F.col("value"))),
        _rows(V.validate_instance_choice(E.extract_input_events(docs, with_presence=True)), "XmlValidation",
              s(" ", F.lit("data-in"), F.coalesce("name", F.lit("")), F.lit("instance forms:"), F.col("problem"))),
        _rows(V.validate_workflow_structure(docs), "XmlValidation",
              s(" ", F.lit("rule"), F.col("rule"), F.lit("broken by"), F.coalesce("element_name", F.lit("")),
                F.lit("count"), F.col("count").cast("string"))),
        _rows(V.validate_schema_versions(docs), "XmlValidation",
              s(" ", F.col("element"), F.lit("needs schema version"), F.col("min_version"), F.lit("not"), F.col("version"))),
        _rows(V.bad_time_ranges(p.coordinators), "XmlValidation",
              s(" ", F.lit("start"), F.col("start"), F.lit("is not before end"), F.col("end"))),
        _rows(RD.render_errors(t.files, t.profiles), "RenderError", F.col("message"), profile=F.col("profile")),
        _rows(RD.unresolved_variables(t.files, t.scopes), "VarNotFound",
              s(" ", F.lit("variable not found:"), F.col("name"), F.lit("at line"), F.col("line").cast("string")),
              profile=F.col("profile")),
        _rows(L.missing_event_datasets(p.linked_events), "LinkError", F.col("message")),
        _rows(L.event_refs_check(p.coord_variables, p.inputs, p.outputs), "LinkError",
              s("", F.lit("coord:"), F.col("function"), F.lit("('"), F.col("event_name"), F.lit("') names no event"))),
        _rows(L.undefined_workflow_variables(p.workflow_links, p.wf_variables, p.coord_variables), "LinkError",
              s(" ", F.lit("workflow variable"), F.col("name"), F.lit("undefined in"), F.col("coordinator_path")),
              path="workflow_path"),
        _rows(p.include_links.filter(F.col("bundle_path").isNull()), "LinkError",
              s(" ", F.lit("include matches no bundle:"), F.col("include_path"))),
        _rows(p.workflow_links.filter(F.col("workflow_path").isNull()), "LinkError",
              s(" ", F.lit("workflow not found:"), F.coalesce("wpath", F.lit("(none)")))),
        _rows(D.plan_deploy_commands(p.tables.deploy_requests, p.coordinators).filter(F.col("error").isNotNull()),
              "DeployError", s(": ", F.col("error"), F.col("coordinator_name")), path="coordinator_name"),
        _rows(L.link_workflow_files(p.file_refs, p.snapshot).filter(F.col("severity") == "warning"), "LinkError",
              s(" ", F.lit("file reference matches no project file:"), F.col("ref")), severity="warning"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*ERROR_COLUMNS)


def errors(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return error_union(p, Templates(spark, root, project=p))


def health(profiles: DataFrame, errs: DataFrame) -> DataFrame:
    """Error and warning counts per (snapshot, profile); snapshot-wide rows count for every profile."""
    keys = profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile")).distinct()
    counts = errs.groupBy(*SNAPSHOT_KEY, "profile").agg(
        F.sum((F.col("severity") == "error").cast("long")).alias("e"),
        F.sum((F.col("severity") == "warning").cast("long")).alias("w"),
    )
    wide = counts.filter(F.col("profile").isNull()).select(*SNAPSHOT_KEY, F.col("e").alias("e0"), F.col("w").alias("w0"))
    own = counts.filter(F.col("profile").isNotNull())
    j = keys.join(wide, SNAPSHOT_KEY, "left").join(own, [*SNAPSHOT_KEY, "profile"], "left")
    n_err = (F.coalesce("e0", F.lit(0)) + F.coalesce("e", F.lit(0))).cast("bigint")
    n_warn = (F.coalesce("w0", F.lit(0)) + F.coalesce("w", F.lit(0))).cast("bigint")
    return j.select(*SNAPSHOT_KEY, "profile", n_err.alias("n_errors"), n_warn.alias("n_warnings"),
                    (n_err == 0).alias("clean"))


def project_health(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    t = Templates(spark, root, project=p)
    return health(t.profiles, error_union(p, t))


def deploy_gate(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    t = Templates(spark, root, project=p)
    plan = D.plan_deploy_commands(p.tables.deploy_requests, p.coordinators)
    return D.deploy_gate(p.tables.deploy_requests, p.tables.config_entries, error_union(p, t), plan, t.profiles)


# --- the compiled project ---------------------------------------------------------

CHILD_TABLES = (
    "coordinators", "databundles", "datasets", "includes", "input_events", "output_events", "coordinator_variables",
    "workflows", "workflow_variables", "workflow_files", "plugins", "files", "deployed", "errors", "warnings",
)


def _nest(df: DataFrame, alias: str, key: list[str] = SNAPSHOT_KEY) -> DataFrame:
    cols = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.collect_list(F.struct(*cols)).alias(alias))


def assemble(p: Project, t: Templates, errs: DataFrame) -> DataFrame:
    """One document per (snapshot, profile): catalogue row plus every child table nested.

    Each child table is grouped per snapshot on its own (partial aggregation,
    one bounded group per project tree) and the groups are joined on the
    snapshot key; nothing crosses snapshots.
    """
    keys = t.profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile"), F.col("description").alias("profile_description"))
    meta = p.tables.projects.select(
        "project_id", F.struct("namespace", "name", "kind", "description", "origin", "remote", "image").alias("meta")
    )
    workflows = p.docs.filter(F.col("doc.well_formed") & (F.col("doc.root") == "workflow-app")).select(
        *SNAPSHOT_KEY, "path", F.expr(E.attr("name", "element_at(doc.elements, 1)")).alias("name")
    )
    children = [
        _nest(p.coordinators.join(p.workflow_links.select(*SNAPSHOT_KEY, "path", "workflow_path"), [*SNAPSHOT_KEY, "path"], "left"),
              "coordinators"),
        _nest(p.bundles, "databundles"),
        _nest(p.datasets, "datasets"),
        _nest(p.include_links, "includes"),
        _nest(p.inputs, "input_events"),
        _nest(p.outputs, "output_events"),
        _nest(p.coord_variables, "coordinator_variables"),
        _nest(workflows, "workflows"),
        _nest(p.wf_variables, "workflow_variables"),
        _nest(p.file_refs, "workflow_files"),
        _nest(RD.list_plugins(p.snapshot), "plugins"),
        _nest(p.snapshot.select(*SNAPSHOT_KEY, "path", "size_bytes"), "files"),
    ]
    doc = keys.join(meta, "project_id", "left")
    for c in children:
        doc = doc.join(c, SNAPSHOT_KEY, "left")
    e = errs.select(*SNAPSHOT_KEY, "profile", "name", "severity", "path", "message")
    wide = e.filter(F.col("profile").isNull()).drop("profile")
    own = e.filter(F.col("profile").isNotNull())
    per_profile = keys.select(*SNAPSHOT_KEY, "profile").join(wide, SNAPSHOT_KEY).unionByName(own.select(*SNAPSHOT_KEY, "profile", *wide.columns[2:]))
    findings = per_profile.groupBy(*SNAPSHOT_KEY, "profile").agg(
        F.collect_list(F.when(F.col("severity") == "error", F.struct("name", "path", "message"))).alias("errors"),
        F.collect_list(F.when(F.col("severity") == "warning", F.struct("name", "path", "message"))).alias("warnings"),
    )
    doc = doc.join(findings, [*SNAPSHOT_KEY, "profile"], "left")
    doc = doc.join(_nest(p.tables.deploy_state, "deployed", ["project_id", "profile"]), ["project_id", "profile"], "left")
    return doc.select(
        *SNAPSHOT_KEY, "profile", "profile_description", "meta",
        *[F.coalesce(F.col(c), F.array()).alias(c) for c in CHILD_TABLES],
    )


def assemble_project(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    t = Templates(spark, root, project=p)
    return assemble(p, t, error_union(p, t))


def compile_project(spark: SparkSession, root: str, target: str | None = None, now: str = NOW, user: str = USER,
                    base: str = BASE) -> DataFrame:
    """Compile every snapshot and profile and store the documents and the errors.

    The stored tables are partitioned by project; a recompile replaces
    exactly the projects it compiled. Returns the stored documents.
    """
    p = Project(spark, root)
    t = Templates(spark, root, now, user, base, project=p)
    errs = error_union(p, t)
    target = target or scratch_path(spark, "compiled")
    compiled = p.snapshot.select("project_id").distinct()
    replace_partitions(errs, f"{target}/errors", ["project_id"], compiled)
    stored = stored_rows(spark.read.parquet(f"{target}/errors"), ["project_id"])
    replace_partitions(assemble(p, t, stored), f"{target}/projects", ["project_id"], compiled)
    return stored_rows(spark.read.parquet(f"{target}/projects"), ["project_id"])


def deploy_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Gate, reconcile and record the latest requested batch of every (project, profile).

    A batch is deployed when the snapshot it was requested for passes the
    deploy gate. For deployed batches the commands are folded over the
    recorded state to the state they leave, and that state replaces the
    (project, profile) in the state table; other batches leave the table
    untouched. The result lists every reconciled command with the gate's
    verdict, the state it leaves and whether a changing action was issued.
    """
    p = Project(spark, root)
    t = Templates(spark, root, project=p)
    plan = D.plan_deploy_commands(p.tables.deploy_requests, p.coordinators, True)
    gate = D.deploy_gate(p.tables.deploy_requests, p.tables.config_entries, error_union(p, t), plan.drop("requested_ts"), t.profiles)
    rec = D.reconcile_commands(plan, p.tables.deploy_state)
    batches = rec.filter(F.col("commit_id").isNotNull()).select("project_id", "profile", "commit_id").distinct()
    verdict = batches.join(gate, ["project_id", "commit_id", "profile"], "left").groupBy("project_id", "profile").agg(
        F.bool_and(F.coalesce("passes", F.lit(False))).alias("passes"),
        F.min(F.coalesce("reason", F.when(~F.coalesce("passes", F.lit(False)), F.lit("not requested")))).alias("reason"),
    )
    judged = rec.join(verdict, ["project_id", "profile"], "left").withColumn(
        "passes", F.coalesce("passes", F.lit(False))
    )
    judged = cut_lineage(judged)
    deployed = judged.filter("passes").drop("passes", "reason")
    target = target or scratch_path(spark, "deploy-run")
    write_deploy_state(D.export_deploy_state(deployed), target)
    folded = D.fold_command_status(judged)
    changing = F.arrays_overlap("actions", F.array(*[F.lit(a) for a in D.CHANGING_ACTIONS]))
    out = judged.join(folded, D.STATE_KEY)
    return out.select(
        *D.STATE_KEY, "commit_id", "actions", "error", "prior_status", "prior_id", "passes", "reason",
        F.when(F.col("passes"), F.col("status")).otherwise(F.col("prior_status")).alias("new_status"),
        F.when(F.col("passes"), F.col("id")).otherwise(F.col("prior_id")).alias("new_id"),
        (F.col("passes") & F.col("error").isNull() & changing).alias("issued"),
    )

"""The request surface of a deployment service as DataFrame functions.

Each request names a project by (namespace, project name), a ref (a branch
name such as 'main', a full ref name or a commit id) and, where it matters,
a profile. The names are resolved to (project_id, commit_id) by joins with
the catalogue and the current refs, so every request is one lazy plan whose
filters reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import observe as O
from pipescope.operators import render as RD
from pipescope.operators import schedule as S
from pipescope.plans import compile as C
from pipescope.plans import history as H
from pipescope.plans import release as RL
from pipescope.plans.configure import Templates
from pipescope.sources import refs as R
from pipescope.sources.snapshots import SNAPSHOT_KEY
from pipescope.sources.tables import Tables


def project_key(spark: SparkSession, root: str, namespace: str, project: str) -> DataFrame:
    p = Tables(spark, root).projects
    return p.filter((F.col("namespace") == namespace) & (F.col("name") == project)).select("project_id")


def snapshot_key(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    """(project_id, commit_id) of a ref: its current commit; a commit id resolves to itself."""
    refs = R.current_refs(Tables(spark, root).ref_moves)
    wanted = F.col("ref_name").isin(ref, "refs/heads/" + ref)
    hit = refs.filter(wanted).join(project_key(spark, root, namespace, project), "project_id")
    return hit.select(*SNAPSHOT_KEY).distinct()


def _at(df: DataFrame, key: DataFrame) -> DataFrame:
    return df.join(key, SNAPSHOT_KEY, "left_semi")


def _project_at(spark: SparkSession, root: str, key: DataFrame, one_pass: bool = False) -> C.Project:
    """The trees of the snapshots in ``key`` alone."""
    return C.Project(spark, root, one_pass=one_pass, only=key)


def list_projects(spark: SparkSession, root: str) -> DataFrame:
    return H.list_projects(spark, root)


def list_namespaces(spark: SparkSession, root: str) -> DataFrame:
    return H.list_namespaces(spark, root)


def list_refs(spark: SparkSession, root: str, namespace: str, project: str) -> DataFrame:
    return H.list_refs(spark, root).join(project_key(spark, root, namespace, project), "project_id", "left_semi")


def list_profiles(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    return _at(Templates(spark, root).profiles, snapshot_key(spark, root, namespace, project, ref))


def list_commits(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    full = ref if ref.startswith("refs/") else "refs/heads/" + ref
    log = H.commit_log(spark, root).filter(F.col("ref_name") == full)
    return log.join(project_key(spark, root, namespace, project), "project_id", "left_semi")


def list_datasets(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    key = snapshot_key(spark, root, namespace, project, ref)
    return S.dataset_catalogue(_project_at(spark, root, key, one_pass=True).datasets)


def get_databundles(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    return _project_at(spark, root, snapshot_key(spark, root, namespace, project, ref), one_pass=True).bundles


def get_plugins(spark: SparkSession, root: str, namespace: str, project: str, ref: str) -> DataFrame:
    return RD.list_plugins(_project_at(spark, root, snapshot_key(spark, root, namespace, project, ref)).snapshot)


def get_project(spark: SparkSession, root: str, namespace: str, project: str, ref: str, profile: str) -> DataFrame:
    """The compiled project document of one snapshot and profile."""
    key = snapshot_key(spark, root, namespace, project, ref)
    p = _project_at(spark, root, key)
    t = Templates(spark, root, project=p)
    return RL.assemble(p, t, RL.error_union(p, t)).filter(F.col("profile") == profile)


def get_files(spark: SparkSession, root: str, namespace: str, project: str, ref: str, paths: list[str]) -> DataFrame:
    """Contents of the requested paths, in request order; unknown paths give no row."""
    key = snapshot_key(spark, root, namespace, project, ref)
    files = _project_at(spark, root, key).snapshot
    req = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "position int, path string")
    return RD.files_by_path(files, req)


def get_coordinator_info(spark: SparkSession, root: str, name: str) -> DataFrame:
    return H.coordinator_info(spark, root, name)


def get_jobs(spark: SparkSession, root: str, max_count: int = 3000) -> DataFrame:
    return H.recent_runs(spark, root, n=max_count)


def hdfs_ls(spark: SparkSession, root: str, path: str) -> DataFrame:
    return O.storage_ls(H.inventory(spark, root), path)

"""Project tree snapshots: one row per visible file of each (project, commit).

A path is hidden when any of its '/'-segments starts with '.'; such files
(per-directory ``.conf``, ``.git/...``, ``.old.xml``) are configuration or
scratch and never part of the deployable tree. Segments starting with '_' are
ordinary files here, unlike in Spark's own file listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.session import cut_lineage, join_checked

SNAPSHOT_KEY = ["project_id", "commit_id"]
FILE_KEY = ["project_id", "commit_id", "path"]


def is_hidden(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(r"(^|/)\.")


def tree_snapshot(tree_files: DataFrame) -> DataFrame:
    """Visible files per snapshot; a repeated (snapshot, path) keeps the greatest file_id.

    File contents are never shuffled: only the narrow (snapshot, path,
    file_id) keys are grouped to find the losing copies of repeated paths,
    and the contents are filtered against that (small, counted, then
    broadcast) set of file ids where they are stored.
    """
    visible = tree_files.filter(~is_hidden("path"))
    keys = visible.select(*FILE_KEY, "file_id")
    repeated = keys.groupBy(*FILE_KEY).agg(F.count("*").alias("n"), F.max("file_id").alias("keep")).filter(
        F.col("n") > 1
    )
    losers = keys.join(repeated, FILE_KEY).filter(F.col("file_id") != F.col("keep")).select("file_id")
    kept = join_checked(visible, cut_lineage(losers), "file_id", "left_anti")
    return kept.select(*FILE_KEY, "content", "size_bytes")


def project_trees(tree_files: DataFrame, module_files: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Visible files per snapshot together with those that its modules add; where both
    hold a path, the module's file counts. ``only`` names the snapshots to read."""

    def visible(files: DataFrame) -> DataFrame:
        return tree_snapshot(files if only is None else join_checked(files, only, SNAPSHOT_KEY, "left_semi"))

    own, added = visible(tree_files), visible(module_files)
    replaced = cut_lineage(own.select(*FILE_KEY).join(added.select(*FILE_KEY), FILE_KEY, "left_semi"))
    return join_checked(own, replaced, FILE_KEY, "left_anti").unionByName(added)


def write_snapshot(snapshot: DataFrame, target: str) -> None:
    """Write the snapshot table partitioned by project and commit.

    Dynamic partition overwrite replaces only the (project, commit) partitions
    present in ``snapshot``; a rerun over the same input rewrites the same
    partitions with the same rows.
    """
    (
        snapshot.hint("rebalance", *SNAPSHOT_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SNAPSHOT_KEY)
        .parquet(target)
    )


SNAPSHOT_SCHEMA = "path string, content string, size_bytes bigint, project_id bigint, commit_id string"


def read_snapshot(spark, target: str) -> DataFrame:
    """Read a written snapshot table; the schema fixes the partition column types
    (a commit id of digits only must stay text)."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(target)
    return df.select(*FILE_KEY, "content", "size_bytes")

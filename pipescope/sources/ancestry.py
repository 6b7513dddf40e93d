"""Walking commit histories by pointer doubling.

A commit knows only its parent. Joining the table of pointers with itself doubles how
far each pointer reaches, so a history of any length is crossed in as many joins as
its length has binary digits, and each join moves only two ids per commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.session import cut_lineage

COMMIT = ["project_id", "commit_id"]


def parents(commits: DataFrame) -> DataFrame:
    """(project_id, commit_id, up): every commit that has a parent."""
    return commits.where("parent_id IS NOT NULL").select(*COMMIT, F.col("parent_id").alias("up"))


def follow(rows: DataFrame, pointers: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with ``up`` moved on to where ``pointers`` lead from it (null if nowhere)."""
    onward = pointers.select("project_id", F.col("commit_id").alias("up"), F.col("up").alias("_next"))
    return rows.join(onward, ["project_id", "up"], how).withColumn("up", F.col("_next")).select(*rows.columns)


def newest(starts: DataFrame, commits: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` commits on the way up from each row of ``starts`` (which has
    project_id and commit_id), itself included, numbered from 1 in ``depth``.

    After k rounds every start has 2**k commits; the next round copies them, moved up by
    as many. The pointers double their reach alongside."""
    known = commits.select(*COMMIT)
    rows = starts.join(known, COMMIT).withColumn("depth", F.lit(1))
    pointers = parents(commits).join(known.withColumnRenamed("commit_id", "up"), ["project_id", "up"], "left_semi")
    reach = 1
    while reach < depth:
        rows, pointers = cut_lineage(rows), cut_lineage(pointers)
        moved = follow(rows.withColumnRenamed("commit_id", "up"), pointers).withColumnRenamed("up", "commit_id")
        moved = moved.withColumn("depth", F.col("depth") + reach).where(F.col("depth") <= depth)
        if moved.isEmpty():
            break
        rows = rows.unionByName(moved)
        if 2 * reach < depth:
            pointers = follow(pointers, pointers)
        reach *= 2
    return rows


def nearest_marked(commits: DataFrame, marked: DataFrame) -> DataFrame:
    """For every marked commit its nearest ancestor that is marked too: project_id,
    commit_id, up. ``marked`` has project_id and commit_id, each once.

    Pointers stop at marked commits: one that has reached such a commit is settled, one
    that stands on another goes on from there. Commits whose pointers lead in a circle
    have no marked ancestor; they are dropped when every real chain must have ended."""
    marks = cut_lineage(marked.select("project_id", F.col("commit_id").alias("up"), F.lit(True).alias("_here")))

    def split(pointers: DataFrame) -> tuple[DataFrame, DataFrame]:
        seen = cut_lineage(pointers.join(marks, ["project_id", "up"], "left"))
        return seen.where("_here").select(*COMMIT, "up"), seen.where("_here IS NULL").select(*COMMIT, "up")

    settled, open_ones = split(parents(commits))
    rounds = (commits.count() + 1).bit_length()
    for _ in range(rounds):
        if open_ones.isEmpty():
            break
        # An open pointer moves on to where the commit it stands on points, settled or not.
        reached, open_ones = split(follow(open_ones, settled.unionByName(open_ones)))
        settled = cut_lineage(settled.unionByName(reached))
    return settled.join(marks.select("project_id", F.col("up").alias("commit_id")), COMMIT, "left_semi")

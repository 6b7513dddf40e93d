"""Runs before and after each deployment.

Windows of several deployments overlap, so a run counts in many of them. Instead of
meeting each one, runs are summed up along time, and a window is the difference of two
sums. The sums come in two levels, within a day and over the days before it, so that
the runs of a busy application are never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.session import cut_lineage

APP = ["project_id", "profile", "app_name"]
DEPLOYMENT = ["project_id", "profile", "commit_id", "requested_ts"]
SUMS = ["n", "bad", "done", "micros"]


def sums_until(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """``marks`` (APP, ts and any other columns) with the sums of all runs of the application
    that started before. ``runs`` has APP, ts and SUMS."""
    rows = runs.withColumn("is_run", F.lit(True)).unionByName(marks.withColumn("is_run", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("day", F.to_date("ts"))
    # A mark stands before the runs that start at the same time.
    in_day = Window.partitionBy(*APP, "day").orderBy("ts", "is_run")
    until = in_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in SUMS} | {"ends_day": F.lead("is_run").over(in_day).isNull()})
    # The last row of a day has its total, so of the runs only these go on.
    earlier = Window.partitionBy(*APP).orderBy("day", "ends_day").rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.coalesce(F.sum(F.when(F.col("ends_day"), F.col(c))).over(earlier), F.lit(0)) for c in SUMS}
    at = rows.where("ends_day OR NOT is_run").withColumns({c: F.col(c) + before[c] for c in SUMS})
    return at.where("NOT is_run").select(*marks.columns, *SUMS)


def release_regressions(runs: DataFrame, deployments: DataFrame, days: int) -> DataFrame:
    """Per deployment and application its runs, failures and mean run time in the ``days``
    before and after. ``runs`` is run state, ``deployments`` has DEPLOYMENT, each once."""
    ended = runs.where("kind = 'W' AND status IN ('SUCCEEDED', 'FAILED', 'KILLED') AND start_ts IS NOT NULL")
    timed = (F.col("status") == "SUCCEEDED") & F.col("end_ts").isNotNull()
    took = F.when(timed, F.unix_micros("end_ts") - F.unix_micros("start_ts")).otherwise(0)
    # Kept, as run state is costly and read twice: for the applications and for their sums.
    ended = cut_lineage(ended.select(
        *APP, F.col("start_ts").alias("ts"), F.lit(1).alias("n"), (F.col("status") != "SUCCEEDED").cast("int").alias("bad"),
        timed.cast("int").alias("done"), took.cast("decimal(20,0)").alias("micros"),
    ))
    apps = ended.select(*APP).where("app_name IS NOT NULL").distinct()
    span = F.make_dt_interval(F.lit(days))
    ends = F.array(F.col("requested_ts") - span, F.col("requested_ts"), F.col("requested_ts") + span)
    marks = deployments.where("requested_ts IS NOT NULL").join(apps, APP[:2]).select(*DEPLOYMENT, "app_name", F.posexplode(ends).alias("end", "ts"))
    sums = sums_until(ended, marks).withColumn("s", F.struct(*SUMS))
    at = sums.groupBy(*DEPLOYMENT, "app_name").agg(*[F.max(F.when(F.col("end") == k, F.col("s"))).alias(f"s{k}") for k in range(3)])

    def window(name: str, a: str, b: str) -> list[F.Column]:
        n, bad, done, micros = (F.col(b)[c] - F.col(a)[c] for c in SUMS)
        mean = F.when(done > 0, micros.cast("double") / done / 1_000_000)
        return [n.cast("bigint").alias(f"n_{name}"), bad.cast("bigint").alias(f"bad_{name}"), mean.alias(f"avg_s_{name}")]

    out = at.select(*DEPLOYMENT, "app_name", *window("before", "s0", "s1"), *window("after", "s1", "s2"))
    return out.where("n_before + n_after > 0")

"""Alerts on coordinator actions that have not succeeded in time, raised when the
deadline passes and not when the action is next heard of.

Two append logs, merged on read, take the place of a state store:

* ``actions``: per batch and action its newest state and first success, partitioned by
  the day of its nominal time. A batch reads the days of the actions it brings news of,
  and those whose deadlines event time has just passed;
* ``alerts``: what was found for each of these actions, missed or not, so a later row
  can fill in or withdraw an alert. Each batch also writes how far event time had come,
  in the same write, so a batch that is repeated after a crash raises what is due again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.session import cut_lineage
from pipescope.sources import runs as RS
from pipescope.sources.sinks import latest_per_key, path_exists
from pipescope.streaming.ingest import _run, read_stream

STATE = "struct<app_name:string, project_id:bigint, status:string, nominal_ts:timestamp>"
RANK = "struct<last_modified_ts:timestamp, ended:boolean>"
ACTIONS_SCHEMA = f"action_id string, state {STATE}, rank {RANK}, succeeded_ts timestamp, day date"
ALERTS_SCHEMA = (
    "action_id string, app_name string, project_id bigint, deadline_ts timestamp, succeeded_ts timestamp, status string, "
    f"missed boolean, rank {RANK}, clock timestamp"
)


def merged(actions: DataFrame) -> DataFrame:
    return actions.groupBy("action_id").agg(
        F.max_by("state", "rank").alias("state"), F.max("rank").alias("rank"), F.min("succeeded_ts").alias("succeeded_ts")
    )


def summaries(batch: DataFrame) -> DataFrame:
    """Newest state and first success of each action in ``batch``."""
    rows = batch.withColumn("status", RS.clean_status(F.col("status")))
    ended = F.col("status").isin(*RS.TERMINAL_ACTION).alias("ended")
    rows = rows.select(
        "action_id", F.struct("app_name", "project_id", "status", "nominal_ts").alias("state"), F.struct("last_modified_ts", ended).alias("rank"),
        F.when(F.col("status") == "SUCCEEDED", F.col("last_modified_ts")).alias("succeeded_ts"),
    )
    return merged(rows).withColumn("day", F.to_date("state.nominal_ts"))


def judged(actions: DataFrame, minutes: int, clock: F.Column) -> DataFrame:
    """Whether each action has missed its deadline when event time has come to ``clock``."""
    deadline = F.col("state.nominal_ts") + F.make_dt_interval(mins=F.lit(minutes))
    in_time = F.coalesce(F.col("succeeded_ts") <= deadline, F.lit(False))
    return actions.select(
        "action_id", "state.app_name", "state.project_id", deadline.alias("deadline_ts"), "succeeded_ts", "state.status",
        ((deadline <= clock) & ~in_time).alias("missed"), "rank", clock.alias("clock"),
    )


def deadline_alerts(spark: SparkSession, root: str, table: str, checkpoint: str, minutes: int = 60, once: bool = True):
    """coord_actions stream -> alert table, see ``read_alerts``."""
    src = read_stream(spark, root, "coord_actions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        news = cut_lineage(summaries(batch))
        news.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{table}/actions")
        before = spark.read.schema(ALERTS_SCHEMA).parquet(f"{table}/alerts").agg(F.max("clock")).first()[0] if path_exists(spark, f"{table}/alerts") else None
        now = news.agg(F.max("rank.last_modified_ts")).first()[0]
        clock = F.lit(max(t for t in (before, now) if t is not None)).cast("timestamp")

        stored = spark.read.schema(ACTIONS_SCHEMA).parquet(f"{table}/actions")
        touched = news.select("action_id")
        heard = merged(stored.join(F.broadcast(news.select("day").distinct()), "day", "left_semi").join(touched, "action_id", "left_semi"))
        # Deadlines that event time passed in this batch, of actions that it may not mention.
        found = judged(heard, minutes, clock)
        if before is not None:
            span = F.make_dt_interval(mins=F.lit(minutes))
            since = F.lit(before).cast("timestamp")
            due = stored.where((F.col("day") >= F.to_date(since - span)) & (F.col("day") <= F.to_date(clock - span)))
            due = judged(merged(due.join(touched, "action_id", "left_anti")), minutes, clock)
            found = found.unionByName(due.where((F.col("deadline_ts") > since) & F.col("missed")))
        mark = spark.range(1).select(clock.alias("clock"))
        found.unionByName(mark, allowMissingColumns=True).write.mode("append").parquet(f"{table}/alerts")

    return _run(src, sink, checkpoint, "append", once)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per action that missed its deadline."""
    found = spark.read.schema(ALERTS_SCHEMA).parquet(f"{table}/alerts").where("action_id IS NOT NULL")
    newest = latest_per_key(found, ["action_id"], ["rank", "clock"])
    return newest.where("missed").select("action_id", "app_name", "project_id", "deadline_ts", "succeeded_ts", "status")

"""The run event log and per-batch partial run states, kept without a state store.

Every ``job_runs`` event is stored once in a log partitioned by event day.
A micro-batch looks up only the days its events fall on, appends the events
not stored yet and tags them with the batch; the events a batch "owns" are
read back by that tag, so a batch replayed after a failure owns exactly the
same events as its first attempt. Late events are never dropped: an event
days late simply lands in its own day.

Run state is kept as mergeable partial aggregates, one partition per batch
(overwritten by a replay of that batch): the latest event by (event_ts,
job_event_id), the latest known start and end, the newest event time and the
number of events. Reading merges the partials per run; when many partitions
have accumulated, the earlier ones are compacted into one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.session import cut_lineage
from pipescope.sources import runs as RS
from pipescope.sources.sinks import path_exists

LOG_SCHEMA = (
    "job_event_id bigint, run_id string, kind string, app_name string, project_id bigint, profile string, "
    "user_name string, status string, start_ts timestamp, end_ts timestamp, event_ts timestamp, "
    "ingest_ts timestamp, batch_tag string, day date"
)
COMPACTED = "compacted"
COMPACT_PARTITIONS = 64
ORDER = ["event_ts", "job_event_id"]
PARTIAL_SCHEMA = (
    "run_id string, w struct<kind:string, app_name:string, project_id:bigint, profile:string, user_name:string, "
    "status:string>, w_key struct<event_ts:timestamp, job_event_id:bigint>, start_ts timestamp, "
    "start_key struct<event_ts:timestamp, job_event_id:bigint>, end_ts timestamp, "
    "end_key struct<event_ts:timestamp, job_event_id:bigint>, last_event_ts timestamp, n_events bigint, "
    "batch_tag string"
)


def batch_tag(checkpoint: str, batch_id: int) -> str:
    """Name of one micro-batch of one query: stable across restarts of that query."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12] + f"-{batch_id:012d}"


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def store_events(batch: DataFrame, tag: str, log: str) -> DataFrame:
    """Append the batch's unseen events to the log; return the events owned by ``tag``.

    The write is rebalanced by day: adaptive execution sizes the output
    partitions, splitting a busy day over several tasks and files and
    merging quiet days, so neither one task nor many tiny files result.
    """
    spark = batch.sparkSession
    b = batch.dropDuplicates(["job_event_id"]).withColumn("day", F.to_date("event_ts"))
    days = None
    if path_exists(spark, log):  # else there is nothing to look up, and no other day to skip
        days = F.broadcast(cut_lineage(batch.select(F.to_date("event_ts").alias("day")).distinct()))
        stored = read_log(spark, log).join(days, "day", "left_semi").select("day", "job_event_id")
        b = b.join(stored, ["day", "job_event_id"], "left_anti")
    # appending while reading the same log is safe: the files read are listed before any is added
    out = b.withColumn("batch_tag", F.lit(tag)).hint("rebalance", "day")
    out.write.mode("append").partitionBy("day").parquet(log)
    owned = read_log(spark, log).filter((F.col("batch_tag") == tag) & F.col("day").isNotNull())
    return owned if days is None else owned.join(days, "day", "left_semi")


def partial_states(events: DataFrame) -> DataFrame:
    """Mergeable run state of a set of distinct events."""
    e = events.withColumn("status", RS.clean_status(F.col("status")))
    key = F.struct(*ORDER)
    return e.groupBy("run_id").agg(
        F.max_by(F.struct("kind", "app_name", "project_id", "profile", "user_name", "status"), key).alias("w"),
        F.max(key).alias("w_key"),
        F.max_by("start_ts", F.when(F.col("start_ts").isNotNull(), key)).alias("start_ts"),
        F.max(F.when(F.col("start_ts").isNotNull(), key)).alias("start_key"),
        F.max_by("end_ts", F.when(F.col("end_ts").isNotNull(), key)).alias("end_ts"),
        F.max(F.when(F.col("end_ts").isNotNull(), key)).alias("end_key"),
        F.max("event_ts").alias("last_event_ts"),
        F.count("*").alias("n_events"),
    )


def merge_partials(partials: DataFrame, *more: Column) -> DataFrame:
    """Partials of disjoint event sets -> one partial per run, with the aggregates ``more``."""
    return partials.groupBy("run_id").agg(
        F.max_by("w", "w_key").alias("w"),
        F.max("w_key").alias("w_key"),
        F.max_by("start_ts", "start_key").alias("start_ts"),
        F.max("start_key").alias("start_key"),
        F.max_by("end_ts", "end_key").alias("end_ts"),
        F.max("end_key").alias("end_key"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.sum("n_events").alias("n_events"),
        *more,
    )


def write_partials(events: DataFrame, tag: str, table: str) -> None:
    partials = partial_states(events).withColumn("batch_tag", F.lit(tag)).write.mode("overwrite")
    partials.option("partitionOverwriteMode", "dynamic").partitionBy("batch_tag").parquet(table)


def compact_partials(spark: SparkSession, table: str, keep: str, limit: int = COMPACT_PARTITIONS) -> None:
    """Merge every partition except ``keep`` into one, once there are more than ``limit``.

    Maintenance for a stopped stream: the table is deleted before it is written
    anew, so keep a copy of it until this has ended."""
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(table)
    n = parts.select("batch_tag").distinct().count()
    if n <= limit:
        return
    older = merge_partials(parts.filter(F.col("batch_tag") != keep)).withColumn("batch_tag", F.lit(COMPACTED))
    current = parts.filter(F.col("batch_tag") == keep)
    both = cut_lineage(older.unionByName(current.select(*older.columns)))
    both.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_tag").parquet(table)


def read_state(spark: SparkSession, table: str) -> DataFrame:
    m = merge_partials(spark.read.schema(PARTIAL_SCHEMA).parquet(table))
    return m.select(
        "run_id", "w.*", "start_ts", "end_ts", "last_event_ts", F.col("n_events").cast("bigint")
    ).select(*RS.RUN_STATE_COLUMNS)

"""Streaming run-activity tables: arrival delays, windowed counts, sessions.

Each micro-batch first appends its not-yet-seen events to an event table
partitioned by event day (a replayed batch finds its events already there
and appends nothing), then recomputes the result keys its events touch,
from the stored events of the affected days, and replaces them. The keys
come from the whole batch, not only from the newly stored events, so a
batch replayed after a failure between the two writes still completes the
second one. Distinct counts and sessions, which Spark's streaming
aggregation cannot keep exactly, stay exact this way, and no event is ever
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import activity as A
from pipescope.session import cut_lineage
from pipescope.sources.sinks import path_exists, read_upserted, replace_partitions, stored_rows, upsert
from pipescope.streaming.ingest import _run, read_stream

EVENT_SCHEMA = "job_event_id bigint, run_id string, app_name string, status string, event_ts timestamp, ingest_ts timestamp, day date"


def append_new_events(batch: DataFrame, events_table: str) -> None:
    """Append events of ``batch`` not stored yet, each once.

    One shuffle, by day and event, both finds repeated events and lays out the files: a
    busy day is dealt over several tasks, quiet ones share one."""
    spark, key = batch.sparkSession, ["day", "job_event_id"]
    b = batch.select("job_event_id", "run_id", "app_name", "status", "event_ts", "ingest_ts", F.to_date("event_ts").alias("day"))
    if path_exists(spark, events_table):
        old = spark.read.schema(EVENT_SCHEMA).parquet(events_table).join(
            b.select("day").distinct(), "day", "left_semi"
        )
        b = b.join(old.select(*key), key, "left_anti")
    # Appending while reading the same table is safe: the files read are listed before any is added.
    b.repartitionByRange(*key).dropDuplicates(key).write.mode("append").partitionBy("day").parquet(events_table)


def stored_events(spark: SparkSession, events_table: str, days: DataFrame) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(events_table).join(days, "day", "left_semi")


LATE_SCHEMA = "app_name string, day date, n_events bigint, n_late bigint, max_delay_s bigint"
LATE_KEY = ["app_name", "day"]


def late_events(spark: SparkSession, root: str, out: str, events_table: str, checkpoint: str, once: bool = True):
    src = read_stream(spark, root, "job_runs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, events_table)
        seen = batch.select("app_name", F.to_date("event_ts").alias("day"))
        keys = cut_lineage(seen.distinct())
        ev = stored_events(spark, events_table, keys.select("day").distinct())
        res = A.late_events(ev).join(keys, ["app_name", "day"], "left_semi")
        upsert(res, out, LATE_KEY, ["n_events"], schema=LATE_SCHEMA)

    return _run(src, sink, checkpoint, "append", once)


RUN_COUNT_SCHEMA = (
    "width string, window_start timestamp, app_name string, status string, n_events bigint, n_runs bigint, day date, version bigint"
)


def run_counts(spark: SparkSession, root: str, out: str, events_table: str, checkpoint: str, once: bool = True):
    """Window counts kept current by counting the days anew on which a batch touches
    windows. Each batch writes a new version of these days and deletes nothing, as with
    sessions below, so reading needs no merge of single counts."""
    src = read_stream(spark, root, "job_runs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, events_table)
        touched = cut_lineage(batch.select(F.explode(A.window_days()).alias("day")).where("day IS NOT NULL").distinct())
        version = next_version(spark, out, RUN_COUNT_SCHEMA)
        ev = stored_events(spark, events_table, touched.unionByName(touched.select(F.date_add("day", 1).alias("day"))).distinct())
        fresh = A.daily_run_counts(ev).join(F.broadcast(touched), "day", "left_semi")
        fresh.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").partitionBy("day", "version").parquet(out)

    return _run(src, sink, checkpoint, "append", once)


SESSION_SCHEMA = (
    "app_name string, session_start timestamp, session_end timestamp, n_events bigint, n_failed bigint, day date, version bigint"
)
SESSION_COLUMNS = ["app_name", "session_start", "session_end", "n_events", "n_failed"]


def next_version(spark: SparkSession, out: str, schema: str) -> int:
    if not path_exists(spark, out):
        return 0
    return 1 + (spark.read.schema(schema).parquet(out).agg(F.max("version")).first()[0] or 0)


def newest_days(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest version of each day's rows."""
    stored = spark.read.schema(schema).parquet(out)
    newest = cut_lineage(stored.groupBy("day").agg(F.max("version").alias("version")))
    return stored_rows(stored.join(F.broadcast(newest), ["day", "version"], "left_semi"), ["day", "version"])


def run_sessions(spark: SparkSession, root: str, out: str, events_table: str, checkpoint: str, once: bool = True):
    """Activity sessions kept current by rebuilding only the region a batch touches.

    Per application the batch's events span [lo, hi]. Stored sessions that
    overlap [lo - gap, hi + gap] may merge with them; the region is widened
    to those sessions, its stored events are sessionised again, and the old
    sessions of the region are replaced by the new ones. Sessions outside
    the region are separated from it by more than a gap and cannot change.
    The table is partitioned by the day a session starts and a version. A batch
    writes a new version of the days it touches and deletes nothing, so a run that
    stops half-way leaves the earlier version whole.
    """
    src = read_stream(spark, root, "job_runs")
    gap = F.make_dt_interval(mins=F.lit(A.SESSION_GAP_MINUTES))

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, events_table)
        span = cut_lineage(
            batch.groupBy("app_name").agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi"))
        )
        exists, version = path_exists(spark, out), next_version(spark, out, SESSION_SCHEMA)
        if exists:
            old = newest_days(spark, out, SESSION_SCHEMA).select(*SESSION_COLUMNS, "day")
            hit = old.join(span, "app_name").filter(
                (F.col("session_start") <= F.col("hi") + gap) & (F.col("session_end") >= F.col("lo"))
            ).select("app_name", "session_start", "session_end", "day")
            hit = cut_lineage(hit)
            bounds = hit.groupBy("app_name").agg(F.min("session_start").alias("s0"), F.max("session_end").alias("e0"))
            region = span.join(bounds, "app_name", "left").select(
                "app_name",
                F.least("lo", F.coalesce("s0", "lo")).alias("r_lo"),
                F.greatest("hi", F.coalesce(F.col("e0") - gap, F.col("hi"))).alias("r_hi"),
            )
        else:
            region = span.select("app_name", F.col("lo").alias("r_lo"), F.col("hi").alias("r_hi"))
        region = cut_lineage(region)
        days = region.select(F.explode(F.sequence(F.to_date("r_lo"), F.to_date("r_hi"))).alias("day")).distinct()
        ev = stored_events(spark, events_table, days).join(region, "app_name").filter(
            (F.col("event_ts") >= F.col("r_lo")) & (F.col("event_ts") <= F.col("r_hi"))
        )
        fresh = A.run_sessions(ev).withColumn("day", F.to_date("session_start"))
        touched_days = None
        if exists:
            fresh = cut_lineage(fresh)
            touched_days = fresh.select("day").unionByName(hit.select("day")).distinct()
            keep = old.join(touched_days, "day", "left_semi").join(
                hit.select("app_name", "session_start"), ["app_name", "session_start"], "left_anti"
            )
            fresh = keep.unionByName(fresh)
        # A session that now starts on another day may leave its old day without any.
        numbered = lambda df: df if df is None else df.withColumn("version", F.lit(version).cast("bigint"))
        replace_partitions(numbered(cut_lineage(fresh)), out, ["day", "version"], numbered(touched_days))

    return _run(src, sink, checkpoint, "append", once)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    return newest_days(spark, out, SESSION_SCHEMA).select(*SESSION_COLUMNS)


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, LATE_SCHEMA, LATE_KEY, ["n_events"])


def read_run_counts(spark: SparkSession, path: str) -> DataFrame:
    return A.with_window_end(newest_days(spark, path, RUN_COUNT_SCHEMA))

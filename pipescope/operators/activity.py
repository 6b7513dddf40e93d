"""Run activity over event time: arrival delays, windowed counts, sessions.

Input is de-duplicated run events (``job_runs`` rows, each job_event_id
once). These are the batch forms; ``streaming.activity`` keeps the same
tables current from a stream by recomputing only the keys a micro-batch
touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.sources.runs import clean_status

LATE_SECONDS = 3600
SESSION_GAP_MINUTES = 30
# Events whose windows one task counts: each has five, and their distinct runs are held.
EVENTS_A_TASK = 100_000


def delay_seconds() -> F.Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)


def late_events(events: DataFrame) -> DataFrame:
    """Per (application, UTC day of event time): events, late ones, worst delay."""
    e = events.withColumn("delay", delay_seconds()).withColumn("day", F.to_date("event_ts"))
    return e.groupBy("app_name", "day").agg(
        F.count("*").alias("n_events"),
        F.sum((F.col("delay") > LATE_SECONDS).cast("bigint")).alias("n_late"),
        F.floor(F.max("delay")).cast("bigint").alias("max_delay_s"),
    )


def event_windows(events: DataFrame, *keep: str) -> DataFrame:
    """Each event with the windows it falls in: one hourly, four 1h/15m sliding."""
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 900) * 900)
    window = lambda width, start: F.struct(F.lit(width).alias("width"), start.alias("window_start"))
    sliding = [window("1h/15m", quarter - F.make_dt_interval(mins=F.lit(15 * k))) for k in range(4)]
    windows = F.array(window("1h", F.date_trunc("hour", "event_ts")), *sliding)
    return events.select("app_name", "status", "run_id", *keep, F.inline(windows))


def window_days() -> F.Column:
    """The days on which windows around an event start: its own, and the day before for
    an event in the first 45 minutes."""
    return F.array_distinct(F.array(F.to_date("event_ts"), F.to_date(F.col("event_ts") - F.make_dt_interval(mins=F.lit(45)))))


def daily_run_counts(events: DataFrame) -> DataFrame:
    """Events and distinct runs per window, with the ``day`` on which the window starts.

    Windows are nearly as many as events, times five. So events are brought together by
    day, application and status first, and unfold to their windows where they are counted."""
    part = ["day", "app_name", "status"]
    e = events.select("app_name", clean_status(F.col("status")).alias("status"), "run_id", "event_ts", F.explode(window_days()).alias("day"))
    e = e.repartitionByRange(1 + events.count() // EVENTS_A_TASK, *part)
    w = event_windows(e, "day").where(F.to_date("window_start").eqNullSafe(F.col("day")))
    return w.groupBy(*part, "width", "window_start").agg(F.count("*").alias("n_events"), F.count_distinct("run_id").alias("n_runs"))


def run_counts(events: DataFrame) -> DataFrame:
    return with_window_end(daily_run_counts(events))


def with_window_end(counts: DataFrame) -> DataFrame:
    return counts.select(
        "width", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "app_name", "status", "n_events", "n_runs",
    )


def run_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions per application, split by quiet gaps over ``gap_minutes``.

    Two levels so that one busy application never sorts in one task: first
    sessions within each (application, hour), then the few per-hour pieces of
    an application are chained, merging pieces less than a gap apart.
    """
    gap = gap_minutes * 60 * 1_000_000
    e = events.select(
        "app_name", "event_ts", (F.upper(F.trim("status")) == "FAILED").cast("bigint").alias("failed")
    ).withColumn("t", F.unix_micros("event_ts")).withColumn("hour", F.date_trunc("hour", "event_ts"))
    w1 = Window.partitionBy("app_name", "hour").orderBy("t")
    prev = F.lag("t").over(w1)
    e = e.withColumn("new", (prev.isNull() | (F.col("t") - prev > gap)).cast("int"))
    e = e.withColumn("piece", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = e.groupBy("app_name", "hour", "piece").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("n"), F.sum("failed").alias("f")
    )
    w2 = Window.partitionBy("app_name").orderBy("first", "last")
    before = F.max("last").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("new", (before.isNull() | (F.col("first") - before > gap)).cast("int"))
    pieces = pieces.withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    s = pieces.groupBy("app_name", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_events"), F.sum("f").alias("n_failed")
    )
    return s.select(
        "app_name",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros(F.col("last") + gap).alias("session_end"),
        F.col("n_events").cast("bigint"),
        F.col("n_failed").cast("bigint"),
    )

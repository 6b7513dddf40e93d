"""Series of failed runs in a row, kept current while run events stream in.

Whether a run continues a series depends on the runs before and after it, and events
arrive late, so a series may grow, split, join another one or vanish. Therefore not
the series are stored, but mergeable summaries: for each application and day, how many
runs succeeded and which series stand before, between and after them. A batch renews
only the days that its runs leave or enter; reading joins what touches across days.

Everything is an append log merged on read, and versions follow from the data (the
number of events known), so a repeated batch changes nothing:

* ``events``, ``partials``: run state, as kept by ``eventlog``;
* ``finished``: per application, day and run, the run's place and outcome. A run that
  moves to another day leaves an empty row behind;
* ``days``: the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipescope.session import cut_lineage, join_checked
from pipescope.sources.sinks import latest_per_key, read_upserted, upsert
from pipescope.streaming import eventlog as EL
from pipescope.streaming.ingest import _run, read_stream

# Runs of which one task makes summaries. Several sorts hold them at once, and shuffled
# runs are so small that too many would be put into one task.
RUNS_A_TASK = 100_000
APP = ["project_id", "profile", "app_name"]
APP_DAY = [*APP, "day"]
FINISHED_SCHEMA = (
    "project_id bigint, profile string, app_name string, run_id string, version bigint, last_event_ts timestamp, "
    "failed boolean, day date"
)
PLACE = "struct<last_event_ts:timestamp, run_id:string>"
DAY_SCHEMA = (
    "project_id bigint, profile string, app_name string, day date, version bigint, n_succeeded bigint, "
    f"series array<struct<after:bigint, n:bigint, first:{PLACE}, last:{PLACE}>>"
)


def places(states: DataFrame) -> DataFrame:
    """Where each run stands: its application, day and outcome (null if it does not count)."""
    status = F.col("w.status")
    failed = F.when((F.col("w.kind") == "W") & status.isin("SUCCEEDED", "FAILED", "KILLED"), status != "SUCCEEDED")
    return states.select(
        *[F.col(f"w.{c}").alias(c) for c in APP], F.to_date("last_event_ts").alias("day"), "run_id",
        F.col("n_events").alias("version"), "last_event_ts", failed.alias("failed"),
    )


def moved_runs(partials: DataFrame, tag: str) -> DataFrame:
    """New rows of the ``finished`` log for the runs that the batch ``tag`` changed."""
    earlier = F.col("batch_tag") != tag
    touched, others = partials.where(~earlier), partials.where(earlier)
    if not others.isEmpty():
        touched = touched.unionByName(join_checked(others, touched.select("run_id"), "run_id", "left_semi"))
    # One grouping tells where each run stands now and where it stood before the batch.
    runs = cut_lineage(EL.merge_partials(
        touched, F.max_by("w", F.when(earlier, F.col("w_key"))).alias("old_w"), F.max(F.when(earlier, F.col("last_event_ts"))).alias("old_ts")
    ))
    app_day = lambda w, ts: F.struct(*[F.col(f"{w}.{c}") for c in APP], F.to_date(ts))
    left = runs.where(F.col("old_ts").isNotNull() & ~app_day("old_w", "old_ts").eqNullSafe(app_day("w", "last_event_ts")))
    before = places(left.withColumns({"w": F.col("old_w"), "last_event_ts": F.col("old_ts")})).drop("last_event_ts", "failed")
    return places(runs).unionByName(before, allowMissingColumns=True)


def day_summaries(finished: DataFrame, least: int) -> DataFrame:
    """One row per application and day from all rows of the log on these days. Series
    that successes enclose are kept from ``least`` runs on, those at an edge always.

    Versions of runs only rise, so their sum tells which summary of a day is newer."""
    finished = finished.repartition(1 + finished.count() // RUNS_A_TASK, *APP_DAY)
    runs = latest_per_key(finished, [*APP_DAY, "run_id"], ["version"])
    order = Window.partitionBy(*APP_DAY).orderBy("last_event_ts", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct("last_event_ts", "run_id")
    runs = runs.withColumn("after", F.count_if(~F.col("failed")).over(order))
    series = runs.groupBy(*APP_DAY, "after").agg(
        F.sum("version").alias("version"), F.count_if("failed").alias("n"),
        F.min(F.when(F.col("failed"), place)).alias("first"), F.max(F.when(F.col("failed"), place)).alias("last"),
    )
    series = series.withColumn("n_succeeded", F.max("after").over(Window.partitionBy(*APP_DAY)))
    at_edge = (F.col("after") == 0) | (F.col("after") == F.col("n_succeeded"))
    kept = (F.col("n") >= least) | (at_edge & (F.col("n") > 0))
    return series.groupBy(*APP_DAY, "n_succeeded").agg(
        F.sum("version").alias("version"), F.collect_list(F.when(kept, F.struct("after", "n", "first", "last"))).alias("series")
    )


def failure_streaks(spark: SparkSession, root: str, table: str, checkpoint: str, n: int = 3, once: bool = True):
    """job_runs stream -> summaries from which ``read_streaks`` gives series of ``n`` runs or more."""
    src = read_stream(spark, root, "job_runs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = EL.batch_tag(checkpoint, batch_id)
        owned = EL.store_events(batch, tag, f"{table}/events")
        EL.write_partials(owned, tag, f"{table}/partials")
        partials = spark.read.schema(EL.PARTIAL_SCHEMA).parquet(f"{table}/partials")
        if partials.where(F.col("batch_tag") == tag).isEmpty():
            return
        moved = moved_runs(partials, tag)
        moved.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{table}/finished")
        touched = cut_lineage(moved.select(*APP_DAY).distinct())
        log = spark.read.schema(FINISHED_SCHEMA).parquet(f"{table}/finished")
        on_days = log.join(F.broadcast(touched.select("day").distinct()), "day", "left_semi")
        upsert(day_summaries(join_checked(on_days, touched, APP_DAY, "left_semi"), n), f"{table}/days", APP_DAY, ["version"])

    return _run(src, sink, checkpoint, "append", once)


def read_streaks(spark: SparkSession, table: str, n: int = 3) -> DataFrame:
    """One row per series of at least ``n`` failed runs, over all days."""
    days = read_upserted(spark, f"{table}/days", DAY_SCHEMA, APP_DAY, ["version"])
    return joined_streaks(days, n)


def joined_streaks(days: DataFrame, n: int) -> DataFrame:
    """Series within days, and those at the edges of days joined with what goes on there.

    A success ends whatever came before it. So per application the edges are numbered by
    how many days with a success lie before them, over two rows a day at most."""
    last = F.col("n_succeeded")
    edge = lambda after: F.get(F.filter("series", lambda s: s["after"] == after), 0)
    parts = F.when(last == 0, F.array(F.struct(F.lit(0).alias("ends"), edge(F.lit(0)).alias("s")))).otherwise(
        F.array(F.struct(F.lit(0).alias("ends"), edge(F.lit(0)).alias("s")), F.struct(F.lit(1).alias("ends"), edge(last).alias("s")))
    )
    edges = days.select(*APP_DAY, F.posexplode(parts).alias("part", "p"))
    along = Window.partitionBy(*APP).orderBy("day", "part").rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.withColumn("number", F.sum("p.ends").over(along))
    merged = edges.groupBy(*APP, "number").agg(F.sum("p.s.n").alias("n"), F.min("p.s.first").alias("first"), F.max("p.s.last").alias("last"))
    merged = merged.withColumn("open", F.col("number") == F.max("number").over(Window.partitionBy(*APP))).drop("number")
    within = days.select(*APP, F.explode(F.filter("series", lambda s: (s["after"] > 0) & (s["after"] < last))).alias("s"))
    within = within.select(*APP, "s.n", "s.first", "s.last", F.lit(False).alias("open"))
    return merged.unionByName(within).where(F.col("n") >= n).select(
        F.col("first.run_id").alias("first_run_id"), *APP, F.col("last.run_id").alias("last_run_id"), F.col("n").alias("n_runs"),
        F.col("first.last_event_ts").alias("streak_start"), F.col("last.last_event_ts").alias("streak_end"), "open",
    )

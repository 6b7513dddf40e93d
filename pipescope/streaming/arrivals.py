"""Match planned coordinator actions with dataset files arriving in storage.

The needed instances of every recorded coordinator action are derived once
(a static table: the action's nominal time, the input events of its
coordinator at the project's main snapshot, the dataset instances those
events name). The storage listing is read as a stream; each micro-batch
keeps only the done flags (or instance folders) some action waits for, and
upserts the earliest arrival per path into an arrivals table. Because the
upsert keeps a minimum, a replayed micro-batch changes nothing.

The report joins needed instances with arrivals: 'arrived' when the flag
was there before the coordinator's timeout had passed since the nominal
time, 'timed_out' when it came later or that time is over, else 'waiting'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.functions.paths import normalise_path
from pipescope.operators import schedule as S
from pipescope.plans.compile import Project
from pipescope.sources import runs as RS
from pipescope.sources.sinks import path_exists, read_upserted, upsert
from pipescope.sources.snapshots import FILE_KEY
from pipescope.streaming.ingest import _run, read_stream

ARRIVAL_SCHEMA = "wait_path string, arrived_ts timestamp, neg_ts bigint"


def needed_by_actions(spark: SparkSession, root: str, mains: DataFrame) -> DataFrame:
    """(action_id, event_name, instance_ts, wait_path, nominal_ts, timeout_min) of recorded actions."""
    p = Project(spark, root, only=mains)
    coords = p.coordinators.filter(F.col("name").isNotNull())
    coords = coords.groupBy("project_id", "name").agg(
        F.min_by(F.struct(*FILE_KEY, "timeout"), F.col("path")).alias("c")
    ).select("project_id", F.col("name").alias("app_name"), "c.commit_id", "c.path", "c.timeout")
    actions = RS.action_state(p.tables.coord_actions, ["project_id", "app_name", "nominal_ts"])
    a = actions.join(coords, ["project_id", "app_name"])
    need = S.needed_instances(
        a.select(*FILE_KEY, "action_id", "nominal_ts"), S.instance_windows(p.inputs, p.linked_events), key=("action_id",)
    )
    link = p.linked_events.filter(F.col("kind") == "in").select(*FILE_KEY, "event_name", "uri", "done_flag").dropDuplicates(
        [*FILE_KEY, "event_name"]
    )
    need = need.join(link, [*FILE_KEY, "event_name"])
    folder = S.expand_uri(F.col("uri"), F.col("instance_ts"))
    flag = S.done_path(folder, F.col("done_flag"))
    timeout = F.regexp_replace("timeout", r"^\s+|\s+$", "").try_cast("int")
    return need.join(a.select("action_id", "nominal_ts", "timeout"), "action_id").select(
        "action_id", "event_name", "instance_ts", F.coalesce(flag, folder).alias("wait_path"), "nominal_ts",
        F.when(timeout > 0, timeout).alias("timeout_min"),
    ).filter(F.col("wait_path").isNotNull())


def stream_arrivals(spark: SparkSession, root: str, needed: DataFrame, table: str, checkpoint: str, once: bool = True):
    listing = read_stream(spark, root, "storage_listing")
    waited = needed.select("wait_path").distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(normalise_path("path").alias("wait_path"), "modified_ts").join(waited, "wait_path", "left_semi")
        first = seen.groupBy("wait_path").agg(F.min("modified_ts").alias("arrived_ts"))
        upsert(first.withColumn("neg_ts", -F.unix_micros("arrived_ts")), table, ["wait_path"], ["neg_ts"],
               schema=ARRIVAL_SCHEMA)

    return _run(listing, sink, checkpoint, "append", once)


def match_report(spark: SparkSession, needed: DataFrame, table: str, now: Column) -> DataFrame:
    if path_exists(spark, table):
        arrivals = read_upserted(spark, table, ARRIVAL_SCHEMA, ["wait_path"], ["neg_ts"]).drop("neg_ts")
    else:
        arrivals = spark.createDataFrame([], "wait_path string, arrived_ts timestamp")
    j = needed.join(arrivals, "wait_path", "left")
    deadline = F.col("nominal_ts") + F.make_dt_interval(mins=F.col("timeout_min"))
    state = (
        F.when(F.coalesce(F.col("arrived_ts") > deadline, F.lit(False)), F.lit("timed_out"))
        .when(F.col("arrived_ts").isNotNull(), F.lit("arrived"))
        .when(F.col("timeout_min").isNotNull() & (now > deadline), F.lit("timed_out"))
        .otherwise(F.lit("waiting"))
    )
    return j.select("action_id", "event_name", "instance_ts", "wait_path", "nominal_ts", "timeout_min", "arrived_ts",
                    state.alias("state"))

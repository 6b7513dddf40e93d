"""Restartable streaming ingest of the scheduler feeds and the ref move log.

Every job reads its source with ``readStream`` and keeps its progress in a
checkpoint folder, so a restart resumes where it stopped. No job keeps
state in a state store: redelivered run events are recognised against the
event log's stored days (``eventlog``), so no row is ever discarded as late,
which the feeds need because events can arrive days late, and nothing grows
in memory with the history.

Action and ref results go to keyed tables through ``sinks.upsert``, whose
per-key maximum makes a replayed micro-batch harmless; run state is kept as
per-batch partial aggregates that a replay overwrites. Restarts lose nothing
and apply nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.session import ensure_utc
from pipescope.sources import refs as R
from pipescope.sources import runs as RS
from pipescope.sources.sinks import is_folder, read_upserted, upsert
from pipescope.streaming import eventlog as EL


# keys of the state tables and the columns whose maximum wins per key
ACTION_KEY, ACTION_RANK = ["action_id"], ["last_modified_ts", "_t"]
ACTION_TABLE_SCHEMA = RS.ACTION_SCHEMA + ", _t int"
REF_RANK = ["moved_ts", "move_id"]


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream the Parquet table ``<root>/<table>.parquet`` (a file or a folder)."""
    ensure_utc(spark)
    path = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _run(stream: DataFrame, sink, checkpoint: str, mode: str, once: bool):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def run_state_ingest(spark: SparkSession, root: str, table: str, checkpoint: str, once: bool = True):
    """job_runs stream -> run state per run_id, restartable, with no state store.

    ``table`` holds two folders: ``events`` (each event once, by day) and
    ``partials`` (mergeable run state per micro-batch); see ``eventlog``.
    """
    src = read_stream(spark, root, "job_runs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = EL.batch_tag(checkpoint, batch_id)
        owned = EL.store_events(batch, tag, f"{table}/events")
        EL.write_partials(owned, tag, f"{table}/partials")

    return _run(src, sink, checkpoint, "append", once)


def action_state_ingest(spark: SparkSession, root: str, table: str, checkpoint: str, once: bool = True):
    """coord_actions stream -> action state table keyed by action_id."""
    a = read_stream(spark, root, "coord_actions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = RS.action_state(batch)
        terminal = F.col("status").isin(*RS.TERMINAL_ACTION).cast("int")
        upsert(latest.withColumn("_t", terminal), table, ACTION_KEY, ACTION_RANK, schema=ACTION_TABLE_SCHEMA)

    return _run(a, sink, checkpoint, "append", once)


def refs_upsert(spark: SparkSession, root: str, table: str, checkpoint: str, once: bool = True):
    """ref_moves stream -> refs table keyed by (project_id, ref_name)."""
    moves = read_stream(spark, root, "ref_moves")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(R.ref_updates(batch), table, R.REF_KEY, REF_RANK, schema=R.REFS_SCHEMA)

    return _run(moves, sink, checkpoint, "append", once)


def dedup_run_events(spark: SparkSession, root: str, table: str, checkpoint: str, once: bool = True):
    """job_runs stream -> each event once in a log partitioned by event day.

    Redelivered events are recognised against the stored days they fall on,
    not against a state store, so nothing grows without bound in memory and
    no late event is ever dropped.
    """
    src = read_stream(spark, root, "job_runs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        EL.store_events(batch, EL.batch_tag(checkpoint, batch_id), table)

    return _run(src, sink, checkpoint, "append", once)


def read_run_events(spark: SparkSession, table: str) -> DataFrame:
    return EL.read_log(spark, table).drop("batch_tag", "day")


def read_run_state(spark: SparkSession, table: str) -> DataFrame:
    return EL.read_state(spark, f"{table}/partials")


def read_action_state(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, ACTION_TABLE_SCHEMA, ACTION_KEY, ACTION_RANK).drop("_t")


def read_refs(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, R.REFS_SCHEMA, R.REF_KEY, REF_RANK).drop("move_id")

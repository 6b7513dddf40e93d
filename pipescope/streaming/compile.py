"""Compile project snapshots as their files arrive in a stream.

Each micro-batch of ``tree_files`` rows names the snapshots it touches. Its rows
are appended to a files table, which nothing ever rewrites (a file that arrives
again is told by its file_id); the snapshots are then compiled whole from that
table and their partitions of the entity and error tables are replaced. A
snapshot whose files arrive over several batches is therefore recompiled each
time and always ends up complete. A run that stops while it replaces a partition
loses nothing: the batch is repeated, and all it needs is in the files table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import lineage as G
from pipescope.plans.compile import Project
from pipescope.plans.configure import Templates
from pipescope.plans.release import error_union
from pipescope.session import cut_lineage
from pipescope.sources.sinks import replace_partitions, stored_rows
from pipescope.sources.snapshots import SNAPSHOT_KEY, tree_snapshot
from pipescope.streaming.ingest import _run, read_stream

RAW_SCHEMA = "file_id bigint, path string, content string, size_bytes bigint, project_id bigint, commit_id string"
ERROR_SCHEMA = (
    "profile string, name string, severity string, path string, message string, project_id bigint, commit_id string"
)


def compile_batch(spark: SparkSession, root: str, batch: DataFrame, out: str) -> None:
    touched = cut_lineage(batch.select(*SNAPSHOT_KEY).distinct())
    rows = batch.select("file_id", "path", "content", "size_bytes", *SNAPSHOT_KEY).hint("rebalance", *SNAPSHOT_KEY)
    rows.write.mode("append").partitionBy(*SNAPSHOT_KEY).parquet(f"{out}/files")
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{out}/files").join(touched, SNAPSHOT_KEY, "left_semi")
    snapshot = tree_snapshot(cut_lineage(stored.dropDuplicates(["file_id"])))
    p = Project(spark, root, snapshot=snapshot)
    t = Templates(spark, root, project=p)
    errors = error_union(p, t).join(touched, SNAPSHOT_KEY, "left_semi")
    replace_partitions(errors, f"{out}/errors", SNAPSHOT_KEY, touched)
    replace_partitions(p.coordinators, f"{out}/coordinators", SNAPSHOT_KEY, touched)
    replace_partitions(G.lineage_edges(p.linked_events), f"{out}/lineage_edges", SNAPSHOT_KEY, touched)


def stream_compile(spark: SparkSession, root: str, out: str, checkpoint: str, once: bool = True):
    files = read_stream(spark, root, "tree_files")

    def sink(batch: DataFrame, batch_id: int) -> None:
        compile_batch(spark, root, batch, out)

    return _run(files, sink, checkpoint, "append", once)


def read_errors(spark: SparkSession, out: str) -> DataFrame:
    return stored_rows(spark.read.schema(ERROR_SCHEMA).parquet(f"{out}/errors"), SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "profile", "name", "severity", "path", "message"
    )

"""Streaming jobs: the stream result equals the batch result, and replaying
the same input (a restart from an empty checkpoint) changes nothing."""

from __future__ import annotations

import os
import tempfile

from pipescope.plans import compile as C
from pipescope.sources import runs as RS
from pipescope.streaming import ingest as SI

from table_rows import rows_of


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="pipescope-stream-"), name)


def test_run_state_stream_equals_batch_and_survives_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    table, ckpt = _fresh("runs"), _fresh("ckpt")
    SI.run_state_ingest(spark, root, table, ckpt)
    SI.run_state_ingest(spark, root, table, ckpt)  # restart: nothing new, nothing twice
    streamed = rows_of(SI.read_run_state(spark, table).collect())
    batch = rows_of(RS.run_state(spark.read.parquet(f"{root}/job_runs.parquet")).collect())
    assert streamed == batch


def test_snapshot_rerun_replaces_same_partitions(spark, data_dir):
    root = f"{data_dir}/odd"
    target = _fresh("snapshots")
    first = rows_of(C.tree_snapshot_ingest(spark, root, target).collect())
    again = rows_of(C.tree_snapshot_ingest(spark, root, target).collect())
    assert first == again
    assert all(not any(seg.startswith(".") for seg in r[2].split("/")) for r in first)


def _feed_in_parts(spark, data_dir, parts=3):
    """A source folder that receives the odd run log in ``parts`` files, in arrival order."""
    import numpy as np
    import pandas as pd

    runs = pd.read_parquet(f"{data_dir}/odd/job_runs.parquet").sort_values(["ingest_ts", "job_event_id"])
    root = tempfile.mkdtemp(prefix="pipescope-feed-")
    folder = os.path.join(root, "job_runs.parquet")
    os.makedirs(folder)
    chunks = np.array_split(np.arange(len(runs)), parts)

    def add(i):
        runs.iloc[chunks[i]].to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
        return spark.read.parquet(folder)

    return root, add


def test_sessions_and_counts_stay_exact_over_several_batches(spark, data_dir):
    from pipescope.operators import activity as A
    from pipescope.streaming import activity as SA

    root, add = _feed_in_parts(spark, data_dir)
    out, counts, ev1, ev2 = _fresh("sessions"), _fresh("counts"), _fresh("ev1"), _fresh("ev2")
    ck1, ck2 = _fresh("ck1"), _fresh("ck2")
    for i in range(3):
        so_far = add(i).dropDuplicates(["job_event_id"])
        SA.run_sessions(spark, root, out, ev1, ck1)
        SA.run_counts(spark, root, counts, ev2, ck2)
        assert rows_of(SA.read_sessions(spark, out).collect()) == rows_of(A.run_sessions(so_far).collect())
        assert rows_of(SA.read_run_counts(spark, counts).collect()) == rows_of(
            A.run_counts(so_far).collect()
        )


def test_upsert_keeps_the_highest_rank_across_appends_and_compaction(spark):
    from pipescope.sources.sinks import data_files, read_upserted, upsert

    table = _fresh("keyed")
    schema = "k string, v bigint, note string"
    batches = [
        [("a", 1, "a1"), ("b", 5, "b5")],
        [("a", 3, "a3"), ("a", 2, "a2")],
        [("b", 4, "b4"), ("c", 0, None)],
        [("a", 3, "a3")],  # a replayed row
    ]
    for rows in batches:
        upsert(spark.createDataFrame(rows, schema), table, ["k"], ["v"], schema=schema, compact_files=3)
    got = sorted(tuple(r) for r in read_upserted(spark, table, schema, ["k"], ["v"]).collect())
    assert got == [("a", 3, "a3"), ("b", 5, "b5"), ("c", 0, None)]
    assert data_files(spark, table) <= 3 + 8


def test_run_state_over_several_batches_with_compaction(spark, data_dir, monkeypatch):
    from pipescope.streaming import eventlog as EL

    monkeypatch.setattr(EL, "COMPACT_PARTITIONS", 1)
    root, add = _feed_in_parts(spark, data_dir)
    table, ckpt, dedup, ckpt2 = _fresh("runs"), _fresh("ckpt"), _fresh("dedup"), _fresh("ckpt2")
    for i in range(3):
        so_far = add(i)
        SI.run_state_ingest(spark, root, table, ckpt)
        SI.dedup_run_events(spark, root, dedup, ckpt2)
        assert rows_of(SI.read_run_state(spark, table).collect()) == rows_of(RS.run_state(so_far).collect())
        events = SI.read_run_events(spark, dedup)
        assert events.count() == so_far.dropDuplicates(["job_event_id"]).count()
    # a second query over the same tables (a new checkpoint) replays every event: nothing changes
    SI.run_state_ingest(spark, root, table, _fresh("ckpt-new"))
    assert rows_of(SI.read_run_state(spark, table).collect()) == rows_of(RS.run_state(so_far).collect())

"""Session settings the operators rely on.

All times in the data are UTC, and several operators format or parse times as
text, so the session time zone is pinned to UTC. Lineage cuts go to the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); a folder of our
own is only chosen when the session names none, as in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """UTC session time, and maps where a later key replaces an earlier one
    (scopes are layered with ``map_concat``)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.mapKeyDedupPolicy", None) != "LAST_WIN":
        spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one if unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or None
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="pipescope-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (never a local one): survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest row count of a side that joins may broadcast after counting it.
BROADCAST_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with ``small`` broadcast when a count proves it small, else a shuffle join.

    The count runs on ``small`` alone (typically a narrow key table), so the
    wide side is never shuffled just to find out that the other side is tiny.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (all ties broken by ``order``).

    A window ordered over the whole table would sort it in one task. Here the
    table is range-partitioned by the sort (partition i holds smaller keys
    than partition i + 1), each partition is numbered on its own, and the
    sizes of the earlier partitions (one small row per partition) are added.
    """
    s = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    # Sorted once: a second sort could split the rows differently and break the offsets.
    s = cut_lineage(s.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))))
    sizes = s.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = s.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")

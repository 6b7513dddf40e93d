"""Table sinks: keyed upserts and partition replacement on plain Parquet.

A keyed table is a log of versions merged on read: ``upsert`` appends one
row per key of each batch, and ``read_upserted`` keeps per key the row that
ranks highest (compared column by column). A write therefore costs the size
of the batch, not of the table, and because the winner is a maximum,
appending the same updates twice, or a replayed micro-batch, reads back as
the same table. Nothing rewrites a table by itself: Spark deletes what it
overwrites before it writes, so a crash in between would lose stored state.
A caller that has a copy of the table may ask ``upsert`` to compact it.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipescope.session import cut_lineage


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files directly in ``path`` (0 when it does not exist)."""
    if not path_exists(spark, path):
        return 0
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return sum(1 for s in p.getFileSystem(conf).listStatus(p) if s.getPath().getName().endswith(".parquet"))


def stored_rows(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of a partitioned table without the markers of emptied partitions."""
    return df.filter(reduce(or_, [F.col(c).isNotNull() for c in df.columns if c not in partition_cols]))


def latest_per_key(df: DataFrame, key: list[str], rank: list[str]) -> DataFrame:
    """One row per key: the highest ``rank`` (a grouped ``max_by``, partially merged map-side)."""
    cols = df.columns
    rest = [c for c in cols if c not in key]
    order = F.struct(*[F.col(c) for c in rank])
    merged = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("r"))
    return merged.select(*key, "r.*").select(*cols)


def upsert(updates: DataFrame, table: str, key: list[str], rank: list[str], schema: str | None = None,
           compact_files: int | None = None) -> None:
    """Add ``updates`` to the keyed table at ``table``; per key the row with the
    greatest ``rank`` (compared left to right) wins when read. With ``compact_files``
    the table is rewritten once it holds more files; keep a copy of it then."""
    spark = updates.sparkSession
    latest_per_key(updates, key, rank).write.mode("append").parquet(table)
    if schema is not None and compact_files is not None and data_files(spark, table) > compact_files:
        merged = cut_lineage(read_upserted(spark, table, schema, key, rank))
        merged.write.mode("overwrite").parquet(table)


def read_upserted(spark: SparkSession, table: str, schema: str, key: list[str], rank: list[str]) -> DataFrame:
    return latest_per_key(spark.read.schema(schema).parquet(table), key, rank)


def replace_groups(df: DataFrame, table: str) -> None:
    """Replace the rows of every group in ``df``; ``read_groups`` tells which columns name one.

    For tables of many small groups, where a folder for each would cost more than its rows:
    all are appended together, and the last write that holds a group wins when read."""
    spark, last = df.sparkSession, None
    if path_exists(spark, table):
        last = spark.read.schema("written string").parquet(table).agg(F.max("written")).first()[0]
    number = int(last.split("-")[0]) + 1 if last else 0
    # Of two writes at the same time one wins as a whole.
    df.withColumn("written", F.lit(f"{number:012d}-{uuid.uuid4().hex}")).write.mode("append").parquet(table)


def read_groups(spark: SparkSession, table: str, schema: str, key: list[str]) -> DataFrame:
    rows = spark.read.schema(f"{schema}, written string").parquet(table)
    newest = F.max("written").over(Window.partitionBy(*key))
    return rows.withColumn("newest", newest).where("written = newest").drop("written", "newest")


def replace_partitions(df: DataFrame, table: str, partition_cols: list[str], touched: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df``; others stay untouched.

    ``touched`` holds the keys of partitions to replace even if ``df`` has no
    row for them. Spark cannot overwrite a partition with nothing, so these
    are left with a single row of nulls, which ``stored_rows`` skips.

    The rows are rebalanced by the partition columns, so adaptive execution
    splits a large partition over several files and merges small ones.
    """
    if touched is not None:
        df = cut_lineage(df)
        emptied = touched.select(*partition_cols).distinct().join(df.select(*partition_cols).distinct(), partition_cols, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    rebalanced = df.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols)
    rebalanced.option("partitionOverwriteMode", "dynamic").parquet(table)

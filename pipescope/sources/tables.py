"""Reading the raw tables of a deployment service data set.

A data set is a folder of Parquet tables (``<root>/<table>.parquet``). Only
the columns an operator selects are read: Catalyst prunes the scan and pushes
filters into it, so nothing here selects eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipescope.session import ensure_utc

RAW_TABLES = (
    "projects",
    "commits",
    "ref_moves",
    "tree_files",
    "config_entries",
    "deploy_requests",
    "deploy_state",
    "job_runs",
    "coord_actions",
    "storage_listing",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).job_runs`` is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ensure_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

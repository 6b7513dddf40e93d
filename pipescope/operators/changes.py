"""What changed between the snapshots of a project.

Entities of both snapshots meet in one full outer join on their identity; the fields
of those present in both are compared side by side within the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.sources.snapshots import SNAPSHOT_KEY

COORDINATOR_FIELDS = (
    "name", "frequency", "start", "end", "timezone", "timeout", "concurrency", "throttle", "wpath", "version",
)
DATASET_FIELDS = ("owner_kind", "frequency", "initial_instance", "timezone", "uri", "done_flag")
IDENTITY = ["entity", "path", "name"]


def _values(fields: tuple[str, ...]) -> F.Column:
    return F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]).alias("values")


def entity_values(coordinators: DataFrame, datasets: DataFrame) -> DataFrame:
    """Coordinators (known by path) and datasets (known by path and name) with their
    fields as (field, value) pairs. Of datasets with one name in a file the last counts."""
    c = coordinators.select(*SNAPSHOT_KEY, F.lit("coordinator").alias("entity"), "path", F.lit("").alias("name"), _values(COORDINATOR_FIELDS))
    d = datasets.select(*SNAPSHOT_KEY, F.lit("dataset").alias("entity"), "path", F.coalesce("name", F.lit("")).alias("name"), "position", _values(DATASET_FIELDS))
    d = d.groupBy(*SNAPSHOT_KEY, *IDENTITY).agg(F.max_by("values", "position").alias("values"))
    return c.unionByName(d)


def snapshot_changes(entities: DataFrame, previous: DataFrame) -> DataFrame:
    """Differences of each snapshot from the one before it.

    ``previous`` has project_id, commit_id and prev_commit_id. An entity in only one of
    the two gives one row, one in both a row for each field that differs."""
    new = entities.join(previous, SNAPSHOT_KEY).withColumnRenamed("values", "new")
    before = entities.withColumnsRenamed({"commit_id": "prev_commit_id", "values": "old"})
    old = before.join(previous, ["project_id", "prev_commit_id"])
    both = old.join(new, [*SNAPSHOT_KEY, "prev_commit_id", *IDENTITY], "full")
    whole = lambda change: F.array(F.struct(F.lit("").alias("field"), F.lit(change).alias("change"), F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value")))
    pairs = F.zip_with(
        "old", "new",
        lambda o, n: F.struct(o["field"].alias("field"), F.lit("changed").alias("change"), o["value"].alias("old_value"), n["value"].alias("new_value")),
    )
    differing = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    changes = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed")).otherwise(differing)
    return both.select(*SNAPSHOT_KEY, "prev_commit_id", *IDENTITY, F.inline(changes)).select(
        *SNAPSHOT_KEY, "prev_commit_id", *IDENTITY, "field", "change", "old_value", "new_value"
    )

"""Why actions are late: the actions upstream that hold them up.

An action is stuck while it waits for data, or when it gave up waiting. Whoever should
have written the missing data holds it up, unless someone did write it. Actions and
instances form a graph that is searched from the causes downwards, so every step meets
only what is really held up, and nothing is looked at that no cause reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.session import cut_lineage

STUCK = ("WAITING", "TIMEDOUT")
INSTANCE = ["location", "instance_ts"]


def stuck_actions(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("status").isin(*STUCK))


def held_up(actions: DataFrame, reads: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Instances that stuck actions miss: who should write them, and who waits for them.

    ``actions`` has action_id and status; ``reads`` and ``writes`` have action_id,
    location and instance_ts. Only the reads of stuck actions matter."""
    waiting = reads.join(stuck_actions(actions).select("action_id"), "action_id", "left_semi")
    waiting = cut_lineage(waiting.select("action_id", *INSTANCE).distinct())
    missed = waiting.select(*INSTANCE).distinct()
    missed_writes = writes.select("action_id", *INSTANCE).join(missed, INSTANCE, "left_semi").distinct()
    writers = cut_lineage(missed_writes.join(actions, "action_id"))
    # An instance that some writer finished holds nobody up.
    there = writers.where("status = 'SUCCEEDED'").select(*INSTANCE).distinct()
    writers = writers.join(there, INSTANCE, "left_anti")
    waiting = waiting.join(writers.select(*INSTANCE).distinct(), INSTANCE, "left_semi")
    return cut_lineage(writers.withColumn("stuck", F.col("status").isin(*STUCK))), cut_lineage(waiting)


def causes(actions: DataFrame, reads: DataFrame, writes: DataFrame) -> DataFrame:
    """Per stuck action every action that is not stuck and holds it up, directly or
    through others that are stuck; ``hops`` = the least number of steps."""
    writers, waiting = held_up(actions, reads, writes)
    onward = writers.where("stuck").select(F.col("action_id").alias("by"), *INSTANCE)
    late = writers.where("NOT stuck").select(F.col("action_id").alias("cause_action_id"), *INSTANCE)
    pair, found, hops = ["cause_action_id", "action_id"], None, 0
    while True:
        hops += 1
        new = late.join(waiting, INSTANCE).select(*pair).distinct()
        if found is not None:
            new = new.join(found, pair, "left_anti")
        new = cut_lineage(new.withColumn("hops", F.lit(hops)))
        if found is not None and new.isEmpty():
            break
        found = new if found is None else found.unionByName(new)
        # What the actions just reached should have written is late as well.
        late = new.withColumnRenamed("action_id", "by").join(onward, "by").select("cause_action_id", *INSTANCE).distinct()
    status = writers.where("NOT stuck").select(F.col("action_id").alias("cause_action_id"), F.col("status").alias("cause_status")).distinct()
    return found.join(status, "cause_action_id").select("action_id", "cause_action_id", "cause_status", "hops")

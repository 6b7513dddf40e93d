"""Lineage graph of a snapshot: datasets feed coordinators, coordinators produce datasets.

Node ids: ``c:<coordinator path>`` and ``d:<dataset file>#<dataset name>``,
plus ``root`` as the parent of datasets that are read but produced by no
coordinator of the snapshot. Graph traversals are iterative frontier joins:
every hop is one join of the frontier with the edge table and an anti-join
with what was already reached, so work grows with the edges actually
crossed. The loop runs one Spark job per hop (the graph's depth, not its
size). Inputs and each hop's frontier are written to the checkpoint folder,
so plans stay small and a lost executor recomputes at most one hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.session import cut_lineage
from pipescope.sources.snapshots import SNAPSHOT_KEY

ROOT = "root"
CHECKPOINT_EVERY = 4


def coordinator_node(path: str = "path") -> F.Column:
    return F.concat(F.lit("c:"), F.col(path))


def dataset_node(path: str = "dataset_path", name: str = "dataset_name") -> F.Column:
    return F.concat(F.lit("d:"), F.col(path), F.lit("#"), F.col(name))


def lineage_edges(linked_events: DataFrame) -> DataFrame:
    ev = linked_events.filter(F.col("dataset_path").isNotNull())
    coord, ds = coordinator_node(), dataset_node()
    is_in = F.col("kind") == "in"
    edges = ev.select(
        *SNAPSHOT_KEY,
        F.when(is_in, coord).otherwise(ds).alias("child"),
        F.when(is_in, F.lit("coordinator")).otherwise(F.lit("dataset")).alias("child_kind"),
        F.when(is_in, ds).otherwise(coord).alias("parent"),
        F.when(is_in, F.lit("dataset")).otherwise(F.lit("coordinator")).alias("parent_kind"),
    ).distinct()
    read = edges.filter(F.col("parent_kind") == "dataset").select(*SNAPSHOT_KEY, F.col("parent").alias("node"))
    produced = edges.filter(F.col("child_kind") == "dataset").select(*SNAPSHOT_KEY, F.col("child").alias("node"))
    external = read.join(produced, [*SNAPSHOT_KEY, "node"], "left_anti").distinct()
    roots = external.select(
        *SNAPSHOT_KEY,
        F.col("node").alias("child"),
        F.lit("dataset").alias("child_kind"),
        F.lit(ROOT).alias("parent"),
        F.lit(ROOT).alias("parent_kind"),
    )
    return edges.unionByName(roots)


def dataset_users(linked_events: DataFrame) -> DataFrame:
    ev = linked_events.filter(F.col("dataset_path").isNotNull())
    role = F.when(F.col("kind") == "out", F.lit("producer")).otherwise(F.lit("consumer"))
    return ev.select(
        *SNAPSHOT_KEY,
        "dataset_path",
        "dataset_name",
        F.col("path").alias("coordinator_path"),
        "coordinator",
        role.alias("role"),
    ).distinct()


def external_inputs(users: DataFrame) -> DataFrame:
    key = [*SNAPSHOT_KEY, "dataset_path", "dataset_name"]
    agg = users.groupBy(*key).agg(
        F.count_distinct(F.when(F.col("role") == "consumer", F.col("coordinator_path"))).alias("n_consumers"),
        F.max((F.col("role") == "producer").cast("int")).alias("produced"),
    )
    return agg.filter((F.col("n_consumers") > 0) & (F.col("produced") == 0)).select(*key, "n_consumers")


def _hop_edges(edges: DataFrame, direction: str) -> DataFrame:
    """Edges as (src, dst) in the direction of travel."""
    if direction == "down":
        return edges.select(*SNAPSHOT_KEY, F.col("parent").alias("src"), F.col("child").alias("dst"))
    if direction == "up":
        return edges.select(*SNAPSHOT_KEY, F.col("child").alias("src"), F.col("parent").alias("dst"))
    raise ValueError(f"direction must be 'down' or 'up', not {direction!r}")


def closure(edges: DataFrame, seeds: DataFrame, direction: str = "down", max_hops: int | None = None) -> DataFrame:
    """Everything reachable from each seed in 1..max_hops hops, with the least hop count.

    ``seeds`` has the snapshot key and ``seed``. Breadth-first: the frontier
    of hop h holds only (seed, node) pairs first reached at hop h.
    """
    hop = cut_lineage(_hop_edges(edges, direction).distinct())
    frontier = cut_lineage(seeds.select(*SNAPSHOT_KEY, "seed", F.col("seed").alias("node")).distinct())
    reached = None
    h = 0
    while max_hops is None or h < max_hops:
        h += 1
        nxt = (
            frontier.join(hop.withColumnRenamed("src", "node"), [*SNAPSHOT_KEY, "node"])
            .select(*SNAPSHOT_KEY, "seed", F.col("dst").alias("node"))
            .distinct()
        )
        if reached is not None:
            nxt = nxt.join(reached.select(*SNAPSHOT_KEY, "seed", "node"), [*SNAPSHOT_KEY, "seed", "node"], "left_anti")
        nxt = cut_lineage(nxt.withColumn("hops", F.lit(h)))
        if nxt.isEmpty():
            break
        reached = nxt if reached is None else reached.unionByName(nxt)
        if h % CHECKPOINT_EVERY == 0:
            reached = cut_lineage(reached)
        frontier = nxt.select(*SNAPSHOT_KEY, "seed", "node")
    if reached is None:
        spark = edges.sparkSession
        return spark.createDataFrame([], "project_id bigint, commit_id string, seed string, node string, hops int")
    return reached.select(*SNAPSHOT_KEY, "seed", "node", F.col("hops").cast("int"))


def one_hop(edges: DataFrame, nodes: DataFrame, direction: str = "both") -> DataFrame:
    """Edges into (``in``: child in the set) or out of (``out``: parent in the set) chosen nodes."""
    sel = nodes.select(*SNAPSHOT_KEY, "node").distinct()
    e = edges.select(*SNAPSHOT_KEY, "child", "parent")
    into = e.join(sel.withColumnRenamed("node", "child"), [*SNAPSHOT_KEY, "child"], "left_semi")
    out = e.join(sel.withColumnRenamed("node", "parent"), [*SNAPSHOT_KEY, "parent"], "left_semi")
    if direction == "in":
        return into.distinct()
    if direction == "out":
        return out.distinct()
    if direction == "both":
        return into.unionByName(out).distinct()
    raise ValueError(f"direction must be 'in', 'out' or 'both', not {direction!r}")


def lineage_depth(edges: DataFrame) -> DataFrame:
    """Shortest distance of each node from ``root``; unreachable nodes get null."""
    edges = cut_lineage(edges)
    roots = edges.select(*SNAPSHOT_KEY).distinct().withColumn("seed", F.lit(ROOT))
    reach = closure(edges, roots, "down")
    nodes = (
        edges.select(*SNAPSHOT_KEY, F.col("child").alias("node"))
        .unionByName(edges.select(*SNAPSHOT_KEY, F.col("parent").alias("node")))
        .filter(F.col("node") != ROOT)
        .distinct()
    )
    depth = reach.filter(F.col("node") != ROOT).select(*SNAPSHOT_KEY, "node", F.col("hops").alias("depth"))
    return nodes.join(depth, [*SNAPSHOT_KEY, "node"], "left").select(*SNAPSHOT_KEY, "node", F.col("depth").cast("int"))


def lineage_paths(edges: DataFrame) -> DataFrame:
    """Each node that ``root`` reaches, with a shortest path from there.

    A node hangs under its smallest parent that is one step nearer to the root, which
    makes one tree. Paths are put together by doubling: each round a node takes over the
    path of the node where its own one begins, so the rounds are few even for deep trees."""
    edges = cut_lineage(edges)
    depths = lineage_depth(edges).filter(F.col("depth").isNotNull())
    roots = edges.select(*SNAPSHOT_KEY).distinct().select(*SNAPSHOT_KEY, F.lit(ROOT).alias("parent"), F.lit(0).alias("above"))
    above = depths.select(*SNAPSHOT_KEY, F.col("node").alias("parent"), F.col("depth").alias("above")).unionByName(roots)
    links = edges.select(*SNAPSHOT_KEY, "parent", F.col("child").alias("node")).join(above, [*SNAPSHOT_KEY, "parent"])
    up = links.join(depths, [*SNAPSHOT_KEY, "node"]).filter(F.col("depth") == F.col("above") + 1)
    rows = cut_lineage(up.groupBy(*SNAPSHOT_KEY, "node", "depth").agg(F.min("parent").alias("up")).withColumn("path", F.array("node")))
    while not rows.filter(F.col("up") != ROOT).isEmpty():
        head = rows.select(*SNAPSHOT_KEY, F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("head"))
        joined = rows.join(head, [*SNAPSHOT_KEY, "up"], "left")
        whole = F.when(F.col("head").isNull(), F.col("path")).otherwise(F.concat("head", "path"))
        rows = cut_lineage(joined.select(*SNAPSHOT_KEY, "node", "depth", F.coalesce("next", "up").alias("up"), whole.alias("path")))
    return rows.select(*SNAPSHOT_KEY, "node", "depth", F.concat(F.array(F.lit(ROOT)), "path").alias("path"))


def _without_fringe(e: DataFrame) -> DataFrame:
    """Edges between nodes that have both an edge in and an edge out, until all have."""
    size = e.count()
    while size:
        outs = e.select(*SNAPSHOT_KEY, F.col("src").alias("node"))
        ins = e.select(*SNAPSHOT_KEY, F.col("dst").alias("node"))
        keep = outs.join(ins, [*SNAPSHOT_KEY, "node"], "left_semi").distinct()
        kept = e.join(keep.withColumnRenamed("node", "src"), [*SNAPSHOT_KEY, "src"], "left_semi").join(
            keep.withColumnRenamed("node", "dst"), [*SNAPSHOT_KEY, "dst"], "left_semi"
        )
        e, before = cut_lineage(kept), size
        size = e.count()
        if size == before:
            break
    return e


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of nodes that all reach each other: the snapshot key, node and label (one
    node of the group). Nodes outside every circle may be left out.

    Before each step the acyclic fringe is peeled off: nodes without an incoming or an
    outgoing edge inside the remaining graph cannot lie on a cycle. On what is
    left, strongly connected components are found by colouring: each node
    takes the smallest id that reaches it (forward propagation), and the
    component of each colour root is the set of same-coloured nodes that reach
    the root (backward propagation). Every step is a join over edges; no pairs of
    nodes are ever formed.
    """
    e = edges.filter(F.col("parent") != ROOT).select(
        *SNAPSHOT_KEY, F.col("parent").alias("src"), F.col("child").alias("dst")
    ).distinct()
    e = _without_fringe(cut_lineage(e))
    spark = edges.sparkSession
    found = spark.createDataFrame([], "project_id bigint, commit_id string, node string, label string")
    while not e.isEmpty():
        nodes = e.select(*SNAPSHOT_KEY, F.col("src").alias("node")).unionByName(
            e.select(*SNAPSHOT_KEY, F.col("dst").alias("node"))
        ).distinct()
        labels = cut_lineage(nodes.withColumn("label", F.col("node")))
        while True:
            pushed = e.join(labels.withColumnRenamed("node", "src"), [*SNAPSHOT_KEY, "src"]).select(
                *SNAPSHOT_KEY, F.col("dst").alias("node"), "label"
            )
            both = labels.withColumn("old", F.col("label")).unionByName(pushed, allowMissingColumns=True)
            new = cut_lineage(both.groupBy(*SNAPSHOT_KEY, "node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
            labels = new.drop("old")
            if new.filter(F.col("label") != F.col("old")).isEmpty():
                break
        comp = cut_lineage(labels.filter(F.col("label") == F.col("node")))
        src_lab = labels.select(*SNAPSHOT_KEY, F.col("node").alias("src"), F.col("label").alias("src_label"))
        while True:
            grow = (
                e.join(comp.select(*SNAPSHOT_KEY, F.col("node").alias("dst"), "label"), [*SNAPSHOT_KEY, "dst"])
                .join(src_lab, [*SNAPSHOT_KEY, "src"])
                .filter(F.col("src_label") == F.col("label"))
                .select(*SNAPSHOT_KEY, F.col("src").alias("node"), "label")
                .join(comp, [*SNAPSHOT_KEY, "node"], "left_anti")
                .distinct()
            )
            grow = cut_lineage(grow)
            if grow.isEmpty():
                break
            comp = cut_lineage(comp.unionByName(grow))
        found = cut_lineage(found.unionByName(comp))
        e = _without_fringe(cut_lineage(
            e.join(comp.select(*SNAPSHOT_KEY, F.col("node").alias("src")), [*SNAPSHOT_KEY, "src"], "left_anti").join(
                comp.select(*SNAPSHOT_KEY, F.col("node").alias("dst")), [*SNAPSHOT_KEY, "dst"], "left_anti"
            )
        ))
    return found


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle (able to reach themselves), per snapshot: those of a
    strong component of more than one node, and those with an edge to themselves."""
    edges = cut_lineage(edges)
    found = strong_components(edges)
    size = found.groupBy(*SNAPSHOT_KEY, "label").agg(F.count("*").alias("n"))
    loops = edges.filter(F.col("parent") == F.col("child")).select(*SNAPSHOT_KEY, F.col("child").alias("node")).distinct()
    on_cycle = found.join(size, [*SNAPSHOT_KEY, "label"]).filter(F.col("n") > 1).select(*SNAPSHOT_KEY, "node").unionByName(
        loops
    ).distinct()
    count = on_cycle.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n_cycle_nodes"))
    return on_cycle.join(count, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "node", "n_cycle_nodes")


def tree_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lineage edges into a tree and the rest.

    A tree keeps one parent per node: the smallest parent id. The other
    edges into a node with several parents are returned as the second table
    (drawn as extra links beside the tree).
    """
    first = edges.groupBy(*SNAPSHOT_KEY, "child").agg(F.min("parent").alias("parent"))
    tree = edges.join(first, [*SNAPSHOT_KEY, "child", "parent"], "left_semi").select(*edges.columns)
    extra = edges.join(first, [*SNAPSHOT_KEY, "child", "parent"], "left_anti").select(*edges.columns)
    return tree, extra

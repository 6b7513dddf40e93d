"""A manifest of a table as one hash, with a proof for every row.

Every row is a leaf, the hash of its fields. Leaves of one group (a language, say)
form a binary tree in the order of their keys, and the groups' roots form another
one on top. Whoever holds the root can check a single row with the hashes beside
its way up, its siblings, without reading any other row.

Leaves are numbered within their group and dealt in blocks of consecutive ones.
Blocks are first reduced to their roots, a thousandth of the data, over which the
same is done again until one node is left; this gives each block the outer nodes
that its leaves' proofs need. Then the leaves meet the outer nodes of their block,
and one pass over the block reduces it again, completes the proofs and folds every
row as it is now up to the root. However large a group is, it is spread over many
blocks, and no task holds more than one.

Null fields are told apart from empty ones, null keys and null groups come first,
repeated rows are leaves of their own, and an empty table gives no rows. Other
columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipescope.session import cut_lineage, join_checked

# A block is 2**BLOCK_BITS consecutive nodes.
BLOCK_BITS = 10
# How a node is joined with its sibling on the way up: the sibling stands before
# it, after it, or is missing.
BEFORE, AFTER, ALONE = "<", ">", "-"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(fields: Sequence[str]) -> Column:
    """The hash of the fields' texts, each with its length in bytes before it."""
    texts = [F.col(f).cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def ranked(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with the position ``pos`` of each row in its ``group``, and the size ``n``
    of that. The table is sorted as a whole, so a large group is spread over tasks;
    only the row counts of each group and task are added up."""
    sorted_rows = df.orderBy("group", *order).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)  # the task, above the row's number in it
    rows = cut_lineage(sorted_rows).withColumn("_part", part)
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("group", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "group", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("n")
    )
    return join_checked(rows, runs, ["group", "_part"]).select(*df.columns, (F.col("_at") + F.col("_shift")).alias("pos"), "n")


def reduced(hashes: list[str], n: int) -> list[list[str]]:
    """The nodes of a block level by level, up to its root. ``n`` is the number of
    nodes in the whole tree, which decides how far up a short block is hashed."""
    levels = [hashes]
    for _ in range(min(BLOCK_BITS, (n - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def steps(levels: list[list[str]], i: int) -> Iterator[str]:
    """How the ``i``-th node of a block is joined on its way to the block's root."""
    for level in levels[:-1]:
        if i % 2:
            yield BEFORE + level[i - 1]
        elif i + 1 < len(level):
            yield AFTER + level[i + 1]
        else:
            yield ALONE
        i //= 2


def folded(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` and its siblings lead to."""
    for step in path:
        node = digest(step[1:] + node if step[0] == BEFORE else node + step[1:])
    return node


def block() -> Column:
    return F.shiftright("pos", BLOCK_BITS).alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes' blocks as nodes of the next tree: group, pos, n, hash."""

    def root(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        top = reduced(list(rows.sort_values("pos")["hash"]), int(first["n"]))[-1][0]
        n = -(-int(first["n"]) >> BLOCK_BITS)
        return pd.DataFrame({"group": [first["group"]], "pos": [first["pos"] >> BLOCK_BITS], "n": [n], "hash": [top]})

    grouped = nodes.select("group", "pos", "n", "hash").groupBy("group", block())
    return cut_lineage(grouped.applyInPandas(root, "group string, pos bigint, n bigint, hash string"))


def paths(nodes: DataFrame) -> DataFrame:
    """For every node its steps to the root of its tree, and that root: group, pos, path, top."""
    largest = nodes.agg(F.max("n")).first()[0] or 0
    if largest <= 1:
        return nodes.select("group", "pos", F.array().cast("array<string>").alias("path"), F.col("hash").alias("top"))

    def extend(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("pos"), outer.iloc[0]
        levels = reduced(list(rows["hash"]), int(rows["n"].iloc[0]))
        path = [[*steps(levels, i), *above["path"]] for i in range(len(rows))]
        return pd.DataFrame({"group": rows["group"], "pos": rows["pos"], "path": path, "top": above["top"]})

    outer = paths(block_roots(nodes)).withColumnRenamed("pos", "block")
    both = nodes.groupBy("group", block()).cogroup(outer.groupBy("group", "block"))
    return cut_lineage(both.applyInPandas(extend, "group string, pos bigint, path array<string>, top string"))


def outer_nodes(leaves: DataFrame) -> DataFrame:
    """For every block of leaves what lies above it: group, block, path, subroot, root."""
    within = paths(block_roots(leaves)).withColumnRenamed("top", "subroot")
    subroots = within.where("pos = 0").select(F.lit("").alias("group"), F.col("group").alias("member"), F.col("subroot").alias("hash"))
    trees = cut_lineage(ranked(subroots, ["member"]))
    above = paths(trees).join(trees.select("pos", "member"), "pos").select(F.col("member").alias("group"), F.col("path").alias("_above"), F.col("top").alias("root"))
    joined = join_checked(within, above, "group")
    return joined.select("group", F.col("pos").alias("block"), F.concat("path", "_above").alias("path"), "subroot", "root")


def verify(df: DataFrame, fields: Sequence[str], key: str, group: str, now: Mapping[str, str] | None = None) -> DataFrame:
    """The manifest of ``df``, and whether each row still agrees with it.

    ``fields`` are the columns that the manifest vouches for, ``key`` orders the rows
    of a ``group``. ``now`` names, for fields that may have changed since, the columns
    that hold their present values. Returns the key, leaf, subroot, root,
    proof_sha256 (the siblings from the leaf up, hashed), folded_root (where the row as
    it is now leads to) and verified.
    """
    present = leaf([(now or {}).get(f, f) for f in fields])
    # A letter before each name keeps null groups apart from empty ones, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = df.select(F.col(key).alias("key"), name.alias("group"), leaf(fields).alias("hash"), present.alias("present"))
    leaves = ranked(leaves, ["key", "hash", "present"])

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("pos"), outer.iloc[0]
        levels = reduced(list(rows["hash"]), int(rows["n"].iloc[0]))
        proofs, roots = [], []
        for i, node in enumerate(rows["present"]):
            path = [*steps(levels, i), *above["path"]]
            proofs.append(digest("".join(step[1:] for step in path)))
            roots.append(folded(node, path))
        out = pd.DataFrame({"key": rows["key"], "leaf": rows["hash"], "subroot": above["subroot"], "root": above["root"]})
        return out.assign(proof_sha256=proofs, folded_root=roots, verified=[r == above["root"] for r in roots])

    schema = f"key {df.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    both = leaves.groupBy("group", block()).cogroup(outer_nodes(leaves).groupBy("group", "block"))
    return both.applyInPandas(finish, schema).withColumnRenamed("key", key)

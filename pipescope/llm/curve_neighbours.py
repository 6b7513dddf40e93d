"""Approximate nearest neighbours by several Hilbert curves.

Vectors are turned and projected to a few dimensions, shifted, and put in the order
of a Hilbert curve, which keeps near points near. One curve separates some
neighbours, so ``CURVES`` of them are used, each over other directions and with
another shift. A curve is cut into ``RANGES`` ranges of equally many vectors, and a
query looks at its own range and at the next ones on either side that hold vectors:
``REACH`` of them, and more until they hold ``LEAST`` vectors for each neighbour
wanted, so small tables are searched completely. What all curves find is merged and
ranked by the exact distance. The window is a share of the vectors, as
vectors without any clusters, whose neighbours are hardly nearer than the rest,
leave a fixed number of them behind as the table grows.

Equal vectors are searched once and listed by their smallest ids. Ranges are dealt
out in parts of bounded size, so no task holds more of them as the table grows.

Vectors that are null, zero, of another length than most, or hold a null or a
number that is not finite take no part, neither as queries nor as candidates.
Rows that repeat an id and its vector count once. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.llm.batches import map_arrays
from pipescope.session import cut_lineage

CURVES, DIMENSIONS, BITS = 16, 8, 6
RANGES, REACH, LEAST = 40, 2, 10
PART_ROWS = 4000


def directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each curve, the directions it looks along, and its shift."""
    rng, kept = np.random.default_rng(11), min(DIMENSIONS, size)
    rows: list[np.ndarray] = []
    while sum(map(len, rows)) < CURVES * kept:
        whole = size // kept * kept  # a curve's directions are at right angles
        rows.append(np.linalg.qr(rng.normal(size=(size, size)))[0][:whole])
    return np.concatenate(rows)[: CURVES * kept].reshape(CURVES, kept, size), rng.random((CURVES, kept))


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve through a grid of 2**bits a side, of whole
    numbers [point, dimension]."""
    x = places.T.copy()
    side = 1 << (bits - 1)
    while side > 1:  # turn and mirror each cell into that of the first
        for row in x:
            upper = (row & side) > 0
            swap = np.where(upper, 0, (x[0] ^ row) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            row ^= swap
        side >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips, side = np.zeros_like(x[0]), 1 << (bits - 1)
    while side > 1:
        flips ^= np.where((x[-1] & side) > 0, side - 1, 0)
        side >>= 1
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit) & 1
    return key


def curve_keys(vectors: np.ndarray, spread: float) -> np.ndarray:
    """[vector, curve]: the place of each vector along each curve."""
    along, shift = directions(vectors.shape[1])
    keys = []
    for c in range(CURVES):
        near = 0.5 + 0.5 * np.tanh(0.8 * (vectors @ along[c].T) / spread)
        keys.append(hilbert_keys(((0.7 * near + 0.3 * shift[c]) * ((1 << BITS) - 1)).astype(np.int64)))
    return np.stack(keys, 1)


def window(held: list[int], own: int, least: int) -> list[int]:
    """The ranges that a query in range ``own`` looks at, where ``held`` has the number
    of vectors in each: on either side ``REACH`` that are not empty, and ``least`` vectors."""
    near = [own]
    for side in (range(own - 1, -1, -1), range(own + 1, len(held))):
        ranges, vectors = 0, 0
        for r in side:
            if ranges >= REACH and vectors >= least:
                break
            if held[r]:
                near.append(r)
                ranges, vectors = ranges + 1, vectors + held[r]
    return near


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of the rows that take part."""
    v = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    fine = df.select(F.col(id_col).alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)
    )
    most = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fine.where(F.size("vector") == (most["size"] if most else 0)).distinct()


def as_array(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, id and score (Euclidean distance) of the ``k`` nearest rows of
    ``df`` found for each row of ``queries``, itself left out."""
    rows = cut_lineage(usable(df, id_col, vector_col))
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    points = cut_lineage(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x) / F.size("vector")
    n, spread = points.agg(F.count("*"), F.sqrt(F.avg(square))).first()
    parts = max(1, -(-n // (RANGES * PART_ROWS)))
    spread = spread or 1.0

    def keys(batch: pa.RecordBatch) -> list:
        found = curve_keys(as_array(batch.column(0)), spread) if batch.num_rows else np.zeros((0, CURVES), np.int64)
        return [np.tile(np.arange(CURVES), len(found)), found.ravel()]

    # A few numbers for each curve, whatever the number of vectors.
    cuts = [i / RANGES for i in range(1, RANGES)]
    quantiles = map_arrays(points.select("vector"), keys, "curve int, key bigint").groupBy("curve").agg(F.percentile_approx("key", cuts, 10_000))
    bounds = dict(quantiles.collect())

    def ranges(batch: pa.RecordBatch) -> list:
        found = curve_keys(as_array(batch.column(1)), spread) if batch.num_rows else np.zeros((0, CURVES), np.int64)
        return [batch.column(0), batch.column(1), [[int(np.searchsorted(bounds[c], x)) for c, x in enumerate(row)] for row in found]]

    types = {f.name: f.dataType.simpleString() for f in points.schema}
    schema = f"ids {types['ids']}, vector {types['vector']}, ranges array<int>"
    placed = cut_lineage(map_arrays(points.select("ids", "vector"), ranges, schema))
    held = [[0] * RANGES for _ in range(CURVES)]
    for curve, r, vectors in placed.select(F.posexplode("ranges").alias("curve", "range")).groupBy("curve", "range").count().collect():
        held[curve][r] = vectors
    windows = F.array(*(F.array(*(F.lit(" ".join(map(str, window(h, r, LEAST * k)))) for r in range(RANGES))) for h in held))
    asked = usable(queries, id_col, vector_col).select(F.array("id").alias("ids"), "vector")
    asked = map_arrays(asked, ranges, schema)
    part = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")
    of_points = placed.select(F.lit(False).alias("asks"), "ids", "vector", F.posexplode("ranges").alias("curve", "range"), part.alias("part"))
    near = F.split(F.get(F.get(windows, F.col("curve")), F.col("range")), " ").cast("array<int>")
    of_queries = asked.select("ids", "vector", F.posexplode("ranges").alias("curve", "range"))
    of_queries = of_queries.select(F.lit(True).alias("asks"), "ids", "vector", "curve", F.explode(near).alias("range"))
    of_queries = of_queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        query, point, out = group[group.asks], group[~group.asks], []
        if len(query) and len(point):
            vectors, smallest = np.stack(point.vector).astype(np.float64), np.array([i[0] for i in point.ids])
            for ids, vector in zip(query.ids, query.vector, strict=True):
                distance = np.sqrt(((vectors - np.asarray(vector, np.float64)) ** 2).sum(1))
                for i in np.lexsort((smallest, distance))[: k + 1]:
                    out.append((ids[0], point.ids.iloc[i], distance[i]))
        return pd.DataFrame(out, columns=["query_id", "ids", "score"])

    id_type = types["ids"][6:-1]
    groups = of_points.unionByName(of_queries).groupBy("curve", "range", "part")
    found = groups.applyInPandas(compare, f"query_id {id_type}, ids {types['ids']}, score double")
    each = found.select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id").distinct()
    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")

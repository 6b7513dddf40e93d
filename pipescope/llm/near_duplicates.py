"""Near-duplicate documents by BagMinHash over bags of five-word shingles.

A text is the bag of its runs of five words, each weighted by how often it
occurs, and two texts are near duplicates if their weighted Jaccard similarity
is 0.8 or more. The signature follows from Poisson processes: every shingle
scatters points over time, signature places and its own weight, and each place
keeps its earliest point. The weight axis is split into bands that double in
width, each with a process of its own, so a shingle that occurs a thousand times
costs ten processes and not a thousand, and texts that share it share the points
up to the smaller of their counts. Two texts agree in a place with a chance equal
to their similarity.

Texts with equal bags are one from the start. Of the others, those that agree in
a band of the signature meet in a bucket. Each is first compared with the text of its
bucket that meets the most others, which joins most copies of one text into one class at
a cost in proportion to the bucket. What a bucket then still holds outside its largest
class is compared with the few texts that follow it there, which joins most of the rest.
Whatever is outside the largest class even then meets every text of another class in its
bucket, in large buckets by blocks. Of two texts in different classes one is always outside
the largest, so no link that could join two classes is left out, and rows grow with buckets,
not with their pairs.

Bags are long, so texts meet as sketches first: how many shingles fall into each of a few
slots. Two sketches tell how much their bags can share at most, and only bags that may
overlap enough are compared. Those that do are linked, and linked documents form a class,
named by its smallest id.

Texts of fewer than five words are one shingle. Null texts, and texts without a
word, are near no other. Repeated rows are one document of that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.llm.batches import map_arrays, utf8
from pipescope.llm.words import hash_words, mix, windows
from pipescope.session import cut_lineage, join_checked

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
# Texts that one outside the largest class meets at first, and the largest bucket whose
# texts then meet one by one.
STEP, SMALL = 2, 24
# Slots of a sketch, and texts that meet others as one block.
SLOTS, BLOCK = 256, 256


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts, sorted by text, then hash: text, hash and count of each."""
    words, _, counts = hash_words(*utf8(column))
    shingles, first = windows(words, counts, SHINGLE)
    text = np.repeat(np.arange(len(counts)), counts)[first]
    starts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [mix(np.array([sum(int(w) * (2 * k + 3) for k, w in enumerate(words[starts[i] : starts[i] + counts[i]])) % 2**64], np.uint64)) for i in short]
    text, shingles = np.concatenate([text, short]), np.concatenate([shingles, *whole]).astype(np.uint64)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(new)
    return text[at], shingles[at], np.diff(np.append(at, len(text)))


def uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """[text, place]: the earliest point in each place; infinite for texts without shingles."""
    earliest = np.full(n * PLACES, np.inf)
    if not len(text):
        return earliest.reshape(n, PLACES)
    weight = np.bincount(text, counts, n)
    until = (np.log(PLACES) + 4) / np.maximum(weight, 1)
    # One process for each band of weights that a count reaches into: up to 1, 2, 4, 8 ...
    reach = np.ceil(np.log2(counts)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(text)), reach)
    band = np.arange(len(of)) - np.repeat(np.cumsum(reach) - reach, reach)
    width = np.where(band > 0, 2.0 ** (band - 1), 1.0)
    share = (counts[of] - np.where(band > 0, width, 0)) / width  # of the band, that the count covers
    owner, state = text[of], mix(shingles[of] + band.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pace = 1 / (PLACES * width)
    time = -np.log(uniform(mix(state))) * pace
    while True:
        live = np.flatnonzero(time < until[owner])
        while len(live):
            state[live] = now = mix(state[live] + np.uint64(0xD1B54A32D192ED03))
            place = (now >> np.uint64(32)) % np.uint64(PLACES)
            inside = uniform(mix(now ^ np.uint64(0xA5A5A5A5A5A5A5A5))) < share[live]
            hit = live[inside]
            np.minimum.at(earliest, owner[hit] * PLACES + place[inside].astype(np.int64), time[hit])
            time[live] -= np.log(uniform(mix(now + np.uint64(1)))) * pace[live]
            live = live[time[live] < until[owner[live]]]
        open_places = np.isinf(earliest.reshape(n, PLACES)).any(1) & (weight > 0)
        if not open_places.any():
            return earliest.reshape(n, PLACES)
        until = np.where(open_places, until * 1.5, 0)


def bucket_keys(found: np.ndarray) -> np.ndarray:
    """[text, band]: a hash of the places of each band, and of the band itself."""
    parts = found.view(np.uint64).reshape(len(found), BANDS, ROWS)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        total = mix(total ^ parts[:, :, k])
    return total.view(np.int64)


def signed(df: DataFrame) -> DataFrame:
    """doc_id, ``bag`` (equal for equal bags) and ``buckets``, of texts with a word."""

    def sign(batch: pa.RecordBatch) -> list:
        text, shingles, counts = bags(batch.column(1))
        keys = bucket_keys(signatures(text, shingles, counts, batch.num_rows))
        sums = np.zeros(batch.num_rows, np.uint64)
        np.add.at(sums, text, mix(shingles + counts.astype(np.uint64)))
        empty = np.bincount(text, minlength=batch.num_rows) == 0
        return [batch.column(0), pa.array(sums.view(np.int64), mask=empty), list(keys)]

    key = df.schema["doc_id"].dataType.simpleString()
    return map_arrays(df.select("doc_id", "text"), sign, f"doc_id {key}, bag bigint, buckets array<bigint>").where("bag is not null and doc_id is not null")


def packed_bags(df: DataFrame) -> DataFrame:
    """doc_id and ``shingles``: a number for each shingle of its bag, and another for each
    time that it occurs again, so that equal bags hold the same numbers once each. ``sketch``
    counts them by slot, up to 255."""

    def pack(batch: pa.RecordBatch) -> list:
        text, shingles, counts = bags(batch.column(1))
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        cuts = np.searchsorted(np.repeat(text, counts), np.arange(1, batch.num_rows))
        packed = np.split(mix(np.repeat(shingles, counts) + nth.astype(np.uint64)), cuts)
        slots = [np.minimum(np.bincount((x % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS), 255).astype(np.uint8) for x in packed]
        return [batch.column(0), [x.tobytes() for x in packed], [x.tobytes() for x in slots]]

    key = df.schema["doc_id"].dataType.simpleString()
    return map_arrays(df.select("doc_id", "text"), pack, f"doc_id {key}, shingles binary, sketch binary")


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two packed bags."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SLOTS)


def may_overlap(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
    """Whether bags of ``n_x`` and ``n_y`` numbers can be near, by their sketches. What one
    has more of in a slot, the other lacks."""
    both = np.minimum(x, y)
    most = np.minimum(n_x - (x - both).sum(-1, dtype=np.int64), n_y - (y - both).sum(-1, dtype=np.int64))
    return most * (1 + SIMILARITY) >= SIMILARITY * (n_x + n_y) - 1e-6


def bucket_members(texts: DataFrame) -> DataFrame:
    """bucket, doc_id and size, the number of texts in the bucket, where there are two or more."""
    rows = texts.select("doc_id", F.explode("buckets").alias("bucket"))
    return cut_lineage(rows.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1"))


def central_pairs(met: DataFrame) -> DataFrame:
    """a, b: each text, and the one in each of its buckets that meets the most others."""
    meets = met.select("bucket", "doc_id", F.sum("size").over(Window.partitionBy("doc_id")).alias("meets"))
    pivot = F.min(F.struct(-F.col("meets"), F.col("doc_id").alias("pivot"))).over(Window.partitionBy("bucket"))["pivot"]
    return meets.select(F.col("doc_id").alias("a"), pivot.alias("b")).where("a <> b").distinct()


def rings(met: DataFrame) -> DataFrame:
    """bucket, doc_id, size and place (from 0) of the texts of buckets that the central
    text does not cover completely."""
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    return cut_lineage(met.where(F.col("size") > 2).withColumn("place", F.row_number().over(order) - 1))


def classed(ring: DataFrame, roots: DataFrame) -> DataFrame:
    """``ring`` with the class of each text, and whether it is ``outside`` the largest of its bucket."""
    placed = ring.join(roots, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("bucket", "doc_id", "size", "place", F.coalesce("root", "doc_id").alias("class")).repartition("bucket")
    sized = placed.withColumn("n", F.count("*").over(Window.partitionBy("bucket", "class")))
    largest = F.max(F.struct("n", "class")).over(Window.partitionBy("bucket"))["class"]
    return cut_lineage(sized.withColumn("outside", F.col("class") != largest).drop("n"))


def next_pairs(placed: DataFrame, most: int) -> DataFrame:
    """a, b: each text outside the largest class, and those of other classes among the
    ``most`` that follow it in its bucket."""
    ahead = F.explode(F.sequence(F.lit(1), F.least(F.lit(most), F.col("size") - 1)))
    asked = placed.where("outside").withColumn("ahead", ahead).select("bucket", "doc_id", "class", ((F.col("place") + F.col("ahead")) % F.col("size")).alias("place"))
    others = placed.select("bucket", "place", F.col("doc_id").alias("other"), F.col("class").alias("other_class"))
    pairs = asked.join(others, ["bucket", "place"]).where("class <> other_class")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def block_pairs(own: DataFrame, placed: DataFrame) -> DataFrame:
    """a, b: each text outside the largest class, and all of other classes in its bucket that
    it may be near to. One row holds two blocks of texts."""
    kept = own.select("doc_id", (F.length("shingles") / 8).cast("long").alias("n"), "sketch")
    text = F.struct("doc_id", F.xxhash64("class").alias("class"), "n", "sketch")

    def blocks(texts: DataFrame, name: str) -> DataFrame:
        block = F.floor(F.col("place") / BLOCK)
        return texts.join(kept, "doc_id").groupBy("bucket", block.alias(f"{name}_block")).agg(F.collect_list(text).alias(name))

    outside = placed.where("outside")
    there = placed.join(outside.select("bucket").distinct(), "bucket", "left_semi")
    met = blocks(outside, "x").join(blocks(there, "y"), "bucket").select("x", "y")

    def meet(batch: pa.RecordBatch) -> list:
        found = [[], []]
        for xs, ys in zip(batch.column(0), batch.column(1), strict=True):
            (a, class_a, n_a, of_a), (b, class_b, n_b, of_b) = xs.values.flatten(), ys.values.flatten()
            class_a, class_b, n_a, n_b = (c.to_numpy() for c in (class_a, class_b, n_a, n_b))
            x, y = sketches(of_a), sketches(of_b)
            for i in range(len(a)):
                at = np.flatnonzero(may_overlap(x[i], y, n_a[i], n_b) & (class_b != class_a[i]))
                found[0] += [a[i].as_py()] * len(at)
                found[1] += b.take(pa.array(at)).to_pylist()
        return found

    key = own.schema["doc_id"].dataType.simpleString()
    return map_arrays(met, meet, f"a {key}, b {key}").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def likely_pairs(own: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose bags may overlap enough, by their sketches."""

    def judge(batch: pa.RecordBatch) -> list:
        n_a, n_b = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        near = pa.array(may_overlap(sketches(batch.column(4)), sketches(batch.column(5)), n_a, n_b))
        return [batch.column(0).filter(near), batch.column(1).filter(near)]

    key = own.schema["doc_id"].dataType.simpleString()
    n = (F.length("shingles") / 8).cast("long")
    side = lambda name: own.select(F.col("doc_id").alias(name), n.alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "n_a", "n_b", "of_a", "of_b")
    return map_arrays(joined, judge, f"a {key}, b {key}")


def links(own: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose bags in ``own`` overlap enough, and their similarity."""
    return compared(own, likely_pairs(own, pairs))


def compared(own: DataFrame, pairs: DataFrame) -> DataFrame:
    """The same for pairs that are likely."""

    def compare(batch: pa.RecordBatch) -> list:
        bag = lambda x: np.frombuffer(x, np.uint64)
        both = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        return [batch.column(0), batch.column(1), [overlap(bag(x), bag(y)) for x, y in both]]

    key = own.schema["doc_id"].dataType.simpleString()
    side = lambda name: own.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    # Many texts share one b, so the pairs are compared where they lie by a.
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")
    return map_arrays(joined, compare, f"a {key}, b {key}, similarity double").where(F.col("similarity") >= SIMILARITY)


def classes(df: DataFrame, texts: DataFrame) -> DataFrame:
    """node and root of the texts that are near another one."""
    met = bucket_members(texts)
    rows = join_checked(df.select("doc_id", "text"), met.select("doc_id").distinct(), "doc_id", "left_semi")
    own = cut_lineage(packed_bags(rows).dropDuplicates(["doc_id"]))
    roots = components(links(own, central_pairs(met)))
    return joined_leftovers(own, rings(met), roots)


def joined_leftovers(own: DataFrame, ring: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` after all texts outside the largest class of their bucket met those of other classes."""
    placed = classed(ring, roots)
    if placed.where("outside").isEmpty():
        return roots
    roots = joined(roots, links(own, next_pairs(placed, STEP)))
    placed = classed(ring, roots)
    large = placed.where(F.col("size") > SMALL)
    pairs = next_pairs(placed.where(F.col("size") <= SMALL), SMALL)
    if not large.where("outside").isEmpty():
        pairs = pairs.union(block_pairs(own, large)).distinct()
    return joined(roots, links(own, pairs))


def joined(roots: DataFrame, found: DataFrame) -> DataFrame:
    """``roots`` after the links in ``found``."""
    more = cut_lineage(found.select("a", "b"))
    return roots if more.isEmpty() else components(more.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node that edges (a, b) connect it to. Nodes are hung
    under their smallest neighbour in turns from above and below, until nothing moves."""
    least, before = F.min("b").over(Window.partitionBy("a")), None
    while True:
        both = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        down = both.withColumn("low", F.least("a", least)).where("b > a").selectExpr("b AS a", "low AS b")
        moved = down.withColumn("low", least).selectExpr("inline(array(struct(a, low AS b), struct(b AS a, low AS b)))")
        edges = cut_lineage(moved.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(df: DataFrame) -> DataFrame:
    """doc_id and class_id of every document: near duplicates share the smallest id of theirs."""
    found = cut_lineage(signed(df))
    texts = found.groupBy("bag").agg(F.min_by(F.struct("doc_id", "buckets"), "doc_id").alias("first")).select("bag", "first.*")
    roots = classes(df, texts)
    member = found.select("doc_id", "bag").join(texts.select("bag", F.col("doc_id").alias("node")), "bag")
    named = member.join(roots, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("class_id"))
    everyone = df.select("doc_id").distinct().join(named, "doc_id", "left")
    return everyone.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))

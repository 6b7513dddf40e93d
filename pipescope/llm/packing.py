"""Packing tokenised documents into training sequences of a fixed length.

The lengths of all pieces are a cutting-stock problem: sequences are the stock,
pieces the orders. Only the histogram of lengths matters to it, which has a
bounded number of classes however many documents there are, so it is solved in
one place by column generation: a linear program chooses how often each pattern
of lengths is used, and a knapsack over the program's prices finds the pattern
that would help most, until none would. Rounded down, the patterns place nearly
all pieces; the few that are left over are placed first-fit. Spark then numbers
the pieces of each class and hands each the place its number stands for.

A document is its tokens and an end token. It is cut only where it is longer
than a sequence: whole sequences come first, the rest is packed with others.
Null texts are empty documents of the end token alone; repeated rows are packed
as often as they occur; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.llm.batches import map_batches
from pipescope.llm.bpe import PIECES, Vocabulary, read_definition
from pipescope.session import cut_lineage

SEQUENCE_TOKENS = 2048
# Lengths within this many tokens count as one class of the histogram.
GRAIN = 8
# Pieces of a class are numbered in this many parts at a time.
PARTS = 256


@lru_cache(maxsize=4)
def encoding(definition: str) -> tiktoken.Encoding:
    """The tokenizer in the faster of the libraries that read its vocabulary.
    A merge's rank there is its token's id, so ids must follow the merges."""
    vocab = Vocabulary(definition)
    ids = [merged for _, merged in sorted(vocab.merges.values())]
    if ids != sorted(ids):
        raise ValueError("token ids do not follow the order of merges")
    name = str(zlib.crc32(definition.encode()))
    return tiktoken.Encoding(name, pat_str=PIECES.pattern, mergeable_ranks=vocab.ids, special_tokens=vocab.special)


def cut(df: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, start, length, ids_crc32, doc_tokens."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        e = encoding(shared.value)
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = np.append(e.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), capacity):
                part = ids[start : start + capacity]
                yield [doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)]

    key = df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return map_batches(df.select("doc_id", "text"), rows, schema)


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..n that fits into ``capacity``."""
    n, value, taken = len(prices), np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        size = min(room, n)
        options = prices[:size] + value[room - size : room][::-1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], taken[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(n, np.int64), capacity
    while room:
        if taken[room]:
            pattern[taken[room] - 1] += 1
            room -= taken[room]
        else:
            room -= 1
    return value[capacity], pattern


def inverted(a: np.ndarray) -> np.ndarray:
    """The inverse of a small matrix, by elimination with whole rows. It needs no
    linear algebra library, whose own threads can block in the driver's process."""
    n = len(a)
    rows = np.hstack([a, np.eye(n)])
    for k in range(n):
        best = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, best]] = rows[[best, k]]
        rows[k] /= rows[k, k]
        factors = rows[:, k].copy()
        factors[k] = 0
        rows -= np.multiply.outer(factors, rows[k])
    return rows[:, n:]


def solve(counts: np.ndarray, capacity: int, gap: float = 2e-3, most_columns: int = 5_000) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern: ``counts[i]`` pieces of size i + 1 go into
    bins of ``capacity``. Column generation stops once the program is proven to be
    within ``gap`` of its optimum (no plan needs fewer bins than the sizes fill,
    nor than the prices say); every piece is placed in any case."""
    sizes = np.flatnonzero(counts) + 1
    need = counts[sizes - 1].astype(float)
    m = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(patterns)), need / np.diag(patterns)
    least = sizes @ need / capacity
    for step in range(most_columns if m else 0):
        prices = inverse.sum(0)
        by_size = np.full(sizes[-1], -1.0)
        by_size[sizes - 1] = prices
        value, pattern = best_pattern(by_size, capacity)
        least = max(least, used.sum() / value)
        if used.sum() <= (1 + gap) * least:
            break
        column = pattern[sizes - 1].astype(float)
        change = np.einsum("ij,j->i", inverse, column)
        ratio = np.where(change > 1e-7, used / np.where(change > 1e-7, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = column
        if step % 100 == 99:
            inverse = inverted(patterns)
        else:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        used = np.maximum(np.einsum("ij,j->i", inverse, need), 0)
    plan, left = [], counts.copy()
    for j in np.argsort(-used):
        pattern = np.zeros(len(counts), np.int64)
        pattern[sizes - 1] = patterns[:, j].astype(np.int64)
        held = pattern > 0
        if times := min(int(used[j] + 1e-6), int((left[held] // pattern[held]).min())):
            plan.append((times, pattern))
            left = left - times * pattern
    return plan + first_fit(left, capacity)


def first_fit(left: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns for the pieces that rounding left over: each takes the largest
    piece that still fits, again and again."""
    plan, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(left), np.int64), capacity
        while (fits := np.flatnonzero(left[:room])).size:
            size = int(fits[-1]) + 1
            n = min(int(left[size - 1]), room // size)
            pattern[size - 1] += n
            left[size - 1] -= n
            room -= n * size
        held = pattern > 0
        more = int((left[held] // pattern[held]).min())
        left -= more * pattern
        plan.append((1 + more, pattern))
    return plan


def places(plan: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int, int, int]]:
    """For each class, which of its numbered pieces go where: class, first number,
    end, pieces a sequence, first sequence."""
    at, sequence, out = {}, 0, []
    for times, pattern in plan:
        for i in np.flatnonzero(pattern):
            size, each = int(i) + 1, int(pattern[i])
            first = at.get(size, 0)
            at[size] = first + times * each
            out.append((size, first, at[size], each, sequence))
        sequence += times
    return out


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """``pieces`` (of ``cut``) with sequence_id and offset, gapless within a sequence."""
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(PARTS))
    pieces = cut_lineage(pieces.withColumns({"_size": F.ceil(F.col("length") / grain).cast("int"), "_part": part}))
    # At most one row for each class and part, whatever the number of pieces.
    totals = pieces.groupBy("_size", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("_size", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = np.zeros(capacity // grain, np.int64)
    for size, n in totals.groupBy("_size").agg(F.sum("_n")).collect():
        counts[size - 1] = n
    schema = "_size int, _from bigint, _to bigint, _each bigint, _sequence bigint"
    plan = spark.createDataFrame(places(solve(counts, capacity // grain)), schema)
    own = Window.partitionBy("_size", "_part").orderBy("doc_id", "start", "ids_crc32")
    numbered = pieces.withColumn("_own", F.row_number().over(own) - 1).join(firsts, ["_size", "_part"])
    numbered = numbered.withColumn("_number", F.col("_first") + F.col("_own"))
    # The plan has a few rows for each class, so it may be broadcast at any scale.
    within = (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("_size", "_class")), (F.col("_size") == F.col("_class")) & within)
    placed = placed.withColumn("sequence_id", F.col("_sequence") + F.floor((F.col("_number") - F.col("_from")) / F.col("_each")))
    along = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_size", "_number").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(along), F.lit(0)).alias("offset")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset)


def pack_documents(df: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece: which tokens of which document stand where."""
    if json.loads(read_definition(tokenizer_file))["model"]["type"] != "BPE":
        raise ValueError("a byte-level BPE tokenizer is needed")
    return pack(cut(df, tokenizer_file, end_id, capacity), capacity)

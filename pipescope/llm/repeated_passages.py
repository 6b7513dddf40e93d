"""Removing passages that repeat across or within documents, by suffix arrays.

A byte is removed if some string of ``WIDTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or further to the front of the same one.

Equal strings must meet in one suffix array, so the corpus is sharded by content.
Every string of ``WIDTH`` bytes has a key, the smallest hash among the short
pieces in it, and neighbouring strings mostly share theirs: a document falls into
stretches of strings with one key. Keys that occur in one
place only cannot hold a repetition and drop out. Of stretches that are equal byte
for byte all but the first are repetitions throughout, so a passage copied a million
times is sorted once at most, and not at all if no other stretch has its key. The rest
is joined into arrays of bounded size, each sorted by induced sorting; strings whose common prefix reaches ``WIDTH`` are equal, and all
but the earliest are repetitions. A common line with other text around it each time
gives its key more stretches than one array may hold. The strings of such crowded
keys are told apart by a hash of all their bytes, which needs no array.

Null texts are empty. Ids are expected to name one text each: rows that repeat an
id are taken for one document and lose the same bytes; rows without an id keep all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pipescope.llm.batches import map_arrays, map_batches, utf8
from pipescope.llm.suffix_array import common_prefixes, suffix_array
from pipescope.llm.words import BYTE_VALUES, mix, powers
from pipescope.session import cut_lineage

WIDTH = 100
# Shorter pieces are shared by chance in large corpora, longer ones cut texts into more stretches.
PIECE = 32
# Bytes after which an array is closed, and the most that one key may add to it.
SHARD_BYTES = 2_000_000


def pieces_of(data: np.ndarray) -> np.ndarray:
    """The hash of the piece at each place."""
    half, factor = PIECE // 2, np.uint64(0x9E3779B97F4A7C15)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    halves = mix(eight[:-8] * factor ^ eight[8:])
    return mix(halves[:-half] * factor ^ halves[half:])


def keys_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the piece at each place, and the key of the ``WIDTH`` bytes from each place on."""
    least = pieces = pieces_of(data)
    span, wanted = 1, WIDTH - PIECE + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return pieces, np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])


def hold_twice(pieces: np.ndarray, keys: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a stretch holds its key in more than one place, so that it may repeat itself."""
    strings = np.lib.stride_tricks.sliding_window_view(pieces, WIDTH - PIECE + 1)
    first = at + (strings[at] == keys[at, None]).argmax(1)
    last = ends - 1 + WIDTH - PIECE - (strings[ends - 1, ::-1] == keys[at, None]).argmax(1)
    return first < last


def hashes(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Of the bytes from each place to its end."""
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[at]) * down[at]).view(np.int64)


def stretches(df: DataFrame) -> DataFrame:
    """key, content (a hash), doc_id, start, n and twice: the ``n`` strings from ``start``
    on have one key, and hold it in one place or in more."""

    def find(batch: pa.RecordBatch) -> list:
        data, starts = utf8(batch.column(1))
        long = np.flatnonzero(np.diff(starts) >= WIDTH)
        if not len(long):
            return [batch.column(0).slice(0, 0)] + [[]] * 5
        pieces, keys = keys_of(data)
        new = np.ones(len(keys) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        new[starts[long]] = True
        new[starts[long + 1] - WIDTH + 1] = True  # what follows reaches into the next text
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(keys))
        text = np.searchsorted(starts, at, "right") - 1
        inside = (at < len(keys)) & (at + WIDTH <= starts[text + 1])
        at, ends, text = at[inside], ends[inside], text[inside]
        content = hashes(data, at, ends + WIDTH - 1)
        return [batch.column(0).take(pa.array(text)), keys[at].view(np.int64), content, at - starts[text], ends - at, hold_twice(pieces, keys, at, ends)]

    key = df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, key bigint, content bigint, start int, n int, twice boolean"
    return map_arrays(df.where("doc_id is not null").select("doc_id", "text"), find, schema)


def may_share(keys: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether each stretch may have a string in common with another, or twice.

    Such a string holds the piece of their key, and with it half of the other bytes or
    more on one of its sides: there, the two stretches agree."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    at = np.flatnonzero(pieces_of(data).view(np.int64) == np.repeat(keys, sizes)[: 1 - PIECE])
    text = np.searchsorted(first, at, "right") - 1
    inside = at + PIECE <= first[text] + sizes[text]
    at, text = at[inside], text[inside]
    # Stretches with a piece twice may repeat themselves, and meet others at either place.
    keep = np.isin(keys, keys[np.bincount(text, minlength=len(texts)) != 1])
    side = (WIDTH - PIECE) // 2
    for begin, end in ((at - side, at + PIECE), (at, at + PIECE + side)):
        whole = (begin >= first[text]) & (end <= first[text] + sizes[text])
        _, same, times = np.unique(hashes(data, begin[whole], end[whole]), return_inverse=True, return_counts=True)
        keep[text[whole][times[same] > 1]] = True
    return keep


def earlier_strings(doc: np.ndarray, start: np.ndarray, n: np.ndarray, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Stretches of bytes that strings with an earlier equal cover: place of the text, first byte, end."""
    s = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(s)
    group = np.cumsum(common_prefixes(s, order) < WIDTH)
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    text = np.searchsorted(first, order, "right") - 1
    offset = order - first[text]
    whole = offset < n[text]  # the suffix starts one of the strings of its stretch
    group, text, offset = group[whole], text[whole], offset[whole]
    place = start[text] + offset
    by = np.lexsort((place, doc[text], group))
    later = np.zeros(len(by), bool)
    later[1:] = group[by][1:] == group[by][:-1]
    # The same string of the same document may lie in two stretches only if it is there twice.
    again = np.zeros(len(s) + 1, bool)
    again[(first[text] + offset)[by[later]]] = True
    edges = np.flatnonzero(np.diff(again, prepend=False))
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        while a < b:  # a run may go on into the next text
            t = int(np.searchsorted(first, a, "right")) - 1
            upto = min(b, first[t] + sizes[t])
            yield t, int(start[t] + a - first[t]), int(start[t] + upto - first[t] + WIDTH - 1)
            a = upto


def shared_stretches(df: DataFrame, most: int = SHARD_BYTES) -> DataFrame:
    """The stretches that may hold a repetition. ``copy``: it equals an earlier one. If not,
    it is the first of its content, and others have its key, or it holds that twice.
    ``crowded``: the stretches of its key have more than ``most`` bytes."""
    found = stretches(df).repartition("key")
    of_key = Window.partitionBy("key")
    counted = found.withColumns({
        "times": F.count("*").over(of_key),
        "crowded": F.sum(F.col("n") + WIDTH - 1).over(of_key) > most,
        "mixed": F.max("twice").over(of_key) | (F.min("content").over(of_key) < F.max("content").over(of_key)),
    }).where("times > 1 or twice")
    # All of this stays where the keys were dealt to.
    equal = Window.partitionBy("key", "content", "n").orderBy("doc_id", "start")
    ranked = counted.withColumn("copy", F.row_number().over(equal) > 1)
    return cut_lineage(ranked.where("copy or mixed").select("doc_id", "key", "start", "n", "crowded", "copy"))


def with_parts(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, text and the ``parts`` of it that ``wanted`` names, null if there are none.
    No text is left out here: so all joins with texts share one shuffle of them."""
    parts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("parts"))
    return df.select("doc_id", "text").join(parts, "doc_id", "left").select("doc_id", "text", "parts")


def repeated_strings(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, first and end of what strings with an earlier equal cover, among those
    of the ``wanted`` parts. Strings are compared by their hashes, in any number."""

    def find(batch: pa.RecordBatch) -> list:
        batch = batch.filter(batch.column(2).is_valid())
        data, starts = utf8(batch.column(1))
        parts = batch.column(2).flatten()
        key, start, n = (parts.field(k).to_numpy() for k in range(3))
        text = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
        text, key, start = np.repeat(text, n), np.repeat(key, n), np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = starts[text] + start
        return [batch.column(0).take(pa.array(text)), key, hashes(data, at, at + WIDTH), start]

    id_type = df.schema["doc_id"].dataType.simpleString()
    strings = map_arrays(with_parts(df, wanted), find, f"doc_id {id_type}, key bigint, content bigint, start int")
    firsts = strings.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = strings.join(firsts, ["key", "content"]).where(F.struct("doc_id", "start") > F.col("first"))
    # Neighbouring strings become one part: their places grow as fast as their ranks.
    run = F.col("start") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start"))
    ends = (F.max("start") + WIDTH).alias("end")
    return again.select("doc_id", "start", run.alias("run")).groupBy("doc_id", "run").agg(F.min("start").alias("first"), ends).drop("run")


def repeated_parts(df: DataFrame, most: int = SHARD_BYTES) -> DataFrame:
    """doc_id, first and end of stretches of bytes to remove. They may overlap."""
    shared = shared_stretches(df, most)
    # Whatever equals an earlier stretch is a repetition throughout.
    copied = shared.where("copy").select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("n") + WIDTH - 1).alias("end"))
    crowded = shared.where("crowded and not copy")
    if not crowded.isEmpty():
        copied = copied.union(repeated_strings(df, crowded))

    id_type = df.schema["doc_id"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> Iterator[list]:
        for doc_id, text, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            raw = (text or "").encode("utf-8", "replace") if parts else b""
            for p in parts or []:
                yield [doc_id, p["key"], p["start"], p["n"], raw[p["start"] : p["start"] + p["n"] + WIDTH - 1]]

    texts = map_batches(with_parts(df, shared.where("not crowded and not copy")), cut, f"doc_id {id_type}, key bigint, start int, n int, bytes binary")
    schema = f"doc_id {id_type}, first int, end int"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def flush() -> pa.RecordBatch:
            keep = may_share(np.array([row[1] for row in held]), [row[4] for row in held])
            rows = [row for row, kept in zip(held, keep, strict=True) if kept]
            if not rows:
                return pa.RecordBatch.from_pylist([], schema=out)
            doc, _, start, n, texts = zip(*rows, strict=True)
            parts = list(earlier_strings(np.array(doc), np.array(start), np.array(n), texts))
            columns = [[doc[t] for t, _, _ in parts], [a for _, a, _ in parts], [b for _, _, b in parts]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and row[1] != last:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[4]), row[1]
        if held:
            yield flush()

    return texts.repartition("key").sortWithinPartitions("key").mapInArrow(sort, schema).union(copied)


def runs_of(parts: list[dict] | None, size: int) -> list[dict]:
    """Stretches that may overlap, as runs that do not touch."""
    runs: list[dict] = []
    for first, end in sorted((p["first"], min(p["end"], size)) for p in parts or []):
        if runs and first <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        elif first < end:
            runs.append({"first": first, "end": end})
    return runs


def remove_repeated(df: DataFrame, most: int = SHARD_BYTES) -> DataFrame:
    """``df`` with ``repeated``, per row the bytes of its text (``size``), the runs of
    them that are ``removed`` (first and end) and the bytes that are ``kept``.
    Keys with more than ``most`` bytes are not sorted in one array."""
    parts = repeated_parts(df, most).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("first", "end")).alias("_parts"))
    out = StructType.fromDDL("size bigint, removed array<struct<first:int,end:int>>, kept binary")
    arrow = pa.struct(list(to_arrow_schema(out)))

    @F.arrow_udf(out)
    def apply(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, parts, strict=True):
            raw = (text.as_py() or "").encode("utf-8", "replace")
            runs = runs_of(found.as_py(), len(raw))
            cuts = [0, *(x for r in runs for x in (r["first"], r["end"])), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
            rows.append({"size": len(raw), "removed": runs, "kept": kept})
        return pa.array(rows, arrow)

    joined = df.join(parts, F.col("doc_id") == F.col("_of"), "left")
    return joined.withColumn("repeated", apply("text", "_parts")).drop("_of", "_parts")

"""Running Python over the Arrow batches of a DataFrame in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays made from a slice take tens of bytes for each of its bytes.
BATCH_BYTES = 1_000_000
# Spark hands rows to Python in batches that both sides hold whole.
HANDED_KEY, HANDED_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000


def hand_over_in_parts(df: DataFrame) -> None:
    """Small batches between Spark and Python, unless the session names a size."""
    conf = df.sparkSession.conf
    if conf.get(HANDED_KEY, None) is None:
        conf.set(HANDED_KEY, str(HANDED_BYTES))


def slices(batch: pa.RecordBatch, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of about ``most`` bytes of text each, one row at least."""
    size = np.full(batch.num_rows, 16, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type):
            size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    upto, start = np.cumsum(size), 0
    while start < batch.num_rows:
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def weight(row: list) -> int:
    return 16 + sum(len(v) for v in row if isinstance(v, (str, bytes, list, np.ndarray)))


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[list]], schema: str) -> DataFrame:
    """``rows`` of every bounded slice of ``df``, as a DataFrame of ``schema``."""
    out = to_arrow_schema(StructType.fromDDL(schema))

    def flush(held: list[list]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                for row in rows(part):
                    held.append(row)
                    size += weight(row)
                    if size >= BATCH_BYTES:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    hand_over_in_parts(df)
    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, arrays: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """As ``map_batches``, for functions that return whole columns of a slice."""
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = arrays(part)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    hand_over_in_parts(df)
    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each text starts in them (one more
    entry for the end). Nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    first, last = int(starts[0]), int(starts[-1])
    held = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return held, starts - first

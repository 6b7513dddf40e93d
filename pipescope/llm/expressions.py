"""Column helpers that keep text work inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names
    it. A plain expression inside a lambda would be computed again for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, hint: Column, groups: int = 0) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap: array of start, end (code
    points, exclusive), text and, of a pattern with ``groups``, what the last one
    holds. ``hint`` is a cheaper test that every text with a match passes."""
    found = f"(?s)\\G(.*?)({pattern})"  # each search goes on where the last one ended
    kind = "array<struct<start:int,end:int,text:string,last:string>>"
    between, whole = F.regexp_extract_all(text, F.lit(found), F.lit(1)), F.regexp_extract_all(text, F.lit(found), F.lit(2))
    last = F.regexp_extract_all(text, F.lit(found), F.lit(2 + groups)) if groups else whole

    def add(so_far: Column, m: Column) -> Column:
        start = F.coalesce(F.try_element_at(so_far, F.lit(-1))["end"], F.lit(0)) + F.length(m["between"])
        one = F.struct(start.alias("start"), (start + F.length(m["whole"])).alias("end"), m["whole"].alias("text"), m["last"].alias("last"))
        return F.concat(so_far, F.array(one).cast(kind))

    none = F.array().cast(kind)
    all_of_it = F.arrays_zip(between.alias("between"), whole.alias("whole"), last.alias("last"))
    return F.when(hint, F.aggregate(all_of_it, none, add)).otherwise(none)

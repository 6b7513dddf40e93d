"""Path helpers as Spark column expressions (JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def last_segment(path: Column | str) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(_c(path), "/", -1)


def last_segments(path: Column | str, n: int) -> Column:
    return F.substring_index(_c(path), "/", -n)


def strip_extension(name: Column | str) -> Column:
    """Drop the last '.xyz' extension of a file name or path."""
    return F.regexp_replace(_c(name), r"\.[^./]*$", "")


def parent_dir(path: Column | str) -> Column:
    """Directory of a relative path: '' for a file at the root."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_replace(p, r"/[^/]*$", "")).otherwise(F.lit(""))


def trailing_match_sql(a: str, b: str, exclude_dots: bool = False) -> str:
    """SQL: number of equal trailing '/'-segments of two paths.

    With ``exclude_dots`` a '.' or '..' segment never counts as equal.
    """
    ra = f"reverse(split({a}, '/'))"
    rb = f"reverse(split({b}, '/'))"
    n = f"least(size({ra}), size({rb}))"
    eq = f"element_at({ra}, i) = element_at({rb}, i)"
    if exclude_dots:
        eq += f" AND element_at({ra}, i) NOT IN ('.', '..')"
    flags = f"transform(sequence(1, {n}), i -> {eq})"
    pos = f"array_position({flags}, false)"
    return f"CAST(CASE WHEN {pos} = 0 THEN {n} ELSE {pos} - 1 END AS INT)"


def trailing_match(a: Column | str, b: Column | str, exclude_dots: bool = False) -> Column:
    if not isinstance(a, str) or not isinstance(b, str):
        raise TypeError("trailing_match takes column names")
    return F.expr(trailing_match_sql(a, b, exclude_dots))


def normalise_path(path: Column | str) -> Column:
    """Runs of '/' become one; a trailing '/' is dropped except for '/' itself."""
    p = F.regexp_replace(_c(path), "/+", "/")
    return F.when(p == "/", p).otherwise(F.regexp_replace(p, "/$", ""))


def base_path(uri: Column | str) -> Column:
    """Storage folder of a dataset URI template.

    '/' + the segments that remain after dropping a scheme and authority
    (``hdfs://host:port``), empty segments and any segment containing '$'.
    '${nameNode}/data/a/b/${YEAR}' gives '/data/a/b'.
    """
    u = F.regexp_replace(_c(uri), r"^\s+|\s+$", "")
    no_scheme = F.regexp_replace(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    segs = F.filter(F.split(no_scheme, "/"), lambda s: (s != "") & (F.instr(s, "$") == 0))
    return F.concat(F.lit("/"), F.array_join(segs, "/"))

"""XML documents as element rows.

Spark's ``from_xml`` needs a fixed schema and keeps neither element order
across tags nor source positions, while the project checks need both (child
counts of any tag, first-of-kind lookups, the line and column of each
element). So each document is parsed once, in an Arrow UDF built on the
standard library's expat parser, into a flat array of elements in document
order. Everything downstream (extraction, validation, linking) is
ordinary Spark SQL over that array.

Each element carries its parent and the indexes of its children, so children
are read with ``element_at(elements, i + 1)`` instead of a search, and its
0-based rank among elements of the same name (``nth``).
"""

from __future__ import annotations

import xml.parsers.expat as expat
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

BOM = "\ufeff"  # byte-order mark, skipped before parsing

ATTR = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])

ELEMENT = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("attrs", T.ArrayType(ATTR)),
        T.StructField("text", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("kids", T.ArrayType(T.IntegerType())),
        T.StructField("nth", T.IntegerType()),
    ]
)

PARSED = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("xmlns", T.StringType()),
        T.StructField("elements", T.ArrayType(ELEMENT)),
    ]
)


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


def parse_document(text):
    """One document -> dict of PARSED fields. Pure Python, used per row."""
    if text is None:
        return {"well_formed": False, "error": "no content", "root": None, "xmlns": None, "elements": None}
    if text.startswith(BOM):
        text = text[1:]
    data = text.encode("utf-8")
    parser = expat.ParserCreate("utf-8")  # the text is decoded already, whatever its header names
    elements = []
    stack = []
    chunks = {}
    seen = {}

    def start(name, attrs):
        idx = len(elements)
        parent = stack[-1] if stack else -1
        tag = _local(name)
        path = tag if parent < 0 else elements[parent]["path"] + "/" + tag
        elements.append(
            {
                "idx": idx,
                "parent": parent,
                "depth": len(stack),
                "tag": tag,
                "path": path,
                "attrs": [{"k": k, "v": v} for k, v in attrs.items()],
                "text": None,
                "offset": parser.CurrentByteIndex,
                "kids": [],
                "nth": seen.get(tag, 0),
            }
        )
        seen[tag] = seen.get(tag, 0) + 1
        if parent >= 0:
            elements[parent]["kids"].append(idx)
        stack.append(idx)

    def end(name):
        idx = stack.pop()
        elements[idx]["text"] = "".join(chunks.pop(idx, ()))

    def chars(data_):
        if stack:
            chunks.setdefault(stack[-1], []).append(data_)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(data, True)
    except expat.ExpatError as exc:
        return {"well_formed": False, "error": str(exc), "root": None, "xmlns": None, "elements": None}
    # byte offsets -> 1-based line and character column ('\n' splits lines)
    line, line_start, pos = 1, 0, 0
    for el in elements:
        off = el.pop("offset")
        nl = data.count(b"\n", pos, off)
        if nl:
            line += nl
            line_start = data.rfind(b"\n", pos, off) + 1
        pos = off
        el["line"] = line
        el["col"] = len(data[line_start:off].decode("utf-8", errors="replace")) + 1
    root = elements[0] if elements else None
    xmlns = None
    if root is not None:
        for a in root["attrs"]:
            if a["k"] == "xmlns":
                xmlns = a["v"]
    return {
        "well_formed": True,
        "error": None,
        "root": root["tag"] if root else None,
        "xmlns": xmlns,
        "elements": elements,
    }


# Characters of XML whose elements a worker holds at once; as Python objects they take
# some twenty times as much.
HELD_CHARS = 500_000


def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The parsed documents of each batch, in parts of bounded size: a batch holds up to
    10,000 documents, and more of them as the table grows."""
    kind = to_arrow_type(PARSED)
    for batch in batches:
        held, size = [], 0
        for content in batch:
            text = content.as_py()
            held.append(parse_document(text))
            size += len(text or "")
            if size >= HELD_CHARS:
                yield pa.array(held, kind)
                held, size = [], 0
        if held:
            yield pa.array(held, kind)


# Marked non-deterministic only so that the optimizer never copies the call
# into a filter above it: each document is parsed exactly once per query.
parse_xml = arrow_udf(parse_batches, PARSED).asNondeterministic()


def attr(element: Column | str, name: str) -> Column:
    """Attribute value of an element struct, null when absent."""
    el = F.col(element) if isinstance(element, str) else element
    values = F.transform(F.filter(el["attrs"], lambda a: a["k"] == F.lit(name)), lambda a: a["v"])
    return F.try_element_at(values, F.lit(1))


def has_attr(element: Column | str, name: str) -> Column:
    el = F.col(element) if isinstance(element, str) else element
    return F.exists(el["attrs"], lambda a: a["k"] == F.lit(name))

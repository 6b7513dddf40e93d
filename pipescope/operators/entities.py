"""Entities of the project trees: documents, coordinators, datasets, events.

Input is a snapshot table (``project_id, commit_id, path, content``). XML
files are parsed once into element arrays (see ``functions.xml``); every
extraction below is a filter over that array plus ``posexplode`` for the
0-based order of the extracted elements. Child lookups use the children's
indexes, so each document costs time linear in its size.

Files are read as stored: template tags stay unreplaced. Element texts are
trimmed of surrounding white space; attribute values are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.functions.xml import parse_xml
from pipescope.sources.snapshots import FILE_KEY

KNOWN_ROOTS = ("datasets", "coordinator-app", "workflow-app")
VARIABLE_PATTERN = r"\$\{([A-Za-z0-9_.\-]+)\}"


# --- SQL snippets over an element `e` of `doc.elements` ---------------------

def ws_trim(x: str) -> str:
    """Trim any white space (Spark's trim removes only spaces)."""
    return f"regexp_replace({x}, '^\\\\s+|\\\\s+$', '')"


def kids(e: str = "e") -> str:
    return f"transform({e}.kids, i -> element_at(doc.elements, i + 1))"


def attr(name: str, e: str = "e") -> str:
    return f"try_element_at(transform(filter({e}.attrs, a -> a.k = '{name}'), a -> a.v), 1)"


def has_attr(name: str, e: str = "e") -> str:
    return f"exists({e}.attrs, a -> a.k = '{name}')"


def child_text(tag: str, e: str = "e") -> str:
    raw = f"try_element_at(transform(filter({kids(e)}, k -> k.tag = '{tag}'), k -> k.text), 1)"
    return ws_trim(raw)


def n_children(tag: str, e: str = "e") -> str:
    return f"size(filter({e}.kids, i -> element_at(doc.elements, i + 1).tag = '{tag}'))"


def first_text(path: str) -> str:
    raw = f"try_element_at(transform(filter(doc.elements, x -> x.path = '{path}'), x -> x.text), 1)"
    return ws_trim(raw)


def root_attr(name: str) -> str:
    return attr(name, "element_at(doc.elements, 1)")


def version_of(xmlns_col: str) -> str:
    return f"CASE WHEN {xmlns_col} IS NULL THEN NULL ELSE substring_index({xmlns_col}, ':', -1) END"


# --- documents ---------------------------------------------------------------

def documents(snapshot: DataFrame) -> DataFrame:
    """XML files of a snapshot with their parsed form in column ``doc`` and the names
    of all ``${name}`` variables in their text in ``uses``. The text itself is left out,
    so it need not be stored beside its parsed form."""
    xml = snapshot.filter(F.col("path").endswith(".xml"))
    uses = F.regexp_extract_all(F.col("content"), F.lit(VARIABLE_PATTERN), 1)
    return xml.select(*FILE_KEY, uses.alias("uses"), parse_xml(F.col("content")).alias("doc"))


def well_formed(docs: DataFrame, root: str | None = None) -> DataFrame:
    out = docs.filter(F.col("doc.well_formed"))
    if root is not None:
        out = out.filter(F.col("doc.root") == root)
    return out


def explode_elements(docs: DataFrame, where: str, fields: dict[str, str], keep: tuple = ()) -> DataFrame:
    """One row per element matching ``where`` with ``position`` = its 0-based order.

    ``fields`` are SQL expressions over the element ``e``; they are computed
    inside the array before exploding, so the document is not copied per row.
    """
    struct_sql = "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"
    arr = F.expr(f"transform(filter(doc.elements, e -> {where}), e -> {struct_sql})")
    return docs.select(*FILE_KEY, *keep, F.posexplode(arr).alias("position", "x")).select(
        *FILE_KEY, *keep, "position", "x.*"
    )


def entity_scan(docs: DataFrame) -> DataFrame:
    """Every XML file with its root element, default namespace and schema version."""
    return docs.select(
        *FILE_KEY,
        F.col("doc.root").alias("root_label"),
        F.col("doc.xmlns").alias("xmlns"),
        F.expr(version_of("doc.xmlns")).alias("version"),
        F.col("doc.well_formed").alias("well_formed"),
    )


def malformed_documents(scan: DataFrame) -> DataFrame:
    """Files that do not parse, or whose root is none of the known kinds."""
    bad = scan.filter(~F.col("well_formed") | ~F.col("root_label").isin(*KNOWN_ROOTS) | F.col("root_label").isNull())
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).otherwise(F.lit("unknown_root"))
    message = F.when(
        ~F.col("well_formed"), F.concat(F.lit("document is not well-formed XML: "), F.col("path"))
    ).otherwise(F.concat(F.lit("unknown root element '"), F.coalesce(F.col("root_label"), F.lit("")), F.lit("'")))
    return bad.select(
        *FILE_KEY, F.lit("XmlValidation").alias("name"), reason.alias("reason"), message.alias("message")
    )


def extract_coordinators(docs: DataFrame) -> DataFrame:
    """One row per coordinator document: schedule, controls, workflow path."""
    c = well_formed(docs, "coordinator-app")
    return c.select(
        *FILE_KEY,
        F.expr(root_attr("name")).alias("name"),
        F.expr(root_attr("frequency")).alias("frequency"),
        F.expr(root_attr("start")).alias("start"),
        F.expr(root_attr("end")).alias("end"),
        F.expr(root_attr("timezone")).alias("timezone"),
        F.expr(first_text("coordinator-app/controls/timeout")).alias("timeout"),
        F.expr(first_text("coordinator-app/controls/concurrency")).alias("concurrency"),
        F.expr(first_text("coordinator-app/controls/throttle")).alias("throttle"),
        F.expr(first_text("coordinator-app/action/workflow/app-path")).alias("wpath"),
        F.expr(version_of("doc.xmlns")).alias("version"),
    )


def extract_datasets(docs: DataFrame) -> DataFrame:
    """Dataset definitions of bundles and inline ones of coordinators."""
    where = "e.path IN ('datasets/dataset', 'coordinator-app/datasets/dataset')"
    fields = {
        "owner_kind": "CASE WHEN e.depth = 1 THEN 'bundle' ELSE 'coordinator' END",
        "name": attr("name"),
        "frequency": attr("frequency"),
        "initial_instance": attr("initial-instance"),
        "timezone": attr("timezone"),
        "uri": child_text("uri-template"),
        "done_flag": child_text("done-flag"),
    }
    return explode_elements(well_formed(docs), where, fields).select(
        *FILE_KEY, "owner_kind", "position", "name", "frequency", "initial_instance", "timezone", "uri", "done_flag"
    )


def list_databundles(docs: DataFrame) -> DataFrame:
    """Bundle files with the dataset names they define, in document order."""
    b = well_formed(docs, "datasets")
    names = F.expr(f"transform(filter(doc.elements, e -> e.path = 'datasets/dataset'), e -> {attr('name')})")
    return b.select(*FILE_KEY, names.alias("datasets")).withColumn("n_datasets", F.size("datasets"))


def extract_includes(docs: DataFrame) -> DataFrame:
    fields = {"coordinator": root_attr("name"), "include_path": ws_trim("e.text")}
    return explode_elements(
        well_formed(docs, "coordinator-app"), "e.path = 'coordinator-app/datasets/include'", fields
    ).select(*FILE_KEY, "coordinator", "position", "include_path")


def extract_input_events(docs: DataFrame, with_presence: bool = False) -> DataFrame:
    fields = {
        "coordinator": root_attr("name"),
        "name": attr("name"),
        "dataset_name": attr("dataset"),
        "instance": f"coalesce({child_text('instance')}, '')",
        "start_instance": f"coalesce({child_text('start-instance')}, '')",
        "end_instance": f"coalesce({child_text('end-instance')}, '')",
        "n_instances": n_children("instance"),
        "has_start": f"{n_children('start-instance')} > 0",
        "has_end": f"{n_children('end-instance')} > 0",
    }
    out = explode_elements(well_formed(docs, "coordinator-app"), "e.path = 'coordinator-app/input-events/data-in'", fields)
    cols = [*FILE_KEY, "coordinator", "position", "name", "dataset_name", "instance", "start_instance", "end_instance", "n_instances"]
    if with_presence:
        cols += ["has_start", "has_end"]
    return out.select(*cols)


def extract_output_events(docs: DataFrame) -> DataFrame:
    fields = {
        "coordinator": root_attr("name"),
        "name": attr("name"),
        "dataset_name": attr("dataset"),
        "instance": f"coalesce({child_text('instance')}, '')",
    }
    out = explode_elements(
        well_formed(docs, "coordinator-app"), "e.path = 'coordinator-app/output-events/data-out'", fields
    )
    return out.select(*FILE_KEY, "coordinator", "position", "name", "dataset_name", "instance")


def extract_coordinator_variables(docs: DataFrame) -> DataFrame:
    """Configuration properties a coordinator passes to its workflow."""
    fields = {
        "coordinator": root_attr("name"),
        "name": child_text("name"),
        "value": f"coalesce({child_text('value')}, '')",
    }
    where = "e.path = 'coordinator-app/action/workflow/configuration/property'"
    out = explode_elements(well_formed(docs, "coordinator-app"), where, fields)
    return out.select(*FILE_KEY, "coordinator", "position", "name", "value")


def workflow_variables(docs: DataFrame) -> DataFrame:
    """Every ``${name}`` a workflow document uses, duplicates kept, in text order."""
    w = well_formed(docs, "workflow-app")
    return w.select(*FILE_KEY, F.posexplode("uses").alias("position", "name"))


def workflow_file_refs(docs: DataFrame) -> DataFrame:
    """``<file>`` elements anywhere in a workflow: reference, alias after '#', absoluteness."""
    w = well_formed(docs, "workflow-app")
    out = explode_elements(w, "e.tag = 'file'", {"text": ws_trim("e.text")})
    has_hash = F.instr("text", "#") > 0
    ref = F.expr(ws_trim("substring_index(text, '#', 1)"))
    alias = F.when(has_hash, F.expr("substr(text, instr(text, '#') + 1)"))
    return out.select(
        *FILE_KEY,
        "position",
        ref.alias("ref"),
        alias.alias("alias"),
    ).withColumn("is_absolute", F.col("ref").startswith("/") | F.col("ref").rlike("^[A-Za-z][A-Za-z0-9+.\\-]*:"))


POSITION_TAGS = ("coordinator-app", "workflow-app", "dataset", "include", "data-in", "data-out", "property")


def element_positions(docs: DataFrame) -> DataFrame:
    """Line and column of each entity element; ordinal counts elements of one name."""
    tags = ", ".join(f"'{t}'" for t in POSITION_TAGS)
    where = f"e.tag IN ({tags}) OR (e.tag = 'datasets' AND e.depth = 0)"
    out = explode_elements(
        well_formed(docs), where, {"element": "e.tag", "ordinal": "e.nth", "row": "e.line", "col": "e.col"}
    )
    return out.select(*FILE_KEY, "element", "ordinal", "row", "col")


def input_logic(docs: DataFrame) -> DataFrame:
    """Top-level input logic of a coordinator: operator (and / or / combine),
    optional ``min`` and the event names it lists, in order."""
    c = well_formed(docs, "coordinator-app")
    where = "e.path IN ('coordinator-app/input-logic/and', 'coordinator-app/input-logic/or', 'coordinator-app/input-logic/combine')"
    events = f"transform(filter({kids()}, k -> k.tag = 'data-in'), k -> {attr('dataset', 'k')})"
    fields = {"op": "e.tag", "min": f"try_cast({attr('min')} AS INT)", "events": events}
    out = explode_elements(c, where, fields)
    return out.filter(F.col("position") == 0).select(*FILE_KEY, "op", "min", "events")

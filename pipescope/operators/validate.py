"""Structural rules of coordinator, bundle and workflow documents as column predicates.

Each rule is a filter over the parsed element arrays (see ``entities``), so
all rules run in one scan of the documents with no shuffle. The identifier
rule is a flat, anchored pattern: linear time on any name length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.operators.entities import attr, explode_elements, has_attr, kids, n_children, version_of, well_formed
from pipescope.sources.snapshots import FILE_KEY

# identifier rule: a letter, then letters, digits, '-' or '_'; workflow names may also start with '_'
IDENTIFIER = r"^[a-zA-Z][-_a-zA-Z0-9]*\z"
WORKFLOW_IDENTIFIER = r"^[a-zA-Z_][-_a-zA-Z0-9]*\z"

REQUIRED = {
    "coordinator-app": ("name", "frequency", "start", "end", "timezone"),
    "dataset": ("name", "frequency", "initial-instance", "timezone"),
}
WORKFLOW_NODES = ("start", "action", "kill", "end", "fork", "join", "decision")

# element -> first schema version that allows it, per document kind
COORDINATOR_SINCE = {"throttle": "0.2", "parameters": "0.4", "input-logic": "0.5"}
WORKFLOW_SINCE = {"retry-policy": "0.5", "chgrp": "0.5"}


def validate_required_attributes(docs: DataFrame) -> DataFrame:
    d = well_formed(docs)
    parts = []
    for entity, attrs in REQUIRED.items():
        where = "e.depth = 0 AND e.tag = 'coordinator-app'" if entity == "coordinator-app" else "e.tag = 'dataset'"
        missing = [f"IF({has_attr(a)}, NULL, '{a}')" for a in attrs]
        if entity == "dataset":
            missing.append(f"IF({n_children('uri-template')} > 0, NULL, 'uri-template')")
        fields = {
            "entity": "e.tag",
            "ordinal": "e.nth",
            "entity_name": attr("name"),
            "missing": f"filter(array({', '.join(missing)}), x -> x IS NOT NULL)",
        }
        parts.append(explode_elements(d, where, fields).drop("position"))
    out = parts[0].unionByName(parts[1])
    return out.select(*FILE_KEY, "entity", "ordinal", "entity_name", F.explode("missing").alias("attribute"))


def validate_identifiers(docs: DataFrame) -> DataFrame:
    d = well_formed(docs)
    coord_like = d.filter(F.col("doc.root").isin("coordinator-app", "datasets"))
    wf = d.filter(F.col("doc.root") == "workflow-app")
    fields = {"entity": "e.tag", "ordinal": "e.nth", "value": attr("name")}
    c = explode_elements(
        coord_like,
        f"(e.tag IN ('dataset', 'data-in', 'data-out') OR (e.depth = 0 AND e.tag = 'coordinator-app')) AND {has_attr('name')}",
        fields,
    ).withColumn("ok", F.col("value").rlike(IDENTIFIER))
    nodes = ", ".join(f"'{t}'" for t in WORKFLOW_NODES)
    w = explode_elements(
        wf,
        f"((e.depth = 0 AND e.tag = 'workflow-app') OR (e.depth = 1 AND e.tag IN ({nodes}))) AND {has_attr('name')}",
        fields,
    ).withColumn("ok", F.col("value").rlike(WORKFLOW_IDENTIFIER))
    return c.unionByName(w).filter(~F.col("ok")).select(*FILE_KEY, "entity", "ordinal", "value")


def validate_instance_choice(inputs: DataFrame) -> DataFrame:
    """``inputs`` from ``extract_input_events(..., with_presence=True)``."""
    has_inst = F.col("n_instances") > 0
    has_range = F.col("has_start") | F.col("has_end")
    valid = (has_inst & ~has_range) | (~has_inst & F.col("has_start") & F.col("has_end"))
    problem = F.when(has_inst & has_range, F.lit("both")).otherwise(F.lit("neither"))
    return inputs.filter(~valid).select(*FILE_KEY, "position", "name", problem.alias("problem"))


def validate_workflow_structure(docs: DataFrame) -> DataFrame:
    d = well_formed(docs)
    coord = d.filter(F.col("doc.root") == "coordinator-app").select(
        *FILE_KEY,
        F.lit("coord_action").alias("rule"),
        F.expr(attr("name", "element_at(doc.elements, 1)")).alias("element_name"),
        F.expr(n_children("action", "element_at(doc.elements, 1)")).alias("count"),
    ).filter(F.col("count") != 1)
    wf = d.filter(F.col("doc.root") == "workflow-app")
    root_name = F.expr(attr("name", "element_at(doc.elements, 1)"))
    starts = wf.select(
        *FILE_KEY, F.lit("wf_start").alias("rule"), root_name.alias("element_name"),
        F.expr(n_children("start", "element_at(doc.elements, 1)")).alias("count"),
    )
    ends = wf.select(
        *FILE_KEY, F.lit("wf_end").alias("rule"), root_name.alias("element_name"),
        F.expr(n_children("end", "element_at(doc.elements, 1)")).alias("count"),
    )
    n_ok, n_err = n_children("ok"), n_children("error")
    actions = explode_elements(
        wf, "e.depth = 1 AND e.tag = 'action'",
        {"element_name": attr("name"), "n_ok": n_ok, "n_err": n_err, "n_kids": "size(e.kids)"},
    )
    transitions = actions.filter((F.col("n_ok") != 1) | (F.col("n_err") != 1)).select(
        *FILE_KEY, F.lit("action_transitions").alias("rule"), "element_name", (F.col("n_ok") + F.col("n_err")).alias("count")
    )
    body_n = F.col("n_kids") - F.col("n_ok") - F.col("n_err")
    bodies = actions.filter(body_n != 1).select(*FILE_KEY, F.lit("action_body").alias("rule"), "element_name", body_n.alias("count"))
    forks = explode_elements(
        wf, "e.depth = 1 AND e.tag = 'fork'", {"element_name": attr("name"), "count": n_children("path")}
    ).filter(F.col("count") < 2).select(*FILE_KEY, F.lit("fork_paths").alias("rule"), "element_name", "count")
    cases = (
        f"size(filter({kids()}, s -> s.tag = 'switch')) + 0"
    )
    switch_cases = f"aggregate(filter({kids()}, s -> s.tag = 'switch'), 0, (acc, s) -> acc + {n_children('case', 's')})"
    switch_defaults = f"aggregate(filter({kids()}, s -> s.tag = 'switch'), 0, (acc, s) -> acc + {n_children('default', 's')})"
    decisions = explode_elements(
        wf, "e.depth = 1 AND e.tag = 'decision'",
        {"element_name": attr("name"), "n_switch": cases, "n_case": switch_cases, "n_default": switch_defaults},
    ).filter((F.col("n_case") < 1) | (F.col("n_default") != 1)).select(
        *FILE_KEY, F.lit("decision_cases").alias("rule"), "element_name",
        F.when(F.col("n_case") < 1, F.col("n_case")).otherwise(F.col("n_default")).alias("count"),
    )
    out = coord
    for part in (starts.filter(F.col("count") != 1), ends.filter(F.col("count") != 1), transitions, bodies, forks, decisions):
        out = out.unionByName(part)
    return out.select(*FILE_KEY, "rule", "element_name", F.col("count").cast("int"))


def version_number(v: F.Column) -> F.Column:
    """'0.10' -> [0, 10] for numeric comparison; null when not numeric."""
    parts = F.split(v, r"\.")
    nums = F.transform(parts, lambda p: p.try_cast("int"))
    return F.when(F.forall(nums, lambda x: x.isNotNull()), nums)


def validate_schema_versions(docs: DataFrame) -> DataFrame:
    d = well_formed(docs).filter(F.col("doc.xmlns").isNotNull())
    d = d.withColumn("version", F.expr(version_of("doc.xmlns")))
    rules = []
    for root, table in (("coordinator-app", COORDINATOR_SINCE), ("workflow-app", WORKFLOW_SINCE)):
        for element, since in table.items():
            used = f"exists(doc.elements, e -> e.tag = '{element}')"
            if element == "retry-policy":
                used = f"({used} OR exists(doc.elements, e -> {has_attr('retry-policy')}))"
            rules.append(
                d.filter((F.col("doc.root") == root) & F.expr(used)).select(
                    *FILE_KEY, F.lit(element).alias("element"), "version", F.lit(since).alias("min_version")
                )
            )
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    v, m = version_number(F.col("version")), version_number(F.col("min_version"))
    return out.filter(v.isNotNull() & (v < m)).select(*FILE_KEY, "element", "version", "min_version")


def parse_utc_minute(c: F.Column) -> F.Column:
    """'yyyy-MM-ddTHH:mmZ' -> timestamp (UTC); null for any other form."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$")
    return F.when(ok, F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm'Z'")))


def bad_time_ranges(coordinators: DataFrame) -> DataFrame:
    s, e = parse_utc_minute(F.col("start")), parse_utc_minute(F.col("end"))
    return coordinators.filter(s.isNotNull() & e.isNotNull() & (s >= e)).select(*FILE_KEY, "name", "start", "end")

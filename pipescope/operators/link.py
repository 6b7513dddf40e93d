"""Linking entities to each other within a snapshot.

Best-match joins (include -> bundle, workflow path -> workflow document,
file reference -> project file) are blocked equi-joins: a candidate must share
the last path segment (two segments where a score of two is required), so
each reference only meets the few files of its snapshot with the same name,
never every file. The score is then the number of equal trailing segments,
and the best candidate is a ``min`` over ``(-score, path)``, an aggregate
with map-side partial merge.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pipescope.functions.paths import last_segment, last_segments, trailing_match
from pipescope.sources.snapshots import FILE_KEY, SNAPSHOT_KEY


def _best(df: DataFrame, key: list[str], score: str, path: str) -> DataFrame:
    """Per key, the candidate with the highest score, ties to the smallest path."""
    pick = F.when(F.col(path).isNotNull(), F.struct((-F.col(score)).alias("neg"), F.col(path).alias("p")))
    return df.groupBy(*key).agg(F.min(pick).alias("best")).select(
        *key, F.col("best.p").alias(path), (-F.col("best.neg")).cast("int").alias(score)
    )


def link_includes(includes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Each include -> the bundle file with the most equal trailing segments.

    Candidates share the include's last segment; '.' and '..' never count.
    """
    inc = includes.withColumn("base", last_segment("include_path"))
    cand = bundles.select(*SNAPSHOT_KEY, F.col("path").alias("bundle_path"), last_segment("path").alias("base"))
    pairs = inc.join(cand, [*SNAPSHOT_KEY, "base"], "left").withColumn(
        "score", F.when(F.col("bundle_path").isNotNull(), trailing_match("include_path", "bundle_path", True))
    )
    best = _best(pairs, [*FILE_KEY, "position", "include_path"], "score", "bundle_path")
    return best.select(*FILE_KEY, "position", "include_path", "bundle_path", "score")


def longest_common_substring(a: str, b: str) -> str:
    """Longest string that is a substring of both; among equally long ones the
    one ending last in ``a``. Dynamic programming over one row at a time."""
    if not a or not b:
        return ""
    prev = [0] * (len(b) + 1)
    best_len, best_end = 0, 0
    for i in range(1, len(a) + 1):
        cur = [0] * (len(b) + 1)
        ai = a[i - 1]
        for j in range(1, len(b) + 1):
            if ai == b[j - 1]:
                v = prev[j - 1] + 1
                cur[j] = v
                if v >= best_len:
                    best_len, best_end = v, i
        prev = cur
    return a[best_end - best_len : best_end]


@pandas_udf(T.StringType())
def lcs(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([longest_common_substring(x or "", y or "") for x, y in zip(a, b)])


def link_includes_lcs(includes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Legacy matcher: longest common substring that both paths end with.

    The legacy semantics compare an include with every bundle of its snapshot,
    so the pairs are formed per snapshot (an equi-join on the snapshot key);
    the substring itself is computed in Arrow batches.
    """
    cand = bundles.select(*SNAPSHOT_KEY, F.col("path").alias("bundle_path"))
    pairs = includes.join(cand, SNAPSHOT_KEY, "left").withColumn(
        "c", F.when(F.col("bundle_path").isNotNull(), lcs(F.col("include_path"), F.col("bundle_path")))
    )
    ok = F.col("include_path").endswith(F.col("c")) & F.col("bundle_path").endswith(F.col("c"))
    pairs = pairs.withColumn("lcs_length", F.when(ok, F.length("c"))).withColumn(
        "bundle_path", F.when(ok, F.col("bundle_path"))
    )
    best = _best(pairs, [*FILE_KEY, "position", "include_path"], "lcs_length", "bundle_path")
    return best.select(*FILE_KEY, "position", "include_path", "bundle_path", "lcs_length")


def events(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    cols = [*FILE_KEY, "coordinator", "position", F.col("name").alias("event_name"), "dataset_name"]
    return inputs.select(F.lit("in").alias("kind"), *cols).unionByName(
        outputs.select(F.lit("out").alias("kind"), *cols)
    )


def link_events(inputs: DataFrame, outputs: DataFrame, datasets: DataFrame, include_links: DataFrame) -> DataFrame:
    """Each event -> the dataset definition it names.

    Candidates are the coordinator's inline datasets (which win) and the
    datasets of the bundles its includes link to (the later include wins).
    Candidates are ranked per (coordinator file, name) before the join, so
    each event meets exactly one row.
    """
    ds = datasets.select(
        *SNAPSHOT_KEY, "path", "owner_kind", F.col("position").alias("ds_pos"), "name", "uri", "frequency",
        "initial_instance", "done_flag",
    )
    inline = ds.filter(F.col("owner_kind") == "coordinator").select(
        *FILE_KEY,
        "name",
        F.col("path").alias("dataset_path"),
        "uri",
        "frequency",
        "initial_instance",
        "done_flag",
        F.struct(F.lit(1).alias("inline"), F.lit(0).alias("inc"), F.col("ds_pos").alias("pos")).alias("rank"),
    )
    linked = include_links.filter(F.col("bundle_path").isNotNull()).select(
        *FILE_KEY, F.col("position").alias("inc_pos"), "bundle_path"
    )
    bundle_ds = ds.filter(F.col("owner_kind") == "bundle").withColumnRenamed("path", "bundle_path")
    from_bundles = linked.join(bundle_ds, [*SNAPSHOT_KEY, "bundle_path"]).select(
        *FILE_KEY,
        "name",
        F.col("bundle_path").alias("dataset_path"),
        "uri",
        "frequency",
        "initial_instance",
        "done_flag",
        F.struct(F.lit(0).alias("inline"), F.col("inc_pos").alias("inc"), F.col("ds_pos").alias("pos")).alias("rank"),
    )
    cands = inline.unionByName(from_bundles)
    chosen = cands.groupBy(*FILE_KEY, "name").agg(
        F.max_by(F.struct("dataset_path", "uri", "frequency", "initial_instance", "done_flag"), "rank").alias("d")
    )
    ev = events(inputs, outputs)
    out = ev.join(
        chosen.withColumnRenamed("name", "dataset_name"), [*FILE_KEY, "dataset_name"], "left"
    )
    return out.select(
        *FILE_KEY,
        "kind",
        "position",
        "coordinator",
        "event_name",
        "dataset_name",
        F.col("d.dataset_path").alias("dataset_path"),
        F.col("d.uri").alias("uri"),
        F.col("d.frequency").alias("frequency"),
        F.col("d.initial_instance").alias("initial_instance"),
        F.col("d.done_flag").alias("done_flag"),
    )


def missing_event_datasets(linked: DataFrame) -> DataFrame:
    miss = linked.filter(F.col("dataset_path").isNull())
    msg = F.concat(
        F.lit("dataset not found in includes or inline datasets: "), F.coalesce(F.col("dataset_name"), F.lit(""))
    )
    return miss.select(
        *FILE_KEY, "kind", "position", "event_name", "dataset_name",
        F.lit("LinkError").alias("name"), msg.alias("message"),
    )


EVENT_REF = r"""coord:(dataIn|dataOut)\((['"])([A-Za-z0-9_.\-]+)\2\)"""


def event_refs_check(variables: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every ``coord:dataIn('x')`` / ``coord:dataOut('x')`` in a property value
    whose event x the coordinator does not define; all occurrences count."""
    refs = variables.select(
        *FILE_KEY,
        F.col("name").alias("variable"),
        F.arrays_zip(
            F.regexp_extract_all("value", F.lit(EVENT_REF), 1).alias("function"),
            F.regexp_extract_all("value", F.lit(EVENT_REF), 3).alias("event_name"),
        ).alias("refs"),
    ).select(*FILE_KEY, "variable", F.posexplode("refs").alias("occurrence", "r"))
    refs = refs.select(*FILE_KEY, "variable", "occurrence", F.col("r.function").alias("function"), F.col("r.event_name").alias("event_name"))
    defined = inputs.select(*FILE_KEY, F.lit("dataIn").alias("function"), F.col("name").alias("event_name")).unionByName(
        outputs.select(*FILE_KEY, F.lit("dataOut").alias("function"), F.col("name").alias("event_name"))
    )
    return refs.join(defined, [*FILE_KEY, "function", "event_name"], "left_anti").select(
        *FILE_KEY, "variable", "occurrence", "function", "event_name"
    )


def link_workflows(coordinators: DataFrame, workflow_docs: DataFrame) -> DataFrame:
    """Coordinator app-path -> workflow document, needing two equal trailing segments.

    Blocking on the last two segments is exact: a candidate with a score of
    at least two shares them.
    """
    target = F.when(
        last_segment("wpath").endswith(".xml"), F.col("wpath")
    ).otherwise(F.concat(F.col("wpath"), F.lit("/workflow.xml")))
    c = coordinators.select(*FILE_KEY, "wpath").withColumn("target", target).withColumn(
        "block", last_segments("target", 2)
    )
    w = workflow_docs.select(*SNAPSHOT_KEY, F.col("path").alias("workflow_path")).withColumn(
        "block", last_segments("workflow_path", 2)
    )
    pairs = c.join(w, [*SNAPSHOT_KEY, "block"], "left").withColumn(
        "score",
        F.when(F.col("workflow_path").isNotNull() & F.col("target").isNotNull(), trailing_match("target", "workflow_path")),
    )
    pairs = pairs.withColumn("workflow_path", F.when(F.col("score") >= 2, F.col("workflow_path"))).withColumn(
        "score", F.when(F.col("score") >= 2, F.col("score"))
    )
    best = _best(pairs, [*FILE_KEY, "wpath"], "score", "workflow_path")
    return best.select(*FILE_KEY, "wpath", "workflow_path", "score")


def undefined_workflow_variables(
    workflow_links: DataFrame, wf_variables: DataFrame, coord_variables: DataFrame
) -> DataFrame:
    """Workflow ``${name}`` uses that the linked coordinator defines no property for."""
    links = workflow_links.filter(F.col("workflow_path").isNotNull()).select(
        *SNAPSHOT_KEY, F.col("path").alias("coordinator_path"), "workflow_path"
    )
    uses = wf_variables.select(*SNAPSHOT_KEY, F.col("path").alias("workflow_path"), "position", "name")
    checked = links.join(uses, [*SNAPSHOT_KEY, "workflow_path"])
    defined = coord_variables.filter(F.col("name").isNotNull()).select(
        *SNAPSHOT_KEY, F.col("path").alias("coordinator_path"), "name"
    ).distinct()
    return checked.join(defined, [*SNAPSHOT_KEY, "coordinator_path", "name"], "left_anti").select(
        *SNAPSHOT_KEY, "coordinator_path", "workflow_path", "position", "name"
    )


def link_workflow_files(file_refs: DataFrame, files: DataFrame) -> DataFrame:
    """Relative workflow file references -> project file with the longest common suffix."""
    refs = file_refs.filter(~F.col("is_absolute")).select(*FILE_KEY, "position", "ref").withColumn(
        "base", last_segment("ref")
    )
    cand = files.select(*SNAPSHOT_KEY, F.col("path").alias("project_path")).withColumn(
        "base", last_segment("project_path")
    )
    pairs = refs.join(cand, [*SNAPSHOT_KEY, "base"], "left").withColumn(
        "n", F.when(F.col("project_path").isNotNull(), trailing_match("ref", "project_path"))
    )
    pairs = pairs.withColumn("project_path", F.when(F.col("n") >= 1, F.col("project_path")))
    best = _best(pairs, [*FILE_KEY, "position", "ref"], "n", "project_path")
    suffix = F.when(
        F.col("project_path").isNotNull(), F.array_join(F.slice(F.split("ref", "/"), -F.col("n"), F.col("n")), "/")
    )
    return best.select(
        *FILE_KEY,
        "position",
        "ref",
        suffix.alias("matched_suffix"),
        "project_path",
        F.when(F.col("project_path").isNull(), F.lit("warning")).alias("severity"),
    )

"""Named jobs over project trees: extraction, validation, linking, lineage.

Each job takes a SparkSession and the folder holding the raw tables, and
returns a DataFrame. Intermediate tables (the visible snapshot, the parsed
documents) are derived again by each job; Catalyst prunes what a job does not
need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.operators import changes as CH
from pipescope.operators import entities as E
from pipescope.operators import link as L
from pipescope.operators import lineage as G
from pipescope.operators import validate as V
from pipescope.session import cut_lineage, join_checked, scratch_path
from pipescope.sources.ancestry import nearest_marked
from pipescope.sources.snapshots import SNAPSHOT_KEY, read_snapshot, tree_snapshot, write_snapshot
from pipescope.sources.tables import Tables


class Project:
    """Derived tables of all snapshots, built lazily and shared within one job."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame | None = None,
                 one_pass: bool = False, only: DataFrame | None = None):
        """``snapshot`` replaces the visible files of ``tree_files`` (as when
        compiling files that arrive in a stream). ``one_pass`` is for jobs that
        read the parsed documents once: nothing is stored on the way. ``only``
        names the snapshots to look at (project_id, commit_id, each once), so that
        the files of all others are neither parsed nor stored."""
        self.spark, self.one_pass, self.only = spark, one_pass, only
        self.tables = Tables(spark, root)
        self._cache: dict[str, DataFrame] = {}
        if snapshot is not None:
            self._cache["snapshot"] = snapshot

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def snapshot(self) -> DataFrame:
        def build():
            files = self.tables.tree_files
            return tree_snapshot(files if self.only is None else join_checked(files, self.only, SNAPSHOT_KEY, "left_semi"))

        return self._memo("snapshot", build)

    @property
    def docs(self) -> DataFrame:
        """Parsed XML documents. Unless the job reads them only once, they are
        written to the checkpoint folder, so that no extraction, rule or link
        parses them again."""
        parsed = lambda: E.documents(self.snapshot)
        return self._memo("docs", parsed if self.one_pass else lambda: cut_lineage(parsed()))

    @property
    def coordinators(self) -> DataFrame:
        return self._memo("coordinators", lambda: E.extract_coordinators(self.docs))

    @property
    def datasets(self) -> DataFrame:
        return self._memo("datasets", lambda: E.extract_datasets(self.docs))

    @property
    def bundles(self) -> DataFrame:
        return self._memo("bundles", lambda: E.list_databundles(self.docs))

    @property
    def includes(self) -> DataFrame:
        return self._memo("includes", lambda: E.extract_includes(self.docs))

    @property
    def inputs(self) -> DataFrame:
        return self._memo("inputs", lambda: E.extract_input_events(self.docs))

    @property
    def outputs(self) -> DataFrame:
        return self._memo("outputs", lambda: E.extract_output_events(self.docs))

    @property
    def coord_variables(self) -> DataFrame:
        return self._memo("coord_variables", lambda: E.extract_coordinator_variables(self.docs))

    @property
    def wf_variables(self) -> DataFrame:
        return self._memo("wf_variables", lambda: E.workflow_variables(self.docs))

    @property
    def file_refs(self) -> DataFrame:
        return self._memo("file_refs", lambda: E.workflow_file_refs(self.docs))

    @property
    def include_links(self) -> DataFrame:
        return self._memo("include_links", lambda: L.link_includes(self.includes, self.bundles))

    @property
    def linked_events(self) -> DataFrame:
        return self._memo(
            "linked_events",
            lambda: L.link_events(self.inputs, self.outputs, self.datasets, self.include_links),
        )

    @property
    def workflow_links(self) -> DataFrame:
        wf = self.docs.filter(F.col("doc.well_formed") & (F.col("doc.root") == "workflow-app"))
        return self._memo("workflow_links", lambda: L.link_workflows(self.coordinators, wf))

    @property
    def edges(self) -> DataFrame:
        return self._memo("edges", lambda: G.lineage_edges(self.linked_events))

    @property
    def users(self) -> DataFrame:
        return self._memo("users", lambda: G.dataset_users(self.linked_events))


def tree_snapshot_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the visible files of every snapshot, partitioned by (project, commit),
    and read the table back. A rerun replaces only the partitions it writes."""
    target = target or scratch_path(spark, "snapshots")
    write_snapshot(Project(spark, root).snapshot, target)
    return read_snapshot(spark, target)


def entity_scan(spark: SparkSession, root: str) -> DataFrame:
    return E.entity_scan(Project(spark, root, one_pass=True).docs)


def malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    return E.malformed_documents(E.entity_scan(Project(spark, root, one_pass=True).docs))


def extract_coordinators(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).coordinators


def extract_datasets(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).datasets


def list_databundles(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).bundles


def extract_includes(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).includes


def extract_input_events(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).inputs


def extract_output_events(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).outputs


def extract_coordinator_variables(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).coord_variables


def workflow_variables(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).wf_variables


def workflow_file_refs(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root, one_pass=True).file_refs


def element_positions(spark: SparkSession, root: str) -> DataFrame:
    return E.element_positions(Project(spark, root, one_pass=True).docs)


def link_includes(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root).include_links


def link_includes_lcs(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return L.link_includes_lcs(p.includes, p.bundles)


def link_events(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root).linked_events.drop("coordinator", "initial_instance", "done_flag")


def missing_event_datasets(spark: SparkSession, root: str) -> DataFrame:
    return L.missing_event_datasets(Project(spark, root).linked_events)


def event_refs_check(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return L.event_refs_check(p.coord_variables, p.inputs, p.outputs)


def link_workflows(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root).workflow_links


def undefined_workflow_variables(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return L.undefined_workflow_variables(p.workflow_links, p.wf_variables, p.coord_variables)


def link_workflow_files(spark: SparkSession, root: str) -> DataFrame:
    p = Project(spark, root)
    return L.link_workflow_files(p.file_refs, p.snapshot)


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root).edges


def dataset_users(spark: SparkSession, root: str) -> DataFrame:
    return Project(spark, root).users


def external_inputs(spark: SparkSession, root: str) -> DataFrame:
    return G.external_inputs(Project(spark, root).users)


def lineage_depth(spark: SparkSession, root: str) -> DataFrame:
    return G.lineage_depth(Project(spark, root).edges)


def lineage_paths(spark: SparkSession, root: str) -> DataFrame:
    """The path that leads to each lineage node from the root of external inputs."""
    return G.lineage_paths(Project(spark, root).edges)


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    return G.cycle_nodes(Project(spark, root).edges)


def lineage_closure(spark: SparkSession, root: str, seeds: DataFrame | None = None,
                    direction: str = "down", max_hops: int | None = None) -> DataFrame:
    """Closure from chosen nodes; by default every external dataset (child of root) is a seed."""
    edges = Project(spark, root).edges
    if seeds is None:
        seeds = edges.filter(F.col("parent") == G.ROOT).select(*SNAPSHOT_KEY, F.col("child").alias("seed"))
    return G.closure(edges, seeds, direction, max_hops)


def lineage_extra_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges a tree layout of the lineage leaves out: for a node with several
    parents, every parent but the first (smallest id) is an extra link."""
    return G.tree_edges(Project(spark, root).edges)[1]


def one_hop_links(spark: SparkSession, root: str, nodes: DataFrame | None = None, direction: str = "both") -> DataFrame:
    """Edges touching chosen nodes; by default every coordinator that reads an external dataset."""
    edges = Project(spark, root).edges
    if nodes is None:
        ext = edges.filter(F.col("parent") == G.ROOT).select(*SNAPSHOT_KEY, F.col("child").alias("parent"))
        nodes = edges.join(ext, [*SNAPSHOT_KEY, "parent"], "left_semi").select(*SNAPSHOT_KEY, F.col("child").alias("node"))
    return G.one_hop(edges, nodes, direction)


def validate_required_attributes(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_required_attributes(Project(spark, root).docs)


def validate_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_identifiers(Project(spark, root).docs)


def validate_instance_choice(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_instance_choice(E.extract_input_events(Project(spark, root).docs, with_presence=True))


def validate_workflow_structure(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_workflow_structure(Project(spark, root).docs)


def validate_schema_versions(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_schema_versions(Project(spark, root).docs)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the coordinators and datasets of each snapshot since its nearest
    ancestor that is a snapshot too; a first snapshot gives no rows."""
    p = Project(spark, root)
    snapshots = p.snapshot.select(*SNAPSHOT_KEY).distinct()
    previous = cut_lineage(nearest_marked(p.tables.commits, snapshots).withColumnRenamed("up", "prev_commit_id"))
    entities = cut_lineage(CH.entity_values(p.coordinators, p.datasets))
    return CH.snapshot_changes(entities, previous)


def bad_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    return V.bad_time_ranges(Project(spark, root, one_pass=True).coordinators)


# Reference SQL of the snapshot table (DuckDB dialect, raw tables as views).
VISIBLE_FILES_SQL = r"""
SELECT project_id, commit_id, path, content, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, commit_id, path ORDER BY file_id DESC) AS rn
  FROM tree_files WHERE NOT regexp_matches(path, '(^|/)\.')
) WHERE rn = 1
"""

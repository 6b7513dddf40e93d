"""Named jobs over staged configuration and templates: profiles, layered
configuration, built-in variables, rendering, plugins and file lookup.

``now``, ``user`` and ``base`` are parameters of every rendering job, so a
rerun with the same parameters renders the same bytes (random tokens are
derived from a hash of where they are used).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipescope.functions.paths import parent_dir
from pipescope.operators import config as CF
from pipescope.operators import render as RD
from pipescope.plans.compile import Project
from pipescope.session import checkpoint_root
from pipescope.sources.folders import publish_folder, read_folder
from pipescope.sources.snapshots import SNAPSHOT_KEY

# defaults of the rendering parameters: the deploy time, the deploying user
# and the root folder that published trees go under
NOW = "2026-04-01 00:00:00"
USER = "deploy"
BASE = "/apps"


class Templates:
    """Profiles, resolved configuration and scope maps of all snapshots, built lazily."""

    def __init__(self, spark: SparkSession, root: str, now: str = NOW, user: str = USER, base: str = BASE,
                 project: Project | None = None):
        self.project = project or Project(spark, root)
        self.tables = self.project.tables
        self.now, self.user, self.base = now, user, base
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def files(self) -> DataFrame:
        return self.project.snapshot

    @property
    def profiles(self) -> DataFrame:
        return self._memo("profiles", lambda: CF.list_profiles(self.tables.config_entries))

    @property
    def resolved(self) -> DataFrame:
        return self._memo("resolved", lambda: CF.resolve_config(self.tables.config_entries, self.profiles))

    @property
    def sysvars(self) -> DataFrame:
        return self._memo(
            "sysvars",
            lambda: CF.system_variables(self.profiles, self.tables.projects, self.now, self.user, self.base),
        )

    @property
    def scopes(self) -> DataFrame:
        def build():
            dirs = self.files.select(*SNAPSHOT_KEY, parent_dir("path").alias("dir")).distinct()
            return RD.scopes(self.sysvars, self.resolved, dirs)

        return self._memo("scopes", build)


def list_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Templates(spark, root).profiles


def resolve_config(spark: SparkSession, root: str) -> DataFrame:
    return Templates(spark, root).resolved


def config_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose effective value differs between two profiles of the same snapshot.

    The values of a key meet in one short list, one entry a profile, so profiles are
    paired within the row and not by a join."""
    config = resolve_config(spark, root).select(*SNAPSHOT_KEY, "profile", "dir", "key", "value")
    profiles = config.select(*SNAPSHOT_KEY, "profile").distinct().groupBy(*SNAPSHOT_KEY).agg(F.sort_array(F.collect_list("profile")).alias("profiles"))
    values = config.groupBy(*SNAPSHOT_KEY, "dir", "key").agg(F.map_from_entries(F.collect_list(F.struct("profile", "value"))).alias("values"))
    of = lambda profile: F.try_element_at("values", profile)
    pair = lambda a, b: F.struct(a.alias("profile_a"), b.alias("profile_b"), of(a).alias("value_a"), of(b).alias("value_b"))
    pairs = F.flatten(F.transform("profiles", lambda a: F.transform(F.filter("profiles", lambda b: b > a), lambda b: pair(a, b))))
    drifted = F.filter(pairs, lambda p: ~p["value_a"].eqNullSafe(p["value_b"]))
    return values.join(profiles, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "dir", "key", F.inline(drifted)).select(
        *SNAPSHOT_KEY, "profile_a", "profile_b", "dir", "key", "value_a", "value_b"
    )


def system_variables(spark: SparkSession, root: str, now: str = NOW, user: str = USER, base: str = BASE) -> DataFrame:
    return Templates(spark, root, now, user, base).sysvars


def render_templates(spark: SparkSession, root: str, now: str = NOW, user: str = USER, base: str = BASE) -> DataFrame:
    t = Templates(spark, root, now, user, base)
    return RD.render_templates(t.files, t.scopes)


def unresolved_template_variables(spark: SparkSession, root: str, now: str = NOW, user: str = USER,
                                  base: str = BASE) -> DataFrame:
    t = Templates(spark, root, now, user, base)
    return RD.unresolved_variables(t.files, t.scopes)


def render_errors(spark: SparkSession, root: str) -> DataFrame:
    t = Templates(spark, root)
    return RD.render_errors(t.files, t.profiles)


def list_plugins(spark: SparkSession, root: str) -> DataFrame:
    return RD.list_plugins(Templates(spark, root).files)


def expand_plugins(spark: SparkSession, root: str, now: str = NOW, user: str = USER, base: str = BASE) -> DataFrame:
    t = Templates(spark, root, now, user, base)
    return RD.expand_plugins(t.files, t.scopes)


def files_by_path(spark: SparkSession, root: str, project_id: int | None = None, commit_id: str | None = None,
                  paths: list[str] | None = None) -> DataFrame:
    """Contents of requested paths of one snapshot, in request order.

    Without arguments the request is every file of the snapshot with the
    most files, listed twice in reverse path order, plus one path that does
    not exist; it is built by Spark from the data, so it grows with it.
    """
    files = Project(spark, root).snapshot
    if project_id is not None and commit_id is not None and paths is not None:
        snap = files.filter((F.col("project_id") == project_id) & (F.col("commit_id") == commit_id))
        req = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "position int, path string")
        return RD.files_by_path(snap, req)
    biggest = files.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n")).orderBy(
        F.col("n").desc(), *SNAPSHOT_KEY
    ).limit(1)
    snap = files.join(biggest.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
    listed = snap.select(F.col("path"))
    once = listed.unionByName(listed).unionByName(spark.createDataFrame([("no/such/file.xml",)], "path string"))
    req = once.select(
        (F.row_number().over(Window.orderBy(F.col("path").desc())) - 1).cast("int").alias("position"), "path"
    )
    return RD.files_by_path(snap, req)


def publish_rendered_tree(spark: SparkSession, root: str, project_id: int | None = None, commit_id: str | None = None,
                          profile: str | None = None, now: str = NOW, user: str = USER, base: str | None = None) -> DataFrame:
    """Render one snapshot for one profile and replace its published folder with the files.

    The folder is ``base``/namespace/project/commit/profile; other folders stay as they
    are. Returns what the folder then holds. Without a key the first requested (snapshot,
    profile) of the data set is published, without ``base`` below the session's shared
    checkpoint folder.
    """
    t = Templates(spark, root, now, user, base or BASE)
    names = t.tables.projects.select("project_id", "namespace", F.col("name").alias("project_name"))
    asked = t.tables.deploy_requests.select(*SNAPSHOT_KEY, "profile").distinct()
    if project_id is not None and commit_id is not None and profile is not None:
        asked = spark.createDataFrame([(project_id, commit_id, profile)], "project_id bigint, commit_id string, profile string")
    declared = t.profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile"))
    key = asked.join(declared, [*SNAPSHOT_KEY, "profile"], "left_semi").join(names, "project_id").orderBy(*SNAPSHOT_KEY, "profile").first()
    if key is None:
        raise ValueError("no such project, snapshot or profile")

    p = Project(spark, root, only=spark.createDataFrame([(key.project_id, key.commit_id)], "project_id bigint, commit_id string"))
    t = Templates(spark, root, now, user, base or BASE, project=p)
    scopes = t.scopes.where((F.col("project_id") == key.project_id) & (F.col("commit_id") == key.commit_id) & (F.col("profile") == key.profile))
    plugins = RD.expand_plugins(t.files, scopes).select("path", "content")
    rendered = RD.render_templates(t.files, scopes).select("path", "content").join(plugins, "path", "left_anti")
    target = "/".join([base or f"{checkpoint_root(spark)}/apps", key.namespace, key.project_name, key.commit_id, key.profile])
    publish_folder(rendered.unionByName(plugins), target)
    published = read_folder(spark, target).where("NOT is_dir")
    return published.select(F.lit(target).alias("dest_path"), "path", "content")


# Reference SQL of the declared profiles (DuckDB dialect, raw tables as views).
DECLARED_PROFILES_SQL = r"""
WITH r AS (
  SELECT project_id, commit_id,
         CAST(regexp_extract(key, '^profiles\.([0-9]+)\.(name|description)$', 1) AS INTEGER) AS n,
         regexp_extract(key, '^profiles\.([0-9]+)\.(name|description)$', 2) AS field, value, ordinal
  FROM config_entries
  WHERE dir = '' AND section IS NULL AND regexp_matches(key, '^profiles\.[0-9]+\.(name|description)$')
),
g AS (
  SELECT project_id, commit_id, n AS position,
         arg_max(value, ordinal) FILTER (WHERE field = 'name') AS name,
         arg_max(value, ordinal) FILTER (WHERE field = 'description') AS description
  FROM r GROUP BY project_id, commit_id, n
)
SELECT project_id, commit_id, position, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, description
FROM g WHERE name IS NOT NULL
"""

# Reference SQL of the layered configuration: effective keys of every
# configured directory and its ancestors per profile.
LAYERED_CONFIG_SQL = f"""
WITH e AS (
  SELECT project_id, commit_id, dir, section, key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, commit_id, dir, section, key ORDER BY ordinal DESC) AS rn
    FROM config_entries
  ) WHERE rn = 1
),
profiles AS (SELECT DISTINCT project_id, commit_id, name AS profile FROM ({DECLARED_PROFILES_SQL})),
has AS (SELECT DISTINCT project_id, commit_id, dir, section AS profile FROM e WHERE section IS NOT NULL),
chosen AS (
  SELECT e.project_id, e.commit_id, p.profile, e.dir AS source_dir, e.key, e.value
  FROM e JOIN profiles p ON p.project_id = e.project_id AND p.commit_id = e.commit_id
  LEFT JOIN has h ON h.project_id = e.project_id AND h.commit_id = e.commit_id AND h.dir = e.dir AND h.profile = p.profile
  WHERE (h.dir IS NOT NULL AND e.section = p.profile) OR (h.dir IS NULL AND e.section IS NULL)
),
dirs AS (SELECT DISTINCT project_id, commit_id, dir FROM e),
anc AS (
  SELECT project_id, commit_id, dir, '' AS a FROM dirs
  UNION
  SELECT project_id, commit_id, dir, array_to_string(string_split(dir, '/')[1:i], '/') AS a
  FROM dirs, generate_series(1, len(string_split(dir, '/'))) t(i) WHERE dir <> ''
),
targets AS (SELECT DISTINCT project_id, commit_id, a AS dir FROM anc),
target_anc AS (
  SELECT project_id, commit_id, dir, '' AS source_dir FROM targets
  UNION
  SELECT project_id, commit_id, dir, array_to_string(string_split(dir, '/')[1:i], '/')
  FROM targets, generate_series(1, len(string_split(dir, '/'))) t(i) WHERE dir <> ''
),
j AS (
  SELECT t.project_id, t.commit_id, c.profile, t.dir, c.key, c.value, c.source_dir,
         CASE WHEN c.source_dir = '' THEN 0 ELSE len(string_split(c.source_dir, '/')) END AS depth
  FROM target_anc t JOIN chosen c
    ON c.project_id = t.project_id AND c.commit_id = t.commit_id AND c.source_dir = t.source_dir
)
SELECT project_id, commit_id, profile, dir, key, value, source_dir FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, commit_id, profile, dir, key ORDER BY depth DESC) AS rn FROM j
) WHERE rn = 1
"""

# Reference SQL of the built-in variables for the default parameters
# (now 2026-04-01 00:00:00 UTC, user 'deploy', base '/apps').
BUILTIN_VARIABLES_SQL = f"""
WITH p AS (
  SELECT DISTINCT d.project_id, d.commit_id, d.name AS profile, pr.namespace, pr.name AS project_name,
         TIMESTAMP '{NOW}' AS now, TIMESTAMP '{NOW}' + INTERVAL 100 YEAR AS far
  FROM ({DECLARED_PROFILES_SQL}) d JOIN projects pr USING (project_id)
),
v AS (
  SELECT project_id, commit_id, profile, unnest([
    {{'name': 'PROJECT_DIR', 'value': concat_ws('/', '{BASE}', namespace, project_name, commit_id, profile)}},
    {{'name': 'CURRENT_NAMESPACE', 'value': namespace}},
    {{'name': 'CURRENT_PROJECT', 'value': project_name}},
    {{'name': 'CURRENT_REF', 'value': commit_id}},
    {{'name': 'CURRENT_PROFILE', 'value': profile}},
    {{'name': 'CURRENT_USER', 'value': '{USER}'}},
    {{'name': 'DEPLOY_DATE', 'value': strftime(now, '%Y-%m-%d')}},
    {{'name': 'DEPLOY_DATETIME', 'value': strftime(now, '%Y-%m-%dT%H:%M')}},
    {{'name': 'DEPLOY_GMT_DATE', 'value': strftime(now, '%Y-%m-%d')}},
    {{'name': 'DEPLOY_GMT_DATETIME', 'value': strftime(now, '%Y-%m-%dT%H:%MZ')}},
    {{'name': 'FAR_FUTURE_DATE', 'value': strftime(far, '%Y-%m-%d')}},
    {{'name': 'FAR_FUTURE_DATETIME', 'value': strftime(far, '%Y-%m-%dT%H:%M')}},
    {{'name': 'FAR_FUTURE_GMT_DATE', 'value': strftime(far, '%Y-%m-%d')}},
    {{'name': 'FAR_FUTURE_GMT_DATETIME', 'value': strftime(far, '%Y-%m-%dT%H:%MZ')}},
    {{'name': '_rnd_alnum_5_', 'value': '_rnd_alnum_5_'}},
    {{'name': '_rnd_alnum_10_', 'value': '_rnd_alnum_10_'}},
    {{'name': '_rnd_alnum_15_', 'value': '_rnd_alnum_15_'}},
    {{'name': '_rnd_alnum_20_', 'value': '_rnd_alnum_20_'}}
  ], recursive := true) FROM p
)
SELECT project_id, commit_id, profile, name, value FROM v
"""

# Reference SQL of files with unbalanced template tags, per declared profile.
UNBALANCED_TEMPLATES_SQL = r"""
WITH snap AS (
  SELECT project_id, commit_id, path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, commit_id, path ORDER BY file_id DESC) AS rn
    FROM tree_files WHERE NOT regexp_matches(path, '(^|/)\.')
  ) WHERE rn = 1 AND content IS NOT NULL
),
counted AS (
  SELECT *, (length(content) - length(replace(content, '{{', ''))) // 2 AS n_open,
            (length(content) - length(replace(content, '}}', ''))) // 2 AS n_close
  FROM snap
)
SELECT DISTINCT b.project_id, b.commit_id, p.name AS profile, b.path, 'render error' AS kind,
       'unbalanced template tags: ' || b.n_open || ' ''{{'' vs ' || b.n_close || ' ''}}''' AS message
FROM counted b JOIN (""" + DECLARED_PROFILES_SQL + r""") p USING (project_id, commit_id)
WHERE b.n_open <> b.n_close
"""

# Reference SQL of plugin instances with their run directory and its file count.
PLUGIN_INSTANCES_SQL = r"""
WITH snap AS (
  SELECT project_id, commit_id, path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, commit_id, path ORDER BY file_id DESC) AS rn
    FROM tree_files WHERE NOT regexp_matches(path, '(^|/)\.')
  ) WHERE rn = 1
),
inst AS (
  SELECT project_id, commit_id, path,
         CASE WHEN regexp_matches(coalesce(content, ''), '(?m)^\s*run\s*=\s*"([^"]*)"')
              THEN regexp_extract(coalesce(content, ''), '(?m)^\s*run\s*=\s*"([^"]*)"', 1) END AS run
  FROM snap WHERE ends_with(path, '.plug')
)
SELECT i.project_id, i.commit_id, i.path, i.run,
       (SELECT count(*) FROM snap s WHERE s.project_id = i.project_id AND s.commit_id = i.commit_id
          AND starts_with(s.path, i.run || '/')) AS n_files
FROM inst i
"""

CONFIG_DRIFT_SQL = f"""
WITH c AS ({LAYERED_CONFIG_SQL}),
p AS (SELECT DISTINCT project_id, commit_id, profile FROM c),
pairs AS (
  SELECT a.project_id, a.commit_id, a.profile AS profile_a, b.profile AS profile_b
  FROM p a JOIN p b ON a.project_id = b.project_id AND a.commit_id = b.commit_id AND a.profile < b.profile
),
k AS (SELECT DISTINCT project_id, commit_id, dir, key FROM c)
SELECT q.project_id, q.commit_id, profile_a, profile_b, k.dir, k.key, a.value AS value_a, b.value AS value_b
FROM pairs q JOIN k USING (project_id, commit_id)
LEFT JOIN c a ON a.project_id = q.project_id AND a.commit_id = q.commit_id AND a.profile = profile_a AND a.dir = k.dir AND a.key = k.key
LEFT JOIN c b ON b.project_id = q.project_id AND b.commit_id = q.commit_id AND b.profile = profile_b AND b.dir = k.dir AND b.key = k.key
WHERE a.value IS DISTINCT FROM b.value
"""

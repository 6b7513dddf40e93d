"""Template rendering of project files per profile.

A tag is ``{{ name }}`` (spaces inside the braces ignored). Rendering is one
pass of built-in array functions: the text is split at tags into literal
pieces, each tag name is looked up in the file's scope map, and the pieces
are joined again. No UDF, no shuffle beyond joining each file to the scope
of its directory and profile.

A scope is a map per (snapshot, profile, directory): the built-in
variables, overridden by the resolved configuration of the nearest
configured ancestor directory, overridden by CURRENT_DIR and CURRENT_PATH.
A scope value that is exactly ``_rnd_alnum_N_`` renders as N random letters
and digits, fresh for every use (derived from a hash of the snapshot,
profile, file, tag position and a seed, so a rerun is reproducible).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.functions.paths import last_segment, parent_dir, strip_extension
from pipescope.operators.config import ancestors
from pipescope.sources.snapshots import SNAPSHOT_KEY

TAG = r"(?s)\{\{(.*?)\}\}"
OPEN = r"\{\{"
CLOSE = r"\}\}"
ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
RANDOM_VALUE = r"^_rnd_alnum_(5|10|15|20)_$"
SCOPE_KEY = [*SNAPSHOT_KEY, "profile", "dir"]


def unbalanced(content: Column) -> Column:
    """Counts of '{{' and '}}' (non-overlapping, left to right) differ."""
    return F.regexp_count(content, F.lit(OPEN)) != F.regexp_count(content, F.lit(CLOSE))


def render_errors(files: DataFrame, profiles: DataFrame) -> DataFrame:
    f = files.filter(F.col("content").isNotNull() & unbalanced(F.col("content")))
    p = profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile")).distinct()
    return f.join(p, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "profile", "path", F.lit("render error").alias("kind"),
        F.concat(
            F.lit("unbalanced template tags: "), F.regexp_count("content", F.lit(OPEN)).cast("string"),
            F.lit(" '{{' vs "), F.regexp_count("content", F.lit(CLOSE)).cast("string"), F.lit(" '}}'"),
        ).alias("message"),
    )


def renderable(files: DataFrame) -> DataFrame:
    """Files that render: not plugin instances, tags balanced (null content passes as null)."""
    c = F.col("content")
    return files.filter(~F.col("path").endswith(".plug") & (c.isNull() | ~unbalanced(c)))


def scopes(sysvars: DataFrame, resolved: DataFrame, dirs: DataFrame) -> DataFrame:
    """Scope map per (snapshot, profile, dir) for every directory in ``dirs``.

    ``dirs`` has (snapshot, dir); each is matched with its nearest ancestor
    that has resolved configuration.
    """
    configured = resolved.select(*SNAPSHOT_KEY, F.col("dir").alias("cdir")).distinct()
    anc = dirs.select(*SNAPSHOT_KEY, "dir", F.explode(ancestors(F.col("dir"))).alias("cdir"))
    depth = F.when(F.col("cdir") == "", 0).otherwise(F.size(F.split("cdir", "/")))
    nearest = anc.join(configured, [*SNAPSHOT_KEY, "cdir"]).groupBy(*SNAPSHOT_KEY, "dir").agg(
        F.max_by("cdir", depth).alias("cdir")
    )
    conf = resolved.select(*SNAPSHOT_KEY, "profile", F.col("dir").alias("cdir"), "key", "value")
    conf_rows = nearest.join(conf, [*SNAPSHOT_KEY, "cdir"]).select(*SNAPSHOT_KEY, "profile", "dir", "key", "value")
    conf_maps = conf_rows.groupBy(*SCOPE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("conf")
    )
    sys_maps = sysvars.groupBy(*SNAPSHOT_KEY, "profile").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("sys")
    )
    d = dirs.select(*SNAPSHOT_KEY, "dir").distinct().join(sys_maps, SNAPSHOT_KEY).join(conf_maps, SCOPE_KEY, "left")
    project_dir = F.col("sys")["PROJECT_DIR"]
    own = F.create_map(
        F.lit("CURRENT_DIR"), last_segment("dir"),
        F.lit("CURRENT_PATH"), F.concat(project_dir, F.lit("/"), F.col("dir")),
    )
    empty = F.create_map().cast("map<string,string>")
    scope = F.map_concat(F.col("sys"), F.coalesce(F.col("conf"), empty), own)
    return d.select(*SCOPE_KEY, scope.alias("scope"))


def render_text(content: Column, scope: Column, salt: Column, seed: int = 0) -> Column:
    """Replace every tag of ``content`` by its scope value ('' when unknown)."""
    pieces = F.split(content, TAG, -1)
    names = F.transform(F.regexp_extract_all(content, F.lit(TAG), 1), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))

    def value(i):
        name = F.element_at(names, i)
        v = F.coalesce(F.element_at(scope, name), F.lit(""))
        n = F.regexp_extract(v, RANDOM_VALUE, 1)
        rnd = F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n.try_cast("int"), F.lit(1))),
                lambda j: F.substring(F.lit(ALNUM), (F.pmod(F.xxhash64(salt, i, j, F.lit(seed)), F.lit(62)) + 1).cast("int"), 1),
            ),
            "",
        )
        return F.when(n != "", rnd).otherwise(v)

    tail = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.concat(value(i), F.element_at(pieces, i + 1)))
    joined = F.concat(F.element_at(pieces, 1), F.array_join(F.when(F.size(names) > 0, tail).otherwise(F.array()), ""))
    return F.when(content.isNull(), F.lit(None).cast("string")).otherwise(joined)


def with_scope(files: DataFrame, scope_maps: DataFrame) -> DataFrame:
    f = files.withColumn("dir", parent_dir("path"))
    return f.join(scope_maps, [*SNAPSHOT_KEY, "dir"])


def render_templates(files: DataFrame, scope_maps: DataFrame, seed: int = 0) -> DataFrame:
    f = with_scope(renderable(files), scope_maps)
    salt = F.concat_ws("\u0000", F.col("project_id").cast("string"), "commit_id", "profile", "path")
    return f.select(*SNAPSHOT_KEY, "profile", "path", render_text(F.col("content"), F.col("scope"), salt, seed).alias("content"))


def _newlines(text: Column) -> Column:
    return F.size(F.split(text, "\n", -1)) - 1


def tag_lines(content: Column) -> Column:
    """1-based line of the opening braces of every tag, in text order.

    One pass over the literal pieces and the tags between them (a tag may
    span lines), so a file is never exploded into its lines.
    """
    pieces = F.split(content, TAG, -1)
    raws = F.regexp_extract_all(content, F.lit(TAG), 0)
    init = F.struct(F.array().cast("array<int>").alias("lines"), F.lit(1).alias("cur"))

    def step(acc, i):
        at = acc["cur"] + _newlines(F.element_at(pieces, i))
        return F.struct(
            F.concat(acc["lines"], F.array(at)).alias("lines"),
            (at + _newlines(F.element_at(raws, i))).alias("cur"),
        )

    n = F.size(raws)
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(1), n), init, step)["lines"]).otherwise(
        F.array().cast("array<int>")
    )


def unresolved_variables(files: DataFrame, scope_maps: DataFrame) -> DataFrame:
    """Tag occurrences whose name is not a scope key, with the 1-based line of the tag."""
    f = with_scope(renderable(files).filter(F.col("content").isNotNull()), scope_maps)
    names = F.transform(F.regexp_extract_all("content", F.lit(TAG), 1), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
    missing = F.filter(
        F.arrays_zip(names.alias("name"), tag_lines(F.col("content")).alias("line")),
        lambda t: ~F.map_contains_key(F.col("scope"), t["name"]),
    )
    tags = f.select(*SNAPSHOT_KEY, "profile", "path", F.explode(missing).alias("t"))
    return tags.select(*SNAPSHOT_KEY, "profile", "path", F.col("t.line").cast("int").alias("line"), F.col("t.name").alias("name"))


RUN_LINE = r'(?m)^\s*run\s*=\s*"([^"]*)"'
WITH_LINE = r'(?m)^\s*with\.([^.\s=]+)\.([^\s=]+)\s*=\s*"([^"]*)"'


def plugin_instances(files: DataFrame) -> DataFrame:
    p = files.filter(F.col("path").endswith(".plug"))
    run = F.regexp_extract(F.coalesce("content", F.lit("")), RUN_LINE, 1)
    has = F.coalesce(F.col("content"), F.lit("")).rlike(RUN_LINE)
    return p.select(*SNAPSHOT_KEY, "path", "content", F.when(has, run).alias("run"))


def files_under(files: DataFrame) -> DataFrame:
    """Each file with every proper ancestor directory, for prefix equi-joins."""
    segs = F.split("path", "/")
    anc = F.when(
        F.size(segs) > 1,
        F.transform(F.sequence(F.lit(1), F.size(segs) - 1), lambda i: F.array_join(F.slice(segs, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))
    return files.select("*", F.explode(anc).alias("under"))


def list_plugins(files: DataFrame) -> DataFrame:
    inst = plugin_instances(files)
    under = files_under(files.select(*SNAPSHOT_KEY, "path")).select(*SNAPSHOT_KEY, F.col("under").alias("run"))
    counts = under.groupBy(*SNAPSHOT_KEY, "run").agg(F.count("*").alias("n_files"))
    j = inst.join(counts, [*SNAPSHOT_KEY, "run"], "left")
    return j.select(*SNAPSHOT_KEY, "path", "run", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"))


def expand_plugins(files: DataFrame, scope_maps: DataFrame, seed: int = 0) -> DataFrame:
    """Render every file under each instance's run directory with the instance's settings."""
    inst = plugin_instances(files).filter(F.col("run").isNotNull())
    settings = inst.select(
        *SNAPSHOT_KEY, F.col("path").alias("plugin_path"), "run",
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(WITH_LINE), 1).alias("wp"),
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(WITH_LINE), 2).alias("wk"),
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(WITH_LINE), 3).alias("wv"),
    )
    members = files_under(renderable(files).filter(~F.col("path").endswith(".plug"))).withColumnRenamed("under", "run")
    pairs = settings.join(members, [*SNAPSHOT_KEY, "run"])
    rel = F.expr("substr(path, length(run) + 2)")
    inst_dir = parent_dir("plugin_path")
    out_path = F.when(inst_dir == "", rel).otherwise(F.concat(inst_dir, F.lit("/"), rel))
    pairs = pairs.withColumn("out_path", out_path).withColumn("dir", parent_dir("path")).withColumn(
        "inst_dir", inst_dir
    )
    file_scope = scope_maps.select(*SNAPSHOT_KEY, "profile", "dir", F.col("scope").alias("file_scope"))
    caller_scope = scope_maps.select(*SNAPSHOT_KEY, "profile", F.col("dir").alias("inst_dir"), F.col("scope").alias("caller_scope"))
    j = pairs.join(file_scope, [*SNAPSHOT_KEY, "dir"]).join(caller_scope, [*SNAPSHOT_KEY, "profile", "inst_dir"], "left")
    empty = F.create_map().cast("map<string,string>")
    mine = F.filter(F.arrays_zip("wp", "wk", "wv"), lambda z: z["wp"] == F.col("profile"))
    overrides = F.map_from_arrays(F.transform(mine, lambda z: z["wk"]), F.transform(mine, lambda z: z["wv"]))
    names = F.create_map(
        F.lit("PLUGIN_INSTANCE_PATH"), strip_extension("plugin_path"),
        F.lit("PLUGIN_INSTANCE_NAME"), strip_extension(last_segment("plugin_path")),
    )
    scope = F.map_concat(F.coalesce("caller_scope", empty), F.col("file_scope"), overrides, names)
    salt = F.concat_ws("\u0000", F.col("project_id").cast("string"), "commit_id", "profile", "plugin_path", "path")
    return j.select(
        *SNAPSHOT_KEY, "profile", "plugin_path", F.col("out_path").alias("path"),
        render_text(F.col("content"), scope, salt, seed).alias("content"),
    )


def files_by_path(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested (position, path) of one snapshot -> contents, in request order; misses give no row."""
    return requests.join(files.select("path", "content"), "path").select(
        F.col("position").cast("int"), "path", "content"
    )

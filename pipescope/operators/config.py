"""Layered configuration: profiles, per-directory resolution, built-in variables.

Configuration arrives as staged rows of each directory's ``.conf``
(``config_entries``): (snapshot, dir, section, key, value, ordinal), where a
null section is the base scope and any other section is a profile's
overrides. A key set twice in one file keeps its greater ordinal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.sources.snapshots import SNAPSHOT_KEY

PROFILE_KEY = r"^profiles\.([0-9]+)\.(name|description)$"
RANDOM_TOKEN_LENGTHS = (5, 10, 15, 20)


def ws_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def latest_entries(conf: DataFrame) -> DataFrame:
    """One row per (snapshot, dir, section, key): the greatest ordinal wins."""
    key = [*SNAPSHOT_KEY, "dir", "section", "key"]
    w = conf.groupBy(*key).agg(F.max_by("value", "ordinal").alias("value"))
    return w


def list_profiles(conf: DataFrame) -> DataFrame:
    root = conf.filter((F.col("dir") == "") & F.col("section").isNull() & F.col("key").rlike(PROFILE_KEY))
    root = root.withColumn("n", F.regexp_extract("key", PROFILE_KEY, 1).cast("int")).withColumn(
        "field", F.regexp_extract("key", PROFILE_KEY, 2)
    )
    agg = root.groupBy(*SNAPSHOT_KEY, "n").agg(
        F.max_by(F.when(F.col("field") == "name", F.col("value")), F.when(F.col("field") == "name", F.col("ordinal"))).alias("name"),
        F.max_by(
            F.when(F.col("field") == "description", F.col("value")),
            F.when(F.col("field") == "description", F.col("ordinal")),
        ).alias("description"),
    )
    return agg.filter(F.col("name").isNotNull()).select(
        *SNAPSHOT_KEY, F.col("n").alias("position"), ws_trim(F.col("name")).alias("name"), "description"
    )


def ancestors(dir_col: Column) -> Column:
    """'' and every prefix of a directory, itself included: 'a/b' -> ['', 'a', 'a/b']."""
    segs = F.split(dir_col, "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(segs)), lambda i: F.array_join(F.slice(segs, 1, i), "/"))
    return F.when(dir_col == "", F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), prefixes))


def resolve_config(conf: DataFrame, profiles: DataFrame) -> DataFrame:
    """Effective (key, value, source_dir) of every configured directory and its ancestors, per profile.

    A directory contributes its profile section when it has one, else its
    base rows; a deeper directory overrides a shallower one. Each target
    directory meets only its own ancestors (an equi-join on the ancestor
    path), never the other directories.
    """
    entries = latest_entries(conf)
    prof = profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile")).distinct()
    dirs = entries.select(*SNAPSHOT_KEY, "dir").distinct()
    has = entries.filter(F.col("section").isNotNull()).select(
        *SNAPSHOT_KEY, "dir", F.col("section").alias("profile")
    ).distinct().withColumn("has_section", F.lit(True))
    layer = (
        dirs.join(prof, SNAPSHOT_KEY)
        .join(has, [*SNAPSHOT_KEY, "dir", "profile"], "left")
        .withColumn("has_section", F.coalesce("has_section", F.lit(False)))
    )
    chosen = layer.join(entries, [*SNAPSHOT_KEY, "dir"]).filter(
        (F.col("has_section") & (F.col("section") == F.col("profile")))
        | (~F.col("has_section") & F.col("section").isNull())
    ).select(*SNAPSHOT_KEY, "profile", F.col("dir").alias("source_dir"), "key", "value")
    targets = dirs.select(*SNAPSHOT_KEY, F.explode(ancestors(F.col("dir"))).alias("dir")).distinct()
    target_anc = targets.select(*SNAPSHOT_KEY, "dir", F.explode(ancestors(F.col("dir"))).alias("source_dir"))
    joined = target_anc.join(chosen, [*SNAPSHOT_KEY, "source_dir"])
    depth = F.when(F.col("source_dir") == "", 0).otherwise(F.size(F.split("source_dir", "/")))
    best = joined.groupBy(*SNAPSHOT_KEY, "profile", "dir", "key").agg(
        F.max_by(F.struct("value", "source_dir"), depth).alias("w")
    )
    return best.select(*SNAPSHOT_KEY, "profile", "dir", "key", "w.value", "w.source_dir")


def system_variables(profiles: DataFrame, projects: DataFrame, now: str, user: str, base: str) -> DataFrame:
    """Built-in template variables per (snapshot, profile); same parameters give the same rows."""
    p = profiles.select(*SNAPSHOT_KEY, F.col("name").alias("profile")).distinct().join(
        projects.select("project_id", "namespace", F.col("name").alias("project_name")), "project_id"
    )
    ts = F.lit(now).cast("timestamp")
    far = ts + F.expr("INTERVAL 100 YEARS")
    date_fmt, dt_fmt = "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm"
    project_dir = F.concat_ws("/", F.lit(base), "namespace", "project_name", "commit_id", "profile")
    pairs = [
        ("PROJECT_DIR", project_dir),
        ("CURRENT_NAMESPACE", F.col("namespace")),
        ("CURRENT_PROJECT", F.col("project_name")),
        ("CURRENT_REF", F.col("commit_id")),
        ("CURRENT_PROFILE", F.col("profile")),
        ("CURRENT_USER", F.lit(user)),
        ("DEPLOY_DATE", F.date_format(ts, date_fmt)),
        ("DEPLOY_DATETIME", F.date_format(ts, dt_fmt)),
        ("DEPLOY_GMT_DATE", F.date_format(ts, date_fmt)),
        ("DEPLOY_GMT_DATETIME", F.concat(F.date_format(ts, dt_fmt), F.lit("Z"))),
        ("FAR_FUTURE_DATE", F.date_format(far, date_fmt)),
        ("FAR_FUTURE_DATETIME", F.date_format(far, dt_fmt)),
        ("FAR_FUTURE_GMT_DATE", F.date_format(far, date_fmt)),
        ("FAR_FUTURE_GMT_DATETIME", F.concat(F.date_format(far, dt_fmt), F.lit("Z"))),
    ] + [(f"_rnd_alnum_{n}_", F.lit(f"_rnd_alnum_{n}_")) for n in RANDOM_TOKEN_LENGTHS]
    arr = F.array(*[F.struct(F.lit(k).alias("name"), v.alias("value")) for k, v in pairs])
    return p.select(*SNAPSHOT_KEY, "profile", F.inline(arr))

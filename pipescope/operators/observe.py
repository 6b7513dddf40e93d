"""Run history and storage views: listings, top-k, severities, quantiles, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipescope.functions.paths import normalise_path
from pipescope.functions.text import format_bytes, severity
from pipescope.session import global_rank

RUN_STATUSES = ("PREP", "RUNNING", "SUCCEEDED", "KILLED", "FAILED", "SUSPENDED")
LIVE_COORDINATOR_STATUSES = (
    "PREP", "RUNNING", "SUSPENDED", "PREPSUSPENDED", "PREPPAUSED", "PAUSED",
    "RUNNINGWITHERROR", "SUSPENDEDWITHERROR", "PAUSEDWITHERROR",
)


def recent_runs(runs: DataFrame, statuses=RUN_STATUSES, n: int = 3000) -> DataFrame:
    """Newest workflow runs with chosen statuses; a top-k (``TakeOrderedAndProject``)."""
    w = runs.filter((F.col("kind") == "W") & F.col("status").isin(*statuses))
    top = w.orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "run_id", "app_name", "status", "start_ts", "end_ts")


def coordinator_info(runs: DataFrame, actions: DataFrame, name: str, last_n: int = 30) -> DataFrame:
    """Live runs of one coordinator with their newest ``last_n`` actions."""
    live = runs.filter(
        (F.col("kind") == "C") & (F.col("app_name") == F.lit(name)) & F.col("status").isin(*LIVE_COORDINATOR_STATUSES)
    ).select("run_id", "status")
    a = actions.select(
        F.col("coord_run_id").alias("run_id"), "action_id", "action_number",
        F.col("status").alias("action_status"), "created_ts", "external_id", "nominal_ts",
    ).join(live.select("run_id"), "run_id", "left_semi")
    per_run = a.groupBy("run_id").agg(
        F.max("created_ts").alias("last_action_ts"),
        F.min(F.when(F.col("action_status").isin("WAITING", "READY"), F.col("nominal_ts"))).alias("next_nominal_ts"),
    )
    w = Window.partitionBy("run_id").orderBy(F.col("action_number").desc(), F.col("action_id"))
    top = a.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= last_n)
    return live.join(top, "run_id", "left").join(per_run, "run_id", "left").select(
        "run_id", "status", F.col("rank").cast("int"), "action_id", "action_number", "action_status",
        "created_ts", "external_id", "last_action_ts", "next_nominal_ts",
    )


def runs_by_name(runs: DataFrame, names: DataFrame, per_name: int = 1000) -> DataFrame:
    """Coordinator runs whose app name equals a requested name exactly; names with none flagged."""
    c = runs.filter(F.col("kind") == "C").select(F.col("app_name").alias("name"), "run_id", "status", "start_ts")
    n = names.select("name").distinct()
    hit = c.join(n, "name", "left_semi")
    w = Window.partitionBy("name").orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id"))
    top = hit.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= per_name).drop("r")
    missing = n.join(c.select("name").distinct(), "name", "left_anti").select(
        "name", F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("start_ts"),
    )
    return top.withColumn("missing", F.lit(False)).unionByName(missing.withColumn("missing", F.lit(True)))


def run_timeline(runs: DataFrame, now) -> DataFrame:
    """Runs overlapping [now - 2 months, now + 2 months], grouped by application."""
    now_c = F.lit(now).cast("timestamp") if not isinstance(now, F.Column) else now
    lo = now_c - F.expr("INTERVAL 2 MONTHS")
    hi = now_c + F.expr("INTERVAL 2 MONTHS")
    end = F.coalesce(F.col("end_ts"), now_c)
    r = runs.filter((F.col("start_ts") < hi) & (end > lo)).withColumn("end_or_now", end)
    agg = r.groupBy("app_name").agg(
        F.count("*").alias("n_runs"),
        F.min("start_ts").alias("first_start"),
        F.max("end_or_now").alias("last_end"),
        F.array_sort(F.collect_list(F.struct("start_ts", "run_id"))).alias("rs"),
    )
    return agg.select("app_name", "n_runs", "first_start", "last_end", F.col("rs.run_id").alias("runs"))


def status_severity(runs: DataFrame) -> DataFrame:
    return runs.groupBy("app_name", severity(F.col("status")).alias("severity")).agg(F.count("*").alias("n_runs"))


def app_failure_rates(runs: DataFrame) -> DataFrame:
    f = runs.filter(F.col("status").isin("SUCCEEDED", "FAILED", "KILLED"))
    agg = f.groupBy("project_id", "app_name").agg(
        F.count("*").alias("n_finished"),
        F.sum((F.col("status") == "SUCCEEDED").cast("bigint")).alias("n_succeeded"),
        F.sum((F.col("status") == "FAILED").cast("bigint")).alias("n_failed"),
        F.sum((F.col("status") == "KILLED").cast("bigint")).alias("n_killed"),
    )
    return agg.withColumn("failure_rate", (F.col("n_failed") + F.col("n_killed")) / F.col("n_finished"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 run time per application with ``percentile_approx``.

    The sketch has rank error about 1/accuracy and merges map-side, so a hot
    application is summarised in parallel, never sorted in one task.
    """
    s = runs.filter((F.col("status") == "SUCCEEDED") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    d = s.withColumn("duration", (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("app_name").agg(F.count("*").alias("n_runs"), q.alias("q"))
    return agg.select(
        "app_name", "n_runs",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def inventory(listing: DataFrame) -> DataFrame:
    """One current row per normalised path: latest listing wins, ties by greater entry_id."""
    l = listing.withColumn("path", normalise_path("path"))
    w = l.groupBy("path").agg(
        F.max_by(
            F.struct("is_dir", "modified_ts", "size_bytes", "space_bytes"), F.struct("listed_ts", "entry_id")
        ).alias("w")
    )
    return w.select(
        "path", F.substring_index("path", "/", -1).alias("name"),
        "w.is_dir", "w.modified_ts", "w.size_bytes", "w.space_bytes",
    )


def storage_ls(inv: DataFrame, prefix: str) -> DataFrame:
    """Direct children of ``prefix`` with subtree totals, newest first."""
    p = "/" + "/".join(part for part in prefix.split("/") if part)
    base = "" if p == "/" else p
    below = inv.filter(F.col("path").startswith(base + "/") & (F.col("path") != F.lit(p)))
    rest = F.expr(f"substr(path, {len(base) + 2})")
    b = below.withColumn("child", F.substring_index(rest, "/", 1)).withColumn("deeper", F.instr(rest, "/") > 0)
    agg = b.groupBy("child").agg(
        F.max((F.col("deeper") | F.col("is_dir")).cast("int")).alias("is_dir"),
        F.sum(F.when(~F.col("is_dir"), F.col("size_bytes")).otherwise(0)).alias("length"),
        F.sum(F.when(~F.col("is_dir"), F.col("space_bytes")).otherwise(0)).alias("space"),
        F.max("modified_ts").alias("modified_ts"),
    )
    ranked = global_rank(agg, [F.col("modified_ts").desc(), F.col("child")])
    return ranked.select(
        "rank", "child", (F.col("is_dir") == 1).alias("is_dir"),
        F.col("length").cast("bigint"), F.col("space").cast("bigint"), "modified_ts",
    )


def dataset_size_totals(base_paths: DataFrame, inv: DataFrame) -> DataFrame:
    """Bytes stored below each dataset folder.

    Files are matched to folders by their ancestor prefixes (an equi-join on
    each ancestor of the file path), so no file meets every folder.
    """
    files = inv.filter(~F.col("is_dir") & F.col("path").startswith("/")).select("path", "size_bytes", "space_bytes")
    segs = F.split(F.expr("substr(path, 2)"), "/")
    prefixes = F.when(
        F.size(segs) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(segs) - 1),
            lambda i: F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, i), "/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    anc = files.select("size_bytes", "space_bytes", F.explode(prefixes).alias("base_path"))
    # totals per folder first (partial aggregation absorbs a hot folder), then the small join
    per_folder = anc.groupBy("base_path").agg(
        F.count("*").alias("n"), F.sum("size_bytes").alias("s"), F.sum("space_bytes").alias("sp")
    )
    bp = base_paths.select("base_path").distinct()
    joined = bp.join(per_folder, "base_path", "left")
    out = joined.select(
        "base_path",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce(F.col("sp"), F.lit(0)).cast("bigint").alias("space_bytes"),
    )
    return out.withColumn("size_text", format_bytes(F.col("size_bytes")))


def orphan_storage(base_paths: DataFrame, inv: DataFrame) -> DataFrame:
    """Four-segment folders under /data that no dataset defines, with their file totals."""
    folders = inv.filter(
        F.col("is_dir") & (F.size(F.split(F.expr("substr(path, 2)"), "/")) == 4) & F.col("path").startswith("/data/")
    ).select(F.col("path").alias("folder")).distinct()
    orphans = folders.join(base_paths.select(F.col("base_path").alias("folder")).distinct(), "folder", "left_anti")
    files = inv.filter(~F.col("is_dir")).select(
        F.regexp_extract("path", r"^(/[^/]+/[^/]+/[^/]+/[^/]+)/", 1).alias("folder"), "size_bytes"
    ).filter(F.col("folder") != "")
    per_folder = files.groupBy("folder").agg(F.count("*").alias("n"), F.sum("size_bytes").alias("s"))
    joined = orphans.join(per_folder, "folder", "left")
    return joined.select(
        "folder",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
    )

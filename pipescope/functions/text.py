"""Text helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# byte size units, base 1000
BYTE_UNITS = ("Bytes", "KB", "MB", "GB", "TB", "PB")

# status -> colour shown for it
SEVERITY = {
    "green": ("SUCCEEDED", "RUNNING"),
    "red": ("FAILED", "KILLED", "TIMEDOUT"),
    "orange": ("PREP", "SUSPENDED", "WAITING", "READY"),
}


def format_bytes(n: Column, decimals: int = 2) -> Column:
    """Readable size in base 1000: '1.5 KB', '1 KB', '0 Bytes' for zero.

    The unit is found by comparing with exact powers of 1000 (no logarithm,
    so exact powers never fall one unit short).
    """
    idx = sum(F.when(n >= F.lit(1000**k), F.lit(1)).otherwise(F.lit(0)) for k in range(1, len(BYTE_UNITS)))
    scaled = n / F.pow(F.lit(1000.0), idx)
    fixed = F.round(scaled, decimals).cast(f"decimal(38,{decimals})").cast("string")
    number = F.regexp_replace(fixed, r"\.?0+$", "") if decimals > 0 else fixed
    unit = F.element_at(F.array(*[F.lit(u) for u in BYTE_UNITS]), (idx + 1).cast("int"))
    return F.when(n == 0, F.lit("0 Bytes")).otherwise(F.concat(number, F.lit(" "), unit))


def severity(status: Column) -> Column:
    out = F.lit("UNKNOWN")
    expr = None
    for colour, statuses in SEVERITY.items():
        cond = status.isin(*statuses)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return expr.otherwise(out)


def split_actions(actions: Column) -> Column:
    """'kill, start' -> ['kill', 'start']: split at ',', trim, drop empty parts; null -> []."""
    parts = F.transform(F.split(F.coalesce(actions, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def relative_age(ts: Column, now: Column) -> Column:
    """'just now', 'N minutes ago', 'N hours ago' or 'N days ago' between ``ts`` and ``now``."""
    secs = F.unix_seconds(now) - F.unix_seconds(ts)

    def ago(n: Column, unit: str) -> Column:
        return F.concat(n.cast("string"), F.lit(f" {unit}"), F.when(n != 1, F.lit("s")).otherwise(F.lit("")), F.lit(" ago"))

    return (
        F.when(ts.isNull() | now.isNull(), F.lit(None).cast("string"))
        .when(secs < 60, F.lit("just now"))
        .when(secs < 3600, ago(F.floor(secs / 60), "minute"))
        .when(secs < 86400, ago(F.floor(secs / 3600), "hour"))
        .otherwise(ago(F.floor(secs / 86400), "day"))
    )

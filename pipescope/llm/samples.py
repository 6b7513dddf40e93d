"""Bounded samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those whose keys hash lowest.
    Each task keeps only its own lowest rows, so nothing is sorted as a whole."""
    return df.orderBy(F.xxhash64(F.col(key).cast("string")), F.col(key)).limit(most)


def sample_texts(df: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of ``most`` keys of ``df``, chosen as in ``sample_rows``. Only keys are
    ranked; the rows, however long, stay where they are read. Rows without a key are left out."""
    chosen = sample_rows(df.select(key).where(F.col(key).isNotNull()), key, most).distinct()
    return df.join(F.broadcast(chosen), key, "left_semi")

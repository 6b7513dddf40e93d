"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what it
keeps of them with the same columns; the last returns sequences. ``run`` writes
the result of every stage to the session's shared checkpoint folder and goes on
from there, so a lost executor never costs more than one stage.

Null texts are empty ones, rows without an id are never near duplicates of others, and
an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.llm import line_quality, near_duplicates, packing, repeated_passages, secret_scan
from pipescope.llm.queries import byte_bpe
from pipescope.session import cut_lineage, join_checked, scratch_path
from pipescope.sources.tables import read_table

LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad. Only ids and texts pass through
    Python; the rejected ids are then left out where whole documents are written."""
    model = line_quality.fit_documents(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", line_quality.score_of(F.col("text"), model).alias("score"))
    poor = cut_lineage(scored.where(F.col("score") < LEAST_QUALITY).select("doc_id").distinct())
    return join_checked(docs, poor, "doc_id", "left_anti").select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id."""
    others = near_duplicates.near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id")
    return join_checked(docs, others, "doc_id", "left_anti").select(docs.columns)


def without_repetitions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier text has; documents of which
    nothing is left go. Characters cut in half go too."""
    done = repeated_passages.remove_repeated(docs)
    shorter = F.size("repeated.removed") > 0
    text = F.when(shorter, F.regexp_replace(F.make_valid_utf8(F.col("repeated.kept").cast("string")), "�", "")).otherwise(F.col("text"))
    return with_text(done.where(~shorter | (F.length("repeated.kept") > 0)), text, docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with secrets masked."""
    found = secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_tokens(docs)))
    return with_text(found, secret_scan.mask(F.col("text"), F.col("secrets")), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which tokens of which document stand where in training sequences."""
    return packing.pack_documents(docs, byte_bpe())


def with_text(df: DataFrame, text, like: DataFrame) -> DataFrame:
    """``df`` with another text, its length brought up to date, and the columns of ``like``."""
    df = df.withColumn("text", text)
    return (df.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType)) if "n_chars" in like.columns else df).select(like.columns)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repetitions),
    ("secret scans", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

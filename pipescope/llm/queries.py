"""Jobs over a folder of corpus tables: (spark, folder) -> DataFrame.

Each job runs one operator of this package over a whole table and digests its
output to one narrow row per document, so that results can be compared and
joined without carrying texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipescope.llm import (
    bpe,
    curve_neighbours,
    licence_scan,
    line_quality,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_counts,
)
from pipescope.sources.tables import read_table


def byte_bpe() -> str:
    """The byte-level BPE tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which tokens of which document stand where in training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), byte_bpe())


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes ``limit`` tokens."""
    counted = token_counts.prefix_counts(read_table(spark, root, "documents"), byte_bpe())
    tokens = token_counts.tokens_of(F.col("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def tokenizer_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode(read_table(spark, root, "documents"), byte_bpe())
    return bpe.decode(encoded, byte_bpe()).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the spans that
    plain patterns find, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    usual = F.filter("spans", lambda s: s["usual"])
    counts = [of_kind(usual, k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document that the quality rules look at, and their verdict.
    Short or very repetitive documents fail before the rules."""
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    measured = quality_rules.measure(read_table(spark, root, "documents").select("doc_id", "text"))
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & quality_rules.judge(m)).alias("kept"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of a known form, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_tokens(docs))).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [of_kind(known, k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of every document. A quarter of the documents, told by their
    ids, is held out: their labels are never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = line_quality.fit_documents(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.score_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    done = repeated_passages.remove_repeated(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "repeated.*")
    length = F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["first"])
    return done.select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        length.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, root, "embeddings")
    return curve_neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = licence_scan.build_index(licence_scan.document_counts(docs))
    found = licence_scan.find_licences(docs, index).select("doc_id", "licences.*")
    starts = F.transform("named", lambda n: n["start"])
    names, quotes = F.transform("named", lambda n: n["label"]), F.transform("quoted", lambda q: q["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.concat(names, quotes)).alias("labels"),
        "score",
    )

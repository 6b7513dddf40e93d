"""Sources behind URIs, nested folders named like their root, and ranks of wide tables."""

import os
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from pipescope.functions import xml
from pipescope.functions.xml import parse_document
from pipescope.operators.observe import storage_ls
from pipescope.session import global_rank
from pipescope.streaming.ingest import read_stream


def test_stream_reads_a_table_of_several_files_by_uri(spark):
    root = tempfile.mkdtemp(prefix="pipescope-uri-")
    spark.range(90).repartition(3).write.parquet(f"{root}/numbers.parquet")
    out = f"{root}/out"
    stream = read_stream(spark, f"file://{root}", "numbers").writeStream.format("parquet")
    stream.option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 90


def test_header_encoding_does_not_garble_decoded_text():
    for name in ("ISO-8859-1", "UTF-16"):
        parsed = parse_document(f'<?xml version="1.0" encoding="{name}"?><a name="é"/>')
        assert parsed["well_formed"] and "é" in str(parsed["elements"])


def test_every_rank_is_given_once(spark):
    df = spark.range(200_000).select("id", F.repeat(F.lit("wide"), 30).alias("text"), (F.col("id") % 97).alias("k"))
    ranks = global_rank(df, [F.col("k").desc(), F.col("id")])
    assert ranks.agg(F.countDistinct("rank"), F.max("rank")).first()[:] == (200_000, 200_000)


def test_folder_prefix_is_normalised(spark):
    rows = [("/data/a/x", "x", False, None, 1, 1), ("/data/b", "b", True, None, 0, 0)]
    inv = spark.createDataFrame(rows, "path string, name string, is_dir boolean, modified_ts timestamp, size_bytes long, space_bytes long")
    assert storage_ls(inv, "//data/").collect() == storage_ls(inv, "/data").collect() != []


def test_large_batches_are_parsed_in_small_parts(monkeypatch):
    texts = [f"<a><b n='{i}'/></a>" if i % 7 else None for i in range(500)]
    monkeypatch.setattr(xml, "HELD_CHARS", 400)
    parts = list(xml.parse_batches(iter([pa.array(texts[:450]), pa.array(texts[450:]), pa.array([], pa.string())])))
    assert max(len(p) for p in parts) <= 30
    found = [d for p in parts for d in p.to_pylist()]
    assert [d["well_formed"] for d in found] == [t is not None for t in texts]
    assert [d["elements"][1]["attrs"][0]["v"] for d in found if d["elements"]] == [str(i) for i in range(500) if i % 7]

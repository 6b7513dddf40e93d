"""Licences against plain searches."""

import random
import re

from pipescope.llm import licence_scan
from pipescope.llm.licence_scan import NAMES, TEMPLATES

MIT = next(t.text for t in TEMPLATES)


def scanned(spark, texts):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, words string, named int")
    index = licence_scan.build_index(licence_scan.document_counts(df))
    return [r.licences for r in licence_scan.find_licences(df, index).orderBy("doc_id").collect()]


def test_names_equal_plain_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "License", "Apache", "general", "public", "é", "licenseé", "2", "\x00", "İ", "K", "GENERAL", "_", "a"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["", None]
    for text, got in zip(texts, scanned(spark, texts)):
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        want = sorted((i, label) for i in range(len(words)) for name, label in NAMES.items() if words[i : i + len(name.split())] == name.split())
        assert got.n_words == len(words)
        assert sorted(tuple(n) for n in got.named) == want
        assert 0 <= got.score <= 1 and (not want or got.score >= 0.5)


def test_quotes_are_found_in_place(spark):
    prose = "some words that stand before and after it "
    texts = [
        prose * 3 + MIT.upper() + " " + prose,
        " ".join(reversed(MIT.split())),  # all words, none in place
        MIT.replace("restriction", "limits"),  # a key phrase is missing
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        prose,
        ("Released under CC BY-SA 4.0.\n" + prose) * 3000,
    ]
    got = scanned(spark, texts)
    assert [sorted({q.label for q in g.quoted}) for g in got] == [["mit"], [], [], ["cc-by-nc"], ["cc-by"], [], ["cc-by-sa"]]
    assert [q.start for q in got[0].quoted] == [24] and got[0].quoted[0].share == 1.0
    assert len(got[6].quoted) == 3000 and got[5].score == 0


def test_index_holds_the_rarest_words():
    words = {w for t in TEMPLATES for w in t.text.split()}
    counts = {w: 1000 for w in words} | {"hereby": 1, "obtaining": 2}
    index = licence_scan.build_index(counts)
    assert {0} <= {t for t, _, _ in index.postings["hereby"]} and {0} == {t for t, _, _ in index.postings["obtaining"]}

"""Suffix arrays, repeated passages and near duplicates against brute force."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pipescope.llm import near_duplicates
from pipescope.llm.near_duplicates import bags, near_duplicate_classes, signatures
from pipescope.llm.repeated_passages import WIDTH, remove_repeated, shared_stretches
from pipescope.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    rng = random.Random(0)
    for _ in range(400):
        s = bytes(rng.choice(rng.choice([b"ab", b"aab\0", b"abcdef\xff"])) for _ in range(rng.randint(1, 50))) * rng.randint(1, 3)
        order = suffix_array(np.frombuffer(s, np.uint8))
        want = sorted(range(len(s)), key=lambda i: s[i:])
        assert order.tolist() == want
        shared = [0] + [next((k for k, (a, b) in enumerate(zip(s[i:], s[j:])) if a != b), min(len(s) - i, len(s) - j)) for i, j in zip(want, want[1:])]
        assert common_prefixes(np.frombuffer(s, np.uint8), order).tolist() == shared


def check_repeated(found, corpus):
    """Against a scan of every string of the texts."""
    rows = {r.doc_id: r.repeated for r in found.collect()}
    seen = set()
    for i, text in corpus:
        raw = (text or "").encode()
        again = bytearray(len(raw))
        for k in range(len(raw) - WIDTH + 1):
            if raw[k : k + WIDTH] in seen:
                again[k : k + WIDTH] = b"\1" * WIDTH
            seen.add(raw[k : k + WIDTH])
        assert bytes(rows[i].kept) == bytes(b for b, gone in zip(raw, again) if not gone)
        assert len(rows[i].removed) == (b"\0" + again).count(b"\0\1")


def test_repeated_bytes_go_and_first_ones_stay(docs, corpus):
    check_repeated(remove_repeated(docs), corpus)


def test_common_lines_do_not_fill_one_array(spark, docs, corpus, words):
    """A short line in many texts, with other words around it, which some texts share."""
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    line, around = "all rights reserved by the owners of this page", [some(12) for _ in range(40)]
    texts = [f"{some(20)} {rng.choice(around)} {line} {rng.choice(around)} {some(20)}" for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    most = 4000
    stretches = shared_stretches(df, most).groupBy("key", "crowded").agg(F.sum(F.col("n") + WIDTH - 1).alias("bytes")).collect()
    assert any(r.crowded for r in stretches)
    assert max(r.bytes for r in stretches if not r.crowded) <= most
    check_repeated(remove_repeated(df, most), list(enumerate(texts)))
    check_repeated(remove_repeated(docs, 0), corpus)


def test_whole_copies_need_no_array(spark, words):
    """Texts that only equal each other: all but the first go, and none is sorted."""
    rng = random.Random(3)
    text = " ".join(rng.choice(words) + str(k) for k in range(60))
    df = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    assert shared_stretches(df).where("not copy").isEmpty()
    check_repeated(remove_repeated(df), [(i, text) for i in range(30)])


def test_texts_are_shuffled_once(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = remove_repeated(docs.select("doc_id", "text"))
        found.collect()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_near_copies_share_a_class(docs, corpus):
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {i: {1: 0, 2: 0, 10: 9}.get(i, i) for i, _ in corpus}


def test_large_groups_lose_no_link(spark):
    """Chains of copies, each with one word changed since the one before: their ends
    have little in common, and all of them start from one text."""
    rng = random.Random(5)
    base, texts = [f"w{rng.randint(0, 10**6)}" for _ in range(120)], []
    for _ in range(6):
        words = list(base)
        for _ in range(25):
            words[rng.randrange(120)] = f"w{rng.randint(0, 10**6)}"
            texts.append(" ".join(words))
        del texts[-12:-9]  # a gap, which parts some chains in two
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    near = [[j for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)] for a in sets]
    want = list(range(len(texts)))
    while want != (lower := [min(want[j] for j in n) for n in near]):
        want = lower
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(want))
    assert len(set(want)) > 1


def test_large_buckets_cost_few_rows(spark, monkeypatch):
    """Variants of one text that are too far apart to be linked, but for a few pairs: no
    table of pairs holds all that meet, and the few links are found."""
    rng = random.Random(8)
    base, texts = [f"w{k}" for k in range(200)], []
    for k in range(160):
        words = list(base)
        for at in rng.sample(range(5, 195), 6):
            words[at] = f"v{k}_{at}"
        texts.append(" ".join(words))
    texts += [f"{t} end" for t in texts[:3]]
    met, compared = [], near_duplicates.compared
    monkeypatch.setattr(near_duplicates, "compared", lambda own, pairs: met.append(pairs.count()) or compared(own, pairs))
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - 160 if i >= 160 else i for i in range(163)}
    assert sum(met) < 163


def test_texts_that_leave_the_largest_class_meet_all_others(spark, monkeypatch):
    """One bucket of 20 texts, in which the largest class changes between two steps."""
    near = [(0, 2), (0, 14), (0, 19), (1, 8), (2, 4), (2, 17), (5, 16), (6, 19), (7, 16), (9, 17), (11, 12), (12, 19)]
    own = spark.createDataFrame(near, "a long, b long")
    monkeypatch.setattr(near_duplicates, "links", lambda own, pairs: pairs.join(own, ["a", "b"]))
    ring = spark.createDataFrame([(1, i, 20, i) for i in range(20)], "bucket long, doc_id long, size long, place int")
    none = spark.createDataFrame([], "node long, root long")
    found = {r.node: r.root for r in near_duplicates.joined_leftovers(own, ring, none).collect()}
    joined = {0: [2, 4, 6, 9, 11, 12, 14, 17, 19], 1: [8], 5: [7, 16]}
    assert {i: r for i, r in found.items() if i != r} == {i: r for r, others in joined.items() for i in others}


def test_texts_that_are_near_no_other_meet_in_two_rounds(spark, monkeypatch):
    """Each round shuffles all texts again, so a bucket must not take one for every few texts."""
    rounds = []
    monkeypatch.setattr(near_duplicates, "links", lambda own, pairs: rounds.append({(r.a, r.b) for r in pairs.collect()}) or pairs.limit(0))
    ring = spark.createDataFrame([(1, i, 24, i) for i in range(24)], "bucket long, doc_id long, size long, place int")
    none = spark.createDataFrame([], "node long, root long")
    near_duplicates.joined_leftovers(none, ring, none)
    assert len(rounds) == 2
    assert set.union(*rounds) == {(a, b) for b in range(24) for a in range(b)}


def test_signatures_agree_as_often_as_bags_overlap():
    import pyarrow as pa

    rng = random.Random(4)
    a = [str(rng.randint(0, 30)) for _ in range(300)]
    b = a[:200] + [str(rng.randint(0, 30)) for _ in range(100)]
    five = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    x, y = five(a), five(b)
    want = sum((x & y).values()) / sum((x | y).values())
    # The same pair under other names of its words is another draw.
    texts = [" ".join(f"{k}_{w}" for w in t) for k in range(40) for t in (a, b)]
    found = signatures(*bags(pa.array(texts)), len(texts))
    assert abs((found[::2] == found[1::2]).mean() - want) < 0.03


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(none).count() == 0
    assert remove_repeated(none).count() == 0

"""The manifest against a tree built in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pipescope.llm import hash_manifest

SCHEMA = "id long, part string, note string, now string, n long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def written(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for every leaf the siblings with the side they stand on."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            other = i ^ 1
            proofs[leaf].append((i % 2, nodes[other] if other < len(nodes) else ""))
            at[leaf] = i // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, written(r[0], r[1], r[2])))
        trees[g] = tree([written(*r[:3]) for r in groups[g]])
    root, above = tree([trees[g][0] for g in names])
    out = []
    for g, outer in zip(names, above):
        for r, inner in zip(groups[g], trees[g][1]):
            node = written(r[0], r[1], r[3])
            for right, sibling in inner + outer:
                node = digest(sibling + node if right else node + sibling)
            proof = digest("".join(s for _, s in inner + outer))
            out.append((r[0], written(*r[:3]), trees[g][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("bits", [1, 2, 10])
def test_manifest_equals_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(hash_manifest, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    rows = []
    for i in range(90):
        part = rng.choice(["aa", "aa", "aa", "é", "z", "", None])
        note = rng.choice([None, "", "text", "long\ntext é" * 9])
        rows.append((i, part, note, note if rng.random() < 0.8 else "another", 1))
    rows += [(200, "alone", "x", "x", 1), (5, "z", "twice", "twice", 1), (5, "z", "twice", "twice", 1), (None, "z", "", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = hash_manifest.verify(df, ["id", "part", "note"], "id", "part", {"note": "now"})
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(rows), key=key)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, "a", "a", 1)], SCHEMA)
    row = hash_manifest.verify(one, ["id", "note"], "id", "part").first()
    assert row.leaf == row.subroot == row.root == row.folded_root == written(1, "a")
    assert row.proof_sha256 == digest("") and row.verified
    assert hash_manifest.verify(one.where("id > 1"), ["id"], "id", "part").count() == 0

"""Encoding, decoding, prefix counts and packing against the tokenizers library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pipescope.llm import bpe, packing, token_counts

PARTS = ["'re", "'s", "'", "l", " ", "  ", "\n", "the", "é", "日", "½", "1", "!", "##", "<|endoftext|>", "ing", "\t", "_", "x\x85", "\x1c"]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def odd_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(n)] + ["a" * 700, "!" * 300]


def test_ids_and_text_equal_the_library(tokenizer_file, library):
    codec = bpe.codec(bpe.read_definition(tokenizer_file))
    for text in odd_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(bpe.unpack(codec.encode(text))) == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_prefix_counts_as_if_encoded_alone(tokenizer_file, library):
    counter = token_counts.counter(bpe.read_definition(tokenizer_file))
    for text in odd_texts(300)[:300]:
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == want


def test_counts_answer_budget_questions(docs, tokenizer_file, library, corpus):
    counted = token_counts.prefix_counts(docs, tokenizer_file)
    kept = token_counts.longest_within(counted.prefix_tokens, 20).alias("kept")
    rows = {r.doc_id: r for r in counted.select("doc_id", token_counts.tokens_of(counted.prefix_tokens).alias("n"), kept).collect()}
    for i, text in corpus:
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        assert rows[i].n == count(text or "")
        assert count((text or "")[: rows[i].kept]) <= 20


def test_packing_places_every_token_once(docs, tokenizer_file, library, corpus):
    pieces = packing.pack_documents(docs, tokenizer_file, capacity=128).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in corpus:
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(of_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for held in of_sequence.values():
        ends = np.cumsum([p.length for p in sorted(held, key=lambda p: p.offset)])
        assert sorted(p.offset for p in held) == [0, *ends[:-1]] and ends[-1] <= 128


def test_plan_wastes_little_and_places_all():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 65, 20_000), minlength=65)[1:]
    plan = packing.solve(counts, 64)
    assert (sum(n * p for n, p in plan) == counts).all()
    assert all(p @ np.arange(1, 65) <= 64 for _, p in plan)
    assert sum(n for n, _ in plan) <= 1.02 * (counts @ np.arange(1, 65)) / 64


def test_inverse_by_elimination():
    a = np.random.default_rng(4).integers(0, 9, (40, 40)).astype(float)
    assert np.allclose(packing.inverted(a) @ a, np.eye(40))

"""Small corpora that the tests build themselves; all texts, ids, credentials and
addresses in this folder are made up."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def words() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(["ka", "lo", "mi", "ter", "os", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]


@pytest.fixture(scope="session")
def corpus(words) -> list[tuple[int | None, str | None]]:
    """Prose, exact and near copies, a shared passage, a text that repeats itself, and odd rows."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120).split(), prose(40)
    near = base[:60] + ["other"] + base[61:]
    texts = [" ".join(base), " ".join(base), " ".join(near), prose(80) + " " + passage + " " + prose(30)]
    texts += [prose(20) + "\n" + passage + "\n" + prose(50), "again and again " * 30, "", None, "é" * 130, "short text", "short text", prose(3000)]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with columns whose names operators might use themselves."""
    rows = [(i, t, "n", 1, 2) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int, parts int")

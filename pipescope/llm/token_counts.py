"""Exact token counts at every prefix of a text.

``prefix_counts`` stores, for every row, how many tokens each prefix of its text
has: entry k is the count of the first k characters, just as encoding that
prefix alone would give it. Truncation and budget questions are then lookups
(``tokens_of``, ``longest_within``) and never encode again.

The counts of a piece come from dynamic programming over its bytes. The encoding
of a prefix ends with one token t and starts with the encoding of what lies
before t; t is the token that the merges leave intact beside the last token of
that shorter prefix. So each byte needs the tokens that end there and one
remembered test of two neighbours, and no prefix is encoded on its own.

Nulls count as empty texts: one prefix of no tokens. Repeated rows stay.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.llm.batches import map_batches
from pipescope.llm.bpe import Remembered, Vocabulary, read_definition, split_pieces, vocabulary

# White space as the split pattern sees it.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]{2,}")
CONTRACTIONS = {"'re", "'ve", "'ll"}


class PrefixCounter:
    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.stays = Remembered(self._stays)
        self.ids = {t: i for t, i in vocab.ids.items() if vocab.merge(t) == [i]}
        self.pieces = Remembered(self._piece)

    def _stays(self, pair: int) -> bool:
        """Whether the merges leave these neighbours (two ids in one number) as they are."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        return self.vocab.merge(self.vocab.tokens[left] + self.vocab.tokens[right]) == [left, right]

    def at_bytes(self, piece: bytes) -> list[int]:
        """Token count of each prefix of a piece, the empty one first."""
        ids, stays = self.ids, self.stays
        last, counts = [-1], [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):  # one start fits, most often a near one
                token = ids.get(piece[start:end])
                if token is not None and (not start or stays[last[start] << 32 | token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _piece(self, piece: str) -> bytes:
        """The packed counts after each character of a piece."""
        raw = piece.encode("utf-8", "replace")
        counts = self.at_bytes(raw)
        after = counts[1:] if len(raw) == len(piece) else [counts[k] for k in np.cumsum([len(c.encode("utf-8", "replace")) for c in piece])]
        if piece in CONTRACTIONS:  # cut inside, an apostrophe and a letter are two pieces
            after[1] = 2
        return struct.pack(f"={len(after)}i", *after)

    def ordinary(self, text: str) -> np.ndarray:
        """Counts after each character of a text without added tokens."""
        pieces = split_pieces(text)
        within = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        totals = within[np.cumsum(sizes) - 1]
        counts = within + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)
        for run in SPACES.finditer(text):  # cut inside, a run of white space is one piece
            start, end = run.span()
            counts[start:end] = (counts[start - 1] if start else 0) + np.frombuffer(self.pieces[run[0]], np.int32)
        return counts

    def total(self, text: str) -> int:
        return int(self.ordinary(text)[-1]) if text else 0

    def prefixes(self, text: str) -> np.ndarray:
        """Token count of each prefix of ``text``, the empty one first."""
        parts, before, out = self.vocab.segments(text), 0, [np.zeros(1, np.int64)]
        for i in range(0, len(parts), 2):
            added = parts[i + 1] if i + 1 < len(parts) else ""
            if part := parts[i] + added[:-1]:  # an added token that is cut is ordinary text
                out.append(before + self.ordinary(part))
            if added:
                before += self.total(parts[i]) + 1
                out.append(np.array([before]))
        return np.concatenate(out).astype(np.int32)


@lru_cache(maxsize=4)
def counter(definition: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(definition))


def prefix_counts(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``prefix_tokens``, the token count of
    every prefix of ``text_col``, from none of its characters to all of them."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        c = counter(shared.value)
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            yield [key, len((text or "").encode("utf-8", "replace")), c.prefixes(text or "")]

    key = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, n_bytes bigint, prefix_tokens array<int>"
    return map_batches(df.select(F.col(id_col), F.col(text_col)), rows, schema)


def tokens_of(prefix_tokens: Column, n_chars: Column | None = None) -> Column:
    """Tokens of the first ``n_chars`` characters, or of the whole text."""
    at = F.size(prefix_tokens) if n_chars is None else F.least(n_chars + 1, F.size(prefix_tokens))
    return F.element_at(prefix_tokens, at.cast("int"))


def longest_within(prefix_tokens: Column, budget: int) -> Column:
    """The most characters a text can keep without passing ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, k: F.when(n <= budget, k))
    return F.array_max(fits)

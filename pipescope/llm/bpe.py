"""Byte-level BPE: encoding with a queue of merges, decoding by concatenation.

``encode`` turns the text of every row into token ids, ``decode`` turns ids back
into text. Ids travel packed: little-endian unsigned 32-bit, four bytes a token, as
``numpy.frombuffer(ids, "<u4")`` reads them.

A text is split into pieces by the tokenizer's own pattern, and each piece is
merged on its own: its bytes form a doubly linked list, every adjacent pair
that has a merge waits in a priority queue by rank, and an entry whose pair has
changed meanwhile is skipped. A piece costs O(n log n), so a text without any
space is as safe as prose. Frequent pieces are remembered per Python worker, up
to a fixed number of pieces.

Nulls count as empty texts and give no ids; rows that repeat stay repeated.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.llm.batches import map_batches

# The split pattern of this family of tokenizers, in the two engines: the
# standard library's is twice as fast and covers texts within Latin-1.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)

REMEMBERED_PIECES = 300_000


def split_pieces(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Remembered(dict):
    """``self[key]`` is ``make(key)``; forgets everything when it holds ``most`` keys."""

    def __init__(self, make: Callable, most: int = REMEMBERED_PIECES):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only the standard split pattern without a prefix space is supported")
        added = spec.get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        to_byte = byte_alphabet()
        ids = {bytes(to_byte[c] for c in t): i for t, i in model["vocab"].items() if all(c in to_byte for c in t)}
        self.ids = ids
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.longest = max(map(len, ids))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = (bytes(to_byte[c] for c in x) for x in (a, b))
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        merges, n = self.merges, len(piece)
        ids = [self.byte_ids[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(m[0], i, m[1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            rank, i, merged = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or (m := merges.get((ids[i], ids[j]))) is None or m[0] != rank:
                continue  # one of the pair has been merged since
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((merged, ids[k])):
                    heappush(queue, (m[0], i, m[1]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], merged))):
                heappush(queue, (m[0], h, m[1]))
        return [i for i in ids if i >= 0]

    def segments(self, text: str) -> list[str]:
        """Ordinary text at even places, added tokens at odd ones."""
        return self.special_pattern.split(text) if self.special_pattern else [text]


@lru_cache(maxsize=4)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


class Codec:
    """Packed ids of texts, and texts of packed ids."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.pieces = Remembered(lambda piece: pack(vocab.merge(piece.encode("utf-8", "replace"))))
        self.special = {t: pack([i]) for t, i in vocab.special.items()}
        self.token_bytes = [vocab.tokens.get(i, b"") for i in range(max(vocab.tokens) + 1)]

    def encode(self, text: str) -> bytes:
        parts = self.vocab.segments(text)
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.special[part])
            elif part:
                out.extend(map(self.pieces.__getitem__, split_pieces(part)))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, unpack(packed))).decode("utf-8", "replace")


def pack(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def unpack(packed: bytes) -> array:
    ids = array("I", packed)
    if array("I", [1]).tobytes()[0] != 1:
        ids.byteswap()
    return ids


@lru_cache(maxsize=4)
def codec(definition: str) -> Codec:
    return Codec(vocabulary(definition))


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file as text. It is read where the job is planned and sent
    to the executors with the job, as they may not have the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the packed token ids of ``text_col``."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        c = codec(shared.value)
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            yield [key, c.encode(text or "")]

    key = df.schema[id_col].dataType.simpleString()
    return map_batches(df.select(F.col(id_col), F.col(text_col)), rows, f"`{id_col}` {key}, ids binary")


def decode(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and ``decoded``, the text that the packed ids spell."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        c = codec(shared.value)
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            yield [key, ids, c.decode(ids or b"")]

    key = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, `{ids_col}` binary, decoded string"
    return map_batches(df.select(F.col(id_col), F.col(ids_col)), rows, schema)


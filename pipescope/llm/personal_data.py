"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find what is written in the usual way. A character tagger (two
LSTM directions and a CRF) trained on such spans, and on the same spans written
otherwise, adds those that the patterns miss, like a phone number without its
plus sign. It reads overlapping windows; where windows overlap their scores are
averaged, each weighted by how far a character is from the window's edge, and
one pass over the whole stretch decides on the tags, so no span is cut or found
twice. Every kind holds a digit or an at sign, so windows without either hold no
span and are not scored.

Nulls are empty texts without spans; repeated rows are searched as often as they
occur. Positions are code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipescope.llm import tagger
from pipescope.llm.batches import map_batches
from pipescope.llm.samples import sample_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile("[0-9@]")

WINDOW, STRIDE = 96, 64
SYMBOLS = 128
SAMPLE_DOCUMENTS = 2000
SAMPLE_WINDOWS = 3000


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits with a right check digit (Luhn)."""
    d = digits_of(text)
    twice = [x * 2 - 9 * (x > 4) for x in d[-2::-2]]
    return 13 <= len(d) <= 19 and (sum(d[-1::-2]) + sum(twice)) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def usual_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, by kind, then start."""
    if not TELLING.search(text):
        return []
    found = [(0, *s) for s in emails(text)]
    for kind, pattern, holds in ((1, ADDRESS, is_address), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


def symbols(text: str) -> np.ndarray:
    """ASCII characters for themselves, all others as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), SYMBOLS - 1).astype(np.int16)


def training_windows(texts: list[str], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the usual spans of ``texts``, as they are and with the span
    written otherwise, and as many that hold other digits."""
    rng, rows = np.random.default_rng(3), []

    def add(text: str, spans: list[Span], about: int) -> None:
        start = max(0, min(about - int(rng.integers(8, WINDOW - 8)), len(text) - WINDOW))
        x, tags = np.full(WINDOW, 32, np.int16), np.zeros(WINDOW, np.int8)
        part = symbols(text[start : start + WINDOW])
        x[: len(part)] = part
        for kind, s, e in spans:
            tags[max(0, s - start) : max(0, e - start)] = kind + 1
        rows.append((x, tags))

    for text in texts:
        spans = usual_spans(text)
        for kind, start, end in spans:
            add(text, spans, start)
            if kind == 3:  # the same number without a plus, and with other separators
                value = re.sub("[ ().-]+", str(rng.choice(["-", ".", " "])), text[start + 1 : end])
                near = text[max(0, start - WINDOW) : start]
                add(near + value + text[end : end + WINDOW], [(3, len(near), len(near) + len(value))], len(near))
        others = [m.start() for m in TELLING.finditer(text) if not any(s <= m.start() < e for _, s, e in spans)]
        if others:
            add(text, spans, int(rng.choice(others)))
        if len(rows) >= most:
            break
    if not rows:
        return np.zeros((WINDOW, 0), np.int16), np.zeros((WINDOW, 0), np.int8)
    return np.stack([r[0] for r in rows], 1), np.stack([r[1] for r in rows], 1)


def fit_tagger(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", documents: int = SAMPLE_DOCUMENTS) -> tagger.Parameters | None:
    """A tagger fitted on at most ``documents`` of the texts that hold a digit or an
    at sign; None if there are none."""
    telling = df.select(id_col, text_col).where(F.col(text_col).rlike("[0-9@]"))
    texts = [r[0] for r in sample_texts(telling, id_col, documents).select(text_col).collect()]
    x, tags = training_windows(texts, SAMPLE_WINDOWS)
    return tagger.fit(x, tags, SYMBOLS, len(KINDS) + 1) if x.shape[1] else None


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of windows that hold a digit or an at sign: first and last window."""
    runs: list[list[int]] = []
    at = -1
    while m := TELLING.search(text, at + 1):
        at = m.start()
        first, last = max(0, -(-(at + 1 - WINDOW) // STRIDE)), at // STRIDE
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = last
        else:
            runs.append([first, last])
        at = max(at, (last + 1) * STRIDE - 1)  # this window is in; go on with the next
    return [(a, b) for a, b in runs]


NEARNESS = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)


def tagged_spans(texts: list[str], p: tagger.Parameters) -> list[list[Span]]:
    """Spans that the tagger sees, per text."""
    found: list[list[Span]] = [[] for _ in texts]
    runs = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    coded = {i: symbols(texts[i]) for i in {r[0] for r in runs}}
    group: list[tuple[int, int, int]] = []
    windows = 0
    for run in [*sorted(runs, key=lambda r: r[2] - r[1]), None]:
        if group and (run is None or windows + run[2] - run[1] >= 2048):
            tag_group(texts, coded, group, p, found)
            group, windows = [], 0
        if run:
            group.append(run)
            windows += run[2] - run[1] + 1
    return found


def tag_group(texts: list[str], coded: dict, group: list, p: tagger.Parameters, found: list[list[Span]]) -> None:
    starts = [(g, w * STRIDE) for g, (_, a, b) in enumerate(group) for w in range(a, b + 1)]
    x = np.full((WINDOW, len(starts)), 32, np.int16)
    for k, (g, start) in enumerate(starts):
        part = coded[group[g][0]][start : start + WINDOW]
        x[: len(part), k] = part
    scores = tagger.emissions(p, x)
    lengths = np.array([min((b - a) * STRIDE + WINDOW, len(texts[i]) - a * STRIDE) for i, a, b in group])
    whole = np.zeros((max(lengths) + WINDOW, len(group), len(KINDS) + 1), np.float32)
    weight = np.full(whole.shape[:2], 1e-9, np.float32)
    for k, (g, start) in enumerate(starts):
        at = start - group[g][1] * STRIDE
        whole[at : at + WINDOW, g] += scores[:, k] * NEARNESS[:, None]
        weight[at : at + WINDOW, g] += NEARNESS
    tags = tagger.best_tags((whole / weight[..., None])[: max(lengths)], p["move"], lengths)
    for g, (i, a, _) in enumerate(group):
        own = np.concatenate([[0], tags[: lengths[g], g], [0]])
        edges = np.flatnonzero(np.diff(own))
        for s, e in zip(edges[:-1], edges[1:], strict=True):
            if own[s + 1]:
                found[i].append((int(own[s + 1]) - 1, a * STRIDE + int(s), a * STRIDE + int(e)))


def holds(kind: int, value: str) -> bool:
    """Whether a tagged text can be of its kind at all."""
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", value))
    if kind == 1:
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", value)) and is_address(value)
    return is_card(value) if kind == 2 else is_phone(value)


def personal_spans(texts: list[str], p: tagger.Parameters | None) -> list[list[tuple[Span, bool]]]:
    """Spans per text by kind, then start, and whether a plain pattern found them.
    The tagger's spans count where they touch no such one."""
    usual = [usual_spans(t) for t in texts]
    out = []
    for text, own, more in zip(texts, usual, tagged_spans(texts, p) if p else [[] for _ in texts], strict=True):
        free = [s for s in more if holds(s[0], text[s[1] : s[2]]) and not any(s[1] < e and b < s[2] for _, b, e in own)]
        out.append(sorted([(s, True) for s in own] + [(s, False) for s in free]))
    return out


def find_personal_data(df: DataFrame, model: tagger.Parameters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``: kind, start, end and whether the usual patterns found it."""

    def rows(batch: pa.RecordBatch) -> Iterator[list]:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for key, spans in zip(batch.column(0).to_pylist(), personal_spans(texts, model), strict=True):
            yield [key, [{"kind": KINDS[k], "start": s, "end": e, "usual": u} for (k, s, e), u in spans]]

    key = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, spans array<struct<kind:string,start:int,end:int,usual:boolean>>"
    return map_batches(df.select(id_col, text_col), rows, schema)

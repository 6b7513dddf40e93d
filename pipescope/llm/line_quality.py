"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. What speaks for either are shares of characters in the
line and in the lines before and after it; how likely two neighbouring lines are
to differ is learned too. Forward and backward passes give each line's chance of
being good, and their mean, weighted by length, becomes the document's score.

The field learns from labelled documents. Their label is at first taken for all
of their lines; lines of bad documents that look good by themselves are then
relabelled, so that a bad document may hold good lines.

Null texts are empty, and an empty text is one empty line, so every row gets a
score. Repeated rows score alike; labels without a document are not used.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipescope.llm.batches import map_arrays, slices, utf8
from pipescope.llm.samples import sample_rows
from pipescope.llm.words import hash_words, mix, windows

# Labelled documents that a model is fitted on, at most.
SAMPLE_DOCUMENTS = 4000
FEATURES = 14


class Lines(NamedTuple):
    features: np.ndarray  # [line, feature]
    lengths: np.ndarray  # bytes of each line, the line break included
    counts: np.ndarray  # lines of each text


class Model(NamedTuple):
    weights: np.ndarray  # of a line's features, and of those before and after it
    move: np.ndarray  # [2, 2] how well a line of one kind follows one of another
    scale: np.ndarray  # from the weighted mean to the document's score


def byte_classes() -> np.ndarray:
    """[class, byte]: capitals, digits, white space, marks of a sentence, exclamation
    marks, bars, other signs, bytes beyond ASCII."""
    b = np.arange(256)
    sentence = np.isin(b, list(b".,;:?'\"()-"))
    signs = (b > 32) & (b < 127) & ~((b >= 48) & (b < 58)) & ~((b >= 65) & (b < 91)) & ~((b >= 97) & (b < 123))
    own = [(b >= 65) & (b < 91), (b >= 48) & (b < 58), (b <= 32), sentence, b == 33, b == 124]
    return np.stack([*own, signs & ~sentence & (b != 33) & (b != 124), b >= 128])


CLASSES = byte_classes()


def read_lines(column: pa.Array) -> Lines:
    data, starts = utf8(column)
    # Each text ends with a line break of its own, so that every text has a line.
    ends = starts[1:] + np.arange(1, len(starts))
    whole = np.full(len(data) + len(ends), 10, np.uint8)
    keep = np.ones(len(whole), bool)
    keep[ends - 1] = False
    whole[keep] = data
    breaks = np.flatnonzero(whole == 10)
    lengths = np.diff(breaks, prepend=-1)
    size = np.maximum(lengths - 1, 1).astype(np.float32)
    shares = [np.add.reduceat(c[whole], breaks - lengths + 1, dtype=np.int32) / size for c in CLASSES] if len(breaks) else [[]] * 8
    words, again = repetition(whole, np.append(0, ends), breaks)
    last = whole[np.maximum(breaks - 1, 0)]
    own = [np.ones(len(breaks)), np.log1p(size) / 5, np.minimum(size / np.maximum(words, 1), 30) / 10, again / np.maximum(words, 1), lengths <= 1, np.isin(last, list(b".!?"))]
    counts = np.diff(np.searchsorted(breaks, np.append(0, ends)))
    return Lines(np.stack([*shares, *own], 1).astype(np.float32), lengths, counts)


def repetition(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each line, and those that start three words found more than once in the text."""
    words, at, counts = hash_words(data, starts)
    three, first = windows(words, counts, 3)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[first]
    _, which, times = np.unique(three ^ mix(text), return_inverse=True, return_counts=True)
    line = np.searchsorted(breaks, at)
    return np.bincount(line, minlength=len(breaks)), np.bincount(line[first[times[which] > 1]], minlength=len(breaks))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Features of each line, of the one before and of the one after, within a text."""
    x, zero = lines.features, np.zeros((1, FEATURES), np.float32)
    before, after = np.concatenate([zero, x[:-1]]), np.concatenate([x[1:], zero])
    ends = np.cumsum(lines.counts)
    before[ends - lines.counts] = 0
    after[ends - 1] = 0
    return np.concatenate([x, before, after], 1)


def passes(evidence: np.ndarray, move: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being bad and good, and how often each kind is expected to
    follow each. Texts are worked on side by side, the longest first."""
    logit = np.clip(evidence, -30, 30)
    own = np.stack([1 / (1 + np.exp(logit)), 1 / (1 + np.exp(-logit))], 1)
    follow = np.exp(move)
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    still = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right") if len(sizes) else []
    ahead, behind = own.copy(), np.ones_like(own)
    for t, n in enumerate(still[1:], 1):
        at = first[:n] + t
        a = (ahead[at - 1] @ follow) * own[at]
        ahead[at] = a / a.sum(1, keepdims=True)
    for t in range(len(still) - 1, 0, -1):
        at = first[: still[t]] + t
        b = (own[at] * behind[at]) @ follow.T
        behind[at - 1] = b / b.sum(1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    later = np.ones(len(own), bool)
    later[first] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * follow * (own[at] * behind[at])[:, None, :]
    return chance, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0) if len(at) else np.zeros((2, 2))


def climb(start: np.ndarray, slope, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Adam on a gradient to follow upwards."""
    x, mean, spread = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = slope(x)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        x += rate * (1 - k / (steps + 1)) * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return x


def fit(lines: Lines, good: np.ndarray) -> Model:
    """A model from the lines of labelled texts and the labels of the texts."""
    x, n = with_neighbours(lines), len(lines.lengths)
    label = np.repeat(good, lines.counts).astype(float)
    weight = (lines.lengths / lines.lengths.mean()).clip(0.1, 3)

    def alone(w: np.ndarray) -> np.ndarray:
        return ((label - 1 / (1 + np.exp(-x @ w))) * weight) @ x / n - 1e-3 * w

    w = climb(np.zeros(x.shape[1]), alone)
    label = np.where((label == 0) & (x @ w > 0), 1.0, label)
    later = np.ones(n, bool)
    later[np.cumsum(lines.counts) - lines.counts] = False
    at = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[at - 1].astype(int), label[at].astype(int)), 1)

    def chained(p: np.ndarray) -> np.ndarray:
        chance, pairs = passes(x @ p[:-4], p[-4:].reshape(2, 2), lines.counts)
        return np.concatenate([(label - chance[:, 1]) @ x / n, (seen - pairs).ravel() / n]) - 1e-3 * p

    p = climb(np.concatenate([w, np.zeros(4)]), chained, steps=60, rate=0.05)
    model = Model(p[:-4], p[-4:].reshape(2, 2), np.zeros(3))
    z = evidence_of_texts(lines, model)
    scale = climb(np.zeros(3), lambda s: (good - 1 / (1 + np.exp(-z @ s))) @ z / len(z) - 1e-4 * s, steps=400)
    return model._replace(scale=scale)


def evidence_of_texts(lines: Lines, model: Model) -> np.ndarray:
    """Per text: one, the mean chance of its lines weighted by length, and its logit."""
    chance, _ = passes(with_neighbours(lines) @ model.weights, model.move, lines.counts)
    first = np.cumsum(lines.counts) - lines.counts
    mean = np.add.reduceat(chance[:, 1] * lines.lengths, first) / np.add.reduceat(lines.lengths, first)
    near = mean.clip(1e-4, 1 - 1e-4)
    return np.stack([np.ones(len(mean)), mean, np.log(near / (1 - near)) / 4], 1)


def fit_documents(df: DataFrame, labels: DataFrame, label_col: str = "quality", documents: int = SAMPLE_DOCUMENTS) -> Model | None:
    """A model fitted on at most ``documents`` of the labelled rows of ``df``; None if
    they are not of both kinds."""
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    known = sample_rows(known, "doc_id", documents)  # so it may be broadcast
    rows = df.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")

    def read(batch: pa.RecordBatch) -> list:
        lines = read_lines(batch.column(1))
        cuts = np.cumsum(lines.counts)[:-1]
        return [batch.column(0), [f.tobytes() for f in np.split(lines.features, cuts)], [n.tobytes() for n in np.split(lines.lengths, cuts)]]

    got = map_arrays(rows, read, "label int, features binary, lengths binary").collect()
    good = np.array([r[0] for r in got])
    if len(set(good)) < 2:
        return None
    lengths = [np.frombuffer(r[2], np.int64) for r in got]
    features = np.frombuffer(b"".join(r[1] for r in got), np.float32).reshape(-1, FEATURES)
    return fit(Lines(features, np.concatenate(lengths), np.array([len(x) for x in lengths])), good)


def score_of(text: Column, model: Model | None) -> Column:
    """The score of a text, from 0 to 1; without a model every text scores 1."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array(np.concatenate([1 / (1 + np.exp(-evidence_of_texts(read_lines(p.column(0)), model) @ model.scale)) for p in parts] or [np.zeros(0)]))

    return score(text)

"""A character tagger: two LSTM directions and a linear-chain CRF, in numpy.

Sequences come as integer arrays [time, batch]. ``fit`` trains by Adam on the
negative log-likelihood of the CRF; ``emissions`` and ``best_tags`` are what a
caller needs to tag text of any length by overlapping windows.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def start_parameters(symbols: int, tags: int, hidden: int, rng: np.random.Generator) -> Parameters:
    p = {}
    for way in ("right", "left"):
        p[f"{way}_in"] = rng.normal(0, 0.3, (symbols, 4 * hidden))
        p[f"{way}_in"][:, hidden : 2 * hidden] += 1  # remember at first
        p[f"{way}_own"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
    p |= {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
    return {k: v.astype(np.float32) for k, v in p.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_lstm(x: np.ndarray, enter: np.ndarray, own: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states [time, batch, hidden], and what the gradient needs if ``keep``."""
    n = own.shape[0]
    h = c = np.zeros((x.shape[1], n), np.float32)
    states, kept = np.empty((*x.shape, n), np.float32), []
    for t in range(len(x)):
        z = enter[x[t]] + h @ own
        gates, new = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
        before, last = c, h
        c = gates[:, n : 2 * n] * c + gates[:, :n] * new
        bent = np.tanh(c)
        h = states[t] = gates[:, 2 * n :] * bent
        if keep:
            kept.append((gates, new, before, last, bent))
    return states, kept


def lstm_gradient(x: np.ndarray, enter: np.ndarray, own: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = own.shape[0]
    d_enter, d_own, all_dz = np.zeros_like(enter), np.zeros_like(own), np.empty((*x.shape, 4 * n), np.float32)
    dh = dc = np.zeros((x.shape[1], n), np.float32)
    for t in range(len(x) - 1, -1, -1):
        gates, new, before, last, bent = kept[t]
        dh = dh + d_states[t]
        dc = dc + dh * gates[:, 2 * n :] * (1 - bent**2)
        d_gates = np.concatenate([dc * new, dc * before, dh * bent], 1) * gates * (1 - gates)
        dz = np.concatenate([d_gates, dc * gates[:, :n] * (1 - new**2)], 1)
        all_dz[t] = dz
        d_own += last.T @ dz
        dh, dc = dz @ own.T, dc * gates[:, n : 2 * n]
    order = np.argsort(x, axis=None, kind="stable")
    seen, first = np.unique(x.ravel()[order], return_index=True)
    d_enter[seen] = np.add.reduceat(all_dz.reshape(-1, 4 * n)[order], first, axis=0)
    return d_enter, d_own


def emissions(p: Parameters, x: np.ndarray) -> np.ndarray:
    """Scores [time, batch, tags]."""
    right, _ = run_lstm(x, p["right_in"], p["right_own"])
    left, _ = run_lstm(x[::-1], p["left_in"], p["left_own"])
    return np.concatenate([right, left[::-1]], 2) @ p["out"] + p["bias"]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, and its gradient by the scores and by the transitions, from
    forward-backward marginals."""
    steps, batch, n = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = log_sum(ahead[t - 1][:, :, None] + move, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[None, :, None])
    pairs = ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
    d_move = np.exp(pairs).sum((0, 1))
    t, b = np.meshgrid(np.arange(steps), np.arange(batch), indexing="ij")
    np.add.at(d_move, (tags[:-1], tags[1:]), -1)
    gold = scores[t, b, tags].sum() + move[tags[:-1], tags[1:]].sum()
    d_scores[t, b, tags] -= 1
    return float(total.sum() - gold) / batch, d_scores / batch, d_move / batch


def gradient(p: Parameters, x: np.ndarray, tags: np.ndarray) -> tuple[float, Parameters]:
    right, kept_right = run_lstm(x, p["right_in"], p["right_own"], keep=True)
    left, kept_left = run_lstm(x[::-1], p["left_in"], p["left_own"], keep=True)
    both = np.concatenate([right, left[::-1]], 2)
    loss, d_scores, d_move = crf_gradient(both @ p["out"] + p["bias"], p["move"], tags)
    d_both, n = d_scores @ p["out"].T, right.shape[2]
    g = {"move": d_move, "out": np.einsum("tbh,tbk->hk", both, d_scores), "bias": d_scores.sum((0, 1))}
    g["right_in"], g["right_own"] = lstm_gradient(x, p["right_in"], p["right_own"], kept_right, d_both[..., :n])
    g["left_in"], g["left_own"] = lstm_gradient(x[::-1], p["left_in"], p["left_own"], kept_left, d_both[::-1, :, n:])
    return loss, g


def fit(x: np.ndarray, tags: np.ndarray, symbols: int, n_tags: int, hidden: int = 12, steps: int = 220, batch: int = 96, rate: float = 0.03) -> Parameters:
    """Parameters for sequences ``x`` and their ``tags``, both [time, sequence]."""
    rng = np.random.default_rng(7)
    p = start_parameters(symbols, n_tags, hidden, rng)
    mean, spread = {k: 0 * v for k, v in p.items()}, {k: 0 * v for k, v in p.items()}
    for step in range(1, steps + 1):
        own = rng.integers(0, x.shape[1], batch)
        _, g = gradient(p, x[:, own], tags[:, own])
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, d in g.items():
            mean[k] = 0.9 * mean[k] + 0.1 * d
            spread[k] = 0.99 * spread[k] + 0.01 * d * d
            change = pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            p[k] = (p[k] - change).astype(np.float32)
    return p


def best_tags(scores: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Most likely tags [time, batch] of sequences padded to the longest."""
    steps, batch, n = scores.shape
    back, best = np.zeros((steps, batch, n), np.int8), scores[0]
    rows = np.arange(batch)
    for t in range(1, steps):
        options = best[:, :, None] + move
        source = options.argmax(1)
        going = (t < lengths)[:, None]
        back[t] = np.where(going, source, np.arange(n))  # past its end a sequence stands still
        best = np.where(going, options.max(1) + scores[t], best)
    tags = np.zeros((steps, batch), np.int8)
    tags[-1] = best.argmax(1)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = back[t][rows, tags[t]]
    return tags

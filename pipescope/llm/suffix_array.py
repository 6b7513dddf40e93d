"""Suffix arrays by induced sorting, and their common prefixes, in numpy.

A suffix is small if it is less than the one after it, else large. Small suffixes
that follow a large one ("leftmost-small") are sorted first, and their order
induces that of all others: each suffix already in place puts the one before it
next in the bucket of its first byte. A bucket is worked on as a whole, so the
time is linear in the text with a small number of array operations for each of
the 256 bytes and for each repetition of a byte.
"""

from __future__ import annotations

import numpy as np

from pipescope.llm.words import BYTE_VALUES, powers


def small_suffixes(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the next one; the last is not, as the end comes first."""
    n = len(s)
    differs = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)  # last place of each run of a byte
    run_is_small = np.append(s[differs[:-1] + 1] > s[differs[:-1]], False)
    return np.repeat(run_is_small, np.diff(differs, prepend=-1))


def induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from ``seeds``, leftmost-small ones in order."""
    n, ends = len(s), np.cumsum(sizes)
    order, heads, tails = np.empty(n, np.int32), ends - sizes, ends.copy()
    first = s[seeds]
    cuts = np.searchsorted(first, np.arange(257))  # seeds are in order, so their first bytes are

    def place(found: np.ndarray, kind: bool, edge: np.ndarray, way: int) -> None:
        before = found[found > 0] - 1
        before = before[small[before] == kind]
        if not len(before):
            return
        byte = s[before]
        by_byte = np.argsort(byte, kind="stable")
        counts = np.bincount(byte, minlength=256)
        rank = np.arange(len(byte)) - np.repeat(np.cumsum(counts) - counts, counts)
        sorted_bytes = byte[by_byte]
        at = edge[sorted_bytes] + rank if way > 0 else edge[sorted_bytes] - 1 - rank
        order[at] = before[by_byte]
        edge += way * counts

    starts = heads.copy()
    place(np.array([n]), False, heads, 1)
    for c in np.flatnonzero(sizes):
        done = starts[c]
        while done < heads[c]:
            upto = heads[c]
            place(order[done:upto], False, heads, 1)
            done = upto
        place(seeds[cuts[c] : cuts[c + 1]], False, heads, 1)
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c]
        while done > tails[c]:
            upto = tails[c]
            place(order[upto:done][::-1], True, tails, -1)
            done = upto
        place(order[starts[c] : heads[c]][::-1], True, tails, -1)
    return order


def ranks_of(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start of every suffix of the bytes ``s``, in order."""
    n = len(s)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    small, sizes = small_suffixes(s), np.bincount(s, minlength=256)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    if len(seeds) > 1:
        # Sorted by first byte alone they induce the order of the pieces between them.
        order = induce(s, small, seeds[np.argsort(s[seeds], kind="stable")], sizes)
        number = np.full(n, -1, np.int32)
        number[seeds] = np.arange(len(seeds))
        pieces = number[order]
        pieces = pieces[pieces >= 0]
        # Equal pieces, each up to the start of the next one, get the same name.
        up, down = powers(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[s] * up[:n], dtype=np.uint64)])
        ends = np.append(seeds[1:] + 1, n)
        content = (sums[ends] - sums[seeds]) * down[seeds]
        sizes_of = ends - seeds
        same = (content[pieces[1:]] == content[pieces[:-1]]) & (sizes_of[pieces[1:]] == sizes_of[pieces[:-1]])
        same &= (pieces[1:] != len(seeds) - 1) & (pieces[:-1] != len(seeds) - 1)  # the last one meets the end
        names = np.empty(len(seeds), np.int64)
        names[pieces] = np.concatenate([[0], np.cumsum(~same)])
        # The string of names is shorter; its suffixes are named by pairs of names,
        # then of those, until no two are equal.
        reach = 1
        while names.max() + 1 < len(names):
            after = np.zeros(len(names), np.int64)
            after[:-reach] = names[reach:] + 1
            names = ranks_of(names * (len(names) + 1) + after)
            reach *= 2
        seeds = seeds[np.argsort(names)]
    return induce(s, small, seeds, sizes)


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, how many bytes it shares with the one before it.

    They are computed in text order: where the bytes before two neighbours are equal
    too, the value is one less than that of the suffix before, so only the others
    are compared byte by byte, eight at a time."""
    n = len(s)
    left = np.full(n, -1, np.int64)
    left[order[1:]] = order[:-1]
    i = np.arange(n)
    follows = (i > 0) & (left > 0)
    follows[follows] = s[i[follows] - 1] == s[left[follows] - 1]
    follows[1:] &= left[:-1] >= 0
    own = np.flatnonzero(~follows & (left >= 0))
    padded = np.concatenate([s, np.zeros(8, np.uint8)])
    eight = np.zeros(n + 1, np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + 1].astype(np.uint64) << np.uint64(8 * k)
    shared = np.zeros(n, np.int64)
    live, done = own, 0
    while len(live):
        a, b = live + done, left[live] + done
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        apart = eight[a] ^ eight[b]
        lowest = apart & (~apart + np.uint64(1))
        more = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[live] = np.minimum(done + more, n - np.maximum(live, left[live]))
        live = live[apart == 0]
        done += 8
    last = np.maximum.accumulate(np.where(follows, 0, i))
    shared = np.where(follows, shared[last] - (i - last), shared)
    return shared[order]

"""Suffix arrays by two-stage sorting, with the common prefixes of neighbours.

Only suffixes that are smaller than their successor (the rising ones) are sorted by
their bytes. All others follow from them in one scan over the buckets of first bytes:
when a suffix gets its place, the one that starts a byte earlier is the next of its
bucket. Each bucket is scanned with vector operations.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def packed(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number that sorts like them; zeros follow the end."""
    wide = np.concatenate((data, np.zeros(WORD, np.uint8))).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(WORD):
        out = (out << np.uint64(8)) | wide[k : k + len(data)]
    return out


def rising(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later. The last one is not."""
    n = len(data)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1].astype(np.int16))
    if n:
        step[-1] = -1
    # equal bytes take the answer of the next place where the bytes differ
    place = np.where(step != 0, np.arange(n), n - 1)
    place = np.minimum.accumulate(place[::-1])[::-1]
    return step[place] > 0


def _next_words(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.where(at < len(keys), keys[np.minimum(at, len(keys) - 1)], np.uint64(0))


def _sorted_directly(keys: np.ndarray, chosen: np.ndarray, depth: int, reach: np.ndarray | None) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, going on only with ties."""
    order = chosen[np.argsort(keys[chosen], kind="stable")]
    value, group = keys[order], np.zeros(len(order), np.int64)
    open_at = np.arange(len(order))
    for offset in range(WORD, depth, WORD):
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(new) - 1
        alone = new & np.append(new[1:], True)
        going = ~alone if reach is None else ~alone & (reach[order[open_at]] > offset)
        open_at, group = open_at[going], group[going]
        if not len(open_at):
            break
        value = _next_words(keys, order[open_at] + offset)
        # most ties are copies that go on alike; only groups that part here are sorted
        parts = np.zeros(group[-1] + 1, bool)
        parts[group[1:][(group[1:] == group[:-1]) & (value[1:] != value[:-1])]] = True
        moving = np.flatnonzero(parts[group])
        if len(moving):
            by = moving[np.lexsort((value[moving], group[moving]))]
            order[open_at[moving]] = order[open_at[by]]
            value[moving] = value[by]
    return order


def suffix_array(data: np.ndarray, depth: int, reach: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``depth`` bytes at least.

    Where ``data`` joins several texts, ``reach`` may hold the bytes from each position to the end of
    its text, the mark that ends it included; what comes after does not count then.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    up = rising(data)
    chosen = np.flatnonzero(up)
    direct = _sorted_directly(packed(data), chosen, depth, reach) if len(chosen) else chosen
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        falling = list(waiting[byte])
        newest = np.concatenate(falling) if falling else np.zeros(0, np.int64)
        while len(newest):  # a run of one byte leads to the suffix before it in the same bucket
            newest = newest[newest > 0] - 1
            newest = newest[data[newest] == byte]
            if len(newest):
                falling.append(newest)
        bucket = np.concatenate([*falling, direct[cuts[byte] : cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        starts = np.flatnonzero(np.diff(first.astype(np.int16), prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(first))):
            waiting[first[a]].append(before[a:b])
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, counted up to ``most``."""
    shared = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return shared
    keys = packed(data)
    open_at = np.arange(1, len(order))
    for offset in range(0, most, WORD):
        a, b = order[open_at] + offset, order[open_at - 1] + offset
        differ = _next_words(keys, a) ^ _next_words(keys, b)
        equal = np.zeros(len(differ), np.int64)
        for k in range(1, WORD + 1):
            equal += (differ >> np.uint64(64 - 8 * k)) == 0
        left = len(data) - np.maximum(a, b)
        shared[open_at] += np.minimum(equal, np.maximum(left, 0))
        open_at = open_at[(equal == WORD) & (left > WORD)]
        if not len(open_at):
            break
    return np.minimum(shared, most)

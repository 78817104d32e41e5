"""Suffix order of many short texts, by two-stage sorting."""

from __future__ import annotations

import numpy as np


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """All positions of ``data``, ordered by the ``depth`` bytes from there on.

    Only the suffixes that are smaller than their successor are sorted
    directly.  The others follow from them: passing through the order from the
    smallest suffix on, bucket by bucket of first bytes, each suffix puts the
    one before it, if that is larger, at the next free place of its own
    bucket.  ``data`` must end with a 0 byte.
    """
    codes = np.frombuffer(data, np.uint8)
    size = len(codes)
    # Equal neighbours take the order of what follows them; the last suffix is larger than the empty one.
    change = np.flatnonzero(np.concatenate([codes[:-1] != codes[1:], [True]]))
    follows = change[np.searchsorted(change, np.arange(size))]
    smaller = np.where(follows < size - 1, codes[follows] < codes[np.minimum(follows + 1, size - 1)], False)
    directly = np.flatnonzero(smaller)
    directly = directly[np.argsort(codes[directly], kind="stable")]
    starts = np.searchsorted(codes[directly], np.arange(257))
    # Sorting copies ``depth`` bytes for each suffix, so one bucket is sorted at a time.
    for a, b in zip(starts, starts[1:]):
        directly[a:b] = sorted(directly[a:b].tolist(), key=lambda i: data[i : i + depth])

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[codes[-1]].append(np.array([size - 1], np.int64))
    order = []
    for code in range(256):
        larger = np.concatenate(induced[code]) if induced[code] else np.empty(0, np.int64)
        # A run of equal bytes fills its own bucket from the run's end backwards.
        newest, runs = larger, [larger]
        while len(newest):
            before = newest[newest > 0] - 1
            newest = before[(codes[before] == code) & ~smaller[before]]
            runs.append(newest)
        bucket = np.concatenate([*runs, directly[starts[code] : starts[code + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(codes[before] > code) & ~smaller[before]]
        first = codes[before]
        by_code = np.argsort(first, kind="stable")
        ends = np.searchsorted(first[by_code], np.arange(257))
        for other in np.unique(first):
            induced[other].append(before[by_code[ends[other] : ends[other + 1]]])
    return np.concatenate(order)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the positions whose next ``length`` bytes also start elsewhere in any of the texts."""
    data = b"\0".join(texts) + b"\0"
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    fits = np.zeros(len(data), bool)
    for begin, size in zip(begins, sizes):
        fits[begin : begin + max(0, size - length + 1)] = True
    order = suffix_order(data, length)
    order = order[fits[order]].tolist()
    found = np.zeros(len(data), bool)
    # Strings that share ``length`` bytes are neighbours in suffix order.
    for a, b in zip(order, order[1:]):
        if data[a + length - 1] == data[b + length - 1] and data[a : a + length] == data[b : b + length]:
            found[a] = found[b] = True
    return [np.flatnonzero(found[begin : begin + size]) for begin, size in zip(begins, sizes)]

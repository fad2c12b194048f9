"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and ``\\x09-\\x0D``; A-Z count as
a-z.  All functions work on many texts at once and on bounded pieces of them.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits: words then differ by no punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The low n bytes of a 64-bit word, n from 0 to 8.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, at: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, words per text) of the words of texts that start at ``at`` in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at) - 1, np.int64)
    inside = ~space[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[at] = True
    start = np.flatnonzero(inside & fresh[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = True
    end = np.flatnonzero(inside & last) + 1
    return start, end, np.diff(np.searchsorted(start, at))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded.tobytes(), strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) * STEP ^ (eight[start] & LOW_BYTES[np.minimum(left, 8)]))
    rows, k = np.flatnonzero(left > 8), 8
    while len(rows):
        out[rows] = mix(out[rows] * STEP + (eight[start[rows] + k] & LOW_BYTES[np.minimum(left[rows] - k, 8)]))
        k += 8
        rows = rows[left[rows] > k]
    return out


def word_hashes(data: np.ndarray, at: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, words per text); ``space`` marks the bytes between words."""
    data = LOWER[data]
    start, end, counts = word_spans(data, at, space)
    return span_hashes(data, start, end), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every ``n``-word shingle in order, shingles per text).

    A text of fewer than ``n`` words has its whole sequence as its one shingle,
    or none where ``whole_if_short`` is false; a text without words has none.
    """
    first = np.concatenate([[0], np.cumsum(counts)])
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * STEP) | np.uint64(1)
    made = np.where(counts >= n, counts - n + 1, ((counts > 0) & whole_if_short).astype(np.int64))
    out_at = np.concatenate([[0], np.cumsum(made)])
    # Position of each shingle's first word.
    text = np.repeat(np.arange(len(counts)), made)
    begin = np.arange(out_at[-1]) - out_at[text] + first[text]
    have = np.minimum(counts[text], n)
    total = have.astype(np.uint64) * STEP
    for k in range(n):
        here = have > k
        if here.all():
            total += words[begin + k] * factors[k]
        else:
            total[here] += words[begin[here] + k] * factors[k]
    return mix(total), made


def distinct_per_text(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and how many are left."""
    out = values.copy()
    at = np.concatenate([[0], np.cumsum(counts)])
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        out[lo:hi].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[at[:-1][counts > 0]] = True
    left = np.diff(np.concatenate([[0], np.cumsum(new)])[at])
    return out[new], left

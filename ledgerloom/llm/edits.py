"""Whether two texts are at most so many single-character edits apart.

Texts that share most of their words are found similar by an alignment of
words; all others get their exact edit distance, with one column of its table
held in the bits of two integers (Myers' and Hyyrö's method).  One text is compared
with many at once for little more than with one.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

# Every so many columns it is seen whether the outcome is certain already.
COLUMNS = 64


def aligned(a: str, b: str, most: int) -> bool:
    """Whether keeping words that both texts have in the same order, and replacing all between them, takes at most ``most`` edits.

    The edit distance is never greater, so that True is certain and False is not.
    """
    left, right = a.split(" "), b.split(" ")
    starts = [0, *accumulate(len(word) + 1 for word in right)]
    places = {pair: k for k, pair in reversed([*enumerate(zip(right, right[1:]))])}
    right.append("\n")
    at = done_a = done_b = edits = k = 0
    for word, following in zip(left, [*left[1:], "\n"]):
        # A word keeps its place after the last one kept, or else goes where the next word follows it too.
        found = k if right[k] == word else places.get((word, following), -1)
        if found >= k:
            gap = max(at - done_a, starts[found] - done_b)
            if edits + gap <= most:
                edits += gap
                done_a, done_b, k = at + len(word) + 1, starts[found + 1], found + 1
        at += len(word) + 1
    return edits + max(at - done_a, starts[-1] - done_b) <= most


def same_start(a: str, b: str) -> int:
    """How many characters two texts share at their start."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def letters(text: str) -> tuple[int, dict[str, bytes]]:
    """The length of ``text``, and for each letter the places where it stands, as bits."""
    places: dict[str, int] = {}
    for k, letter in enumerate(text):
        places[letter] = places.get(letter, 0) | 1 << k
    return len(text), {letter: bits.to_bytes(len(text) // 8 + 1, "little") for letter, bits in places.items()}


def close(text: str, others: list[tuple[int, dict[str, bytes]]], most: list[int]) -> list[bool]:
    """For each of ``others``, given by its ``letters``, whether at most so many edits lead to it from ``text``.

    The columns of all their tables lie side by side in the same two integers.
    """
    # At least one free bit after each text takes the carry of its addition.
    sizes = [length // 8 + 1 for length, _ in others]
    ends = [*accumulate(sizes)]

    def beside(parts: Iterable[bytes]) -> int:
        return int.from_bytes(b"".join(parts), "little")

    full = beside(((1 << length) - 1).to_bytes(size, "little") for (length, _), size in zip(others, sizes))
    first = beside(b"\1".ljust(size, b"\0") for size in sizes)
    none = [bytes(size) for size in sizes]
    places = {letter: beside(own.get(letter, zero) for (_, own), zero in zip(others, none)) for letter in set(text)}
    # Bit k of ``up`` (``down``): the distance rises (falls) by one from the first k letters to k + 1.
    up, down = full, 0
    near = [not text and length <= limit for (length, _), limit in zip(others, most)]
    open_ = list(range(len(others)))
    for column, letter in enumerate(text, 1):
        same = places[letter] | down
        level = (((same & up) + up) ^ up) | same
        right_up = (down | ~(level | up) & full) << 1 | first
        right_down = (level & up) << 1
        up = (right_down | ~(level | right_up)) & full
        down = right_up & level & full
        if column % COLUMNS and column < len(text):
            continue
        rises, falls, left = up.to_bytes(ends[-1], "little"), down.to_bytes(ends[-1], "little"), len(text) - column
        undecided = []
        for n in open_:
            # The distance on the diagonal that ends in the last cell never falls, and rises by one a column at most.
            above, part = others[n][0] - left, slice(ends[n] - sizes[n], ends[n])
            rows = (1 << max(above, 0)) - 1
            edits = column + (int.from_bytes(rises[part], "little") & rows).bit_count() - (int.from_bytes(falls[part], "little") & rows).bit_count()
            if above >= 0 and edits + left <= most[n]:
                near[n] = True
            elif above < 0 or edits <= most[n]:
                undecided.append(n)
        open_ = undecided
        if not open_:
            break
    return near


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of ``a`` and ``b`` is at most ``most``."""
    if abs(len(a) - len(b)) > most:
        return False
    if aligned(a, b, most):
        return True
    # A shared start or end needs no edits.
    start = same_start(a, b)
    end = same_start(a[start:][::-1], b[start:][::-1])
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    return max(len(a), len(b)) <= most or close(a, [letters(b)], [most])[0]
